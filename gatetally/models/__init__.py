"""Prediction and scoring models trained on transactions and evaluated on a holdout period."""

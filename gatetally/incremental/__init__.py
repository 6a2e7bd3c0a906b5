"""Incremental batch jobs that persist state between runs, merge new data and resume after an interruption."""

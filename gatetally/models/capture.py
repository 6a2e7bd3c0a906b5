"""Predict an order's capture probability from its gateway, hour, amount and account history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    hour,
    isnotnull,
    lit,
    log,
    log2,
    try_divide,
)

from gatetally.functions import coerce_timestamp, has_status, parse_amount
from gatetally.functions.columns import sum_count
from gatetally.models.logistic import Scorecard, fit_logistic, log_loss
from gatetally.operators.joins import salted_left_join
from gatetally.operators.orders import CAPTURED
from gatetally.operators.summaries import zero_fill
from gatetally.sinks.tables import overwrite_table

# Pseudo-count that shrinks each account's capture rate toward the overall rate, limiting the effect of small samples.
PRIOR_ORDERS = 10

_CATEGORIES = ("pg_type", "hour", "size")
_NUMBERS = ("account_lift",)


@dataclass(frozen=True)
class CaptureModel:
    """A logistic regression plus per-account capture counts, which are joined because they grow with the accounts."""

    scorecard: Scorecard
    records: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CaptureModel":
        return cls(
            Scorecard.load(spark, f"{folder}/scorecard"),
            spark.read.parquet(f"{folder}/account_records"),
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Return ``row_no``, the ``captured`` label and the predicted ``probability``, which ignores order status."""
        features_df = _build_features(orders, self.records).withColumn(
            "account_lift", _log_odds_lift(col("wins"), col("tries"))
        )
        return self.scorecard.score(features_df, "probability").select(
            "row_no", "captured", "probability"
        )


def train_capture_model(orders: DataFrame, folder: str) -> None:
    """Train on ``orders`` and save the model to ``folder``, overwriting any existing model."""
    account_stats = orders.groupBy("code").agg(
        count("*").alias("tries"), count_if(has_status(CAPTURED)).alias("wins")
    )
    account_stats = overwrite_table(account_stats, f"{folder}/account_records")
    # Exclude each order from its own account's statistics to prevent target leakage.
    leave_one_out_lift = _log_odds_lift(
        col("wins") - col("captured").cast("int"), col("tries") - 1
    )
    train_df = _build_features(orders, account_stats).withColumn(
        "account_lift", F.round(leave_one_out_lift, 1)
    )
    fit_logistic(train_df, "captured", _CATEGORIES, _NUMBERS).save(
        orders.sparkSession, f"{folder}/scorecard"
    )


def capture_metrics(scored: DataFrame, model: CaptureModel) -> DataFrame:
    """Return one row with the log loss of the model and of a baseline that predicts the training capture rate."""
    base_rate = model.records.agg(
        coalesce(try_divide(F.sum("wins"), F.sum("tries")), lit(0.5))
    ).scalar()
    return scored.withColumn("share", base_rate).agg(
        count("*").alias("scored_orders"),
        log_loss("captured", col("probability")).alias("log_loss"),
        log_loss("captured", col("share")).alias("baseline_log_loss"),
    )


def _build_features(orders: DataFrame, account_stats: DataFrame) -> DataFrame:
    features_df = orders.select(
        "row_no",
        "code",
        has_status(CAPTURED).alias("captured"),
        "pg_type",
        hour(coalesce(coerce_timestamp("added_at"), "received_at")).alias("hour"),
        floor(log2(parse_amount("amount"))).alias("size"),
        account_stats.agg((sum_count("wins") + 1) / (sum_count("tries") + 2))
        .scalar()
        .alias("overall_rate"),
    )
    joined = salted_left_join(
        features_df,
        account_stats.filter(isnotnull("code")),
        ["code"],
        "has_record",
        "code",
        "row_no",
    )
    return zero_fill(joined, ["wins", "tries"])


def _log_odds_lift(captured_count: Column, order_count: Column) -> Column:
    """Return an account's smoothed log odds of capture minus the overall log odds."""
    base_rate = col("overall_rate")
    return log(captured_count / base_rate + PRIOR_ORDERS) - log(
        (order_count - captured_count) / (1 - base_rate) + PRIOR_ORDERS
    )

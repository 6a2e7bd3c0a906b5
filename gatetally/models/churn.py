"""Predict churn for active outlets, defined as no transactions in the next two weeks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions.times import day_literal, day_of
from gatetally.models.logistic import fit_logistic
from gatetally.operators.activity import channel_activity
from gatetally.storage.scratch import materialize_with_metrics

HORIZON_DAYS = 14
ACTIVE_DAYS = 28

# Training snapshots are taken this many days before the cutoff, so their labels are available by the cutoff.
TRAINING_SHIFTS = (14, 21, 28)
_LOOKBACK_DAYS = (7, 28, 56)


def predict_churn_risk(
    orders: DataFrame, payments: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ``risk`` and the ``churned`` label for each outlet active at the cutoff, two weeks before the last entry.

    Predictions use no data received after the cutoff, including late orders that link an earlier payment to an outlet.
    """
    dated_orders = orders.withColumn("order_day", day_of("received_at"))
    derived_columns = {"day": day_of("received_at")}
    activity = channel_activity(
        dated_orders,
        payments,
        config,
        by=["retailer", "order_day"],
        own=derived_columns,
    )
    activity_days = (
        activity.filter(isnotnull("retailer"))
        .groupBy("retailer", "day")
        .agg(greatest("day", F.min("order_day")).alias("known_on"))
    )
    activity_days, metrics = materialize_with_metrics(
        activity_days, "trading-days", last=F.max("day")
    )
    cutoff = date_sub(day_literal(metrics["last"]), HORIZON_DAYS)

    feature_names = ["idle", *[f"days_in_{lookback}" for lookback in _LOOKBACK_DAYS]]
    train_df = _build_snapshots(activity_days, cutoff, TRAINING_SHIFTS).filter(
        "known_active"
    )
    model = fit_logistic(train_df, "known_churned", [], feature_names)
    active_outlets = _build_snapshots(activity_days, cutoff, [0]).filter("active")
    return model.score(active_outlets, "risk").select("retailer", "churned", "risk")


def _build_snapshots(
    activity_days: DataFrame, cutoff: Column, shifts: Sequence[int]
) -> DataFrame:
    """Build point-in-time features and churn labels for each outlet as of ``shift`` days before the cutoff."""
    as_of_date = date_sub(cutoff, "shift")
    age_days = datediff(as_of_date, "day")
    is_available = col("known_on") <= as_of_date
    in_horizon = age_days.between(-HORIZON_DAYS, -1)
    return (
        activity_days.withColumn("shift", explode(lit(list(shifts))))
        .groupBy("retailer", "shift")
        .agg(
            bool_or(age_days.between(0, ACTIVE_DAYS - 1)).alias("active"),
            bool_or(is_available & (age_days < ACTIVE_DAYS)).alias("known_active"),
            (~bool_or(in_horizon)).alias("churned"),
            (~bool_or(in_horizon & (col("known_on") <= cutoff))).alias("known_churned"),
            sqrt(least(F.min(when(is_available, age_days)), lit(ACTIVE_DAYS))).alias(
                "idle"
            ),
            *[
                log1p(count_if(is_available & (age_days < lookback))).alias(
                    f"days_in_{lookback}"
                )
                for lookback in _LOOKBACK_DAYS
            ],
        )
    )


def churn_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC of the risks rounded to four decimals. AUC is null with only one class."""
    risk_bins = predictions.groupBy(F.round("risk", 4).alias("risk")).agg(
        count_if("churned").alias("churned"), count_if(~col("churned")).alias("stayed")
    )
    negatives_below = F.sum("stayed").over(Window.orderBy("risk")) - col("stayed") / 2
    pair_count = F.sum("churned").cast("double") * F.sum("stayed")
    return risk_bins.withColumn("outranked", negatives_below).agg(
        F.sum("churned").alias("churned_outlets"),
        F.sum("stayed").alias("staying_outlets"),
        try_divide(F.sum(col("churned") * col("outranked")), pair_count).alias(
            "area_under_roc"
        ),
    )

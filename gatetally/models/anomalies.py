"""Rank payments for review by anomaly score.

Each payment has a few binned features whose scores are summed, as in the histogram-based outlier score (HBOS) of
Goldstein and Dengel (2012). Ordinal features use the negative log tail probability, so a more extreme value never
scores lower. Categorical features use the log ratio of the mode's frequency to the value's frequency. The method
is unsupervised, and every score can be attributed to its features.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    greatest,
    hour,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log10,
    log2,
    map_from_entries,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions import coerce_timestamp, has_status, parse_amount
from gatetally.functions.times import seconds_between
from gatetally.operators.attribution import MANAGER, has_manager
from gatetally.operators.channels import prepare_payment_channel
from gatetally.operators.deduplication import get_latest_orders, deduplicate_accounts
from gatetally.operators.joins import null_safe_join
from gatetally.operators.ordered import count_before, with_running_aggregates
from gatetally.storage.scratch import materialize

# The features that contribute to each score component.
SIGNAL_GROUPS = {
    "amount": ("size_for_account", "share_of_order"),
    "timing": ("hour", "delay"),
    "repetition": ("repeats",),
    "history": ("standing",),
}

# Number of unit-variance pseudo-observations used to smooth each account's log-amount variance.
PRIOR_PAYMENTS = 2

_UPPER_TAIL_SIGNALS = ("repeats",)
_TWO_TAILED_SIGNALS = ("size_for_account", "share_of_order", "delay")
# Sorts below the feature value of any positive amount.
_NON_POSITIVE_SENTINEL = -(2**20)

_PAYMENT_COLUMNS = ("row_no", "order_id", "code", *MANAGER, "amount")


def score_anomalies(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return each qualifying payment's ``score``, its four components, the top component and its ``review_rank``."""
    features_df = materialize(
        _build_features(orders, payments, hierarchy, config), "payment-signals"
    )
    feature_names = [feature for group in SIGNAL_GROUPS.values() for feature in group]
    # Every feature is log-binned or low-cardinality, so all the histograms fit in one small map.
    histograms = (
        features_df.unpivot([], feature_names, "signal", "value")
        .groupBy("signal", "value")
        .count()
    )
    map_entries = histograms.select(
        struct(concat_ws("=", "signal", "value"), _surprisal()).alias("entry")
    )
    features_df = features_df.withColumn(
        "rarities", map_entries.agg(map_from_entries(collect_list("entry"))).scalar()
    )

    components = {
        f"{name}_score": sum(
            col("rarities")[concat_ws("=", lit(feature), feature)] for feature in group
        )
        for name, group in SIGNAL_GROUPS.items()
    }
    top_component = greatest(
        *[
            expr(f"struct({name}_score AS part, '{name}' AS name)")
            for name in SIGNAL_GROUPS
        ]
    )
    scored = features_df.withColumns(components).select(
        *_PAYMENT_COLUMNS,
        *components,
        sum(map(col, components)).alias("score"),
        top_component["name"].alias("main_reason"),
    )
    ranked = with_running_aggregates(
        scored, [], [desc("score"), "row_no"], ahead=count_before()
    )
    return ranked.select(*scored.columns, (col("ahead") + 1).alias("review_rank"))


def _surprisal() -> Column:
    """Score each (``signal``, ``value``) bin from the histogram counts. Null ordinal values score 0."""
    feature_window = Window.partitionBy("signal")
    count = col("count")
    non_null_count = F.sum(when(isnotnull("value"), count))
    numeric_value = col("value").try_cast("int")
    lower_tail, upper_tail = (
        try_divide(
            non_null_count.over(feature_window.orderBy(sort_key)),
            non_null_count.over(feature_window),
        )
        for sort_key in (numeric_value, numeric_value.desc())
    )
    is_ordinal = col("signal").isin(*_UPPER_TAIL_SIGNALS, *_TWO_TAILED_SIGNALS)
    return (
        when(~is_ordinal, log(F.max(count).over(feature_window) / count))
        .when(isnull("value"), 0.0)
        .when(col("signal").isin(*_UPPER_TAIL_SIGNALS), log(1 / upper_tail))
        .otherwise(log(1 / least(2 * lower_tail, 2 * upper_tail, lit(1.0))))
    )


def _build_features(
    orders: DataFrame, payments: DataFrame, hierarchy: DataFrame, config: ReportConfig
) -> DataFrame:
    order_columns = {
        "asked": parse_amount("amount"),
        "captured": has_status(config.order_status),
        "placed_at": coalesce(coerce_timestamp("added_at"), "received_at"),
    }
    latest_orders = get_latest_orders(
        orders.withColumns(order_columns), ["code", *order_columns]
    ).withColumnRenamed("request_no", "order_id")
    qualifying_payments = prepare_payment_channel(payments, config).select(
        "row_no", "order_id", "amount", "received_at"
    )
    enriched_payments = materialize(
        null_safe_join(qualifying_payments, latest_orders, ["order_id"], "left"),
        "linked-payments",
    )

    log_amount = log("amount")
    duplicate_counts = (
        enriched_payments.groupBy("order_id", "amount")
        .agg(F.count("order_id").alias("copies"))
        .filter(col("copies") > 1)
    )
    account_stats = (
        enriched_payments.filter(isnotnull("code"))
        .groupBy("code")
        .agg(
            F.count(log_amount).alias("sized"),
            F.sum(log_amount).alias("sizes"),
            F.sum(log_amount * log_amount).alias("squares"),
        )
        .join(deduplicate_accounts(hierarchy), "code", "left")
    )
    # Use leave-one-out account statistics so that a large outlier cannot mask itself by inflating the variance.
    other_count = col("sized") - isnotnull(log_amount).cast("int")
    mean = try_divide(col("sizes") - log_amount, other_count)
    sum_sq_deviations = (
        col("squares") - log_amount * log_amount - other_count * mean * mean
    )
    stddev = sqrt((sum_sq_deviations + PRIOR_PAYMENTS) / (other_count + PRIOR_PAYMENTS))
    z_score_bin = coalesce(F.round((log_amount - mean) / stddev), lit(0))
    z_score_bin = signum(z_score_bin) * ceil(4 * log2(F.abs(z_score_bin) + 1))
    delay = seconds_between("placed_at", "received_at")
    features = {
        "size_for_account": when(col("amount") > 0, z_score_bin.cast("int")).otherwise(
            _NON_POSITIVE_SENTINEL
        ),
        "share_of_order": F.round(log2(try_divide("amount", "asked"))).cast("int"),
        "hour": hour("received_at"),
        "delay": (signum(delay) * ceil(log10(F.abs(delay) + 1))).cast("int"),
        "repeats": ceil(log2(coalesce("copies", lit(1)))),
        "standing": (
            when(isnull("captured"), "no_order")
            .when(~col("captured"), "order_not_captured")
            .when(~has_manager(), "unmapped_account")
            .when(other_count == 0, "only_payment_of_account")
            .otherwise("established")
        ),
    }
    return null_safe_join(
        null_safe_join(
            enriched_payments, duplicate_counts, ["order_id", "amount"], "left"
        ),
        account_stats,
        ["code"],
        "left",
    ).select(
        *_PAYMENT_COLUMNS,
        *[value.cast("string").alias(name) for name, value in features.items()],
    )

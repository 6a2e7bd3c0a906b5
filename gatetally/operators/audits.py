"""Audit the report for dropped or duplicated amounts, and reconcile orders against payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions import coerce_amount, coerce_timestamp, has_status
from gatetally.functions.money import TOTAL_TYPE, safe_ratio, sum_measures, sum_money
from gatetally.functions.times import DAY, HOUR, MINUTE, day_of, seconds, week_of
from gatetally.operators import activity, attribution
from gatetally.operators.attribution import MANAGER, has_manager
from gatetally.operators.channels import prepare_payment_channel
from gatetally.operators.deduplication import get_latest_orders
from gatetally.operators.joins import null_safe_join
from gatetally.operators.report import is_active
from gatetally.operators.summaries import zero_fill

SETTLEMENT_DEADLINES = {"15m": 15 * MINUTE, "1h": HOUR, "1d": DAY}


def unmatched_ageing(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return unmatched amounts by reason and payment day, with their age and the cumulative backlog."""
    payment_totals = activity.sum_payments(
        payments, config, "order_id", day_of("received_at").alias("payment_day")
    )
    account_totals = (
        attribution.match_orders(
            payment_totals, orders, ["code"], config.match_null_keys
        )
        .groupBy("code", "order_found", "payment_day")
        .agg(
            F.sum("pg5_entries").alias("entries"),
            sum_money("pg5_amount").alias("amount"),
        )
    )
    attributed = attribution.match_managers(
        account_totals, hierarchy, config.match_null_keys
    )
    unmatched = attribution.unmatched_payments(
        attributed.withColumn("account_found", isnotnull("listings"))
    )
    daily_totals = (
        activity.scale_measures(unmatched, "listings", ["entries", "amount"])
        .groupBy("reason", "payment_day")
        .agg(F.sum("entries").alias("entries"), sum_money("amount").alias("amount"))
    )
    as_of_date = payments.agg(day_of(F.max("received_at"))).scalar()
    return daily_totals.select(
        "reason",
        "payment_day",
        datediff(as_of_date, "payment_day").alias("age_days"),
        "entries",
        "amount",
        F.sum("amount")
        .over(Window.partitionBy("reason").orderBy("payment_day"))
        .alias("backlog_amount"),
    )


def money_bridge(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reconcile the source amounts to the report's grand total, with one row per channel.

    ``source_amount`` plus the ``repeat_amount`` added by duplicate keys is split into four categories: no head, no
    manager, inactive managers, and the report's detail rows. ``grand_amount`` is null for an empty report.
    """
    category = (
        when(isnull("head"), "null_head")
        .when(isnull("asm"), "null_asm")
        .when(is_active(), "detail")
        .otherwise("inactive")
    )
    manager_totals = activity.manager_activity(
        orders, payments, hierarchy, config
    ).withColumn("fate", category)
    source_totals = activity.sum_orders(orders, config).unionByName(
        activity.sum_payments(payments, config), allowMissingColumns=True
    )
    totals = manager_totals.unionByName(
        source_totals.withColumn("fate", lit("source")), allowMissingColumns=True
    )
    entry_categories = ("null_head", "null_asm", "inactive", "detail")

    def reconcile_channel(
        channel: str, amount_col: str, reported_categories: Sequence[str]
    ) -> Column:
        def sum_categories(*categories: str) -> Column:
            return sum_money(amount_col, col("fate").isin(*categories))

        return struct(
            lit(channel).alias("channel"),
            sum_categories("source").alias("source_amount"),
            (sum_categories(*entry_categories) - sum_categories("source")).alias(
                "repeat_amount"
            ),
            *[
                sum_categories(name).alias(f"{name}_amount")
                for name in entry_categories
            ],
            when(
                bool_or(col("fate") == "detail"), sum_categories(*reported_categories)
            ).alias("grand_amount"),
        )

    channels = array(
        reconcile_channel(config.order_gateway, "pg2_amount", ["detail"]),
        reconcile_channel(
            config.payment_gateway, "pg5_amount", ["detail", "null_head"]
        ),
    )
    return totals.agg(channels.alias("channels")).select(inline("channels"))


def unmapped_accounts(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return accounts that have transactions but no complete hierarchy row, with the reason and affected amounts."""
    entries = activity.channel_entries(
        orders, payments, config, by=["code"], latest=["received_at"]
    )
    account_totals = entries.groupBy("code").agg(
        *sum_measures(activity.MEASURES), F.max("received_at").alias("last_received_at")
    )
    mapping_status = hierarchy.groupBy("code").agg(
        bool_or(has_manager()).alias("complete"),
        bool_or(isnotnull("head")).alias("has_head"),
    )
    reason = (
        when(isnull("has_head"), "unknown_code")
        .when(col("has_head"), "null_asm")
        .otherwise("null_head")
    )
    return (
        account_totals.filter(isnotnull("code"))
        .join(mapping_status, "code", "left")
        .filter(~col("complete").eqNullSafe(True))
        .select(
            "code",
            reason.alias("reason"),
            activity.total_entries().alias("entries"),
            "pg2_amount",
            "pg5_amount",
            "last_received_at",
        )
    )


def duplicate_keys(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return duplicate account codes and request numbers, with the extra amount each adds in isolation."""
    order_totals = activity.sum_orders(orders, config, "code")
    payment_totals = activity.sum_payments(payments, config, "order_id")
    return _summarize_duplicates(hierarchy, "code", MANAGER, order_totals).unionByName(
        _summarize_duplicates(
            orders, "request_no", ["code", "retailer"], payment_totals
        )
    )


def _summarize_duplicates(
    lookup: DataFrame, key: str, value_cols: Sequence[str], totals: DataFrame
) -> DataFrame:
    duplicates = (
        lookup.groupBy(col(key).alias("key_value"), *value_cols)
        .count()
        .groupBy("key_value")
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .filter(col("copies") > 1)
    )
    affected = null_safe_join(
        duplicates,
        totals.toDF("key_value", "affected_rows", "amount"),
        ["key_value"],
        "left",
    )
    return zero_fill(affected, ["affected_rows", "amount"]).select(
        lit(key).alias("key_name"),
        "key_value",
        "copies",
        "variants",
        "affected_rows",
        ((col("copies") - 1) * col("amount")).cast(TOTAL_TYPE).alias("extra_amount"),
    )


def _sum_payments_per_request(
    payments: DataFrame, config: ReportConfig, amount_alias: str
) -> DataFrame:
    payment_totals = activity.sum_payments(
        payments.filter(isnotnull("order_id")), config, "order_id"
    )
    return payment_totals.toDF("request_no", "payment_count", amount_alias)


def _is_due(config: ReportConfig) -> Column:
    return col("pg_type").eqNullSafe(config.payment_gateway) & has_status(
        config.order_status
    )


def order_payment_balance(
    orders: DataFrame, payments: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile amounts due and paid per request on the payment gateway, keeping unmatched rows from both sides.

    A request is due if its latest order is captured on the payment gateway.
    """
    is_due = _is_due(config)
    flagged_orders = orders.withColumns(
        {"due": is_due, "due_amount": when(is_due, coerce_amount("amount"))}
    )
    balances = (
        get_latest_orders(flagged_orders, ["due", "due_amount"])
        .join(
            _sum_payments_per_request(payments, config, "paid_amount"),
            "request_no",
            "full",
        )
        .filter(col("due") | isnotnull("payment_count"))
    )
    difference = (col("paid_amount") - col("due_amount")).cast(TOTAL_TYPE)
    outcome = (
        when(isnull("due"), "no_order")
        .when(~col("due"), "not_due")
        .when(col("payment_count") == 0, "unpaid")
        .when(difference == 0, "settled")
        .when(difference < 0, "short")
        .otherwise("over")
    )
    measures = ["due_amount", "payment_count", "paid_amount"]
    return zero_fill(balances, measures).select(
        "request_no",
        *measures,
        difference.alias("difference"),
        outcome.alias("outcome"),
    )


def double_counted_orders(
    orders: DataFrame, payments: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return requests counted in both channels. Equal totals suggest double counting."""
    order_totals = activity.sum_orders(orders, config, "request_no").withColumnRenamed(
        "pg2_entries", "order_count"
    )
    joined = order_totals.join(
        _sum_payments_per_request(payments, config, "pg5_amount"), "request_no"
    )
    return joined.withColumn("same_amount", col("pg2_amount") == col("pg5_amount"))


def settlement_speed(
    orders: DataFrame, payments: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count, per order week, the due requests whose first payment arrived within each deadline or at any time.

    Requests are due as in :func:`order_payment_balance`. Latency is measured from the order's timestamp, or from its
    arrival time if that cannot be parsed. Use the result to decide when to follow up on an unpaid request.
    """
    placed_at = when(
        _is_due(config), coalesce(coerce_timestamp("added_at"), "received_at")
    )
    due_requests = get_latest_orders(
        orders.withColumn("placed_at", placed_at), ["placed_at"]
    ).filter(isnotnull("placed_at"))
    first_payments = (
        prepare_payment_channel(payments, config)
        .groupBy("order_id")
        .agg(F.min("received_at"))
        .toDF("request_no", "paid_at")
    )
    latency = col("paid_at") - col("placed_at")
    deadline_checks = {
        f"paid_within_{name}": latency <= seconds(limit)
        for name, limit in SETTLEMENT_DEADLINES.items()
    }
    return (
        due_requests.join(first_payments, "request_no", "left")
        .groupBy(week_of("placed_at").alias("week_start"))
        .agg(
            count("*").alias("due_requests"),
            *[
                count_if(condition).alias(name)
                for name, condition in deadline_checks.items()
            ],
            count("paid_at").alias("paid_requests"),
            safe_ratio(count("paid_at"), count("*")).alias("paid_share"),
        )
    )

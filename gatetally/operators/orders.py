"""Order metrics across all gateways: capture rates, retries, failure streaks and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    get,
    greatest,
    grouping_id,
    isnotnull,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions import (
    coerce_amount,
    coerce_timestamp,
    has_status,
    normalize_status,
    parse_amount,
)
from gatetally.functions.columns import sum_count
from gatetally.functions.money import safe_ratio, sum_money
from gatetally.functions.times import (
    MINUTE,
    arrival_order,
    day_of,
    month_of,
    seconds,
    time_bucket,
)
from gatetally.operators.activity import scale_measures
from gatetally.operators.attribution import match_managers
from gatetally.operators.channels import prepare_order_channel
from gatetally.operators.ordered import (
    SLICE_COLUMN,
    count_before,
    with_running_aggregates,
)

CAPTURED, FAILED = "captured", "failed"


def typed_orders(orders: DataFrame) -> DataFrame:
    """Parse each order's amount and timestamp. ``amount_readable`` distinguishes a true zero from a parse failure."""
    return orders.select(
        "row_no",
        "request_no",
        "code",
        "retailer",
        normalize_status("status").alias("status"),
        "pg_type",
        coerce_amount("amount").alias("amount"),
        parse_amount("amount").isNotNull().alias("amount_readable"),
        coerce_timestamp("added_at").alias("added_at"),
    )


def build_success_cube(orders: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Build a cube of volume, capture rate and outlets with captured orders by gateway, head and month.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for gateway, 2 for head and 1 for month.
    """
    is_captured = has_status(CAPTURED)
    outlet = when(is_captured, col("retailer")).alias("outlet")
    per_outlet = orders.groupBy(
        "code", "pg_type", month_of("received_at").alias("month_start"), outlet
    ).agg(
        count("*").alias("order_count"),
        count_if(is_captured).alias("captured_count"),
        sum_money(coerce_amount("amount"), is_captured).alias("captured_amount"),
    )
    measures = ["order_count", "captured_count", "captured_amount"]
    dimensions = ["pg_type", "head", "month_start"]
    cube = (
        scale_measures(match_managers(per_outlet, hierarchy), "listings", measures)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            sum_count("order_count").alias("order_count"),
            sum_count("captured_count").alias("captured_count"),
            sum_money("captured_amount").alias("captured_amount"),
            count_distinct("outlet").alias("outlets"),
        )
    )
    rate = safe_ratio("captured_count", "order_count").alias("capture_rate")
    return cube.select(
        "rolled_up",
        *dimensions,
        "order_count",
        "captured_count",
        rate,
        "captured_amount",
        "outlets",
    )


def sessionize_retries(
    orders: DataFrame, max_gap_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Group attempts with the same account, outlet and amount into retry sessions, and label each session's outcome.

    Attempts in one time bucket of ``max_gap_seconds`` always share a session, so each bucket is pre-aggregated to one
    row. The window size then depends on an outlet's number of buckets rather than its number of attempts.
    """
    retry_keys = ["code", "retailer", "amount"]
    attempts = orders.withColumns(
        {"amount": parse_amount("amount"), "added_at": coerce_timestamp("added_at")}
    )
    attempt = struct("added_at", "row_no", has_status(CAPTURED).alias("captured"))
    buckets = (
        attempts.filter(isnotnull("code"))
        .groupBy(*retry_keys, time_bucket("added_at", max_gap_seconds).alias("period"))
        .agg(
            F.min(attempt).alias("first"),
            F.max("added_at").alias("ended_at"),
            count_if(isnotnull("amount") & isnotnull("added_at")).alias("attempts"),
            bool_or(has_status(CAPTURED)).alias("captured"),
        )
        # Drop unparseable attempts after aggregating, because a row-level filter would parse each row twice.
        .filter(col("attempts") > 0)
    )
    retry_window = Window.partitionBy(*retry_keys).orderBy("period")
    exceeds_gap = col("first.added_at") - lag("ended_at").over(retry_window) > seconds(
        max_gap_seconds
    )
    sessionized = buckets.withColumn("pause", exceeds_gap).withColumn(
        "session", count_if("pause").over(retry_window)
    )
    sessions = sessionized.groupBy(*retry_keys, "session").agg(
        F.min("first").alias("first"),
        F.max("ended_at").alias("ended_at"),
        F.sum("attempts").alias("attempts"),
        bool_or("captured").alias("captured"),
    )
    outcome = (
        when(col("first.captured"), "first_try")
        .when(col("captured"), "recovered")
        .otherwise("lost")
    )
    return sessions.select(
        col("first.row_no").alias("first_row_no"),
        *retry_keys,
        col("first.added_at").alias("started_at"),
        "ended_at",
        "attempts",
        outcome.alias("outcome"),
    )


def find_failure_streaks(outcomes: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failed orders per account, in arrival order.

    ``outcomes`` must have ``code``, ``received_at``, ``row_no`` and the boolean ``failed``. Each streak is identified
    by the number of non-failed orders after it (gaps and islands), which is 0 for a streak that is still open.
    """
    newest_first = [desc("received_at"), desc("row_no")]
    failures = with_running_aggregates(
        outcomes, ["code"], newest_first, streak=count_before(~col("failed"))
    ).filter("failed")
    # The order that triggers the alert is among the streak's first min_failures in some slice, so collect only those.
    row_num = row_number().over(
        Window.partitionBy(SLICE_COLUMN, "code", "streak").orderBy(
            "received_at", "row_no"
        )
    )
    streaks = (
        failures.withColumn("opening", when(row_num <= min_failures, arrival_order()))
        .groupBy("code", "streak")
        .agg(
            sort_array(collect_list("opening")).alias("opening"),
            F.max("received_at").alias("last_failed_at"),
            count("*").alias("failures"),
        )
    )
    return streaks.filter(col("failures") >= min_failures).select(
        get("opening", 0)["row_no"].alias("first_row_no"),
        "code",
        get("opening", 0)["received_at"].alias("first_failed_at"),
        get("opening", min_failures - 1)["received_at"].alias("alerted_at"),
        "last_failed_at",
        "failures",
        (col("streak") == 0).alias("still_open"),
    )


def restate_late_orders(
    orders: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the cumulative and outstanding captured amounts for each order day, by days of arrival delay."""
    dated_orders = prepare_order_channel(orders, config).withColumn(
        "order_day", day_of(coerce_timestamp("added_at"))
    )
    days_late = greatest(datediff(day_of("received_at"), "order_day"), lit(0)).alias(
        "days_late"
    )
    arrivals = (
        dated_orders.groupBy("order_day", days_late)
        .agg(
            count("order_day").alias("order_count"), sum_money("amount").alias("amount")
        )
        .filter(col("order_count") > 0)
    )
    day_window = Window.partitionBy("order_day")
    running_total = F.sum("amount").over(day_window.orderBy("days_late"))
    return arrivals.withColumns(
        {
            "known_amount": running_total,
            "outstanding_amount": F.sum("amount").over(day_window) - running_total,
        }
    )

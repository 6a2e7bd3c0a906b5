"""Select transactions for manual review using outlier detection and audit sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions.money import sum_money, total_amount
from gatetally.operators.activity import total_entries, channel_entries, sum_activity
from gatetally.operators.channels import prepare_order_channel, prepare_payment_channel
from gatetally.operators.joins import null_safe_join, repeat_rows_distributed
from gatetally.operators.ordered import (
    exact_quantiles,
    sum_before,
    with_running_aggregates,
)
from gatetally.storage.scratch import materialize


def amount_outliers(
    orders: DataFrame,
    payments: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    min_entries: int = 20,
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Return entries more than ``iqr_multiplier`` interquartile ranges above their account's upper quartile.

    Quartiles are exact and cover the positive amounts of both channels, for accounts with ``min_entries`` or more.
    """
    entries = channel_entries(
        orders,
        payments,
        config,
        by=["code"],
        own={"amount": col("amount")},
        merge_orders=True,
    )
    counts = sum_activity(
        entries.filter("code IS NOT NULL AND amount > 0"), "code", "amount"
    )
    counts = counts.withColumn("entries", total_entries())
    quartiles = exact_quantiles(
        counts, ["code"], "amount", "entries", q1=25, q3=75, largest=100
    )
    upper_fence = col("q3") + iqr_multiplier * (col("q3") - col("q1"))
    flagged_accounts = quartiles.filter(
        (col("entries") >= min_entries) & (col("largest") > upper_fence)
    )
    flagged_accounts = materialize(
        flagged_accounts.select("code", "q1", "q3"), "account-quartiles"
    )

    request_counts = (
        null_safe_join(orders, flagged_accounts, ["code"])
        .groupBy(expr("request_no AS order_id"), *flagged_accounts.columns)
        .count()
    )
    if not config.match_null_keys:
        request_counts = request_counts.filter(isnotnull("order_id"))
    payment_outliers = null_safe_join(
        prepare_payment_channel(payments, config), request_counts, ["order_id"]
    ).filter(col("amount") > upper_fence)
    order_outliers = null_safe_join(
        prepare_order_channel(orders, config), flagged_accounts, ["code"]
    ).filter(col("amount") > upper_fence)
    columns = [col("row_no").alias("source_row_no"), "code", "amount", "q1", "q3"]
    payment_outliers = repeat_rows_distributed(
        payment_outliers.select(
            lit(config.payment_gateway).alias("channel"), *columns, "count"
        ),
        "count",
    )
    return order_outliers.select(
        lit(config.order_gateway).alias("channel"), *columns
    ).unionByName(payment_outliers)


def select_audit_sample(
    payments: DataFrame, config: ReportConfig = DEFAULT_CONFIG, num_points: int = 200
) -> DataFrame:
    """Select a monetary-unit sample: the payments at ``num_points`` evenly spaced points in the running total.

    Selection is deterministic and weighted by amount, so a large payment may be hit several times.
    """
    population = (
        prepare_payment_channel(payments, config)
        .filter(col("amount") > 0)
        .select("row_no", "order_id", "amount")
    )
    running_totals = with_running_aggregates(
        population, [], ["row_no"], before=sum_before("amount")
    ).withColumns(
        {
            "cumulative_amount": total_amount("before", "amount"),
            "total": population.agg(sum_money("amount")).scalar(),
        }
    )

    def count_points_up_to(amount_col: str) -> Column:
        # Point k lies at (2k - 1) * total / (2 * num_points). Solve for k by integer division to avoid rounding error.
        return expr(f"({2 * num_points} * {amount_col} + total) div (2 * total)")

    hits = (
        count_points_up_to("cumulative_amount") - count_points_up_to("before")
    ).cast("int")
    return running_totals.select(
        *population.columns, "cumulative_amount", hits.alias("hits")
    ).filter(col("hits") > 0)

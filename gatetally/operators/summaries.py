"""The six manager-level measures: amount and distinct outlet count for each channel and for both combined.

An *outlet* is one distinct ``retailer`` value. A transaction without one adds to amounts but not to outlet counts.
:func:`summarize_outlets` computes all six measures in one aggregation. The other functions compute them separately
from attributed transactions, for reports with other channels or keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count_distinct, expr, lit

from gatetally.functions.money import sum_money
from gatetally.operators.attribution import MANAGER

REPORT_MEASURES = (
    "pg2_amount",
    "pg2_outlets",
    "pg5_amount",
    "pg5_outlets",
    "total_amount",
    "total_outlets",
)


def summarize_outlets(
    outlet_activity: DataFrame, keys: Sequence[str] = MANAGER
) -> DataFrame:
    """Compute the six measures per ``keys``, including null keys, from activity with one row per keys and ``retailer``."""
    return outlet_activity.groupBy(*keys).agg(
        expr("sum(pg2_amount) AS pg2_amount"),
        expr("count(retailer) FILTER (WHERE pg2_entries > 0) AS pg2_outlets"),
        expr("sum(pg5_amount) AS pg5_amount"),
        expr("count(retailer) FILTER (WHERE pg5_entries > 0) AS pg5_outlets"),
        expr("sum(pg2_amount) + sum(pg5_amount) AS total_amount"),
        expr("count(retailer) AS total_outlets"),
    )


def summarize_channel(
    attributed_df: DataFrame, prefix: str, keys: Sequence[str] = MANAGER
) -> DataFrame:
    """Compute ``<prefix>_amount`` and ``<prefix>_outlets`` per ``keys``, dropping rows with a null key."""
    measures = sum_money("amount").alias(f"{prefix}_amount"), count_distinct(
        "retailer"
    ).alias(f"{prefix}_outlets")
    return attributed_df.dropna(subset=list(keys)).groupBy(*keys).agg(*measures)


def summarize_orders(
    attributed_orders: DataFrame, keys: Sequence[str] = MANAGER
) -> DataFrame:
    """Compute the order channel's amount and distinct outlet count per ``keys``."""
    return summarize_channel(attributed_orders, "pg2", keys)


def summarize_payments(
    attributed_payments: DataFrame, keys: Sequence[str] = MANAGER
) -> DataFrame:
    """Compute the payment channel's amount and distinct outlet count per ``keys``."""
    return summarize_channel(attributed_payments, "pg5", keys)


def union_outlets(
    orders: DataFrame, payments: DataFrame, keys: Sequence[str] = MANAGER
) -> DataFrame:
    """Union the keys and outlets of both channels, dropping rows with nulls and keeping duplicates."""
    return (
        orders.select(*keys, "retailer")
        .unionByName(payments.select(*keys, "retailer"))
        .dropna()
    )


def count_combined_outlets(
    outlets: DataFrame, keys: Sequence[str] = MANAGER
) -> DataFrame:
    """Compute ``total_outlets`` per ``keys``; an outlet that uses both channels counts once."""
    return outlets.groupBy(*keys).agg(count_distinct("retailer").alias("total_outlets"))


def zero_fill(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace the nulls that an outer join leaves in ``measures`` with zero."""
    return df.withColumns({name: coalesce(name, lit(0)) for name in measures})


def _get_measure_columns(summary: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in summary.columns if name not in keys]


def combine_channels(
    pg2_summary: DataFrame, pg5_summary: DataFrame, keys: Sequence[str] = MANAGER
) -> DataFrame:
    """Full outer join two channel summaries, filling in zeros where a group uses only one channel."""
    combined = pg2_summary.join(pg5_summary, list(keys), "full")
    return zero_fill(combined, _get_measure_columns(combined, keys))


def attach_outlet_count(
    summary: DataFrame, counts: DataFrame, keys: Sequence[str] = MANAGER
) -> DataFrame:
    """Left join the outlet count across both channels, defaulting to zero for groups with no outlets."""
    return zero_fill(
        summary.join(counts, list(keys), "left"), _get_measure_columns(counts, keys)
    )


def manager_roster(hierarchy: DataFrame, keys: Sequence[str] = MANAGER) -> DataFrame:
    """Return the distinct managers in the hierarchy, excluding those with a null key."""
    return hierarchy.select(*keys).dropna().distinct()


def densify_roster(
    roster: DataFrame, summary: DataFrame, keys: Sequence[str] = MANAGER
) -> DataFrame:
    """Return one summary row per manager on the roster, with zeros for those with no activity."""
    return zero_fill(
        roster.join(summary, list(keys), "left"), _get_measure_columns(summary, keys)
    )


def sum_unmatched_amount(unmatched_payments: DataFrame) -> DataFrame:
    """Sum payments not matched to a head into one ``unmatched_amount`` row, which is zero if there are none."""
    return unmatched_payments.agg(sum_money("amount").alias("unmatched_amount"))

"""Attribute individual transactions to their account, outlet and manager.

Payments join to accounts through orders, and accounts join to managers through the hierarchy. Neither join key is
unique in the exports: duplicate keys fan out the transaction, and unmatched keys produce nulls. Jobs that need only
totals use :mod:`gatetally.operators.activity`, which computes the same figures without the row-level fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.operators.channels import prepare_order_channel, prepare_payment_channel
from gatetally.operators.joins import (
    null_safe_join,
    lookup_join,
    repeat_rows,
    salted_left_join,
)

MANAGER = ("head", "asm")

# Columns that locate an order in the exports. Tables that number their rows across all files have only row_no.
ORDER_POSITION = ("sheet_id", "file_id", "row_no")


def has_manager() -> Column:
    """Return a condition that is true when both levels of the sales hierarchy are non-null."""
    return expr("head IS NOT NULL AND asm IS NOT NULL")


def match_orders(
    payments: DataFrame,
    orders: DataFrame,
    columns: Sequence[str],
    match_null_keys: bool = True,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Left join payments to orders on request number, adding ``columns`` regardless of order status or gateway.

    Also adds ``order_found``. The ``scope`` columns are part of the join key.
    """
    if not match_null_keys:
        orders = orders.filter(isnotnull("request_no"))
    id_cols = [
        name for name in ORDER_POSITION if name in orders.columns
    ] or orders.columns
    lookup = orders.selectExpr(
        *scope,
        "request_no AS order_id",
        *columns,
        f"xxhash64({', '.join(id_cols)}) AS _id",
    )
    # Payments that still have a row number have not been aggregated, so they may be skewed too.
    payment_id_col = "row_no" if "row_no" in payments.columns else None
    return salted_left_join(
        payments, lookup, [*scope, "order_id"], "order_found", "_id", payment_id_col
    ).drop("_id")


def match_managers(
    df: DataFrame,
    hierarchy: DataFrame,
    match_null_keys: bool = True,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Left join aggregated rows to each distinct ``head`` and ``asm`` mapped to their ``code``.

    ``listings`` is the number of hierarchy rows with that mapping, or null if the code is not in the hierarchy. The
    hierarchy grows with the number of accounts, so Spark decides from its size whether to broadcast it.
    """
    return null_safe_join(
        df, _count_listings(hierarchy, match_null_keys, scope), [*scope, "code"], "left"
    )


def _count_listings(
    hierarchy: DataFrame, match_null_keys: bool, scope: Sequence[str] = ()
) -> DataFrame:
    if not match_null_keys:
        hierarchy = hierarchy.filter(isnotnull("code"))
    return hierarchy.groupBy(*scope, "code", *MANAGER).agg(count("*").alias("listings"))


def attribute_to_managers(
    transactions: DataFrame, hierarchy: DataFrame, match_null_keys: bool = True
) -> DataFrame:
    """Left join transactions to the hierarchy on ``code``, adding ``head``, ``asm`` and ``account_found``.

    A transaction appears once per matching hierarchy row. The input is unaggregated and may be skewed by account.
    """
    joined = lookup_join(
        transactions, _count_listings(hierarchy, match_null_keys), ["code"]
    )
    return repeat_rows(
        joined.withColumn("account_found", isnotnull("listings")), "listings"
    )


def attribute_orders(
    orders: DataFrame, hierarchy: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return qualifying orders with their head and manager."""
    return attribute_to_managers(
        prepare_order_channel(orders, config), hierarchy, config.match_null_keys
    )


def link_payments(
    payments: DataFrame, orders: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return qualifying payments with the ``order_row_no``, ``code`` and ``retailer`` of each matching order."""
    numbered_orders = orders.withColumn("order_row_no", col("row_no"))
    columns = ["order_row_no", "code", "retailer"]
    return match_orders(
        prepare_payment_channel(payments, config),
        numbered_orders,
        columns,
        config.match_null_keys,
    )


def attribute_payments(
    linked_payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Add the head and manager to linked payments. Those without an order can match hierarchy rows with a null code."""
    return attribute_to_managers(linked_payments, hierarchy, config.match_null_keys)


def filter_mapped_rows(attributed: DataFrame) -> DataFrame:
    """Keep rows mapped to a head, with or without a manager."""
    return attributed.filter(isnotnull("head"))


def unmatched_payments(attributed: DataFrame) -> DataFrame:
    """Return attributed payments that have no head, with a ``reason`` identifying the failed lookup."""
    reason = (
        when(~col("order_found"), "no_order")
        .when(~col("account_found"), "unknown_code")
        .otherwise("null_head")
    )
    return attributed.filter(isnull("head")).withColumn("reason", reason)


def ledger_entries(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Union both channels into a ledger with one row for each time the report counts a transaction."""
    columns = [
        col("row_no").alias("source_row_no"),
        "received_at",
        "code",
        "retailer",
        "amount",
    ]
    order_entries = prepare_order_channel(orders, config).select(
        lit(config.order_gateway).alias("channel"), *columns
    )
    payment_entries = link_payments(payments, orders, config).select(
        lit(config.payment_gateway).alias("channel"), *columns
    )
    return attribute_to_managers(
        order_entries.unionByName(payment_entries), hierarchy, config.match_null_keys
    ).drop("account_found")

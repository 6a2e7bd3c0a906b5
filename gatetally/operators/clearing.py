"""Second-pass reconciliation: match payments that have no order to requests that have no payment."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions import has_status, parse_amount
from gatetally.functions.times import HOUR, to_calendar_seconds
from gatetally.operators.channels import filter_qualifying_payments
from gatetally.operators.deduplication import get_latest_orders
from gatetally.operators.joins import null_safe_join
from gatetally.operators.orphans import normalize_id
from gatetally.operators.pairing import pair_closest
from gatetally.storage.scratch import materialize

_MICROSECONDS_PER_SECOND = 10**6


class ClearingResult(NamedTuple):
    """The orphan ``payments`` and unpaid ``requests`` considered for matching, and the resulting ``pairs``."""

    payments: DataFrame
    requests: DataFrame
    pairs: DataFrame


def clear_payments(
    payments: DataFrame,
    orders: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    tolerance_seconds: int = HOUR,
) -> ClearingResult:
    """Match orphan payments one-to-one with unpaid requests that have the same valid amount.

    A request is represented by its latest order. Pairs are matched first on normalized id (``match_rule`` "id"),
    then on arrival times within ``tolerance_seconds`` of each other ("time"). Each rule prefers the smallest time
    difference, breaking ties by the lower payment row number, then the lower order row number.
    """
    qualifying_payments = filter_qualifying_payments(payments, config)
    is_due = (col("pg_type") == config.payment_gateway) & has_status(
        config.order_status
    )
    latest_orders = get_latest_orders(
        orders.withColumn("due", is_due), ["row_no", "due", "amount", "received_at"]
    )
    order_ids = orders.select(col("request_no").alias("order_id")).dropna().distinct()
    paid_requests = qualifying_payments.select(
        col("order_id").alias("request_no")
    ).distinct()

    match_cols = parse_amount("amount").alias("amount"), "received_at"
    orphans = null_safe_join(
        qualifying_payments, order_ids, ["order_id"], "left_anti"
    ).select("row_no", "order_id", *match_cols)
    unpaid = latest_orders.filter("due").join(paid_requests, "request_no", "left_anti")
    unpaid = unpaid.select(
        col("row_no").alias("order_row_no"), "request_no", *match_cols
    )
    orphans = materialize(orphans, "loose-payments")
    unpaid = materialize(unpaid, "unpaid-requests")

    candidates = _to_pairing_items(orphans, "row_no", "order_id", True).union(
        _to_pairing_items(unpaid, "order_row_no", "request_no", False)
    )
    id_matches = pair_closest(
        candidates.filter("cleaned != ''").withColumn(
            "key", struct("amount", "cleaned")
        )
    )
    matched_rows = id_matches.selectExpr(
        "stack(2, true, left_id, false, right_id) AS (is_left, id)"
    )
    remaining = candidates.join(
        matched_rows, ["is_left", "id"], "left_anti"
    ).withColumn("key", col("amount"))
    time_matches = pair_closest(remaining, tolerance_seconds * _MICROSECONDS_PER_SECOND)

    pairs = id_matches.selectExpr("*", "'id'").union(
        time_matches.selectExpr("*", "'time'")
    )
    pairs = pairs.toDF("row_no", "order_row_no", "match_rule").join(
        unpaid, "order_row_no"
    )
    return ClearingResult(
        orphans, unpaid, pairs.select("row_no", "request_no", "match_rule")
    )


def _to_pairing_items(
    df: DataFrame, row_id_col: str, reference_col: str, is_payment: bool
) -> DataFrame:
    return df.filter(isnotnull("amount")).select(
        lit(is_payment).alias("is_left"),
        col(row_id_col).alias("id"),
        _to_microseconds("received_at").alias("time"),
        "amount",
        normalize_id(reference_col).alias("cleaned"),
    )


def _to_microseconds(timestamp_col: str) -> Column:
    return (to_calendar_seconds(timestamp_col) * _MICROSECONDS_PER_SECOND).cast("long")

"""Audit plans that reconcile report discrepancies and list exceptions for follow-up."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.operators import (
    audits,
    clearing,
    deduplication,
    orphans,
    screening,
    sketches,
    spelling,
)
from gatetally.operators.summaries import zero_fill
from gatetally.sinks.tables import overwrite_table
from gatetally.sources.tables import Tables
from gatetally.storage.scratch import resolve_output_dir


def unmatched_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unmatched payment amounts by reason and age."""
    return audits.unmatched_ageing(*Tables(spark, data_dir).report_inputs)


def money_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile export totals to report totals per channel, itemizing each adjustment."""
    return audits.money_bridge(*Tables(spark, data_dir).report_inputs)


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts that have transactions but a missing or incomplete hierarchy mapping."""
    return audits.unmapped_accounts(*Tables(spark, data_dir).report_inputs)


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys and the extra amount each adds through join fan-out."""
    return audits.duplicate_keys(*Tables(spark, data_dir).report_inputs)


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted payments with the same order ID and amount as an earlier one."""
    return deduplication.duplicate_payments(Tables(spark, data_dir).payments)


def order_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the amount due with the amount paid for each payment-channel request."""
    return audits.order_payment_balance(*Tables(spark, data_dir).transactions)


def double_counted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that the report counts in both channels."""
    return audits.double_counted_orders(*Tables(spark, data_dir).transactions)


def settlement_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time to first payment by request week."""
    return audits.settlement_speed(*Tables(spark, data_dir).transactions)


def near_miss_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize amounts excluded from the report only because of a malformed gateway, status or amount."""
    return spelling.find_near_misses(*Tables(spark, data_dir).transactions)


def split_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find managers whose totals are split across report rows by name variants in the hierarchy."""
    return spelling.find_manager_name_variants(*Tables(spark, data_dir).report_inputs)


def orphan_payment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match payments with mistyped or reformatted order IDs to candidate orders."""
    tables = Tables(spark, data_dir)
    return orphans.find_orphan_candidates(tables.payments, tables.orders)


def clear_unmatched_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match orphan payments to unpaid requests, then write the pairs and the open items on both sides."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "clearing")
    orphan_payments, unpaid_requests, pairs = clearing.clear_payments(
        tables.payments, tables.orders
    )
    pairs = overwrite_table(pairs, f"{output_path}/pairs")
    overwrite_table(
        orphan_payments.join(pairs, "row_no", "left_anti"),
        f"{output_path}/open_payments",
    )
    overwrite_table(
        unpaid_requests.join(pairs, "request_no", "left_anti"),
        f"{output_path}/open_requests",
    )
    return zero_fill(orphan_payments.drop("received_at"), ["amount"]).join(
        pairs, "row_no", "left"
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and payments whose amounts are high outliers for their account."""
    return screening.amount_outliers(*Tables(spark, data_dir).transactions)


def payment_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a deterministic sample of payments using monetary unit sampling."""
    return screening.select_audit_sample(Tables(spark, data_dir).payments)


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, outlets and order IDs that occur in at least 1% of their feed's rows, such as placeholders."""
    tables = Tables(spark, data_dir)
    order_heavy_hitters = sketches.find_heavy_hitters(
        tables.orders, ["code", "retailer"]
    )
    return order_heavy_hitters.unionByName(
        sketches.find_heavy_hitters(tables.payments, ["order_id"])
    )

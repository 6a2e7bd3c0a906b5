"""Transaction-level plans with account and manager attribution, for tracing report figures to source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from gatetally.functions.times import day_of
from gatetally.incremental.ledger import Ledger
from gatetally.incremental.order_state import OrderState
from gatetally.operators import attribution
from gatetally.operators.attribution import MANAGER
from gatetally.sinks.tables import overwrite_table
from gatetally.sources.tables import Tables
from gatetally.storage.scratch import resolve_output_dir
from gatetally.storage.store import Store


def _get_linked_payments(tables: Tables) -> DataFrame:
    return attribution.link_payments(tables.payments, tables.orders).withColumnRenamed(
        "row_no", "payment_row_no"
    )


def attribute_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each captured order in the order channel to its head and manager."""
    tables = Tables(spark, data_dir)
    return attribution.attribute_orders(tables.orders, tables.hierarchy).select(
        "row_no",
        "request_no",
        "code",
        "retailer",
        "amount",
        *MANAGER,
        isnotnull("head").alias("mapped"),
    )


def link_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accepted payments in the payment channel to their orders to add the account and outlet."""
    linked_df = _get_linked_payments(Tables(spark, data_dir))
    return linked_df.select(
        "payment_row_no", "order_row_no", "order_id", "code", "retailer", "amount"
    )


def attribute_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each linked payment to its head and manager."""
    tables = Tables(spark, data_dir)
    attributed_df = attribution.attribute_payments(
        _get_linked_payments(tables), tables.hierarchy
    )
    return attributed_df.select(
        "payment_row_no",
        "order_row_no",
        "order_id",
        "code",
        "retailer",
        "amount",
        *MANAGER,
    )


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted payments that cannot be attributed to a head, with the reason."""
    tables = Tables(spark, data_dir)
    unmatched_df = attribution.unmatched_payments(
        attribution.attribute_payments(_get_linked_payments(tables), tables.hierarchy)
    )
    return unmatched_df.select(
        "payment_row_no",
        "order_id",
        "order_row_no",
        "code",
        "retailer",
        "amount",
        "reason",
    )


def flag_unmatched_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the exceptions table with the unmatched payments for follow-up."""
    return overwrite_table(
        unmatched_payments(spark, data_dir),
        f"{resolve_output_dir(spark, output_dir, 'flags')}/exceptions",
    )


def attributed_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the date-partitioned ledger with one row per entry from both channels, including unmapped entries."""
    entries = attribution.ledger_entries(*Tables(spark, data_dir).report_inputs).select(
        "channel",
        "source_row_no",
        day_of("received_at").alias("entry_day"),
        "code",
        "retailer",
        *MANAGER,
        "amount",
    )
    return overwrite_table(
        entries,
        f"{resolve_output_dir(spark, output_dir, 'ledger')}/ledger",
        by_date="entry_day",
    )


def incremental_ledger_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge monthly batches into a stored ledger and return each manager's totals as of each month."""
    tables = Tables(spark, data_dir)
    ledger = Ledger(
        Store(spark, resolve_output_dir(spark, output_dir, "ledger")), tables.hierarchy
    )
    ledger.merge(*tables.transactions)
    return ledger.totals()


def order_state_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the order exports into a table with one current row per request."""
    state = OrderState(spark, resolve_output_dir(spark, output_dir, "order-state"))
    state.merge(Tables(spark, data_dir).orders)
    return state.current()

"""Maintain the latest row per request from overlapping exports with duplicate and updated orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    struct,
    when,
)

from gatetally.functions import coerce_amount
from gatetally.incremental.applied import AppliedRows
from gatetally.sources.feeds import ORDERS
from gatetally.storage.key_ranges import build_key_range_filter
from gatetally.storage.scratch import scratch_scope
from gatetally.storage.store import Store, Table

CURRENT = Table(
    "current_orders",
    "request_no string, row_no bigint, code string, retailer string, status string, pg_type string, "
    "amount decimal(20,4), received_at timestamp_ntz, first_received_at timestamp_ntz, versions bigint",
    key=("request_no",),
)
QUARANTINE = Table(
    "quarantine",
    "row_no bigint, code string, retailer string, status string, pg_type string, amount string, added_at string, "
    "source_file string, received_at timestamp_ntz",
)

# Field order matters: when compared as structs, the more recent order is greater.
_ORDER_COLUMNS = (
    "received_at",
    "row_no",
    "code",
    "retailer",
    "status",
    "pg_type",
    "amount",
)
_QUARANTINE_ONLY_COLUMNS = ("added_at", "source_file")


class OrderState:
    """Stores the current state of each request. Merges are idempotent and accept partial exports in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder)
        self._applied = AppliedRows(self._store, ORDERS)

    def current(self) -> DataFrame:
        """Return each request's latest order, first arrival time and number of ``versions`` received."""
        return self._store.read(CURRENT)

    def quarantine(self) -> DataFrame:
        """Return the orders quarantined for having a null request number."""
        return self._store.read(QUARANTINE)

    def merge(self, orders: DataFrame) -> None:
        """Upsert the rows not yet merged, with one commit per arrival month."""
        # Pending rows are materialized, so null out the quarantine-only columns on rows that won't be quarantined.
        orders = orders.withColumns(
            {
                name: when(isnull("request_no"), col(name))
                for name in _QUARANTINE_ONLY_COLUMNS
            }
        )
        merged_months = self._applied.months()
        with scratch_scope(self._store.spark):
            for month, batch in self._applied.pending(orders).items():
                self._upsert(
                    f"rows of {month:%Y-%m}",
                    batch,
                    on_time=all(month > m for m in merged_months),
                )

    def _upsert(self, label: str, orders: DataFrame, on_time: bool) -> None:
        order = struct(*_ORDER_COLUMNS)
        updates = (
            orders.filter(isnotnull("request_no"))
            .withColumn("amount", coerce_amount("amount"))
            .groupBy("request_no")
            .agg(
                F.max(order).alias("new"),
                F.min("received_at").alias("new_since"),
                count("*").alias("new_versions"),
            )
        )
        stored = self.current().filter(
            build_key_range_filter(self._store, orders, "request_no")
        )
        # On-time orders are newer than every stored order, so the stored order columns can be pruned from the scan.
        latest = col("new") if on_time else greatest("new", order)
        # Both sides are already partitioned by request, so the join adds no shuffle.
        merged = updates.join(stored, "request_no", "left").select(
            "request_no",
            latest.alias("latest"),
            least("new_since", "first_received_at").alias("first_received_at"),
            expr("new_versions + coalesce(versions, 0) AS versions"),
        )
        with self._store.commit(label) as commit:
            commit.add(
                CURRENT,
                merged.select(
                    "request_no", "latest.*", "first_received_at", "versions"
                ),
            )
            commit.add(QUARANTINE, orders.filter(isnull("request_no")))
            self._applied.record(commit, orders)

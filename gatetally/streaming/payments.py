"""Streaming jobs that deduplicate payments and match them to orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions.times import DAY, HOUR, day_of, seconds, time_bucket
from gatetally.operators.channels import prepare_payment_channel
from gatetally.sources.tables import get_schema_ddl
from gatetally.storage.store import Commit, Table
from gatetally.streaming.job import StreamJob, union_feeds, split_feeds

DISTINCT_PAYMENTS = Table(
    "distinct_payments",
    "order_id string, status string, amount string, pg_type string, row_no bigint, received_at timestamp_ntz",
)
QUARANTINED_PAYMENTS = Table("quarantine", get_schema_ddl("payments"))

_PAYMENT_SCHEMA = "payment_row_no bigint, order_id string, amount decimal(20,4), paid_at timestamp_ntz"
SEEN_PAYMENTS = Table("payments", f"{_PAYMENT_SCHEMA}, day date")
SEEN_ORDERS = Table(
    "orders",
    "order_row_no bigint, order_id string, code string, retailer string, ordered_at timestamp_ntz, day date",
)
MATCHES = Table(
    "matches",
    "payment_row_no bigint, order_row_no bigint, order_id string, code string, retailer string, amount decimal(20,4)",
)
PENDING_PAYMENTS = Table("waiting", f"{_PAYMENT_SCHEMA}, overdue boolean")
ALERTS = Table("alerts", _PAYMENT_SCHEMA, key=("payment_row_no",))

# Match window: how long before or after a payment its order may arrive.
ORDER_BEFORE_SECONDS = 7 * DAY
ORDER_AFTER_SECONDS = HOUR


class PaymentDedup(StreamJob):
    """Deduplicates payments with no time limit and quarantines those without an order id.

    Seen payments are tracked in Spark's state store. An aggregation is used instead of ``dropDuplicates``, which
    would shuffle all duplicates of a hot placeholder key to one task before dropping any.
    """

    output_mode = "update"

    def transform(self, payments: DataFrame) -> DataFrame:
        # Payments without an order id are never duplicates, so each gets a unique grouping key.
        fallback_key = when(isnull("order_id"), struct("row_no", "source_file")).alias(
            "unidentified"
        )
        return (
            payments.withColumn("batch_time", current_timestamp())
            .groupBy("order_id", "status", "amount", "pg_type", fallback_key)
            .agg(
                F.min("row_no").alias("row_no"),
                min_by("received_at", "row_no").alias("received_at"),
                (F.min("batch_time") == F.max("batch_time")).alias(
                    "only_in_this_batch"
                ),
            )
        )

    def apply(self, commit: Commit, batch: DataFrame) -> None:
        new_payments = (
            batch.filter("only_in_this_batch")
            .select("*", "unidentified.source_file")
            .persist()
        )
        try:
            commit.add(DISTINCT_PAYMENTS, new_payments.filter(isnotnull("order_id")))
            commit.add(QUARANTINED_PAYMENTS, new_payments.filter(isnull("order_id")))
        finally:
            new_payments.unpersist()

    def result(self) -> DataFrame:
        return self.store.read(DISTINCT_PAYMENTS)


class PaymentMatching(StreamJob):
    """Matches each qualifying payment to its orders and raises an alert if none arrives within an hour.

    Each pair is written once, by the micro-batch that contains its later record. An unmatched payment stays pending
    until event time is an hour past it. If an order inside the match window is delivered after that, the alert is
    retracted. Spark's stream-stream join would drop that order as late data and would not emit the final alerts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: ReportConfig = DEFAULT_CONFIG
    ):
        super().__init__(spark, folder)
        self._config = config

    def transform(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        keyed_orders = orders.filter(isnotnull("request_no")).withColumnRenamed(
            "request_no", "order_id"
        )
        return union_feeds(
            keyed_orders.select(
                "row_no", "order_id", "code", "retailer", "received_at"
            ),
            prepare_payment_channel(payments, self._config).select(
                "row_no", "order_id", "amount", "received_at"
            ),
        ).withColumn("day", day_of("received_at"))

    def apply(self, commit: Commit, batch: DataFrame) -> None:
        orders, payments = split_feeds(batch)
        orders = orders.withColumnsRenamed(
            {"row_no": "order_row_no", "received_at": "ordered_at"}
        )
        payments = payments.withColumnsRenamed(
            {"row_no": "payment_row_no", "received_at": "paid_at"}
        )
        orders = commit.add(SEEN_ORDERS, orders)
        payments = commit.add(SEEN_PAYMENTS, payments)

        # Collect the timestamps as strings to avoid time zone conversion in Python.
        time_bounds = batch.agg(
            F.min("received_at").cast("string"), F.max("received_at").cast("string")
        ).first()
        min_time, max_time = (lit(time).cast("timestamp_ntz") for time in time_bounds)
        margin = seconds(max(ORDER_BEFORE_SECONDS, ORDER_AFTER_SECONDS))
        day_filter = col("day").between(
            day_of(min_time - margin), day_of(max_time + margin)
        )
        pairs = _join_payments_to_orders(
            payments,
            self.store.read(SEEN_ORDERS).filter(day_filter).unionByName(orders),
        )
        pairs = pairs.unionByName(
            _join_payments_to_orders(
                self.store.read(SEEN_PAYMENTS).filter(day_filter), orders
            )
        )
        matched = commit.add(MATCHES, pairs).select("payment_row_no").distinct()

        unmatched = (
            self._waiting()
            .unionByName(payments.drop("day"))
            .join(matched, "payment_row_no", "left_anti")
        )
        is_overdue = coalesce(
            col("paid_at") + seconds(ORDER_AFTER_SECONDS) < max_time, lit(False)
        )
        unmatched = commit.replace(
            PENDING_PAYMENTS, unmatched.withColumn("overdue", is_overdue)
        )
        retracted_alerts = self.store.read(ALERTS).join(
            matched, "payment_row_no", "left_semi"
        )
        commit.add(ALERTS, unmatched.filter("overdue"), delete=retracted_alerts)

    def finish(self) -> None:
        """At end of stream, raise alerts for pending payments that are not yet overdue."""
        with self.store.commit("end-of-stream") as commit:
            commit.add(ALERTS, self._waiting())
            commit.replace(
                PENDING_PAYMENTS, self.store.read(PENDING_PAYMENTS).filter(lit(False))
            )

    def result(self) -> DataFrame:
        matches = self.store.read(MATCHES).withColumn("alert", lit(False))
        alerts = self.store.read(ALERTS).drop("paid_at").withColumn("alert", lit(True))
        return matches.unionByName(alerts, allowMissingColumns=True)

    def _waiting(self) -> DataFrame:
        return self.store.read(PENDING_PAYMENTS).filter(~col("overdue")).drop("overdue")


def _join_payments_to_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Range join on order id and time bucket, so payments of a recurring request only join to nearby orders."""
    width = ORDER_BEFORE_SECONDS + ORDER_AFTER_SECONDS
    start = col("paid_at") - seconds(ORDER_BEFORE_SECONDS)
    end = col("paid_at") + seconds(ORDER_AFTER_SECONDS)
    binned_payments = payments.withColumn(
        "period", explode(sequence(time_bucket(start, width), time_bucket(end, width)))
    )
    binned_orders = orders.withColumn("period", time_bucket("ordered_at", width)).drop(
        "day"
    )
    return binned_payments.join(binned_orders, ["order_id", "period"]).filter(
        col("ordered_at").between(start, end)
    )

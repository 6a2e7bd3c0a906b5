"""Streaming jobs that compute daily totals and outlet activations per manager from the order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions import coerce_amount, coerce_timestamp
from gatetally.functions.money import sum_money
from gatetally.functions.times import HOUR, day_of, month_of, seconds
from gatetally.operators.activity import scale_measures
from gatetally.operators.attribution import MANAGER, has_manager, match_managers
from gatetally.operators.channels import filter_captured_orders, prepare_order_channel
from gatetally.operators.joins import null_safe_join
from gatetally.sources.tables import get_schema_ddl
from gatetally.storage.store import Commit, Table
from gatetally.streaming.job import StreamJob

_MANAGER_DAY_SCHEMA = (
    "order_day date, head string, asm string, order_count bigint, amount decimal(38,4)"
)
DAILY_TOTALS = Table(
    "daily_totals",
    f"{_MANAGER_DAY_SCHEMA}, outlets bigint",
    key=("order_day", *MANAGER),
)
OUTLET_DAYS = Table(
    "outlet_days", f"{_MANAGER_DAY_SCHEMA}, retailer string, first_seen boolean"
)
EXCLUDED_ORDERS = Table(
    "left_out", f"{get_schema_ddl('gateway_orders')}, reason string"
)

ACTIVATIONS = Table(
    "activations",
    "month_start date, head string, asm string, retailer string, "
    "activated_at timestamp_ntz, row_no bigint, amount decimal(20,4)",
    key=("month_start", *MANAGER, "retailer"),
)

LATE_AFTER_SECONDS = 48 * HOUR


class _ManagerJob(StreamJob):
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hierarchy: DataFrame,
        config: ReportConfig = DEFAULT_CONFIG,
    ):
        super().__init__(spark, folder)
        self._hierarchy = hierarchy
        self._config = config

    def _with_managers(self, per_account_df: DataFrame) -> DataFrame:
        return match_managers(
            per_account_df, self._hierarchy, self._config.match_null_keys
        ).filter(has_manager())

    def _stored_for(
        self, table: Table, batch_df: DataFrame, date_col: str
    ) -> DataFrame:
        """Read stored rows for the few dates in a micro-batch, collected as literals to enable predicate pushdown."""
        dates = [day for (day,) in batch_df.select(date_col).distinct().collect()]
        return self.store.read(table).filter(col(date_col).isin(*map(str, dates)))


class DailyTotals(_ManagerJob):
    """Maintains the captured order count, total amount and exact distinct outlet count per manager and order day.

    Orders that are undated or arrive more than 48 hours after being placed are written to the ``left_out`` table.
    Lateness is based on the order's placed and received timestamps, so it is independent of processing time.
    """

    def transform(self, orders_df: DataFrame) -> DataFrame:
        captured_df = filter_captured_orders(
            orders_df, self._config.order_gateway, self._config.order_status
        )
        delay = col("received_at") - col("placed_at")
        reason = when(isnull("placed_at"), "undated").when(
            delay > seconds(LATE_AFTER_SECONDS), "late"
        )
        timestamped_df = captured_df.withColumn(
            "placed_at", coerce_timestamp("added_at")
        )
        return timestamped_df.withColumns(
            {"order_day": day_of("placed_at"), "reason": reason}
        )

    def apply(self, commit: Commit, batch_df: DataFrame) -> None:
        commit.add(EXCLUDED_ORDERS, batch_df.filter(isnotnull("reason")))
        valid_df = batch_df.filter(isnull("reason"))
        sums = F.sum("order_count").alias("order_count"), sum_money("amount").alias(
            "amount"
        )
        outlet_day_key = [*DAILY_TOTALS.key, "retailer"]

        per_account_df = valid_df.groupBy("order_day", "code", "retailer").agg(
            count("*").alias("order_count"),
            sum_money(coerce_amount("amount")).alias("amount"),
        )
        attributed_df = scale_measures(
            self._with_managers(per_account_df), "listings", ["order_count", "amount"]
        )
        seen_df = (
            self._stored_for(OUTLET_DAYS, valid_df, "order_day")
            .filter("first_seen")
            .select(*outlet_day_key, "first_seen")
        )
        incoming_df = null_safe_join(
            attributed_df.groupBy(*outlet_day_key).agg(*sums),
            seen_df,
            outlet_day_key,
            "left",
        )
        is_new_outlet = isnull("first_seen") & isnotnull("retailer")
        incoming_df = commit.add(
            OUTLET_DAYS, incoming_df.withColumn("first_seen", is_new_outlet)
        )

        affected_keys_df = incoming_df.select(*DAILY_TOTALS.key).distinct()
        existing_df = self.store.read(DAILY_TOTALS).join(
            affected_keys_df, affected_keys_df.columns, "left_semi"
        )
        delta_df = incoming_df.withColumn(
            "outlets", col("first_seen").cast("long")
        ).select(*existing_df.columns)
        totals_df = (
            existing_df.unionByName(delta_df)
            .groupBy(*DAILY_TOTALS.key)
            .agg(*sums, F.sum("outlets").alias("outlets"))
        )
        commit.add(DAILY_TOTALS, totals_df)

    def result(self) -> DataFrame:
        return self.store.read(DAILY_TOTALS)


class OutletActivations(_ManagerJob):
    """Tracks the first captured order per month, manager and outlet.

    Each micro-batch upserts only activations that are new or have been corrected by an earlier order.
    """

    def transform(self, orders_df: DataFrame) -> DataFrame:
        outlet_orders_df = prepare_order_channel(orders_df, self._config).filter(
            isnotnull("retailer")
        )
        order = struct(
            col("received_at").alias("activated_at"), "row_no", "amount"
        ).alias("order")
        return outlet_orders_df.select(
            month_of("received_at").alias("month_start"), "code", "retailer", order
        )

    def apply(self, commit: Commit, batch_df: DataFrame) -> None:
        earliest_order = F.min("order").alias("order")
        per_account_df = batch_df.groupBy("month_start", "code", "retailer").agg(
            earliest_order
        )
        incoming_df = (
            self._with_managers(per_account_df)
            .groupBy(*ACTIVATIONS.key)
            .agg(earliest_order)
        )
        existing_df = self._stored_for(ACTIVATIONS, batch_df, "month_start").select(
            *ACTIVATIONS.key, struct("activated_at", "row_no", "amount").alias("stored")
        )
        joined_df = incoming_df.join(existing_df, list(ACTIVATIONS.key), "left")
        changed_df = joined_df.filter(isnull("stored") | (col("order") < col("stored")))
        commit.add(ACTIVATIONS, changed_df.select(*ACTIVATIONS.key, "order.*"))

    def result(self) -> DataFrame:
        return self.store.read(ACTIVATIONS)

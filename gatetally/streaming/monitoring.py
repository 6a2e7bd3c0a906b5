"""Streaming alerts for low gateway capture rates and consecutive order failures per account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when, window

from gatetally.functions import has_status
from gatetally.functions.money import safe_ratio
from gatetally.functions.times import arrival_order
from gatetally.operators.joins import null_safe_join
from gatetally.operators.orders import CAPTURED, FAILED, find_failure_streaks
from gatetally.storage.key_ranges import build_key_range_filter
from gatetally.storage.scratch import materialize
from gatetally.storage.store import Commit, Table
from gatetally.streaming.job import StreamJob

GATEWAY_WINDOWS = Table(
    "gateway_windows",
    "window_start timestamp_ntz, pg_type string, order_count bigint, captured_count bigint, "
    "capture_rate double, alert boolean",
    key=("window_start", "pg_type"),
)
HEALTH_WINDOW = "1 hour"
HEALTH_SLIDE = "15 minutes"
MIN_ORDERS_FOR_ALERT = 10
MIN_HEALTHY_RATE = 0.5

OUTCOMES = Table(
    "outcomes", "code string, received_at timestamp_ntz, row_no bigint, failed boolean"
)
# The tail of each account's history: all outcomes from its latest non-failed order onward.
OUTCOME_TAILS = Table("tails", OUTCOMES.schema, key=("code",))
STREAK_ALERTS = Table(
    "streak_alerts",
    "first_row_no bigint, code string, first_failed_at timestamp_ntz, alerted_at timestamp_ntz, "
    "last_failed_at timestamp_ntz, failures bigint, still_open boolean",
    key=("first_row_no", "code"),
)


class GatewayHealth(StreamJob):
    """Tracks each gateway's capture rate over a one-hour window that slides every 15 minutes.

    Spark's state store holds two counts per gateway and window.
    """

    output_mode = "update"

    def transform(self, orders_df: DataFrame) -> DataFrame:
        windows_df = (
            orders_df.filter(isnotnull("pg_type"))
            .groupBy(
                window("received_at", HEALTH_WINDOW, HEALTH_SLIDE)["start"].alias(
                    "window_start"
                ),
                "pg_type",
            )
            .agg(
                count("*").alias("order_count"),
                count_if(has_status(CAPTURED)).alias("captured_count"),
            )
            .withColumn("capture_rate", safe_ratio("captured_count", "order_count"))
        )
        is_outage = (col("order_count") >= MIN_ORDERS_FOR_ALERT) & (
            col("capture_rate") < MIN_HEALTHY_RATE
        )
        return windows_df.withColumn("alert", is_outage)

    def apply(self, commit: Commit, batch_df: DataFrame) -> None:
        commit.add(GATEWAY_WINDOWS, batch_df)

    def result(self) -> DataFrame:
        return self.store.read(GATEWAY_WINDOWS)


class FailureAlerts(StreamJob):
    """Emits an alert for each streak of three or more failed orders per account and updates it as the streak continues.

    A late-arriving order can extend, end or split a past streak, so each account in a micro-batch is replayed from
    the last non-failed order before its earliest new order. For in-order data, the account's stored tail is enough;
    the full outcome history is read only for accounts with a new order that precedes their tail.
    """

    def transform(self, orders_df: DataFrame) -> DataFrame:
        account_orders_df = orders_df.filter(isnotnull("code"))
        return account_orders_df.select(
            "code", "received_at", "row_no", has_status(FAILED).alias("failed")
        )

    def apply(self, commit: Commit, batch_df: DataFrame) -> None:
        incoming_df = commit.add(OUTCOMES, batch_df)
        accounts_df = materialize(
            incoming_df.groupBy("code").agg(
                F.min(arrival_order()).alias("earliest_new")
            ),
            "accounts",
        )
        range_filter = build_key_range_filter(self.store, accounts_df, "code")
        history_df = self._earlier_outcomes(
            null_safe_join(
                self.store.read(OUTCOME_TAILS).filter(range_filter),
                accounts_df,
                ["code"],
            )
        )
        breaks_df = _get_latest_streak_breaks(
            history_df.filter(arrival_order() < col("earliest_new"))
        )
        replay_points_df = materialize(
            accounts_df.select("code").join(breaks_df, "code", "left"), "replay-points"
        )
        replay_df = materialize(
            incoming_df.unionByName(
                _filter_since_break(history_df.drop("earliest_new"), replay_points_df)
            ),
            "replayed",
        )

        alerts_df = self.store.read(STREAK_ALERTS).filter(range_filter)
        alerts_df = alerts_df.selectExpr(
            "*", "first_failed_at AS received_at", "first_row_no AS row_no"
        )
        commit.add(
            STREAK_ALERTS,
            find_failure_streaks(replay_df),
            delete=_filter_since_break(alerts_df, replay_points_df),
        )
        commit.add(
            OUTCOME_TAILS,
            _filter_since_break(replay_df, _get_latest_streak_breaks(replay_df)),
        )

    def result(self) -> DataFrame:
        return self.store.read(STREAK_ALERTS).drop("first_failed_at")

    def _earlier_outcomes(self, tails_df: DataFrame) -> DataFrame:
        """Return each account's tail, or its full outcome history if its ``earliest_new`` order precedes the tail."""
        tails_df = materialize(tails_df, "tails")
        late_df = tails_df.filter(
            ~col("failed") & (arrival_order() > col("earliest_new"))
        ).select("code", "earliest_new")
        if late_df.isEmpty():
            return tails_df
        history_df = null_safe_join(
            self.store.read(OUTCOMES).filter(
                build_key_range_filter(self.store, late_df, "code")
            ),
            late_df,
            ["code"],
        )
        return materialize(
            tails_df.join(late_df, "code", "left_anti").unionByName(history_df),
            "earlier-outcomes",
        )


def _get_latest_streak_breaks(outcomes_df: DataFrame) -> DataFrame:
    """Return the arrival position of each account's latest non-failed order, or null if it has none."""
    return outcomes_df.groupBy("code").agg(
        F.max(when(~col("failed"), arrival_order())).alias("last_break")
    )


def _filter_since_break(df: DataFrame, breaks_df: DataFrame) -> DataFrame:
    """For each account in ``breaks_df``, keep the rows at or after its streak break, or all rows if it has none."""
    is_since_break = isnull("last_break") | (arrival_order() >= col("last_break"))
    return (
        null_safe_join(df, breaks_df, ["code"])
        .filter(is_since_break)
        .drop("last_break")
    )

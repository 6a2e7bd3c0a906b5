"""Incrementally update the reconciliation report from the order and payment streams."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions.money import sum_measures
from gatetally.incremental.ledger import MEASURES_SCHEMA, Ledger
from gatetally.operators.activity import scale_measures, sum_activity
from gatetally.operators.attribution import MANAGER
from gatetally.operators.joins import null_safe_join
from gatetally.operators.report import (
    REPORT_SCHEMA,
    SUMMARY_SCHEMA,
    build_report_from_summary,
)
from gatetally.operators.summaries import REPORT_MEASURES, summarize_outlets
from gatetally.storage.key_ranges import build_key_range_filter
from gatetally.storage.scratch import materialize
from gatetally.storage.store import Commit, Table
from gatetally.streaming.job import StreamJob, union_feeds, split_feeds

_OUTLET_KEY = (*MANAGER, "retailer")
OUTLET_TOTALS = Table(
    "outlet_totals",
    f"head string, asm string, retailer string, {MEASURES_SCHEMA}",
    key=_OUTLET_KEY,
)
MANAGER_TOTALS = Table("manager_totals", SUMMARY_SCHEMA)
REPORT = Table("report", REPORT_SCHEMA)


class StreamingReport(StreamJob):
    """Posts each micro-batch to a ledger and applies the deltas of the affected outlets to the manager totals.

    A payment counts as unmatched until its order arrives, however late, and is then attributed to its manager.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hierarchy: DataFrame,
        config: ReportConfig = DEFAULT_CONFIG,
    ):
        super().__init__(spark, folder)
        self._ledger = Ledger(self.store, hierarchy, config)

    def transform(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        return union_feeds(
            orders.select(
                "request_no",
                "code",
                "retailer",
                "status",
                "pg_type",
                "amount",
                "received_at",
            ),
            payments.select("order_id", "status", "pg_type", "amount", "received_at"),
        )

    def apply(self, commit: Commit, batch: DataFrame) -> None:
        deltas = materialize(
            sum_activity(self._ledger.post(commit, *split_feeds(batch)), *_OUTLET_KEY),
            "outlet-changes",
        )
        stored = self.store.read(OUTLET_TOTALS).filter(
            build_key_range_filter(self.store, deltas, "retailer")
        )
        previous = materialize(
            null_safe_join(stored, deltas, _OUTLET_KEY, "left_semi"), "touched-outlets"
        )
        updated = commit.add(
            OUTLET_TOTALS, sum_activity(previous.unionByName(deltas), *_OUTLET_KEY)
        )

        retractions = scale_measures(
            summarize_outlets(previous, MANAGER), "-1", REPORT_MEASURES
        )
        combined = (
            self.store.read(MANAGER_TOTALS)
            .unionByName(retractions)
            .unionByName(summarize_outlets(updated, MANAGER))
        )
        totals = commit.replace(
            MANAGER_TOTALS,
            combined.groupBy(*MANAGER).agg(*sum_measures(REPORT_MEASURES)),
        )
        commit.replace(REPORT, build_report_from_summary(totals))

    def result(self) -> DataFrame:
        return self.store.read(REPORT)

"""Run the report for every batch of workbooks that is new or has changed."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, pmod, xxhash64

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.operators import batches
from gatetally.operators.report import REPORT_SCHEMA
from gatetally.sinks.workbooks import write_report_workbooks
from gatetally.storage import files
from gatetally.storage.scratch import materialize, materialize_with_metrics
from gatetally.storage.store import Store, Table

RUN_LOG = Table(
    "run_log",
    "batch_id bigint, inputs array<struct<received_at: timestamp_ntz, file_id: bigint>>, settings string, "
    "outcome string, failed_feed string, missing_columns array<string>, report_date date",
    key=("batch_id",),
)
REPORTS = Table(
    "reports", f"batch_id bigint, {REPORT_SCHEMA}, report_date date", key=("batch_id",)
)

# Commit a large backlog in waves, so an interruption loses at most one wave. Each wave scans the workbooks.
BATCHES_PER_WAVE = 100_000
MAX_WAVES = 16


class BatchReports:
    """Stores the report and run log entry for each batch."""

    def __init__(
        self, spark: SparkSession, folder: str, config: ReportConfig = DEFAULT_CONFIG
    ):
        self._store = Store(spark, folder)
        self._config = config

    def reports(self) -> DataFrame:
        return self._store.read(REPORTS)

    def run_log(self) -> DataFrame:
        """Return each batch's outcome and failure reason, if any."""
        return self._store.read(RUN_LOG)

    def run(
        self, workbooks: DataFrame, batches_per_wave: int = BATCHES_PER_WAVE
    ) -> int:
        """Process batches that are new or whose workbooks or settings differ from the run log. Returns their count."""
        candidates = batches.get_batch_inputs(workbooks).withColumn(
            "settings", lit(repr(self._config))
        )
        pending = candidates.join(self.run_log(), candidates.columns, "left_anti")
        pending, metrics = materialize_with_metrics(
            pending, "pending-batches", batches=count("*")
        )
        num_waves = min(math.ceil(metrics["batches"] / batches_per_wave), MAX_WAVES)
        for wave in range(num_waves):
            self._run_wave(
                workbooks,
                pending.filter(pmod(xxhash64("batch_id"), lit(num_waves)) == wave),
            )
        return metrics["batches"]

    def _run_wave(self, workbooks: DataFrame, wave_batches: DataFrame) -> None:
        parsed = materialize(
            batches.open_batches(workbooks, wave_batches), "opened-workbooks"
        )
        report_dates = batches.resolve_batch_report_dates(parsed, self._config)
        status = batches.with_batch_status(wave_batches, parsed).join(
            report_dates, "batch_id", "left"
        )
        with self._store.commit("wave") as commit:
            log_entries = commit.add(RUN_LOG, status)
            # Stale rows must also be deleted for batches that now fail or produce an empty report.
            commit.add(
                REPORTS,
                batches.batch_reports(parsed, log_entries, self._config),
                delete=log_entries,
            )

    def export(self, folder: str) -> DataFrame:
        """Write each valid batch's workbook into ``<folder>/batch_id=<id>``. Returns ``batch_id`` and ``path``."""
        prefix = f"{files.qualify_path(self._store.spark, folder)}/batch_id="
        valid_batches = self.run_log().filter(col("outcome") == batches.OK)
        targets = valid_batches.select(
            "batch_id", "report_date", concat(lit(prefix), "batch_id").alias("folder")
        )
        return write_report_workbooks(self.reports(), targets, ["batch_id"])

"""Batch job that reads orders, payments and the account hierarchy and writes the reconciliation report."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions.times import day_literal
from gatetally.operators.activity import manager_activity
from gatetally.operators.attribution import filter_mapped_rows
from gatetally.operators.report import find_report_date, build_undated_report
from gatetally.sinks.tables import swap_table
from gatetally.sinks.workbooks import write_report_workbooks
from gatetally.sources.feeds import MissingColumnsError
from gatetally.sources.inputs import read_report_inputs
from gatetally.storage import files
from gatetally.storage.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportRun:
    """Result of a run: the written ``report`` and any ``warnings`` on success, or the ``error`` on failure."""

    report: DataFrame | None = None
    report_date: date | None = None
    warnings: tuple[str, ...] = ()
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None

    @property
    def cause(self) -> str | None:
        """The failure category ("file_missing", "missing_columns" or the generic "error"), or None on success."""
        if self.succeeded:
            return None
        if (
            isinstance(self.error, AnalysisException)
            and self.error.getCondition() == "PATH_NOT_FOUND"
        ):
            return "file_missing"
        return (
            "missing_columns"
            if isinstance(self.error, MissingColumnsError)
            else "error"
        )

    @property
    def message(self) -> str | None:
        """The error message without the stack trace, or None on success."""
        return (
            None
            if self.succeeded
            else str(self.error).partition("\n\tat ")[0] or repr(self.error)
        )

    def __bool__(self) -> bool:
        return self.succeeded

    def report_or_raise(self) -> DataFrame:
        if self.error is not None:
            raise self.error
        return self.report


def run_report(
    spark: SparkSession,
    orders: str,
    payments: str,
    hierarchy: str,
    output_dir: str,
    config: ReportConfig = DEFAULT_CONFIG,
    workbook: bool = False,
) -> ReportRun:
    """Reconcile the three inputs and overwrite the ``<output_dir>/report`` table, even if no manager qualifies.

    Each input is a Parquet table, a CSV file or an XLSX workbook. Any exception is logged and returned as a failed
    run. The new report is swapped in last, once fully written, so a read or write failure leaves the previous report
    intact. If ``workbook`` is true, a formatted XLSX report is also written to ``output_dir``.
    """
    try:
        with scratch_scope(spark):
            inputs = read_report_inputs(spark, orders, payments, hierarchy, config)
            return _build_and_write_report(spark, inputs, output_dir, config, workbook)
    except Exception as error:
        failed_run = ReportRun(error=error)
        logger.error("The report failed: %s", failed_run.message)
        return failed_run


def _build_and_write_report(
    spark: SparkSession,
    inputs: tuple[DataFrame, ...],
    output_dir: str,
    config: ReportConfig,
    workbook: bool,
) -> ReportRun:
    report_date, used_fallback = find_report_date(inputs[0], config)
    report_df = materialize(
        build_undated_report(*inputs, config).withColumn(
            "report_date", day_literal(report_date)
        ),
        "report",
    )
    if workbook:
        folder_col = lit(files.qualify_path(spark, output_dir)).alias("folder")
        target_df = spark.range(1, numPartitions=1).select(
            day_literal(report_date).alias("report_date"), folder_col
        )
        write_report_workbooks(report_df, target_df, ["report_date"])

    warnings = []
    if used_fallback:
        warnings.append(
            f"No order has a readable date, so the report is dated {report_date}"
        )
    if report_df.isEmpty():
        no_mapped_rows = filter_mapped_rows(manager_activity(*inputs, config)).isEmpty()
        cause = (
            "no transaction is mapped to a head"
            if no_mapped_rows
            else "no manager has a positive channel"
        )
        warnings.append(f"The report is empty: {cause}")
    for warning in warnings:
        logger.warning(warning)
    return ReportRun(
        swap_table(report_df, f"{output_dir}/report"), report_date, tuple(warnings)
    )

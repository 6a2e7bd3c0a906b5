"""Jobs that process XLSX exports. ``data_dir`` contains either the ``export_workbooks`` table or raw XLSX files."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.incremental.batches import BatchReports
from gatetally.operators import batches
from gatetally.sinks.tables import overwrite_table
from gatetally.sinks.workbooks import read_report_workbooks
from gatetally.sources import workbooks
from gatetally.sources.tables import Tables
from gatetally.storage.scratch import resolve_output_dir, materialize


def _load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return (
        tables.workbooks
        if tables.has("export_workbooks")
        else workbooks.read_workbook_folder(spark, data_dir)
    )


def _run_batches(spark: SparkSession, data_dir: str, folder: str) -> BatchReports:
    batch_reports = BatchReports(spark, folder)
    batch_reports.run(_load_workbooks(spark, data_dir))
    return batch_reports


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every cell value with its file and position into a table; unreadable files are quarantined."""
    output_path = resolve_output_dir(spark, output_dir, "cells")
    parsed_df = workbooks.parse_workbooks(
        _load_workbooks(spark, data_dir), ["file_id", "feed", "source_file"]
    )
    parsed_df = materialize(parsed_df, "opened-workbooks")
    unreadable_df = parsed_df.filter(~workbooks.is_readable()).select(
        "file_id", "feed", "source_file"
    )
    overwrite_table(unreadable_df, f"{output_path}/quarantine")
    return overwrite_table(workbooks.extract_cells(parsed_df), f"{output_path}/cells")


def report_run_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a run log recording whether each batch's report can run and, if not, the first failure reason."""
    workbooks_df = _load_workbooks(spark, data_dir)
    inputs_df = batches.get_batch_inputs(workbooks_df)
    status_df = batches.with_batch_status(
        inputs_df.select("batch_id"),
        batches.open_batches(workbooks_df, inputs_df, headers_only=True),
    )
    return overwrite_table(
        status_df, f"{resolve_output_dir(spark, output_dir, 'run-status')}/run_status"
    )


def workbook_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each batch of three workbooks and write its report; failed batches are logged with their cause."""
    return _run_batches(
        spark, data_dir, resolve_output_dir(spark, output_dir, "batch-reports")
    ).reports()


def export_report_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each valid batch's report as a formatted workbook and return the rows read back from the files."""
    output_path = resolve_output_dir(spark, output_dir, "batch-reports")
    return read_report_workbooks(
        _run_batches(spark, data_dir, output_path).export(f"{output_path}/workbooks"),
        ["batch_id"],
    )

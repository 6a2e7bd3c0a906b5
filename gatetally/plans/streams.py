"""Streaming jobs that process all available files in ``data_dir`` and then stop.

Runs that share an ``output_dir`` are incremental: each processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from gatetally.sources.tables import Tables
from gatetally.sources.workbooks import stream_workbook_folder
from gatetally.storage.scratch import resolve_output_dir
from gatetally.streaming.ingest import WorkbookIngest
from gatetally.streaming.managers import DailyTotals, OutletActivations
from gatetally.streaming.monitoring import FailureAlerts, GatewayHealth
from gatetally.streaming.payments import PaymentDedup, PaymentMatching
from gatetally.streaming.report import StreamingReport


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new workbook once into its feed's table and return the load log.

    ``data_dir`` contains either the ``export_workbooks`` table or raw XLSX files.
    """
    tables = Tables(spark, data_dir)
    table_name = "export_workbooks"
    output_path = resolve_output_dir(spark, output_dir, "workbook-ingest")
    if tables.has(table_name):
        return WorkbookIngest(spark, output_path).catch_up(tables.stream(table_name))
    return WorkbookIngest(spark, output_path, watched=data_dir).catch_up(
        stream_workbook_folder(spark, data_dir)
    )


def stream_reconciliation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the full report as orders and payments arrive."""
    tables = Tables(spark, data_dir)
    job = StreamingReport(
        spark, resolve_output_dir(spark, output_dir, "live-report"), tables.hierarchy
    )
    return job.catch_up(
        tables.stream("gateway_orders"), tables.stream("payments")
    ).drop("row_order")


def stream_manager_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate captured amounts and outlets per manager and order date, quarantining orders that arrive too late."""
    tables = Tables(spark, data_dir)
    job = DailyTotals(
        spark, resolve_output_dir(spark, output_dir, "daily-totals"), tables.hierarchy
    )
    return job.catch_up(tables.stream("gateway_orders"))


def stream_outlet_activations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the first captured order per month, manager and outlet."""
    tables = Tables(spark, data_dir)
    job = OutletActivations(
        spark, resolve_output_dir(spark, output_dir, "activations"), tables.hierarchy
    )
    return job.catch_up(tables.stream("gateway_orders"))


def stream_payment_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    more_to_come: bool = False,
) -> DataFrame:
    """Join the payment and order streams, emitting an alert for each unmatched payment.

    Scheduled runs set ``more_to_come`` so that payments within their one-hour grace period stay pending until the
    next run. Otherwise the streams are treated as complete and all unmatched payments trigger alerts immediately.
    """
    tables = Tables(spark, data_dir)
    job = PaymentMatching(
        spark, resolve_output_dir(spark, output_dir, "payment-matching")
    )
    job.start(
        tables.stream("gateway_orders"), tables.stream("payments")
    ).awaitTermination()
    if not more_to_come:
        job.finish()
    return job.result()


def stream_payment_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate payments across overlapping and redelivered exports."""
    job = PaymentDedup(spark, resolve_output_dir(spark, output_dir, "payment-dedup"))
    return job.catch_up(Tables(spark, data_dir).stream("payments"))


def stream_gateway_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each gateway's capture rate over a one-hour sliding window and flag outages."""
    job = GatewayHealth(spark, resolve_output_dir(spark, output_dir, "gateway-health"))
    return job.catch_up(Tables(spark, data_dir).stream("gateway_orders"))


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when an account has three or more consecutive failed orders."""
    job = FailureAlerts(spark, resolve_output_dir(spark, output_dir, "failure-alerts"))
    return job.catch_up(Tables(spark, data_dir).stream("gateway_orders"))

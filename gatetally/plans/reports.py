"""The reconciliation report and its variants."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.incremental.backfill import backfill
from gatetally.operators import deduplication
from gatetally.operators.report import find_report_date, build_undated_report
from gatetally.report_job import run_report
from gatetally.sinks import reports
from gatetally.sinks.tables import overwrite_table
from gatetally.sources.feeds import HIERARCHY, ORDERS, PAYMENTS
from gatetally.sources.sheets import conform_feeds, find_invalid_sheets
from gatetally.sources.tables import Tables
from gatetally.storage.scratch import resolve_output_dir, materialize

STRICT_KEYS = ReportConfig(match_null_keys=False)
OTHER_GATEWAYS = ReportConfig(
    order_gateway="PG-1", payment_gateway="PG-3", match_null_keys=False
)


def reconciliation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Report amounts and distinct outlets per manager for both channels, with head subtotals and a grand total."""
    input_paths = map(
        Tables(spark, data_dir).path,
        ["gateway_orders", "payments", "account_hierarchy"],
    )
    return run_report(
        spark, *input_paths, resolve_output_dir(spark, output_dir, "report"), config
    ).report_or_raise()


def configured_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ReportConfig = OTHER_GATEWAYS,
) -> DataFrame:
    """Build the report for the configured gateways, renaming its measures to ``order_*`` and ``payment_*``."""
    renames = {
        "pg2_amount": "order_amount",
        "pg2_outlets": "order_outlets",
        "pg5_amount": "payment_amount",
        "pg5_outlets": "payment_outlets",
    }
    return (
        reconciliation_report(spark, data_dir, output_dir, config)
        .drop("report_date")
        .withColumnsRenamed(renames)
    )


def publish_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the report as CSV to its date partition and return the published rows."""
    tables = Tables(spark, data_dir)
    report_date = find_report_date(tables.orders).report_date
    output_path = resolve_output_dir(spark, output_dir, "published")
    return reports.publish_report(
        build_undated_report(*tables.report_inputs), output_path, report_date
    )


def pooled_exports_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a company-wide report from all branches' valid sheets and quarantine the invalid ones.

    Null join keys never match here, because rows with null keys from different branches are unrelated.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "pooled-report")
    overwrite_table(find_invalid_sheets(tables.sheets), f"{output_path}/quarantine")
    feed_dfs = conform_feeds(tables.sheets, tables.sheet_rows)
    report_df = build_undated_report(
        feed_dfs[ORDERS], feed_dfs[PAYMENTS], feed_dfs[HIERARCHY], STRICT_KEYS
    )
    return overwrite_table(report_df, f"{output_path}/report")


def deduplicated_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the report from orders deduplicated by request and mappings by account; save discarded rows separately."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "deduplicated-report")
    orders_df = materialize(
        deduplication.unique_orders(tables.orders.drop("added_at", "source_file")),
        "unique-orders",
    )
    hierarchy_df = deduplication.deduplicate_accounts(tables.hierarchy)
    overwrite_table(
        tables.orders.join(orders_df, "row_no", "left_anti"),
        f"{output_path}/discarded_orders",
    )
    overwrite_table(
        tables.hierarchy.exceptAll(hierarchy_df), f"{output_path}/discarded_hierarchy"
    )
    report_df = build_undated_report(
        orders_df, tables.payments, hierarchy_df, STRICT_KEYS
    )
    return overwrite_table(report_df, f"{output_path}/report").drop("row_order")


def daily_report_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all historical daily reports into a table partitioned by day, resuming any interrupted run."""
    return backfill(
        *Tables(spark, data_dir).report_inputs,
        resolve_output_dir(spark, output_dir, "backfill"),
    )

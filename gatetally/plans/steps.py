"""Individual report steps, for inspecting intermediate results or building report variants.

:mod:`gatetally.plans.reports` produces the same result with fewer passes over the transactions.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from gatetally import functions
from gatetally.operators import attribution, channels, report, summaries
from gatetally.operators.activity import manager_activity
from gatetally.operators.attribution import MANAGER
from gatetally.sinks import reports
from gatetally.sources import feeds, sheets
from gatetally.sources.tables import Tables
from gatetally.storage.scratch import resolve_output_dir, materialize


class _ReportStages(Tables):
    """Intermediate results of the step-by-step report for one data directory."""

    @cached_property
    def outlets(self) -> DataFrame:
        """Activity per manager and outlet, materialized because most steps read it several times."""
        return materialize(
            manager_activity(*self.report_inputs, by=["retailer"]), "outlet-activity"
        )

    def channel(self, prefix: str) -> DataFrame:
        active_df = self.outlets.filter(col(f"{prefix}_entries") > 0)
        return active_df.select(
            *MANAGER, "retailer", col(f"{prefix}_amount").alias("amount")
        )

    def mapped(self, prefix: str) -> DataFrame:
        return attribution.filter_mapped_rows(self.channel(prefix))

    def side_by_side(self) -> DataFrame:
        pg2_df = summaries.summarize_orders(self.mapped("pg2"))
        pg5_df = summaries.summarize_payments(self.mapped("pg5"))
        return summaries.combine_channels(pg2_df, pg5_df)

    def outlet_counts(self) -> DataFrame:
        return summaries.count_combined_outlets(
            summaries.union_outlets(self.mapped("pg2"), self.mapped("pg5"))
        )

    def summary(self) -> DataFrame:
        return summaries.summarize_outlets(self.outlets).filter(
            attribution.has_manager()
        )

    def detail(self) -> DataFrame:
        return report.filter_active_groups(self.summary())

    def unmatched(self) -> DataFrame:
        return summaries.sum_unmatched_amount(
            self.channel("pg5").filter(isnull("head"))
        )

    def grand(self) -> DataFrame:
        return report.grand_total(self.detail(), self.unmatched())


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all valid order sheets to a common schema, keeping values as raw strings."""
    tables = Tables(spark, data_dir)
    return sheets.conform_rows(tables.sheets, tables.sheet_rows, feeds.ORDERS)


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and coerced amount of each payment."""
    amount_col = functions.coerce_amount("amount").alias("amount")
    return Tables(spark, data_dir).payments.select(
        "row_no", col("amount").alias("written"), amount_col
    )


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each order."""
    timestamp_col = functions.coerce_timestamp("added_at").alias("added_at")
    return Tables(spark, data_dir).orders.select(
        "row_no", col("added_at").alias("written"), timestamp_col
    )


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by raw and normalized status."""
    status_cols = col("status").alias("written"), functions.normalize_status(
        "status"
    ).alias("status")
    return (
        Tables(spark, data_dir)
        .orders.groupBy(*status_cols)
        .agg(count("*").alias("order_count"))
    )


def captured_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captured orders on the order channel's gateway."""
    return channels.filter_captured_orders(Tables(spark, data_dir).orders)


def gateway_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments on the payment channel's gateway, regardless of status."""
    return channels.filter_gateway_payments(Tables(spark, data_dir).payments)


def accepted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted payments, regardless of gateway."""
    return channels.filter_accepted_payments(Tables(spark, data_dir).payments)


def mapped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries from both channels that map to a head."""
    return attribution.filter_mapped_rows(
        attribution.ledger_entries(*Tables(spark, data_dir).report_inputs)
    )


def union_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head, manager and outlet of every entry where all three are non-null."""
    orders_df, payments_df, hierarchy_df = Tables(spark, data_dir).report_inputs
    pg5_df = attribution.attribute_payments(
        attribution.link_payments(payments_df, orders_df), hierarchy_df
    )
    return summaries.union_outlets(
        attribution.attribute_orders(orders_df, hierarchy_df), pg5_df
    )


def summarize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order channel's amount and outlet count per manager."""
    tables = Tables(spark, data_dir)
    return summaries.summarize_orders(
        attribution.attribute_orders(tables.orders, tables.hierarchy)
    )


def summarize_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the payment channel's amount and outlet count per manager."""
    return summaries.summarize_payments(_ReportStages(spark, data_dir).mapped("pg5"))


def combined_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct outlets per manager across both channels."""
    return _ReportStages(spark, data_dir).outlet_counts()


def combine_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the two channel summaries into one row per manager."""
    return _ReportStages(spark, data_dir).side_by_side()


def attach_outlet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the distinct outlet count across both channels to the combined summaries."""
    stages = _ReportStages(spark, data_dir)
    return summaries.attach_outlet_count(stages.side_by_side(), stages.outlet_counts())


def total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's per-channel and total amounts."""
    managers_df = manager_activity(*Tables(spark, data_dir).report_inputs).filter(
        attribution.has_manager()
    )
    total_col = functions.total_amount("pg2_amount", "pg5_amount").alias("total_amount")
    return managers_df.select(*MANAGER, "pg2_amount", "pg5_amount", total_col)


def manager_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct managers in the hierarchy with non-null ``head`` and ``asm``."""
    return summaries.manager_roster(Tables(spark, data_dir).hierarchy)


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order channel measures for every manager on the roster, filling missing values with zero."""
    joined_df = manager_roster(spark, data_dir).join(
        summarize_orders(spark, data_dir), list(MANAGER), "left"
    )
    return summaries.zero_fill(joined_df, ["pg2_amount", "pg2_outlets"])


def densify_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both channels' measures for every manager on the roster, filling missing values with zero."""
    stages = _ReportStages(spark, data_dir)
    return summaries.densify_roster(
        summaries.manager_roster(stages.hierarchy), stages.side_by_side()
    )


def active_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's detail rows: managers with a positive amount in at least one channel."""
    return _ReportStages(spark, data_dir).detail()


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the detail rows, ordered by head and manager."""
    return report.sort_report(_ReportStages(spark, data_dir).detail())


def head_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each head's subtotal over its active managers."""
    return report.compute_head_subtotals(_ReportStages(spark, data_dir).detail())


def unmatched_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts of accepted payments that do not map to a head."""
    return _ReportStages(spark, data_dir).unmatched()


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grand total over active managers and unmatched payments."""
    return _ReportStages(spark, data_dir).grand()


def suppress_empty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's grand total row, or no rows if no manager is active."""
    stages = _ReportStages(spark, data_dir)
    return report.suppress_empty_report(stages.grand(), stages.detail())


def label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows with their row kinds and labels, before numbering."""
    outlets_df = manager_activity(
        *Tables(spark, data_dir).report_inputs, by=["retailer"]
    )
    return report.label_rows(report.roll_up(summaries.summarize_outlets(outlets_df)))


def assemble_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the report from separately computed detail, subtotal and grand total rows."""
    stages = _ReportStages(spark, data_dir)
    return report.assemble_report(
        stages.detail(), report.compute_head_subtotals(stages.detail()), stages.grand()
    )


def report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the report date from the orders."""
    return report.report_date(Tables(spark, data_dir).orders)


def report_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report date and title."""
    return report_date(spark, data_dir).select(
        "report_date", functions.report_title("report_date").alias("title")
    )


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report with columns renamed to their display headers."""
    return report.project_report(
        report.build_undated_report(*Tables(spark, data_dir).report_inputs),
        ["row_order"],
    )


def write_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report to a Parquet table partitioned by report date and return the written rows."""
    tables = Tables(spark, data_dir)
    partition_date = report.report_date(tables.orders).first().report_date
    report_df = report.build_undated_report(*tables.report_inputs)
    return reports.write_report(
        report_df, resolve_output_dir(spark, output_dir, "reports"), partition_date
    )

"""Plans that validate, conform and profile the exports before reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gatetally.incremental.sheet_loads import load_sheets
from gatetally.operators import deduplication, orders, profiling
from gatetally.sinks.tables import overwrite_table
from gatetally.sources import feeds, sheets
from gatetally.sources.tables import Tables
from gatetally.storage.scratch import resolve_output_dir


def validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each sheet."""
    return feeds.validate_columns(Tables(spark, data_dir).sheets).drop("received_at")


def load_order_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid order sheets into one typed table; reloading a sheet replaces its rows."""
    tables = Tables(spark, data_dir)
    exports = tables.sheets.filter(col("feed") == feeds.ORDERS)
    return load_sheets(
        exports,
        sheets.parse_order_rows(exports, tables.sheet_rows),
        resolve_output_dir(spark, output_dir, "orders"),
    )


def load_payment_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid payment sheets into one typed table; reloading a sheet replaces its rows."""
    tables = Tables(spark, data_dir)
    exports = tables.sheets.filter(col("feed") == feeds.PAYMENTS)
    payment_rows = sheets.parse_payment_rows(exports, tables.sheet_rows)
    return load_sheets(
        exports, payment_rows, resolve_output_dir(spark, output_dir, "payments")
    )


def load_hierarchy_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the hierarchy table from valid mapping sheets, flagging rows that would drop or duplicate amounts."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "hierarchy")
    exports = tables.sheets.filter(col("feed") == feeds.HIERARCHY)
    overwrite_table(sheets.find_invalid_sheets(exports), f"{output_path}/quarantine")
    return overwrite_table(
        sheets.parse_hierarchy_rows(exports, tables.sheet_rows),
        f"{output_path}/hierarchy",
    )


def resolve_amount_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each payment sheet's amount column, even if renamed, and compute its control total."""
    tables = Tables(spark, data_dir)
    return sheets.compute_control_totals(tables.sheets, tables.sheet_rows)


def typed_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all orders with typed amounts, timestamps and statuses, keeping rows with invalid values."""
    typed_df = orders.typed_orders(Tables(spark, data_dir).orders)
    return overwrite_table(
        typed_df, f"{resolve_output_dir(spark, output_dir, 'typed')}/typed_orders"
    )


def export_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order export's report date and title, and count its rows from other dates."""
    return profiling.resolve_export_report_dates(Tables(spark, data_dir).orders)


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, padded, distinct and unparseable values in each exported column of the three inputs."""
    tables = Tables(spark, data_dir)
    table_names = ("gateway_orders", "payments", "account_hierarchy")
    return profiling.profile_data_quality(
        {name: tables.read(name) for name in table_names}
    )


def resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order and payment exports delivered under a different file name."""
    tables = Tables(spark, data_dir)
    duplicate_order_exports = deduplication.find_duplicate_exports(
        tables.orders
    ).select(lit(feeds.ORDERS).alias("feed"), "*")
    duplicate_payment_exports = deduplication.find_duplicate_exports(
        tables.payments
    ).select(lit(feeds.PAYMENTS).alias("feed"), "*")
    return duplicate_order_exports.unionByName(duplicate_payment_exports)


def export_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by comparing each header layout with its feed's most common layout."""
    return profiling.summarize_export_layouts(Tables(spark, data_dir).sheets)

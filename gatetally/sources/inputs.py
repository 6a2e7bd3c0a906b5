"""Read report inputs from XLSX, CSV or Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, regexp_count, struct

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.sources import workbooks
from gatetally.sources.feeds import (
    FEEDS,
    HIERARCHY,
    ORDERS,
    PAYMENTS,
    Field,
    MissingColumnsError,
    conform_columns,
)
from gatetally.sources.sheets import find_invalid_sheets
from gatetally.storage.scratch import materialize

_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}


class UnreadableInputError(ValueError):
    """Raised when an input file cannot be parsed as a workbook."""


def read_input(
    spark: SparkSession, path: str, feed: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Read the feed's fields as strings, with a ``row_no`` sort key that preserves file order.

    ``path`` is an ``.xlsx`` workbook or a ``.csv`` file or directory with the export's headers. Any other path is
    read as a Parquet table with either the export's headers or the canonical column names.

    Raises:
        MissingColumnsError: if required columns are missing.
        UnreadableInputError: if a workbook cannot be parsed.
    """
    if path.lower().endswith(".xlsx"):
        return _read_workbook(spark, path, feed, config)
    if path.lower().endswith(".csv"):
        return _read_csv(spark, path, feed)
    return _read_parquet(spark, path, feed)


def read_report_inputs(
    spark: SparkSession,
    orders_path: str,
    payments_path: str,
    hierarchy_path: str,
    config: ReportConfig = DEFAULT_CONFIG,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read orders, payments and hierarchy from their paths. The hierarchy is validated first."""
    hierarchy = read_input(spark, hierarchy_path, HIERARCHY, config)
    return (
        read_input(spark, orders_path, ORDERS, config),
        read_input(spark, payments_path, PAYMENTS, config),
        hierarchy,
    )


def _read_parquet(spark: SparkSession, path: str, feed: str) -> DataFrame:
    raw_df = spark.read.parquet(path)
    canonical_fields = [
        Field(field.name, field.name, required=field.required) for field in FEEDS[feed]
    ]
    fields = max(
        canonical_fields,
        FEEDS[feed],
        key=lambda schema: sum(any(map(f.matches, raw_df.columns)) for f in schema),
    )
    if "row_no" not in raw_df.columns:
        # Fall back to storage order when the table has no row number.
        raw_df = raw_df.withColumn(
            "row_no", struct("_metadata.file_path", "_metadata.row_index")
        )
    return conform_columns(raw_df, fields, path, keep=["row_no"])


def _read_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a CSV feed. Input with multiline quoted fields is not splittable, so it is parsed once and materialized."""
    unbalanced_quote_lines = spark.read.text(path).filter(
        regexp_count("value", lit('"')) % 2 == 1
    )
    is_multiline = not unbalanced_quote_lines.isEmpty()
    raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=is_multiline).csv(path)
    # A task reads each file split sequentially, so the increasing ID only orders rows within a split.
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    conformed_df = conform_columns(
        raw_df.withColumn("row_no", sort_key), FEEDS[feed], path, keep=["row_no"]
    )
    conformed_df = conformed_df.replace(list(workbooks.NA_VALUES), None)
    return materialize(conformed_df, "csv-rows") if is_multiline else conformed_df


def _read_workbook(
    spark: SparkSession, path: str, feed: str, config: ReportConfig
) -> DataFrame:
    files_df = workbooks.read_workbook_folder(spark, path).withColumn("feed", lit(feed))
    parsed_df = materialize(
        workbooks.parse_workbooks(files_df, ["file_id", "feed", "source_file"]),
        "opened-workbook",
    )
    invalid_sheet = find_invalid_sheets(workbooks.extract_headers(parsed_df)).first()
    if invalid_sheet is None:
        return workbooks.extract_feed_rows(
            parsed_df, feed, ["file_id", "row_no"], config
        )
    if invalid_sheet.headers is None:
        raise UnreadableInputError(
            f"{invalid_sheet.source_file} is not a readable workbook"
        )
    raise MissingColumnsError(invalid_sheet.source_file, invalid_sheet.missing_columns)

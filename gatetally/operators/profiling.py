"""Profile the source exports: data quality, report dates and header layouts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    min_by,
    sort_array,
    struct,
    trim,
    when,
)

from gatetally.functions import coerce_timestamp, parse_amount, report_title
from gatetally.functions.columns import sum_count
from gatetally.functions.text import is_blank
from gatetally.functions.times import day_of
from gatetally.operators.deduplication import INGESTION_COLUMNS
from gatetally.operators.joins import null_safe_join
from gatetally.operators.report import first_date

_PARSERS = {"amount": parse_amount, "added_at": coerce_timestamp}


def profile_data_quality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, blank, padded, distinct and unparseable values, with one row per source column of each table.

    Values are aggregated before they are checked, so each distinct string is parsed once.
    """
    value_counts = reduce(
        DataFrame.unionByName, [_count_values(name, df) for name, df in tables.items()]
    )
    value = col("value")
    column_name = col("column_name")
    is_unparseable = coalesce(
        *[
            when(column_name == name, parse(value).isNull())
            for name, parse in _PARSERS.items()
        ]
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        sum_count("count").alias("row_count"),
        sum_count("count", value.isNull()).alias("null_count"),
        sum_count("count", is_blank(value)).alias("blank_count"),
        sum_count("count", ~is_blank(value) & (trim(value) != value)).alias(
            "padded_count"
        ),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        when(
            column_name.isin(*_PARSERS),
            sum_count("count", value.isNotNull() & is_unparseable),
        ).alias("unreadable_count"),
    )


def _count_values(table_name: str, df: DataFrame) -> DataFrame:
    columns = [name for name in df.columns if name not in INGESTION_COLUMNS]
    counts = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a placeholder row per column so that empty tables still appear in the profile.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name")
    )
    return counts.unionByName(placeholders, allowMissingColumns=True).withColumn(
        "table_name", lit(table_name)
    )


def resolve_export_report_dates(orders: DataFrame) -> DataFrame:
    """Return each order export's report date and title, and its count of rows dated on other days.

    An export with no parseable timestamp falls back to the date of its latest ``received_at``.
    """
    daily_stats = orders.groupBy(
        "source_file", day_of(coerce_timestamp("added_at")).alias("day")
    ).agg(
        F.min("row_no").alias("row_no"),
        count("*").alias("rows"),
        F.max("received_at").alias("received_at"),
    )
    has_date = isnotnull("day")
    report_date = coalesce(first_date("day"), day_of(F.max("received_at")))
    report_date_row_count = coalesce(
        min_by("rows", when(has_date, col("row_no"))), lit(0)
    )
    return daily_stats.groupBy("source_file").agg(
        report_date.alias("report_date"),
        report_title(report_date).alias("title"),
        first_date("day").isNull().alias("used_fallback"),
        sum_count("rows").alias("row_count"),
        (sum_count("rows", has_date) - report_date_row_count).alias("other_day_rows"),
    )


def summarize_export_layouts(sheets: DataFrame) -> DataFrame:
    """Return each feed's distinct header layouts, when they were in use, and their schema drift from the most common."""
    layouts = sheets.groupBy("feed", coalesce("headers", array()).alias("headers")).agg(
        F.min("sheet_id").alias("first_sheet_id"),
        count("*").alias("sheets"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    most_common = min_by("headers", struct(-col("sheets"), "first_sheet_id")).alias(
        "usual"
    )

    def diff_headers(left_col: str, right_col: str) -> Column:
        return sort_array(array_except(array_compact(left_col), right_col))

    return null_safe_join(
        layouts, layouts.groupBy("feed").agg(most_common), ["feed"]
    ).select(
        "first_sheet_id",
        "feed",
        "headers",
        "sheets",
        "first_received_at",
        "last_received_at",
        (col("headers") == col("usual")).alias("is_usual"),
        diff_headers("headers", "usual").alias("added"),
        diff_headers("usual", "headers").alias("dropped"),
    )

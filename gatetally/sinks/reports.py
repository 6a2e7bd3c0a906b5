"""Write reports partitioned by report date. A rerun overwrites only its own partition."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatetally.functions import report_title
from gatetally.functions.times import day_literal
from gatetally.operators.report import DISPLAY_HEADERS, project_report
from gatetally.sinks.tables import swap_table


def write_report(
    report_df: DataFrame, path: str, report_date: date, file_format: str = "parquet"
) -> DataFrame:
    """Write ``report_df`` to ``<path>/report_date=<date>`` and return the written rows with their report date.

    The date is passed separately so that an empty report still overwrites the existing partition.
    """
    written_df = swap_table(
        report_df.drop("report_date"), f"{path}/report_date={report_date}", file_format
    )
    return written_df.withColumn("report_date", day_literal(report_date))


def publish_report(report_df: DataFrame, path: str, report_date: date) -> DataFrame:
    """Publish ``report_df`` as CSV with its display headers and title, and return the published rows."""
    titled_df = report_df.withColumn("title", report_title(day_literal(report_date)))
    published_df = write_report(
        project_report(titled_df, ["row_order", "row_kind", "title"]),
        path,
        report_date,
        "csv",
    )
    renamed_cols = [col(header).alias(name) for name, header in DISPLAY_HEADERS.items()]
    return published_df.select(
        "report_date", "row_order", "title", "row_kind", *renamed_cols
    )

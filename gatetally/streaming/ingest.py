"""Streaming ingestion of workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, size, when

from gatetally.sources.feeds import FEEDS
from gatetally.sources.sheets import with_missing_columns
from gatetally.sources.workbooks import (
    find_empty_workbooks,
    extract_feed_rows,
    is_readable,
    parse_workbooks,
    extract_headers,
)
from gatetally.storage.scratch import materialize
from gatetally.storage.store import Commit, Table
from gatetally.streaming.job import StreamJob

LOADED = "loaded"

LOAD_LOG = Table(
    "load_log",
    "file_id bigint, feed string, outcome string, filled_rows bigint",
    key=("file_id",),
)
QUARANTINE = Table(
    "quarantine",
    "file_id bigint, feed string, source_file string, outcome string, missing_columns array<string>",
)
FEED_TABLES = {
    feed: Table(
        feed,
        ", ".join(
            [
                "file_id bigint",
                "row_no bigint",
                *[f"{field.name} string" for field in fields],
            ]
        ),
    )
    for feed, fields in FEEDS.items()
}


class WorkbookIngest(StreamJob):
    """Appends the rows of each valid workbook to its feed's table and quarantines invalid workbooks with a reason.

    The file stream source emits no rows for zero-byte files. Pass the input directory as ``watched`` to log them too.
    """

    def __init__(self, spark: SparkSession, folder: str, watched: str | None = None):
        super().__init__(spark, folder)
        self._watched = watched

    def transform(self, workbooks_df: DataFrame) -> DataFrame:
        return workbooks_df

    def apply(self, commit: Commit, batch_df: DataFrame) -> None:
        if self._watched:
            empty_files_df = find_empty_workbooks(self.store.spark, self._watched)
            batch_df = batch_df.unionByName(
                empty_files_df.join(self.result(), "file_id", "left_anti")
            )
        parsed_df = materialize(
            parse_workbooks(batch_df, ["file_id", "feed", "source_file"]),
            "opened-workbooks",
        )
        outcome = (
            when(~col("feed").isin(*FEEDS), "unknown_feed")
            .when(~is_readable(), "unreadable")
            .when(size("missing_columns") > 0, "missing_columns")
            .otherwise(LOADED)
        )
        validation_df = with_missing_columns(extract_headers(parsed_df)).withColumn(
            "outcome", outcome
        )
        rejected_df = commit.add(
            QUARANTINE, validation_df.filter(col("outcome") != LOADED)
        )
        valid_df = parsed_df.join(rejected_df, "file_id", "left_anti")
        for feed, table in FEED_TABLES.items():
            commit.add(
                table,
                extract_feed_rows(
                    valid_df.filter("filled"), feed, ["file_id", "row_no"]
                ),
            )
        loaded_log_df = valid_df.groupBy("file_id", "feed").agg(
            lit(LOADED), count_if("filled")
        )
        rejected_log_df = rejected_df.select(
            "file_id", "feed", "outcome", lit(0).alias("filled_rows")
        )
        commit.add(LOAD_LOG, rejected_log_df.union(loaded_log_df))

    def result(self) -> DataFrame:
        return self.store.read(LOAD_LOG)

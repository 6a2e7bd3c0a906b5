"""Parse XLSX exports in parallel.

A workbook is a zip archive and is not splittable, so one file is the unit of work. An unreadable file never
fails the job: it is flagged for the caller to quarantine.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    size,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.sources.feeds import FEEDS
from gatetally.sources.sheets import resolve_field_positions, extract_field_values
from gatetally.sources.tables import STREAM_OPTIONS
from gatetally.sources.xlsx import READ_ERRORS, Workbook
from gatetally.storage.listing import list_files
from gatetally.storage.task_files import repartition_files

HEADER_ROW = 1

# Cell values that are treated as null.
NA_VALUES = (
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_FOLDER_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.[xX][lL][sS][xX]"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_PARSED_ROW_SCHEMA = "headers array<string>, row_no bigint, cells array<string>"
_ROWS_PER_BATCH = 8192


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.xlsx`` files at ``folder`` into the ``export_workbooks`` schema.

    Files in the same directory form a batch. A directory named ``batch_id=<number>`` sets the batch ID; other
    batch IDs, and all file IDs, are path hashes. The feed is the first feed name found in the file name, and
    ``received_at`` is the file's modification time.
    """
    files_df = spark.read.format("binaryFile").options(**_FOLDER_OPTIONS).load(folder)
    return _to_workbook_table(files_df).unionByName(find_empty_workbooks(spark, folder))


def stream_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of :func:`read_workbook_folder`. Excludes zero-byte files; see :func:`find_empty_workbooks`."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _to_workbook_table(
        reader.options(**_FOLDER_OPTIONS, **STREAM_OPTIONS).load(folder)
    )


def _to_workbook_table(files_df: DataFrame) -> DataFrame:
    parent_dir = regexp_replace("path", "/[^/]*$", "")
    explicit_batch_id = regexp_extract(parent_dir, r"/batch_id=(\d+)$", 1).try_cast(
        "long"
    )
    feed = regexp_extract(lower(substring_index("path", "/", -1)), "|".join(FEEDS), 0)
    return files_df.select(
        xxhash64("path").alias("file_id"),
        coalesce(explicit_batch_id, shiftrightunsigned(xxhash64(parent_dir), 1)).alias(
            "batch_id"
        ),
        when(feed == "", "unknown").otherwise(feed).alias("feed"),
        col("path").alias("source_file"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        col("content").alias("file_bytes"),
    )


def find_empty_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Find zero-byte ``.xlsx`` files, which Spark skips when scanning. These are failed uploads and must be reported."""
    empty_files = list_files(spark, folder).filter(
        (col("length") == 0) & lower("path").endswith(".xlsx")
    )
    return _to_workbook_table(empty_files.withColumn("content", lit(b"")))


def parse_workbooks(
    workbooks: DataFrame,
    keep: Sequence[str] = ("file_id", "feed"),
    file_ids_df: DataFrame | None = None,
    headers_only: bool = False,
) -> DataFrame:
    """Parse each workbook's first sheet into one record per row, passing through the file's ``keep`` columns.

    Every file has a row 1, and every row includes the file's ``headers``, which are null if the file is unreadable.
    Row numbers are contiguous up to the last non-empty row. ``cells`` holds the values as strings, with null for
    empty cells, error cells and ``NA_VALUES``. ``filled`` indicates whether a data row contains any value, even
    one that is converted to null.

    ``file_ids_df`` optionally limits parsing to its ``file_id`` values. With ``headers_only``, files are validated
    in full, but only row 1 is returned. File contents are shuffled at most once, either to join a large
    ``file_ids_df`` or to increase parallelism.
    """
    files_df = workbooks.select(*keep, "file_bytes")
    schema = StructType(
        [*files_df.select(*keep).schema, *StructType.fromDDL(_PARSED_ROW_SCHEMA)]
    )
    if (
        files_df.rdd.getNumPartitions()
        < files_df.sparkSession.sparkContext.defaultParallelism
    ):
        files_df = repartition_files(files_df, ["file_id"])
    if file_ids_df is not None:
        files_df = files_df.join(file_ids_df, "file_id").select(*files_df.columns)
    parsed_df = files_df.mapInArrow(
        partial(_parse_file_batches, last_row=HEADER_ROW if headers_only else math.inf),
        schema,
    )
    return parsed_df.withColumns(
        {
            "cells": transform(
                "cells", lambda cell: when(~cell.isin(*NA_VALUES), cell)
            ),
            "filled": ~is_header_row() & (size("cells") > 0),
        }
    )


def _read_first_sheet(
    content: bytes | None, last_row: float
) -> list[list[str | None] | None]:
    """Return the first sheet's rows, always including the header row, or ``[None]`` if any part is unreadable."""
    try:
        cells_by_row = {
            row_no: cells
            for row_no, cells, _ in Workbook(content).rows()
            if cells and row_no <= last_row
        }
    except READ_ERRORS:
        return [None]
    return [
        cells_by_row.get(row_no, [])
        for row_no in range(HEADER_ROW, max(cells_by_row, default=HEADER_ROW) + 1)
    ]


def _parse_file_batches(
    batches: Iterator[pa.RecordBatch], last_row: float
) -> Iterator[pa.RecordBatch]:
    string_list_type = pa.list_(pa.string())

    def build_batch(file_metadata: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        file_indices, headers, row_numbers, cells = zip(*rows)
        return (
            file_metadata.take(pa.array(file_indices))
            .append_column("headers", pa.array(headers, string_list_type))
            .append_column("row_no", pa.array(row_numbers, pa.int64()))
            .append_column("cells", pa.array(cells, string_list_type))
        )

    for batch in batches:
        file_metadata, rows = batch.drop_columns(["file_bytes"]), []
        for file_index, content in enumerate(batch["file_bytes"]):
            sheet_rows = _read_first_sheet(content.as_py(), last_row)
            for row_no, cells in enumerate(sheet_rows, HEADER_ROW):
                rows.append((file_index, sheet_rows[0], row_no, cells))
                if len(rows) == _ROWS_PER_BATCH:
                    yield build_batch(file_metadata, rows)
                    rows = []
        if rows:
            yield build_batch(file_metadata, rows)


def is_header_row() -> Column:
    return col("row_no") == HEADER_ROW


def is_readable() -> Column:
    return col("headers").isNotNull()


def extract_headers(parsed_df: DataFrame) -> DataFrame:
    """Return one row per parsed file, with its ``headers``."""
    return parsed_df.filter(is_header_row()).drop("row_no", "cells", "filled")


def extract_cells(parsed_df: DataFrame) -> DataFrame:
    """Explode the data rows into one row per non-null cell, with its position and column header."""
    cells = parsed_df.filter(~is_header_row()).select(
        "*", posexplode("cells").alias("index", "cell_value")
    )
    return cells.filter(isnotnull("cell_value")).select(
        "file_id",
        "feed",
        "row_no",
        (col("index") + 1).alias("col_no"),
        get("headers", "index").alias("header"),
        "cell_value",
    )


def extract_feed_rows(
    parsed_df: DataFrame,
    feed: str,
    keep: Sequence[str],
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return one feed's data rows, with the ``keep`` columns followed by the feed's fields as strings."""
    rows = parsed_df.filter((col("feed") == feed) & ~is_header_row()).select(
        "*", resolve_field_positions(feed)
    )
    return rows.select(*keep, *extract_field_values(feed, config))

"""Deliver reports as formatted XLSX workbooks, each written by a task into its own folder."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from gatetally.functions import report_title
from gatetally.operators.attribution import MANAGER
from gatetally.operators.report import DISPLAY_HEADERS
from gatetally.operators.summaries import REPORT_MEASURES
from gatetally.sinks.xlsx import SheetRow, build_workbook
from gatetally.sources.xlsx import Workbook
from gatetally.storage.scratch import materialize
from gatetally.storage.task_files import TaskFileIO, repartition_files

# The names under which recipients expect the workbook and its tab.
FILE_NAME = "ASM_WISE_PG_BUSINESS_WITH_MERCHANT_COUNT.xlsx"
SHEET_NAME = "ASM WISE PG BUSINESS"

_TITLE_ROW, _HEADER_ROW = 1, 2
_SHEET_ROWS_SCHEMA = "array<struct<sheet_row: bigint, cells: array<string>, fill_color: string, bold: boolean>>"


def write_report_workbooks(
    reports: DataFrame, targets: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Write one workbook per row of ``targets``, replacing an earlier one, and return their ``scope`` and ``path``.

    ``targets`` gives each report's ``scope`` columns, its ``report_date`` and a qualified ``folder``. A target
    without rows in ``reports`` gets just the title and the headers. A task holds one report at a time, which has
    a line per manager and must fit on a sheet.
    """
    numbers = [col(name).cast("string") for name in REPORT_MEASURES]
    report_line = _build_row_struct(
        col("row_order") + _HEADER_ROW, col("row_kind"), list(MANAGER), numbers
    )
    bodies = reports.groupBy(*scope).agg(
        sort_array(collect_list(report_line)).alias("body")
    )
    top = array(
        _build_row_struct(lit(_TITLE_ROW), lit("title"), [report_title("report_date")]),
        _build_row_struct(
            lit(_HEADER_ROW),
            lit("header"),
            [lit(header) for header in DISPLAY_HEADERS.values()],
        ),
    )
    sheets = targets.join(bodies, list(scope), "left").select(
        *scope,
        concat_ws("/", "folder", lit(FILE_NAME)).alias("path"),
        coalesce(concat(top, "body"), top).alias("lines"),
    )
    write = arrow_udf(_write_files, "string").asNondeterministic()
    written = repartition_files(sheets, ["path"]).select(
        *scope, write("path", "lines").alias("path")
    )
    return materialize(written, "written-workbooks")


def read_report_workbooks(written: DataFrame, scope: Sequence[str]) -> DataFrame:
    """What the workbooks at ``path`` hold: each sheet row's labels, total and appearance."""
    lines = repartition_files(written, ["path"]).select(
        *scope, inline(arrow_udf(_read_files, _SHEET_ROWS_SCHEMA)("path"))
    )
    total = get("cells", list(DISPLAY_HEADERS).index("total_amount"))
    return lines.select(
        *scope,
        "sheet_row",
        get("cells", 0).alias("label"),
        get("cells", 1).alias("asm"),
        when(col("sheet_row") > _HEADER_ROW, total.cast("double")).alias(
            "total_amount"
        ),
        "fill_color",
        "bold",
    )


def _build_row_struct(
    sheet_row: Column, look: Column, texts: list, numbers: Sequence[Column] = ()
) -> Column:
    return struct(
        sheet_row.cast("long").alias("sheet_row"),
        look.alias("look"),
        array(*texts).alias("texts"),
        array(*numbers).cast("array<string>").alias("numbers"),
    )


def _write_files(paths: pa.Array, sheets: pa.Array) -> pa.Array:
    files = TaskFileIO()
    for path, sheet in zip(paths.to_pylist(), sheets):
        lines = [
            SheetRow(line["look"], line["texts"], line["numbers"])
            for line in sheet.as_py()
        ]
        files.write(path, build_workbook(SHEET_NAME, lines))
    return paths


def _iter_sheet_rows(content: bytes) -> Iterator[dict]:
    workbook = Workbook(content)
    for row_no, cells, style in workbook.rows():
        fill_color, bold = workbook.appearance(style)
        yield {
            "sheet_row": row_no,
            "cells": cells,
            "fill_color": fill_color,
            "bold": bold,
        }


def _read_files(paths: pa.Array) -> pa.Array:
    files = TaskFileIO()
    fields = {
        "sheet_row": pa.int64(),
        "cells": pa.list_(pa.string()),
        "fill_color": pa.string(),
        "bold": pa.bool_(),
    }
    return pa.array(
        [list(_iter_sheet_rows(files.read(path))) for path in paths.to_pylist()],
        pa.list_(pa.struct(fields)),
    )

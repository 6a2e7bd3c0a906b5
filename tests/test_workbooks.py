"""Tests for raw workbook parsing and per-batch reports. Corrupt files are synthetic test data."""

import os
import random
from datetime import date, datetime

import pytest

from gatetally.incremental.batches import BatchReports
from gatetally.plans import reports_sql, workbooks
from gatetally.sources.workbooks import parse_workbooks
from gatetally.sources.xlsx import READ_ERRORS, Workbook
from tests.support.compare import assert_rows_equal, run_sql, collect_tuples
from tests.support.messy import generate_messy_tables
from tests.support.session import get_final_plan, settings, stopped_at_commit
from tests.support.tables import make_df, write_tables
from tests.support.workbooks import (
    BUILT_IN_DATE,
    CURRENCY,
    CUSTOM_DATE,
    ORDER_HEADERS,
    make_batch_files,
    make_raw_workbook,
    make_sheet_xml,
    workbook,
)

NORTH_HIERARCHY_ROW = ["C1", "North", "N1"]


def make_order_row(amount, added_at=None, request_no="O1"):
    return [request_no, "C1", "Shop", "captured", "PG-2", amount, added_at]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>7.0</v></c>", "7"),
        ("<c><v>5622.0299999999997</v></c>", "5622.03"),
        ("<c><v>1E+21</v></c>", "1000000000000000000000"),
        ("<c><v>-1.5E-7</v></c>", "-0.00000015"),
        (f'<c s="{CURRENCY}"><v>45356</v></c>', "45356"),
        (f'<c s="{CUSTOM_DATE}"><v>45356</v></c>', "2024-03-05 00:00:00"),
        (f'<c s="{BUILT_IN_DATE}"><v>45356.999999</v></c>', "2024-03-06 00:00:00"),
        (f'<c s="{BUILT_IN_DATE}"><v>1</v></c>', "1900-01-01 00:00:00"),
        (f'<c s="{BUILT_IN_DATE}"><v>1e20</v></c>', "#N/A"),
        ('<c t="d"><v>2024-03-05T10:00:00.6Z</v></c>', "2024-03-05 10:00:01"),
        ('<c t="b"><v>0</v></c>', "FALSE"),
        ('<c t="e"><v>#REF!</v></c>', "#N/A"),
        ('<c t="str"><f>A1</f><v> 007</v></c>', " 007"),
        ("<c><f>1+1</f><v>2</v></c>", "2"),
        ('<c t="s"><v>1</v></c>', "Rich text"),
        ('<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c>', "a\rb_x000D_"),
        ('<c t="s"><v>0</v></c>', None),
        ("<c><f>1+1</f></c>", None),
    ],
)
def test_cell_text(cell, text):
    shared_strings = "<si><t/></si><si><r><t>Rich</t></r><r><t> text</t></r><rPh><t>reading</t></rPh></si>"
    ((_, cells, _),) = Workbook(
        make_raw_workbook(f"<row>{cell}</row>", shared_strings)
    ).rows()
    assert cells == ([text] if text else [])


def test_parses_1904_dates_and_multi_letter_column_references():
    content = make_raw_workbook(
        f'<row r="3"><c r="AB3" s="{BUILT_IN_DATE}"><v>0.5</v></c></row>', date1904=True
    )
    assert [row[:2] for row in Workbook(content).rows()] == [
        (3, [None] * 27 + ["1904-01-01 12:00:00"])
    ]


def test_random_byte_corruption_raises_only_expected_errors():
    content = workbook(ORDER_HEADERS, make_order_row(5))
    rng = random.Random(1)
    for _ in range(3000):
        corrupted = bytearray(content)
        corrupted[rng.randrange(len(content))] = rng.randrange(256)
        try:
            list(Workbook(bytes(corrupted)).rows())
        except READ_ERRORS:
            continue


def test_cell_positions_are_preserved_and_corrupt_files_are_quarantined(
    spark, tmp_path
):
    valid_bytes = workbook(
        ["id", None, "NA"], [7.0, " x ", "N/A"], [], ["", None, "n/A", "beyond"]
    )
    partially_corrupt_bytes = make_raw_workbook(
        make_sheet_xml([["id"], [1]]) + "<row><c><v>not a number</v></c></row>"
    )
    contents = [
        valid_bytes,
        valid_bytes,
        None,
        b"",
        b"<html></html>",
        valid_bytes[:-40],
        partially_corrupt_bytes,
    ]
    files = [
        {"batch_id": 1, "feed": "orders", "file_bytes": content} for content in contents
    ]

    cells_df = workbooks.ingest_workbooks(
        spark, write_tables(tmp_path, export_workbooks=files), str(tmp_path / "out")
    )

    expected_cells = [
        (2, 1, "id", "7"),
        (2, 2, None, " x "),
        (4, 3, "NA", "n/A"),
        (4, 4, None, "beyond"),
    ]
    assert_rows_equal(
        cells_df,
        [(file_id, "orders", *cell) for file_id in (1, 2) for cell in expected_cells],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert sorted(row.file_id for row in quarantine_df.collect()) == [3, 4, 5, 6, 7]


def test_header_check_reads_whole_files_but_returns_one_row_per_file_and_shuffles_once(
    spark,
):
    contents = [
        workbook(["id"], [1], [2]),
        make_raw_workbook(make_sheet_xml([["id"], [1]]) + "<row><c><v>x</v></c></row>"),
        b"",
    ]
    files_df = make_df(
        spark, "export_workbooks", [{"file_bytes": content} for content in contents]
    ).coalesce(1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        parsed_df = parse_workbooks(
            files_df, ["file_id"], spark.range(1, 3).toDF("file_id"), headers_only=True
        )
        # One shuffle for the files and one for the selected file IDs.
        assert get_final_plan(parsed_df).count("Exchange") == 2
    assert_rows_equal(parsed_df.select("file_id", "headers"), [(1, ("id",)), (2, None)])


def test_run_status_reports_the_first_failed_check(spark, tmp_path):
    orders_without_amount = workbook(["RequestNo", "code", "Retailer", "STATUS"])
    files = [
        *make_batch_files(1),
        *make_batch_files(2, hierarchy_file=False, orders_file=None),
        *make_batch_files(3, orders_file=b"cut off"),
        *make_batch_files(4, orders_file=workbook(["Retailer", "Code"])),
        *make_batch_files(
            5,
            orders_file=orders_without_amount,
            payments_file=workbook(["Order Id ", "Status", "Total Amount"]),
        ),
        *make_batch_files(6, orders_file=orders_without_amount),
        {"batch_id": 7, "feed": "refunds"},
        *make_batch_files(8, payments_file=None),
        *make_batch_files(8),
        {"batch_id": 8, "feed": "orders", "received_at": datetime(2020, 1, 1)},
    ]
    workbooks.report_run_status(
        spark, write_tables(tmp_path, export_workbooks=files), str(tmp_path / "out")
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "run_status")),
        [
            (1, "ok", None, ()),
            (2, "file_missing", "hierarchy", ()),
            (3, "unreadable", "orders", ()),
            (4, "missing_columns", "orders", ("RequestNo", "code")),
            (5, "missing_columns", "payments", ("Order Id",)),
            (6, "missing_columns", "orders", ("PGType", "amount")),
            (7, "file_missing", "hierarchy", ()),
            (8, "ok", None, ()),
        ],
    )


def test_each_batch_report_uses_only_its_own_sheets(spark, tmp_path):
    columns = {
        "gateway_orders": [
            "request_no",
            "code",
            "retailer",
            "status",
            "pg_type",
            "amount",
            "added_at",
        ],
        "payments": ["order_id", "status", "amount", "pg_type"],
        "account_hierarchy": ["code", "head", "asm", "parent_code"],
    }
    files, expected = [], []
    for batch_id in (1, 2, 3):
        messy_tables = generate_messy_tables(batch_id)
        # A sheet cannot distinguish an empty string from an empty cell.
        tables = {
            table: [
                {name: row[name] or None for name in columns[table]}
                for row in messy_tables[table]
            ]
            for table in columns
        }
        files += make_batch_files(
            batch_id,
            *[[list(row.values()) for row in rows] for rows in tables.values()],
        )
        reference_report = run_sql(
            write_tables(tmp_path / str(batch_id), **tables),
            reports_sql.RECONCILIATION_REPORT_SQL,
        )
        expected += [(batch_id, *row) for row in collect_tuples(reference_report)]
    files += make_batch_files(
        4, [make_order_row(5)], hierarchy=[NORTH_HIERARCHY_ROW], payments_file=False
    )

    assert_rows_equal(
        workbooks.workbook_report_job(
            spark, write_tables(tmp_path, export_workbooks=files)
        ),
        expected,
    )


def test_only_non_trailing_blank_rows_match_null_join_keys(spark, tmp_path):
    orders = [
        make_order_row(5),
        [],
        [""],
        make_order_row(5, request_no="O2"),
        [""],
        [""],
    ]
    files = make_batch_files(
        1, orders, [[None, "Accepted", 100, "PG-5"]], [NORTH_HIERARCHY_ROW]
    )
    reports_df = workbooks.workbook_report_job(
        spark, write_tables(tmp_path, export_workbooks=files)
    )
    grand_total_df = reports_df.filter("row_kind = 'grand_total'").select(
        "pg5_amount", "report_date"
    )
    assert_rows_equal(grand_total_df, [(200, date(2024, 3, 5))])


def test_interrupted_run_resumes_and_new_files_replace_a_batch(spark, tmp_path):
    def run_reports(files):
        batch_reports = BatchReports(spark, str(tmp_path))
        num_processed = batch_reports.run(
            make_df(spark, "export_workbooks", files), batches_per_wave=4
        )
        return num_processed, dict(
            collect_tuples(
                batch_reports.reports().groupBy("batch_id").sum("total_amount")
            )
        )

    files = [
        file
        for batch_id in range(1, 9)
        for file in make_batch_files(
            batch_id, [make_order_row(batch_id)], hierarchy=[NORTH_HIERARCHY_ROW]
        )
    ]
    with stopped_at_commit(2):
        run_reports(files)
    num_processed, totals = run_reports(files)
    assert 0 < num_processed < 8 and totals == {
        batch_id: 3 * batch_id for batch_id in range(1, 9)
    }

    resent_files = [
        *make_batch_files(1, [make_order_row(100)], hierarchy=[NORTH_HIERARCHY_ROW]),
        *make_batch_files(2, orders_file=None),
        *make_batch_files(3),
    ]
    assert run_reports(files + resent_files) == (
        3,
        {1: 300, **{batch_id: 3 * batch_id for batch_id in range(4, 9)}},
    )
    assert run_reports(files + resent_files)[0] == 0


def test_exports_formatted_workbooks_from_an_input_folder(spark, tmp_path):
    batches = {
        "batch_id=1": make_batch_files(
            1,
            [make_order_row(5.25, "2024-01-02")],
            hierarchy=[["C1", "Total <Retail>\r", " N1 "]],
        ),
        "batch_id=2": make_batch_files(2),
        "west 100% + east": make_batch_files(3, orders_file=b""),
    }
    for folder, files in batches.items():
        (tmp_path / "in" / folder).mkdir(parents=True)
        for file in files:
            path = tmp_path / "in" / folder / f"Daily {file['feed'].title()}.xlsx"
            path.write_bytes(file["file_bytes"])
            os.utime(path, (0, datetime(2024, 2, 9, 18).timestamp()))

    exported_df = workbooks.export_report_workbooks(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )

    title = "ASM WISE PG BUSINESS WITH MERCHANT COUNT"
    assert_rows_equal(
        exported_df,
        [
            (1, 1, f"{title} 02 JAN 2024", None, None, "4472C4", True),
            (1, 2, "Head", "ASM", None, "FFFF00", True),
            (1, 3, "Total <Retail>\r", " N1 ", 5.25, "FFFFFF", False),
            (1, 4, "Total <Retail>\r Total", None, 5.25, "DDEBF7", True),
            (1, 5, "Grand Total", None, 5.25, "4472C4", True),
            (2, 1, f"{title} 09 FEB 2024", None, None, "4472C4", True),
            (2, 2, "Head", "ASM", None, "FFFF00", True),
        ],
    )
    failed_df = (
        BatchReports(spark, str(tmp_path / "out")).run_log().filter("outcome <> 'ok'")
    )
    assert_rows_equal(
        failed_df.select("outcome", "failed_feed"), [("unreadable", "orders")]
    )
    assert len(list((tmp_path / "out" / "workbooks" / "batch_id=1").iterdir())) == 1


def test_exported_sample_workbooks_match_stored_reports(spark, samples, tmp_path):
    exported_df = workbooks.export_report_workbooks(
        spark, str(samples / "sf0.001"), str(tmp_path)
    )
    reports_df = workbooks.workbook_report_job(
        spark, str(samples / "sf0.001"), str(tmp_path)
    )
    expected_df = reports_df.selectExpr(
        "batch_id", "row_order + 2", "head", "nullif(asm, '')", "double(total_amount)"
    )
    assert not expected_df.isEmpty()
    assert_rows_equal(
        exported_df.filter("sheet_row > 2").drop("fill_color", "bold"), expected_df
    )

"""Test the report job's entry point, input formats and published outputs."""

import csv
import zipfile
from datetime import date, datetime
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from gatetally import ReportConfig, cli, report_job
from gatetally.operators.report import find_report_date, build_undated_report
from gatetally.plans import reports
from gatetally.report_job import run_report
from gatetally.sinks.reports import publish_report
from gatetally.sinks.tables import swap_table
from gatetally.sources.feeds import FEEDS, MissingColumnsError, conform_columns
from gatetally.sources.inputs import UnreadableInputError, read_input
from gatetally.sources.tables import Tables
from gatetally.sources.xlsx import Workbook
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.session import settings
from tests.support.tables import account, make_df, order, payment, write_tables
from tests.support.workbooks import HIERARCHY_HEADERS, workbook

EXPORTS = {
    "orders": [
        ["AMOUNT", "RequestNo", "code", "Retailer", "Status", "pgtype", "addeddate"],
        [100, "007", "C1", 'Shop, "Two"', "Captured", "PG-2", "N/A"],
        [1, "7", "C9", "Elsewhere", "failed", "PG-5", "2024-03-05"],
        [1, "8", "C1", "N/A", "captured", "PG-2", "2024-03-01"],
    ],
    "payments": [
        ["Order Id", "Status", "Total Amount"],
        ["007", "accepted", 20.5],
        ["7", "accepted", 3],
    ],
    "hierarchy": [HIERARCHY_HEADERS, ["C1", "North", "N1", None]],
}


def write_export_files(folder, suffix, **overrides) -> list[str]:
    for feed, rows in {**EXPORTS, **overrides}.items():
        if suffix == "xlsx":
            (folder / f"{feed}.xlsx").write_bytes(
                rows if isinstance(rows, bytes) else workbook(*rows)
            )
        elif suffix == "parquet":
            columns = {
                header: [None if v == "N/A" else v for v in values]
                for header, *values in zip(*rows)
            }
            if feed == "orders":
                days = columns["addeddate"]
                columns["addeddate"] = [
                    day and datetime.fromisoformat(f"{day} 10:00:00.5") for day in days
                ]
            pq.write_table(pa.table(columns), folder / f"{feed}.parquet")
        else:
            with open(folder / f"{feed}.csv", "w", newline="") as csv_file:
                csv.writer(csv_file).writerows(rows)
    return [str(folder / f"{feed}.{suffix}") for feed in EXPORTS]


def table_paths(folder, **tables) -> list[str]:
    write_tables(folder, **tables)
    return [
        f"{folder}/{name}.parquet"
        for name in ("gateway_orders", "payments", "account_hierarchy")
    ]


@pytest.mark.parametrize("suffix", ["xlsx", "csv", "parquet"])
def test_writes_formatted_workbook_from_exports(spark, tmp_path, suffix):
    output = tmp_path / "daily report"
    assert (
        cli.main(
            ["report", *write_export_files(tmp_path, suffix), str(output), "--workbook"]
        )
        == 0
    )

    workbook_path = output / "ASM_WISE_PG_BUSINESS_WITH_MERCHANT_COUNT.xlsx"
    rows = [cells for _, cells, _ in Workbook(workbook_path.read_bytes()).rows()]
    assert rows[0] == ["ASM WISE PG BUSINESS WITH MERCHANT COUNT 05 MAR 2024"]
    assert rows[1][:4] == ["Head", "ASM", "FTD PG-2", "Outlet Count PG-2"]
    assert rows[2:] == [
        ["North", "N1", "101", "1", "20.5", "1", "121.5", "1"],
        ["North Total", None, "101", "1", "20.5", "1", "121.5", "1"],
        ["Grand Total", None, "101", "1", "23.5", "1", "124.5", "1"],
    ]
    with zipfile.ZipFile(workbook_path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    sheet = parts["xl/worksheets/sheet1.xml"]
    assert (
        parts["xl/workbook.xml"].find(".//{*}sheet").get("name")
        == "ASM WISE PG BUSINESS"
    )
    assert sheet.find(".//{*}mergeCell").get("ref") == "A1:H1"
    assert sheet.find(".//{*}c[@r='C3']").get("t") is None


def test_invalid_inputs_fail_the_run_and_preserve_previous_report(spark, tmp_path):
    output = str(tmp_path / "out")
    valid_inputs = table_paths(
        tmp_path, gateway_orders=[order("O1")], account_hierarchy=[account("C1")]
    )
    assert run_report(spark, *valid_inputs, output).succeeded

    incomplete_payments = write_export_files(
        tmp_path, "xlsx", payments=[["order id", "Status"]]
    )[1]
    run = run_report(
        spark, valid_inputs[0], incomplete_payments, valid_inputs[2], output
    )
    assert not run and run.error.missing == ["Order Id", "Total Amount"]

    run = run_report(spark, valid_inputs[0], valid_inputs[2], valid_inputs[2], output)
    assert run.error.missing == ["order_id", "status", "amount"]
    with pytest.raises(MissingColumnsError):
        run.report_or_raise()

    empty_upload = write_export_files(tmp_path, "xlsx", hierarchy=b"")[2]
    assert isinstance(
        run_report(spark, *valid_inputs[:2], empty_upload, output).error,
        UnreadableInputError,
    )
    assert (
        cli.main(["report", *valid_inputs[:2], str(tmp_path / "absent.xlsx"), output])
        == 1
    )
    assert spark.read.parquet(f"{output}/report").count() == 3


def test_corrupt_parquet_pages_fail_the_run_and_preserve_previous_report(
    spark, tmp_path
):
    tables = {
        "gateway_orders": [order("O1")],
        "payments": [payment("O1")],
        "account_hierarchy": [account("C1")],
    }
    inputs = table_paths(tmp_path, **tables)
    output = str(tmp_path / "out")
    rows_before = collect_tuples(run_report(spark, *inputs, output).report)
    # Deliberately corrupt the data pages, leaving the footer intact so the file still opens.
    with open(inputs[1], "r+b") as payments_file:
        payments_file.seek(4)
        payments_file.write(b"\xff" * 400)
    run = run_report(spark, *inputs, output)
    assert run.cause == "error" and "payments.parquet" in run.message
    assert_rows_equal(spark.read.parquet(f"{output}/report"), rows_before)


def test_write_failure_preserves_previous_report(spark, tmp_path, monkeypatch):
    inputs = table_paths(
        tmp_path, gateway_orders=[order("O1")], account_hierarchy=[account("C1")]
    )
    output = tmp_path / "out"
    rows_before = collect_tuples(run_report(spark, *inputs, str(output)).report)
    files_before = sorted(output.rglob("*"))

    def failing_swap_table(df, path):
        return swap_table(
            df.withColumn("head", raise_error("no space left").cast("string")), path
        )

    monkeypatch.setattr(report_job, "swap_table", failing_swap_table)
    run = run_report(spark, *inputs, str(output))
    assert run.cause == "error" and "no space left" in run.message
    assert_rows_equal(spark.read.parquet(str(output / "report")), rows_before)
    assert sorted(output.rglob("*")) == files_before


def test_swap_table_rejects_multi_file_target(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(4, numPartitions=2).write.parquet(path)
    with pytest.raises(FileExistsError):
        swap_table(spark.range(1), path)
    assert spark.read.parquet(path).count() == 4


def test_report_date_uses_additional_time_formats(spark, tmp_path):
    orders = [
        order("O1", added_at="05-Mar-2024", row_no=10**6),
        order("O2", added_at="2024-01-01", row_no=10**12),
    ]
    inputs = table_paths(
        tmp_path, gateway_orders=orders, account_hierarchy=[account("C1")]
    )
    output = f"{tmp_path}/out"
    assert run_report(spark, *inputs, output).report_date == date(2024, 1, 1)
    assert (
        cli.main(
            [
                "report",
                *inputs,
                output,
                "--time-format",
                "yyyyMMdd",
                "--time-format",
                "dd-MMM-yyyy",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{output}/report").first().report_date == date(
        2024, 3, 5
    )


@pytest.mark.parametrize(
    ("retailer", "is_split"), [("Shop", True), ("Two\nlines", False)]
)
def test_csv_directory_is_read_in_file_order_and_split_unless_multiline(
    spark, tmp_path, retailer, is_split
):
    (tmp_path / "orders.csv").mkdir()
    days_by_file = {
        "part-0.csv": ["?"] * 900 + ["2024-01-01"] + ["2024-03-03"] * 900,
        "part-1.csv": ["2024-02-02"] * 4000,
    }
    for name, days in days_by_file.items():
        with open(tmp_path / "orders.csv" / name, "w", newline="") as csv_file:
            rows = [[1, "O1", "C1", retailer, "captured", "PG-2", day] for day in days]
            csv.writer(csv_file).writerows([EXPORTS["orders"][0], *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        orders = read_input(spark, str(tmp_path / "orders.csv"), "orders")
        assert find_report_date(orders).report_date == date(2024, 1, 1)
        assert_rows_equal(orders.groupBy("retailer").count(), [(retailer, 5801)])
        assert (orders.rdd.getNumPartitions() > 10) == is_split


def test_empty_report_overwrites_previous_report_and_warns(spark, tmp_path):
    output = str(tmp_path / "out")
    valid_inputs = table_paths(
        tmp_path / "good",
        gateway_orders=[order("O1")],
        account_hierarchy=[account("C1")],
    )
    first_run = run_report(spark, *valid_inputs, output)
    assert first_run.warnings == ()

    unmapped_inputs = table_paths(
        tmp_path / "unmapped",
        gateway_orders=[order("O1", added_at=None)],
        payments=[payment("O1")],
    )
    run = run_report(
        spark, *unmapped_inputs, output, ReportConfig(fallback_date=date(2020, 1, 2))
    )
    assert run.succeeded and run.report_date == date(2020, 1, 2)
    assert (
        "readable date" in run.warnings[0]
        and "no transaction is mapped" in run.warnings[1]
    )
    stored = spark.read.parquet(f"{output}/report")
    assert stored.isEmpty() and stored.columns == first_run.report.columns


def test_publish_overwrites_one_date_partition_and_round_trips_values(spark, tmp_path):
    names = [
        " padded ",
        "a,b",
        'say "hi"',
        "cr\rlf\r\nend\n",
        "back\\slash\\",
        "\\N",
        "",
        '""',
        "#1",
        "दुकान",
        "null",
    ]
    names += ["nul\0byte", "\ufeffmarked", "\ttab\t", " ", '\\"', "\r"]
    orders = make_df(
        spark,
        "gateway_orders",
        [order(name, name, amount="1234567890123456.7891") for name in names],
    )
    hierarchy = make_df(
        spark, "account_hierarchy", [account(name, name, name) for name in names]
    )
    report_df = build_undated_report(
        orders, make_df(spark, "payments", []), hierarchy
    ).checkpoint()
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)

    monday_report = publish_report(report_df, str(tmp_path), monday)
    for _ in range(2):
        assert_rows_equal(
            publish_report(report_df, str(tmp_path), tuesday).select(
                *report_df.columns
            ),
            report_df,
        )
    assert publish_report(
        report_df.filter(lit(False)), str(tmp_path), tuesday
    ).isEmpty()

    assert_rows_equal(monday_report.select(*report_df.columns), report_df)
    (empty_csv,) = (tmp_path / "report_date=2024-03-05").glob("*.csv")
    assert empty_csv.read_text().splitlines() == [
        "Head,ASM,FTD PG-2,Outlet Count PG-2,FTD PG-5,Outlet Count PG-5,Total PG,Total Outlet Count,"
        "row_order,row_kind,title"
    ]


def test_published_report_title_preserves_mistyped_year(spark, tmp_path):
    orders = [order("O1", added_at="0224-03-05")]
    data_dir = write_tables(
        tmp_path, gateway_orders=orders, account_hierarchy=[account("C1")]
    )
    assert (
        reports.publish_report(spark, data_dir).first().title.endswith(" 05 MAR 0224")
    )


def test_case_insensitive_duplicate_headers_resolve_to_leftmost_column(spark):
    headers = [
        "AMOUNT",
        "amount",
        "RequestNo",
        "Code",
        "code",
        "Retailer",
        "Status",
        "PGTYPE",
        "a.b",
    ]
    export = spark.createDataFrame([tuple(range(len(headers)))], headers)
    conformed = conform_columns(export, FEEDS["orders"])
    assert conformed.columns == [
        "request_no",
        "code",
        "retailer",
        "status",
        "pg_type",
        "amount",
    ]
    assert collect_tuples(conformed) == [("2", "4", "5", "6", "7", "0")]


def test_table_missing_a_schema_column_is_rejected(spark, tmp_path):
    make_df(spark, "payments", []).drop("amount").write.parquet(
        str(tmp_path / "payments.parquet")
    )
    with pytest.raises(MissingColumnsError, match="amount"):
        Tables(spark, str(tmp_path)).read("payments")


def test_cli_lists_and_runs_jobs(spark, messy_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "manager_roster" in capsys.readouterr().out
    assert cli.main(["run", "manager_roster", messy_dir, str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "manager_roster")).columns == [
        "head",
        "asm",
    ]

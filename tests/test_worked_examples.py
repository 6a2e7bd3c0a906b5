"""Check jobs against hand-calculated results on small inputs, and verify the side tables they must write."""

from datetime import date, datetime, timedelta

import pytest

from gatetally.cli import jobs
from tests.support.compare import assert_rows_equal
from tests.support.session import plans_run, find_table_scans
from tests.support.tables import NOON, account, order, payment, write_tables
from tests.support.workbooks import HIERARCHY_HEADERS


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


@pytest.fixture
def stored(spark, tmp_path):
    def run_and_read(job_name: str, output_table: str, **tables):
        jobs()[job_name](spark, write_tables(tmp_path, **tables), str(tmp_path / "out"))
        return spark.read.parquet(str(tmp_path / "out" / output_table))

    return run_and_read


def after(**elapsed) -> datetime:
    return NOON + timedelta(**elapsed)


def test_money_bridge(run):
    hierarchy = [
        account("twice"),
        account("twice"),
        account("no asm", asm=None),
        account("losing", asm="N2"),
    ]
    orders = [
        order("A", "twice", amount="100"),
        order("B", "no asm", amount="20"),
        order("C", "unknown", amount="3"),
    ]
    orders.append(order("D", "losing", amount="-7"))
    payments = [payment("A", "1000"), payment("nobody's", "50")]
    assert_rows_equal(
        run(
            "money_bridge",
            gateway_orders=orders,
            payments=payments,
            account_hierarchy=hierarchy,
        ),
        [
            ("PG-2", 116, 100, 3, 20, -7, 200, 200),
            ("PG-5", 1050, 1000, 50, 0, 0, 2000, 2050),
        ],
    )


def test_order_payment_balance(run):
    orders = [order(request_no, pg_type="PG-5") for request_no in "USHOR"]
    orders.append(order("R", pg_type="PG-5", status="refunded"))
    payments = [
        payment("S", "4"),
        payment("S", "6.0"),
        payment("H", "junk"),
        payment("O", "11"),
        payment("R"),
    ]
    assert_rows_equal(
        run(
            "order_payment_balance",
            gateway_orders=orders,
            payments=[*payments, payment("X"), payment(None)],
        ),
        [
            ("U", 10, 0, 0, -10, "unpaid"),
            ("S", 10, 2, 10, 0, "settled"),
            ("H", 10, 1, 0, -10, "short"),
            ("O", 10, 1, 11, 1, "over"),
            ("R", 0, 1, 10, 10, "not_due"),
            ("X", 0, 1, 10, 10, "no_order"),
        ],
    )


def test_duplicate_payments(run):
    payments = [
        payment("A", "50", received_at=after(seconds=90.9), source_file="late.xlsx"),
        payment("A", "50.00"),
    ]
    payments += [
        payment("A", "5e1"),
        payment("A", "51"),
        *[payment("A", "junk"), payment(None)] * 2,
    ]
    duplicates_df = run("duplicate_payments", payments=payments)
    assert_rows_equal(
        duplicates_df, [(3, "A", 50, 2, 2, 0, True), (1, "A", 50, 2, 3, 90, False)]
    )


def test_amount_outliers(run):
    # Twenty entries, with the payment counted twice: the quartiles are 5 and 15, so the outlier threshold is 45.
    orders = [order("twice", amount="1"), order("twice", amount="2")]
    orders += [
        order("other", amount=str(amount)) for amount in (*range(3, 18), 45, 0, -4)
    ]
    orders += [order("small", "C2", amount=str(amount)) for amount in (*[1] * 18, 900)]
    outliers_df = run(
        "amount_outliers", gateway_orders=orders, payments=[payment("twice", "46")]
    )
    assert_rows_equal(outliers_df, [("PG-5", 1, "C1", 46, 5, 15)] * 2)


def test_order_retry_sessions(run):
    attempts = [
        (0, "failed"),
        (900, "failed"),
        (1800, "Captured"),
        (2701, "captured"),
        (9000, "failed"),
    ]
    orders = [
        order("O", status=status, added_at=str(after(seconds=seconds)))
        for seconds, status in attempts
    ]
    assert_rows_equal(
        run(
            "order_retry_sessions",
            gateway_orders=[*orders, order("O", None), order("O", added_at="?")],
        ),
        [
            (1, "C1", "Shop", 10, NOON, after(seconds=1800), 3, "recovered"),
            (
                4,
                "C1",
                "Shop",
                10,
                after(seconds=2701),
                after(seconds=2701),
                1,
                "first_try",
            ),
            (5, "C1", "Shop", 10, after(seconds=9000), after(seconds=9000), 1, "lost"),
        ],
    )


TABLES_WITH_CORRECTIONS = {
    "account_hierarchy": [account("C1"), account("C1")],
    "hierarchy_updates": [
        account("C1", asm="overruled", received_at=after(days=1)),
        account("C1", asm="N2", received_at=after(days=1)),
        account("C1", removed=True, received_at=after(days=2)),
        account("C1", asm="N3", received_at=after(days=3)),
        account(None, asm="ignored"),
    ],
}


def test_as_of_attribution(run):
    orders = [
        order(f"O{day}", amount=str(10**day), received_at=after(days=day))
        for day in range(3)
    ]
    payments = [payment("O0", "7", received_at=after(days=4))]
    assert_rows_equal(
        run(
            "as_of_attribution",
            gateway_orders=orders,
            payments=payments,
            **TABLES_WITH_CORRECTIONS,
        ),
        [
            ("North", "N1", 2, 1, 0, 0, 2, 1),
            ("North", "N2", 10, 1, 0, 0, 10, 1),
            (None, None, 100, 1, 0, 0, 100, 1),
            ("North", "N3", 0, 0, 7, 1, 7, 1),
        ],
    )


def test_hierarchy_history(run):
    assert_rows_equal(
        run("hierarchy_history", **TABLES_WITH_CORRECTIONS),
        [
            ("C1", None, "North", "N1", None, after(days=1), False),
            ("C1", after(days=1), "North", "N2", None, after(days=2), False),
            ("C1", after(days=3), "North", "N3", None, None, True),
        ],
    )


def test_rolling_active_outlets(run):
    orders = [
        order("O", retailer=f"Shop {day}", received_at=after(days=day))
        for day in (0, 0, 6, 7, 28)
    ]
    hierarchy = [account("C1"), account("C2", "South")]
    north_counts = {0: (1, 1, 1), 6: (1, 2, 2), 7: (1, 2, 3), 28: (1, 1, 3)}
    south_counts = {0: (1, 1, 1), 6: (0, 1, 1), 7: (0, 0, 1), 28: (0, 0, 0)}
    expected_by_head = {"North": north_counts, "South": south_counts}
    assert_rows_equal(
        run(
            "rolling_active_outlets",
            gateway_orders=[*orders, order("O", "C2")],
            account_hierarchy=hierarchy,
        ),
        [
            (head, after(days=day).date(), *counts)
            for head, counts_by_day in expected_by_head.items()
            for day, counts in counts_by_day.items()
        ],
    )


def test_weekly_manager_ranking(run):
    sales = [
        ("A", 0, "40"),
        ("B", 5, "40"),
        ("C", 0, "20"),
        ("A", 6, "-5"),
        ("B", 14, "8"),
    ]
    orders = [
        order("O", code, amount=amount, received_at=after(days=day))
        for code, day, amount in sales
    ]
    hierarchy = [account(code, asm=code) for code in "ABC"]
    assert_rows_equal(
        run(
            "weekly_manager_ranking", gateway_orders=orders, account_hierarchy=hierarchy
        ).drop("head"),
        [
            (date(2024, 3, 4), "A", 40, 1, 0.4, 40),
            (date(2024, 3, 4), "B", 40, 1, 0.4, 40),
            (date(2024, 3, 4), "C", 20, 3, 0.2, 20),
            (date(2024, 3, 11), "A", -5, 1, None, -45),
            (date(2024, 3, 18), "B", 8, 1, 1.0, 8),
        ],
    )


def test_manager_growth_bridge(run):
    sales = [
        ("steady", 1, "10"),
        ("steady", 2, "12"),
        ("away", 1, "5"),
        ("away", 3, "7"),
        (None, 4, "1"),
    ]
    orders = [
        order("O", "C1", retailer, amount, received_at=datetime(2024, month, 9))
        for retailer, month, amount in sales
    ]
    assert_rows_equal(
        run(
            "manager_growth_bridge",
            gateway_orders=orders,
            account_hierarchy=[account("C1")],
        ).drop("head", "asm"),
        [
            (date(2024, 1, 1), 0, 15, 2, 0, 0, 0, 15, 0, 0, 0),
            (date(2024, 2, 1), 15, 12, 0, 0, 1, 1, 0, 0, 2, -5),
            (date(2024, 3, 1), 12, 7, 0, 1, 0, 1, 0, 7, 0, -12),
        ],
    )


def test_resolve_amount_column(run):
    layouts = [
        ["Total Refund Amount", "Total Amount"],
        ["amount", "AMOUNT (total)"],
        [None, "Net amount"],
        ["Sum"],
    ]
    sheets = [{"feed": "payments", "headers": headers} for headers in layouts]
    rows = [
        {"sheet_id": sheet_id, "cells": cells}
        for sheet_id in (1, 2, 4)
        for cells in (["1", "20"], ["300"], None)
    ]
    assert_rows_equal(
        run(
            "resolve_amount_column",
            export_sheets=[*sheets, {"feed": "orders"}],
            sheet_rows=rows,
        ),
        [
            (1, "exact", "Total Amount", 2, 3, 20),
            (2, "total_amount", "AMOUNT (total)", 2, 3, 20),
            (3, "amount", "Net amount", 2, 0, 0),
            (4, "none", None, None, 3, None),
        ],
    )


@pytest.mark.parametrize("name", ["suppress_empty_report", "assemble_report"])
def test_unmatched_payments_alone_produce_no_grand_total(run, name):
    reversal_only_tables = {
        "gateway_orders": [order("O", amount="-1")],
        "account_hierarchy": [account("C1")],
    }
    assert run(name, payments=[payment("unknown")], **reversal_only_tables).isEmpty()


@pytest.mark.parametrize("name", ["pooled_exports_report", "load_hierarchy_exports"])
def test_invalid_sheets_are_quarantined(stored, name):
    sheets = [
        {"feed": "hierarchy", "headers": headers}
        for headers in (HIERARCHY_HEADERS, HIERARCHY_HEADERS[1:])
    ]
    quarantine_df = stored(name, "quarantine", export_sheets=sheets)
    assert_rows_equal(
        quarantine_df.select("sheet_id", "missing_columns"), [(2, ("code",))]
    )


def test_pooled_report_scans_sheet_rows_once(spark, run):
    with plans_run(spark) as plans:
        run("pooled_exports_report")
    assert len(find_table_scans(plans, "sheet_rows")) == 1


def test_flagged_payments_are_stored_as_exceptions(stored):
    exceptions_df = stored(
        "flag_unmatched_payments", "exceptions", payments=[payment("unknown")]
    )
    assert_rows_equal(
        exceptions_df.select("order_id", "reason"), [("unknown", "no_order")]
    )

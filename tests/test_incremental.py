"""Stateful jobs give the same result when run incrementally, rerun, or resumed after a failure."""

from datetime import date, datetime
from itertools import count
from unittest import mock

import pytest
from pyspark.sql import functions as F

from gatetally.incremental.backfill import backfill
from gatetally.incremental.ledger import Ledger
from gatetally.incremental.mapping import StoredMapping
from gatetally.incremental.order_state import OrderState
from gatetally.plans import (
    accounts_sql,
    exports,
    ledgers,
    ledgers_sql,
    outlets,
    reports,
)
from gatetally.sources.tables import Tables
from gatetally.storage.store import Store
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_tuples
from tests.support.messy import generate_messy_tables
from tests.support.session import plans_run, find_table_scans, stopped_at_commit
from tests.support.tables import (
    NOON,
    account,
    append_tables,
    make_df,
    order,
    payment,
    write_tables,
)
from tests.support.workbooks import PAYMENT_HEADERS


def make_order_on_day(day: int, amount: str) -> dict:
    return order(f"O{day}", amount=amount, received_at=datetime(2024, 3, day, 9))


def run_backfill(spark, folder, orders, **options) -> dict[int, int]:
    tables = {
        "gateway_orders": orders,
        "payments": [],
        "account_hierarchy": [account("C1")],
    }
    stored = backfill(
        *[make_df(spark, *table) for table in tables.items()], str(folder), **options
    )
    totals = (
        stored.filter("row_kind = 'grand_total'")
        .groupBy(F.day("report_day"))
        .sum("total_amount")
    )
    return dict(collect_tuples(totals))


def test_backfill_resumes_with_the_unfinished_days(spark, tmp_path):
    with stopped_at_commit(2):
        run_backfill(
            spark,
            tmp_path,
            [make_order_on_day(day, "1") for day in (1, 2, 3)],
            days_per_step=1,
        )
    updated_orders = [make_order_on_day(day, "2") for day in (1, 2, 3)]
    assert run_backfill(spark, tmp_path, updated_orders) == {1: 1, 2: 2, 3: 2}
    assert run_backfill(spark, tmp_path, updated_orders[:2]) == {1: 2, 2: 2}


def test_backfill_overwrites_or_clears_only_selected_days(spark, tmp_path):
    run_backfill(spark, tmp_path, [make_order_on_day(day, "1") for day in (1, 2, 3)])
    updated_orders = [
        make_order_on_day(1, "5"),
        make_order_on_day(2, "-5"),
        make_order_on_day(3, "5"),
    ]
    assert run_backfill(
        spark, tmp_path, updated_orders, days=[date(2024, 3, 1), date(2024, 3, 2)]
    ) == {1: 5, 3: 1}


def test_ledger_merge_resumes_and_is_idempotent(spark, messy_dir, tmp_path):
    with stopped_at_commit(2):
        ledgers.incremental_ledger_merge(spark, messy_dir, str(tmp_path))
    for _ in range(2):
        totals = ledgers.incremental_ledger_merge(spark, messy_dir, str(tmp_path))
        assert_matches_sql(totals, messy_dir, ledgers_sql.INCREMENTAL_LEDGER_MERGE_SQL)


@pytest.mark.parametrize(
    "job", [ledgers.incremental_ledger_merge, ledgers.order_state_upsert]
)
def test_rerun_ingests_new_rows_from_already_processed_months_and_exports(
    spark, tmp_path, job
):
    messy = generate_messy_tables()
    output = str(tmp_path / "out")
    data_dir = append_tables(
        tmp_path / "in", account_hierarchy=messy["account_hierarchy"]
    )
    for offset in (0, 1):
        append_tables(
            tmp_path / "in",
            gateway_orders=messy["gateway_orders"][offset::2],
            payments=messy["payments"][offset::2],
        )
        job(spark, data_dir, output)
    commits = Store(spark, output).applied
    assert_matches_sql(
        job(spark, data_dir, output),
        data_dir,
        getattr(ledgers_sql, f"{job.__name__.upper()}_SQL"),
    )
    assert Store(spark, output).applied == commits


def test_late_order_restates_totals_from_its_month_onward(spark, tmp_path):
    ledger = Ledger(
        Store(spark, str(tmp_path)),
        make_df(spark, "account_hierarchy", [account("C1")]),
    )
    payments = make_df(
        spark, "payments", [payment("O1", "7", received_at=datetime(2024, 1, 9))]
    )
    for month in (3, 2):
        orders = [
            order(
                "O1", pg_type="PG-5", row_no=month, received_at=datetime(2024, month, 9)
            )
        ]
        ledger.merge(make_df(spark, "gateway_orders", orders), payments)
    totals = ledger.totals().select(F.month("through_month"), "head", "pg5_amount")
    assert_rows_equal(totals, [(1, None, 7), (2, "North", 7), (3, "North", 14)])
    assert_rows_equal(ledger.lines().select("head", "pg5_entries"), [("North", 2)])


def test_ledger_merge_scans_stored_requests_once(spark, tmp_path):
    ledger = Ledger(
        Store(spark, str(tmp_path)),
        make_df(spark, "account_hierarchy", [account("C1")]),
    )
    for month in (1, 2):
        ingest_metadata = {"row_no": month, "received_at": datetime(2024, month, 9)}
        orders = [order(f"O{month}", **ingest_metadata)]
        payments = [payment(f"O{3 - month}", **ingest_metadata)]
        with plans_run(spark) as plans:
            ledger.merge(
                make_df(spark, "gateway_orders", orders),
                make_df(spark, "payments", payments),
            )
    assert len(find_table_scans(plans, "/requests/0000000000")) == 1
    assert_rows_equal(
        ledger.lines().select("request_no", "head", "pg5_entries"),
        [("O1", "North", 1), ("O2", "North", 1)],
    )


def test_early_payments_with_null_empty_or_duplicate_ids_are_reversed_once(
    spark, tmp_path
):
    ids = [None, "", "O1", "O1"]
    row_numbers = count(1)

    def make_rows(row_factory, month):
        return [
            row_factory(
                key, row_no=next(row_numbers), received_at=datetime(2024, month, 9)
            )
            for key in ids
        ]

    hierarchy = [
        account("C1"),
        account(None, "South", "S1"),
        account(None, "South", "S2"),
    ]
    data_dir = append_tables(
        tmp_path / "in", account_hierarchy=hierarchy, payments=make_rows(payment, 2)
    )
    for month in (3, 1, 4):
        append_tables(tmp_path / "in", gateway_orders=make_rows(order, month))
        totals = ledgers.incremental_ledger_merge(
            spark, data_dir, str(tmp_path / "out")
        )
    assert_matches_sql(totals, data_dir, ledgers_sql.INCREMENTAL_LEDGER_MERGE_SQL)


@pytest.mark.parametrize(
    "job",
    [
        ledgers.incremental_ledger_merge,
        ledgers.order_state_upsert,
        reports.daily_report_backfill,
    ],
)
def test_batch_time_range_is_pushed_down_to_scan(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, gateway_orders=[make_order_on_day(1, "1")])
    with plans_run(spark) as plans:
        job(spark, data_dir)
    scans = [
        scan for scan in find_table_scans(plans, "gateway_orders") if "amount" in scan
    ]
    assert scans and all(
        "GreaterThanOrEqual(received_at" in scan and "LessThan(received_at" in scan
        for scan in scans
    )


@pytest.mark.parametrize(
    "job", [ledgers.incremental_ledger_merge, ledgers.order_state_upsert]
)
def test_source_is_scanned_only_twice_across_all_months(spark, tmp_path, job):
    orders = [order("O1", received_at=datetime(2024, month, 9)) for month in (1, 2)]
    data_dir = write_tables(tmp_path / "in", gateway_orders=orders)
    scratch_dir = tmp_path / "scratch"
    with mock.patch(
        "gatetally.storage.scratch.shared_folder", return_value=str(scratch_dir)
    ), plans_run(spark) as plans:
        job(spark, data_dir, str(tmp_path / "out"))
    assert len(find_table_scans(plans, "gateway_orders")) == 2
    assert Store(spark, str(tmp_path / "out")).applied == [
        "rows of 2024-01",
        "rows of 2024-02",
    ]
    assert not list(scratch_dir.rglob("*.parquet"))


def test_merge_keeps_blank_and_duplicate_rows_and_skips_unchanged_months(
    spark, tmp_path
):
    january = datetime(2024, 1, 31, 23, 59, 59, 999999)
    february = datetime(2024, 2, 1)
    jan_orders = [
        order(key, row_no=row_no, received_at=january)
        for row_no, key in enumerate(("", None, "O1"))
    ]
    feb_orders = [
        order(key, None, None, None, row_no=2, received_at=february)
        for key in ("O1", "O1", None)
    ]
    state = OrderState(spark, str(tmp_path))
    for orders in ([], jan_orders, jan_orders[:1] + feb_orders, jan_orders[:1]):
        state.merge(make_df(spark, "gateway_orders", orders))
    assert Store(spark, str(tmp_path)).applied == ["rows of 2024-01", "rows of 2024-02"]
    current = state.current().select(
        "request_no", "code", "amount", "received_at", "versions"
    )
    assert_rows_equal(
        current, [("", "C1", 10, january, 1), ("O1", None, 0, february, 3)]
    )
    assert_rows_equal(
        state.quarantine().select("added_at", "source_file"),
        [(str(NOON), "export.xlsx")] * 2,
    )


def test_rerun_overwrites_entire_attributed_ledger(spark, tmp_path):
    for name, days in {"first": (1, 2), "second": (2,)}.items():
        data_dir = write_tables(
            tmp_path / name,
            gateway_orders=[make_order_on_day(day, "1") for day in days],
        )
        stored = ledgers.attributed_ledger(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(stored.select("entry_day"), [(date(2024, 3, 2),)])


def test_order_upsert_is_independent_of_batching(spark, messy_dir, tmp_path):
    orders = Tables(spark, messy_dir).orders
    OrderState(spark, str(tmp_path)).merge(orders.filter("source_file > 'orders_5'"))
    with stopped_at_commit(1):
        OrderState(spark, str(tmp_path)).merge(orders)
    state = OrderState(spark, str(tmp_path))
    state.merge(orders)
    state.merge(orders)
    assert_matches_sql(state.current(), messy_dir, ledgers_sql.ORDER_STATE_UPSERT_SQL)
    assert_rows_equal(
        state.quarantine(), orders.filter("request_no IS NULL").drop("request_no")
    )


def test_only_late_batches_read_all_stored_order_columns(spark, tmp_path):
    state = OrderState(spark, str(tmp_path))

    def merge_and_get_scans(month, day, retailer):
        new_order = order(
            "O1", retailer=retailer, row_no=day, received_at=datetime(2024, month, day)
        )
        with plans_run(spark) as plans:
            state.merge(make_df(spark, "gateway_orders", [new_order]))
        return find_table_scans(plans, "/current_orders/")

    merge_and_get_scans(2, 1, "First")
    on_time_scans = merge_and_get_scans(3, 9, None)
    late_scans = merge_and_get_scans(3, 2, "Late")
    assert on_time_scans and not any("retailer" in scan for scan in on_time_scans)
    assert any("retailer" in scan for scan in late_scans)
    assert_rows_equal(
        state.current().select("retailer", "first_received_at", "versions"),
        [(None, datetime(2024, 2, 1), 3)],
    )


def test_stale_updates_do_not_overwrite_newer_ones(spark, messy_dir, tmp_path):
    tables = Tables(spark, messy_dir)
    for batch_filter in (
        "month(received_at) = 3",
        "month(received_at) < 3",
        "month(received_at) = 1",
    ):
        mapping = StoredMapping(spark, str(tmp_path))
        mapping.initialize(tables.hierarchy)
        mapping.merge(tables.updates.filter(batch_filter))
    assert_matches_sql(mapping.current(), messy_dir, accounts_sql.HIERARCHY_UPSERT_SQL)
    assert_rows_equal(mapping.quarantine(), tables.updates.filter("code IS NULL"))


def test_reloading_a_sheet_replaces_its_rows(spark, tmp_path):
    def load_sheets(name, sheets):
        data_dir = write_tables(
            tmp_path / name,
            export_sheets=[
                {"sheet_id": i, "feed": "payments", "headers": rows[0]}
                for i, rows in sheets.items()
            ],
            sheet_rows=[
                {"sheet_id": i, "cells": cells}
                for i, rows in sheets.items()
                for cells in rows[1:]
            ],
        )
        return exports.load_payment_exports(
            spark, data_dir, str(tmp_path / "out")
        ).select("sheet_id", "order_id")

    two_rows = [PAYMENT_HEADERS, ["old"], ["old"]]
    load_sheets(
        "first", {1: two_rows, 2: two_rows, 3: two_rows, 4: [["Status"], ["old"]]}
    )
    reloaded = load_sheets(
        "second",
        {
            2: [PAYMENT_HEADERS, ["new"]],
            3: [["Order Id", "Status"]],
            4: [PAYMENT_HEADERS, ["new"]],
        },
    )
    assert_rows_equal(reloaded, [(1, "old"), (1, "old"), (2, "new"), (4, "new")])
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_rows_equal(
        quarantine.select("sheet_id", "missing_columns"), [(3, ("Total Amount",))]
    )


def test_reprocessed_days_overwrite_their_outlet_sketches(spark, tmp_path):
    runs = {
        "first": [
            make_order_on_day(4, "1"),
            make_order_on_day(5, "1"),
            make_order_on_day(6, "1"),
        ],
        "second": [
            {**make_order_on_day(5, "10"), "retailer": "Other"},
            {**make_order_on_day(6, "1"), "status": "failed"},
        ],
    }
    for name, orders in runs.items():
        data_dir = write_tables(
            tmp_path / name, gateway_orders=orders, account_hierarchy=[account("C1")]
        )
        periods = outlets.outlet_sketch_store(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        periods.filter("period_kind = 'week'"),
        [("week", date(2024, 3, 4), "North", 11, 2)],
    )


def test_discarded_duplicates_are_written_to_side_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        gateway_orders=[order("O1"), order("O1"), order(None), order(None)],
        payments=[payment("O1")],
        account_hierarchy=[account("C1", None), account("C1"), account("C1")],
    )
    reports.deduplicated_report(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "discarded_orders")).select("row_no"),
        [(1,)],
    )
    discarded = spark.read.parquet(str(tmp_path / "out" / "discarded_hierarchy"))
    assert_rows_equal(
        discarded, [("C1", None, "N1", None), ("C1", "North", "N1", None)]
    )

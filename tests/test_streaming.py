"""Streaming jobs match the batch result regardless of arrival order or restarts."""

import random
from datetime import timedelta

import pytest

from gatetally import cli
from gatetally.plans import streams, streams_sql
from gatetally.sources.tables import Tables
from gatetally.storage.store import Store
from gatetally.streaming import ingest, managers, monitoring, payments
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    collect_tuples,
)
from tests.support.messy import generate_messy_tables
from tests.support.session import plans_run, find_table_scans, stopped_at_commit
from tests.support.tables import NOON, account, append_tables, order, payment
from tests.support.workbooks import PAYMENT_HEADERS, workbook


def run_in_shuffled_deliveries(spark, job, folder):
    """Run the job on three out-of-order batches, interrupting it once just before a commit and once just after."""
    tables = generate_messy_tables()
    output_dir = str(folder / "out")
    for rows in (tables["gateway_orders"], tables["payments"]):
        random.Random(3).shuffle(rows)
    data_dir = append_tables(
        folder / "in", account_hierarchy=tables["account_hierarchy"]
    )
    for batch_id in range(3):
        append_tables(
            folder / "in",
            gateway_orders=tables["gateway_orders"][batch_id::3],
            payments=tables["payments"][batch_id::3],
        )
        if batch_id < 2:
            with stopped_at_commit(1, after_marker=batch_id == 0):
                job(spark, data_dir, output_dir)
    return job(spark, data_dir, output_dir), data_dir


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_reconciliation_report,
        streams.stream_manager_daily_totals,
        streams.stream_outlet_activations,
        streams.stream_payment_matching,
        streams.stream_gateway_health,
        streams.stream_failure_alerts,
    ],
)
def test_final_table_matches_batch_result(spark, tmp_path, job):
    result_df, data_dir = run_in_shuffled_deliveries(spark, job, tmp_path)
    assert not result_df.isEmpty()
    assert_matches_sql(
        result_df, data_dir, getattr(streams_sql, f"{job.__name__.upper()}_SQL")
    )


def test_streaming_report_scans_requests_in_one_query_and_counts_blank_and_duplicate_ids(
    spark, tmp_path
):
    orders = [
        order("O1"),
        order("O1"),
        order(None, retailer=None),
        order("", amount=None),
    ]
    payment_rows = [payment(key, "1") for key in ("O1", None, "", "unknown")]
    data_dir = append_tables(
        tmp_path / "in",
        gateway_orders=orders,
        payments=payment_rows,
        account_hierarchy=[account("C1")],
    )
    with plans_run(spark) as plans:
        report_df = streams.stream_reconciliation_report(
            spark, data_dir, str(tmp_path / "out")
        )
    grand_total_df = report_df.filter("row_kind = 'grand_total'")
    assert_rows_equal(
        grand_total_df.select("pg2_amount", "pg5_amount", "total_outlets"), [(30, 5, 1)]
    )
    assert (
        len(
            [plan for plan in plans if find_table_scans([plan], "/requests/0000000000")]
        )
        == 1
    )


def test_payment_dedup_emits_each_payment_once(spark, tmp_path):
    deduplicated_df, data_dir = run_in_shuffled_deliveries(
        spark, streams.stream_payment_dedup, tmp_path
    )
    columns = ", ".join(deduplicated_df.columns)
    rows_with_id = collect_tuples(
        run_sql(data_dir, f"SELECT {columns} FROM payments WHERE order_id IS NOT NULL")
    )
    assert_rows_equal(
        deduplicated_df.drop("row_no", "received_at"),
        list({row[:4] for row in rows_with_id}),
    )
    assert set(collect_tuples(deduplicated_df)) <= set(rows_with_id)
    quarantine_df = Store(spark, str(tmp_path / "out")).read(
        payments.QUARANTINED_PAYMENTS
    )
    assert_matches_sql(
        quarantine_df, data_dir, "SELECT * FROM payments WHERE order_id IS NULL"
    )


def test_alert_is_raised_after_an_hour_and_retracted_for_a_late_order(spark, tmp_path):
    job = payments.PaymentMatching(spark, str(tmp_path / "out"))

    def ingest_and_get_alerts(orders=(), payment_rows=()):
        tables = Tables(
            spark,
            append_tables(
                tmp_path / "in", gateway_orders=orders, payments=payment_rows
            ),
        )
        return collect_tuples(
            job.catch_up(
                tables.stream("gateway_orders"), tables.stream("payments")
            ).select("alert")
        )

    assert ingest_and_get_alerts(payment_rows=[payment("O1")]) == []
    assert ingest_and_get_alerts(
        orders=[order("O1", row_no=1, received_at=NOON + timedelta(minutes=61))]
    ) == [(True,)]
    assert ingest_and_get_alerts(
        orders=[order("O1", row_no=2, received_at=NOON + timedelta(minutes=60))]
    ) == [(False,)]


def test_failure_streak_alert_is_updated_then_retracted_when_a_late_order_splits_it(
    spark, tmp_path
):
    def ingest_and_get_alerts(status, *minutes):
        orders = [
            order("O", status=status, row_no=m, received_at=NOON + timedelta(minutes=m))
            for m in minutes
        ]
        alerts_df = streams.stream_failure_alerts(
            spark, append_tables(tmp_path / "in", gateway_orders=orders), str(tmp_path)
        )
        return collect_tuples(
            alerts_df.select("first_row_no", "failures", "still_open")
        )

    assert ingest_and_get_alerts("failed", 1, 2, 4) == [(1, 3, True)]
    with plans_run(spark) as plans:
        assert ingest_and_get_alerts("FAILED", 5) == [(1, 4, True)]
        assert ingest_and_get_alerts("captured", 6) == [(1, 4, False)]
    assert find_table_scans(plans, "/tails/0000000000") and not find_table_scans(
        plans, "/outcomes/0000000000"
    )
    assert ingest_and_get_alerts(None, 3) == []


def test_scheduled_run_raises_no_alert_within_an_hour_of_payment(spark, tmp_path):
    data_dir = append_tables(
        tmp_path / "in", gateway_orders=[], payments=[payment("O1")]
    )
    output_dir = str(tmp_path / "out")
    assert (
        cli.main(
            ["run", "stream_payment_matching", data_dir, output_dir, "--more-to-come"]
        )
        == 0
    )
    assert payments.PaymentMatching(spark, output_dir).result().isEmpty()
    assert_rows_equal(
        streams.stream_payment_matching(spark, data_dir, output_dir).select("alert"),
        [(True,)],
    )


def test_late_and_undated_orders_are_written_to_a_side_table(spark, tmp_path):
    timestamps = [
        str(NOON - timedelta(hours=48)),
        str(NOON - timedelta(hours=48, seconds=1)),
        "junk",
    ]
    orders = [order("O", added_at=timestamp) for timestamp in timestamps] + [
        order("O", added_at=None, status="failed")
    ]
    data_dir = append_tables(
        tmp_path / "in", gateway_orders=orders, account_hierarchy=[account("C1")]
    )
    assert (
        streams.stream_manager_daily_totals(spark, data_dir, str(tmp_path))
        .first()
        .order_count
        == 1
    )
    excluded_df = Store(spark, str(tmp_path)).read(managers.EXCLUDED_ORDERS)
    assert_rows_equal(
        excluded_df.select("row_no", "reason"), [(2, "late"), (3, "undated")]
    )


def test_each_workbook_is_loaded_once(spark, tmp_path):
    valid_bytes = workbook(PAYMENT_HEADERS[:3], ["O1", "Accepted", 5], [""], ["N/A"])
    # The corrupt file is synthetic test data.
    files = [
        ("payments", valid_bytes),
        ("refunds", valid_bytes),
        ("payments", valid_bytes[:99]),
        ("orders", valid_bytes),
        ("payments", valid_bytes),
    ]
    rows = [
        {"file_id": i, "batch_id": 1, "feed": feed, "file_bytes": data}
        for i, (feed, data) in enumerate(files, 1)
    ]

    with stopped_at_commit(1, after_marker=True):
        streams.stream_workbook_ingest(
            spark,
            append_tables(tmp_path / "in", export_workbooks=rows[:3]),
            str(tmp_path),
        )
    log_df = streams.stream_workbook_ingest(
        spark, append_tables(tmp_path / "in", export_workbooks=rows[3:]), str(tmp_path)
    )

    rejected_files = [(2, "unknown_feed"), (3, "unreadable"), (4, "missing_columns")]
    assert_rows_equal(
        log_df.drop("feed"),
        [(1, "loaded", 2), (5, "loaded", 2), *[(*file, 0) for file in rejected_files]],
    )
    store = Store(spark, str(tmp_path))
    assert_rows_equal(
        store.read(ingest.QUARANTINE).select("file_id", "outcome"), rejected_files
    )
    loaded_rows = [(2, "O1", "Accepted", "5", "PG-5"), (4, None, None, None, "PG-5")]
    assert_rows_equal(
        store.read(ingest.FEED_TABLES["payments"]),
        [(file_id, *row) for file_id in (1, 5) for row in loaded_rows],
    )
    assert store.read(ingest.FEED_TABLES["orders"]).isEmpty()


def test_workbook_files_are_loaded_from_a_watched_folder(spark, tmp_path):
    (tmp_path / "in" / "branch").mkdir(parents=True)
    for name, num_rows in {
        "payments_monday.xlsx": 1,
        "payments_tuesday.xlsx": 2,
    }.items():
        (tmp_path / "in" / "branch" / name).write_bytes(
            workbook(PAYMENT_HEADERS, *[["O1"]] * num_rows)
        )
        log_df = streams.stream_workbook_ingest(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert_rows_equal(
        log_df.drop("file_id"), [("payments", "loaded", 1), ("payments", "loaded", 2)]
    )


def test_zero_byte_file_is_logged_once_as_unreadable(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for num_files, name in enumerate(("orders_monday.xlsx", "orders_tuesday.xlsx"), 1):
        (tmp_path / "in" / name).touch()
        log_df = streams.stream_workbook_ingest(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        assert_rows_equal(
            log_df.drop("file_id"), [("orders", "unreadable", 0)] * num_files
        )
    assert Store(spark, str(tmp_path / "out")).read(ingest.QUARANTINE).count() == 2


def test_running_stream_processes_one_file_per_trigger(spark, tmp_path):
    data_dir = append_tables(tmp_path / "in", gateway_orders=[order("O")] * 4)
    job = monitoring.GatewayHealth(spark, str(tmp_path / "out"))
    query = job.start(
        Tables(spark, data_dir).stream("gateway_orders", maxBytesPerTrigger=1),
        every="100 milliseconds",
    )
    try:
        append_tables(tmp_path / "in", gateway_orders=[order("O", status="failed")] * 6)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.result().drop("window_start"), [("PG-2", 10, 4, 0.4, True)] * 4
    )

"""Tests for the audit jobs, using inputs small enough to verify by hand."""

from datetime import date, timedelta

from gatetally.plans import audits, exports
from tests.support.compare import assert_rows_equal
from tests.support.tables import NOON, account, order, payment, write_tables


def test_near_misses_report_first_failed_check(spark, tmp_path):
    orders = [
        order("counts"),
        order("gateway", pg_type="pg2", status="captured "),
        order("status", status=" Captured"),
        order("amount", amount="₹1,250.50"),
        order("amount", amount="pending"),
        order("another gateway", pg_type="PG-22"),
    ]
    payments = [
        payment("dash", pg_type="PG–5"),
        payment("refused", status="Not Accepted"),
    ]
    assert_rows_equal(
        audits.near_miss_transactions(
            spark, write_tables(tmp_path, gateway_orders=orders, payments=payments)
        ),
        [
            ("PG-2", "gateway", "pg2", "captured ", 1, 10, 0),
            ("PG-2", "status", "PG-2", " Captured", 1, 10, 0),
            ("PG-2", "amount", "PG-2", "captured", 2, 1250.5, 1),
            ("PG-5", "gateway", "PG–5", "Accepted", 1, 10, 0),
        ],
    )


def test_commas_are_stripped_only_as_grouping_separators(spark, tmp_path):
    amounts = ["1,250", "12,34,567.5", "12,50", "1.250,00", "0,125", None, " "]
    data_dir = write_tables(
        tmp_path, gateway_orders=[order("O", amount=amount) for amount in amounts]
    )
    near_misses_df = audits.near_miss_transactions(spark, data_dir).drop(
        "channel", "pg_type", "status"
    )
    assert_rows_equal(
        near_misses_df, [("amount", 5, 1_235_817.5, 3), ("no_amount", 2, 0, 2)]
    )


def test_manager_name_variants_map_to_most_common_spelling(spark, tmp_path):
    hierarchy = [
        account("C1"),
        account("C2"),
        account("C3", "North ", "n1"),
        account("C4", "South"),
    ]
    orders = [order("O1", "C1"), order("O2", "C3", amount="5")]
    assert_rows_equal(
        audits.split_managers(
            spark,
            write_tables(tmp_path, gateway_orders=orders, account_hierarchy=hierarchy),
        ),
        [
            ("North", "N1", 2, 10, "North", "N1", 2, 15),
            ("North ", "n1", 1, 5, "North", "N1", 2, 15),
        ],
    )


def test_settlement_speed_uses_first_payment_per_request(spark, tmp_path):
    orders = [
        order(request_no, pg_type="PG-5") for request_no in ("quick", "slow", "unpaid")
    ] + [order("not due")]
    delays = [("quick", 15), ("quick", 5000), ("slow", 61), ("not due", 1)]
    payments = [
        payment(order_id, received_at=NOON + timedelta(minutes=minutes))
        for order_id, minutes in delays
    ]
    speed_df = audits.settlement_speed(
        spark, write_tables(tmp_path, gateway_orders=orders, payments=payments)
    )
    assert_rows_equal(speed_df.drop("paid_share"), [(date(2024, 3, 4), 3, 1, 1, 2, 2)])


def test_duplicate_export_requires_same_multiset_of_rows(spark, tmp_path):
    a, b = payment("A", None), payment("B")
    files = {
        "1 original": [a, a, b],
        "2 reordered": [b, a, a],
        "3 other counts": [a, b, b],
        "4 empty for null": [a, payment("A", ""), b],
        "5 value in another column": [a, payment(None, "A"), b],
    }
    payments = [
        {**row, "source_file": name} for name, rows in files.items() for row in rows
    ]
    duplicates_df = exports.resent_exports(
        spark, write_tables(tmp_path, payments=payments)
    )
    assert_rows_equal(duplicates_df, [("payments", "2 reordered", "1 original", 3, 10)])


def test_sampling_point_on_boundary_selects_earlier_payment(spark, tmp_path):
    payments = [
        payment("A", "1"),
        payment("B", "1.9999"),
        payment("C", "397.0001"),
        payment("D", "-5"),
    ]
    sample_df = audits.payment_audit_sample(
        spark, write_tables(tmp_path, payments=payments)
    )
    assert_rows_equal(sample_df.select("order_id", "hits"), [("A", 1), ("C", 199)])

"""Test the report against a small hand-calculated example and variations of it."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatetally import ReportConfig
from gatetally.functions import total_amount
from gatetally.operators import attribution, report, summaries
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.tables import account, make_df, order, payment

HIERARCHY = [
    account("C1", "North", "N1"),
    account("C2", "North", "N2"),
    account("C3", "South", "S1"),
    account("C4", "South", "S2"),
    account("C5", "South", None),
    account("C6", None, "X1"),
    account("C7", "West", "W1"),
]
ORDERS = [
    order("O1", "C1", "RA", "100", added_at=None),
    order("O2", "C1", "RA", "50.50", status="CAPTURED", added_at="2024-03-05 10:00:00"),
    order("O3", "C1", "RB", "oops", status="Captured", added_at="2024-03-04 09:00:00"),
    order("O4", "C2", "RA", "200", added_at="junk"),
    order("O5", "C1", "RC", "999", status="failed", pg_type="PG-5"),
    order("O6", "C3", "RD", "999", status=None),
    order("O7", "C3", None, "-30"),
    order("O8", "C4", "RE", "-10"),
    order("O9", "C5", "RF", "70"),
    order("O10", "C6", "RG", "80"),
    order("O11", "C9", "RH", "90"),
    order("O12", "C2", "RI", "999", pg_type="pg-2"),
]
PAYMENTS = [
    payment("O1", "10"),
    payment("O5", "20", status="ACCEPTED"),
    payment("O6", "25"),
    payment("O9", "7"),
    payment("O10", "3"),
    payment("O11", "4"),
    payment("O99", "5"),
    payment("O4", "999", status="rejected"),
    payment("O4", "1000", pg_type="PG-3"),
    payment("O4", "999", status=None),
]
BLANK_KEYS = {
    "orders": [*ORDERS, order(None, "C2", "RJ", "1", status="failed")],
    "payments": [*PAYMENTS, payment(None, "6")],
}


def inputs(spark, orders=ORDERS, payments=PAYMENTS, hierarchy=HIERARCHY):
    tables = {
        "gateway_orders": orders,
        "payments": payments,
        "account_hierarchy": hierarchy,
    }
    return [make_df(spark, table, rows) for table, rows in tables.items()]


def parse_measures(text: str) -> tuple:
    return tuple(map(Decimal, text.split()))


def get_row_count_and_grand_total(report_df) -> tuple:
    rows = sorted(collect_tuples(report_df))
    return len(rows), rows[-1][4:10] if rows else None


def test_report_matches_worked_example(spark):
    expected = [
        (1, "detail", "North", "N1", "150.50 2 30 2 180.50 3"),
        (2, "detail", "North", "N2", "200 1 0 0 200 1"),
        (3, "subtotal", "North Total", "", "350.50 3 30 2 380.50 4"),
        (4, "detail", "South", "S1", "-30 0 25 1 -5 1"),
        (5, "subtotal", "South Total", "", "-30 0 25 1 -5 1"),
        (6, "grand_total", "Grand Total", "", "320.50 3 67 3 387.50 5"),
    ]
    expected_rows = [
        (*labels, *parse_measures(measures), date(2024, 3, 5))
        for *labels, measures in expected
    ]
    assert_rows_equal(report.reconciliation_report(*inputs(spark)), expected_rows)


@pytest.mark.parametrize(
    ("change", "size", "grand_total"),
    [
        pytest.param(
            {"hierarchy": [*HIERARCHY, HIERARCHY[0]]},
            6,
            "471 3 97 3 568 5",
            id="repeated account",
        ),
        pytest.param(
            {"orders": [*ORDERS, ORDERS[4]]},
            6,
            "320.50 3 87 3 407.50 5",
            id="repeated order",
        ),
        pytest.param(
            {"hierarchy": [*HIERARCHY, account(None, "East")]},
            8,
            "320.50 3 67 3 387.50 5",
            id="blank code",
        ),
        pytest.param(BLANK_KEYS, 6, "320.50 3 73 4 393.50 6", id="blank ids match"),
        pytest.param({"orders": [ORDERS[10]]}, 0, None, id="nothing mapped"),
        pytest.param({"orders": [ORDERS[7]]}, 0, None, id="nobody active"),
        pytest.param(
            {"payments": [PAYMENTS[7]]},
            4,
            "350.50 3 0 0 350.50 3",
            id="no payments count",
        ),
        pytest.param({"orders": [ORDERS[4]]}, 3, "0 0 74 1 74 1", id="no orders count"),
    ],
)
def test_row_count_and_grand_total_for_input_variations(
    spark, change, size, grand_total
):
    actual = get_row_count_and_grand_total(
        report.build_undated_report(*inputs(spark, **change))
    )
    assert actual == (size, grand_total and parse_measures(grand_total))


def test_includes_all_accepted_payments_when_pg_type_column_is_missing(spark):
    orders, payments, hierarchy = inputs(spark)
    actual = get_row_count_and_grand_total(
        report.build_undated_report(orders, payments.drop("pg_type"), hierarchy)
    )
    assert actual == (6, parse_measures("320.50 3 1067 4 1387.50 5"))


def test_null_join_key_matching_can_be_disabled(spark):
    report_df = report.build_undated_report(
        *inputs(spark, **BLANK_KEYS), ReportConfig(match_null_keys=False)
    )
    assert get_row_count_and_grand_total(report_df) == (
        6,
        parse_measures("320.50 3 73 3 393.50 5"),
    )


def test_unmatched_payments_have_reasons(spark):
    orders, payments, hierarchy = inputs(spark)
    attributed = attribution.attribute_payments(
        attribution.link_payments(payments, orders), hierarchy
    )
    reasons = attribution.unmatched_payments(attributed).select("order_id", "reason")
    assert_rows_equal(
        reasons, [("O10", "null_head"), ("O11", "unknown_code"), ("O99", "no_order")]
    )


def test_rows_are_ordered_and_classified_by_the_raw_head(spark):
    heads = ["north", "North East", "Grand Total", "North"]
    orders = [order(head, head) for head in heads]
    hierarchy = [account(head, head) for head in heads]
    rows = sorted(
        collect_tuples(
            report.build_undated_report(*inputs(spark, orders, [], hierarchy))
        )
    )
    assert [row[1:3] for row in rows] == [
        ("detail", "Grand Total"),
        ("subtotal", "Grand Total Total"),
        ("detail", "North"),
        ("subtotal", "North Total"),
        ("detail", "North East"),
        ("subtotal", "North East Total"),
        ("detail", "north"),
        ("subtotal", "north Total"),
        ("grand_total", "Grand Total"),
    ]


def test_report_date_falls_back_without_a_parseable_timestamp(spark):
    undated_orders = make_df(spark, "gateway_orders", [order("O1", added_at="junk")])
    for orders in (undated_orders, undated_orders.drop("added_at")):
        assert_rows_equal(
            report.report_date(orders, fallback=date(2020, 1, 2)),
            [(date(2020, 1, 2), True)],
        )


def build_report_stepwise(orders, payments, hierarchy):
    attributed = attribution.attribute_payments(
        attribution.link_payments(payments, orders), hierarchy
    ).checkpoint()
    pg2 = attribution.filter_mapped_rows(
        attribution.attribute_orders(orders, hierarchy)
    )
    pg5 = attribution.filter_mapped_rows(attributed)
    summary = summaries.combine_channels(
        summaries.summarize_orders(pg2), summaries.summarize_payments(pg5)
    )
    summary = summaries.attach_outlet_count(
        summary, summaries.count_combined_outlets(summaries.union_outlets(pg2, pg5))
    )
    summary = summaries.densify_roster(summaries.manager_roster(hierarchy), summary)
    detail = report.filter_active_groups(
        summary.withColumn("total_amount", total_amount("pg2_amount", "pg5_amount"))
    )
    detail = detail.checkpoint()
    grand_total = report.grand_total(
        detail,
        summaries.sum_unmatched_amount(attribution.unmatched_payments(attributed)),
    )
    return report.assemble_report(
        detail, report.compute_head_subtotals(detail), grand_total
    )


_KEYS = st.sampled_from(["a", "b", "c", None])
_AMOUNTS = st.sampled_from(["5", "7.25", "-6", "bad"])


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    orders=st.lists(
        st.builds(order, _KEYS, _KEYS, _KEYS, _AMOUNTS), min_size=8, max_size=20
    ),
    payments=st.lists(
        st.builds(payment, _KEYS | st.just("x"), _AMOUNTS), min_size=8, max_size=20
    ),
    hierarchy=st.lists(st.builds(account, _KEYS, _KEYS, _KEYS), min_size=4, max_size=8),
)
def test_single_pass_report_matches_stepwise_report(spark, orders, payments, hierarchy):
    tables = inputs(spark, orders, payments, hierarchy)
    assert_rows_equal(
        report.build_undated_report(*[table.repartition(3) for table in tables]),
        build_report_stepwise(*tables),
    )


def test_report_is_one_lazy_plan_without_python_udfs(spark):
    tables = inputs(spark)
    tracker = spark.sparkContext.statusTracker()
    jobs_before = set(tracker.getJobIdsForGroup())
    plan = (
        report.reconciliation_report(*tables)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert set(tracker.getJobIdsForGroup()) <= jobs_before
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoopJoin")
    )

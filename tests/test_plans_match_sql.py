"""Test that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gatetally.cli import jobs
from tests.support.compare import assert_matches_sql
from tests.support.messy import generate_messy_tables
from tests.support.stated import REFERENCE_SQL
from tests.support.tables import read_tables, write_tables

# These jobs return rows even for empty input, or have data-dependent steps.
EMPTY_INPUT_SENSITIVE_PLANS = [
    "reconciliation_report",
    "publish_report",
    "daily_report_backfill",
    "attributed_ledger",
    "incremental_ledger_merge",
    "order_state_upsert",
    "feed_quality_profile",
    "money_bridge",
    "payment_audit_sample",
    "gateway_success_cube",
    "rolling_active_outlets",
    "distributor_rollup",
    "merchant_groups",
    "stream_payment_matching",
    "grand_total",
]


@pytest.fixture(scope="module")
def data_dirs(samples, tmp_path_factory) -> dict[str, str]:
    sample = read_tables(samples / "sf0.001")
    messy = generate_messy_tables()
    combined = {table: sample[table] + messy[table] for table in messy}
    return {
        "sample_with_messy_rows": write_tables(
            tmp_path_factory.mktemp("stacked"), **combined
        ),
        "empty_tables": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the selected cases in a thread pool, since one job on such small tables leaves most cores idle."""

    def compare(name: str, data: str) -> None:
        assert_matches_sql(
            jobs()[name](spark, data_dirs[data]), data_dirs[data], REFERENCE_SQL[name]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "data"),
    [(name, "sample_with_messy_rows") for name in REFERENCE_SQL]
    + [(name, "empty_tables") for name in EMPTY_INPUT_SENSITIVE_PLANS],
)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()

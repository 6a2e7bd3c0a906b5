"""Test that sketch estimates match exact results within their documented error bounds."""

import bisect
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from gatetally.operators.sketches import find_heavy_hitters
from gatetally.plans import audits, managers, outlets
from gatetally.plans.shared_sql import ENTRY_CTES, HAS_MANAGER
from tests.support.compare import assert_rows_equal, run_sql, collect_tuples
from tests.support.messy import generate_messy_tables
from tests.support.tables import order, write_tables

ATTRIBUTED_ENTRIES_CTE = f"WITH {ENTRY_CTES}, named AS (SELECT * FROM ledger WHERE {HAS_MANAGER} AND retailer IS NOT NULL)"


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data_dir(request, samples, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(samples / "sf0.1")
    tables = generate_messy_tables()
    tables["gateway_orders"] += [
        order("O", None, amount=f"9999999999999999.999{digit}") for digit in range(10)
    ]
    return write_tables(
        tmp_path_factory.mktemp(request.param),
        **(tables if request.param == "messy" else {}),
    )


def assert_close_counts(estimated, exact, keys: int):
    estimates, counts = (
        {row[:keys]: row[keys:] for row in collect_tuples(result)}
        for result in (estimated, exact)
    )
    assert estimates.keys() == counts.keys()
    for key in counts:
        for estimate, count in zip(estimates[key], counts[key], strict=True):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0), key


def test_outlet_rollup_is_within_tolerance(spark, data_dir):
    exact_sql = f"""{ATTRIBUTED_ENTRIES_CTE}
        SELECT ['manager', 'head', NULL, 'all'][grouping(head, asm) + 1], head, asm,
               count(DISTINCT retailer) FILTER (WHERE channel = 'PG-2'),
               count(DISTINCT retailer) FILTER (WHERE channel = 'PG-5'), count(DISTINCT retailer)
        FROM named GROUP BY ROLLUP (head, asm) HAVING count(*) > 0"""
    assert_close_counts(
        outlets.approx_outlet_rollup(spark, data_dir),
        run_sql(data_dir, exact_sql),
        keys=3,
    )


def test_outlet_counts_per_period_are_within_tolerance(spark, data_dir):
    exact_sql = f"""{ATTRIBUTED_ENTRIES_CTE}
        SELECT kind, date_trunc(kind, received_at)::DATE, head, sum(amount), count(DISTINCT retailer)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS kind FROM named) GROUP BY ALL"""
    assert_close_counts(
        outlets.outlet_sketch_store(spark, data_dir),
        run_sql(data_dir, exact_sql),
        keys=4,
    )


def test_ticket_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""WITH {ENTRY_CTES}
        SELECT head, asm, channel, list(amount ORDER BY amount)
        FROM ledger WHERE {HAS_MANAGER} AND amount > 0 GROUP BY ALL"""
    amounts_by_group = {
        row[:3]: row[3] for row in collect_tuples(run_sql(data_dir, exact_sql))
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(managers.approx_ticket_quantiles(spark, data_dir))
    }
    assert actual.keys() == amounts_by_group.keys()
    for key, (entry_count, *quantiles) in actual.items():
        amounts = amounts_by_group[key]
        tolerance = 0.005 * entry_count + 1
        assert entry_count == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(amounts, value) + 1
            max_rank = bisect.bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * entry_count
                <= max_rank + tolerance
            )


def test_heavy_hitters_are_within_tolerance(spark, data_dir):
    rows = collect_tuples(audits.heavy_hitter_keys(spark, data_dir))
    for column, table in {
        "code": "gateway_orders",
        "retailer": "gateway_orders",
        "order_id": "payments",
    }.items():
        counts = Counter(
            run_sql(data_dir, f"SELECT {column} FROM {table}")[column]
            .drop_null()
            .to_pylist()
        )
        total = counts.total()
        heavy_hitters = {value: stats for name, value, *stats in rows if name == column}
        assert all(
            value in heavy_hitters
            for value, count in counts.items()
            if count >= 0.01 * total
        )
        for value, (estimate, total_rows) in heavy_hitters.items():
            assert total_rows == total and counts[value] >= 0.005 * total >= abs(
                estimate - counts[value]
            )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    key_col = (
        when(col("id") % 100 == 0, "frequent")
        .otherwise(col("id").cast("string"))
        .alias("key")
    )
    heavy_hitters = find_heavy_hitters(
        spark.range(1_000_000, numPartitions=2).select(key_col), ["key"]
    )
    assert_rows_equal(
        heavy_hitters.select("key_value", col("estimated_rows").between(8000, 12_000)),
        [("frequent", True)],
    )

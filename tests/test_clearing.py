"""Tests for closest-pair matching against a brute-force greedy reference, and for the clearing job that uses it."""

import math
import random
from datetime import timedelta

import pytest

from gatetally.operators.pairing import pair_closest
from gatetally.plans import audits
from tests.support.compare import assert_rows_equal
from tests.support.tables import NOON, order, payment, write_tables


def match_greedily(events, max_gap) -> list[tuple]:
    left_events, right_events = (
        [event for event in events if event[2] == side] for side in (True, False)
    )
    candidates = sorted(
        (abs(a[1] - b[1]), a[3], b[3])
        for a in left_events
        for b in right_events
        if a[0] == b[0]
    )
    matches = {}
    for gap, left_id, right_id in candidates:
        if (
            gap <= max_gap
            and left_id not in matches
            and right_id not in matches.values()
        ):
            matches[left_id] = right_id
    return list(matches.items())


@pytest.mark.parametrize(
    ("max_gap", "instants_per_slice"), [(math.inf, 1024), (math.inf, 32), (3, 16)]
)
def test_pairs_are_independent_of_slice_size(spark, max_gap, instants_per_slice):
    rng = random.Random(7)
    distributions = {
        "ties": (12, 0.5),
        "spread": (300, 0.5),
        "lopsided": (120, 0.85),
        "one-sided": (90, 1),
    }
    events = [
        (key, rng.randrange(span), rng.random() < left_ratio)
        for key, (span, left_ratio) in [*distributions.items()] * 120
    ]
    rng.shuffle(events)
    events += [("chain", time, time % 2 == 0) for time in range(41)]
    # The closest matches are at the end of a run of left-side events that spans several slices.
    events += [("long run", time, True) for time in range(100)] + [
        ("long run", time, False) for time in (102, 900)
    ]
    events = [(*event, event_id) for event_id, event in enumerate(events)]
    df = spark.createDataFrame(
        events, "key string, time long, is_left boolean, id long"
    )
    assert_rows_equal(
        pair_closest(df, max_gap, instants_per_slice), match_greedily(events, max_gap)
    )


def test_clearing_matches_by_id_then_time_and_leaves_unmatched_open(spark, tmp_path):
    def make_fields(minutes: int) -> dict:
        return {"received_at": NOON + timedelta(minutes=minutes), "pg_type": "PG-5"}

    orders = [
        order("007", **make_fields(0)),
        order("B", **make_fields(100)),
        order("far", **make_fields(500)),
        order("paid", **make_fields(0)),
    ]
    orders += [
        order("revised", **make_fields(0)),
        order("revised", status="refunded", **make_fields(1)),
    ]
    payments = [
        payment(None, **make_fields(0)),
        payment("#7", "10.00", **make_fields(9000)),
        payment("?", **make_fields(40)),
    ]
    payments += [
        payment("?", **make_fields(160)),
        payment("paid"),
        payment("x", **make_fields(561)),
        payment("FAR", "ten", **make_fields(500)),
    ]
    data_dir = write_tables(tmp_path, gateway_orders=orders, payments=payments)
    output_dir = tmp_path / "out"

    cleared_df = audits.clear_unmatched_payments(spark, data_dir, str(output_dir)).drop(
        "order_id"
    )

    unmatched = [(1, 10), (4, 10), (6, 10), (7, 0)]
    assert_rows_equal(
        cleared_df,
        [
            (2, 10, "007", "id"),
            (3, 10, "B", "time"),
            *[(*row, None, None) for row in unmatched],
        ],
    )
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "pairs")),
        [(2, "007", "id"), (3, "B", "time")],
    )
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "open_payments")).select("row_no"),
        [row[:1] for row in unmatched],
    )
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "open_requests")).select("request_no"),
        [("far",)],
    )

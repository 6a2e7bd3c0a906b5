"""Test fuzzy matching of names and IDs against a brute-force pairwise comparison. All names are synthetic."""

import itertools
import random
import string

import pytest

from gatetally.operators.names import (
    generate_candidate_pairs,
    build_name_features,
    find_name_variants,
    find_similar_names,
)
from gatetally.plans import audits, audits_sql, outlets
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    collect_tuples,
)
from tests.support.session import plans_run
from tests.support.tables import make_df, order, payment, write_tables


def make_orders_df(spark, names):
    return make_df(
        spark, "gateway_orders", [order("O", retailer=name) for name in names]
    )


def test_variants_share_a_normalized_name(spark):
    names = [
        "Café One",
        "Café One",
        "Café One",
        " ＣAFÉ\t\r\nONE ",
        "Cafe One",
        "b",
        "B",
        "",
        " ",
        None,
    ]
    assert_rows_equal(
        find_name_variants(make_orders_df(spark, names)),
        [
            ("Café One", "café one", "Café One", 1, 3),
            ("Café One", "café one", "Café One", 2, 3),
            (" ＣAFÉ\t\r\nONE ", "café one", "Café One", 1, 3),
            ("b", "b", "B", 1, 2),
            ("B", "b", "B", 1, 2),
        ],
    )


def assert_finds_similar_pairs(result, names):
    trigrams = {
        name: {name.lower()[i : i + 3] for i in range(len(name.lower()) - 2)}
        for name in names
        if name
    }
    pairs = itertools.combinations(
        sorted(name for name in trigrams if trigrams[name]), 2
    )
    jaccard_scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in pairs
    }
    expected = {
        pair: similarity
        for pair, similarity in jaccard_scores.items()
        if similarity >= 0.8
    }

    rows = collect_tuples(result)
    actual = {(a, b): similarity for a, b, similarity in rows}
    assert len(rows) == len(actual) >= 0.97 * len(expected) > 0
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity == 1
    )


@pytest.mark.parametrize("max_plain_bucket", [1, 32])
def test_finds_similar_names_with_a_common_prefix(spark, max_plain_bucket):
    rng = random.Random(2)
    chain_names = [
        "Grand Chain Of Superstores "
        + "".join(rng.choices(string.ascii_lowercase, k=9))
        for _ in range(300)
    ]
    edge_cases = [
        "ab",
        "AB",
        "aaa",
        "AAAA",
        "x😀y\nz",
        "X😀Y\nZ",
        "abcdef",
        "abcdefg",
        "long " * 600,
        "long " * 600 + "!",
        None,
    ]
    names = (
        chain_names
        + [name[:-2] for name in chain_names[:80]]
        + [name.upper() for name in chain_names[:20]]
        + edge_cases
    )
    assert_finds_similar_pairs(
        find_similar_names(make_orders_df(spark, names * 2), max_plain_bucket), names
    )


def test_candidate_pairs_scale_near_linearly_with_a_common_prefix(spark):
    names = [
        f"Super Mart Outlet {number:07}"
        for number in random.Random(9).sample(range(10**7), 20_000)
    ]
    small_count, large_count = (
        generate_candidate_pairs(
            build_name_features(make_orders_df(spark, names[:size]))
        ).count()
        for size in (5000, 20_000)
    )
    assert large_count < 6 * small_count and large_count < 10 * len(names)


def test_finds_similar_names_in_sample_data(spark, samples):
    names = run_sql(samples / "sf0.01", "SELECT DISTINCT retailer FROM gateway_orders")[
        "retailer"
    ].to_pylist()
    assert_finds_similar_pairs(
        outlets.similar_retailer_names(spark, str(samples / "sf0.01")), names
    )


def test_finds_all_ids_within_edit_distance_one(spark, tmp_path):
    rng = random.Random(4)
    ids = [
        "".join(letters)
        for size in range(1, 7)
        for letters in itertools.product("A1", repeat=size)
    ]
    long_id = "".join(rng.choices("ABC", k=257))
    edit_ops = [("Z", 0), ("Z", 1), ("", 1)]
    edited_ids = [
        long_id[:i] + inserted + long_id[i + num_deleted :]
        for i in range(258)
        for inserted, num_deleted in edit_ops
    ]
    data_dir = write_tables(
        tmp_path,
        gateway_orders=[
            order(request_no)
            for request_no in [*rng.sample(ids, 60), long_id, "00a-1", "000"]
        ],
        payments=[
            payment(order_id) for order_id in [*ids, *edited_ids, "é", long_id[2:]]
        ],
    )
    candidates = audits.orphan_payment_candidates(spark, data_dir)
    assert_matches_sql(candidates, data_dir, audits_sql.ORPHAN_PAYMENT_CANDIDATES_SQL)


def test_ids_and_their_masks_are_never_broadcast(spark, tmp_path):
    orders = [
        order(request_no)
        for request_no in ("RQ1234567", "RQ1234567", "RQ1239999", "RQ7654321")
    ]
    payments = [
        payment(order_id)
        for order_id in ("rq-1234567", "XQ1234567", "RQ123456", "RQ7654321")
    ]
    data_dir = write_tables(tmp_path, gateway_orders=orders, payments=payments)
    with plans_run(spark) as plans:
        assert_rows_equal(
            audits.orphan_payment_candidates(spark, data_dir).select(
                "order_id", "request_no", "distance"
            ),
            [
                ("rq-1234567", "RQ1234567", 0),
                ("XQ1234567", "RQ1234567", 1),
                ("RQ123456", "RQ1234567", 1),
            ],
        )
    assert plans and not any("BroadcastExchange" in plan for plan in plans)

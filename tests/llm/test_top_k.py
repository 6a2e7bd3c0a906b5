"""Tests for top-k search against a brute-force reference."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from gatetally.llm.top_k import (
    ShardSearcher,
    build_index,
    index_shard,
    quantize,
    search,
)
from tests.llm.support import table, with_clashing_columns
from tests.support.compare import assert_rows_equal


def make_vectors_df(spark, rows):
    return quantize(
        with_clashing_columns(
            table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
        )
    )


def brute_force_top_k(rows, k: int) -> list[tuple]:
    def clamp_int64(value: int) -> int:
        return min(max(value, -(2**63)), 2**63 - 1)

    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    vectors = dict(
        sorted(
            (vec_id, [clamp_int64(math.floor(256 * x)) for x in vector])
            for vec_id, vector in valid_rows
        )
    )
    expected = []
    for query_id, query in vectors.items():
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        top_k = sorted(
            (-clamp_int64(sum(a * b for a, b in zip(query, vectors[vec_id]))), vec_id)
            for vec_id in candidate_ids
        )[:k]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return expected


@pytest.mark.parametrize("largest", [1.0, 1e3, 2e6, 1e30])
def test_search_matches_brute_force_with_ties_and_extreme_values(spark, largest):
    rng = random.Random(10)
    vectors = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(100)] + [
        [0.5, -0.25, 1, 0, 0, 0]
    ] * 60
    vectors += [[rng.choice([0, 1 / 256]) for _ in range(6)] for _ in range(40)]
    vectors += [[largest, 0.004], [largest, 0.008], [-largest, 1], [], [1.0] * 9]
    vectors += [None, [1, None], [math.nan], [-math.inf]]
    rows = list(zip(rng.sample(range(-300, 300), len(vectors)), vectors))
    rows += [(None, [1.0]), rows[0], (rows[1][0], [2.0])]
    quantized_df = make_vectors_df(spark, rows)
    result_df = search(
        build_index(quantized_df, block_size=4, shard_size=70),
        quantized_df,
        5,
        queries_per_group=90,
    )
    assert_rows_equal(result_df, brute_force_top_k(rows, 5))


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(1, [1.0]), (2, [-0.001])]])
def test_search_with_fewer_than_k_rows(spark, rows):
    quantized_df = make_vectors_df(spark, rows)
    assert_rows_equal(
        search(build_index(quantized_df, shard_size=1), quantized_df, 5),
        brute_force_top_k(rows, 5),
    )


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(11)
    vectors = rng.integers(-100, 100, (40, 16)).repeat(100, axis=0) + rng.integers(
        -3, 4, (4000, 16)
    )
    blocks = index_shard(
        pa.table(
            {
                "shard": [0] * 4000,
                "vec_id": rng.permutation(4000),
                "vector": list(vectors),
            }
        ),
        16,
    )
    searcher = ShardSearcher(blocks, query_weight=2000)
    for query in vectors[::100]:
        assert searcher.top(-1, query, 5)[1].tolist() == sorted(vectors @ query)[:-6:-1]
    assert searcher.blocks_scored < 0.3 * 40 * len(blocks)

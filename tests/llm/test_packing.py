"""Tests for tokenization, planning and packing: lossless round trips and near-optimal packing plans."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gatetally.llm import tokenization
from gatetally.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from gatetally.llm.packing_plan import (
    find_best_configurations,
    pack_best_fit,
    plan_sequences,
)
from gatetally.llm.tokenization import Encoder
from tests.llm.support import (
    documents,
    load_reference_tokenizer,
    table,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_rows_equal, collect_tuples

FRAGMENTS = [
    *" \n\t\r\x1c\xa0 .,'<|>-7aZsé語😀",
    "  ",
    "'ll",
    "word",
    "дом",
    "<|endoftext|>",
]


def load(name: str = DEFAULT_TOKENIZER) -> tuple[Encoder, Tokenizer]:
    tokenizer = load_reference_tokenizer(name)
    return Encoder(tokenizer.to_str()), tokenizer


@pytest.fixture(scope="module")
def encoders():
    return load()


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, counts = encoder.encode([text.encode() for text in texts])
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    assert_same_ids(*encoders, texts)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoding_matches_each_tokenizer_when_word_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_WORDS", 50)
    rng, encoder_pair = random.Random(7), load(name)
    for _ in range(3):
        assert_same_ids(*encoder_pair, [", ".join(words(rng, 700, vocabulary=900)), ""])


def count_packed_lengths(plan: Counter, capacity: int) -> np.ndarray:
    assert all(
        sum(configuration) <= capacity and count > 0
        for configuration, count in plan.items()
    )
    return sum(
        count * np.bincount(configuration, minlength=capacity + 1)
        for configuration, count in plan.items()
    )


@pytest.mark.parametrize(
    "counts",
    [{103: 6000, 54: 6000, 53: 6000, 46: 12_000}, dict.fromkeys(range(40, 90), 10**9)],
    ids=["trap for best fit", "no small pieces"],
)
def test_plan_beats_best_fit_and_is_near_lower_bound(counts):
    histogram = np.bincount(list(counts), list(counts.values()), 203).astype(np.int64)
    plan = plan_sequences(histogram)
    assert np.array_equal(count_packed_lengths(plan, 202), histogram)
    assert plan.total() < 0.97 * pack_best_fit(histogram, Counter()).total()
    assert plan.total() < 1.006 * (histogram @ np.arange(203)) / 202


@pytest.mark.parametrize("capacity", [1, 2, 7, 64, 300])
def test_plan_covers_histogram_exactly(capacity):
    rng = np.random.default_rng(capacity)
    for size, min_length in ((1, 1), (30, 1), (5000, capacity // 3 + 1)):
        histogram = np.bincount(
            rng.integers(min_length, capacity + 1, size), minlength=capacity + 1
        )
        assert np.array_equal(
            count_packed_lengths(plan_sequences(histogram), capacity), histogram
        )


def test_pricing_finds_optimal_knapsack_solution():
    rng = np.random.default_rng(8)
    for _ in range(20):
        prices, present = np.arange(151) * rng.uniform(0.8, 1.2, 151), (
            rng.random(151) < 0.2
        ) & (np.arange(151) > 0)
        best_values = [0.0]
        for capacity in range(1, 151):
            best_values.append(
                max(
                    [
                        0,
                        *(
                            prices[n] + best_values[capacity - n]
                            for n in np.flatnonzero(present[: capacity + 1])
                        ),
                    ]
                )
            )
        actual = max(
            prices[list(configuration)].sum()
            for configuration in find_best_configurations(prices, present)
        )
        assert actual == pytest.approx(best_values[-1])


@pytest.mark.usefixtures("many_partitions")
def test_documents_round_trip_through_packed_sequences(spark, encoders):
    rng, capacity = random.Random(9), 64
    texts = [" ".join(words(rng, rng.randint(1, 40))) for _ in range(150)] + [
        "copy"
    ] * 80
    texts += [None, "", " a" * 63, " a" * 64, " a" * 127, " ".join(words(rng, 5000))]
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(documents(spark, texts)), sequence_length=capacity
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df).selectExpr("*", "'old' AS offset"), capacity
    )

    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    restored = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == capacity
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == [
        [*encoders[1].encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    sizes = list(map(len, sequences.values()))
    assert max(sizes) <= capacity and sum(sizes) == sum(map(len, restored))
    # Lower bound: a sequence fits at most one piece over half its capacity, or two pieces of exactly half.
    half_slots = sum(
        2 * (row.length > capacity / 2) + (row.length == capacity / 2)
        for row in packed_df.collect()
    )
    assert len(sizes) == math.ceil(half_slots / 2)


def test_packs_rows_with_duplicate_or_null_ids(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])
        )
    )
    assert sorted(collect_tuples(packed_df.select("offset", "length"))) == [
        (0, 2),
        (2, 2),
        (4, 2),
        (6, 2),
    ]
    assert_rows_equal(
        packed_df.select("doc_id", "sequence_id"), [(1, 0), (None, 0)] * 2
    )


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(table(spark, [(9,), (None,), (8,)], length=pa.int64()), 8)

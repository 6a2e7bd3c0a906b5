"""Test decontamination against a brute-force n-gram search."""

import random
import re

import pyarrow as pa
import pytest

from gatetally.llm import bloom
from gatetally.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    ascii_lower,
    documents,
    table,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_rows_equal


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def split(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text)))


def brute_force_contamination(docs, items) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        tokens = split(text)
        for i in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index.setdefault(tokens[i : i + 13], set()).add(item_id)
    lengths, expected = set(map(len, ngram_index)), []
    for doc_id, text in docs:
        tokens, hit_positions, item_ids = split(text), set(), set()
        for length in lengths:
            for i in range(len(tokens) - length + 1):
                if tokens[i : i + length] in ngram_index:
                    hit_positions.update(range(i, i + length))
                    item_ids |= ngram_index[tokens[i : i + length]]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        starts = tuple(sorted(i for i in hit_positions if i - 1 not in hit_positions))
        expected.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                contaminated,
                tuple(sorted(item_ids - {None})),
                starts,
            )
        )
    return expected


def summary(df):
    return df.select(
        "doc_id", "n_words", "n_hit", "contaminated", "item_ids", "hit_spans.start"
    )


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_hits_match_brute_force(spark, monkeypatch, filter_is_full):
    if filter_is_full:
        monkeypatch.setattr(bloom, "_MAX_BITS", 64)
    rng = random.Random(4)
    passages = [
        words(rng, count, vocabulary=4) for count in (4, 5, 6, 12, 13, 14, 30, 30, 60)
    ]
    items = [
        (item_id, " ".join(passage)) for item_id, passage in enumerate(passages, 5)
    ]
    items += [
        (100, items[-1][1]),
        (100, "Lonely"),
        (None, "no id here"),
        (1, None),
        (2, "?!"),
    ]
    items += [(3, "Été 42"), items[0]]
    texts = [
        None,
        "",
        "lonely",
        "LONELY, no-id_here",
        "été 42",
        "ÉTé.42",
        "lonely" + " x" * 19,
        "lonely" + " x" * 20,
    ]
    texts.append(" ".join([*words(rng, 20_000), *passages[-1]]))
    for _ in range(80):
        passage = rng.choice(passages)[rng.randint(0, 2) : rng.randint(11, 40)]
        padding = [
            words(rng, rng.choice([0, 3, 40]), vocabulary=rng.choice([4, 99]))
            for _ in range(2)
        ]
        texts.append(
            rng.choice([" ", ",\n", " -- "])
            .join([*padding[0], *passage, *padding[1]])
            .upper()
        )
    docs = [
        *enumerate(texts),
        (2, "lonely"),
        (2, "other"),
        (None, "lonely"),
        (None, None),
    ]

    result = find_contamination(
        with_clashing_columns(documents(spark, docs)), make_benchmark_df(spark, items)
    )
    assert_rows_equal(summary(result), brute_force_contamination(docs, items))


def test_only_contaminated_rows_are_dropped(spark):
    clean = [(1, "fine"), (None, "fine"), (2, None), (3, "leak " + "word " * 20)]
    docs = with_clashing_columns(
        documents(spark, [*clean, (1, "a leak"), (None, "leak")])
    )
    filtered = drop_contaminated(docs, make_benchmark_df(spark, [(1, "Leak!")]))
    assert filtered.columns == docs.columns
    assert_rows_equal(filtered.select("doc_id", "text"), clean)


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, docs, items):
    result = find_contamination(documents(spark, docs), make_benchmark_df(spark, items))
    assert_rows_equal(summary(result), brute_force_contamination(docs, items))

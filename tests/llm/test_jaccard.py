"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gatetally.llm import jaccard
from gatetally.llm.jaccard import drop_near_duplicates, link_documents
from gatetally.llm.tiles import overlap_counts
from tests.llm.support import ascii_lower, documents, with_clashing_columns, words
from tests.support.compare import assert_rows_equal


def brute_force_jaccard_clusters(
    texts: dict, shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    neighbors = {
        a: [
            b
            for b, right in shingles.items()
            if a != b
            and left
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ]
        for a, left in shingles.items()
    }
    components = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                stack += neighbors[doc_id]
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], len(neighbors[doc_id]))
        for doc_id in shingles
    ]


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate chains of small edits, so that many pairs are near the threshold and components are not cliques."""
    texts = []
    for _ in range(25):
        tokens = words(rng, rng.randint(6, 120), vocabulary=30)
        for _ in range(rng.randint(1, 14)):
            texts.append(" ".join(tokens))
            pos = rng.randrange(len(tokens))
            tokens = (
                tokens[:pos]
                + words(rng, rng.randint(0, 2), vocabulary=30)
                + tokens[pos + rng.randint(0, 1) :]
            )
    return texts


def generate_edge_case_texts(rng: random.Random) -> list[str]:
    passage = words(rng, 40)
    long_passage = words(rng, 30_000)
    near_threshold = [passage[:7], passage[:8], passage[10:17], passage[10:19]]
    with_unique_suffixes = [
        passage + words(rng, n_extra)
        for n_extra in (1, 1, 6, 6, 7, 7, 11, 11, 12, 13, 40)
    ]
    other_passage = words(rng, 40)
    below_threshold = [other_passage + words(rng, 9) for _ in range(3)]
    joined = map(
        " ".join,
        [
            *near_threshold,
            *with_unique_suffixes,
            *below_threshold,
            long_passage,
            long_passage[2000:],
        ],
    )
    short_texts = [
        "one",
        "ONE\t",
        "one two",
        "one\x0btwo",
        "two one",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 5,
        "x " * 90,
    ]
    return [
        *joined,
        *short_texts,
        None,
        None,
        "",
        "",
        " \n",
        *["the same words in many places"] * 60,
    ]


@pytest.mark.parametrize(
    ("rule", "blocks"),
    [
        ((5, 75), {}),
        ((5, 75), {"rows_per_block": 2, "block_bytes": 20_000}),
        ((2, 50), {}),
    ],
)
def test_links_and_components_match_brute_force(spark, rule, blocks):
    rng = random.Random(1)
    texts = generate_near_duplicates(rng) + generate_edge_case_texts(rng)
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs = with_clashing_columns(documents(spark, texts.items()))
    assert_rows_equal(
        link_documents(docs, *rule, **blocks),
        brute_force_jaccard_clusters(texts, *rule),
    )


def test_keeps_one_row_per_component(spark):
    rows = [
        (3, "a b"),
        (1, "A B"),
        (1, "A B"),
        (2, None),
        (2, "c"),
        (4, "c"),
        *[(None, "c")] * 2,
        (5, ""),
        (6, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_rows_equal(
        deduped.select("doc_id", "text"),
        [(1, "A B"), (2, "c"), (None, "c"), (None, "c"), (5, ""), (6, "")],
    )


def test_splits_large_near_duplicate_cluster_without_materializing_all_pairs(
    spark, monkeypatch
):
    rng, n_docs = random.Random(2), 1500
    base = words(rng, 150)
    edits = [set(rng.sample(range(150), 2)) for _ in range(n_docs)]
    texts = [
        " ".join(f"own{row}" if i in edits[row] else base[i] for i in range(150))
        for row in range(n_docs)
    ]
    max_row_counts = {}
    materialize = jaccard.materialize

    def materialize_and_count(df, label):
        df = materialize(df, label)
        sizes = df.groupBy("block" if label == "patterns" else lit("all")).count()
        max_row_counts[label] = sizes.agg(F.max("count")).first()[0]
        return df

    monkeypatch.setattr(jaccard, "materialize", materialize_and_count)
    linked = link_documents(documents(spark, texts), rows_per_block=200)
    assert_rows_equal(
        linked.select("component_id", "n_links"), [(0, n_docs - 1)] * n_docs
    )
    assert (
        max_row_counts["patterns"] < 260 and max_row_counts["tile-links"] < 15 * n_docs
    )


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(3)
    densities = np.concatenate((np.full(2500, 0.6), np.full(3000, 0.01)))
    left = rng.random((70, len(densities))) < densities
    right = rng.random((90, len(densities))) < densities
    sparse = [(matrix.nonzero()[1], matrix.sum(axis=1)) for matrix in (left, right)]
    assert np.array_equal(
        overlap_counts(*sparse), left.astype(int) @ right.T.astype(int)
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_table_and_empty_texts(spark, texts):
    assert_rows_equal(
        link_documents(documents(spark, texts)),
        brute_force_jaccard_clusters(dict(enumerate(texts))),
    )

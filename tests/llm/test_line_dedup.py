"""Test the suffix array against a naive sort, and line deduplication against a brute-force search."""

import os
import random

import pyarrow as pa
import pytest

from corpus_pipeline import drop_repeated_lines
from gatetally.llm.line_dedup import remove_repeated_runs
from gatetally.llm.plans import deduplicated_lines
from gatetally.llm.suffix_array import build_suffix_array
from tests.llm.support import documents, table, with_clashing_columns
from tests.support.compare import assert_rows_equal, collect_tuples


@pytest.mark.usefixtures("many_partitions")
def test_suffix_array_order_and_lcp_match_naive_sort(spark):
    rng = random.Random(5)
    shared = rng.choices(range(3), k=20)
    sequences = [rng.choices(range(3), k=rng.randint(0, 9)) for _ in range(20)]
    sequences += [
        [1] * 19,
        [1] * 8,
        shared,
        shared,
        [2, *shared, 0],
        [0, *shared[:13], 2],
        shared[4:],
        [0, 1] * 9,
    ]
    result = build_suffix_array(
        table(
            spark,
            enumerate(sequences),
            sequence=pa.int64(),
            symbols=pa.list_(pa.int64()),
        )
    )

    ordered = collect_tuples(
        result.orderBy("rank").select("sequence", "position", "lcp")
    )
    suffixes = [sequences[sequence][position:] for sequence, position, _ in ordered]
    assert suffixes == sorted(
        symbols[i:] for symbols in sequences for i in range(len(symbols))
    )
    assert [lcp for *_, lcp in ordered] == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def brute_force_dedup(texts: list[str], min_chars: int) -> list[tuple]:
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = "\n".join(lines[start:end])
                if len(run) + 1 >= min_chars and run in seen:
                    removed.update(range(start, end))
                seen.add(run)
        expected.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(removed),
            )
        )
    return expected


def test_repeated_run_removal_matches_brute_force(spark):
    rng = random.Random(6)
    lines = [
        "a",
        "b",
        "cc",
        "d d",
        "éééé",
        "a line of medium size",
        "a line that is long enough all by itself",
    ]
    texts = [
        "\n".join(rng.choices(lines, [9, 9, 5, 5, 3, 2, 1], k=rng.randint(1, 25)))
        for _ in range(60)
    ]
    texts += [
        f"own {i}\n{rng.choice(texts)}\nend {i}" for i in range(10)
    ] + rng.choices(texts, k=20)
    texts.append("\n".join(["again"] * 14))
    rng.shuffle(texts)
    cleaned = remove_repeated_runs(documents(spark, texts), min_chars=25)
    assert_rows_equal(cleaned.drop("removed_runs"), brute_force_dedup(texts, 25))


def test_handles_edge_case_rows_and_blank_lines(spark):
    passage = " ".join("x" * 51)
    long_line = "long " * 200_000
    rows = [
        (None, f"first\n{passage}"),
        (1, f"\n \nintro\n\n{passage}\n\n\t\noutro\n"),
        (2, passage),
        (3, None),
        (4, ""),
        (5, f"{long_line}\nshort"),
        (5, f"{long_line}\nshort"),
        (6, f"short\n{long_line}\n\nshort\nown"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS removed_runs"
    )
    cleaned = remove_repeated_runs(docs)
    assert cleaned.columns == [*docs.columns, "n_removed_lines"]
    assert_rows_equal(
        cleaned.select(
            "doc_id", "text", "removed_runs.start", "removed_runs.length", "removed"
        ),
        [
            (None, f"first\n{passage}", (), (), "extra"),
            (1, "\n \nintro\n\noutro\n", (2,), (1,), "extra"),
            (2, "", (0,), (1,), "extra"),
            (3, None, (), (), "extra"),
            (4, "", (), (), "extra"),
            *[(5, f"{long_line}\nshort", (), (), "extra")] * 2,
            (6, "short\nown", (1,), (2,), "extra"),
        ],
    )


def test_keeps_only_first_occurrence_of_short_boilerplate(spark, tmp_path):
    frequent = [(doc_id, f"Menu\nown {doc_id}\nShare\nPrint") for doc_id in range(10)]
    rare = [(doc_id, f"Yes.\nown {doc_id}") for doc_id in range(10, 19)]
    rare += [rare[-1]] * 3
    docs = documents(spark, frequent[::-1] + rare)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        frequent[0],
        *[(doc_id, f"own {doc_id}") for doc_id in range(1, 10)],
        *rare,
    ]
    assert_rows_equal(
        deduplicated_lines(spark, str(tmp_path)).select("doc_id", "text"), expected
    )
    assert_rows_equal(drop_repeated_lines(spark, docs, str(tmp_path)), expected)


def test_empty_table(spark):
    assert remove_repeated_runs(documents(spark, [])).isEmpty()

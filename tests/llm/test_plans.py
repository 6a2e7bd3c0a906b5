"""Tests for the built-in corpus jobs on the sample tables, using reference SQL where available and labels otherwise."""

import html
import re
import zlib

import numpy as np
import pytest

from gatetally.llm import plans, plans_sql
from tests.llm.support import load_reference_tokenizer
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    collect_tuples,
)


@pytest.mark.parametrize(
    "job",
    [
        plans.near_duplicate_components,
        plans.archived_pages,
        plans.benchmark_contamination,
        plans.nearest_embeddings,
    ],
)
def test_job_matches_reference_sql(spark, samples, job):
    data_dir = samples / "sf0.001"
    assert_matches_sql(
        job(spark, str(data_dir)),
        data_dir,
        getattr(plans_sql, f"{job.__name__.upper()}_SQL"),
    )


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_language_accuracy_on_held_out_documents(spark, samples):
    languages = dict(
        collect_tuples(
            run_sql(samples / "sf0.01", "SELECT doc_id, lang FROM documents")
        )
    )
    predictions = plans.document_languages(spark, str(samples / "sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: assign_fold(doc_id, 4) == 2 for doc_id in languages
    }
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )


def test_toxicity_metrics_on_held_out_documents(spark, samples):
    labels = dict(
        collect_tuples(run_sql(samples / "sf0.1", "SELECT doc_id, toxic FROM labels"))
    )
    predictions = plans.toxicity_scores(spark, str(samples / "sf0.1")).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    held_out = [
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    ]
    false_positive_rate, recall = (
        np.mean([pred for label, pred in held_out if label == target])
        for target in (0, 1)
    )
    assert recall > 0.9 and false_positive_rate < 0.005


def test_page_texts_extracts_article_content(spark, samples):
    expected = []
    for page_id, url, page in collect_tuples(
        run_sql(samples / "sf0.01", "SELECT page_id, url, html FROM pages")
    ):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(plans.page_texts(spark, str(samples / "sf0.01")), expected)


def test_packed_piece_checksums_match_reference_tokens(spark, samples):
    tokenizer = load_reference_tokenizer()
    texts = collect_tuples(
        run_sql(samples / "sf0.001", "SELECT doc_id, text FROM documents")
    )
    encodings = {
        doc_id: tokenizer.encode(text, add_special_tokens=False)
        for doc_id, text in texts
    }
    ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in encodings.items()
    }
    pieces = plans.packed_documents(spark, str(samples / "sf0.001")).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    n_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in pieces) == n_tokens
    assert len({row.sequence_id for row in pieces}) <= 1.02 * n_tokens / 2048 + 1

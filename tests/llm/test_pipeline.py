"""End-to-end pipeline tests on a synthetic corpus with one case per stage. The toxic terms are invented words."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import words
from tests.support.compare import assert_rows_equal

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
        "score": pa.string(),
    }
)


def write_corpus(folder, texts, labels, benchmark) -> str:
    rows = [
        {"doc_id": i, "text": text, "n_chars": len(text or ""), "score": "extra"}
        for i, text in texts
    ]
    tables = {
        "documents": pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA),
        "labels": pa.table(
            {
                "doc_id": pa.array(labels, pa.int64()),
                "toxic": pa.array(labels.values(), pa.int32()),
            }
        ),
        "benchmark": pa.table({"item_id": [1], "text": [benchmark]}),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(15)

    def make_line() -> str:
        return " ".join(words(rng, 60, vocabulary=500))

    labels = {doc_id: int(doc_id < 20) for doc_id in range(100)}
    texts = {
        doc_id: make_line() + " blorpface snarg" * toxic
        for doc_id, toxic in labels.items()
    }
    unique_line = make_line()
    benchmark_text = make_line()
    texts |= {
        100: f"snarg {make_line()} blorpface",
        101: texts[50],
        102: f"{texts[51]}\n{unique_line}",
        103: f"{texts[52]} more",
    }
    texts |= {
        104: f"{make_line()} {benchmark_text}",
        105: None,
        106: "",
        None: make_line(),
    }
    data_dir = write_corpus(
        tmp_path, [*texts.items(), (60, texts[60])], labels, benchmark_text
    )
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, sf_dir):
            assert (
                docs.dtypes
                == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
            )
            stage_inputs[name] = docs.collect()
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, data_dir)

    ids = [{row.doc_id for row in rows} for rows in stage_inputs.values()]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {*range(20), 100},
        {101},
        {103},
        {104},
    ]
    texts[102] = unique_line
    assert all(
        row == (row.doc_id, texts[row.doc_id], None, len(row.text or ""), "extra")
        for row in stage_inputs["packing"]
    )
    assert_rows_equal(packed_df.select("doc_id"), list(zip(ids[-1])))


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, "item")).isEmpty()

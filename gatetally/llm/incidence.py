"""Build the sparse document-by-shingle incidence matrix, pruned to the rows and columns that can produce a match.

A shingle unique to one document contributes to no overlap, and a document with too many unique shingles cannot reach
the similarity threshold. Pruning them requires corpus-wide document frequencies. Documents are hash-partitioned into
blocks of bounded size; each block shuffles its pre-aggregated shingle counts to hash buckets and receives the global
totals in the same order. A shingle that appears in every document therefore costs only one entry per block.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, length, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from gatetally.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack,
    value_counts,
    unpack,
)
from gatetally.llm.columns import utf8
from gatetally.llm.words import WHITESPACE_SPLIT_TABLE, Words
from gatetally.session import get_target_parallelism

BLOCK_BYTES = 4 * 2**20
_BLOCKS_PER_TASK = 8
_ROW_OVERHEAD_BYTES = 32
_ROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "n_shared": pa.int64(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "anchor": pa.int64(),
        "pattern": pa.binary(),
    }
)


def build_incidence_rows(
    docs: DataFrame,
    shingle_words: int,
    min_percent: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles``. Match candidates also get:

    * ``shared``: the packed hashes of the ``n_shared`` shingles that also occur in other documents, rarest first;
    * ``prefix``: the leading hashes, for prefix filtering. The prefixes of any two matching documents intersect;
    * ``anchor``: the minimum of the remaining hashes, which near-duplicates usually share;
    * ``pattern``: a digest of ``n_shingles`` and ``shared``. Documents with the same pattern have the same overlap
      with any other document.
    """
    texts = docs.select(col("doc_id").cast("long"), utf8("text").alias("text")).where(
        isnotnull("doc_id")
    )
    total_bytes = texts.agg(F.sum(length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    n_blocks = total_bytes // block_bytes + 1
    n_partitions = max(
        n_blocks // _BLOCKS_PER_TASK, get_target_parallelism(docs.sparkSession)
    )

    # Both passes over the blocks reuse the same shuffle output.
    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(n_blocks))
    ).repartition(n_partitions, "block")
    counts = blocks.groupBy("block").applyInArrow(
        lambda block: _count_block_shingles(block, shingle_words, n_blocks),
        "block long, bucket long, keys binary, counts binary",
    )
    buckets = counts.repartition(n_partitions, "bucket").groupBy("bucket")
    totals = buckets.applyInArrow(
        _sum_bucket_counts, "block long, bucket long, totals binary"
    ).repartition(n_partitions, "block")
    cogrouped = blocks.groupBy("block").cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, bucket_totals: _build_block_rows(
            block, bucket_totals, shingle_words, min_percent
        ),
        from_arrow_schema(_ROW_SCHEMA),
    )


def _build_block_matrix(block: pa.Table, shingle_words: int):
    """Return a block's document ids, sorted distinct shingles, and COO row and column indices in row-major order."""
    texts_by_id = dict(
        sorted(zip(block["doc_id"].to_pylist(), block["text"].to_pylist()))
    )
    words = Words(list(texts_by_id.values()), WHITESPACE_SPLIT_TABLE)
    rows = [parent_indices(words.shingle_counts(shingle_words))]
    hashes = [words.shingles(words.shingle_starts(shingle_words), shingle_words)]
    for n_words in range(1, shingle_words):
        rows.append(np.flatnonzero(words.counts == n_words))
        hashes.append(words.shingles(words.offsets[rows[-1]], n_words))
    shingles, columns = np.unique(np.concatenate(hashes), return_inverse=True)
    entries, _ = value_counts(np.concatenate(rows) << 32 | columns)
    return list(texts_by_id), shingles, entries >> 32, entries & 0xFFFFFFFF


def _count_block_shingles(
    block: pa.Table, shingle_words: int, n_buckets: int
) -> pa.Table:
    """Return a block's partial document frequencies, one row per bucket.

    The high 32 bits of a hash select the bucket, and only the low 32 bits are shuffled. Shingles that collide on both
    bucket and key are counted together. At worst, this retains a column that could have been pruned.
    """
    _, shingles, _, columns = _build_block_matrix(block, shingle_words)
    buckets, sizes = value_counts(
        ((shingles >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    )
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(buckets)),
            "bucket": buckets,
            "keys": pack(shingles.astype(np.uint32), sizes),
            "counts": pack(np.bincount(columns).astype(np.uint32), sizes),
        }
    )


def _sum_bucket_counts(messages: pa.Table) -> pa.Table:
    keys, sizes = unpack(messages["keys"], np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, unpack(messages["counts"], np.uint32)[0]).astype(
        np.float32
    )
    return messages.select(["block", "bucket"]).append_column(
        "totals", pack(totals[key_indices], sizes)
    )


def _build_block_rows(
    block: pa.Table, bucket_totals: pa.Table, shingle_words: int, min_percent: int
) -> pa.Table:
    doc_ids, shingles, rows, columns = _build_block_matrix(block, shingle_words)
    totals = (
        unpack(bucket_totals.sort_by("bucket")["totals"], np.float32)[0]
        if len(bucket_totals)
        else np.zeros(0)
    )
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(doc_ids)))
    build_row = partial(
        _build_incidence_row,
        shingles=shingles.view(np.int64),
        totals=totals,
        min_percent=min_percent,
    )
    records = [
        build_row(doc_id, columns[offsets[row] : offsets[row + 1]])
        for row, doc_id in enumerate(doc_ids)
    ]
    return pa.Table.from_pylist(records, _ROW_SCHEMA)


def _build_incidence_row(
    doc_id: int,
    columns: np.ndarray,
    shingles: np.ndarray,
    totals: np.ndarray,
    min_percent: int,
) -> dict:
    n_shingles = len(columns)
    # A union is at least as large as either set, so this is a lower bound on the overlap of any match.
    min_overlap = max(-(-n_shingles * min_percent // 100), 1)
    columns = columns[totals[columns] > 1]
    if len(columns) < min_overlap:
        return {"doc_id": doc_id, "n_shingles": n_shingles}
    shared = shingles[columns[np.argsort(totals[columns], kind="stable")]]
    return {
        "doc_id": doc_id,
        "n_shingles": n_shingles,
        "n_shared": len(shared),
        "shared": shared.tobytes(),
        "prefix": shared[: len(shared) - min_overlap + 1],
        "anchor": shared[-min_overlap:].min(),
        "pattern": hashlib.sha256(n_shingles.to_bytes(8) + shared.tobytes()).digest()[
            :16
        ],
    }

"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each sliding window of a benchmark item is a set of shingles at known offsets. A document that contains the window must
contain all of them, so the prefix needs only one shingle: the rarest in the corpus. Only occurrences of these prefix
shingles are joined with the windows. Length and positional filters cheaply prune false positives, and the remaining
candidates are verified word by word over the length of the window.

The texts are scanned twice and never shuffled. The benchmark can be any size, since only a Bloom filter is broadcast.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gatetally.llm.arrays import value_counts, slice_text_batches
from gatetally.llm.bloom import BloomFilter
from gatetally.llm.columns import (
    positions_to_spans,
    covered_positions,
    document_key,
    utf8,
)
from gatetally.llm.transfer import limit_arrow_batch_size
from gatetally.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from gatetally.operators.joins import broadcast_if_small, null_safe_join
from gatetally.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

_WINDOW_TYPE = pa.struct(
    {"phrase": pa.binary(), "length": pa.int64(), "shingles": pa.list_(pa.int64())}
)
# ``context`` is the text around the shingle at ``position``, beginning ``lead`` words before it.
_PROBE_TYPE = pa.struct(
    {
        "shingle": pa.int64(),
        "position": pa.int64(),
        "lead": pa.int64(),
        "context": pa.binary(),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shingle_words: int = 5,
) -> DataFrame:
    """Find the words in each document that are covered by a matching window from a ``benchmark`` item.

    Text is split into words on non-alphanumeric ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. Null text has no words. Every input row produces
    an output row, even if its ID is null or duplicated. Items that share an ``item_id`` are listed once, and items with
    a null ``item_id`` are matched but not listed. Other columns are ignored, and either input may be empty.
    ``shingle_words`` affects only performance.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit``, ``contaminated`` (at least one word and at least ``min_percent`` percent of
        all words match), the sorted ``item_ids`` with matching windows, the ``hit_spans`` in zero-based word positions,
        and the row's ``key``.
    """
    if min(window_words, shingle_words) < 1:
        raise ValueError("window_words and shingle_words must be positive")
    texts = limit_arrow_batch_size(docs).select(
        document_key().alias("key"), utf8("text").alias("text")
    )
    with scratch_scope(docs.sparkSession) as materialize_result:
        windows, metrics = materialize_with_metrics(
            _build_benchmark_windows(benchmark, window_words, shingle_words),
            "benchmark-windows",
            widths=collect_set(least("length", lit(shingle_words))),
        )
        prefixes = materialize(
            _find_rarest_shingles(windows, texts, metrics["widths"]), "prefix-shingles"
        )
        bloom = BloomFilter.of(prefixes, "shingle")
        probe = partial(
            _probe, wanted=bloom, widths=metrics["widths"], reach=window_words
        )
        probes = materialize(
            _map_words_to_columns(
                texts, probe, n_words=pa.int64(), probes=pa.list_(_PROBE_TYPE)
            ),
            "probes",
        )

        doc_hits = probes.drop("probes").join(
            _find_hits(probes, prefixes, windows), "key", "left"
        )
        doc_hits = doc_hits.withColumns(
            {name: coalesce(name, array()) for name in ("hit", "item_ids")}
        )
        n_hit = size("hit").cast("long")
        summary = doc_hits.select(
            "key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
            "item_ids",
            positions_to_spans("hit").alias("hit_spans"),
            "key",
        )
        return materialize_result(summary, "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    contaminated_keys = (
        find_contamination(docs, benchmark, **options)
        .where("contaminated")
        .select("key")
    )
    keyed_docs = docs.select(struct("*").alias("doc"), document_key().alias("key"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "key", "left_anti"
    ).select("doc.*")


def _map_words_to_columns(
    texts: DataFrame, func: Callable[[Words], Sequence], **types: pa.DataType
) -> DataFrame:
    """Tokenize each batch of rows and replace ``text`` with the columns that ``func`` computes from the words."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            new_columns = func(
                Words(batch["text"].to_pylist(), PUNCTUATION_SPLIT_TABLE)
            )
            batch = batch.drop_columns("text")
            for (name, dtype), values in zip(types.items(), new_columns):
                batch = batch.append_column(name, pa.array(values, dtype))
            yield batch

    return texts.mapInArrow(
        map_batches,
        StructType([*texts.drop("text").schema, *from_arrow_schema(pa.schema(types))]),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    def to_windows(words: Words) -> list[list]:
        return [
            [
                list(_iter_item_windows(words, i, window_words, shingle_words))
                for i in range(len(words.counts))
            ]
        ]

    items = _map_words_to_columns(
        benchmark.select("item_id", utf8("text").alias("text")),
        to_windows,
        windows=pa.list_(_WINDOW_TYPE),
    )
    return items.select("item_id", inline("windows"))


def _iter_item_windows(
    words: Words, item_idx: int, window_words: int, shingle_words: int
) -> Iterator[tuple]:
    offset = words.offsets[item_idx]
    n_words = words.counts[item_idx]
    length = min(window_words, n_words)
    if length:
        width = min(shingle_words, length)
        shingles = words.shingles(offset + np.arange(n_words - width + 1), width).view(
            np.int64
        )
        for i in range(n_words - length + 1):
            yield words.phrase(offset + i, offset + i + length), length, shingles[
                i : i + length - width + 1
            ]


def _find_shingle_occurrences(
    words: Words, wanted: BloomFilter, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word indices and hashes of the shingles that pass the Bloom filter."""
    starts = words.shingle_starts(width)
    shingles = words.shingles(starts, width).view(np.int64)
    candidate_indices = wanted.passing(shingles)
    return starts[candidate_indices], shingles[candidate_indices]


def _find_rarest_shingles(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return each window's rarest ``shingle`` and its ``offset``, dropping windows where it is not in the corpus."""
    window_shingles = windows.select(
        "phrase", "length", posexplode("shingles").alias("offset", "shingle")
    )
    bloom = BloomFilter.of(window_shingles, "shingle")

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words(batch["text"].to_pylist(), PUNCTUATION_SPLIT_TABLE)
            for width in widths:
                yield pa.record_batch(
                    list(
                        value_counts(_find_shingle_occurrences(words, bloom, width)[1])
                    ),
                    ["shingle", "uses"],
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, uses long"
    )
    shingle_counts = partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    by_window = null_safe_join(
        window_shingles, shingle_counts, ["shingle"], "left"
    ).groupBy("phrase", "length")
    rarest = by_window.agg(F.min(struct("uses", "offset", "shingle")).alias("rarest"))
    return rarest.where(isnotnull("rarest.uses")).select(
        "phrase", "length", "rarest.offset", "rarest.shingle"
    )


def _probe(
    words: Words, wanted: BloomFilter, widths: Sequence[int], reach: int
) -> tuple[np.ndarray, list]:
    """Return each document's word count and candidate prefix shingles, with enough context to verify a window."""
    probes = [[] for _ in words.counts]
    offsets = words.offsets.tolist()
    for width in widths:
        starts, shingles = _find_shingle_occurrences(words, wanted, width)
        doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
        for doc_idx, start, shingle in zip(
            doc_indices.tolist(), starts.tolist(), shingles.tolist()
        ):
            left = max(start + width - reach, offsets[doc_idx])
            right = min(start + reach, offsets[doc_idx + 1])
            probes[doc_idx].append(
                (
                    shingle,
                    start - offsets[doc_idx],
                    start - left,
                    words.phrase(left, right),
                )
            )
    return words.counts, probes


def _find_hits(probes: DataFrame, prefixes: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the matched word positions (``hit``) and ``item_ids`` for each document that contains a window."""
    candidates = probes.select("key", "n_words", inline("probes")).join(
        prefixes, "shingle"
    )
    candidates = candidates.withColumn("start", col("position") - col("offset"))
    in_bounds = candidates.where(
        "length <= n_words AND start BETWEEN 0 AND n_words - length"
    )
    slice_expr = "slice(split(string(context), ' '), int(greatest(lead - offset, 0) + 1), int(length))"
    verified = in_bounds.where(
        f"array_join({slice_expr}, ' ') = make_valid_utf8(string(phrase))"
    )
    matches = materialize(
        verified.select("key", "phrase", "start", "length"), "occurrences"
    )

    spans = matches.select("key", "start", "length").distinct()
    hits = spans.groupBy("key").agg(covered_positions("start", "length").alias("hit"))
    matched_items = (
        matches.select("key", "phrase")
        .distinct()
        .join(windows.select("phrase", "item_id"), "phrase")
    )
    return hits.join(
        matched_items.groupBy("key").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        ),
        "key",
    )

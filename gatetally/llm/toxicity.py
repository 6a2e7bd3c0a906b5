"""A toxicity classifier: logistic regression on character n-grams, scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each feature is an n-gram's log-scaled term frequency (TF)
times its toxic-to-clean log-count ratio, so regularization favours discriminative n-grams. TF increases by one each
time the count doubles, which separates repeated abuse from an incidental match in a long text. TF is not normalized
by length, and only n-grams associated with toxic texts are selected, so benign padding cannot dilute the score.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, struct, try_divide
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gatetally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    pack,
    value_counts,
    slice_text_batches,
    unpack,
)
from gatetally.llm.char_ngrams import NgramCounts, NgramHasher
from gatetally.llm.columns import utf8
from gatetally.llm.transfer import limit_arrow_batch_size
from gatetally.operators.joins import broadcast_if_small
from gatetally.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

NGRAM_SIZES = (3, 4, 5, 6)
# Feature hashing bounds the model size regardless of corpus size.
FEATURE_BITS = 22
# Feature selection requires both a minimum log-count ratio and a significant G-test (p < 0.0001).
MIN_LOG_RATIO = 0.5
MIN_G_STATISTIC = 15.14
THRESHOLD = 0.5
# Incidental matches accumulate with length, so long texts take the maximum score over passages of this size.
PASSAGE_BYTES = 32 * 2**10
_L1_SHARE = 0.02
_RANGE_BITS = 14


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: ``weights`` holds the log odds per unit of TF for each hash bucket in ``features``."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``text`` and ``toxic`` label of each labelled document."""
    valid_labels = labels.select("doc_id", "toxic").dropna()
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(valid_labels), "doc_id")
        .drop("doc_id")
    )


def train_toxicity(
    examples: DataFrame, penalty: float = 4.0, max_iterations: int = 40
) -> ToxicityModel:
    """Fit the classifier on all rows with a ``text`` and a ``toxic`` label of 0 or 1.

    Rows with invalid or null labels are dropped, null text is treated as empty, and rows are deduplicated. If no
    features are selected (e.g. single-class or empty input), the model predicts the smoothed toxic base rate.
    ``penalty`` is the elastic net regularization strength relative to the loss summed over all rows.
    """
    examples = limit_arrow_batch_size(examples)
    train_df = examples.select(
        utf8("text").alias("text"), col("toxic").try_cast("double").alias("label")
    )
    with scratch_scope(examples.sparkSession):
        # Materialize first so that any shuffle from the label join is released before the next shuffle starts.
        train_df = materialize(train_df.where("label IN (0, 1)"), "labelled-texts")
        train_df, metrics = materialize_with_metrics(
            train_df.distinct(), "examples", all=count("*"), toxic=F.sum("label")
        )
        features, ratios = _log_count_ratios(train_df)
        if len(features) == 0:
            toxic_count = metrics["toxic"] or 0
            return ToxicityModel(
                features,
                ratios,
                math.log((toxic_count + 0.5) / (metrics["all"] - toxic_count + 1)),
            )

        schema = StructType().add("label", "double").add("features", VectorUDT())
        vectors = materialize(
            train_df.mapInArrow(
                partial(_build_scaled_vectors, features=features, ratios=ratios), schema
            ),
            "features",
        )
        lr_model = LogisticRegression(
            regParam=penalty / metrics["all"],
            elasticNetParam=_L1_SHARE,
            standardization=False,
            maxIter=max_iterations,
        ).fit(vectors.coalesce(examples.sparkSession.sparkContext.defaultParallelism))
    weights = lr_model.coefficients.toArray() * ratios
    return ToxicityModel(
        features[weights != 0], weights[weights != 0], lr_model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the highest toxicity probability of any passage in ``text``. No rows are dropped.

    Passages overlap by 50% and cover the full text without truncation. Null text is treated as empty.
    """

    @arrow_udf("double")
    def score(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = NgramHasher(NGRAM_SIZES, FEATURE_BITS)
        weights = _build_bucket_lookup(model.features, model.weights)
        feature_mask = weights != 0
        for batch in slice_text_batches(
            pa.record_batch([array], ["text"]) for array in text_arrays
        ):
            passages = [_split_passages(text) for text in batch["text"].to_pylist()]
            ngrams = hasher.count(list(chain.from_iterable(passages)), feature_mask)
            contributions = weights[ngrams.features] * _log_scale_counts(ngrams)
            passage_scores = np.bincount(
                parent_indices(ngrams.lengths), contributions, len(ngrams.lengths)
            )
            log_odds = model.intercept + np.maximum.reduceat(
                passage_scores, lengths_to_offsets(list(map(len, passages)))[:-1]
            )
            yield pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return limit_arrow_batch_size(docs).withColumn("score", score(utf8("text")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input columns."""
    scored = score_toxicity(docs.select(struct("*").alias("doc"), "text"), model)
    return scored.where(col("score") < threshold).select("doc.*")


def _split_passages(text: bytes) -> list[bytes]:
    stride = PASSAGE_BYTES // 2
    return [
        text[start : start + PASSAGE_BYTES]
        for start in range(0, max(len(text) - stride, 1), stride)
    ]


def _log_scale_counts(ngrams: NgramCounts) -> np.ndarray:
    """Return log-scaled TF as the bit length of each count: 1 for one occurrence, 2 for two or three, and so on."""
    return np.frexp(ngrams.counts)[1]


def _build_bucket_lookup(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    lookup = np.zeros(2**FEATURE_BITS, values.dtype)
    lookup[features] = values
    return lookup


def _log_count_ratios(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets associated with toxic texts and their smoothed naive Bayes log-count ratios."""
    schema = "part long, features binary, clean binary, n_clean long, toxic binary, n_toxic long"
    counts = (
        rows.mapInArrow(_count_features_by_class, schema)
        .groupBy("part")
        .applyInArrow(_merge_counts, schema)
    )
    toxic_share = try_divide(F.sum("n_toxic"), F.sum("n_clean") + F.sum("n_toxic"))
    counts, metrics = materialize_with_metrics(
        counts, "ngram-counts", share=toxic_share
    )
    if metrics["share"] in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0)
    selected = counts.mapInArrow(
        partial(_select_toxic_features, share=metrics["share"]),
        "feature long, ratio double",
    ).toArrow()
    features, ratios = selected.sort_by("feature").columns
    return features.to_numpy(), ratios.to_numpy()


def _select_toxic_features(
    batches: Iterable[pa.RecordBatch], share: float
) -> Iterator[pa.RecordBatch]:
    """Yield the buckets whose toxic proportion significantly exceeds ``share``, the proportion across all buckets."""
    for batch in batches:
        features, clean, toxic = (
            unpack(batch[name], np.int64)[0] for name in ("features", "clean", "toxic")
        )
        ratios = np.log1p(toxic / share) - np.log1p(clean / (1 - share))
        g_statistic = 2 * sum(
            observed
            * np.log(np.maximum(observed, 1) / (expected_share * (clean + toxic)))
            for observed, expected_share in ((toxic, share), (clean, 1 - share))
        )
        is_selected = (ratios >= MIN_LOG_RATIO) & (g_statistic >= MIN_G_STATISTIC)
        yield pa.record_batch(
            [features[is_selected], ratios[is_selected]], ["feature", "ratio"]
        )


def _count_features_by_class(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum log-scaled TF by hash bucket and class within one partition."""
    hasher = NgramHasher(NGRAM_SIZES, FEATURE_BITS)
    counts = np.zeros(2 << FEATURE_BITS, np.int32)
    for batch in slice_text_batches(batches):
        ngrams = hasher.count(batch["text"].to_pylist())
        labels = np.repeat(batch["label"].to_numpy().astype(np.int64), ngrams.lengths)
        np.add.at(counts, 2 * ngrams.features + labels, _log_scale_counts(ngrams))
    clean, toxic = counts[0::2], counts[1::2]
    nonzero_buckets = np.flatnonzero(clean | toxic)
    yield _counts_to_batch(
        nonzero_buckets, clean[nonzero_buckets], toxic[nonzero_buckets]
    )


def _merge_counts(rows: pa.Table) -> pa.Table:
    features, inverse_indices = np.unique(
        unpack(rows["features"], np.int64)[0], return_inverse=True
    )
    clean, toxic = (
        np.bincount(inverse_indices, unpack(rows[name], np.int64)[0])
        for name in ("clean", "toxic")
    )
    return pa.table(_counts_to_batch(features, clean, toxic))


def _counts_to_batch(
    features: np.ndarray, clean: np.ndarray, toxic: np.ndarray
) -> pa.RecordBatch:
    """Pack counts into one row per bucket range for parallel aggregation. ``features`` must be sorted ascending."""
    range_ids, sizes = value_counts(features >> _RANGE_BITS)
    columns = {"part": range_ids, "features": pack(features, sizes)}
    for name, counts in {
        "clean": clean.astype(np.int64),
        "toxic": toxic.astype(np.int64),
    }.items():
        columns |= {
            name: pack(counts, sizes),
            f"n_{name}": np.add.reduceat(counts, lengths_to_offsets(sizes)[:-1]),
        }
    return pa.record_batch(columns)


def _build_scaled_vectors(
    batches: Iterable[pa.RecordBatch], features: np.ndarray, ratios: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Encode each text as a sparse Spark ML vector of TF times log-count ratio for the selected features."""
    hasher = NgramHasher(NGRAM_SIZES, FEATURE_BITS)
    bucket_to_index = _build_bucket_lookup(
        features, np.arange(len(features), dtype="i4")
    )
    feature_mask = _build_bucket_lookup(features, ratios != 0)
    vector_type = to_arrow_type(VectorUDT())
    for batch in slice_text_batches(batches):
        ngrams = hasher.count(batch["text"].to_pylist(), feature_mask)
        indices = bucket_to_index[ngrams.features]
        type_codes = np.zeros(len(batch), np.int8)
        sizes = np.full(len(batch), len(features), np.int32)
        values = ratios[indices] * _log_scale_counts(ngrams)
        field_arrays = [
            type_codes,
            sizes,
            to_list_array(indices, ngrams.lengths),
            to_list_array(values, ngrams.lengths),
        ]
        vectors = pa.StructArray.from_arrays(field_arrays, vector_type.names).cast(
            vector_type
        )
        yield pa.record_batch([batch["label"], vectors], ["label", "features"])

"""Hierarchical language identification: predict the language family, then the language within it.

Both levels use one-vs-one linear support vector machines (SVMs) on character n-grams. An SVM for two closely related
languages is trained on only those two, so its weights focus on their differences, and no SVMs are needed for pairs
of languages from different families.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    row_number,
    struct,
    when,
    xxhash64,
)

from gatetally.llm.arrays import lengths_to_offsets, slice_text_batches
from gatetally.llm.char_ngrams import NgramHasher
from gatetally.llm.columns import utf8
from gatetally.llm.transfer import limit_arrow_batch_size
from gatetally.session import get_target_parallelism
from gatetally.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
FEATURE_BITS = 15
ROWS_PER_LANGUAGE = 2000
# Caps the size of the broadcast model at 256 MB.
MAX_MACHINES = 2048

# ISO 639-1 codes by language family. Each unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Finno-Ugric": "et fi hu",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "as bn gu hi mr ne pa ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv ms su tl",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tr tt uz",
}

_COST = 4.0
_MAX_EPOCHS = 40
_TOLERANCE = 0.05
# Sigmoid slope: a text on the margin boundary gets a confidence of 0.98.
_STEEPNESS = 4.0

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one ``weights`` column per class pair. A positive margin favors the first class."""

    n_classes: int
    weights: np.ndarray

    def decide(self, vectors: Sequence[SparseVector]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class and a confidence based on its minimum margin, which also breaks ties."""
        if self.n_classes == 1:
            return np.zeros(len(vectors), np.int64), np.ones(len(vectors))
        margins = np.array(
            [
                values @ self.weights.take(features, axis=0)
                for features, values in vectors
            ]
        )
        votes = np.zeros((len(vectors), self.n_classes))
        min_margins = np.full(votes.shape, np.inf)
        for margin, pair in zip(margins.T, combinations(range(self.n_classes), 2)):
            for class_index, class_margin in zip(pair, (margin, -margin)):
                votes[:, class_index] += class_margin > 0
                min_margins[:, class_index] = np.minimum(
                    min_margins[:, class_index], class_margin
                )
        confidence = (1 + np.tanh(_STEEPNESS * min_margins / 2)) / 2
        predictions = (2 * votes + confidence).argmax(axis=1)
        return predictions, confidence[np.arange(len(vectors)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with a family classifier (``between``) and one classifier ``within`` each family."""

    families: Sequence[Sequence[str]]
    between: OneVsOneClassifier
    within: Sequence[OneVsOneClassifier]

    def predict(self, vectors: Sequence[SparseVector]) -> tuple[np.ndarray, np.ndarray]:
        languages = np.full(len(vectors), UNDETERMINED, object)
        scores = np.zeros(len(vectors))
        nonempty_rows = np.flatnonzero([len(features) for features, _ in vectors])
        if self.families and len(nonempty_rows):
            family_indices, scores[nonempty_rows] = self.between.decide(
                [vectors[row] for row in nonempty_rows]
            )
            for family in np.unique(family_indices):
                rows = nonempty_rows[family_indices == family]
                language_indices, confidence = self.within[family].decide(
                    [vectors[row] for row in rows]
                )
                languages[rows] = [
                    self.families[family][index] for index in language_indices
                ]
                scores[rows] *= confidence
        return languages, scores


def train_language_model(
    examples: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train the SVMs in parallel on rows with a non-null ``lang`` and a ``text`` containing at least one letter.

    Each language is trained on a hash-based sample of at most ``rows_per_language`` distinct texts. For family-level
    SVMs, that quota is split among the family's languages. ``families`` maps each family to its language codes.

    Raises:
        ValueError: if the labels would require more than ``MAX_MACHINES`` SVMs.
    """
    with scratch_scope(examples.sparkSession):
        sample = materialize(
            _sample_per_language(examples, rows_per_language), "language-sample"
        )
        # Cap the labels collected: any more would exceed MAX_MACHINES regardless of how they are grouped.
        language_groups = _group_by_family(
            [
                row.lang
                for row in sample.select("lang").distinct().take(MAX_MACHINES + 2)
            ],
            families,
        )
        # Each classifier has a list of classes, and each class is a list of languages.
        class_lists = [
            language_groups,
            *([[language] for language in family] for family in language_groups),
        ]
        pair_lists = [list(combinations(classes, 2)) for classes in class_lists]
        if sum(map(len, pair_lists)) > MAX_MACHINES:
            raise ValueError(
                f"The labels need over {MAX_MACHINES} machines; group more of them into families"
            )
        weights = _fit_pairwise_svms(
            sample, [pair for pairs in pair_lists for pair in pairs], rows_per_language
        )
    weight_blocks = np.split(
        weights, lengths_to_offsets([len(pairs) for pairs in pair_lists])[1:-1], axis=1
    )
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(len(classes), block.copy())
        for classes, block in zip(class_lists, weight_blocks)
    )
    return LanguageModel(language_groups, family_classifier, language_classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and a ``score`` between 0 and 1, predicted from the full ``text`` only.

    All rows are preserved. Texts that are null or contain no letters get ``und`` with score 0, as does every text if
    the model has no languages.
    """

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = NgramHasher(NGRAM_SIZES, FEATURE_BITS)
        for batch in slice_text_batches(
            pa.record_batch([column], ["text"]) for column in columns
        ):
            languages, scores = model.predict(_vectorize_texts(hasher, batch))
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
            )

    predictions = limit_arrow_batch_size(docs).select(
        struct("*").alias("doc"),
        predict_language(_text_bytes_if_has_letter()).alias("found"),
    )
    doc = (
        col("doc")
        .withField("lang_pred", col("found.lang_pred"))
        .withField("score", col("found.score"))
    )
    return predictions.select(doc.alias("doc")).select("doc.*")


def _group_by_family(
    languages: list[str], families: Mapping[str, str]
) -> list[list[str]]:
    """Group labels such as ``pt`` or ``pt-BR`` by the family of their primary language code."""
    family_by_code = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    grouped: dict[str, list[str]] = {}
    for language in sorted(languages):
        code = language.partition("-")[0].lower()
        grouped.setdefault(family_by_code.get(code, code), []).append(language)
    return list(grouped.values())


def _text_bytes_if_has_letter() -> Column:
    """Return ``text`` as UTF-8 bytes, or empty bytes if it contains no letters."""
    return utf8(when(col("text").rlike(r"\p{L}"), col("text")))


def _vectorize_texts(hasher: NgramHasher, batch: pa.RecordBatch) -> list[SparseVector]:
    """Return an L2-normalized vector of square-rooted n-gram counts per text. Empty texts yield empty vectors."""
    texts = batch["text"].to_pylist()
    lengths, features, counts = hasher.count(texts)
    offsets, features, sqrt_counts = (
        lengths_to_offsets(lengths),
        features.astype(np.uint16),
        np.sqrt(counts, dtype=np.float32),
    )
    spans = (
        slice(start, end if text else start)
        for text, start, end in zip(texts, offsets, offsets[1:])
    )
    return [
        (
            features[span],
            sqrt_counts[span] / np.sqrt(sqrt_counts[span] @ sqrt_counts[span]),
        )
        for span in spans
    ]


def _sample_per_language(examples: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample the distinct texts with the smallest hashes in each language, adding a 1-based ``rank``."""
    labeled = examples.select(
        col("lang").cast("string"), _text_bytes_if_has_letter().alias("text")
    )
    labeled = labeled.filter("lang IS NOT NULL AND length(text) > 0").withColumn(
        "draw", xxhash64("text") / 2.0**64 + 0.5
    )
    # Downsample to about twice the sample size at scan time to avoid shuffling all of a large language to one task.
    rates = labeled.groupBy("lang").agg(
        (2 * rows_per_language / approx_count_distinct("draw")).alias("rate")
    )
    sampled = (
        labeled.join(materialize(rates, "language-rates"), "lang")
        .filter("draw <= rate")
        .drop("rate")
        .distinct()
    )
    ranked = sampled.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    )
    return ranked.filter(col("rank") <= rows_per_language)


def _fit_pairwise_svms(
    sample: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    rows_per_class: int,
) -> np.ndarray:
    """Fit one SVM per class pair and return a weight matrix with one column per pair."""
    spark = sample.sparkSession
    assignments = [
        {
            "machine": svm_index,
            "lang": language,
            "sign": label,
            "quota": max(rows_per_class // len(languages), 1),
        }
        for svm_index, pair in enumerate(class_pairs)
        for languages, label in zip(pair, (1, -1))
        for language in languages
    ]
    weights = np.zeros((2**FEATURE_BITS, len(class_pairs)), np.float32)
    if assignments:
        training_rows = sample.join(
            spark.createDataFrame(pa.Table.from_pylist(assignments)), "lang"
        ).filter("rank <= quota")
        rows_by_svm = training_rows.repartition(
            get_target_parallelism(spark), "machine"
        ).groupBy("machine")
        for fitted in rows_by_svm.applyInArrow(
            _fit_linear_svm, "machine long, weights binary"
        ).collect():
            weights[:, fitted.machine] = np.frombuffer(fitted.weights, np.float32)
    return weights


def _fit_linear_svm(rows: pa.Table) -> pa.Table:
    """Fit a linear SVM with hinge loss using dual coordinate descent (Hsieh et al., 2008).

    No intercept is fitted, because it would dominate the predictions for short texts.
    """
    rows, hasher = rows.sort_by(
        [("draw", "ascending"), ("lang", "ascending")]
    ), NgramHasher(NGRAM_SIZES, FEATURE_BITS)
    vectors = [
        vector
        for batch in slice_text_batches(rows.to_batches())
        for vector in _vectorize_texts(hasher, batch)
    ]
    labels = rows["sign"].to_pylist()
    alphas = [0.0] * len(rows)
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(rows)).tolist():
            features, values = vectors[row]
            margin_violation = 1 - labels[row] * float(values @ weights.take(features))
            step = min(max(margin_violation, -alphas[row]), _COST - alphas[row])
            if step:
                alphas[row] += step
                weights[features] += step * labels[row] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table({"machine": rows["machine"][:1], "weights": [weights.tobytes()]})

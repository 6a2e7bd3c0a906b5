"""Test the language and toxicity classifiers on held-out data. The languages and insults are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gatetally.llm import language_id, toxicity
from gatetally.llm.char_ngrams import NgramHasher
from gatetally.llm.language_id import identify_languages, train_language_model
from gatetally.llm.toxicity import (
    drop_toxic,
    labelled_texts,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import documents, table, with_clashing_columns
from tests.support.compare import assert_rows_equal, collect_tuples

# Languages in the same family differ by only one syllable.
SYLLABLES = {
    "es": "la do que mi ra ción",
    "pt-BR": "la do que mi ra ção",
    "it": "la do que mi ra zio",
    "de": "ge ver sch en ter ung",
    "nl": "ge ver sch en ter ijk",
    "xx": "дом ра ко ли ту ше",
}
INSULTS = ["blorpface", "snarg", "wumpish"]


def generate_text(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def test_counts_ngrams_per_text_ignoring_case_and_punctuation():
    texts = ["Éa,b", "", "éA b", "😀aaa"]
    hasher = NgramHasher((1, 3), 24)
    result = hasher.count([text.encode() for text in texts])
    features, counts = (
        np.split(values, np.cumsum(result.lengths)[:-1]) for values in result[1:]
    )
    for normalized, actual_counts in zip([" éa b ", "  ", " éa b ", " 😀aaa "], counts):
        expected = Counter(
            normalized[i : i + size]
            for size in (1, 3)
            for i in range(len(normalized) - size + 1)
        )
        assert sorted(actual_counts) == sorted(expected.values())
    assert np.array_equal(features[0], features[2])


def make_language_df(spark, rows):
    return with_clashing_columns(table(spark, rows, lang=pa.string(), text=pa.string()))


def test_distinguishes_languages_within_a_family(spark):
    rng = random.Random(13)
    examples = [
        (language, generate_text(rng, language, 30))
        for language in SYLLABLES
        for _ in range(150)
    ]
    examples += [(None, "ge ver"), ("zz", None), ("zz", "123"), *[examples[0]] * 500]
    model = train_language_model(
        make_language_df(spark, examples), rows_per_language=60
    )
    assert model.families == [["de", "nl"], ["es", "it", "pt-BR"], ["xx"]]
    assert [
        classifier.weights.shape[1] for classifier in (model.between, *model.within)
    ] == [3, 1, 3, 0]

    held_out = [
        (language, generate_text(rng, language, 20).title())
        for language in SYLLABLES
        for _ in range(50)
    ]
    result = identify_languages(make_language_df(spark, held_out), model).select(
        "lang", "lang_pred", "score"
    )
    assert (
        sum(
            lang == predicted and 0.5 < score <= 1
            for lang, predicted, score in collect_tuples(result)
        )
        >= 297
    )

    mostly_dutch = (
        f"{generate_text(rng, 'es', 3000)} {generate_text(rng, 'nl', 60_000)}"
    )
    edge_cases = [("und", None), ("und", ""), ("und", "12 ?! 😀"), ("nl", mostly_dutch)]
    result = identify_languages(make_language_df(spark, edge_cases * 2), model)
    assert_rows_equal(
        result.selectExpr("lang = lang_pred AND (lang = 'und') = (score = 0)", "doc"),
        [(True, "extra")] * 8,
    )
    assert identify_languages(make_language_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0)), ([("de", "gever")], ("de", 1))]
)
def test_fewer_than_two_languages(spark, examples, expected):
    model = train_language_model(make_language_df(spark, examples))
    assert_rows_equal(
        identify_languages(documents(spark, ["word"]), model).select(
            "lang_pred", "score"
        ),
        [expected],
    )


def test_rejects_labels_requiring_too_many_classifiers(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MACHINES", 2)
    with pytest.raises(ValueError, match="families"):
        train_language_model(
            make_language_df(spark, [(f"x{i}", "word") for i in range(3)])
        )


def test_detects_a_few_insults_regardless_of_text_length(spark):
    rng = random.Random(14)

    def make_text(is_toxic: bool, n_words: int = 40) -> str:
        return f"{generate_text(rng, rng.choice(list(SYLLABLES)), n_words)} {' '.join(rng.sample(INSULTS, 2 * is_toxic))}"

    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(600)]
    docs = [(doc_id, make_text(label)) for doc_id, label in labels]
    # A third of the rows are duplicates of one toxic text, and some labels are unusable.
    docs += [(doc_id, docs[0][1]) for doc_id in range(600, 900)] + [
        (900, None),
        (901, "snarg"),
        (None, "snarg"),
    ]
    labels += [(doc_id, 1) for doc_id in range(600, 900)] + [
        (900, 0),
        (901, None),
        (901, 7),
        (None, 0),
        (999, 1),
    ]
    labels = table(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    model = train_toxicity(
        labelled_texts(with_clashing_columns(documents(spark, docs)), labels)
    )

    clean = [
        (0, text)
        for text in (
            None,
            "",
            make_text(False, 80_000),
            *(make_text(False) for _ in range(100)),
        )
    ]
    toxic = [
        (1, text)
        for text in (
            "SNARG! Wumpish.",
            make_text(True, 80_000),
            *(make_text(True) for _ in range(100)),
        )
    ]
    held_out = with_clashing_columns(documents(spark, clean + toxic))
    assert all(
        0 <= score <= 1
        for (score,) in collect_tuples(score_toxicity(held_out, model).select("score"))
    )
    assert_rows_equal(
        drop_toxic(held_out, model), with_clashing_columns(documents(spark, clean))
    )
    assert drop_toxic(documents(spark, []), model).isEmpty()


def test_distinguishes_repeated_insults_from_a_single_mention(spark):
    rng = random.Random(16)

    def make_examples(count: int) -> list[tuple[str, int]]:
        cases = [(8, 1), (1, 0), (0, 0), (0, 0), (0, 0)] * count
        return [
            (generate_text(rng, "it", 40) + " snarg" * n_mentions, label)
            for n_mentions, label in cases
        ]

    model = train_toxicity(
        table(spark, make_examples(60), text=pa.string(), toxic=pa.int32())
    )
    filtered = drop_toxic(
        table(spark, make_examples(10), text=pa.string(), toxic=pa.int32()), model
    )
    assert_rows_equal(filtered.select("toxic"), [(0,)] * 40)


def test_ignores_scattered_matches_but_detects_toxic_passage_at_any_offset(spark):
    features = NgramHasher((5,), toxicity.FEATURE_BITS).count([b"snarg"]).features
    # Four mentions within a passage are toxic, and up to three are not.
    model = toxicity.ToxicityModel(
        features, np.full(len(features), 1 / len(features)), -2.5
    )
    size = toxicity.PASSAGE_BYTES
    toxic_span = " snarg" * 4 + " "
    scattered = (" snarg " + "a" * size) * 40
    offsets = [0, size // 2 - 10, size - 10, size, 3 * size - 10, 3 * size]
    texts = [
        scattered,
        *("a" * offset + toxic_span + "a" * (3 * size - offset) for offset in offsets),
    ]
    assert_rows_equal(
        drop_toxic(documents(spark, texts), model).select("doc_id"), [(0,)]
    )


@pytest.mark.parametrize(
    ("examples", "score"), [([], 1 / 3), ([("a", 1), ("b", 1)], 2.5 / 3.5)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, examples, score):
    model = train_toxicity(table(spark, examples, text=pa.string(), toxic=pa.int32()))
    scores = [
        row.score
        for row in score_toxicity(documents(spark, ["a", None]), model).collect()
    ]
    assert scores == pytest.approx([score] * 2)

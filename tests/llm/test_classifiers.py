"""Test the quality and language classifiers on held-out rows and against reference calculations."""

import random

import numpy as np
import pyarrow as pa
import pytest

from casework.llm.language import (
    LANE_BYTES,
    LanguageModel,
    fit_language_model,
    normalized,
)
from casework.llm.quality import fit_quality_model, extract_features
from tests.llm.made_up import (
    DOCUMENTS_DDL,
    TEXTS_DDL,
    make_junk_text,
    make_prose,
    table,
)

LABELS_DDL = "doc_id long, quality int"

# Syllables of three synthetic languages, two of which share an alphabet.
SYLLABLES = {
    "aa": "ta ka na ma ri so lu te".split(),
    "bb": "at ak an am ir os ul et st".split(),
    "cc": "да не по ко ст ов".split(),
}


def make_language_text(lang: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables)).capitalize()


def apply_to_texts(spark, function, texts: list) -> list:
    df = table(spark, TEXTS_DDL, list(enumerate(texts))).select(
        "doc_id", function("text")
    )
    return [value for _, value in sorted(df.collect())]


@pytest.fixture(scope="module")
def examples():
    return [
        (make_junk_text(n), 0) if n % 4 == 0 else (make_prose(n, 40 + n), 1)
        for n in range(200)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    docs = [(n, text) for n, (text, _) in enumerate(examples)]
    docs += [(900, None), (None, "a"), (901, "b")]
    labels = [(n, quality) for n, (_, quality) in enumerate(examples)]
    edge_cases = [(1, 1), (0, 1), (900, 1), (None, 0), (901, None), (901, 7), (902, 1)]
    return fit_quality_model(
        table(spark, TEXTS_DDL, docs), table(spark, LABELS_DDL, labels + edge_cases)
    )


def test_scores_quality_of_unseen_and_edge_case_texts(spark, model):
    good = [make_prose(f"new{n}", 30 + 9 * n) for n in range(40)] + [
        make_prose("twice")
    ] * 2
    poor = [make_junk_text(n) for n in range(1_000, 1_030)]
    scores = apply_to_texts(
        spark,
        model.score,
        [*good, *poor, None, "", " \n", make_prose(0, 400_000), "\0é"],
    )
    assert min(scores[:42]) > 0.9 and max(scores[42:72]) < 0.1
    assert scores[72:75] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)


def test_log_density_matches_gaussian_with_covariance_shrinkage(model, examples):
    features = extract_features(pa.array([text for text, _ in examples]))
    features_by_class = [
        features[[quality == label for _, quality in examples]] for label in (0, 1)
    ]
    pooled = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
    ) / len(features)
    for samples, fitted in zip(
        features_by_class, (model.poor, model.good), strict=True
    ):
        covariance = 0.9 * (0.9 * np.cov(samples.T, bias=True) + 0.1 * pooled)
        covariance += 0.1 * np.diag(np.maximum(features.var(axis=0), 0.01))
        centered = features - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        log_prior = np.log((len(samples) + 1) / (len(features) + 2))
        expected = log_prior - (np.linalg.slogdet(covariance)[1] + distances) / 2
        assert fitted.log_density(features) == pytest.approx(expected)


def test_features_cover_full_text_and_are_independent_of_batch():
    texts = [
        make_prose(1),
        None,
        "a a a",
        make_prose(2, 400_000),
        "a",
        make_prose(2, 400_000) + " ###",
    ]
    batched = extract_features(pa.array(texts))
    individual = np.vstack(
        [extract_features(pa.array([text], pa.string())) for text in texts]
    )
    assert batched == pytest.approx(individual) and (batched[3] != batched[5]).any()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = table(spark, TEXTS_DDL, [(n, make_prose(n)) for n, _ in labels])
    model = fit_quality_model(docs, table(spark, LABELS_DDL, labels))
    assert apply_to_texts(
        spark, model.score, [make_prose(9), make_junk_text(9)]
    ) == pytest.approx([score] * 2)
    assert apply_to_texts(spark, model.score, []) == []


def test_detects_language_of_unseen_and_edge_case_texts(spark):
    labelled = [
        (n, make_language_text(lang, n), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    edge_cases = [
        (90, None, "aa"),
        (91, "123", "digits"),
        (92, make_language_text("cc", 1), None),
        (None, "ta", "aa"),
    ]
    model = fit_language_model(
        table(spark, DOCUMENTS_DDL, labelled * 2 + edge_cases), excerpts_per_language=20
    )
    assert list(model.references) == list(SYLLABLES)
    assert all(len(text.decode()) <= 20 * 161 for text in model.references.values())

    unseen = [
        (make_language_text(lang, 500 + n, 12), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    mixed_language_text = (
        f"{make_language_text('aa', 1, 20_000)} {make_language_text('bb', 2, 400_000)}"
    )
    cases = [
        *unseen,
        (mixed_language_text, "bb"),
        (None, "und"),
        ("", "und"),
        ("12 + 3 → ½", "und"),
    ]
    predictions = apply_to_texts(spark, model.predict, [text for text, _ in cases])
    assert [prediction.lang for prediction in predictions] == [
        lang for _, lang in cases
    ]
    assert all(
        (0 < score < 1) if lang != "und" else score == 0 for lang, score in predictions
    )


def test_language_model_handles_ties_and_empty_training_data(spark):
    tied_model = LanguageModel({"first": b"abc", "second": b"abc"})
    assert apply_to_texts(spark, tied_model.predict, ["abc"]) == [("first", 0.0)]
    untrained = fit_language_model(table(spark, DOCUMENTS_DDL, []))
    assert apply_to_texts(spark, untrained.predict, ["abc"]) == [("und", 0.0)]
    assert apply_to_texts(spark, untrained.predict, []) == []


def test_automaton_agrees_with_greedy_longest_match_parsing():
    reference = normalized(make_language_text("aa", 1, 300))
    texts = [
        make_language_text("aa", 2, 200),
        make_language_text("bb", 3, 90),
        make_language_text("cc", 4, 5),
        reference.decode(),
        "t",
    ]
    expected = []
    for content in map(normalized, texts):
        n_phrases = start = 0
        for offset in range(len(content)):
            if offset % LANE_BYTES == 0 or content[start : offset + 1] not in reference:
                n_phrases, start = n_phrases + 1, offset
        expected.append(n_phrases * np.log2(len(reference) + 256))
    assert LanguageModel({"aa": reference}).code_lengths(texts)[:, 0] == pytest.approx(
        expected
    )

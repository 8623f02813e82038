"""Tests for exact CRF marginals and document- and word-level language ID on held-out text."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fabpulse.llm.language_id import fit_language_tagger
from fabpulse.llm.word_chain import LinearChainCRF
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    words,
)

LANGUAGES = sorted(SYLLABLES)


def test_forward_backward_matches_brute_force():
    rng = np.random.RandomState(0)
    crf = LinearChainCRF(3, bits=4)
    crf.transitions += rng.randn(3, 3)
    offsets = np.array([0, 2, 2, 7, 8, 13, 16])
    potentials = rng.rand(16, 3).astype(np.float32)
    expected_marginals = np.zeros((16, 3))
    expected_transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=len(positions))), int)
        transition_potentials = np.exp(crf.transitions[paths[:, :-1], paths[:, 1:]])
        weights = potentials[positions, paths].prod(
            axis=1
        ) * transition_potentials.prod(axis=1)
        for path, weight in zip(paths, weights / weights.sum()):
            expected_marginals[positions, path] += weight
            np.add.at(expected_transition_counts, (path[:-1], path[1:]), weight)
    marginals, transition_counts = crf.marginals(potentials, offsets)
    assert marginals == pytest.approx(expected_marginals, abs=1e-5)
    assert transition_counts == pytest.approx(expected_transition_counts, abs=1e-4)


@pytest.fixture(scope="module")
def tagger(spark):
    """Fit a tagger on ten texts per language, plus labelled edge cases and an unlabelled text."""
    rng = Random(0)
    rows = [(i % 4, generate_text(rng, 60, LANGUAGES[i % 4])) for i in range(40)]
    rows += [(0, text) for text in EDGE_CASE_TEXTS] + [
        (None, generate_text(rng, 60)),
        rows[1],
    ]
    train_df = documents(spark, rows).withColumn(
        "lang", F.get(F.lit(LANGUAGES), "doc_id")
    )
    return fit_language_tagger(train_df)


def evaluate_column(spark, texts, column):
    rows = (
        documents(spark, enumerate(texts), partitions=1)
        .select("doc_id", column)
        .collect()
    )
    return [value for _, value in sorted(rows)]


def test_identifies_held_out_three_word_texts(spark, tagger):
    rng = Random(1)
    texts = [generate_text(rng, 3, language) for language in LANGUAGES * 25]
    assert [
        prediction.lang
        for prediction in evaluate_column(spark, texts, tagger.identify())
    ] == LANGUAGES * 25


def test_labels_words_in_code_switched_text(spark, tagger):
    rng = Random(2)
    segments = [(language, [*words(rng, 7, language)]) for language in LANGUAGES * 5]
    for _, segment in segments:
        segment[3] = "1984"
    [labels] = evaluate_column(
        spark,
        [" ".join(" ".join(segment) for _, segment in segments)],
        tagger.label_words(),
    )
    assert labels == [language for language, segment in segments for _ in segment]


def test_long_text_is_not_truncated(spark, tagger):
    rng = Random(3)
    text = f"{generate_text(rng, 20_000, 'aa')}\n{generate_text(rng, 30_000, 'cc')}"
    [prediction] = evaluate_column(spark, [text], tagger.identify())
    majority_share = sum(map(str.isalpha, text.partition("\n")[2])) / sum(
        map(str.isalpha, text)
    )
    assert prediction == ("cc", pytest.approx(majority_share, abs=0.01))


def test_texts_without_letters_are_undetermined(spark, tagger):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 🙂"]
    for text, prediction in zip(
        texts, evaluate_column(spark, texts, tagger.identify()), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in LANGUAGES and 0.25 <= prediction.score <= 1
        else:
            assert prediction == ("und", 0.0)
    assert evaluate_column(spark, [None, "1 2"], tagger.label_words()) == [
        [],
        ["und", "und"],
    ]
    assert evaluate_column(spark, [None], tagger.identify()) == [("und", 0.0)]


def test_predicts_undetermined_without_training_data(spark):
    tagger = fit_language_tagger(documents(spark, []).withColumn("lang", F.lit("aa")))
    assert evaluate_column(spark, ["kakito"], tagger.identify()) == [("und", 0.0)]
    assert evaluate_column(spark, [], tagger.identify()) == []

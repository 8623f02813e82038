"""The label model recovers known accuracies, and the scorer classifies unseen text as junk or prose."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fabpulse.llm.label_model import ABSTAIN, LabelModel
from fabpulse.llm.quality import fit_quality_scorer
from fabpulse.llm.text_profile import TextProfile
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
    words,
)

# Generators for synthetic, deliberately corrupted texts.
JUNK_GENERATORS = (
    lambda clean_words: " ".join(f"{word}$$$" for word in clean_words),
    lambda clean_words: " | ".join(clean_words),
    lambda clean_words: " ".join(f"{word.upper()}!!" for word in clean_words),
    lambda clean_words: " ".join(word for word in clean_words[:4] for _ in range(20)),
)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.RandomState(0)
    accuracy = np.array([[0.9, 0.7, 0.5, 0.8, 0.3], [0.95, 0.9, 0.99, 0.7, 0.97]])
    true_labels = (rng.rand(60_000) < 0.7).astype(int)
    is_correct = rng.rand(len(true_labels), 5) < accuracy[true_labels]
    votes = np.where(is_correct, true_labels[:, None], 1 - true_labels[:, None])
    votes[rng.rand(*votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracy == pytest.approx(accuracy, abs=0.02)
    assert model.shares == pytest.approx([0.3, 0.7], abs=0.02)


def test_signals_match_hand_computed_values():
    profile = TextProfile(pa.array(["Ab ## Ab ## Ab 12.", "", "12. x"]))
    assert {name: values.tolist() for name, values in profile.signals.items()} == {
        "symbols": [4 / 13, 0, 0],
        "non_letters": [7 / 13, 0, 3 / 4],
        "capitals": [3 / 6, 0, 0],
        "words_without_letters": [3 / 6, 0, 1 / 2],
        "decorated_words": [2 / 6, 0, 0],
        "sentence_ends": [1 / 6, 0, 1 / 2],
        "commonest_word": [3 / 6, 0, 1 / 2],
        "echoed_words": [3 / 6, 0, 0],
        "repeated_trigrams": [1 / 6, 0, 0],
    }


@pytest.fixture(scope="module")
def scorer(spark):
    rng = Random(0)
    texts = [
        generate_text(rng, rng.randrange(2, 150), language)
        for language in ["aa", "bb"] * 200
    ]
    texts += [corrupt(words(rng, 60)) for corrupt in JUNK_GENERATORS * 20]
    return fit_quality_scorer(
        documents(spark, with_edge_case_rows(texts)), sample_size=300
    )


def score_texts(spark, scorer, texts):
    scored_df = documents(spark, enumerate(texts), partitions=1).select(
        "doc_id", scorer.judge()
    )
    return [prediction for _, prediction in sorted(scored_df.collect())]


def test_scorer_generalizes_to_unseen_language(spark, scorer):
    rng = Random(1)
    clean_texts = [generate_text(rng, size, "dd") for size in [*range(3, 60), 100_000]]
    junk_texts = [corrupt(words(rng, 40, "dd")) for corrupt in JUNK_GENERATORS * 5]
    junk_texts.append(
        f"{generate_text(rng, 5000)} {JUNK_GENERATORS[0](words(rng, 50_000))}"
    )
    predictions = score_texts(spark, scorer, clean_texts + junk_texts)
    assert [prediction.keep for prediction in predictions] == [True] * len(
        clean_texts
    ) + [False] * len(junk_texts)


def test_rejects_high_scoring_text_with_multiple_abusive_terms(spark, scorer):
    # The abusive text is synthetic test data.
    text = generate_text(Random(2), 100)
    abusive, benign = score_texts(
        spark, scorer, [f"{text} Stupid idiot!", f"{text} Trash is trash."]
    )
    assert (
        abusive.score > 0.9 and abusive.is_abusive and not abusive.keep and benign.keep
    )


def test_texts_without_letters_score_zero(spark, scorer):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, score_texts(spark, scorer, EDGE_CASE_TEXTS), strict=True
    ):
        assert 0 <= prediction.score <= 1 and (prediction.score > 0) == any(
            map(str.isalpha, text or "")
        )
    assert score_texts(spark, scorer, [None]) == [(0.0, False, False)]


def test_fit_handles_empty_and_blank_corpora(spark):
    empty_corpus_scorer = fit_quality_scorer(documents(spark, []))
    assert score_texts(spark, empty_corpus_scorer, ["kakito", "123"]) == [
        (0.5, False, True),
        (0.0, False, False),
    ]
    assert score_texts(spark, empty_corpus_scorer, []) == []
    blank_corpus_scorer = fit_quality_scorer(documents(spark, [(1, None), (None, "")]))
    assert score_texts(spark, blank_corpus_scorer, ["kakito"])[0].keep

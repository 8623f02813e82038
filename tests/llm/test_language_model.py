"""Tests that lattice likelihoods and token counts match brute-force reference implementations."""

import math
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fabpulse.llm.language_model import LatticeModel, read_vocabulary
from fabpulse.llm.lattice import Lattice, PieceTrie
from fabpulse.llm.pretokens import resolve_tokenizer_path
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.brute_force import split
from tests.llm.builders import (
    documents,
    inject_task_failures,
    generate_text,
    with_edge_case_rows,
)

TOKEN_PROBS = {
    b" ": 0.2,
    b"a": 0.2,
    b"b": 0.15,
    b" a": 0.15,
    b"ab": 0.1,
    b"bab": 0.1,
    b" abb": 0.1,
}


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("piece_bpe_32k.model")


def enumerate_segmentations(text):
    if not text:
        return [[]]
    matching_pieces = (piece for piece in TOKEN_PROBS if text.startswith(piece))
    return [
        [piece, *tail]
        for piece in matching_pieces
        for tail in enumerate_segmentations(text[len(piece) :])
    ]


def test_marginals_and_expected_counts_match_brute_force():
    words = [
        bytes(letters)
        for size in range(1, 7)
        for letters in product(b"ab", repeat=size)
    ]
    marginals, reference_counts = [], Counter()
    for count, word in enumerate(words):
        segmentations = [
            (pieces, math.prod(map(TOKEN_PROBS.get, pieces)))
            for pieces in enumerate_segmentations(b" " + word)
        ]
        marginals.append(sum(probability for _, probability in segmentations))
        for pieces, probability in segmentations:
            for piece in pieces:
                reference_counts[piece] += count * probability / marginals[-1]

    lattice = Lattice(pa.array(words), PieceTrie.of(TOKEN_PROBS))
    log_probs = np.log([*TOKEN_PROBS.values()])
    assert np.exp(lattice.log_marginals(log_probs)) == pytest.approx(marginals)
    lattice_counts = lattice.expected_counts(log_probs, np.arange(len(words)))
    assert lattice_counts == pytest.approx(
        [reference_counts[piece] for piece in TOKEN_PROBS]
    )


def score_whole_text(tokens, log_probs):
    text = b"".join(b" " + word for word in tokens)
    prefix_log_probs = [0.0]
    for end in range(1, len(text) + 1):
        starts = (
            start
            for start in range(max(0, end - 48), end)
            if text[start:end] in log_probs
        )
        prefix_log_probs.append(
            np.logaddexp.reduce(
                [
                    prefix_log_probs[start] + log_probs[text[start:end]]
                    for start in starts
                ]
            )
        )
    return prefix_log_probs[-1]


def test_scores_match_reference_implementation(spark, small_shards, vocabulary):
    rng = Random(0)
    rows = with_edge_case_rows(
        [generate_text(rng, 30, language) for language in ["aa", "bb", "dd"] * 4]
    )
    model = LatticeModel.fit(
        inject_task_failures(documents(spark, rows[::2])), vocabulary
    )
    assert np.exp([*model.log_probs, model.end_log_prob]).sum() == pytest.approx(1)

    def tokenize(text):
        return [*(word.lower() for word in split(text)), "end"]

    counts = Counter(token for _, text in rows[::2] for token in tokenize(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    log_probs = dict(zip(read_vocabulary(vocabulary)[0], model.log_probs))
    expected = []
    for doc_id, text in rows:
        token_freqs = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_freqs
        )
        score = score_whole_text(tokenize(text)[:-1], log_probs) + model.end_log_prob
        expected.append(
            (
                doc_id,
                len(token_freqs),
                np.count_nonzero(token_freqs),
                base_score,
                score / math.log(10),
            )
        )
    assert_rows_equal(model.score(documents(spark, rows)), expected)


def test_training_increases_likelihood_of_unseen_text_in_same_language(
    spark, vocabulary
):
    rng = Random(1)
    unseen_text = generate_text(rng, 100_000)
    test_df = documents(spark, [(0, unseen_text), (1, unseen_text[::-1])], partitions=1)
    trained_model = LatticeModel.fit(
        documents(spark, [(0, generate_text(rng, 3000))]), vocabulary
    )
    untrained_model = LatticeModel.fit(documents(spark, []), vocabulary)
    (_, original_score), (_, reversed_score) = collect_sorted_rows(
        trained_model.score(test_df), "doc_id", "score"
    )
    untrained_row = untrained_model.score(test_df).filter("doc_id = 0").first()
    assert (
        original_score > 0.7 * untrained_row.score
        and original_score > 0.7 * reversed_score
    )
    assert (
        untrained_row.n_tokens,
        untrained_row.n_known,
        untrained_row.base_score,
    ) == (100_001, 0, 0.0)
    assert trained_model.score(documents(spark, [])).isEmpty()

"""Score texts by their likelihood under a unigram model of subword pieces.

Based on Kudo, "Subword Regularization" (2018): pieces are sampled independently until an
end-of-sequence (EOS) token, and a text's probability is the sum over all its segmentations. Pieces
and initial scores come from an existing SentencePiece vocabulary. The vocabulary is fixed, but the
scores are adapted to the corpus by expectation-maximisation over all its word counts.

No piece spans two words, so the sum factors into one lattice per word. Each distinct word in the
corpus is scored once, and the result is sent to the shards that contain it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fabpulse.llm.arrays import (
    BATCH_BYTES,
    bounded_slices,
    rebatch_by_size,
    to_contiguous_array,
    numbers,
    segment_sums,
)
from fabpulse.llm.columns import text_or_empty
from fabpulse.llm.lattice import WORD_START, Lattice, PieceTrie
from fabpulse.llm.parcels import (
    PARCEL_SCHEMA,
    get_partition_id,
    hash_to_bucket,
    pack_parcels,
    unpack_parcels,
    unpack_responses,
)
from fabpulse.llm.shards import Shards
from fabpulse.llm.words import Words, hash_words
from fabpulse.storage.workspace import materialize

_WORDS_SCHEMA = pa.schema({"word": pa.binary()})
_SCORES_SCHEMA = pa.schema({"count": pa.int64(), "log_prob": pa.float64()})
_SPARK_HASH_SEED = 42
# Total pseudo-count for the vocabulary's original scores. Gives unseen pieces nonzero probability.
_PRIOR_PIECES = 1000
# Scores below this threshold are negated ranks rather than log probabilities.
_MIN_LOG_PROB = -100


@dataclass(frozen=True)
class LatticeModel:
    """Piece probabilities and the word counts they were estimated from.

    Texts are ASCII-lowercased. A text's *tokens* are its words followed by one EOS token.
    """

    trie: PieceTrie
    log_probs: np.ndarray
    end_log_prob: float
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary_path: str | Path, iterations: int = 2
    ) -> LatticeModel:
        """Fit on all rows, treating null text as empty. Empty input keeps the original scores."""
        pieces, prior = read_vocabulary(vocabulary_path)
        trie = PieceTrie.of(pieces)
        texts = docs.select(text_or_empty().alias("text"))
        partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
        word_counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_words, n_distinct = word_counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        n_docs = docs.count()

        eos_count = n_docs + 1
        piece_counts = _PRIOR_PIECES * prior
        log_probs = np.log(prior)
        for _ in range(iterations):
            piece_counts = _PRIOR_PIECES * prior + _expected_piece_counts(
                word_counts, trie, log_probs
            )
            log_probs = np.log(piece_counts / piece_counts.sum())
        eos_prob = eos_count / (eos_count + max(piece_counts.sum(), n_words))
        return cls(
            trie=trie,
            log_probs=log_probs + math.log1p(-eos_prob),
            end_log_prob=math.log(eos_prob),
            word_counts=word_counts,
            documents=n_docs,
            tokens=n_words + n_docs,
            distinct_tokens=n_distinct + bool(n_docs),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the full text. ``base_score`` is the same under a word
        unigram baseline with add-one smoothing, and ``n_known`` counts tokens seen in training.
        Null or blank text contains only the EOS token. Other columns are ignored.
        """
        shards = Shards.of(docs.select(F.col("doc_id").cast("long"), "text"))
        buckets = shards.bucket_count()
        trie = self.trie
        log_probs = self.log_probs
        bucket = F.shiftrightunsigned(F.xxhash64("word"), 32) % buckets
        words = shards.map(
            partial(_partition_words, buckets=buckets), PARCEL_SCHEMA
        ).groupBy("recipient")
        counts = self.word_counts.withColumn("bucket", bucket).groupBy("bucket")
        word_scores = words.cogroup(counts).applyInArrow(
            lambda key, parcels, word_counts: _score_words(
                key[0].as_py(), parcels, word_counts, trie, log_probs
            ),
            PARCEL_SCHEMA,
        )
        totals = shards.receive(
            word_scores,
            partial(_aggregate_document_scores, buckets=buckets),
            "doc_id long, words long, known long, log_counts double, log_prob double",
        )
        n_tokens = F.col("words") + 1
        log_counts = F.col("log_counts") + math.log10(self.documents + 1)
        log_total = math.log10(self.tokens + self.distinct_tokens + 1)
        return totals.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (F.col("known") + min(self.documents, 1)).alias("n_known"),
            (log_counts - n_tokens * log_total).alias("base_score"),
            ((F.col("log_prob") + self.end_log_prob) / math.log(10)).alias("score"),
        )


def read_vocabulary(path: str | Path) -> tuple[list[bytes], np.ndarray]:
    """Read a SentencePiece model's pieces and probabilities, skipping pieces that span words.

    Unigram model scores are log probabilities. BPE model scores are frequency ranks, converted to
    probabilities using Zipf's law. Every byte is added as a fallback piece so any text is covered.
    """
    model = SentencePieceProcessor(model_file=str(path))
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in reserved_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    are_ranks = scores.min() < _MIN_LOG_PROB
    weights = 1 / (1 + np.clip(-scores, 0, len(model))) if are_ranks else np.exp(scores)
    pieces = dict.fromkeys((bytes([byte]) for byte in range(256)), weights.min())
    for i, weight in zip(ids, weights):
        piece = model.id_to_piece(i).encode().replace("▁".encode(), WORD_START)
        if WORD_START not in piece[1:]:
            pieces[piece] = weight
    return list(pieces), np.array(list(pieces.values())) / sum(pieces.values())


def _lowercase_words(docs: pa.Table) -> Words:
    return Words.of(pc.ascii_lower(docs["text"]))


def _iter_lattices(words: pa.Array, trie: PieceTrie) -> Iterator[tuple[slice, Lattice]]:
    """Yield lattices in smaller chunks, as they use far more memory per byte than text batches."""
    for chunk in bounded_slices(16 * numbers(pc.binary_length(words)).astype(int)):
        yield chunk, Lattice(words[chunk], trie)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_size(batches, limit=2 * BATCH_BYTES):
        words = _lowercase_words(docs)
        yield pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )


def _expected_piece_counts(
    word_counts: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step, collecting at most one row per vocabulary piece to the driver."""

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            for chunk, lattice in _iter_lattices(batch["word"], trie):
                piece_counts += lattice.expected_counts(
                    log_probs, numbers(batch["count"])[chunk]
                )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        numbers(totals["piece"]), numbers(totals["uses"]), len(log_probs)
    )


def _word_buckets(words: pa.Array, buckets: int) -> np.ndarray:
    return hash_to_bucket(hash_words(words, _SPARK_HASH_SEED), buckets)


def _partition_words(docs: pa.Table, buckets: int) -> pa.Table:
    words = _lowercase_words(docs).vocabulary
    return pack_parcels(
        [words],
        _WORDS_SCHEMA,
        _word_buckets(words, buckets),
        get_partition_id(docs, "shard"),
    )


def _score_words(
    bucket: int,
    parcels: pa.Table,
    word_counts: pa.Table,
    trie: PieceTrie,
    log_probs: np.ndarray,
) -> pa.Table:
    requests, senders = unpack_parcels(parcels, _WORDS_SCHEMA)
    words = to_contiguous_array(requests["word"]).dictionary_encode()
    counts = (
        word_counts["count"]
        .take(pc.index_in(words.dictionary, word_counts["word"]))
        .fill_null(0)
    )
    log_marginals = np.empty(len(words.dictionary))
    for chunk, lattice in _iter_lattices(words.dictionary, trie):
        log_marginals[chunk] = lattice.log_marginals(log_probs)
    word_scores = [counts.take(words.indices), log_marginals[numbers(words.indices)]]
    return pack_parcels(word_scores, _SCORES_SCHEMA, senders, bucket)


def _aggregate_document_scores(
    docs: pa.Table, answers: pa.Table, buckets: int
) -> pa.Table:
    words = _lowercase_words(docs)
    word_scores = unpack_responses(
        answers, _SCORES_SCHEMA, _word_buckets(words.vocabulary, buckets)
    )
    counts, log_probs = map(numbers, word_scores.columns)
    word_metrics = {
        "known": counts > 0,
        "log_counts": np.log10(counts + 1),
        "log_prob": log_probs,
    }
    totals = {
        name: segment_sums(values[words.codes], words.offsets)
        for name, values in word_metrics.items()
    }
    return pa.table({"doc_id": docs["doc_id"], "words": words.counts, **totals})

"""Predefined jobs that run each operator on its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabpulse.llm import byte_bpe
from fabpulse.llm.columns import text_or_empty
from fabpulse.llm.language_id import fit_language_tagger
from fabpulse.llm.language_model import LatticeModel
from fabpulse.llm.main_text import main_text
from fabpulse.llm.near_duplicates import NearDuplicateDetector
from fabpulse.llm.packing import pack_documents
from fabpulse.llm.pretokens import resolve_tokenizer_path
from fabpulse.llm.quality import fit_quality_scorer
from fabpulse.llm.similar_vectors import PivotIndex
from fabpulse.llm.substrings import remove_duplicate_substrings


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _is_holdout(folds: int) -> Column:
    """Flag one in ``folds`` documents as held out, by id hash. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality scorer on the corpus itself and score every document."""
    docs = read_table(spark, data_dir, "documents")
    prediction = fit_quality_scorer(docs).judge("text").alias("verdict")
    return docs.select("doc_id", prediction).select("doc_id", "verdict.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language tagger on three quarters of the documents and predict on all of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_holdout(4)
    prediction = (
        fit_language_tagger(docs.filter(~held_out)).identify("text").alias("found")
    )
    predicted_lang = F.col("found.lang").alias("lang_pred")
    return docs.select("doc_id", prediction).select(
        "doc_id", held_out, predicted_lang, "found.score"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a subword model on six sevenths of the documents and score all of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_holdout(7)
    model = LatticeModel.fit(
        docs.filter(~held_out), resolve_tokenizer_path("piece_bpe_32k.model")
    )
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents sharing 80% of their four-word shingles; flag each group's first as kept."""
    groups = NearDuplicateDetector(shingle_words=4).groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.drop("is_first").withColumn(
        "kept", F.equal_null("doc_id", "component_id")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with cosine similarity of at least 0.95; flag each group's first as kept."""
    groups = PivotIndex(threshold=0.95).groups(
        read_table(spark, data_dir, "embeddings")
    )
    return groups.withColumn("kept", F.equal_null("vec_id", "component_id"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return the segments with their checksums.

    ``padding`` pads a sequence to 1024 tokens, unless its length is already a power of two.
    """
    docs = read_table(spark, data_dir, "documents")
    segments = pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), capacity=1024
    )
    sequence_length = F.col("sequence_length")
    return segments.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        F.when(F.bit_count(sequence_length) == 1, 0)
        .otherwise(1024 - sequence_length)
        .alias("padding"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first, and hash the remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with the multilingual vocabulary, and hash both results."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

"""Pipeline that turns raw documents into packed training sequences.

    quality filter -> language filter -> near-duplicate removal -> substring dedup -> packing

The filters run first, so deduplication processes less text and never keeps a low-quality duplicate
over a good one. Each stage is fitted on its own input. Its output is written to Parquet and read
back, so losing an executor only recomputes tasks of the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabpulse.llm.jobs import read_table
from fabpulse.llm.language_id import fit_language_tagger
from fabpulse.llm.near_duplicates import NearDuplicateDetector
from fabpulse.llm.packing import pack_documents
from fabpulse.llm.pretokens import resolve_tokenizer_path
from fabpulse.llm.quality import fit_quality_scorer
from fabpulse.llm.shards import internal_column_names
from fabpulse.llm.substrings import remove_duplicate_substrings
from fabpulse.session import build_session
from fabpulse.storage.files import FileSystemClient
from fabpulse.storage.workspace import make_unique_path

MIN_LANGUAGE_SHARE = 0.65


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is low quality, abusive, null or has no letters."""
    return docs.filter(fit_quality_scorer(docs).judge("text")["keep"])


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which one language accounts for at least 65% of the letters.

    Documents without letters are dropped. Rows without a ``lang`` label are scored like any other.
    If no row is labeled, the tagger cannot be trained and every document with a letter is kept.
    """
    tagger = fit_language_tagger(docs)
    if not tagger.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(tagger.identify("text")["score"] >= MIN_LANGUAGE_SHARE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return NearDuplicateDetector(shingle_words=5, percent=80).drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of 20-word passages, and drop documents left empty as a result."""
    internal_cols = internal_column_names(docs)
    deduped_df = remove_duplicate_substrings(docs.toDF(*internal_cols), window=20)
    filtered_df = (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(internal_cols)
        .toDF(*docs.columns)
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 1024-token sequences, one row per document chunk."""
    return pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), capacity=1024
    )


STAGES = [
    ("quality", keep_good_prose),
    ("language", keep_clear_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes to its own subdirectory of ``output``, which defaults to a new path in the
    shared workspace. Runs are resumable: they start at the first stage with incomplete output.
    """
    docs = read_table(spark, sf_dir, "documents")
    fs = FileSystemClient(spark)
    output = output or make_unique_path(spark, "corpus")
    is_done = True
    for name, stage in STAGES:
        stage_path = f"{output}/{name}"
        is_done = is_done and fs.exists(f"{stage_path}/_SUCCESS")
        if not is_done:
            fs.set_aside(output, name)
            stage(spark, docs, sf_dir).write.parquet(stage_path, compression="zstd")
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder below which every stage writes its result"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.output)

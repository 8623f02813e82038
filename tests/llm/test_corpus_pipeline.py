"""Tests that each pipeline stage removes the bad records it targets and preserves the rest."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fabpulse.llm.pretokens import resolve_tokenizer_path
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.builders import EDGE_CASE_TEXTS, documents, generate_text, words

LANGUAGES = ["aa", "bb", "cc"]
JUNK, ABUSIVE, MIXED, NEAR_COPY, QUOTING, ONLY_QUOTE, LONG = range(100, 107)


def write_documents(spark, data_dir, rows):
    lang_col = F.when(
        F.col("doc_id") < 60, F.get(F.lit(LANGUAGES), F.col("doc_id") % 3)
    )
    extra_columns = {
        "lang": lang_col,
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(0).cast("long"),
    }
    docs_df = documents(spark, rows).withColumns(extra_columns)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    return docs_df


def test_pipeline_end_to_end_with_bad_records_and_edge_cases(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    clean_texts = {
        doc_id: generate_text(rng, 180, LANGUAGES[doc_id % 3]).replace(". ", ".\n")
        for doc_id in range(60)
    }
    unique_text = generate_text(rng, 90)
    quote = " ".join(clean_texts[3].split()[9:72])
    # The junk and abusive texts are synthetic test data.
    texts = clean_texts | {
        JUNK: " | ".join(words(rng, 80)),
        ABUSIVE: f"{generate_text(rng, 90)} Stupid idiot.",
        MIXED: " ".join(generate_text(rng, 45, language) for language in LANGUAGES),
        NEAR_COPY: f"{clean_texts[6]} Kakito.",
        QUOTING: f"{unique_text} {quote}",
        ONLY_QUOTE: quote,
        LONG: generate_text(rng, 40_000),
        None: generate_text(rng, 50),
    }
    rows = [*texts.items(), (0, clean_texts[0]), *enumerate(EDGE_CASE_TEXTS, 1000)]
    docs_df = write_documents(spark, tmp_path, rows)
    chunks_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    dropped_ids_by_stage = {
        "quality": [JUNK, ABUSIVE],
        "language": [MIXED],
        "near_duplicates": [NEAR_COPY],
        "repeated_passages": [ONLY_QUOTE],
    }
    for stage, ids in dropped_ids_by_stage.items():
        texts = {doc_id: text for doc_id, text in texts.items() if doc_id not in ids}
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}").filter(
            "nvl(doc_id, 0) < 1000"
        )
        assert stage_df.dtypes == docs_df.dtypes
        assert {doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")} == set(
            texts
        )
    texts[QUOTING] = unique_text
    expected = [(doc_id, text, len(text), "n_words") for doc_id, text in texts.items()]
    assert_rows_equal(stage_df.select("doc_id", "text", "n_chars", "n_words"), expected)

    long_doc_chunks = collect_sorted_rows(
        chunks_df.filter(F.col("doc_id") == LONG), "start", "ids"
    )
    *ids, eos_id = np.frombuffer(
        b"".join(chunk for _, chunk in long_doc_chunks), "<u4"
    ).tolist()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    assert (tokenizer.decode(ids), eos_id) == (texts[LONG], 0)

    monkeypatch.setattr(corpus_pipeline, "fit_quality_scorer", pytest.fail)
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count()
        == chunks_df.count()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_language_filter_keeps_texts_with_letters_when_unlabelled(spark, tmp_path):
    docs_df = write_documents(
        spark, tmp_path, [(70, "kakito"), (71, "123"), (72, None)]
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_clear_language(spark, docs_df, ""), "doc_id"
    ) == [(70,)]

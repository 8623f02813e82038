"""Integration tests for the built-in jobs on realistic sample data."""

import html
import re
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from fabpulse.llm import jobs
from fabpulse.llm.byte_bpe import read_ranks
from fabpulse.llm.pretokens import resolve_tokenizer_path
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.brute_force import (
    tokenize_and_chunk,
    group_by_shingle_similarity,
    split,
    build_tiktoken_encoding,
    remove_duplicate_spans,
)


def read_table_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_table_rows(sample_dir, "documents", "doc_id", "text")


def sha256_hex(data):
    return sha256(data).hexdigest()


def test_quality_scores_match_unseen_labels(spark, sample_dir):
    scores = dict(
        collect_sorted_rows(jobs.quality_scores(spark, sample_dir), "doc_id", "score")
    )
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    for target_label, min_recall in ((0, 0.95), (1, 0.99)):
        is_correct = [
            (scores[doc_id] >= 0.5) == target_label
            for doc_id, label in labels
            if label == target_label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_identifies_languages_of_held_out_documents(spark, sample_dir):
    languages = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = (
        jobs.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == {
        doc_id for doc_id in languages if crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in predictions
    ) >= 0.99 * len(predictions)


def test_text_likelihoods_exclude_held_out_documents_from_training(
    spark, sample_dir, texts
):
    expected = [
        (doc_id, crc32(b"%d" % doc_id) % 7 == 2, len(split(text)) + 1)
        for doc_id, text in texts
    ]
    train_tokens = sum(
        num_tokens for _, held_out, num_tokens in expected if not held_out
    )
    scored_df = jobs.text_likelihoods(spark, sample_dir).filter(
        "score < 0 AND base_score < 0"
    )
    result_df = scored_df.select("doc_id", "held_out", "n_tokens", "train_tokens")
    assert_rows_equal(result_df, [(*row, train_tokens) for row in expected])


def test_near_duplicate_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = group_by_shingle_similarity(
        read_table_rows(data_dir, "documents", "doc_id", "text"), 4
    )
    result_df = jobs.near_duplicate_documents(spark, data_dir)
    assert_rows_equal(result_df, [(*row, row[0] == row[2]) for row in expected])


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (*fields, sha256_hex(deduped_text))
        for *fields, deduped_text in remove_duplicate_spans(texts, 20)
    ]
    assert_rows_equal(jobs.repeated_passages(spark, sample_dir), expected)


def test_token_round_trip(spark, sample_dir, texts):
    encoding = build_tiktoken_encoding(
        read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    )
    expected = []
    for doc_id, text in texts:
        token_ids = [b"%d" % token_id for token_id in encoding.encode_ordinary(text)]
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256_hex(b",".join(token_ids)),
                sha256_hex(text.encode()),
            )
        )
    assert_rows_equal(jobs.token_round_trip(spark, sample_dir), expected)


def test_packed_sequences(spark, sample_dir, texts):
    expected = tokenize_and_chunk(
        texts, resolve_tokenizer_path("byte_bpe_50k.json"), 1024
    )
    chunks = jobs.packed_sequences(spark, sample_dir).collect()
    assert_rows_equal(
        [
            (chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, chunk.ids_crc32)
            for chunk in chunks
        ],
        [(*fields, crc32(token_ids)) for *fields, token_ids in expected],
    )
    assert sum(chunk.length for chunk in chunks) > 0.99 * 1024 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_page_texts_match_article_elements(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:h1|p|b|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, sample_dir), expected)

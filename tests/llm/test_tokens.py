"""Byte-level BPE and sequence packing produce the same token IDs as reference tokenizers on full texts."""

import json
from collections import defaultdict
from dataclasses import replace
from random import Random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from fabpulse.llm import byte_bpe
from fabpulse.llm.json_tokenizer import JsonTokenizer
from fabpulse.llm.packing import best_fit, pack_documents
from fabpulse.llm.pretokens import SPLIT_PATTERN, pretokenize, resolve_tokenizer_path
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.brute_force import tokenize_and_chunk, build_tiktoken_encoding
from tests.llm.builders import (
    SYLLABLES,
    documents,
    inject_task_failures,
    generate_text,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    texts = [
        generate_text(rng, rng.randrange(1, 90), language)
        for language in [*SYLLABLES] * 6
    ]
    return with_edge_case_rows([*texts, generate_text(rng, 30_000)])


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.text("   \n\t  \x1c'sla1.é«—日", max_size=12), max_size=5))
def test_pretokenize_matches_regex_split_of_full_texts(texts):
    pretokens = pretokenize(pa.array(texts, pa.string()))
    matches = [
        [match.encode() for match in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert pretokens.vocabulary.take(pretokens.codes).to_pylist() == sum(matches, [])
    assert pretokens.counts.tolist() == list(map(len, matches))


def test_encoding_matches_tiktoken_and_round_trips(spark, small_shards, ranks, rows):
    reference = build_tiktoken_encoding(ranks)
    encoded_df = byte_bpe.encode(inject_task_failures(documents(spark, rows)), ranks)
    assert_rows_equal(
        encoded_df.withColumn("bytes", byte_bpe.decode("ids", ranks)),
        [
            (i, reference.encode_ordinary(text or ""), (text or "").encode())
            for i, text in rows
        ],
    )


def test_out_of_vocabulary_ids_decode_to_null(spark):
    input_rows = [(0, [7, 9]), (1, []), (2, None), (3, [7, None]), (4, [8]), (5, [9])]
    ids_df = spark.createDataFrame(input_rows, "n int, ids array<int>").coalesce(1)
    decoded_df = ids_df.select("n", byte_bpe.decode("ids", {b"a": 7, b"\xff": 9}))
    assert [value for _, value in collect_sorted_rows(decoded_df)] == [
        b"a\xff",
        b"",
        None,
        None,
        None,
        b"\xff",
    ]


def test_ranks_are_used_only_when_consistent_with_merge_rules(tmp_path):
    tokenizer = JsonTokenizer.read(resolve_tokenizer_path("byte_bpe_50k.json"))
    rng = Random(0)
    alphabet = [*map(chr, range(0x260)), *" \n'stelr10" * 60]
    strings = ["".join(rng.choices(alphabet, k=12)) for _ in range(20_000)]
    assert len(tokenizer.ranks) == 50_256
    rank_encoder, merge_encoder = (
        variant.load() for variant in (tokenizer, replace(tokenizer, ranks=None))
    )
    assert rank_encoder(strings)[0].tolist() == merge_encoder(strings)[0].tolist()

    reordered = json.loads(tokenizer.description)
    reordered["model"]["merges"].reverse()
    (tmp_path / "reordered.json").write_text(json.dumps(reordered))
    assert JsonTokenizer.read(tmp_path / "reordered.json").ranks is None


@pytest.mark.parametrize("capacity", [1, 8, 37])
def test_best_fit_selects_bin_with_least_free_space(capacity):
    lengths = Random(capacity).choices(range(1, capacity + 1), k=500)
    free_space = []
    for length, (bin_index, offset) in zip(
        lengths, best_fit(lengths, capacity), strict=True
    ):
        if not (candidates := [space for space in free_space if space >= length]):
            free_space.append(capacity)
        assert (
            free_space[bin_index]
            == min(candidates, default=capacity)
            == capacity - offset
        )
        free_space[bin_index] -= length


@pytest.mark.parametrize("group_pieces", [100_000, 300])
def test_every_token_is_packed_once_without_gaps(
    spark, small_shards, rows, group_pieces
):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    capacity = 128
    docs_df = inject_task_failures(documents(spark, rows))
    chunks = collect_sorted_rows(
        pack_documents(docs_df, path, capacity, group_pieces=group_pieces)
    )
    assert_rows_equal(
        [chunk[:5] for chunk in chunks], tokenize_and_chunk(rows, path, capacity)
    )
    sequence_lengths = defaultdict(int)
    for _, _, length, _, _, sequence_id, offset, _ in sorted(
        chunks, key=lambda chunk: chunk[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(chunk[7] == sequence_lengths[chunk[5]] <= capacity for chunk in chunks)
    assert sum(sequence_lengths.values()) > 0.99 * capacity * len(sequence_lengths)


def test_longer_chunks_are_packed_first(spark):
    rows = [
        (n, " a" * (num_tokens - 1)) for n, num_tokens in enumerate([2, 3, 5, 6, 8, 16])
    ]
    packed_df = pack_documents(
        documents(spark, rows), resolve_tokenizer_path("byte_bpe_50k.json"), capacity=8
    )
    assert collect_sorted_rows(packed_df, "sequence_id", "offset", "doc_id") == [
        (0, 0, 4),
        (1, 0, 5),
        (2, 0, 5),
        (3, 0, 3),
        (3, 6, 0),
        (4, 0, 2),
        (4, 5, 1),
    ]


def test_rejects_unsupported_vocabularies(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )
    with pytest.raises(ValueError, match="no token"):
        byte_bpe.encode(documents(spark, []), {b"a": 0})


def test_empty_input(spark, ranks):
    assert byte_bpe.encode(documents(spark, []), ranks).isEmpty()
    assert pack_documents(
        documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
    ).isEmpty()

"""Byte-level BPE encoding using a global shuffle of distinct words.

Each shard explodes its texts into pre-tokens and records their positions. Pre-tokens are
deduplicated before the shuffle, so even the most frequent word reaches its bucket once per shard.
Each distinct word in the corpus is then encoded once. The token ids are joined back to the shards
and reassembled by position.
"""

from __future__ import annotations

import base64
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabpulse.llm.arrays import (
    bounded_slices,
    gather_lists,
    to_contiguous_array,
    from_strings,
    numbers,
    lengths_to_offsets,
    release_memory,
    to_binary,
    to_lists,
)
from fabpulse.llm.parcels import (
    PARCEL_SCHEMA,
    get_partition_id,
    hash_to_bucket,
    pack_parcels,
    unpack_parcels,
    unpack_responses,
)
from fabpulse.llm.pretokens import pretokenize
from fabpulse.llm.shards import Shards
from fabpulse.llm.words import hash_words

_WORDS_SCHEMA = pa.schema({"word": pa.binary()})
_IDS_SCHEMA = pa.schema({"ids": pa.list_(pa.int32())})
_WHOLE_WORD_PATTERN = r"[\s\S]+"
_IDS_PER_CHUNK = 2**17

Ranks = dict[bytes, int]


def read_ranks(path: str | Path) -> Ranks:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. A token's rank is also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of each row; other columns are ignored.

    Each match of ``pretokens.SPLIT_PATTERN`` is encoded independently, without special tokens.
    Null or empty text produces an empty array.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(f"the vocabulary has no token for the bytes {missing}")
    shards = Shards.of(docs.select(F.col("doc_id").cast("long"), "text"))
    requests = shards.map(
        partial(_partition_words, buckets=(buckets := shards.bucket_count())),
        PARCEL_SCHEMA,
    )
    responses = requests.groupBy("recipient").applyInArrow(
        lambda group: _encode_words(group, ranks), PARCEL_SCHEMA
    )
    return shards.receive(
        responses,
        partial(_assemble_token_ids, buckets=buckets),
        "doc_id long, ids array<int>",
    )


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to bytes; return null if the array is null or has a null or unknown id.

    The lookup table is only as large as the vocabulary, so each task uses its own copy.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    # Row i holds the bytes for id i. The last row is a null sentinel for unknown ids.
    token_lookup = pa.array(
        [id_to_token.get(i) for i in range(max(id_to_token) + 2)], pa.binary()
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = numbers(pc.list_value_length(id_lists).fill_null(0))
        chunks = bounded_slices(lengths, _IDS_PER_CHUNK)
        release_memory()
        return pa.concat_arrays(
            [_decode_token_ids(id_lists[chunk], token_lookup) for chunk in chunks]
        )

    return F.arrow_udf(decode_batch, "binary")(ids)


def _partition_words(docs: pa.Table, buckets: int) -> pa.Table:
    words = pretokenize(docs["text"]).vocabulary
    return pack_parcels(
        [words],
        _WORDS_SCHEMA,
        hash_to_bucket(hash_words(words), buckets),
        get_partition_id(docs, "shard"),
    )


def _encode_words(parcels: pa.Table, ranks: Ranks) -> pa.Table:
    requests, senders = unpack_parcels(parcels, _WORDS_SCHEMA)
    words = to_contiguous_array(requests["word"]).dictionary_encode()
    distinct_words = words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
    encoder = tiktoken.Encoding(
        "own", pat_str=_WHOLE_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    ids = pa.array(
        map(encoder.encode_ordinary, distinct_words),
        _IDS_SCHEMA.types[0],
        size=len(distinct_words),
    )
    return pack_parcels(
        [ids.take(words.indices)],
        _IDS_SCHEMA,
        senders,
        get_partition_id(parcels, "recipient"),
    )


def _assemble_token_ids(docs: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    words = pretokenize(docs["text"])
    encoded = unpack_responses(
        answers, _IDS_SCHEMA, hash_to_bucket(hash_words(words.vocabulary), buckets)
    )
    ids = to_lists(*gather_lists(encoded["ids"], words.codes, words.offsets))
    release_memory()
    return pa.table({"doc_id": docs["doc_id"], "ids": ids})


def _decode_token_ids(id_lists: pa.Array, token_lookup: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(numbers(pc.list_value_length(id_lists).fill_null(0)))
    ids = numbers(id_lists.flatten().fill_null(-1))
    tokens = token_lookup.take(
        np.clip(ids, -1, len(token_lookup) - 1) % len(token_lookup)
    )
    data, byte_offsets = from_strings(tokens)
    cumulative_nulls = lengths_to_offsets(numbers(tokens.is_null()))[offsets]
    is_decodable = numbers(id_lists.is_valid()) & (
        cumulative_nulls[:-1] == cumulative_nulls[1:]
    )
    return pc.if_else(is_decodable, to_binary(data, byte_offsets[offsets]), None)

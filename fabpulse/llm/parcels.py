"""Batch small items into parcels, one shuffle row per destination partition.

Spark adds about twenty bytes of overhead to every shuffled row, several times the size of a word or
a hash. Shards therefore send their lookup requests to each key bucket as a single compressed Arrow
batch, and receive the responses in the same format.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from fabpulse.llm.arrays import (
    ArrowColumn,
    to_contiguous_array,
    numbers,
    run_start_mask,
    stable_argsort,
)

PARCEL_SCHEMA = "recipient long, sender long, items binary"


def pack_parcels(
    columns: list[np.ndarray | ArrowColumn],
    schema: pa.Schema,
    recipients: np.ndarray,
    sender: int,
) -> pa.Table:
    """Serialize items into one compressed parcel per recipient, preserving their order."""
    order = stable_argsort(recipients)
    items = pa.record_batch(
        [to_contiguous_array(column) for column in columns], schema=schema
    ).take(order)
    starts = np.flatnonzero(run_start_mask(recipients[order]))
    compress = zstandard.ZstdCompressor().compress
    payloads = [
        compress(items[start:end].serialize())
        for start, end in pairwise([*starts, len(order)])
    ]
    return pa.table(
        {
            "recipient": recipients[order[starts]].astype(np.int64),
            "sender": np.full(len(payloads), sender, np.int64),
            "items": pa.array(payloads, pa.binary()),
        }
    )


def unpack_parcels(parcels: pa.Table, schema: pa.Schema) -> tuple[pa.Table, np.ndarray]:
    """Deserialize parcels, returning all items sorted by sender and the sender of each item."""
    parcels = parcels.sort_by("sender")
    decompress = zstandard.ZstdDecompressor().decompress
    batches = [
        pa.ipc.read_record_batch(decompress(payload), schema)
        for payload in parcels["items"].to_pylist()
    ]
    senders = np.repeat(
        numbers(parcels["sender"]), np.array([len(batch) for batch in batches], int)
    )
    return pa.Table.from_batches(batches, schema), senders


def unpack_responses(
    parcels: pa.Table, schema: pa.Schema, request_recipients: np.ndarray
) -> pa.Table:
    """Return one response per request, in request order, given the recipient of each request."""
    responses, _ = unpack_parcels(parcels, schema)
    response_indices = np.empty(len(request_recipients), np.int64)
    response_indices[stable_argsort(request_recipients)] = np.arange(len(responses))
    return responses.take(response_indices)


def get_partition_id(table: pa.Table, column: str) -> int:
    """Return the shard or bucket id shared by all rows of the table."""
    return table[column][0].as_py()


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using only its upper 32 bits."""
    return (hashes >> 32).astype(np.uint32) % np.uint32(buckets)

"""Near-duplicate detection for embeddings using a pivot-permutation index.

Based on Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files"
(2008): similar vectors have the same nearest reference points (pivots), in nearly the same order.
A vector's signature is its nearest pivots sorted by distance, and the vector is added to the
posting lists of the first few. Two vectors in a list are a candidate pair if their signatures share
enough pivots. Candidates are then verified by cosine similarity.

Identical vectors are indexed once. Long posting lists are compared in tiles, which emit counts and
spanning edges rather than all pairs. A pair is counted only in the first list that contains it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabpulse.llm.arrays import ArrowColumn, from_lists, numbers, to_lists
from fabpulse.llm.columns import sample
from fabpulse.llm.tiles import (
    TILE_KEYS,
    replicate_to_tiles,
    split_tile,
    min_per_component,
)
from fabpulse.storage.workspace import materialize

# Element limits for the pivot matrix, which is sent to every task, and a task's distance matrix.
_MAX_PIVOT_CELLS = 2**23
_MAX_DISTANCE_CELLS = 2**21


@dataclass(frozen=True)
class PivotIndex:
    """Approximate index that links vectors with a cosine similarity of at least ``threshold``.

    Pivots are chosen from a sample of ``4 * sqrt(n)`` of the ``n`` distinct vectors, capped at
    ``max_pivots``. A signature has ``described`` pivots, and the vector is indexed under the first
    ``posted``. Candidate pairs share at least ``min_shared`` pivots. The defaults give over 99%
    recall for pairs right at the threshold. ``block_vectors`` limits the work per task and does
    not affect the result.
    """

    threshold: float = 0.95
    described: int = 24
    posted: int = 8
    min_shared: int = 7
    max_pivots: int = 2**15
    block_vectors: int = 1024

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Return ``n_links`` and ``component_id`` for each row of ``vec_id`` and ``embedding``.

        The component ID is the smallest non-null ID in the connected component. Duplicate rows are
        linked to each other. Vectors that are null, empty or zero, or that contain a null or
        non-finite element, have no links. Vectors of different dimensions are never linked.
        Other columns are ignored.
        """
        hashed = vectors.select(
            F.col("vec_id").cast("long"), "embedding", _hash_vector("embedding")
        )
        distinct_vectors = materialize(
            hashed.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("first"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        matches = materialize(self._search(distinct_vectors))
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        component_ids = min_per_component(
            matches.select("node", "root"), distinct_vectors.select("node", "first")
        )
        results = distinct_vectors.join(link_counts, "node", "left").join(
            component_ids, "node", "left"
        )
        return hashed.join(results, "digest", "left").select(
            "vec_id",
            (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias(
                "n_links"
            ),
            F.coalesce("smallest", "first", "vec_id").alias("component_id"),
        )

    def _search(self, distinct_vectors: DataFrame) -> DataFrame:
        """Return the per-tile ``links`` count and component ``root`` of each linked ``node``."""
        pivots = self._choose_pivots(distinct_vectors)
        nodes = distinct_vectors.select("node", "copies", "embedding")
        add_signatures = partial(
            _compute_pivot_signatures,
            pivots=pivots,
            length=min(self.described, len(pivots)),
        )
        schema = nodes.withColumn("nearest", F.lit(None).cast("array<int>")).schema
        postings = materialize(nodes.mapInArrow(add_signatures, schema)).select(
            "*",
            F.size("embedding").alias("dimensions"),
            F.explode(F.slice("nearest", 1, self.posted)).alias("pivot"),
        )
        num_blocks = F.ceil(F.count("*") / self.block_vectors).alias("blocks")
        # Safe to broadcast: one row per pivot, so at most max_pivots rows.
        with_block_counts = postings.join(
            F.broadcast(postings.groupBy("pivot").agg(num_blocks)), "pivot"
        )
        tiles = replicate_to_tiles(
            with_block_counts, F.pmod(F.xxhash64("node"), "blocks"), F.col("blocks")
        )
        match_params = self.posted, min(self.min_shared, len(pivots)), self.threshold
        return tiles.groupBy("pivot", "dimensions", *TILE_KEYS).applyInArrow(
            lambda tile: _link_similar_in_tile(tile, *match_params),
            "node long, links long, root long",
        )

    def _choose_pivots(self, distinct_vectors: DataFrame) -> np.ndarray:
        """Select well-separated pivots from a sample of the vectors.

        If a dense cluster supplied many pivots, its vectors would rank them essentially at random.
        """
        num_vectors, width = distinct_vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        width = width or 1
        sample_size = min(
            4 * math.isqrt(num_vectors),
            self.max_pivots,
            max(1, _MAX_PIVOT_CELLS // width),
        )
        sampled = (
            sample(distinct_vectors, sample_size, num_vectors, "digest")
            .select("embedding")
            .toArrow()
        )
        candidates = _normalize_vectors(sampled["embedding"], width).astype(np.float32)
        max_similarity = math.cos(min(2 * math.acos(self.threshold), math.pi / 3))
        num_pivots = 0
        for candidate in candidates:
            if (candidates[:num_pivots] @ candidate).max(initial=-1) < max_similarity:
                candidates[num_pivots] = candidate
                num_pivots += 1
        return candidates[:num_pivots]


def _hash_vector(vector_col: str) -> Column:
    """Return a 128-bit hash of a finite, nonzero vector, or null for any other vector."""
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(vector_col, lambda value: value != 0)
    hash_parts = (F.hex(F.xxhash64(F.lit(seed), vector_col)) for seed in (0, 1))
    return F.when(is_valid, F.concat_ws("-", *hash_parts)).alias("digest")


def _normalize_vectors(vectors: ArrowColumn, width: int) -> np.ndarray:
    """Return L2-normalized vectors in double precision, zero-padded to ``width``."""
    values, offsets = from_lists(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_pivot_signatures(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_size = max(1, _MAX_DISTANCE_CELLS // max(pivots.shape))
        for chunk in (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        ):
            unit_vectors = _normalize_vectors(chunk["embedding"], pivots.shape[1])
            distances = -unit_vectors.astype(np.float32) @ pivots.T
            nearest = np.argpartition(distances, length - 1)[:, :length]
            order = np.argsort(np.take_along_axis(distances, nearest, 1))
            nearest = np.take_along_axis(nearest, order, 1).astype(np.int32)
            offsets = np.arange(len(chunk) + 1) * length
            yield chunk.append_column("nearest", to_lists(nearest.ravel(), offsets))


def _link_similar_in_tile(
    tile: pa.Table, num_postings: int, min_shared: int, threshold: float
) -> pa.Table:
    # Rooting each component at its smallest node gives a star graph that needs no further merging.
    tile = tile.sort_by("node")
    left, right = split_tile(tile)
    signatures = from_lists(tile["nearest"])[0].reshape(len(tile), -1)
    is_candidate = (
        _count_shared_pivots(signatures[left], signatures[right]) >= min_shared
    )
    if np.array_equal(left, right):
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    is_candidate = is_candidate[row_mask][:, col_mask]

    posting_keys = signatures[:, :num_postings]
    pivot = tile["pivot"][0].as_py()
    is_candidate &= (
        _count_shared_pivots(posting_keys[left], posting_keys[right], below=pivot) == 0
    )
    unit_vectors = _normalize_vectors(tile["embedding"], tile["dimensions"][0].as_py())
    i, j = np.nonzero(
        is_candidate & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
    )
    src = np.append(left[i], right[j])
    dst = np.append(right[j], left[i])

    link_counts = np.bincount(src, numbers(tile["copies"])[dst], len(tile)).astype(
        np.int64
    )
    nodes = numbers(tile["node"])
    roots = _component_roots(len(tile), src, dst)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: int | None = None
) -> np.ndarray:
    """Count shared pivots per signature pair, limited to IDs less than ``below`` if it is set."""
    pivots, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    codes = codes.reshape(-1, left.shape[1])
    membership = np.zeros((len(pivots), len(right)), np.min_scalar_type(left.shape[1]))
    membership[codes[len(left) :], np.arange(len(right))[:, None]] = 1
    if below is not None:
        membership[pivots >= below] = 0
    return sum(membership[column] for column in codes[: len(left)].T)


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component. Edges must be given in both directions."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

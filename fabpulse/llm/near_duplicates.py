"""Detect near-duplicate documents using MinHash LSH with tensored banding.

Each document gets two small collections of half keys, and each (left, right) pair is its key in one
hash table (Christiani, "Fast Locality-Sensitive Hashing Frameworks", 2019). The default 256 tables
of six minhashes therefore need 96 minhashes instead of 1536. A pair with a similarity of exactly
0.8 shares no bucket with probability 2e-5, and more similar pairs are missed far less often.

Candidates are verified on their full shingle sets, avoiding all-pairs comparison in large buckets:

* Identical sets are deduplicated to one row.
* A bucket's *leader* is its most representative member. Buckets with the same leader form a
  *candidate group*.
* In an oversized group, members are first compared with a leader. This merges a cluster of near
  duplicates with one comparison per member.
* Oversized groups are then regrouped by an exact prefix filter: similar sets must share one of
  their rarest shingles. This separates documents that only have boilerplate in common.
* Groups are compared in tiles, skipping pairs within each group's largest merged cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabpulse.llm.arrays import (
    rebatch_by_size,
    from_lists,
    numbers,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_lists,
)
from fabpulse.llm.shards import Shards, row_to_shard, internal_column_names
from fabpulse.llm.shingles import minhash_half_keys, shingle_sets
from fabpulse.llm.tiles import (
    TILE_KEYS,
    replicate_to_tiles,
    split_tile,
    min_per_component,
)
from fabpulse.storage.workspace import materialize

ColumnOrArray = Column | np.ndarray


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Each collection has ``halves`` half keys of ``minhashes`` values each. ``crowd`` (the candidate
    group size limit) and ``block_shingles`` bound the work per task and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    halves: int = 16
    minhashes: int = 3
    crowd: int = 64
    block_shingles: int = 2**18

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``is_first`` for every row.

        ASCII letters are lowercased, and a text shorter than the shingle width forms one shingle.
        Each connected component is identified by its smallest id, with nulls sorted last. Exactly
        one row per component is marked first, even with duplicate ids. Null or blank texts never
        match. Other columns are ignored.
        """
        return self._grouped(Shards.of(docs.select("doc_id", "text"))).drop("row")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, keeping the first row of each component with all its columns."""
        shards = Shards.of(docs)
        duplicates = self._grouped(shards).filter(~F.col("is_first"))
        routed_duplicates = duplicates.select(
            "row", row_to_shard("row").alias("recipient")
        )
        schema = shards.rows.select(internal_column_names(docs)).schema
        return shards.receive(materialize(routed_duplicates), _drop_rows, schema).toDF(
            *docs.columns
        )

    def _grouped(self, shards: Shards) -> DataFrame:
        signature_fn = partial(
            _compute_signatures,
            width=self.shingle_words,
            shape=(2 * self.halves, self.minhashes),
        )
        signatures = materialize(
            shards.rows.select("row", F.col("doc_id").cast("long"), "text").mapInArrow(
                signature_fn,
                "row long, doc_id long, size long, digest binary, keys array<long>",
            )
        )
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "row"
        )
        distinct_signatures = materialize(
            signatures.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min(sort_key).alias("first"), F.first("keys").alias("keys"))
            .withColumn("node", F.col("first.row"))
        )
        edges = self._links(shards, self._circles(distinct_signatures))
        component_mins = min_per_component(
            edges, distinct_signatures.select("node", "first")
        )
        representatives = distinct_signatures.join(
            component_mins, "node", "left"
        ).select("digest", F.coalesce("smallest", "first").alias("head"))
        representative = F.coalesce("head", sort_key)
        return signatures.join(representatives, "digest", "left").select(
            "row",
            "doc_id",
            F.col("size").alias("n_shingles"),
            representative["doc_id"].alias("component_id"),
            (representative["row"] == F.col("row")).alias("is_first"),
        )

    def _circles(self, signatures: DataFrame) -> DataFrame:
        """Build candidate groups: each ``leader``, its nodes, and how many ``tables`` they share.

        Counts are materialized before they are joined so that Spark can split skewed join keys.
        """
        half_keys = signatures.select(
            "node", "size", F.posexplode("keys").alias("place", "half")
        )
        shared_half_keys = materialize(
            half_keys.groupBy("half").count().filter("count > 1")
        )
        is_left = F.col("place") < self.halves
        # A unique half key cannot collide, so most documents are filtered out before bucketing.
        candidates = materialize(
            half_keys.join(shared_half_keys, "half")
            .groupBy("node", "size")
            .agg(
                F.collect_list(F.when(is_left, F.col("half"))).alias("left"),
                F.collect_list(F.when(~is_left, F.col("half"))).alias("right"),
                F.sum("count").alias("company"),
            )
            .filter((F.size("left") > 0) & (F.size("right") > 0))
        )
        bucket_members = (
            candidates.withColumn("left", F.explode("left"))
            .withColumn("right", F.explode("right"))
            .withColumn("bucket", F.xxhash64("left", "right"))
        )
        leader_score = F.shiftleft("company", 20) + F.pmod(
            F.xxhash64("node"), F.lit(2**20)
        )
        leaders = materialize(
            bucket_members.groupBy("bucket")
            .agg(
                F.max_by("node", leader_score).alias("leader"),
                F.count("*").alias("members"),
            )
            .filter("members > 1")
        )
        collisions = bucket_members.join(leaders, "bucket").groupBy(
            "leader", "node", "size"
        )
        return materialize(collisions.agg(F.count("*").alias("tables")))

    def _links(self, shards: Shards, candidate_groups: DataFrame) -> DataFrame:
        """Return verified edges that connect all similar pairs within each candidate group."""
        requests = candidate_groups.select(
            F.col("node").alias("row"), row_to_shard("node").alias("recipient")
        )
        node_shingles = materialize(
            shards.select("text").receive(
                requests,
                partial(_build_shingle_sets, width=self.shingle_words),
                "node long, shingles array<long>",
            )
        )
        is_oversized = (F.count("*") > self.crowd) | (
            F.sum("size") > 2 * self.block_shingles
        )
        oversized_groups = materialize(
            candidate_groups.groupBy("leader")
            .agg(is_oversized.alias("is_crowded"), F.min("size").alias("least"))
            .filter("is_crowded")
        )
        small_groups = candidate_groups.join(
            oversized_groups, "leader", "left_anti"
        ).withColumn("label", F.col("node"))
        tiles = replicate_to_tiles(
            small_groups.select("leader", "node", "label"), F.lit(0), F.lit(1)
        )
        if oversized_groups.isEmpty():
            return materialize(self._compare(tiles, node_shingles))
        labeled_nodes = self._unite_with_leaders(
            candidate_groups.join(oversized_groups, "leader"), node_shingles
        )
        tiles = tiles.unionByName(self._crowd_tiles(self._regrouped(labeled_nodes)))
        leader_edges = labeled_nodes.select("node", "label").filter("node != label")
        return materialize(self._compare(tiles, node_shingles).union(leader_edges))

    def _compare(self, tiles: DataFrame, node_shingles: DataFrame) -> DataFrame:
        percent = self.percent
        grouped = tiles.join(node_shingles, "node").groupBy("leader", *TILE_KEYS)
        return grouped.applyInArrow(
            lambda tile: _union_similar_in_tile(tile, percent), "node long, to long"
        )

    def _unite_with_leaders(
        self, members: DataFrame, node_shingles: DataFrame
    ) -> DataFrame:
        """Label each node with its most frequent leader if they are similar, otherwise with itself."""
        top_leaders = members.groupBy("node").agg(
            F.max_by("leader", "tables").alias("leader"), F.min("least").alias("least")
        )
        pairs = top_leaders.join(node_shingles, "node").join(
            node_shingles.toDF("leader", "theirs"), "leader"
        )
        overlap = F.size(F.array_intersect("shingles", "theirs")).cast("long")
        total_size = F.size("shingles").cast("long") + F.size("theirs")
        label = F.coalesce(
            F.when(
                _meets_jaccard_threshold(overlap, total_size, self.percent),
                F.col("leader"),
            ),
            "node",
        )
        return materialize(
            pairs.select("node", label.alias("label"), "least", "shingles")
        )

    def _regrouped(self, labeled_nodes: DataFrame) -> DataFrame:
        """Regroup by prefix filtering, so any two similar nodes with different labels share a group.

        If two sets share ``min_overlap`` shingles, the rarest of those cannot be among either set's
        ``min_overlap - 1`` most frequent. A shingle's group leader is the lowest node id with it.
        """
        size, percent = F.col("size"), self.percent
        postings = labeled_nodes.withColumn(
            "size", F.size("shingles").cast("long")
        ).select(
            "node", "label", "size", "least", F.explode("shingles").alias("shingle")
        )
        cross_label_shingles = materialize(
            postings.groupBy("shingle")
            .agg(
                (F.min("label") < F.max("label")).alias("has_several_labels"),
                F.count("*").alias("holders"),
                F.min("node").alias("leader"),
            )
            .filter("has_several_labels")
        )
        by_frequency = F.sort_array(
            F.collect_list(F.struct("holders", "shingle", "leader"))
        )
        per_node = postings.join(cross_label_shingles, "shingle").groupBy(
            "node", "label", "size", "least"
        )
        ranked = per_node.agg(by_frequency["leader"].alias("leaders"))
        # Any match is at least as large as the smallest set in the node's oversized groups.
        overlap_bound = (size + F.col("least")) * percent / (100 + percent)
        min_overlap = F.ceil(F.greatest(size * percent / 100, overlap_bound))
        prefix_length = F.greatest(F.size("leaders") - min_overlap + 1, F.lit(0)).cast(
            "int"
        )
        leaders = F.array_distinct(F.slice("leaders", 1, prefix_length))
        return materialize(
            ranked.select(F.explode(leaders).alias("leader"), "node", "label", size)
        )

    def _crowd_tiles(self, members: DataFrame) -> DataFrame:
        """Tile each group. Its largest label's blocks come last and pair only with other labels'."""
        label_weights = members.groupBy("leader", "label").agg(
            F.sum("size").alias("weight")
        )
        block_counts = label_weights.groupBy("leader").agg(
            F.max_by("label", "weight").alias("main_label"),
            F.ceil(F.max("weight") / self.block_shingles).alias("main_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / self.block_shingles).alias(
                "other_blocks"
            ),
        )
        joined = members.join(
            materialize(block_counts.filter("other_blocks > 0")), "leader"
        )
        is_main = F.col("label") == F.col("main_label")
        node_hash = F.xxhash64("node")
        num_main = F.col("main_blocks")
        num_other = F.col("other_blocks")
        block = F.when(is_main, num_other + F.pmod(node_hash, num_main)).otherwise(
            F.pmod(node_hash, num_other)
        )
        tiles = replicate_to_tiles(
            joined, block, F.when(is_main, num_other).otherwise(num_other + num_main)
        )
        return tiles.select("leader", "node", "label", "block", *TILE_KEYS)


def _meets_jaccard_threshold(
    overlap: ColumnOrArray, total_size: ColumnOrArray, percent: int
) -> ColumnOrArray:
    """Check the Jaccard threshold, given the intersection size and the sum of both set sizes."""
    return 100 * overlap >= percent * (total_size - overlap)


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], width: int, shape: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_size(batches):
        shingles, offsets = shingle_sets(docs["text"], width)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        keys = minhash_half_keys(shingles, offsets, *shape)
        signatures = {
            "row": docs["row"],
            "doc_id": docs["doc_id"],
            "size": np.diff(offsets),
            "digest": digests,
            "keys": to_lists(keys.ravel(), np.arange(len(offsets)) * keys.shape[1]),
        }
        yield from pa.table(signatures).to_batches()


def _build_shingle_sets(docs: pa.Table, wanted: pa.Table, width: int) -> pa.Table:
    docs = docs.filter(pc.is_in(docs["row"], wanted["row"]))
    return pa.table(
        {"node": docs["row"], "shingles": to_lists(*shingle_sets(docs["text"], width))}
    )


def _drop_rows(docs: pa.Table, unwanted: pa.Table) -> pa.Table:
    filtered_docs = docs.filter(pc.invert(pc.is_in(docs["row"], unwanted["row"])))
    return filtered_docs.drop_columns(["shard", "row"])


def _union_similar_in_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Merge the labels of similar members, skipping pairs that already share a label."""
    shingles, offsets = from_lists(tile["shingles"])
    sizes = np.diff(offsets)
    initial_labels = numbers(tile["label"])
    labels = initial_labels.copy()
    left_indices, right_indices = split_tile(tile)
    for left_idx in left_indices:
        right_indices = right_indices[right_indices != left_idx]
        candidates = right_indices[labels[right_indices] != labels[left_idx]]
        if not len(candidates):
            continue
        left_shingles = shingles[offsets[left_idx] : offsets[left_idx + 1]]
        right_shingles = shingles[concat_ranges(offsets[candidates], sizes[candidates])]
        is_shared = (
            left_shingles.take(
                np.searchsorted(left_shingles, right_shingles), mode="clip"
            )
            == right_shingles
        )
        overlap = segment_sums(is_shared, lengths_to_offsets(sizes[candidates]))
        matches = candidates[
            _meets_jaccard_threshold(
                overlap, len(left_shingles) + sizes[candidates], percent
            )
        ]
        labels_to_merge = labels[np.append(matches, left_idx)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    _, first_indices = np.unique(initial_labels, return_index=True)
    changed_indices = first_indices[
        labels[first_indices] != initial_labels[first_indices]
    ]
    return pa.table(
        {"node": initial_labels[changed_indices], "to": labels[changed_indices]}
    )

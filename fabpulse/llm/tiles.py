"""Pairwise comparison within groups using size-bounded tiles, keeping only spanning edges.

Each group is split into blocks, and a tile is a pair of blocks. Rows are compared within the tile's
task, so pairs are never materialized as rows and a skewed group is spread across many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabpulse.llm.arrays import numbers
from fabpulse.operators.components import connected_components
from fabpulse.storage.workspace import materialize

TILE_KEYS = ("low_block", "high_block")


def replicate_to_tiles(df: DataFrame, block: Column, num_partners: Column) -> DataFrame:
    """Replicate each row to the tiles pairing ``block`` with the first ``num_partners`` blocks."""
    with_block = df.withColumn("block", block)
    replicated = with_block.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    block_pair = F.least("block", "partner"), F.greatest("block", "partner")
    return replicated.withColumns(dict(zip(TILE_KEYS, block_pair))).drop("partner")


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, identical if a block is paired with itself."""
    low, high = (
        np.flatnonzero(numbers(tile["block"]) == numbers(tile[key]))
        for key in TILE_KEYS
    )
    return low, high


def min_per_component(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Return each linked ``node`` with the ``smallest`` value in its connected component.

    ``edges`` is a materialized table of node pairs, and ``values`` has (node, value) rows.
    """
    members = materialize(
        connected_components(edges).join(values.toDF("node", "value"), "node")
    )
    min_values = materialize(
        members.groupBy("root").agg(F.min("value").alias("smallest"))
    )
    return members.join(min_values, "root").select("node", "smallest")

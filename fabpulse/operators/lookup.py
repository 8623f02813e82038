"""Skew-tolerant joins between a large fact table and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabpulse.storage.files import FileSystemClient
from fabpulse.storage.workspace import materialize, make_unique_path

# Broadcast thresholds. Rows are limited too, since a small compressed table can hold many of them.
MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 1_000_000
# Number of salt buckets per join key when the table is too large to broadcast.
SALTS = 32


class LookupTable:
    """A materialized table of known size, such as one model per device or one offset per partition."""

    def __init__(self, rows: DataFrame, stored_bytes: int) -> None:
        self.rows = rows
        self._stored_bytes = stored_bytes

    @classmethod
    def of(cls, rows: DataFrame) -> LookupTable:
        """Materialize ``rows`` and record the stored size."""
        spark = rows.sparkSession
        path = make_unique_path(spark, "lookup")
        return cls(materialize(rows, path), FileSystemClient(spark).size(path))

    def is_small(self) -> bool:
        """Return whether the table is small enough to broadcast."""
        if self._stored_bytes > MAX_BROADCAST_BYTES:
            return False
        return self.rows.coalesce(1).count() <= MAX_BROADCAST_ROWS

    def join(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts``, which may be a stream, to the lookup table on ``keys``.

        A small table is broadcast to avoid shuffling the facts. A large one uses a salted join.
        The salt is a hash of the row, so it is deterministic across task retries.
        """
        if self.is_small():
            return facts.join(F.broadcast(self.rows), list(keys), how)
        salted_facts = facts.withColumn(
            "_salt", F.pmod(F.hash(*facts.columns), F.lit(SALTS))
        )
        salted_lookup = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        )
        return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")

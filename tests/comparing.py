"""Helpers for comparing results as multisets of rows, with floating-point tolerance."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "sensor_events",
    "sensor_alerts",
    "consumer_offsets",
    "sensor_readings",
    "curated_kpis",
    "quarantined_events",
    "dq_summaries",
)
_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps normalized to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float columns first, so rounding errors cannot reorder them."""
    normalized_rows = [tuple(map(_normalize_value, row)) for row in rows]
    float_indices = {
        i
        for row in normalized_rows
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def row_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=lambda i: i in float_indices)
        return [_sort_key(row[i]) for i in column_order]

    return sorted(normalized_rows, key=row_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        collect_sorted_rows(data) if isinstance(data, DataFrame) else sort_rows(data)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows of a DuckDB query, which must return rows."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types))
        expected = relation.fetchall()
    assert expected, "the data does not exercise this statement"
    assert_rows_equal(df, expected)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text, or the final executed plan if ``df`` was collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> tuple[int, int]:
    """Execute the query and return the total shuffle records written and read."""
    df.collect()
    records_written = 0
    records_read = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
            records_read += node.metrics().apply("recordsRead").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return records_written, records_read


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7e}"))
    return (1, value)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-9, abs_tol=1e-9
        )
    return a == b

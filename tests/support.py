"""Test helpers for writing small source datasets and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reelfold.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_tables(source_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each source table to Parquet from row tuples. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def read_table(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def run_sql(source_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB SQL statement against the tables in a source directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect DataFrame rows as plain dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "id") -> dict:
    """Collect DataFrame rows into a dict indexed by the key column, asserting that keys are unique."""
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect DataFrame rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=repr)


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a relative tolerance of 1e-9."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> list[str]:
    non_float_parts = [
        repr(value) for _, value in sorted(row.items()) if not isinstance(value, float)
    ]
    return non_float_parts + [
        f"{value:.6g}" for _, value in sorted(row.items()) if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[name], expected[name]) for name in actual
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected

"""Helpers for querying Parquet tables with DuckDB and comparing the results with Spark's."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')")
    return connection


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(arrow_to_tuples(df.toArrow()), key=_sort_key)


def sort_rows(expected) -> list[tuple]:
    """Sort expected tuples in the same order as :func:`rows`."""
    return sorted(expected, key=_sort_key)


def assert_matches_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order and small float differences."""
    expected = connection.sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = arrow_to_tuples(actual)
    expected_rows = arrow_to_tuples(expected)
    if any(pa.types.is_floating(field.type) for field in actual.schema):
        assert len(actual_rows) == len(expected_rows)
        for actual_row, expected_row in zip(
            sort_rows(actual_rows), sort_rows(expected_rows)
        ):
            assert all(
                map(_values_match, actual_row, expected_row)
            ), f"{actual_row} is not {expected_row}"
        return
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (
        not extra and not missing
    ), f"{extra.total()} surplus rows like {list(extra)[:3]}, {missing.total()} missing like {list(missing)[:3]}"


def _values_match(mine, theirs) -> bool:
    return (
        math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(mine, float)
        else mine == theirs
    )


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)

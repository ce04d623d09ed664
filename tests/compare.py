"""Helpers for order-insensitive result comparison and DuckDB queries over Parquet tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.schemas import TABLE_SCHEMAS


def run_duckdb_query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def to_normalised_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table, casting timestamps to epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps as epoch microseconds."""
    return to_normalised_arrow(result).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns first."""
    if isinstance(result, DataFrame | pa.Table):
        result = zip(
            *(column.to_pylist() for column in to_normalised_arrow(result).columns)
        )
    rows = [tuple(row) for row in result]
    num_columns = len(rows[0]) if rows else 0
    is_float_column = [
        any(isinstance(row[i], float) for row in rows) for i in range(num_columns)
    ]
    sort_indices = sorted(range(num_columns), key=is_float_column.__getitem__)
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_indices])


def assert_same_rows(
    actual, expected, rel: float = 1e-9, absolute: float = 1e-12
) -> None:
    """Assert that both results have the same rows, in any order and within float tolerance."""
    rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(rows, expected_rows):
        assert rows_match(
            row, expected_row, rel, absolute
        ), f"{row} instead of {expected_row}"


def rows_match(
    left: tuple, right: tuple, rel: float = 1e-9, absolute: float = 1e-12
) -> bool:
    pairs = zip(left, right)
    return len(left) == len(right) and all(
        _values_match(a, b, rel, absolute) for a, b in pairs
    )


def _sort_key(value) -> tuple:
    if value is None:
        return (0, 0)
    return (2, 0) if value != value else (1, value)


def _values_match(a, b, rel: float, absolute: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute) or (a != a and b != b)
    return a == b

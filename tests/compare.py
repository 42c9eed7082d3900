"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stayflow.sql_specs import with_shared_ctes


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", query):
                connection.register("stored", pq.read_table(path))
                connection.execute(f"CREATE TABLE {path.stem} AS SELECT * FROM stored")
        return connection.sql(query).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared CTEs, and return its sorted rows."""
    return to_sorted_rows(run_sql(with_shared_ctes(query), data_dir))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a result to a sorted list of tuples. Timestamps keep their time zone."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_rows_equal(actual, expected) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def find_file_scans(plans: Iterable[str]) -> list[tuple[str, str]]:
    """Return the location and read schema of every file scan in the given physical plans."""
    return re.findall(
        r"Location: (.*)\n(?:.+\n)*?ReadSchema: struct<(.*)>", "\n".join(plans)
    )


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_keys = [
        _float_key(value) if isinstance(value, float) else (0,) for value in row
    ]
    return exact_keys, float_keys


def _float_key(value: float) -> tuple:
    return (2,) if math.isnan(value) else (1, round(value, 6))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right

"""Helpers for comparing job output with a SQL or brute-force reference."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cutline.definitions import sql_definition


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(data_dir: str | Path, name: str) -> list[tuple]:
    """Run the named SQL definition and return its sorted rows."""
    return collect_sorted_rows(run_sql(data_dir, sql_definition(name)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_definition(
    result: DataFrame | pa.Table, data_dir: str, name: str
) -> None:
    """Assert that the column names, types and rows match the named SQL definition."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql_definition(name))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} is not {_get_column_types(expected)}"
    if not _tables_equal(actual, expected):
        assert_same_rows(actual, collect_sorted_rows(expected))


def _tables_equal(left: pa.Table, right: pa.Table) -> bool:
    """Check for exact row equality in Arrow, which is much faster than comparing in Python."""
    sort_keys = [(name, "ascending") for name in left.column_names]
    return left.sort_by(sort_keys).columns == right.sort_by(sort_keys).columns


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]

"""Helpers for order-insensitive row comparison, with a tolerance for floating-point sums."""

import json
import math
from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rotorwake.plans.data_folder import TABLES, table_path

JSON_COLUMNS = ("payload", "json_line")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _normalise_column(name: str, column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if name in JSON_COLUMNS:
        return [repr(json.loads(text, parse_int=float)) for text in column.to_pylist()]
    return column.to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to epoch microseconds and normalising JSON formatting."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(_normalise_column(name, table[name]) for name in table.column_names))
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rows that differ only by rounding stay aligned."""
    exact_key = [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]
    return exact_key, [
        math.inf if math.isnan(value) else round(value, 4)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance) or repr(
            actual
        ) == repr(expected)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Sequence[tuple],
    expected: Sequence[tuple],
    tolerance: float = 1e-9,
) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)

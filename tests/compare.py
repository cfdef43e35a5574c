"""Helpers for comparing results against DuckDB or plain Python values."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import sql
from skyledger.queries.catalog import all_queries
from skyledger.sources.store import Store


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps normalized to UTC."""
    table = table.select(list(columns)) if columns else table
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted((tuple(map(_to_utc, row)) for row in rows), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{len(actual)} rows against {len(expected)}; first difference:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(spark: SparkSession, query_name: str, data_dir: str) -> int:
    """Assert that a query's result matches its reference SQL, and return the row count."""
    has_full_reference = query_name in sql.names()
    expected = run_sql(
        sql.get_statement(query_name if has_full_reference else f"{query_name}.exact"),
        data_dir,
    )
    actual = all_queries()[query_name](spark, data_dir)
    assert not has_full_reference or actual.columns == expected.column_names
    assert_same_rows(
        to_sorted_rows(actual, *expected.column_names), to_sorted_rows(expected)
    )
    return expected.num_rows


def snapshot_store(store: Store) -> tuple[list[tuple], list[tuple]]:
    return to_sorted_rows(store.cities.read()), to_sorted_rows(store.facts.read())


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    # The offset moves short decimals off rounding boundaries, where floating-point error could change the sort order.
    return non_floats, [round(value + 1.234e-8, 6) for value in floats]


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return (
            math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(first)
            and math.isnan(second)
        )
    return type(first) is type(second) and first == second

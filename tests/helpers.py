"""Test helpers for comparing results and building input data."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.plans import plain_sql
from airshed.sources.tables import SCHEMAS, table_path


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in records(result)), key=_row_sort_key)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB."""
    return run_duckdb(data_dir, plain_sql.statement(query_name))


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}\nnot {expected_row}"
    assert actual.num_rows == expected.num_rows


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    non_float_key = [
        (0, "") if v is None or isinstance(v, float) else (1, v) for v in row
    ]
    return non_float_key, [(math.isnan(v), v) for v in row if isinstance(v, float)]

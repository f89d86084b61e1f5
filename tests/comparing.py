"""Compare a Spark result with what DuckDB computes from the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        if Path(table_path(data_dir, table)).exists():
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
    return connection


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> int:
    """Assert equal columns, types and rows, ignoring row order. Return the row count."""
    actual = _normalize_table(result.toArrow())
    expected = _normalize_table(connect_duckdb(data_dir).sql(query).to_arrow_table())
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            for index, (actual_value, expected_value) in enumerate(pairs):
                assert _is_close(
                    actual_value, expected_value
                ), f"{name} of {actual.slice(index, 1).to_pylist()}"
    return actual.num_rows


def collect_naive_utc_rows(result: DataFrame) -> list[tuple]:
    """Collect sorted rows as tuples with naive UTC timestamps, matching DuckDB's format."""
    return [
        tuple(row.values()) for row in _normalize_table(result.toArrow()).to_pylist()
    ]


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip time zones from timestamps and sort rows, by non-float columns first."""
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns, strict=True)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected

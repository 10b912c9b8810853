"""Compare Spark results with DuckDB results or explicit expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "raw_admissions",
    "early_admissions",
    "raw_files",
    "feed_responses",
    "served_admissions",
    "processed_admissions",
)


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC with the datasets in `data_dir` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps in UTC regardless of the system time zone."""
    return _to_tuples(df.toArrow())


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [
        repr(float(f"{value:.7g}") + 0.0) for value in row if isinstance(value, float)
    ]


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs are equal as multisets of rows. Doubles use a tolerance, as summation order can vary."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(side) if isinstance(side, DataFrame) else side, key=_sort_key
        )
        for side in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_close, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _base_type_name(data_type: pa.DataType) -> str:
    return str(data_type).split("[")[0].split("<")[0].replace("large_", "")


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `df` has the same columns, types and rows as `sql` run in DuckDB against `data_dir`."""
    actual = df.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert [(field.name, _base_type_name(field.type)) for field in actual.schema] == [
        (field.name, _base_type_name(field.type)) for field in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))

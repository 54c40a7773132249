"""Helpers for comparing rows regardless of order and reading test tables without Spark."""

import math
import re
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.handmade import TABLES


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def records(df) -> list[dict]:
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sorted_rows(rows) -> list[tuple]:
    if hasattr(rows, "toArrow"):
        rows = records(rows)
    normalized = [
        tuple(map(_normalize_value, row.values() if isinstance(row, dict) else row))
        for row in rows
    ]

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value:.6g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(normalized, key=sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality with float tolerance. Accepts DataFrames, dicts or tuples."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def data_files(folder: str) -> dict[str, int]:
    """Map each Parquet file under a directory to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", physical_plan(df)))

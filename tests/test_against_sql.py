"""Test that each query with a reference SQL file matches DuckDB's result for that SQL."""

import importlib
from pathlib import Path

import pytest

import hemline
from tests.compare import assert_same_rows, run_sql

SQL_FILES = sorted(Path(hemline.__file__).parent.glob("*/sql/*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, data_dir, sql_file):
    queries = importlib.import_module(f"hemline.{sql_file.parent.parent.name}.queries")
    result = getattr(queries, sql_file.stem)(spark, data_dir)
    columns, expected = run_sql(data_dir, sql_file.read_text(encoding="utf-8"))
    assert result.columns == columns
    assert_same_rows(result, expected)

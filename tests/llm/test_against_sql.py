"""Check queries that have a SQL equivalent against DuckDB's results for that SQL."""

import duckdb
import pytest

from hemline.llm import queries, sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["nearest_embeddings", "near_duplicate_documents"])
def test_query_matches_reference_sql(spark, data_dir, name):
    result = getattr(queries, name)(spark, data_dir)
    with duckdb.connect() as connection:
        for table in queries.TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(sql, name.upper()))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())

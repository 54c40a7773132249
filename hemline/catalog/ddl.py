"""Idempotent DDL helpers. All tables are external, so data files are never modified."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from hemline.operators.columns import quoted
from hemline.sources.filesystem import qualify_path


def identifier(*parts: str) -> str:
    """Return a quoted SQL identifier such as ```database`.`table```."""
    return ".".join(map(quoted, parts))


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_column_definitions(fields: Sequence[StructField]) -> str:
    """Format schema fields as DDL column definitions."""
    columns = (
        f"{identifier(field.name)} {field.dataType.simpleString()}" for field in fields
    )
    return ", ".join(columns)


def _location_clause(spark: SparkSession, path: str) -> str:
    """Build a fully qualified LOCATION clause; a relative path would resolve under the warehouse."""
    return f"LOCATION {literal(qualify_path(spark, path))}"


def create_database(spark: SparkSession, database: str, location: str | None) -> None:
    """Create the database if it does not exist, at ``location`` or by default in the warehouse."""
    location_clause = _location_clause(spark, location) if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)} {location_clause}")


def use_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist and set it as the current database."""
    create_database(spark, database, location)
    spark.sql(f"USE {identifier(database)}")


def create_external_table(
    spark: SparkSession,
    table: str,
    location: str,
    fields: Sequence[StructField],
    partition_by: Sequence[str] = (),
    source: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Create an external table if it does not exist and refresh its file listing.

    A partitioned table returns no rows until its partitions are recovered, so every call syncs them.
    """
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {table} ({format_column_definitions(fields)}) USING {source}"
    ]
    if options:
        options_sql = ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in options.items()
        )
        clauses.append(f"OPTIONS ({options_sql})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})")
    spark.sql(" ".join([*clauses, _location_clause(spark, location)]))
    if partition_by:
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def create_view(
    spark: SparkSession, view: str, table: str, columns: Sequence[str]
) -> None:
    """Create or replace a view that selects the given SQL expressions from a table."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(columns)} FROM {table}"
    )

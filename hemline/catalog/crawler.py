"""Infer table schemas from data files, for directories with no declared schema."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    every,
    get,
    lit,
    posexplode,
    when,
)

from hemline.catalog.ddl import format_column_definitions, identifier, use_database
from hemline.functions import csv_syntax
from hemline.lake import Lake
from hemline.sources.filesystem import qualify_path, exists, list_committed_folders
from hemline.sources.sinks import replace_table
from hemline.sources.uploads import Uploads

# Candidate types for inference, narrowest first, mapped to the regex their values must match.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "boolean": r"(?i:true|false)",
}


def crawl_parquet(spark: SparkSession, table: str, location: str) -> bool:
    """Register a Parquet directory as ``table``, or add new columns and partitions if it exists.

    Reads only directory names and file footers, in parallel. Existing files are not rewritten, and
    their missing columns read as null. Returns False if there are no files to infer a schema from.
    """
    location = qualify_path(spark, location)
    try:
        if spark.catalog.tableExists(table):
            inferred_schema = spark.read.parquet(location, mergeSchema=True).schema
            existing_columns = {name.lower() for name in spark.table(table).columns}
            if new_fields := [
                field
                for field in inferred_schema
                if field.name.lower() not in existing_columns
            ]:
                spark.sql(
                    f"ALTER TABLE {table} ADD COLUMNS ({format_column_definitions(new_fields)})"
                )
        else:
            spark.catalog.createTable(table, location, "parquet", mergeSchema="true")
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return False
    if _is_partitioned(spark, table):
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
    return True


def crawl_lake(lake: Lake, database: str) -> list[str]:
    """Register committed bronze, silver and gold tables as ``<layer>_<folder>``; return the names."""
    spark = lake.spark
    use_database(spark, database, lake.path("catalog", database))
    locations = {
        f"{layer}_{folder}": lake.path(layer, folder)
        for layer in ("bronze", "silver", "gold")
        for folder in list_committed_folders(spark, lake.path(layer))
    }
    for table, location in {
        "bronze_listings": lake.bronze,
        "silver_listings": lake.silver,
    }.items():
        if exists(spark, location):
            locations[table] = location
    return [
        table
        for table, location in sorted(locations.items())
        if crawl_parquet(spark, identifier(database, table), location)
    ]


def _is_partitioned(spark: SparkSession, table: str) -> bool:
    description = spark.sql(f"DESCRIBE TABLE {table}").collect()
    return any(row.col_name == "# Partition Information" for row in description)


def discover_columns(uploads: Uploads) -> DataFrame:
    """Return the file count, non-null count and inferred type of each column in the file headers."""
    records_df = uploads.records().withColumn(
        "cells", csv_syntax.split_fields("record")
    )
    exploded_df = records_df.select(
        "*", posexplode("header").alias("position", "column_name")
    )
    is_header = col("record_no") == 0
    is_first_occurrence = (
        array_position("header", col("column_name")) == col("position") + 1
    )
    values_df = exploded_df.select(
        "column_name",
        (is_header & is_first_occurrence).alias("introduces_column"),
        when(~is_header, get("cells", "position")).alias("text"),
    )
    candidate_types = [
        when(every(_matches_pattern(pattern)), name)
        for name, pattern in TYPE_PATTERNS.items()
    ]
    return values_df.groupBy("column_name").agg(
        count_if("introduces_column").alias("file_count"),
        count("text").alias("filled_cells"),
        coalesce(*candidate_types, lit("string")).alias("column_type"),
    )


def _matches_pattern(pattern: str) -> Column:
    return col("text").rlike(rf"^{pattern}\z")


def crawl_raw(lake: Lake, uploads: Uploads) -> DataFrame:
    """Overwrite ``catalog/raw_schema`` with the output of :func:`discover_columns`."""
    return replace_table(discover_columns(uploads), lake.path("catalog", "raw_schema"))

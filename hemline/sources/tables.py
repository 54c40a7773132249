"""Readers for the Parquet tables in a data directory and for plain CSV directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hemline import schema
from hemline.functions.encodings import UTF_8
from hemline.operators.columns import quoted

# Standard quoting for Spark's CSV reader and writer: quotes are doubled, whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options that round-trip this library's CSV output, including carriage returns inside fields.
WRITTEN_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "encoding": UTF_8,
    "multiLine": "true",
    "lineSep": "\n",
    "recursiveFileLookup": "true",
}


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``. It may be a Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema. Planning reads no footers; empty directories work."""
    return (
        spark.read.schema(table_schema)
        .parquet(path)
        .selectExpr(*map(quoted, table_schema.names))
    )


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded records, already parsed into string columns, with their upload date."""
    return read_parquet(
        spark, table_path(data_dir, "raw_listings"), schema.RAW_LISTINGS
    )


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded CSV files, one per row."""
    return read_parquet(spark, table_path(data_dir, "raw_files"), schema.RAW_FILES)


def bronze_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table written by previous runs."""
    return read_parquet(spark, table_path(data_dir, "bronze_listings"), schema.BRONZE)


def read_uniform_csv(
    spark: SparkSession, path: str, encoding: str = UTF_8, *, multi_line: bool = False
) -> DataFrame:
    """Read CSV files that share a header into string columns. A header mismatch is an error.

    Without ``multi_line`` Spark splits large files across tasks, but fields cannot span lines.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    return reader.csv(
        path, encoding=encoding, multiLine=multi_line, enforceSchema=False
    )

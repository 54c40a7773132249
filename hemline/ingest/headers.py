"""Validate the headers of uploaded files and report rejection reasons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    col,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
)

from hemline.schema import REQUIRED_COLUMNS, TEXT_COLUMNS


def _string_array_literal(names: Sequence[str]) -> Column:
    return lit(list(names)).cast("array<string>")


def _format_names(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")


def is_valid_header(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Check that ``header`` has all required columns, in any order, and no duplicates."""
    is_unique = size(array_distinct("header")) == size("header")
    has_required = size(array_except(_string_array_literal(required), "header")) == 0
    return isnotnull("header") & is_unique & has_required


def check_headers(
    files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Validate each file's header and report missing, unknown and duplicate columns."""
    duplicates = F.filter(
        "header", lambda name, index: array_position("header", name) <= index
    )
    return files.select(
        "file_id",
        "file_name",
        "uploaded_at",
        size("header").alias("column_count"),
        _format_names(array_except(_string_array_literal(required), "header")).alias(
            "missing_required"
        ),
        _format_names(
            array_except("header", _string_array_literal(TEXT_COLUMNS))
        ).alias("unknown_columns"),
        _format_names(duplicates).alias("repeated_columns"),
        is_valid_header(required).alias("accepted"),
    )


def skipped_files(
    files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the files :func:`check_headers` rejects: hidden, empty or with an invalid header."""
    column_count = col("column_count")
    reason = (
        when(column_count > 0, "header")
        .when(column_count == 0, "empty")
        .otherwise("hidden")
    )
    rejected_files = check_headers(files, required).where("NOT accepted")
    return rejected_files.drop("accepted").withColumn("reason", reason)

"""Clean up invisible characters and mojibake, which make identical names compare as unequal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, size, transform, when

from hemline.functions.encodings import ungarble
from hemline.functions.text import count_invisible, strip_invisible
from hemline.sources.sinks import replace_table


def _text_columns(df: DataFrame) -> dict[str, Column]:
    return {
        name: col(f"`{name}`") for name, data_type in df.dtypes if data_type == "string"
    }


def sanitize(df: DataFrame) -> DataFrame:
    """Remove invisible characters from all string columns and count them in ``removed_chars``.

    Each row is scanned once. Only the few rows with a match are cleaned column by column.
    """
    text_columns = _text_columns(df)
    invisible_count = count_invisible(concat_ws("", *text_columns.values())).cast(
        "bigint"
    )
    is_clean = col("removed_chars") == 0
    cleaned_columns = {
        name: when(is_clean, column).otherwise(strip_invisible(column))
        for name, column in text_columns.items()
    }
    return df.withColumn("removed_chars", invisible_count).withColumns(cleaned_columns)


def repair_mojibake(df: DataFrame) -> DataFrame:
    """Repair values that were decoded with the wrong encoding and count them in ``repaired_cells``."""
    text_columns = _text_columns(df)
    values = array(*text_columns.values())
    before, after = col("_before"), col("_after")
    changed_values = F.filter(after, lambda value, index: value != before[index])
    return (
        df.withColumns({"_before": values, "_after": transform(values, ungarble)})
        .withColumns({name: after[index] for index, name in enumerate(text_columns)})
        .withColumn("repaired_cells", size(changed_values))
        .drop("_before", "_after")
    )


def write_sanitized(
    df: DataFrame, output_dir: str, *, repair: bool = False
) -> DataFrame:
    """Write sanitized rows to ``<output_dir>/listings``, which can be loaded as a raw table.

    If ``repair`` is set, mojibake is repaired first. The order matters: misdecoding turns some
    bytes of multi-byte characters into control characters, which sanitizing would remove.
    """
    return replace_table(
        sanitize(repair_mojibake(df) if repair else df), f"{output_dir}/listings"
    )

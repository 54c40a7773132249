"""Profile uploads with fixed-size sketches to avoid shuffling their distinct values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from hemline.sources.sinks import replace_partitions

SKETCH_COLUMNS = ("pid", "brand", "seller")

# A sketch keeps the 2^14 smallest hashes: exact up to that cardinality, then about 0.8% error.
_SKETCH_SIZE_LOG2 = 14


def store_daily_sketches(
    listings: DataFrame, path: str, columns: Sequence[str] = SKETCH_COLUMNS
) -> DataFrame:
    """Write a theta sketch per upload date and column, and return all stored sketches.

    Theta sketches depend only on the set of values, so row order and duplicates have no effect.
    Values are hashed first because sketches ignore empty strings.
    """
    unpivoted = listings.unpivot("upload_date", list(columns), "column_name", "value")
    value_hash = when(isnotnull("value"), xxhash64("value"))
    sketches = unpivoted.groupBy("upload_date", "column_name").agg(
        count("value").alias("filled_rows"),
        theta_sketch_agg(value_hash, _SKETCH_SIZE_LOG2).alias("sketch"),
    )
    return replace_partitions(sketches, path, ["upload_date"])


def estimate_catalogue_growth(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts using only the stored sketches."""
    cumulative_window = Window.partitionBy("column_name").orderBy("upload_date")
    cumulative_sketch = theta_union_agg("sketch", _SKETCH_SIZE_LOG2).over(
        cumulative_window
    )
    return daily_sketches.select(
        "upload_date",
        "column_name",
        "filled_rows",
        theta_sketch_estimate("sketch").alias("day_distinct"),
        theta_sketch_estimate(cumulative_sketch).alias("total_distinct"),
    )


def dominant_values(
    listings: DataFrame,
    columns: Sequence[str] = SKETCH_COLUMNS,
    min_percent: float = 1.0,
) -> DataFrame:
    """Return the values that appear in at least ``min_percent`` of rows, with their counts.

    A Misra-Gries frequent-items pass finds a few hundred candidates with no false negatives.
    A second scan computes exact counts for those candidates only.
    """
    candidates = listings.freqItems(list(columns), support=min_percent / 200).first()

    def nullify_non_candidates(name: str, values: list[str | None]) -> Column:
        return when(col(name).isin(values), col(name)).alias(name)

    counts = (
        listings.select(*map(nullify_non_candidates, columns, candidates))
        .unpivot([], list(columns), "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
    )
    meets_threshold = col("estimated_rows") * 100 >= col("total_rows") * min_percent
    return counts.where(isnotnull("column_value") & meets_threshold)

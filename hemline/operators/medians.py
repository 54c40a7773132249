"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, log1p, signum

from hemline.operators.joins import null_safe_join

# Buckets are about 0.1% wide, so fewer than 1.5 million cover the full range of doubles.
_BUCKETS_PER_LOG_UNIT = 1_024


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute the exact median of each group that has non-null values, as ``output_col``.

    Spark's built-in ``median`` collects all of a group's values in one task. This builds a
    log-scale histogram instead, finds the buckets containing the median and sorts only their
    distinct values. Even-sized groups use the mean of the two middle values. ``weight`` names an
    optional column of frequency weights.
    """
    value = col(value_col)
    signed_log = signum(value) * log1p(F.abs(value))
    value_counts = (
        df.where(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or lit(1)).alias("_rows"))
        .withColumn("_band", floor(signed_log * _BUCKETS_PER_LOG_UNIT))
    )
    group_window = Window.partitionBy(*keys)
    median_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_total", F.sum("_rows").over(group_window))
        .withColumn("_below", _rows_below(group_window.orderBy("_band")))
        .where(_contains_median())
        .drop("_rows")
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        null_safe_join(value_counts, median_buckets, [*keys, "_band"])
        .withColumn("_below", col("_below") + _rows_below(bucket_window))
        .where(_contains_median())
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def _rows_below(window: WindowSpec) -> Column:
    return F.sum("_rows").over(window) - col("_rows")


def _contains_median() -> Column:
    """Return whether at most half of the group is below these rows and at most half is above."""
    below, total = col("_below"), col("_total")
    return (2 * below <= total) & (2 * (below + col("_rows")) >= total)

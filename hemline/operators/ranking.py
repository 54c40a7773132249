"""Global and per-group top-N with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number


def top_n(df: DataFrame, score: Column | str, tie_breaker: str, n: int) -> DataFrame:
    """Return the ``n`` highest-scoring rows; ties sort by ascending ``tie_breaker``, nulls last."""
    return df.orderBy(desc_nulls_last(score), asc_nulls_last(tie_breaker)).limit(n)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    tie_breaker: str,
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the :func:`top_n` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task sends only a group's top rows.
    """
    window = Window.partitionBy(*keys).orderBy(
        desc_nulls_last(score), asc_nulls_last(tie_breaker)
    )
    return df.withColumn(rank_col, row_number().over(window)).where(col(rank_col) <= n)

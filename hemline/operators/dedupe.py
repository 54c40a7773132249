"""Deduplicate rows by key.

The ``keep_*`` operators are aggregations. Partial aggregation runs before the shuffle, so each
task sends at most one row per key, even for heavily skewed keys.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def keep_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one arbitrary row per key. Use when duplicates are interchangeable."""
    return df.dropDuplicates(list(keys))


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with optional per-key ``aggregates``.

    The remaining columns break ties from left to right and nulls sort lowest, so the result does
    not depend on input order. Null keys are grouped like any other value.
    """
    tie_breakers = [name for name in df.columns if name not in {*keys, *order_by}]
    return _keep_one_per_key(
        df, keys, F.max(struct(*order_by, *tie_breakers)), aggregates
    )


def keep_last_version(
    df: DataFrame, keys: Sequence[str], version_col: str, *aggregates: Column
) -> DataFrame:
    """Like :func:`keep_latest`, but ``version_col`` must be non-null and unique within each key.

    The other columns are not compared, so they may be of any type, including maps.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return _keep_one_per_key(
        df, keys, max_by(struct(*value_cols), version_col), aggregates
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate keys within each Arrow batch, without a shuffle or state.

    This substitutes for the partial aggregation that a streaming ``dropDuplicates`` lacks.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    selected_row: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    grouped = df.groupBy(*keys).agg(selected_row.alias("_winner"), *aggregates)
    original_cols = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return grouped.select(*original_cols, *grouped.columns[len(keys) + 1 :])

"""Null-safe joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from hemline.operators.columns import quoted
from hemline.runtime import materialize, shuffle_partitions

# Broadcast threshold in bytes, compared with the size measured by fits_broadcast.
BROADCAST_BYTES_KEY = "spark.hemline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Salts hash to arbitrary partitions, so several per task are needed to balance the load.
_SALTS_PER_TASK = 32

_BYTES_PER_CELL = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its size is within the session's broadcast threshold."""
    row_bytes = lit(_BYTES_PER_CELL * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            text = col(quoted(field.name)).cast("string")
            row_bytes += coalesce(octet_length(text), lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)
    )
    return total_bytes <= int(threshold)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``df`` to a ``lookup`` table that has one row per key.

    The lookup table is broadcast if it is small enough. Otherwise this falls back to a shuffle
    join with salted hot keys. ``lookup`` is read more than once, so it should be stored or
    materialized.
    """
    if fits_broadcast(lookup):
        return null_safe_join(df, broadcast(lookup), keys, how)
    return _salted_join(df, lookup, keys, how)


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys).alias("_key_hash")
    hot_keys = broadcast(_find_hot_keys(df.select(key_hash)))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.select("*", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return with_salt_counts.select(*map(quoted, side.columns), salt.alias("_salt"))

    hashable_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, MapType)
    ]
    salted = add_salt(df, pmod(xxhash64(*map(quoted, hashable_cols)), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame:
    """Return the most frequent key hashes, with ``_salts`` proportional to their row counts.

    One key is selected per shuffle partition, so any other key has fewer rows than an average task.
    """
    num_partitions = shuffle_partitions(key_hashes.sparkSession)
    top_keys = (
        key_hashes.groupBy("_key_hash")
        .count()
        .orderBy(desc("count"))
        .limit(num_partitions)
    )
    share = col("count") / F.sum("count").over(Window.partitionBy())
    num_salts = least(ceil(share * num_partitions * _SALTS_PER_TASK), "count")
    return materialize(top_keys.select("_key_hash", num_salts.alias("_salts")))

"""Run numpy code over a text column inside Spark tasks, in slices of bounded size."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from hemline.runtime import session_settings, stage

# Intermediate arrays use tens of bytes per byte of text, so slices are kept small.
SLICE_BYTES = 512 * 1024
_BYTES_PER_ROW = 128
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_LIBRARY_FOLDER = str(Path(__file__).resolve().parents[2])


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's Hemline location to the Python workers' ``PYTHONPATH``.

    This is sufficient on a single machine. On a cluster, install it or pass it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_FOLDER not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_FOLDER])


def sanitize_text(text: str | Column) -> Column:
    """Prepare text for a UDF: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, exceeding ``target_bytes`` by at most one text."""
    row_bytes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    slice_ids = (np.cumsum(row_bytes) - row_bytes) // target_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    for start, end in zip(bounds, bounds[1:]):
        yield texts[start:end]


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Workers outlive jobs and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def stage_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Stage the output of a text UDF, limiting its Arrow input batches to a few megabytes.

    Spark builds each batch off-heap, where a default 64 MB batch uses several times that size.
    """
    with session_settings(
        df.sparkSession, {_ARROW_BATCH_BYTES_KEY: str(8 * SLICE_BYTES)}
    ):
        return stage(df, label)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def annotate(
    df: DataFrame,
    text: str | Column,
    compute_fields: Callable[[pa.Array], dict],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` (a DDL string) without a shuffle, replacing any that exist.

    ``compute_fields`` takes a slice of non-null texts and returns one array per field, in schema
    order.
    """
    add_library_to_worker_path(df.sparkSession)

    def annotate_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(compute_fields(part)).to_struct_array()
            for part in slices(texts)
        ]
        release_memory()
        return pa.concat_arrays(results)

    # Catalyst would re-evaluate a deterministic UDF for every filter on its result.
    annotate_udf = arrow_udf(annotate_batch, schema).asNondeterministic()
    result_col = unused_column_name(df, "annotation")
    df = df.withColumn(result_col, annotate_udf(sanitize_text(text)))
    field_names = df.schema[result_col].dataType.names
    return df.withColumns({name: col(result_col)[name] for name in field_names}).drop(
        result_col
    )

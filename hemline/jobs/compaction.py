"""Compact a layer into files of a target size, replacing oversized files or many small ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, count, pmod, when, xxhash64

from hemline.lake import BY_LOAD
from hemline.sources.sinks import replace_partitions

DEFAULT_ROWS_PER_FILE = 100_000

# Hash partitioning is slightly uneven; targeting just under the limit avoids tiny overflow files.
_TARGET_FILL_RATIO = 0.97


def compact_loads(
    loads: DataFrame, path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> None:
    """Write each load to ``path`` in roughly the fewest files that ``rows_per_file`` allows.

    Each load is hashed into one bucket per output file, so large loads are written in parallel.
    ``path`` may also be the input path, because existing files are kept until all the new ones
    are complete.
    """
    row_count = count("*")
    estimated_files = ceil(row_count / (rows_per_file * _TARGET_FILL_RATIO))
    file_count = when(row_count <= rows_per_file, 1).otherwise(estimated_files)
    files_per_load = loads.groupBy(*BY_LOAD).agg(file_count.alias("_slots"))
    repartitioned = (
        loads.join(broadcast(files_per_load), list(BY_LOAD))
        .repartition(*BY_LOAD, pmod(xxhash64("pid", "_id", "crawled_at"), "_slots"))
        .selectExpr(*loads.columns)
    )
    replace_partitions(repartitioned, path, BY_LOAD, rows_per_file)


def summarize_file_layout(spark: SparkSession, path: str) -> DataFrame:
    """Return the row count, file count and maximum rows per file for each stored load."""
    loads = spark.read.schema("pid string, ingestion_date date").parquet(path)
    file_row_counts = loads.groupBy(*BY_LOAD, "_metadata.file_path").count()
    return file_row_counts.groupBy(*BY_LOAD).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("file_count"),
        F.max("count").alias("largest_file_rows"),
    )

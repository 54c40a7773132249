"""Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hemline.sources.filesystem import escape_glob, is_file

# Cap the micro-batch size so that a failure while processing a backlog loses little work.
MAX_BYTES_PER_BATCH = 256 * 1024**3

# Maximum number of landing file paths passed to the batch reader per micro-batch.
MAX_FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if is_file(spark, path):
        # Spark only streams from directories and globs, so convert the file path to a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{escape_glob(folder)}{slash}{{{escape_glob(name)}}}"
    return _reader(spark, files_per_batch).schema(table_schema).parquet(path)


def read_landing_stream(
    spark: SparkSession, folder: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``file_path`` of each new file in a landing directory without opening it."""
    reader = _reader(spark, files_per_batch).option("recursiveFileLookup", "true")
    return reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA).select(
        "_metadata.file_path"
    )

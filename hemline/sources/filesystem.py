"""List, create and move directories on any Hadoop-compatible file system. Nothing is deleted."""

import re
from datetime import date
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Spark's markers and checksums, and partition directories it reads despite a leading underscore.
_METADATA_PATH_PATTERN = re.compile(
    r"/(_SUCCESS|_spark_metadata|\.[^/]*\.crc|_[^/]*=[^/]*)\Z"
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing regular file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as resolved by readers and writers."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory within one file system. The destination must not exist."""
    (file_system, source), (_, target) = _resolve(spark, path), _resolve(
        spark, new_path
    )
    if file_system.exists(target):
        raise FileExistsError(new_path)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"cannot move {path} to {new_path}")


def change_extensions(
    spark: SparkSession, directory: str, pattern: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of files under ``directory`` matching the glob ``pattern + old_ext``."""
    for file in _matches(spark, directory, pattern + old_ext):
        move(spark, file.toString(), file.toString().removesuffix(old_ext) + new_ext)


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List the non-hidden entry names directly under ``path``; empty if it does not exist."""
    return sorted(entry.getName() for entry in _matches(spark, path, "[^._]*"))


def list_hidden_entries(
    spark: SparkSession, path: str, max_depth: int
) -> list[tuple[str, int]]:
    """List entries that Spark readers ignore under ``path``, up to ``max_depth`` levels down.

    Returns the URI and modification time (epoch milliseconds) of each file or directory.
    Markers and checksums written by Spark are excluded.
    """
    statuses = []
    for level in range(max_depth + 1):
        statuses += _glob_statuses(spark, path, "[^._]*/" * level + "[._]*")
    entries = ((status.getPath().toUri().toString(), status) for status in statuses)
    return [
        (uri, status.getModificationTime())
        for uri, status in entries
        if not _METADATA_PATH_PATTERN.search(uri)
    ]


def get_modification_time(spark: SparkSession, uri: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    file_system, hadoop_path = _resolve(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def partition_folder(path: str, column: str, day: date) -> str:
    """Return the partition path for ``day`` in a table partitioned by ``column``."""
    return f"{path}/{column}={day}"


def list_committed_folders(spark: SparkSession, path: str) -> list[str]:
    """List the names of directories directly under ``path`` that have a ``_SUCCESS`` marker."""
    return sorted(
        marker.getParent().getName() for marker in _matches(spark, path, "*/_SUCCESS")
    )


def list_partition_dates(spark: SparkSession, path: str, column: str) -> set[date]:
    """Return the dates that have a partition directory in a table partitioned by ``column``."""
    names = (
        partition_dir.getName()
        for partition_dir in _matches(spark, path, f"{column}=*")
    )
    return {date.fromisoformat(name.partition("=")[2]) for name in names}


def _matches(spark: SparkSession, directory: str, pattern: str) -> list:
    return [status.getPath() for status in _glob_statuses(spark, directory, pattern)]


def _glob_statuses(spark: SparkSession, directory: str, pattern: str) -> list:
    file_system, glob = _resolve(spark, f"{escape_glob(directory)}/{pattern}")
    return list(file_system.globStatus(glob) or [])

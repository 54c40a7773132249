"""A merge-on-read Parquet table that supports upserts without rewriting unchanged rows.

Plain Parquet does not support MERGE, and overwriting a directory while reading it loses data if the
job fails. Each update is therefore written to a versioned directory of changed rows and merged with
the latest snapshot at read time. A directory becomes visible only once Spark writes its
``_SUCCESS`` marker, so updates are atomic. Concurrent writers are not supported.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hemline import schema
from hemline.operators.dedupe import keep_last_version
from hemline.operators.joins import null_safe_join
from hemline.sources.filesystem import list_committed_folders, move
from hemline.sources.tables import read_parquet

_CHANGES = "changes"
_SNAPSHOT = "snapshot"


def _parse_version(dir_name: str) -> int:
    return int(dir_name.partition("-")[0])


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table at ``path`` that is unique on ``keys``. Null is a valid key value."""

    spark: SparkSession
    path: str
    columns: StructType
    keys: tuple[str, ...]
    updates_per_snapshot: int = 20

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted(
            {
                _parse_version(dir_name)
                for dir_name in list_committed_folders(self.spark, self.path)
            }
        )

    def next_version(self) -> int:
        """Return the next version number, starting at 0."""
        return max(self.versions(), default=-1) + 1

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of a given version, defaulting to the latest."""
        dfs = [
            self._read_folder(dir_name) for dir_name in self._folders_in_force(as_of)
        ]
        if not dfs:
            return self.spark.createDataFrame([], self.columns).limit(0)
        df, *change_dfs = dfs
        if change_dfs:
            changes_df = reduce(DataFrame.unionByName, change_dfs)
            unchanged_df = null_safe_join(
                df, changes_df.select(*self.keys), self.keys, "left_anti"
            )
            if len(change_dfs) > 1:
                changes_df = keep_last_version(changes_df, self.keys, "_version")
            df = unchanged_df.unionByName(changes_df)
        return df.where("_removed IS NOT TRUE").drop("_removed", "_version")

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table contents by writing ``df`` as a full snapshot at ``version``."""
        self._write(df.select(*self.columns.names), version, _SNAPSHOT)

    def upsert(
        self, df: DataFrame, version: int, remove_if: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, deleting rows that match ``remove_if``.

        Changes are periodically compacted into a new snapshot to keep reads fast.
        """
        is_deleted = lit(False) if remove_if is None else remove_if
        self._write(
            df.select(*self.columns.names, is_deleted.alias("_removed")),
            version,
            _CHANGES,
        )
        if len(self._folders_in_force()) > self.updates_per_snapshot:
            self.replace(self.read(), version)

    def superseded_folders(self) -> list[str]:
        """Return the paths that are only needed to read earlier versions."""
        active_dirs = self._folders_in_force()
        committed_dirs = list_committed_folders(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in committed_dirs
            if active_dirs and name < active_dirs[0]
        ]

    def set_aside_superseded(self) -> None:
        """Archive superseded directories under ``_superseded`` to keep table listing fast.

        Archived versions can no longer be read.
        """
        for path in self.superseded_folders():
            move(self.spark, path, f"{self.path}/_superseded/{path.rpartition('/')[2]}")

    def _folders_in_force(self, as_of: int | None = None) -> list[str]:
        active_dirs = []
        for dir_name in list_committed_folders(self.spark, self.path):
            if as_of is None or _parse_version(dir_name) <= as_of:
                active_dirs = (
                    [dir_name]
                    if dir_name.endswith(_SNAPSHOT)
                    else [*active_dirs, dir_name]
                )
        return active_dirs

    def _read_folder(self, dir_name: str) -> DataFrame:
        file_schema = schema.struct_of(self.columns, _removed=schema.BOOLEAN)
        df = read_parquet(self.spark, f"{self.path}/{dir_name}", file_schema)
        return df.withColumn("_version", lit(_parse_version(dir_name)))

    def _write(self, df: DataFrame, version: int, commit_type: str) -> None:
        dir_name = f"{version:012d}-{commit_type}"
        if any(
            committed >= dir_name
            for committed in list_committed_folders(self.spark, self.path)
        ):
            raise ValueError(f"{self.path} is already at or past version {version}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{dir_name}", mode="overwrite")

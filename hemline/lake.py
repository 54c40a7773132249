"""Storage paths and readers for the data lake layers."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hemline import schema
from hemline.plans.gold import LOAD_TOTALS, Mart
from hemline.plans.rules import DEFAULT_RULES, Rules
from hemline.runtime import scratch_folder
from hemline.sources.filesystem import move, list_partition_dates, partition_folder
from hemline.sources.tables import read_parquet, table_path

BY_LOAD = ("ingestion_date",)


@dataclass(frozen=True)
class Lake:
    """The processed zone: ``bronze``, ``silver`` and ``gold`` directories under one ``root``.

    ``external_bronze`` points to a bronze layer stored elsewhere. Jobs read it in place and treat
    it as read-only. ``rules`` configure how jobs that write to the lake handle dirty input.
    """

    spark: SparkSession
    root: str
    external_bronze: str | None = None
    rules: Rules = DEFAULT_RULES

    def path(self, *parts: str) -> str:
        """Return a path under the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        """Path of the bronze layer, partitioned by ``ingestion_date``."""
        return self.external_bronze or self.path("bronze", "listings")

    @property
    def writable_bronze(self) -> str:
        """Path for writes to the bronze layer. Raises ``ValueError`` if bronze is external."""
        if self.external_bronze:
            raise ValueError(
                f"bronze at {self.external_bronze} is not this lake's to write"
            )
        return self.bronze

    @property
    def silver(self) -> str:
        """Path of the silver layer, partitioned by ``ingestion_date``."""
        return self.path("silver", "listings")

    @property
    def load_totals(self) -> str:
        """Path of the per-load silver sums and counts that are rolled up into the gold marts."""
        return self.path("totals", "by_load")

    def gold(self, table: str) -> str:
        """Return the path of a gold table."""
        return self.path("gold", table)

    def checkpoint(self, stream: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return self.path("checkpoints", stream)

    def history(self, *parts: str) -> str:
        """Return a history path for staged or archived data. Jobs never purge the history."""
        return self.path("history", *parts)

    def new_history(self, kind: str) -> str:
        """Return a unique history path named with the current timestamp."""
        now = datetime.now(timezone.utc)
        return self.history(kind, f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}")

    def dates_in(self, layer_path: str) -> set[date]:
        """Return the partition dates of a lake table."""
        return list_partition_dates(self.spark, layer_path, *BY_LOAD)

    def take_out(self, layer_path: str, days: Collection[date]) -> None:
        """Archive the partitions for ``days`` by moving them to history, skipping missing ones."""
        archive_path = (
            f"{self.new_history('removed')}/{layer_path.removeprefix(self.path(''))}"
        )
        for day in self.dates_in(layer_path).intersection(days) if days else ():
            move(
                self.spark,
                *(
                    partition_folder(table, *BY_LOAD, day)
                    for table in (layer_path, archive_path)
                ),
            )

    def read_bronze(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the bronze layer, optionally limited to an inclusive range of load dates."""
        return self._read_loads(self.bronze, schema.BRONZE, first_day, last_day)

    def read_silver(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the silver layer, optionally limited to an inclusive range of load dates."""
        return self._read_loads(self.silver, schema.SILVER, first_day, last_day)

    def read_load_totals(self) -> DataFrame:
        """Read the pre-aggregated sums and counts per load, brand and category."""
        return read_parquet(self.spark, self.load_totals, LOAD_TOTALS)

    def read_mart(self, mart: Mart) -> DataFrame:
        """Read a gold mart."""
        return read_parquet(self.spark, self.gold(mart.name), mart.columns)

    def _read_loads(
        self,
        layer_path: str,
        columns: StructType,
        first_day: date | None,
        last_day: date | None,
    ) -> DataFrame:
        """Read a layer, using explicit partition paths for a range to avoid a full file listing."""
        if not (first_day or last_day):
            return read_parquet(self.spark, layer_path, columns)
        first_day, last_day = first_day or date.min, last_day or date.max
        days = sorted(
            day for day in self.dates_in(layer_path) if first_day <= day <= last_day
        )
        if not days:
            in_range = col("ingestion_date").between(str(first_day), str(last_day))
            return read_parquet(self.spark, layer_path, columns).where(in_range)
        reader = self.spark.read.schema(columns).option("basePath", layer_path)
        loads_df = reader.parquet(
            *(partition_folder(layer_path, *BY_LOAD, day) for day in days)
        )
        return loads_df.selectExpr(*columns.names)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the cluster's shared scratch directory."""
    return Lake(spark, scratch_folder(spark, "lake"))


def create_lake_with_external_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake that reads the bronze table under ``data_dir`` in place."""
    return Lake(
        spark, scratch_folder(spark, "lake"), table_path(data_dir, "bronze_listings")
    )

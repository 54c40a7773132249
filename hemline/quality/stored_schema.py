"""Validate the physical schema of each bronze partition before downstream jobs use it.

When reading with an explicit schema, a column missing from the files is returned as null, and nulls
pass every row-level check. This module reads each partition's Parquet footers instead.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hemline import schema
from hemline.operators.columns import ColumnError, quoted
from hemline.plans.loads import loaded_on
from hemline.runtime import run_concurrently
from hemline.sources.filesystem import list_partition_dates, partition_folder

log = logging.getLogger(__name__)

# Columns required by silver, gold and the data quality checks.
NEEDED_COLUMNS = (
    "pid",
    "brand",
    "category",
    "product_details",
    "actual_price_num",
    "selling_price_num",
    "average_rating_num",
)

_PARTITION_COLUMN = "ingestion_date"
_FINDINGS_SCHEMA = schema.struct_of(
    ingestion_date=schema.DATE,
    **dict.fromkeys(
        ["column_name", "expected_type", "stored_type", "finding", "status"],
        schema.STRING,
    ),
)


@dataclass(frozen=True)
class StoredBronze:
    """A bronze layer and the physical schema of each of its partitions.

    An unpartitioned layer has a single schema, keyed by ``None``.
    """

    spark: SparkSession
    path: str
    schemas: dict[date | None, StructType]
    only: Sequence[date] | None = None

    @classmethod
    def inspect(
        cls, spark: SparkSession, path: str, only: Sequence[date] | None = None
    ) -> "StoredBronze":
        """Read and log partition schemas, optionally restricted to the dates in ``only``."""
        dates = sorted(list_partition_dates(spark, path, _PARTITION_COLUMN))
        selected_dates = (
            [day for day in dates if only is None or day in only] if dates else [None]
        )
        read_tasks = (
            partial(stored_schema, spark, _folder(path, day)) for day in selected_dates
        )
        schemas = zip(selected_dates, run_concurrently(spark, *read_tasks))
        bronze = cls(
            spark, path, {day: fields for day, fields in schemas if fields}, only
        )
        for file_schema, days in bronze._layouts().items():
            log.info(
                "bronze schema: %s in %d load(s)", file_schema.simpleString(), len(days)
            )
        return bronze

    def findings(self) -> DataFrame:
        """Compare expected and stored column types and report each partition's status."""
        return self.spark.createDataFrame(self._findings(), _FINDINGS_SCHEMA)

    def checked(self) -> "StoredBronze":
        """Raise :class:`ColumnError` if a required column is missing or has the wrong type."""
        errors = [
            f"{name} is {finding} in {day or 'the layer'}"
            for day, name, _, _, finding, _ in self._findings()
            if name in NEEDED_COLUMNS and finding != "ok"
        ]
        if errors:
            raise ColumnError(f"bronze is not fit to read: {', '.join(errors)}")
        return self

    def read(self) -> DataFrame:
        """Read the bronze columns cast to their declared types, followed by any extra columns.

        Missing columns are filled with nulls. Extra columns whose types conflict across partitions
        are cast to string.
        """
        types = {field.name: field.dataType for field in schema.BRONZE}
        for field in (
            field for file_schema in self.schemas.values() for field in file_schema
        ):
            known_type = types.setdefault(name := field.name.lower(), field.dataType)
            if known_type != field.dataType and name not in schema.BRONZE.names:
                types[name] = schema.STRING

        def align_schema(df: DataFrame) -> DataFrame:
            present = {name.lower(): col(quoted(name)) for name in df.columns}
            cols = (
                present.get(name, lit(None)).try_cast(dtype)
                for name, dtype in types.items()
            )
            return df.select(*cols).toDF(*types)

        dfs = [df for _, df in self.as_stored()] or [self.spark.range(0).select()]
        return reduce(DataFrame.union, map(align_schema, dfs))

    def as_stored(self) -> list[tuple[list, DataFrame]]:
        """Return the partition dates and a DataFrame for each distinct physical schema."""
        groups = []
        for file_schema, days in self._layouts().items():
            reader = self.spark.read.schema(file_schema)
            if days != [None]:
                reader = reader.option("basePath", self.path)
            df = reader.parquet(*(_folder(self.path, day) for day in days))
            groups.append(
                (days, df if self.only is None else df.where(loaded_on(self.only)))
            )
        return groups

    def _layouts(self) -> dict[StructType, list[date | None]]:
        dates_by_schema = defaultdict(list)
        for day, file_schema in self.schemas.items():
            dates_by_schema[file_schema].append(day)
        return dates_by_schema

    def _findings(self) -> list[tuple]:
        expected, rows = _type_names(schema.BRONZE), []
        for day, file_schema in self.schemas.items():
            stored = _type_names(file_schema)
            types = {
                name: (expected.get(name), stored.get(name))
                for name in expected | stored
            }
            is_valid = all(
                _compare_types(*types[name]) == "ok" for name in NEEDED_COLUMNS
            )
            status = "PASS" if is_valid else "FAIL"
            rows += [
                (day, name, *pair, _compare_types(*pair), status)
                for name, pair in types.items()
            ]
        return rows


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """Return the merged Parquet schema under ``path``, or an empty schema if there are no files."""
    try:
        return spark.read.parquet(path, mergeSchema=True).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType()


def _folder(path: str, day: date | None) -> str:
    return partition_folder(path, _PARTITION_COLUMN, day) if day else path


def _type_names(fields: StructType) -> dict[str, str]:
    return {
        field.name.lower(): field.dataType.simpleString()
        for field in fields
        if field.name != _PARTITION_COLUMN
    }


def _compare_types(expected: str | None, stored: str | None) -> str:
    if expected is None or stored is None:
        return "missing" if expected else "extra"
    return "ok" if expected == stored else "retyped"

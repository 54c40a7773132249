"""Read raw listings from the supported input formats."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hemline.functions.encodings import LATIN_1
from hemline.functions.parsing import utc_date
from hemline.ingest.headers import is_valid_header, skipped_files
from hemline.operators.columns import normalize_columns, project
from hemline.schema import RAW_FILES, RAW_LISTINGS, REQUIRED_COLUMNS, TEXT_COLUMNS
from hemline.sources.tables import read_parquet, read_uniform_csv
from hemline.sources.uploads import Uploads, read_folder_uploads, read_table_uploads

RAW_FORMATS = {
    "csv": "a folder of CSV files, each with its own header; cells may span lines",
    "packed": "a Parquet table that holds one such file per row",
    "uniform-csv": "a folder of CSV files with one common header and one line per record",
    "multiline-csv": "the same, but cells may span lines, and each file is read by one task",
    "table": "a Parquet table of records that are already split into cells",
}


class RawBatch(NamedTuple):
    """Loadable listings, plus the rejected files for formats that are validated per file."""

    listings: DataFrame
    skipped_files: DataFrame | None


@dataclass(frozen=True)
class RawSource:
    """A raw data location, its format (one of ``RAW_FORMATS``) and its file encoding."""

    location: str
    format: str = "csv"
    encoding: str = LATIN_1

    def uploads(self, spark: SparkSession) -> Uploads:
        """Read the source files and their records without validation."""
        if self.format == "csv":
            return read_folder_uploads(spark, self.location, self.encoding)
        if self.format == "packed":
            return read_table_uploads(
                read_parquet(spark, self.location, RAW_FILES), self.encoding
            )
        raise ValueError(f"expected the raw format csv or packed, not {self.format}")

    def read(self, spark: SparkSession) -> RawBatch:
        """Read the text columns and ``upload_date``.

        Missing optional columns are filled with nulls and unknown columns are dropped.
        """
        if self.format == "table":
            df = spark.read.parquet(self.location)
        elif self.format in ("uniform-csv", "multiline-csv"):
            multi_line = self.format == "multiline-csv"
            df = read_uniform_csv(
                spark, self.location, self.encoding, multi_line=multi_line
            )
            df = df.withColumn(
                "upload_date", utc_date("_metadata.file_modification_time")
            )
        else:
            uploads = self.uploads(spark)
            listings = parse_valid_files(uploads).drop("file_id")
            return RawBatch(listings, skipped_files(uploads.files))
        normalized = normalize_columns(df)
        projected = project(
            normalized, RAW_LISTINGS.names, required=REQUIRED_COLUMNS, pad=True
        )
        cast_exprs = (
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in RAW_LISTINGS
        )
        return RawBatch(projected.selectExpr(*cast_exprs), None)


def parse_valid_files(uploads: Uploads) -> DataFrame:
    """Parse files with a valid header into ``file_id``, the text columns and ``upload_date``."""
    records = uploads.where(is_valid_header()).cells(
        TEXT_COLUMNS, keep=["file_id", "uploaded_at"]
    )
    return records.withColumn("upload_date", utc_date("uploaded_at")).drop(
        "uploaded_at"
    )

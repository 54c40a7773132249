"""Entry points for running the raw-zone jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hemline.functions.encodings import DETECT
from hemline.ingest.deliveries import header_layouts, repeated_files
from hemline.ingest.headers import check_headers
from hemline.ingest.quarantine import quarantine_records
from hemline.ingest.recode import recode_to_utf8
from hemline.ingest.sanitize import write_sanitized
from hemline.plans.bronze import latest_or_keyless_records
from hemline.runtime import scratch_folder
from hemline.sources.tables import raw_files, raw_listings
from hemline.sources.uploads import read_table_uploads


def validate_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header against the listing schema and report mismatches."""
    files = read_table_uploads(raw_files(spark, data_dir)).files
    return check_headers(files).drop("file_name", "uploaded_at")


def header_layout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct headers of the uploaded files and the date range of each."""
    return header_layouts(read_table_uploads(raw_files(spark, data_dir)))


def repeated_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier upload, regardless of file name."""
    return repeated_files(read_table_uploads(raw_files(spark, data_dir)))


def quarantine_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return records that are truncated or do not match their header."""
    uploads = read_table_uploads(raw_files(spark, data_dir))
    quarantined = quarantine_records(uploads, scratch_folder(spark, "records"))
    return quarantined.select(
        "file_id", "record_no", "expected_cells", "found_cells", "reason"
    )


def read_mixed_encoding_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main listing columns, decoding each file as UTF-8 with a Latin-1 fallback."""
    uploads = read_table_uploads(raw_files(spark, data_dir), DETECT)
    columns = ["pid", "title", "brand", "category", "selling_price", "description"]
    return uploads.cells(columns, keep=["file_id", "encoding"])


def recode_csv_to_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode Latin-1 uploads to UTF-8 CSV and read back the listing columns."""
    uploads = read_table_uploads(raw_files(spark, data_dir))
    return recode_to_utf8(uploads, scratch_folder(spark, "utf8"))


def clean_and_recode_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode uploads to UTF-8 CSV without mojibake or invisible characters, and read it back."""
    uploads = read_table_uploads(raw_files(spark, data_dir))
    return recode_to_utf8(uploads, scratch_folder(spark, "cleaned"), clean=True)


def sanitize_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw listings without invisible characters and report the count removed per row."""
    listings = raw_listings(spark, data_dir)
    cleaned = write_sanitized(listings, scratch_folder(spark, "sanitized"))
    output_columns = [
        "_id",
        "pid",
        "title",
        "brand",
        "description",
        "upload_date",
        "removed_chars",
    ]
    return cleaned.select(*output_columns)


def repair_garbled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, sanitize and write the raw listings, and return the rows that contained mojibake."""
    listings = raw_listings(spark, data_dir)
    repaired = write_sanitized(listings, scratch_folder(spark, "repaired"), repair=True)
    output_columns = [
        "_id",
        "pid",
        "title",
        "brand",
        "description",
        "upload_date",
        "repaired_cells",
    ]
    return repaired.where("repaired_cells > 0").select(*output_columns)


def dedupe_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each product, plus all records without a key."""
    return latest_or_keyless_records(raw_listings(spark, data_dir)).select(
        "pid",
        "_id",
        "title",
        "seller",
        "selling_price",
        "crawled_ts",
        "upload_date",
        "copies",
    )

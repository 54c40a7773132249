"""Audit the landing directory for duplicate uploads and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    concat_ws,
    conv,
    count,
    sha2,
    struct,
    substring,
)

from hemline.functions.parsing import utc_date
from hemline.ingest.headers import is_valid_header
from hemline.operators.joins import lookup_join
from hemline.runtime import materialize
from hemline.sources.uploads import Uploads


def repeated_files(uploads: Uploads) -> DataFrame:
    """Find files that duplicate an earlier upload, with the ``original_name`` of the first copy.

    A file's digest is the XOR of 120-bit hashes of its numbered records, so no task needs a whole
    file. Blank lines, line endings, compression and chunking do not affect the digest.
    """
    numbered_record = concat_ws(" ", "record_no", "record")
    records = uploads.records().withColumn("digest", sha2(numbered_record, 256))
    digest_parts = [
        conv(substring("digest", start, 15), 16, 10).cast("bigint") for start in (1, 16)
    ]
    file_digests = materialize(
        records.groupBy("file_id", "file_name", "uploaded_at").agg(
            array(*map(bit_xor, digest_parts)).alias("digest")
        )
    )
    originals = file_digests.groupBy("digest").agg(
        F.min(struct("uploaded_at", "file_id", "file_name")).alias("original"),
        count("*").alias("copies"),
    )
    duplicates = lookup_join(
        file_digests, materialize(originals.where("copies > 1")), ["digest"]
    )
    return duplicates.where("file_id <> original.file_id").selectExpr(
        "file_id",
        "file_name",
        "uploaded_at",
        "original.file_name AS original_name",
        "copies",
    )


def header_layouts(uploads: Uploads) -> DataFrame:
    """Return each distinct header's validity for bronze, file count and first and last upload date.

    A new layout that replaces an earlier one indicates a change in a crawler's export schema.
    """
    upload_date = utc_date("uploaded_at")
    layouts = uploads.files.groupBy("header").agg(
        count("*").alias("file_count"),
        F.min(upload_date).alias("first_upload"),
        F.max(upload_date).alias("last_upload"),
    )
    column_names = array_join("header", ",").alias("columns")
    return layouts.select(
        column_names, is_valid_header().alias("accepted"), *layouts.columns[1:]
    )

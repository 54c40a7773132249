"""Quarantine records that are truncated or do not match their header before they reach bronze.

A record with too many or too few fields still parses, but its prices may end up in the wrong
columns. This cannot be detected downstream, so such records are caught here.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, size, when

from hemline.functions import csv_syntax
from hemline.sources.sinks import replace_table
from hemline.sources.uploads import Uploads


def classify_records(uploads: Uploads) -> DataFrame:
    """Return each data record's text, field counts and rejection ``reason`` (null if valid)."""
    records = (
        uploads.records()
        .where("record_no > 0")
        .select(
            "file_id",
            "file_name",
            "record_no",
            "header",
            "record",
            size("header").alias("expected_cells"),
            csv_syntax.count_fields("record").alias("found_cells"),
        )
    )
    field_count_diff = col("found_cells") - col("expected_cells")
    reason = (
        when(csv_syntax.has_unclosed_quote("record"), "open_quote")
        .when(field_count_diff < 0, "too_few")
        .when(field_count_diff > 0, "too_many")
    )
    return records.withColumn("reason", reason)


def quarantine_records(uploads: Uploads, output_dir: str) -> DataFrame:
    """Write all records to ``<output_dir>/records`` and return the malformed ones.

    A single write produces the ``verdict=sound`` and ``verdict=quarantined`` partitions, so files
    are parsed once and each record lands in exactly one partition.
    """
    verdict = when(isnull("reason"), "sound").otherwise("quarantined")
    classified = classify_records(uploads).withColumn("verdict", verdict)
    written_records = replace_table(classified, f"{output_dir}/records", ["verdict"])
    return written_records.where("verdict = 'quarantined'").drop("verdict")

"""Streaming ingestion and deduplication of uploads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from hemline import schema
from hemline.functions.encodings import LATIN_1
from hemline.functions.text import fingerprint
from hemline.ingest.headers import skipped_files
from hemline.ingest.raw import parse_valid_files
from hemline.lake import BY_LOAD, Lake
from hemline.operators.dedupe import deduplicate_within_batches
from hemline.plans.bronze import to_bronze, with_crawl_time
from hemline.sources.sinks import replace_partitions
from hemline.sources.tables import read_parquet
from hemline.sources.uploads import Uploads, read_uri_uploads, read_table_uploads
from hemline.streaming.sinks import append_to, for_each_batch

_INGESTED_SCHEMA = schema.struct_of(schema.BRONZE, file_id=schema.BIGINT)


def ingest_files(
    lake: Lake, files: DataFrame, every: str | None = None, encoding: str = LATIN_1
) -> list[StreamingQuery]:
    """Append each new file's typed records to ``bronze/landed``, partitioned by upload date.

    ``files`` is a stream of file contents or of landing file paths. Both use the batch readers,
    which handle files of any size, compressed or not. Files with an invalid header are reported in
    ``reports/skipped_landings`` instead. Both tables are partitioned by batch ID, so a micro-batch
    replayed after a crash overwrites its earlier output.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if "content" in batch_df.columns:
            _store_batch(lake, read_table_uploads(batch_df, encoding), batch_id)
        elif uris := [row.file_path for row in batch_df.collect()]:
            _store_batch(
                lake, read_uri_uploads(batch_df.sparkSession, uris, encoding), batch_id
            )

    return [for_each_batch(files, process_batch, lake.checkpoint("landed"), every)]


def _store_batch(lake: Lake, uploads: Uploads, batch_id: int) -> None:
    """Write a micro-batch to both tables, caching the decoded text to avoid rereading the files."""
    slices_df = uploads.slices.persist()
    batch_col = lit(batch_id)
    try:
        cached = Uploads(slices_df.where("records_before = 0"), slices_df)
        bronze_df = to_bronze(
            with_crawl_time(parse_valid_files(cached)), "file_id", rules=lake.rules
        )
        landed_path = lake.path("bronze", "landed")
        skipped_path = lake.path("reports", "skipped_landings")
        replace_partitions(
            bronze_df.withColumn("batch", batch_col), landed_path, [*BY_LOAD, "batch"]
        )
        skipped_df = skipped_files(cached.files).withColumn("batch", batch_col)
        replace_partitions(skipped_df, skipped_path, ["batch"])
    finally:
        slices_df.unpersist()


def read_landed(lake: Lake) -> DataFrame:
    """Read the output of :func:`ingest_files`: the bronze columns plus ``file_id``."""
    return read_parquet(lake.spark, lake.path("bronze", "landed"), _INGESTED_SCHEMA)


def drop_redeliveries(
    lake: Lake, listings: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate the stream, appending each record's first occurrence to ``raw/distinct``.

    The state store holds fingerprints rather than full records. Records are deduplicated locally
    before the shuffle, so a heavily duplicated record does not cause skew.
    """
    columns = schema.TEXT_COLUMNS
    keyed_df = listings.select(*columns, fingerprint(columns).alias("fingerprint"))
    deduped_df = (
        deduplicate_within_batches(keyed_df, "fingerprint")
        .dropDuplicates(["fingerprint"])
        .drop("fingerprint")
    )
    return [
        append_to(
            deduped_df, lake.path("raw", "distinct"), lake.checkpoint("distinct"), every
        )
    ]


def read_distinct(lake: Lake) -> DataFrame:
    """Read the output of :func:`drop_redeliveries`."""
    return read_parquet(lake.spark, lake.path("raw", "distinct"), schema.LISTING_TEXT)

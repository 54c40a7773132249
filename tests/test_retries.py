"""Test that retrying partially completed tasks does not change results."""

from pyspark import TaskContext

from hemline.jobs import layers
from hemline.jobs.upsert import merge_uploads
from hemline.lake import Lake
from hemline.matching.images import image_groups
from hemline.runtime import materialize
from hemline.sources.tables import bronze_listings, raw_listings
from tests.compare import assert_same_rows
from tests.handmade import utc


def inject_first_attempt_failure(df):
    """Return the same rows, but fail each task's first attempt after it yields its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)


def test_retried_writes_store_each_row_exactly_once(spark, odd_dir, tmp_path):
    bronze_df = bronze_listings(spark, odd_dir)
    raw_df = raw_listings(spark, odd_dir)
    baseline_lake, retry_lake = (
        Lake(spark, str(tmp_path / name)) for name in ("calm", "troubled")
    )
    layers.import_bronze(baseline_lake, bronze_df)
    assert_same_rows(
        layers.import_bronze(retry_lake, inject_first_attempt_failure(bronze_df)),
        bronze_df,
    )
    run_ts = utc(2024, 3, 11)
    merged_df = merge_uploads(retry_lake, inject_first_attempt_failure(raw_df), run_ts)
    assert_same_rows(merged_df, merge_uploads(baseline_lake, raw_df, run_ts))


def test_image_groups_are_unchanged_after_retries(spark, odd_dir):
    bronze_df = bronze_listings(spark, odd_dir)
    assert_same_rows(
        image_groups(inject_first_attempt_failure(bronze_df)), image_groups(bronze_df)
    )


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark, tmp_path):
    source = tmp_path / "source.txt"
    source.write_text("before")
    df = materialize(spark.read.text(str(source)))
    source.write_text("behind")
    assert df.collect() == [("before",)]
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()

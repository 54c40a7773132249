"""Test the physical plan properties that determine job performance at scale."""

import gzip
import re

import pytest
from pyspark.sql.functions import expr

from hemline.history import products
from hemline.ingest.raw import RawSource
from hemline.jobs.layers import import_bronze
from hemline.operators.dedupe import deduplicate_within_batches
from hemline.plans import bronze, gold
from hemline.plans.loads import loaded_on
from hemline.plans.silver import enrich
from hemline.quality import raw_audits
from hemline.quality.checks import BRONZE_CHECKS
from hemline.reports import queries as reports
from hemline.sources.tables import bronze_listings, raw_listings
from tests.compare import physical_plan, count_shuffles
from tests.handmade import bronze_frame, csv_bytes, day, make_listing, loaded


def get_scanned_columns(df) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", physical_plan(df))
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def test_top_brands_prunes_columns_pushes_down_filter_and_avoids_full_sort(
    spark, odd_dir
):
    top_brands = reports.top_brands_by_products(spark, odd_dir)
    assert (
        get_scanned_columns(top_brands) == [{"brand"}]
        and count_shuffles(top_brands) == 1
    )
    plan = physical_plan(top_brands)
    assert (
        "PushedFilters: [IsNotNull(brand)]" in plan and "TakeOrderedAndProject" in plan
    )


@pytest.mark.parametrize("form", ["csv", "packed"])
def test_bronze_load_shuffles_once_after_partial_aggregation(
    spark, odd_dir, tmp_path, form
):
    (tmp_path / "plain.csv").write_bytes(csv_bytes([make_listing("A")]))
    (tmp_path / "zipped.csv.gz").write_bytes(
        gzip.compress(csv_bytes([make_listing("B")]))
    )
    source = RawSource(
        str(tmp_path) if form == "csv" else f"{odd_dir}/raw_files.parquet", form
    )
    bronze_df = bronze.single_load(source.read(spark).listings, day(1))
    assert all(source.location in file for file in bronze_df.inputFiles())
    assert count_shuffles(bronze_df) == 1
    assert "partial_max" in physical_plan(bronze_df).partition("Exchange ")[2]


def test_silver_has_no_shuffles_or_python_udfs(spark, odd_dir):
    silver_df = enrich(bronze_listings(spark, odd_dir))
    assert count_shuffles(silver_df) == 0 and "Python" not in physical_plan(silver_df)


def test_all_checks_share_one_scan_of_four_columns(spark, odd_dir):
    checked_columns = {
        "pid",
        "actual_price_num",
        "selling_price_num",
        "average_rating_num",
    }
    assert get_scanned_columns(
        BRONZE_CHECKS.results(bronze_listings(spark, odd_dir))
    ) == [checked_columns]


def test_single_load_totals_use_partition_pruning(lake):
    bronze_df = import_bronze(
        lake, bronze_frame(lake.spark, [loaded("A", 1), loaded("A", 2)])
    )
    totals = gold.subtotals(enrich(bronze_df), gold.LOAD_TOTAL_KEYS).where(
        loaded_on([day(2)])
    )
    assert re.search(r"PartitionFilters: \[[^]]*2024-03-02", physical_plan(totals))
    assert totals.schema.simpleString() == gold.LOAD_TOTALS.simpleString()


@pytest.mark.parametrize(
    "history",
    [products.price_versions, products.stock_outs, products.inflated_discounts],
)
def test_product_history_shuffles_once(spark, odd_dir, history):
    assert count_shuffles(history(bronze_listings(spark, odd_dir))) == 1


@pytest.mark.parametrize(
    "audit",
    [
        raw_audits.column_profile,
        raw_audits.parse_failures,
        raw_audits.misread_prices,
        raw_audits.repeated_products,
        raw_audits.crawl_lags,
    ],
)
def test_raw_audits_scan_once_and_aggregate_before_shuffle(spark, odd_dir, audit):
    plan = physical_plan(audit(raw_listings(spark, odd_dir)))
    assert plan.count("FileScan") == 1 and "partial_" in plan.rpartition("Exchange ")[2]


def test_batch_deduplication_reduces_skewed_key_without_shuffle(spark):
    df = spark.range(0, 60_000, numPartitions=2).select(
        expr("IF(id % 3 = 0, 0, id) AS key")
    )
    deduped_df = deduplicate_within_batches(df, "key")
    assert count_shuffles(deduped_df) == 0 and deduped_df.where("key = 0").count() < 10
    assert deduped_df.distinct().count() == 40_001

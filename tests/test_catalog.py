"""Test catalog registration and crawling of the lake's layers."""

import os

import pytest

from hemline.catalog.buckets import write_bucketed_by_product
from hemline.catalog.crawler import crawl_lake, crawl_parquet
from hemline.catalog.ddl import use_database
from hemline.catalog.layers import profile_layers, register_layers, scratch_database
from hemline.history.products import lifecycles
from hemline.jobs.layers import build_gold, build_silver, import_bronze
from hemline.lake import BY_LOAD, Lake
from hemline.plans.silver import get_current_products
from hemline.sources.sinks import replace_csv, replace_partitions
from hemline.sources.tables import raw_listings
from tests.compare import assert_same_rows, data_files, records, count_shuffles
from tests.handmade import bronze_frame, day, loaded


@pytest.fixture
def lake(spark, tmp_path):
    """Return a lake whose path needs quoting in SQL."""
    return Lake(spark, str(tmp_path / "the shop's lake"))


def build(lake, *rows):
    import_bronze(lake, bronze_frame(lake.spark, rows))
    build_silver(lake)
    build_gold(lake)


def test_registered_layers_are_queryable_by_name(spark, lake, odd_dir):
    database = scratch_database()
    raw_csv = lake.path("raw")
    raw_df = raw_listings(spark, odd_dir).drop("upload_date")
    replace_csv(raw_df, raw_csv)
    build(
        lake,
        loaded("A", 1, discount="20% off"),
        loaded("B", 1, discount="Up to 25 % OFF"),
    )
    register_layers(lake, database, raw_csv)

    assert spark.catalog.currentDatabase() == database
    assert_same_rows(spark.table("raw"), raw_df.replace("", None))
    assert spark.sql("SELECT avg(discount) FROM silver").first()[0] == 22.5
    assert spark.table("gold").first().asDict() == {
        "brand": "acme",
        "total_products": 2,
        "avg_discount": 0.2,
        "avg_rating": 4.0,
        "avg_price": 800.0,
        "last_ingestion": day(1),
    }

    profile = records(profile_layers(spark, database))
    files = data_files(lake.root)
    register_layers(lake, database, raw_csv)
    assert_same_rows(profile_layers(spark, database), profile)
    assert data_files(lake.root) == files

    build(lake, loaded("A", 2))
    register_layers(lake, database, raw_csv)
    assert [spark.table(name).count() for name in ("bronze", "silver")] == [3, 3]
    assert spark.table("gold").first().last_ingestion == day(2)


def test_registration_resolves_relative_lake_path(spark, tmp_path):
    lake = Lake(spark, os.path.relpath(tmp_path))
    build(lake, loaded("A", 1))
    register_layers(lake, scratch_database())
    assert [spark.table(name).count() for name in ("bronze", "silver", "gold")] == [
        1,
        1,
        1,
    ]
    assert {
        spark.table(name).count() for name in crawl_lake(lake, scratch_database())
    } == {1}


def test_recrawl_adds_partitions_and_columns(spark, lake):
    use_database(spark, scratch_database(), lake.path("catalog"))
    replace_partitions(bronze_frame(spark, []), lake.bronze, BY_LOAD)
    assert not crawl_parquet(spark, "layer", lake.bronze)

    replace_partitions(
        bronze_frame(spark, [loaded("A", 1)]).drop("seller"), lake.bronze, BY_LOAD
    )
    assert crawl_parquet(spark, "layer", lake.bronze)
    assert dict(spark.table("layer").dtypes)["ingestion_date"] == "date"
    assert (
        spark.table("layer").count() == 1
        and "seller" not in spark.table("layer").columns
    )
    initial_files = data_files(lake.bronze)

    replace_partitions(
        bronze_frame(spark, [loaded("A", 2, seller="Mart")]), lake.bronze, BY_LOAD
    )
    for _ in range(2):
        crawl_parquet(spark, "layer", lake.bronze)
        sellers_df = spark.table("layer").select("ingestion_date", "seller")
        assert_same_rows(sellers_df, [(day(1), None), (day(2), "Mart")])
    assert initial_files.items() <= data_files(lake.bronze).items()


def test_crawl_lake_registers_all_tables(spark, lake):
    build(lake, loaded("A", 1))
    tables = crawl_lake(lake, scratch_database())
    assert {table: spark.table(table).count() for table in tables} == {
        "bronze_listings": 1,
        "silver_listings": 1,
        "gold_brand_summary": 1,
        "gold_category_summary": 1,
        "gold_brand_category_summary": 1,
    }


def test_bucketed_silver_avoids_shuffle_in_product_queries(lake):
    database = scratch_database()
    for load_day, num_buckets in {1: 2, 2: 3}.items():
        build(lake, *(loaded(f"P{i}", load_day) for i in range(20)))
        bucketed_df = write_bucketed_by_product(
            lake, lake.read_silver(), database, num_buckets
        )
    assert len(data_files(lake.path("silver", "by_product"))) == 3
    assert_same_rows(bucketed_df, lake.read_silver())
    assert (
        count_shuffles(lifecycles(bucketed_df))
        == count_shuffles(get_current_products(bucketed_df, "title"))
        == 0
    )

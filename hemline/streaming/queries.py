"""Run each streaming job until it has processed all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hemline import schema
from hemline.lake import create_scratch_lake
from hemline.sources.tables import table_path
from hemline.streaming import ingest, layers, monitors
from hemline.streaming.sinks import await_all
from hemline.streaming.sources import read_parquet_stream


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "raw_listings"), schema.RAW_LISTINGS
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each uploaded CSV file exactly once and return the stored records."""
    lake = create_scratch_lake(spark)
    files_df = read_parquet_stream(
        spark, table_path(data_dir, "raw_files"), schema.RAW_FILES
    )
    await_all(ingest.ingest_files(lake, files_df))
    columns = [
        "file_id",
        "ingestion_date",
        "pid",
        "brand",
        "selling_price_num",
        "crawled_ts",
    ]
    return ingest.read_landed(lake).select(*columns)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate crawled records, regardless of how often or how late they are redelivered."""
    lake = create_scratch_lake(spark)
    await_all(ingest.drop_redeliveries(lake, _raw_stream(spark, data_dir)))
    return ingest.read_distinct(lake).select(
        "_id", "pid", "crawled_at", "seller", "selling_price"
    )


def stream_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest record from the raw stream and return the resulting table."""
    lake = create_scratch_lake(spark)
    await_all(layers.track_latest_listings(lake, _raw_stream(spark, data_dir)))
    columns = [
        "pid",
        "_id",
        "seller",
        "selling_price_num",
        "out_of_stock_bool",
        "crawled_ts",
    ]
    return (
        layers.latest_listings(lake)
        .read()
        .selectExpr(*columns, "ingestion_date AS upload_date")
    )


def stream_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update silver and the brand-by-category mart from the bronze stream and return the mart."""
    lake = create_scratch_lake(spark)
    bronze_df = read_parquet_stream(
        spark, table_path(data_dir, "bronze_listings"), schema.BRONZE
    )
    await_all(layers.refine_bronze(lake, bronze_df))
    return layers.live_mart(lake).read().drop("etl_updated_ts")


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of data quality violations in the raw stream per crawl hour."""
    lake = create_scratch_lake(spark)
    await_all(monitors.monitor_quality(lake, _raw_stream(spark, data_dir)))
    return monitors.hourly_quality(lake).read()


def stream_price_drop_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products in the raw stream whose latest price is at least 20% below their peak."""
    lake = create_scratch_lake(spark)
    await_all(monitors.watch_prices(lake, _raw_stream(spark, data_dir)))
    return monitors.price_drops(lake).read()

"""Entry points that run the catalog jobs against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hemline.catalog.crawler import crawl_raw
from hemline.catalog.landing import profile_categories, register_landing
from hemline.catalog.layers import profile_layers, register_layers, scratch_database
from hemline.ingest.raw import RawSource
from hemline.jobs.layers import build_gold, build_silver, import_bronze
from hemline.lake import create_scratch_lake
from hemline.runtime import run_concurrently, scratch_folder
from hemline.sources.sinks import replace_csv
from hemline.sources.tables import bronze_listings, raw_files, raw_listings, table_path
from hemline.sources.uploads import read_table_uploads


def register_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register all four layers, then profile each one through the catalog."""
    lake = create_scratch_lake(spark)
    database = scratch_database()
    raw_csv = lake.path("raw", "listings")

    def write_processed_layers() -> None:
        import_bronze(lake, bronze_listings(spark, data_dir))
        build_silver(lake)
        build_gold(lake)

    run_concurrently(
        spark,
        write_processed_layers,
        lambda: replace_csv(raw_listings(spark, data_dir).drop("upload_date"), raw_csv),
    )
    register_layers(lake, database, raw_csv)
    return profile_layers(spark, database)


def discover_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save the column names, coverage and types of the uploaded files."""
    return crawl_raw(
        create_scratch_lake(spark), read_table_uploads(raw_files(spark, data_dir))
    )


def register_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the uploaded files in place as a view, then profile it by category."""
    raw_source = RawSource(table_path(data_dir, "raw_files"), "packed")
    view = register_landing(
        spark, raw_source, scratch_database(), scratch_folder(spark, "catalog")
    )
    return profile_categories(spark.table(view))

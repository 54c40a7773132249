"""Entry points for running the history jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hemline.catalog.buckets import write_bucketed_by_product
from hemline.catalog.layers import scratch_database
from hemline.history import products, trends
from hemline.lake import create_lake_with_external_bronze
from hemline.plans.silver import enrich
from hemline.sources.tables import bronze_listings


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed in each bronze load."""
    return products.change_feed(bronze_listings(spark, data_dir))


def price_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's price history as SCD Type 2 versions with validity dates."""
    return products.build_price_history(
        create_lake_with_external_bronze(spark, data_dir)
    )


def stock_out_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's out-of-stock periods and the time taken to restock."""
    return products.stock_outs(bronze_listings(spark, data_dir))


def brand_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's product count and average price across loads."""
    return trends.brand_trend(enrich(bronze_listings(spark, data_dir)))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like price index per category."""
    return trends.price_index(enrich(bronze_listings(spark, data_dir)))


def list_price_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discounts that increased only because the list price was raised."""
    return products.inflated_discounts(bronze_listings(spark, data_dir))


def product_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog retention for the cohort of products first seen in each load."""
    return trends.cohort_retention(bronze_listings(spark, data_dir))


def product_lifecycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver bucketed by product and summarize each product's history from that table."""
    lake = create_lake_with_external_bronze(spark, data_dir)
    bucketed_silver = write_bucketed_by_product(
        lake, enrich(lake.read_bronze()), scratch_database()
    )
    return products.lifecycles(bucketed_silver)

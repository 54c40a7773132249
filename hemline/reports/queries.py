"""Entry points that run the reports against the tables in a data directory.

Silver is computed as a view over the bronze table, so each report reads only the columns it uses.
"""

from pyspark.sql import DataFrame, SparkSession

from hemline.catalog.layers import GOLD_VIEW_COLUMNS
from hemline.jobs.layers import write_marts
from hemline.lake import create_scratch_lake
from hemline.plans import gold
from hemline.plans.silver import enrich
from hemline.reports import assortment, pricing, sketches, standard
from hemline.runtime import scratch_folder
from hemline.sources.tables import bronze_listings, raw_listings


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(bronze_listings(spark, data_dir))


def _write_mart(spark: SparkSession, data_dir: str, mart: gold.Mart) -> DataFrame:
    totals = gold.subtotals(_build_silver(spark, data_dir), mart.keys)
    return write_marts(create_scratch_lake(spark), totals, [mart])[mart.name]


def top_brands_by_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 brands by listing count."""
    return standard.largest_brands(_build_silver(spark, data_dir))


def top_brands_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 brands by average selling price."""
    return standard.dearest_brands(_build_silver(spark, data_dir))


def avg_discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average advertised discount and selling price per category."""
    return standard.category_discounts(_build_silver(spark, data_dir))


def price_vs_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average prices and advertised discount per category and brand."""
    return standard.price_discount_points(_build_silver(spark, data_dir))


def out_of_stock_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of out-of-stock listings per category."""
    return standard.stock_out_rates(_build_silver(spark, data_dir))


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 brands by rating from the materialized brand summary."""
    summary = _write_mart(spark, data_dir, gold.BRAND_SUMMARY)
    return standard.best_rated_brands(summary.selectExpr(*GOLD_VIEW_COLUMNS))


def product_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts per category from the materialized brand-category mart."""
    return standard.category_sizes(
        _write_mart(spark, data_dir, gold.BRAND_CATEGORY_SUMMARY)
    )


def top_brands_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 brands by product count in each category of the current catalogue."""
    return assortment.leading_brands(_build_silver(spark, data_dir))


def merge_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all attributes of each bronze row, including those missing from ``details_map``."""
    return assortment.product_attributes(bronze_listings(spark, data_dir))


def attribute_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent values of each product attribute per category."""
    return assortment.facets(_build_silver(spark, data_dir))


def attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rate of each product attribute per category."""
    return assortment.attribute_shares(_build_silver(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assortment, rating, availability and price competition metrics for each seller."""
    return assortment.seller_scores(_build_silver(spark, data_dir))


def price_discount_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between discount ratio and list price per category."""
    return pricing.discount_against_price(_build_silver(spark, data_dir))


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate selling price percentiles per category."""
    return pricing.price_percentiles(_build_silver(spark, data_dir))


def approx_catalogue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product, brand and seller counts, per upload date and cumulatively."""
    listings = raw_listings(spark, data_dir)
    sketch_path = scratch_folder(spark, "sketches")
    return sketches.estimate_catalogue_growth(
        sketches.store_daily_sketches(listings, sketch_path)
    )


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products, brands and sellers that appear in at least 1% of raw listings."""
    return sketches.dominant_values(raw_listings(spark, data_dir))

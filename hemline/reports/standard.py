"""The seven standard catalogue reports.

Silver-based reports group by the raw brand and category values and count a product once per load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, desc_nulls_last, isnotnull

from hemline.functions.measures import comparable, percent_true, round_to_two_decimals
from hemline.operators.ranking import top_n


def largest_brands(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the top brands by listing count."""
    branded_listings = silver.where(isnotnull("brand"))
    brand_counts = branded_listings.groupBy("brand").agg(
        F.count("*").alias("total_products")
    )
    return top_n(brand_counts, "total_products", "brand", count)


def dearest_brands(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the top brands by average selling price. Null brands are ranked as one group."""
    avg_prices = silver.groupBy("brand").agg(
        avg("selling_price_num").alias("avg_price")
    )
    return top_n(avg_prices, comparable("avg_price"), "brand", count)


def category_discounts(silver: DataFrame) -> DataFrame:
    """Return average advertised discount and selling price per category, highest discount first."""
    averages = silver.groupBy("category").agg(
        round_to_two_decimals(avg("discount_num")).alias("avg_discount"),
        round_to_two_decimals(avg("selling_price_num")).alias("avg_selling_price"),
    )
    return averages.orderBy(desc_nulls_last("avg_discount"), "category")


def price_discount_points(silver: DataFrame) -> DataFrame:
    """Return average prices and advertised discount per category and brand, for a scatter plot."""
    return silver.groupBy("category", "brand").agg(
        avg("actual_price_num").alias("avg_actual"),
        avg("selling_price_num").alias("avg_selling"),
        round_to_two_decimals(avg("discount_num")).alias("avg_discount"),
    )


def stock_out_rates(silver: DataFrame) -> DataFrame:
    """Return the percentage of out-of-stock listings per category, highest first."""
    rate = percent_true("out_of_stock_bool").alias("out_of_stock_rate")
    rates = silver.groupBy("category").agg(rate)
    return rates.orderBy(desc("out_of_stock_rate"), "category")


def best_rated_brands(gold: DataFrame, count: int = 15) -> DataFrame:
    """Return the top-rated rows of the brand summary, which must use its catalog column names."""
    return top_n(gold.drop("last_ingestion"), comparable("avg_rating"), "brand", count)


def category_sizes(brand_category_summary: DataFrame) -> DataFrame:
    """Roll up the gold brand-category mart to listing counts per category, largest first."""
    category_counts = brand_category_summary.groupBy("category_norm").agg(
        F.sum("total_products").alias("total_products")
    )
    return category_counts.orderBy(desc("total_products"), "category_norm")

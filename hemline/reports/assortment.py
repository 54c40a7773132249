"""Assortment reports on brands, product attributes and sellers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    map_entries,
    trim,
    try_divide,
    when,
)

from hemline.functions.details import parse_first_details, parse_merged_details
from hemline.functions.text import normalize_column
from hemline.operators.joins import null_safe_join, lookup_join
from hemline.operators.ranking import top_n_per_group
from hemline.plans.silver import get_current_products
from hemline.runtime import materialize


def leading_brands(silver: DataFrame, count: int = 5) -> DataFrame:
    """Return each category's top brands by current product count, with their category share."""
    brand_counts = (
        get_current_products(silver, "category_norm", "brand_norm")
        .groupBy("category_norm", "brand_norm")
        .agg(F.count("*").alias("product_count"))
    )
    totals = brand_counts.groupBy("category_norm").agg(
        F.sum("product_count").alias("category_products")
    )
    scored = brand_counts.withColumn(
        "score", expr("IF(brand_norm <> '', product_count, NULL)")
    )
    ranked = top_n_per_group(
        scored, ["category_norm"], "score", "brand_norm", count, "brand_rank"
    )
    share = (col("product_count") / col("category_products")).alias("share")
    return null_safe_join(
        ranked.where("score IS NOT NULL"), totals, ["category_norm"]
    ).select("category_norm", "brand_rank", "brand_norm", "product_count", share)


def product_attributes(listings: DataFrame) -> DataFrame:
    """Explode all objects in ``product_details`` into one row per listing and attribute."""
    entries = inline(parse_merged_details("product_details")).alias(
        "attribute", "attribute_value"
    )
    return listings.select("pid", "ingestion_date", entries)


def facets(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent values per category and attribute in the current catalogue."""
    products = get_current_products(
        silver, "category_norm", "selling_price_num", "product_details"
    )
    entries = inline(parse_merged_details("product_details")).alias(
        "attribute", "value"
    )
    value_stats = (
        products.select("category_norm", "selling_price_num", entries)
        .where(trim("value") != "")
        .groupBy("category_norm", "attribute", normalize_column("value"))
        .agg(
            F.count("*").alias("product_count"),
            avg("selling_price_num").alias("avg_selling_price"),
        )
    )
    facet_keys = ["category_norm", "attribute"]
    ranked = top_n_per_group(
        value_stats, facet_keys, "product_count", "value_norm", count, "value_rank"
    )
    return ranked.select(
        *facet_keys, "value_rank", "value_norm", "product_count", "avg_selling_price"
    )


def attribute_shares(silver: DataFrame) -> DataFrame:
    """Return the count and ``share`` of current products with each attribute, per category.

    Null and blank values count as missing. ``in_first_object`` counts the products that also have
    the attribute in their first details object, which the standard attribute map is built from.
    """

    def get_populated_keys(entries: Column) -> Column:
        return F.filter(entries, lambda entry: trim(entry["value"]) != "")["key"]

    products = get_current_products(silver, "category_norm", "product_details")
    all_keys = coalesce(
        get_populated_keys(parse_merged_details("product_details")), array()
    )
    first_object_keys = get_populated_keys(
        map_entries(parse_first_details("product_details"))
    )
    # Also count each product under a null attribute to get category totals in the same aggregation.
    attributes = products.select(
        "category_norm", first_object_keys.alias("in_first"), all_keys.alias("named")
    )
    counts = materialize(
        attributes.withColumn(
            "attribute", explode(array_append("named", expr("string(NULL)")))
        )
        .groupBy("category_norm", "attribute")
        .agg(
            F.count("*").alias("product_count"),
            count_if(array_contains("in_first", col("attribute"))).alias(
                "in_first_object"
            ),
        )
    )
    totals = counts.where("attribute IS NULL").selectExpr(
        "category_norm", "product_count AS size"
    )
    shares = lookup_join(
        counts.where("attribute IS NOT NULL"), totals, ["category_norm"]
    )
    return shares.withColumn("share", col("product_count") / col("size")).drop("size")


def seller_scores(silver: DataFrame) -> DataFrame:
    """Return assortment, rating, availability and price competition metrics for each seller.

    Each offer is compared with the product's minimum price, avoiding a self-join. A product has at
    most one seller per load, so one shuffle by pid serves both the aggregation and the window.
    """
    price = col("selling_price_num")
    offers = (
        silver.select(
            "pid",
            normalize_column("seller"),
            price,
            "average_rating_num",
            "out_of_stock_bool",
        )
        .repartition("pid")
        .groupBy("pid", "seller_norm")
        .agg(
            F.count("*").alias("listings"),
            F.sum("average_rating_num").alias("rating_sum"),
            F.count("average_rating_num").alias("rated"),
            count_if("out_of_stock_bool").alias("sold_out"),
            F.min(when(isnotnull("pid") & (price > 0), price)).alias("best_price"),
        )
    )
    product_window = Window.partitionBy("pid")
    flagged_offers = offers.withColumns(
        {
            "contested": isnotnull("best_price")
            & (F.count("best_price").over(product_window) > 1),
            "undercut": col("best_price") > F.min("best_price").over(product_window),
        }
    )
    return flagged_offers.groupBy("seller_norm").agg(
        F.sum("listings").alias("listing_count"),
        F.count("pid").alias("product_count"),
        try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
        (F.sum("sold_out") * 100.0 / F.sum("listings")).alias("out_of_stock_rate"),
        count_if("contested").alias("contested_products"),
        count_if("undercut").alias("undercut_products"),
    )

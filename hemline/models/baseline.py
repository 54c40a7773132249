"""Baseline price per sub-category, sigma-clipped so that misparsed prices do not distort it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    ln,
    stddev_samp,
)

from hemline.functions.text import normalize_column
from hemline.operators.joins import lookup_join
from hemline.plans.silver import get_current_products
from hemline.runtime import materialize

_GROUP_COLUMN = "sub_category_norm"


def price_baselines(loads: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the geometric mean, min and max of current prices per sub-category, excluding outliers.

    Each iteration drops prices whose logarithm is more than ``sigmas`` standard deviations from the
    mean of those remaining, until none are dropped. The inliers always form an interval, so the
    state between iterations is only one row per sub-category.
    """
    products = get_current_products(
        loads, normalize_column("sub_category"), "selling_price_num"
    )
    prices = materialize(
        products.where("selling_price_num > 0").selectExpr(
            _GROUP_COLUMN, "selling_price_num AS price"
        )
    )
    stats = materialize(_compute_price_stats(prices, count("*")))
    distance = F.abs(ln("price") - col("mean"))
    is_inlier = expr("price BETWEEN min_price AND max_price") & (
        expr("min_price = max_price") | (distance <= sigmas * col("deviation"))
    )
    price_bounds = explode(array("min_price", "max_price")).alias("price")
    while not stats.select("*", price_bounds).where(~is_inlier).isEmpty():
        inliers = lookup_join(prices, stats, [_GROUP_COLUMN]).where(is_inlier)
        stats = materialize(_compute_price_stats(inliers, F.max("product_count")))
    baseline = exp("mean").alias("baseline_price")
    return stats.select(
        _GROUP_COLUMN, "product_count", "kept_count", baseline, "min_price", "max_price"
    )


def _compute_price_stats(prices: DataFrame, product_count: Column) -> DataFrame:
    return prices.groupBy(_GROUP_COLUMN).agg(
        product_count.alias("product_count"),
        count("*").alias("kept_count"),
        avg(ln("price")).alias("mean"),
        stddev_samp(ln("price")).alias("deviation"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )

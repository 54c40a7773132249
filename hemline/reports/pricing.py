"""Reports on price distributions and the correlation between price and discount."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    arrays_zip,
    avg,
    count,
    covar_pop,
    inline,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error is 1 / accuracy, or 0.1 percentage points.
_PERCENTILE_ACCURACY = 1_000


def discount_against_price(silver: DataFrame) -> DataFrame:
    """Return the Pearson correlation and least-squares fit of discount on list price per category.

    The correlation, slope and intercept are null if either variable is constant.
    """
    x, y = "actual_price_num", "discount_ratio"
    priced_listings = silver.where(f"{x} > 0 AND selling_price_num IS NOT NULL")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    slope = try_divide(covar_pop(x, y), var_pop(x))
    return priced_listings.groupBy("category_norm").agg(
        count("*").alias("pair_count"),
        when(has_variance, correlation).alias("correlation"),
        when(has_variance, slope).alias("slope"),
        when(has_variance, avg(y) - slope * avg(x)).alias("intercept"),
    )


def price_percentiles(
    silver: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate selling price percentiles per category, using mergeable sketches to avoid a sort."""
    fractions = [percentile / 100 for percentile in percentiles]
    prices = approx_percentile("selling_price_num", fractions, _PERCENTILE_ACCURACY)
    summaries = (
        silver.where("selling_price_num IS NOT NULL")
        .groupBy("category_norm")
        .agg(count("*").alias("price_count"), prices.alias("prices"))
    )
    points = inline(arrays_zip(lit(list(percentiles)), "prices")).alias("pct", "price")
    return summaries.select("*", points).select(
        "category_norm", "pct", "price_count", "price"
    )

"""Audits for incorrect prices that still pass the quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, try_divide, when

from hemline.functions.measures import comparable
from hemline.functions.parsing import strict_number
from hemline.functions.text import normalize_column
from hemline.operators.columns import prevent_filter_pushdown
from hemline.operators.joins import lookup_join
from hemline.operators.medians import exact_median
from hemline.runtime import materialize


def misleading_discounts(silver: DataFrame, allowed_gap: float = 1.0) -> DataFrame:
    """Return listings whose advertised discount is off by over ``allowed_gap`` percentage points."""
    discount_amount = col("actual_price_num") - col("selling_price_num")
    discounts = silver.select(
        "pid",
        "ingestion_date",
        "seller",
        prevent_filter_pushdown(col("discount_num")).alias("label_percent"),
        try_divide(100 * discount_amount, "actual_price_num").alias("price_percent"),
    )
    gaps = discounts.withColumn("gap", col("label_percent") - col("price_percent"))
    return gaps.where(comparable(F.abs("gap")) > allowed_gap)


def outlying_prices(silver: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return listings priced more than ``factor`` times above or below their sub-category median."""
    keys = ["category_norm", "sub_category_norm"]
    prices = silver.where("selling_price_num > 0").select(
        "pid",
        "ingestion_date",
        "category_norm",
        normalize_column("sub_category"),
        "selling_price_num",
    )
    medians = materialize(
        exact_median(prices, keys, "selling_price_num", "median_price")
    )
    price = col("selling_price_num")
    median = col("median_price")
    direction = when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    return (
        lookup_join(prices, medians, keys)
        .withColumn("side", direction)
        .where("side IS NOT NULL")
    )


def misreading_impact(silver: DataFrame) -> DataFrame:
    """Count the selling prices that strict parsing changes and compare the means, per category.

    Use this to preview the effect of the ``strict_numbers`` rule on the marts before enabling it.
    """
    prices = silver.withColumn("strict_price", strict_number("selling_price"))
    return prices.groupBy("category_norm").agg(
        count("*").alias("total_products"),
        count_if(expr("selling_price_num IS DISTINCT FROM strict_price")).alias(
            "misread_rows"
        ),
        avg("selling_price_num").alias("avg_stored_price"),
        avg("strict_price").alias("avg_strict_price"),
    )

"""Time series per brand, category and cohort. Window partitions have at most one row per load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    isnotnull,
    lag,
    lit,
    ln,
    try_divide,
    unix_date,
    when,
)

from hemline.plans.loads import (
    build_load_calendar,
    load_order_window,
    product_history_window,
)
from hemline.runtime import materialize

_DAYS_PER_WEEK = 7


def brand_trend(silver: DataFrame) -> DataFrame:
    """Compute product count, count change, mean price and 7-day rolling mean per brand and load."""
    load_totals = silver.groupBy("brand_norm", "ingestion_date").agg(
        count("*").alias("total_products"),
        F.sum("selling_price_num").alias("price_sum"),
        count("selling_price_num").alias("priced"),
    )
    brand_window = Window.partitionBy("brand_norm").orderBy(unix_date("ingestion_date"))
    week_window = brand_window.rangeBetween(1 - _DAYS_PER_WEEK, Window.currentRow)
    rolling_mean = try_divide(
        F.sum("price_sum").over(week_window), F.sum("priced").over(week_window)
    )
    return load_totals.select(
        "brand_norm",
        "ingestion_date",
        "total_products",
        try_divide("price_sum", "priced").alias("avg_selling_price"),
        (col("total_products") - lag("total_products").over(brand_window)).alias(
            "product_change"
        ),
        rolling_mean.alias("avg_price_7d"),
    )


def price_index(silver: DataFrame, max_jump: float = 5.0) -> DataFrame:
    """Compute a chained Jevons price index per category, starting at 100.

    Each link uses only products priced in two consecutive loads, so additions and removals do not
    affect it. A price change by a factor above ``max_jump`` is treated as a parsing error.
    """
    history_window = product_history_window()
    new_price = col("selling_price_num")
    old_price = col("old_price")
    is_matched = (
        expr("pid IS NOT NULL AND last_seen = previous_date")
        & (new_price > 0)
        & (new_price <= max_jump * old_price)
        & (old_price <= max_jump * new_price)
    )
    log_change = when(is_matched, ln(try_divide(new_price, old_price)))
    links = (
        silver.select("pid", "ingestion_date", "category_norm", new_price)
        .withColumn("old_price", lag(new_price).over(history_window))
        .withColumn("last_seen", lag("ingestion_date").over(history_window))
        .join(build_load_calendar(silver), "ingestion_date")
        .groupBy("category_norm", "ingestion_date")
        .agg(
            count(log_change).alias("matched_products"),
            coalesce(avg(log_change), lit(0.0)).alias("log_link"),
        )
    )
    cumulative_window = Window.partitionBy("category_norm").orderBy("ingestion_date")
    chained_index = 100 * exp(F.sum("log_link").over(cumulative_window))
    return links.withColumns(
        {"link": exp("log_link"), "price_index": chained_index}
    ).drop("log_link")


def cohort_retention(loads: DataFrame) -> DataFrame:
    """Compute product retention per load for each ``first_ingestion`` cohort.

    Each cohort has a row for its first load and every later one, even if no products remain.
    """
    first_ingestion = F.min("ingestion_date").over(Window.partitionBy("pid"))
    cohort_counts = materialize(
        loads.select(
            when(isnotnull("pid"), first_ingestion).alias("first_ingestion"),
            "ingestion_date",
        )
        .groupBy("first_ingestion", "ingestion_date")
        .agg(count("*").alias("product_count"))
    )
    new_product_count = expr("IF(first_ingestion = ingestion_date, product_count, 0)")
    forward_window = load_order_window().rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    date_spine = (
        cohort_counts.groupBy("ingestion_date")
        .agg(F.sum(new_product_count).alias("size"))
        .withColumn("dates", collect_list("ingestion_date").over(forward_window))
        .where("size > 0")
        .selectExpr(
            "ingestion_date AS first_ingestion",
            "explode(dates) AS ingestion_date",
            "size",
        )
    )
    retention = date_spine.join(
        cohort_counts, ["first_ingestion", "ingestion_date"], "left"
    ).fillna(0)
    return retention.withColumn(
        "retained_share", col("product_count") / col("size")
    ).drop("size")

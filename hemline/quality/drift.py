"""Measure data drift between consecutive loads. A sudden change can indicate a broken crawl."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    try_divide,
    when,
)

from hemline.operators.medians import exact_median
from hemline.plans.loads import (
    build_load_calendar,
    load_order_window,
    product_history_window,
)
from hemline.runtime import materialize

_COUNT_COLUMNS = ("row_count", "pids", "retained")


def load_drift(silver: DataFrame) -> DataFrame:
    """Compute each load's row count, median price, size ratio, category shift and pid retention.

    Listings are pre-aggregated once by load, category and price. All metrics are derived from those
    counts and joined at a grain of one row per load.
    """
    counts = materialize(_aggregate_load_counts(silver))
    report = counts.groupBy("ingestion_date").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    medians = exact_median(
        counts, ["ingestion_date"], "price", "median_price", weight="row_count"
    )
    for load_metric in (medians, _category_shift(counts)):
        report = report.join(broadcast(load_metric), "ingestion_date", "left")
    return report.select(
        "ingestion_date",
        "row_count",
        "median_price",
        (col("row_count") / lag("row_count").over(load_order_window())).alias(
            "size_ratio"
        ),
        "category_shift",
        try_divide("retained", lag("pids").over(load_order_window())).alias(
            "retained_share"
        ),
    )


def _aggregate_load_counts(silver: DataFrame) -> DataFrame:
    """Count rows, pids and pids ``retained`` from the previous load, by load, category and price."""
    last_seen = lag("ingestion_date").over(product_history_window())
    price = col("selling_price_num").alias("price")
    return (
        silver.withColumn("last_seen", last_seen)
        .join(build_load_calendar(silver), "ingestion_date")
        .groupBy("ingestion_date", "previous_date", "category_norm", price)
        .agg(
            count("*").alias("row_count"),
            count("pid").alias("pids"),
            count_if(expr("pid IS NOT NULL AND last_seen = previous_date")).alias(
                "retained"
            ),
        )
    )


def _category_shift(counts: DataFrame) -> DataFrame:
    """Compute the total variation distance between consecutive loads' category distributions.

    Only increases in share are summed, since the decreases add up to the same amount.
    """
    category_window = Window.partitionBy("category_norm").orderBy("ingestion_date")
    in_previous_load = lag("ingestion_date").over(category_window) == col(
        "previous_date"
    )
    previous_share = when(
        in_previous_load, lag("share").over(category_window)
    ).otherwise(0.0)
    load_row_count = F.sum("row_count").over(Window.partitionBy("ingestion_date"))
    return (
        counts.groupBy("ingestion_date", "previous_date", "category_norm")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("share", col("row_count") / load_row_count)
        .withColumn("gain", greatest(col("share") - previous_share, lit(0.0)))
        .where("previous_date IS NOT NULL")
        .groupBy("ingestion_date")
        .agg(F.sum("gain").alias("category_shift"))
    )

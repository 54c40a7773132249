"""Monitor the raw stream for hourly data quality violations and price drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from hemline import schema
from hemline.functions.parsing import utc_hour
from hemline.lake import Lake
from hemline.operators.columns import prevent_filter_pushdown
from hemline.plans.bronze import with_crawl_time, with_typed_columns
from hemline.quality.checks import BRONZE_CHECKS
from hemline.sources.keyed_table import KeyedTable
from hemline.streaming.sinks import upsert_into

_HOURLY_QUALITY_SCHEMA = schema.struct_of(
    hour_start=schema.TIMESTAMP,
    **dict.fromkeys(["row_count", *BRONZE_CHECKS.counters], schema.BIGINT),
    passed=schema.BOOLEAN,
)

_PRICE_DROPS_SCHEMA = schema.struct_of(
    pid=schema.STRING,
    peak_price=schema.DOUBLE,
    latest_price=schema.DOUBLE,
    latest_ts=schema.TIMESTAMP,
    drop_ratio=schema.DOUBLE,
)


def hourly_quality(lake: Lake) -> KeyedTable:
    """Return row and violation counts per UTC crawl hour. Missing timestamps group under null."""
    path = lake.path("reports", "hourly_quality")
    return KeyedTable(lake.spark, path, _HOURLY_QUALITY_SCHEMA, ("hour_start",))


def monitor_quality(
    lake: Lake, listings: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Update :func:`hourly_quality` using the bronze layer's data quality checks."""
    hourly_df = (
        with_typed_columns(with_crawl_time(listings), lake.rules)
        .groupBy(utc_hour("crawled_ts").alias("hour_start"))
        .agg(*BRONZE_CHECKS.counts())
        .withColumn("passed", BRONZE_CHECKS.rules_kept())
    )
    return [
        upsert_into(
            hourly_df, hourly_quality(lake), lake.checkpoint("hourly_quality"), every
        )
    ]


def price_drops(lake: Lake) -> KeyedTable:
    """Return the table of products whose latest price is at least 20% below their peak price."""
    return KeyedTable(
        lake.spark, lake.gold("price_drops"), _PRICE_DROPS_SCHEMA, ("pid",)
    )


def watch_prices(
    lake: Lake, listings: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Update :func:`price_drops`, deleting products whose price has recovered.

    The peak and latest prices are both max aggregates, so duplicates and arrival order do not
    affect them. Ties on the latest timestamp resolve to the lowest price.
    """
    observation = struct("crawled_ts", "selling_price_num")
    valid_prices_df = (
        with_typed_columns(with_crawl_time(listings), lake.rules)
        .select("pid", prevent_filter_pushdown(observation).alias("seen"))
        .select("pid", "seen.*")
        .where("pid IS NOT NULL AND crawled_ts IS NOT NULL AND selling_price_num > 0")
    )
    latest = F.max(struct("crawled_ts", (-col("selling_price_num")).alias("negated")))
    price_stats_df = valid_prices_df.groupBy("pid").agg(
        F.max("selling_price_num").alias("peak_price"),
        (-latest["negated"]).alias("latest_price"),
        latest["crawled_ts"].alias("latest_ts"),
    )
    drops_df = price_stats_df.withColumn(
        "drop_ratio", expr("1 - latest_price / peak_price")
    )
    has_recovered = expr("5 * latest_price > 4 * peak_price")
    return [
        upsert_into(
            drops_df,
            price_drops(lake),
            lake.checkpoint("price_drops"),
            every,
            has_recovered,
        )
    ]

"""Incrementally update the latest listings, the silver layer and the brand-by-category mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from hemline import schema
from hemline.lake import BY_LOAD, Lake
from hemline.plans.bronze import to_bronze, get_latest_records
from hemline.plans.gold import BRAND_CATEGORY_SUMMARY, MEANS
from hemline.plans.silver import enrich
from hemline.sources.keyed_table import KeyedTable
from hemline.streaming.sinks import append_to, upsert_into


def latest_listings(lake: Lake) -> KeyedTable:
    """Return the table of each product's latest record (bronze schema), dated by upload date."""
    return KeyedTable(
        lake.spark, lake.path("bronze", "latest"), schema.BRONZE, ("pid",)
    )


def track_latest_listings(
    lake: Lake, listings: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert into :func:`latest_listings`. A late-arriving crawl never overwrites a newer one."""
    latest_df = to_bronze(get_latest_records(listings), rules=lake.rules)
    return [
        upsert_into(latest_df, latest_listings(lake), lake.checkpoint("latest"), every)
    ]


def live_mart(lake: Lake) -> KeyedTable:
    """Return the brand-by-category mart maintained by the streaming job."""
    mart = BRAND_CATEGORY_SUMMARY
    return KeyedTable(
        lake.spark, lake.gold(f"live_{mart.name}"), mart.columns, mart.keys
    )


def refine_bronze(
    lake: Lake, bronze: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Append enriched bronze rows to ``silver/live`` and aggregate them into :func:`live_mart`."""
    mart = BRAND_CATEGORY_SUMMARY
    audit_columns = {"etl_updated_ts": current_timestamp()}
    silver_df = enrich(bronze, rules=lake.rules).withColumns(audit_columns)
    means = (avg(MEANS[name]).alias(name) for name in mart.measures if name in MEANS)
    summary_df = silver_df.groupBy(*mart.keys).agg(
        count("*").alias("total_products"), *means
    )
    mart_df = summary_df.withColumns(audit_columns)
    return [
        append_to(
            silver_df,
            lake.path("silver", "live"),
            lake.checkpoint("silver"),
            every,
            BY_LOAD,
        ),
        upsert_into(mart_df, live_mart(lake), lake.checkpoint("mart"), every),
    ]

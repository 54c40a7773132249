"""Upsert uploads into the silver table of current products."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from hemline import schema
from hemline.lake import Lake
from hemline.plans.bronze import to_bronze, get_latest_records
from hemline.plans.silver import enrich, build_latest_snapshot
from hemline.sources.keyed_table import KeyedTable


def get_current_silver_table(lake: Lake) -> KeyedTable:
    """Return the silver table keyed by product. ``merge_action`` records each row's last change."""
    table_schema = schema.struct_of(schema.SILVER, merge_action=schema.STRING)
    return KeyedTable(
        lake.spark, lake.path("silver", "current"), table_schema, ("pid",)
    )


def merge_uploads(
    lake: Lake, listings: DataFrame, run_ts: datetime | None = None
) -> DataFrame:
    """Insert new products, update only those with a later crawl time, and return the table.

    The first merge initialises the table from bronze. Only the key and the crawl time of existing
    rows are read, and only changed rows are parsed and written.
    """
    table = get_current_silver_table(lake)
    if not table.versions():
        snapshot = build_latest_snapshot(lake.read_bronze(), run_ts, lake.rules)
        table.replace(
            snapshot.withColumn("merge_action", lit(None).cast("string")), version=0
        )
    existing_df = table.read().selectExpr(
        "pid", "crawled_ts AS stored_ts", "'updated' AS merge_action"
    )
    is_new = isnull("merge_action")
    is_later = coalesce(col("crawled_ts") > col("stored_ts"), isnotnull("crawled_ts"))
    changes = (
        get_latest_records(listings)
        .join(existing_df, "pid", "left")
        .where(is_new | is_later)
        .fillna({"merge_action": "inserted"})
    )
    enriched_changes = enrich(
        to_bronze(changes, "merge_action", rules=lake.rules), run_ts, lake.rules
    )
    table.upsert(enriched_changes, table.next_version())
    return table.read()

"""Register the lake's tables and views with their declared schemas."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from hemline import schema
from hemline.catalog.ddl import (
    create_external_table,
    create_view,
    identifier,
    use_database,
)
from hemline.lake import BY_LOAD, Lake
from hemline.plans.gold import BRAND_SUMMARY, MARTS
from hemline.sources.tables import WRITTEN_CSV_OPTIONS

DEFAULT_DATABASE = "listings"

# Brand summary columns, aliased to the names used in analysts' queries.
GOLD_VIEW_COLUMNS = (
    "brand_norm AS brand",
    "total_products",
    "avg_discount_ratio AS avg_discount",
    "avg_rating",
    "avg_selling_price AS avg_price",
    "last_ingestion",
)

# The silver view exposes ``discount`` as a numeric column so it can be averaged.
_SILVER_VIEW_ALIASES = {"discount": "discount_label", "discount_num": "discount"}


def scratch_database() -> str:
    """Generate a unique database name for a scratch lake in the shared work directory."""
    return f"{DEFAULT_DATABASE}_{uuid.uuid4().hex}"


def register_layers(
    lake: Lake, database: str = DEFAULT_DATABASE, raw_csv: str | None = None
) -> None:
    """Register ``bronze``, ``silver`` and ``gold`` in ``database`` and make it the current database.

    ``silver`` and ``gold`` are views over ``silver_listings`` and ``brand_summary``; the other
    marts are registered too. If given, ``raw_csv`` (a directory of listing CSVs from the recode
    job) is registered as the ``raw`` table. Rerunning only picks up new loads.
    """
    spark = lake.spark
    use_database(spark, database, lake.path("catalog", database))

    def qualify(table: str) -> str:
        return identifier(database, table)

    if raw_csv:
        csv_kwargs = {"source": "csv", "options": WRITTEN_CSV_OPTIONS}
        create_external_table(
            spark, qualify("raw"), raw_csv, schema.LISTING_TEXT, **csv_kwargs
        )
    create_external_table(spark, qualify("bronze"), lake.bronze, schema.BRONZE, BY_LOAD)
    create_external_table(
        spark, qualify("silver_listings"), lake.silver, schema.SILVER, BY_LOAD
    )
    for mart in MARTS:
        create_external_table(
            spark, qualify(mart.name), lake.gold(mart.name), mart.columns
        )
    silver_columns = [
        f"{name} AS {_SILVER_VIEW_ALIASES.get(name, name)}"
        for name in schema.SILVER.names
    ]
    create_view(spark, qualify("silver"), qualify("silver_listings"), silver_columns)
    create_view(spark, qualify("gold"), qualify(BRAND_SUMMARY.name), GOLD_VIEW_COLUMNS)


def profile_layers(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Return row, distinct key and listing counts and the latest load date per registered layer."""
    quoted_database = identifier(database)
    return spark.sql(f"""
        WITH layer_rows (layer, key, listings, loaded) AS (
            SELECT 'raw', pid, 1, NULL FROM {quoted_database}.raw
            UNION ALL SELECT 'bronze', pid, 1, ingestion_date FROM {quoted_database}.bronze
            UNION ALL SELECT 'silver', pid, 1, ingestion_date FROM {quoted_database}.silver
            UNION ALL SELECT 'gold', brand, total_products, last_ingestion FROM {quoted_database}.gold
            UNION ALL SELECT explode(array('raw', 'bronze', 'silver', 'gold')), NULL, NULL, NULL
        )
        SELECT
            layer,
            count(listings) AS row_count,
            count(DISTINCT nullif(key, '')) AS distinct_keys,
            coalesce(sum(listings), 0) AS listings,
            max(loaded) AS last_ingestion
        FROM layer_rows
        GROUP BY layer
        """)

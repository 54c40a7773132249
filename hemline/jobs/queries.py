"""Entry points that run each job on the tables in a data directory, using a separate lake.

Every function returns its job's output, read back from the written files.
"""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from hemline.functions.details import details_text
from hemline.functions.encodings import UTF_8
from hemline.functions.text import normalize_column
from hemline.ingest.raw import RawSource
from hemline.ingest.recode import recode_to_utf8
from hemline.jobs import compaction, curated, daily, layers, star, upkeep
from hemline.jobs.incremental import CurrentBrandSummary
from hemline.jobs.runs import LoadRun
from hemline.jobs.upsert import merge_uploads
from hemline.jobs.workflow import run_workflow
from hemline.lake import Lake, create_lake_with_external_bronze, create_scratch_lake
from hemline.plans import gold
from hemline.plans.loads import get_load_dates
from hemline.plans.silver import enrich
from hemline.runtime import materialize
from hemline.schema import BRONZE, REQUIRED_COLUMNS
from hemline.sources.tables import bronze_listings, read_parquet, table_path

DEFAULT_RUN_DATE = date(2024, 3, 11)
MISTAKEN_RUN_DATE = date(2024, 3, 4)


def _raw_table_source(data_dir: str) -> RawSource:
    return RawSource(table_path(data_dir, "raw_listings"), "table")


def _raw_files_source(data_dir: str) -> RawSource:
    return RawSource(table_path(data_dir, "raw_files"), "packed")


def _create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_scratch_lake(spark)
    layers.import_bronze(lake, bronze_listings(spark, data_dir))
    return lake


def _union_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """Union the marts by column name, filling missing columns with null."""
    union_df, *other_dfs = (
        df.select(lit(name).alias("mart"), "*") for name, df in marts.items()
    )
    for other_df in other_dfs:
        union_df = union_df.unionByName(other_df, allowMissingColumns=True)
    measures = ["total_products", *gold.MEANS, "num_discounted_products"]
    return union_df.select("mart", "brand_norm", "category_norm", *measures)


def _read_brand_summary(lake: Lake) -> DataFrame:
    return lake.read_mart(gold.BRAND_SUMMARY).drop("last_ingestion", "etl_updated_ts")


def _merge_counts_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, group by ``key`` and sum each of the other columns."""
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    measures = {name: dtype for name, dtype in union_df.dtypes if name != key}
    sums = union_df.groupBy(key).agg(*(F.sum(name).alias(name) for name in measures))
    return sums.fillna(
        0, [name for name, dtype in measures.items() if dtype != "double"]
    )


def raw_to_bronze(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load the uploaded CSV files as one bronze partition, with one typed row per product."""
    return layers.load_bronze(
        create_scratch_lake(spark), _raw_files_source(data_dir), run_date
    )


def recoded_folder_to_bronze(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Convert the uploads to a folder of UTF-8 CSV files, and load that folder into bronze.

    Unlike a direct load, this accepts files with spaces in their column names. Files that still
    lack a required column are reported by the conversion step.
    """
    lake = create_scratch_lake(spark)
    uploads = _raw_files_source(data_dir).uploads(spark)
    recode_to_utf8(uploads, lake.path("raw"), required=REQUIRED_COLUMNS)
    return layers.load_bronze(
        lake, RawSource(lake.path("raw", "listings"), "csv", UTF_8), run_date
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from all bronze loads, and return the derived columns."""
    return layers.build_silver(
        create_lake_with_external_bronze(spark, data_dir)
    ).select(
        "pid",
        "ingestion_date",
        "brand_norm",
        "category_norm",
        details_text("details_map").alias("details_text"),
        "discount_ratio",
        "is_discounted",
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and the three gold marts, and return the union of the marts."""
    lake = create_lake_with_external_bronze(spark, data_dir)
    layers.build_silver(lake)
    return _union_marts(layers.build_gold(lake))


def raw_to_gold_workflow(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the full pipeline on a lake with historical loads, and return the brand summary."""
    lake = _create_lake_with_history(spark, data_dir)
    run_workflow(lake, _raw_table_source(data_dir), run_date)
    return _read_brand_summary(lake)


def incremental_daily_workflow(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the layers from historical loads, then add the new load without rereading them."""
    lake = _create_lake_with_history(spark, data_dir)
    run_workflow(lake, _raw_table_source(data_dir), run_date, start_at="silver")
    run_workflow(lake, _raw_table_source(data_dir), run_date, incremental=True)
    return _read_brand_summary(lake)


def silver_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver snapshot, which has one row per product across all loads."""
    return layers.build_snapshot(
        create_lake_with_external_bronze(spark, data_dir)
    ).select(
        "pid",
        "ingestion_date",
        "brand_norm",
        "category_norm",
        "selling_price_num",
        "discount_ratio",
        "out_of_stock_bool",
        "first_ingestion",
        "load_count",
    )


def compact_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze into files of bounded size, and return each load's file layout."""
    target_path = create_scratch_lake(spark).bronze
    compaction.compact_loads(bronze_listings(spark, data_dir), target_path)
    return compaction.summarize_file_layout(spark, target_path)


def bronze_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the bronze partitions of the upload dates, and return all bronze rows."""
    lake = _create_lake_with_history(spark, data_dir)
    return layers.backfill_bronze(lake, _raw_table_source(data_dir).read(spark)).select(
        "ingestion_date", "pid", "_id", "seller", "crawled_ts", "selling_price_num"
    )


def gated_daily_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each upload date, promote those that pass the quality checks, and return the results."""
    lake = create_scratch_lake(spark)
    return daily.promote_passing_days(
        lake, _raw_table_source(data_dir).read(spark), lake.path("quality")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each upload date into all layers, and reconcile their row counts with the raw data."""
    return daily.load_and_reconcile(
        create_scratch_lake(spark), _raw_table_source(data_dir).read(spark)
    )


def roll_back_load(
    spark: SparkSession, data_dir: str, run_date: date = MISTAKEN_RUN_DATE
) -> DataFrame:
    """Overwrite a valid load, then roll back. Return the counts per brand after each step."""
    lake = _create_lake_with_history(spark, data_dir)

    def count_by_brand(state: str) -> DataFrame:
        run_date_flag = (
            (col("ingestion_date") == run_date).cast("int").alias("run_date_rows")
        )
        counts = _merge_counts_by_key(
            "brand_norm",
            lake.read_bronze().select(
                normalize_column("brand"), lit(1).alias("bronze_rows"), run_date_flag
            ),
            lake.read_silver().selectExpr("brand_norm", "1 AS silver_rows"),
            _read_brand_summary(lake).selectExpr(
                "brand_norm", "total_products AS gold_products"
            ),
        )
        output_cols = [
            "brand_norm",
            "bronze_rows",
            "silver_rows",
            "gold_products",
            "run_date_rows",
        ]
        return counts.select(lit(state).alias("state"), *output_cols)

    run = LoadRun.next_of(lake, run_date)
    run_workflow(lake, _raw_table_source(data_dir), run_date)
    counts_after_load = materialize(count_by_brand("loaded"))
    upkeep.roll_back(lake, run.name)
    return counts_after_load.union(count_by_brand("restored"))


def expire_old_loads(
    spark: SparkSession, data_dir: str, retention_days: int = 7
) -> DataFrame:
    """Archive expired loads, and return counts per category for the archive and each layer."""
    lake = _create_lake_with_history(spark, data_dir)
    layers.build_silver(lake)
    layers.build_gold(lake)
    upkeep.expire_loads(lake, lake.path("archive"), retention_days)

    archived_df = read_parquet(spark, lake.path("archive"), BRONZE).select(
        normalize_column("category"), "pid"
    )
    retained_df = lake.read_bronze().select(normalize_column("category"), "pid")
    archive_only_df = (
        archived_df.dropna(subset="pid")
        .distinct()
        .join(retained_df, "pid", "left_anti")
    )
    return _merge_counts_by_key(
        "category_norm",
        archived_df.selectExpr("category_norm", "1 AS archived_rows"),
        retained_df.selectExpr("category_norm", "1 AS bronze_rows"),
        lake.read_silver().selectExpr("category_norm", "1 AS silver_rows"),
        lake.read_mart(gold.CATEGORY_SUMMARY).selectExpr(
            "category_norm", "total_products AS gold_products", "avg_selling_price"
        ),
        archive_only_df.selectExpr("category_norm", "1 AS departed_products"),
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw records into the current products table, and return each row's merge action."""
    merged_df = merge_uploads(
        create_lake_with_external_bronze(spark, data_dir),
        _raw_table_source(data_dir).read(spark).listings,
    )
    action = coalesce("merge_action", lit("kept")).alias("action")
    output_cols = ["_id", "seller", "selling_price_num", "crawled_ts", "ingestion_date"]
    return merged_df.select("pid", action, *output_cols)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise current products before the latest load, then apply that load incrementally."""
    lake = create_lake_with_external_bronze(spark, data_dir)
    summary = CurrentBrandSummary(lake)
    for latest_date in get_load_dates(lake.read_bronze())[-1:]:
        summary.start(as_of=latest_date - timedelta(days=1))
        summary.apply_load(latest_date)
    return summary.read()


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, and return the fact rows joined to their dimensions."""
    tables = star.build_star_schema(
        create_scratch_lake(spark), enrich(bronze_listings(spark, data_dir))
    )
    foreign_keys = [f"{name}_key" for name in star.DIMENSIONS]
    dimension_cols = [name for columns in star.DIMENSIONS.values() for name in columns]
    facts = star.denormalize_star_schema(tables)
    return facts.select(
        "pid", "ingestion_date", *foreign_keys, *dimension_cols, "selling_price_num"
    )


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the drill-down mart, with totals at catalogue, category, sub-category and brand level."""
    return gold.drill_down(enrich(bronze_listings(spark, data_dir)))


def gold_current_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three marts with each product counted once, and return their union."""
    silver = enrich(bronze_listings(spark, data_dir))
    return _union_marts(curated.build_current_marts(create_scratch_lake(spark), silver))


def gold_united_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary of current products by canonical brand, merging misspellings."""
    silver = enrich(bronze_listings(spark, data_dir))
    return curated.build_united_brands(create_scratch_lake(spark), silver).drop(
        "etl_updated_ts"
    )


def gold_article_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the brand by category mart with relisted articles deduplicated."""
    silver = enrich(bronze_listings(spark, data_dir))
    return curated.build_article_summary(create_scratch_lake(spark), silver).drop(
        "etl_updated_ts"
    )

"""Bronze layer: raw text plus typed copies of some columns, with one row per product and load."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from hemline import schema
from hemline.functions import parsing
from hemline.operators.dedupe import keep_any, keep_latest
from hemline.plans.rules import DEFAULT_RULES, Rules

# Sort columns that determine a product's latest record across uploads.
RECENCY = ("crawled_ts", "upload_date")

_NUMBERS = ("actual_price", "selling_price", "average_rating")


def with_crawl_time(listings: DataFrame) -> DataFrame:
    """Add ``crawled_ts``, the only parsed column needed for deduplication."""
    return listings.withColumn("crawled_ts", parsing.crawl_time("crawled_at"))


def with_typed_columns(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add typed price, rating and out-of-stock columns, leaving the raw columns unchanged."""
    parse_number = (
        parsing.strict_number if rules.strict_numbers else parsing.lenient_number
    )
    numeric_cols = {f"{name}_num": parse_number(name) for name in _NUMBERS}
    return listings.withColumns(
        {**numeric_cols, "out_of_stock_bool": parsing.flag("out_of_stock")}
    )


def to_bronze(
    records: DataFrame, *extra_cols: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert ``records`` to the bronze schema, followed by any ``extra_cols``.

    The input must already have ``crawled_ts``. Its ``upload_date`` becomes ``ingestion_date``.
    """
    typed = with_typed_columns(records, rules).withColumnRenamed(
        "upload_date", "ingestion_date"
    )
    return typed.selectExpr(*schema.BRONZE.names, *extra_cols)


def build_daily_loads(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one load per ``upload_date`` with each pid's latest crawl; null counts as one pid."""
    records = listings.selectExpr(*schema.RAW_LISTINGS.names)
    if rules.drop_keyless:
        records = records.where("pid IS NOT NULL")
    timestamped = with_crawl_time(records)
    keys = ["pid", "upload_date"]
    deduped = (
        keep_any(timestamped, keys)
        if rules.any_record
        else keep_latest(timestamped, keys, ["crawled_ts"])
    )
    return to_bronze(deduped, rules=rules)


def single_load(
    listings: DataFrame, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a single load for ``run_date`` from all ``listings``, regardless of upload date."""
    return build_daily_loads(listings.withColumn("upload_date", lit(run_date)), rules)


def get_latest_records(listings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest record per non-null pid across uploads, with per-pid ``aggregates``."""
    with_pid = listings.selectExpr(*schema.RAW_LISTINGS.names).where("pid IS NOT NULL")
    return keep_latest(with_crawl_time(with_pid), ["pid"], RECENCY, *aggregates)


def latest_or_keyless_records(listings: DataFrame) -> DataFrame:
    """Return the result of :func:`get_latest_records` plus all records without a pid.

    ``copies`` is the number of source records each row represents. Records with a null or empty
    pid may be different products, so they are not deduplicated and bypass the shuffle.
    """
    has_pid = col("pid").isNotNull() & (col("pid") != "")
    without_pid = with_crawl_time(
        listings.selectExpr(*schema.RAW_LISTINGS.names).where(~has_pid)
    )
    latest = get_latest_records(listings.where(has_pid), count("*").alias("copies"))
    return latest.unionByName(without_pid.withColumn("copies", lit(1).cast("bigint")))

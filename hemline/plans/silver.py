"""Silver: bronze with grouping keys, an attribute map and discount figures."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, map_from_entries

from hemline.functions import parsing
from hemline.functions.details import parse_first_details, parse_merged_details
from hemline.functions.measures import discount_ratio, run_timestamp_literal
from hemline.functions.text import norm_key
from hemline.operators.dedupe import keep_last_version
from hemline.plans.rules import DEFAULT_RULES, Rules


def enrich(
    bronze: DataFrame, run_ts: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add silver's columns to every bronze row. Those that nobody reads cost nothing."""
    ratio = discount_ratio()
    if rules.merge_details:
        details = map_from_entries(parse_merged_details("product_details"))
    else:
        details = parse_first_details("product_details")
    return bronze.withColumns(
        {
            "brand_norm": norm_key("brand"),
            "category_norm": norm_key("category"),
            "details_map": details,
            "discount_ratio": ratio,
            "is_discounted": ratio > 0,
            "discount_num": parsing.percent("discount"),
            "etl_updated_ts": run_timestamp_literal(run_ts),
        }
    )


def get_current_products(loads: DataFrame, *columns: Column | str) -> DataFrame:
    """Each non-null pid with the ``ingestion_date`` and ``columns`` of the last load that had it.

    Only the named columns are read and shuffled.
    """
    narrow = loads.where("pid IS NOT NULL").select("pid", "ingestion_date", *columns)
    return keep_last_version(narrow, ["pid"], "ingestion_date")


def build_latest_snapshot(
    bronze: DataFrame, run_ts: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """One silver row per product, from its last load, with when and how often it was loaded."""
    latest = keep_last_version(
        bronze.where("pid IS NOT NULL"),
        ["pid"],
        "ingestion_date",
        F.min("ingestion_date").alias("first_ingestion"),
        count("*").alias("load_count"),
    )
    return enrich(latest, run_ts, rules)

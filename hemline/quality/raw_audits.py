"""Audit raw uploads for issues that parsing and deduplication would hide."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    grouping,
    isnotnull,
    isnull,
    length,
    struct,
    trim,
    try_divide,
    when,
)

from hemline.functions import parsing
from hemline.functions.text import compact_key, fingerprint, is_blank
from hemline.operators.columns import prevent_filter_pushdown
from hemline.schema import TEXT_COLUMNS

# Maps each raw column that the pipeline parses to its parser.
PARSERS = {
    "actual_price": parsing.lenient_number,
    "selling_price": parsing.lenient_number,
    "average_rating": parsing.lenient_number,
    "discount": parsing.percent,
    "crawled_at": parsing.crawl_time,
}

_DAY_AND_COLUMN = ("upload_date", "column_name")


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("row_count")).otherwise(0))


def column_profile(
    listings: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Profile nulls, blanks, exact distinct counts and lengths, per upload date and column.

    Counts are pre-aggregated by value, so a frequent value is shuffled only once per task. Long
    values are shuffled as hashes.
    """
    unpivoted = listings.unpivot("upload_date", list(columns), "column_name", "text")
    value_counts = unpivoted.groupBy(
        *_DAY_AND_COLUMN,
        compact_key("text").alias("value"),
        length("text").alias("length"),
        (trim("text") == "").alias("blank"),
    ).agg(count("*").alias("row_count"))
    total_length = F.sum(col("length") * col("row_count"))
    return value_counts.groupBy(*_DAY_AND_COLUMN).agg(
        F.sum("row_count").alias("row_count"),
        _count_rows_where(isnull("value")).alias("null_count"),
        _count_rows_where(col("blank")).alias("blank_count"),
        count("value").alias("distinct_count"),
        F.max("length").alias("max_length"),
        try_divide(total_length, _count_rows_where(isnotnull("value"))).alias(
            "avg_length"
        ),
    )


def parse_failures(listings: DataFrame) -> DataFrame:
    """Count missing, parsed and unparseable values per upload date and parsed column.

    Also reports the most frequent unparseable value. Such values become null in bronze, where no
    quality check flags them.
    """
    value_counts = (
        listings.unpivot("upload_date", list(PARSERS), "column_name", "text")
        .groupBy(*_DAY_AND_COLUMN, "text")
        .agg(count("*").alias("row_count"))
    )
    outcome = when(is_blank("text"), "missing")
    for name, parse in PARSERS.items():
        outcome = outcome.when(
            (col("column_name") == name) & parse("text").isNotNull(), "parsed"
        )
    classified = value_counts.withColumn("outcome", outcome.otherwise("failed"))
    outcome_counts = [
        _count_rows_where(col("outcome") == kind).alias(f"{kind}_count")
        for kind in ("missing", "parsed", "failed")
    ]
    failure = when(col("outcome") == "failed", struct(-col("row_count"), "text"))
    top_failure = F.min(failure)["text"].alias("top_failed_text")
    return classified.groupBy(*_DAY_AND_COLUMN).agg(*outcome_counts, top_failure)


def misread_prices(listings: DataFrame) -> DataFrame:
    """Return the price strings on which the lenient and strict parsers disagree, with counts."""
    value_counts = (
        listings.unpivot(
            [], ["actual_price", "selling_price"], "column_name", "price_text"
        )
        .groupBy("column_name", "price_text")
        .agg(count("*").alias("row_count"))
    )
    parsed = value_counts.select(
        "column_name",
        "price_text",
        prevent_filter_pushdown(parsing.lenient_number("price_text")).alias(
            "lenient_value"
        ),
        parsing.strict_number("price_text").alias("strict_value"),
        "row_count",
    )
    return parsed.where("lenient_value IS DISTINCT FROM strict_value")


def repeated_products(listings: DataFrame) -> DataFrame:
    """Report duplicate pids, how their raw records differ and how many tie for most recent.

    Aggregation is staged: first by distinct record, then by price, seller and crawl time. Each
    stage is distributed and only counts are merged per pid, so a hot pid does not cause skew.
    """
    records = (
        listings.where("pid IS NOT NULL")
        .groupBy(
            "pid", "selling_price", "seller", "crawled_at", fingerprint(TEXT_COLUMNS)
        )
        .agg(count("*").alias("row_count"))
        .withColumn("crawled_ts", parsing.crawl_time("crawled_at"))
    )
    dimensions = ["selling_price", "seller", "crawled_ts"]
    value_counts = records.groupingSets(
        [["pid", dim] for dim in dimensions], "pid", *dimensions
    ).agg(
        (grouping("crawled_ts") == 0).alias("is_time"),
        F.sum("row_count").alias("row_count"),
        count("*").alias("records"),
    )
    is_time_group = col("is_time")
    latest = F.max(when(is_time_group, struct("crawled_ts", "records")))
    audit = value_counts.groupBy("pid").agg(
        _count_rows_where(is_time_group).alias("row_count"),
        F.sum(when(is_time_group, col("records"))).alias("distinct_records"),
        count("selling_price").alias("distinct_prices"),
        count("seller").alias("distinct_sellers"),
        latest["crawled_ts"].alias("latest_ts"),
        latest["records"].alias("tied_records"),
    )
    return audit.where("row_count > 1")


def crawl_lags(listings: DataFrame) -> DataFrame:
    """Compute the distribution of crawl-to-upload lag in days for each upload date."""
    lag = datediff("upload_date", parsing.utc_date(parsing.crawl_time("crawled_at")))
    counts = listings.groupBy("upload_date", lag.alias("lag_days")).agg(
        count("*").alias("row_count")
    )
    date_window = Window.partitionBy("upload_date")
    daily_total = F.sum("row_count").over(date_window)
    running_total = F.sum("row_count").over(
        date_window.orderBy(asc_nulls_last("lag_days"))
    )
    return counts.withColumns(
        {
            "share": col("row_count") / daily_total,
            "cumulative_share": when(
                isnotnull("lag_days"), running_total / daily_total
            ),
        }
    )

"""Load uploads into the lake by date, with either a quality gate or row count reconciliation.

All dates are processed together, grouped in one Spark job per layer, without reading earlier loads.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
)

from hemline.functions.text import fingerprint
from hemline.ingest.raw import RawBatch
from hemline.jobs.layers import backfill_bronze, build_gold, build_silver
from hemline.lake import BY_LOAD, Lake
from hemline.plans.loads import get_load_dates, loaded_on
from hemline.quality.checks import BRONZE_CHECKS, CheckSuite, status
from hemline.quality.gate import record_load_checks
from hemline.runtime import DataError, materialize, run_concurrently
from hemline.schema import TEXT_COLUMNS
from hemline.sources.sinks import replace_table


class ReconciliationError(DataError):
    """Rows were lost or duplicated between two layers."""


def promote_passing_days(
    lake: Lake,
    batch: RawBatch,
    results_dir: str,
    suite: CheckSuite = BRONZE_CHECKS,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Load every upload date into bronze and promote those that pass the checks to silver and gold.

    Returns each date's counts, status and silver row count. Promotion overwrites the date's silver
    partition, so a restart cannot count it twice. If a date that previously passed is redelivered
    and fails, silver keeps the delivery that passed.
    """
    load_dates = _backfill_load_dates(lake, batch)
    loads = lake.read_bronze().where(loaded_on(load_dates))
    check_results = record_load_checks(loads, results_dir, suite).where(
        loaded_on(load_dates)
    )
    passing_dates = get_load_dates(check_results.where(suite.passed()))
    promoted_df = build_silver(lake, run_ts, only=passing_dates).where(
        loaded_on(load_dates)
    )
    build_gold(lake, run_ts, only=passing_dates)
    silver_counts = promoted_df.groupBy(*BY_LOAD).agg(count("*").alias("silver_rows"))
    return check_results.join(
        broadcast(silver_counts), "ingestion_date", "left"
    ).select(
        col("ingestion_date").alias("upload_date"),
        col("row_count").alias("bronze_rows"),
        *suite.counters,
        status(suite.passed()).alias("status"),
        coalesce("silver_rows", lit(0)).alias("silver_rows"),
    )


def rebuild_promoted(
    lake: Lake, results_dir: str, run_ts: datetime | None = None
) -> None:
    """Rebuild silver and gold from bronze, excluding loads whose stored check result is FAIL."""
    check_results = lake.spark.read.parquet(f"{results_dir}/load_metrics")
    eligible_dates = set(get_load_dates(lake.read_bronze())) - set(
        get_load_dates(check_results.where("value = 0"))
    )
    build_silver(lake, run_ts, only=sorted(eligible_dates))
    lake.take_out(lake.silver, lake.dates_in(lake.silver) - eligible_dates)
    build_gold(lake, run_ts)


def load_and_reconcile(
    lake: Lake, batch: RawBatch, run_ts: datetime | None = None
) -> DataFrame:
    """Load each upload date into bronze, silver and gold, then :func:`reconcile` the row counts."""

    def load_layers() -> None:
        load_dates = _backfill_load_dates(lake, batch)
        build_silver(lake, run_ts, only=load_dates)
        build_gold(lake, run_ts, only=load_dates)

    _, raw_counts = run_concurrently(
        lake.spark,
        load_layers,
        lambda: materialize(count_raw_duplicates(batch.listings)),
    )
    return reconcile(lake, raw_counts)


def count_raw_duplicates(listings: DataFrame) -> DataFrame:
    """Count raw rows, exact duplicates and superseded rows per upload date."""
    record_counts = listings.groupBy(
        "upload_date", "pid", fingerprint(TEXT_COLUMNS)
    ).count()
    return record_counts.groupBy("upload_date").agg(
        F.sum("count").alias("raw_rows"),
        (F.sum("count") - count("*")).alias("exact_repeats"),
        (count("*") - count_distinct(struct("pid"))).alias("superseded_rows"),
    )


def reconcile(lake: Lake, counts: DataFrame) -> DataFrame:
    """Compare the output of :func:`count_raw_duplicates` with each layer's counts for those dates.

    The gold count is the sum of the date's counts per brand and category. The report is written to
    ``reports/reconciliation`` before :class:`ReconciliationError` is raised for any mismatch.
    """
    date_filter = loaded_on(_get_upload_dates(counts))
    layers = {
        "bronze_rows": (lake.read_bronze(), count("*")),
        "silver_rows": (lake.read_silver(), count("*")),
        "gold_products": (lake.read_load_totals(), F.sum("total_products")),
    }
    upload_date = col("ingestion_date").alias("upload_date")
    for name, (layer_df, count_expr) in layers.items():
        daily_counts = (
            layer_df.where(date_filter).groupBy(upload_date).agg(count_expr.alias(name))
        )
        counts = counts.join(broadcast(daily_counts), "upload_date", "left")
    report = replace_table(counts.fillna(0), lake.path("reports", "reconciliation"))
    expected_rows = col("raw_rows") - col("exact_repeats") - col("superseded_rows")
    if mismatched_dates := _get_upload_dates(
        report.where(least(expected_rows, *layers) != greatest(expected_rows, *layers))
    ):
        dates_text = ", ".join(map(str, mismatched_dates))
        raise ReconciliationError(
            f"the layers disagree with the uploads of {dates_text}"
        )
    return report


def _backfill_load_dates(lake: Lake, batch: RawBatch) -> list[date]:
    """Backfill bronze and return the dates that were loaded."""
    _, load_dates = run_concurrently(
        lake.spark,
        lambda: backfill_bronze(lake, batch),
        lambda: _get_upload_dates(batch.listings),
    )
    return load_dates


def _get_upload_dates(df: DataFrame) -> list[date]:
    return get_load_dates(df.selectExpr("upload_date AS ingestion_date"))

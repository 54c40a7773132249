"""Jobs that build the bronze, silver and gold layers from raw uploads."""

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error

from hemline import schema
from hemline.functions.measures import run_timestamp_literal
from hemline.functions.parsing import utc_date
from hemline.ingest.raw import RawBatch, RawSource
from hemline.jobs.runs import LoadRun
from hemline.lake import BY_LOAD, Lake
from hemline.plans import bronze, gold, silver
from hemline.plans.loads import get_load_dates, loaded_on
from hemline.quality.stored_schema import StoredBronze, stored_schema
from hemline.runtime import DataError, run_concurrently
from hemline.sources.filesystem import exists, make_folder, move, partition_folder
from hemline.sources.sinks import create_table, replace_partitions, replace_table

log = logging.getLogger(__name__)


class EmptyLoadError(DataError):
    """A date is being reloaded, but the uploads contain no loadable records."""

    def __init__(self, *days: date):
        super().__init__(
            f"no record to load for {', '.join(map(str, days))}; the old rows stay"
        )


def import_bronze(lake: Lake, loads: DataFrame) -> DataFrame:
    """Import existing bronze loads, e.g. from another lake, overwriting only their partitions."""
    return replace_partitions(
        loads.selectExpr(*schema.BRONZE.names), lake.writable_bronze, BY_LOAD
    )


def load_bronze(lake: Lake, raw: RawSource, run_date: date) -> DataFrame:
    """Load everything in the raw location as the bronze partition of ``run_date``.

    Files that are hidden, empty or have an invalid header are skipped and listed in
    ``reports/skipped_files/<run_date>``. If no records remain and the partition already exists,
    the run fails and leaves it unchanged. An overwritten partition is retained for rollback.
    """
    make_folder(lake.spark, lake.writable_bronze)
    batch = raw.read(lake.spark)
    run = LoadRun.next_of(lake, run_date)
    load_df = bronze.single_load(batch.listings, run_date, lake.rules).drop(*BY_LOAD)
    staged_df, *_ = _write_with_skip_report(
        lake, partial(create_table, load_df, run.loaded), batch, str(run_date)
    )
    if not staged_df.isEmpty():
        run.publish()
        log.info("loaded bronze as run %s", run.name)
    elif run_date in lake.dates_in(lake.bronze):
        raise EmptyLoadError(run_date)
    return lake.read_bronze()


def backfill_bronze(lake: Lake, batch: RawBatch) -> DataFrame:
    """Overwrite the bronze partition of each upload date in the batch.

    Fails after writing if a partition is left stale because all its new files were rejected.
    """
    upload_date = coalesce(
        "upload_date", raise_error("a backfill needs every record's upload_date")
    )
    loads = bronze.build_daily_loads(
        batch.listings.withColumn("upload_date", upload_date), lake.rules
    )
    existing_dates = lake.dates_in(lake.bronze)
    bronze_df, *reports = _write_with_skip_report(
        lake, partial(import_bronze, lake, loads), batch, "backfill"
    )
    for report in reports:
        skipped_files = report.withColumn("ingestion_date", utc_date("uploaded_at"))
        affected_dates = existing_dates.intersection(
            get_load_dates(skipped_files.where("reason = 'header'"))
        )
        if stale_dates := affected_dates.difference(
            get_load_dates(loads.where(loaded_on(affected_dates)))
        ):
            raise EmptyLoadError(*sorted(stale_dates))
    return bronze_df


def _write_with_skip_report(
    lake: Lake, write: Callable[[], DataFrame], batch: RawBatch, run_name: str
) -> list[DataFrame]:
    """Run ``write`` and save the skipped files report, if any. Return the results in that order."""
    writes = [write]
    if batch.skipped_files is not None:
        report_path = lake.path("reports", "skipped_files", run_name)
        log.info("skipped files are listed in %s", report_path)
        writes.append(partial(replace_table, batch.skipped_files, report_path))
    return run_concurrently(lake.spark, *writes)


def read_validated_bronze(lake: Lake, only: Sequence[date] | None = None) -> DataFrame:
    """Read all bronze columns, failing if a load lacks a required column or changes its type."""
    return StoredBronze.inspect(lake.spark, lake.bronze, only).checked().read()


def build_silver(
    lake: Lake, run_ts: datetime | None = None, only: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite silver, or ``only`` some dates, with enriched :func:`read_validated_bronze` rows.

    A product appears once per load, and extra columns are preserved. The old files stay
    readable until all the new ones are complete.
    """
    loads = read_validated_bronze(lake, only)
    existing_dates = lake.dates_in(lake.silver)
    replace_partitions(silver.enrich(loads, run_ts, lake.rules), lake.silver, BY_LOAD)
    if only is None and existing_dates:
        lake.take_out(lake.silver, existing_dates - set(get_load_dates(loads)))
    return lake.read_silver()


def build_snapshot(lake: Lake, run_ts: datetime | None = None) -> DataFrame:
    """Overwrite ``silver/snapshot`` with the most recently loaded record for each product."""
    snapshot = silver.build_latest_snapshot(lake.read_bronze(), run_ts, lake.rules)
    return replace_table(snapshot, lake.path("silver", "snapshot"))


def build_gold(
    lake: Lake, run_ts: datetime | None = None, only: Collection[date] | None = None
) -> dict[str, DataFrame]:
    """Overwrite the three gold marts with aggregates of all of silver, and return them by name.

    Per-load sums and counts are computed in one scan of silver, stored, and rolled up into the
    marts. If ``only`` lists the changed dates, other loads are read only if they have no subtotals.
    """
    silver_dates = lake.dates_in(lake.silver)
    aggregated_dates = lake.dates_in(lake.load_totals)
    changed_dates = sorted(
        silver_dates if only is None else silver_dates - (aggregated_dates - set(only))
    )
    for latest_date in changed_dates[-1:]:
        silver_schema = stored_schema(
            lake.spark, partition_folder(lake.silver, *BY_LOAD, latest_date)
        )
        log.info(
            "silver schema: %s in the load of %s",
            silver_schema.simpleString(),
            latest_date,
        )
    listings = lake.read_silver(*changed_dates[:1], *changed_dates[-1:]).where(
        loaded_on(changed_dates)
    )
    totals = gold.subtotals(listings, gold.LOAD_TOTAL_KEYS).hint("rebalance", *BY_LOAD)
    replace_partitions(totals, lake.load_totals, BY_LOAD)
    lake.take_out(lake.load_totals, aggregated_dates - silver_dates)
    return write_marts(lake, lake.read_load_totals(), gold.MARTS, run_ts)


def write_marts(
    lake: Lake,
    totals: DataFrame,
    marts: Sequence[gold.Mart],
    run_ts: datetime | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the marts with aggregates of the same subtotals, using one run timestamp.

    All marts are staged first, so a failed write leaves every existing mart in place.
    """
    spark = lake.spark
    timestamp = run_timestamp_literal(run_ts)
    staging_dir = lake.new_history("marts")

    def stage_mart(mart: gold.Mart) -> None:
        create_table(
            gold.summarize(totals, mart, timestamp),
            f"{staging_dir}/written/{mart.name}",
        )

    run_concurrently(spark, *(partial(stage_mart, mart) for mart in marts))
    for mart in marts:
        if exists(spark, lake.gold(mart.name)):
            move(spark, lake.gold(mart.name), f"{staging_dir}/replaced/{mart.name}")
        move(spark, f"{staging_dir}/written/{mart.name}", lake.gold(mart.name))
    return {mart.name: lake.read_mart(mart) for mart in marts}

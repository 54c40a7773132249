"""Maintenance jobs that roll back a run and expire loads past their retention period.

Both jobs infer the remaining work from the folders that exist, so they are idempotent and can be
restarted at any point. They do not read unaffected loads and never delete data: anything removed
from a layer is moved to the lake's ``history`` folder.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json

from hemline.jobs.layers import build_gold, build_silver
from hemline.jobs.runs import LoadRun
from hemline.lake import BY_LOAD, Lake
from hemline.operators.columns import quoted
from hemline.plans.loads import loaded_on
from hemline.quality.stored_schema import StoredBronze
from hemline.runtime import DataError
from hemline.sources.filesystem import qualify_path, make_folder
from hemline.sources.sinks import append_rows
from hemline.sources.tables import read_parquet


def roll_back(lake: Lake, run_name: str, run_ts: datetime | None = None) -> None:
    """Restore bronze, silver and gold to their state before a run loaded its date.

    If the date did not exist before the run, it is removed. Runs for the same date must be rolled
    back newest first.
    """
    run = LoadRun.named(lake, run_name)
    later_runs = [
        other for other in LoadRun.all_of(lake, run.day) if other.number > run.number
    ]
    if active_run_names := [other.name for other in later_runs if other.in_force]:
        if run.in_force:
            raise DataError(
                f"run {active_run_names[-1]} has replaced run {run.name}; undo that first"
            )
        return
    run.withdraw()
    if run.day in lake.dates_in(lake.bronze) and not run.replaced_a_withheld_load:
        build_silver(lake, run_ts, only=[run.day])
    else:
        make_folder(lake.spark, lake.silver)
        lake.take_out(lake.silver, [run.day])
    build_gold(lake, run_ts, only=[run.day])


def expire_loads(
    lake: Lake, archive_dir: str, retention_days: int, run_ts: datetime | None = None
) -> list[date]:
    """Archive loads more than ``retention_days`` older than the latest, and return their dates.

    The archive is partitioned by ``ingestion_date`` and preserves all of each load's columns.
    Silver and gold are updated after archiving, and the loads are removed from bronze last.
    """
    spark = lake.spark
    bronze_dir = lake.writable_bronze
    if retention_days < 0:
        raise ValueError("the retention cannot be negative")
    if f"{qualify_path(spark, archive_dir)}/".startswith(
        f"{qualify_path(spark, bronze_dir)}/"
    ):
        raise ValueError("the archive cannot lie in bronze")
    make_folder(spark, archive_dir)
    dates = lake.dates_in(bronze_dir)
    expired_dates = sorted(
        day for day in dates if max(dates) - day > timedelta(retention_days)
    )
    for load_dates, loads in StoredBronze.inspect(
        spark, bronze_dir, expired_dates
    ).as_stored():
        append_rows(
            _filter_unarchived(loads, load_dates, lake, archive_dir),
            archive_dir,
            BY_LOAD,
        )
    make_folder(spark, lake.silver)
    lake.take_out(lake.silver, expired_dates)
    build_gold(lake, run_ts, only=[])
    lake.take_out(bronze_dir, expired_dates)
    return expired_dates


def _filter_unarchived(
    loads: DataFrame, load_dates: list[date], lake: Lake, archive_dir: str
) -> DataFrame:
    """Return rows not yet archived, comparing only dates that an earlier attempt began writing."""
    if not (archived_dates := lake.dates_in(archive_dir).intersection(load_dates)):
        return loads

    # Compare rows as JSON, because an extra column's type may not support equality.
    row_json = to_json(struct(*map(quoted, loads.columns)))
    archived_df = read_parquet(lake.spark, archive_dir, loads.schema).where(
        loaded_on(archived_dates)
    )
    digests = archived_df.select(sha2(row_json, 256).alias("_archived"))
    return loads.join(digests, sha2(row_json, 256) == col("_archived"), "left_anti")

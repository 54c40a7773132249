"""Tests for rollback and load expiration, including idempotency and crash recovery."""

import itertools
import shutil
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql.functions import expr

from hemline import lake as lake_module
from hemline.jobs import layers, queries, runs
from hemline.jobs.upkeep import expire_loads, roll_back
from hemline.jobs.workflow import run_workflow
from hemline.lake import BY_LOAD, Lake
from hemline.runtime import DataError
from hemline.sources import filesystem
from hemline.sources.sinks import replace_partitions
from tests.compare import assert_same_rows, data_files, read_table
from tests.handmade import bronze_frame, day, make_listing, loaded
from tests.plain_python import instant, norm
from tests.test_jobs import RUN_TS, collect_all_layers, keys, landing


class SimulatedCrash(Exception):
    """Raised to simulate the process terminating mid-job."""


def assert_same_layers(lake, expected):
    for actual_rows, expected_rows in zip(collect_all_layers(lake), expected):
        assert_same_rows(actual_rows, expected_rows)


def run_with_simulated_crashes(monkeypatch, job):
    """Retry the job until it completes, allowing more directory moves before each crash."""
    for max_moves in itertools.count(1, 3):
        remaining_moves = iter(range(max_moves))

        def move_or_crash(*args, remaining_moves=remaining_moves):
            if next(remaining_moves, None) is None:
                raise SimulatedCrash
            filesystem.move(*args)

        with monkeypatch.context() as patch:
            for module in (lake_module, layers, runs):
                patch.setattr(module, "move", move_or_crash)
            try:
                return job()
            except SimulatedCrash:
                continue


def test_rollback_restores_all_layers_after_repeated_crashes(
    lake, tmp_path, monkeypatch
):
    layers.import_bronze(
        lake, bronze_frame(lake.spark, [loaded("A", 1), loaded("B", 2)])
    )
    bad_source = landing(tmp_path / "raw", make_listing("X", brand="Wrong"))
    run_workflow(lake, bad_source, day(2), run_ts=RUN_TS, start_at="silver")
    layers_before = collect_all_layers(lake)
    files_before = data_files(lake.bronze)
    run_workflow(lake, bad_source, day(2), run_ts=RUN_TS)
    assert keys(lake.read_silver()) == [("A", 1), ("X", 2)]
    run_with_simulated_crashes(
        monkeypatch, lambda: roll_back(lake, "2024-03-02.1", RUN_TS)
    )
    assert_same_layers(lake, layers_before)
    roll_back(lake, "2024-03-02.1", RUN_TS)
    assert_same_layers(lake, layers_before)
    assert data_files(lake.bronze) == files_before


def test_runs_roll_back_in_reverse_order_until_lake_is_empty(lake, tmp_path):
    for pid in "AB":
        layers.load_bronze(lake, landing(tmp_path / "raw", make_listing(pid)), day(1))
    with pytest.raises(DataError, match="2024-03-01.2 has replaced"):
        roll_back(lake, "2024-03-01.1")
    roll_back(lake, "2024-03-01.2")
    assert keys(lake.read_silver()) == [("A", 1)]
    roll_back(lake, "2024-03-01.1")
    assert collect_all_layers(lake) == [[]] * 5
    layers.load_bronze(lake, landing(tmp_path / "raw", make_listing("C")), day(1))
    roll_back(lake, "2024-03-01.1")
    assert keys(lake.read_bronze()) == [("C", 1)]


def test_rollback_does_not_promote_load_excluded_from_silver(lake, tmp_path):
    layers.import_bronze(
        lake, bronze_frame(lake.spark, [loaded("A", 1), loaded("FAILED", 2)])
    )
    layers.build_silver(lake, only=[day(1)])
    run_workflow(
        lake, landing(tmp_path / "raw", make_listing("X")), day(2), incremental=True
    )
    roll_back(lake, "2024-03-02.1")
    assert keys(lake.read_silver()) == [("A", 1)] and len(keys(lake.read_bronze())) == 2


def test_roll_back_load(spark, data_dir):
    def recency_key(record):
        values = [instant(record["crawled_at"]), *list(record.values())[:-1]]
        return [(value is not None, value) for value in values]

    initial_rows = read_table(data_dir, "bronze_listings")
    latest = {
        row["pid"]: row
        for row in sorted(read_table(data_dir, "raw_listings"), key=recency_key)
    }
    rows_after_load = [row for row in initial_rows if row["ingestion_date"] != day(4)]
    rows_after_load += [{**row, "ingestion_date": day(4)} for row in latest.values()]
    expected = []
    for state, rows in {"loaded": rows_after_load, "restored": initial_rows}.items():
        partition_counts = Counter(
            norm(row["brand"]) for row in rows if row["ingestion_date"] == day(4)
        )
        brand_counts = Counter(norm(row["brand"]) for row in rows)
        expected += [
            (state, brand, *[count] * 3, partition_counts[brand])
            for brand, count in brand_counts.items()
        ]
    assert_same_rows(queries.roll_back_load(spark, data_dir), expected)


def test_expiration_does_not_lose_or_duplicate_rows_after_crashes(
    lake, tmp_path, monkeypatch
):
    spark = lake.spark
    archive_path = str(tmp_path / "archive")
    retained_rows = [loaded("A", 3), loaded("A", 10, brand="Other")]
    expected_lake = Lake(spark, str(tmp_path / "rebuilt"))
    extra_column_df = bronze_frame(spark, [loaded("C", 2)]).withColumn(
        "note", expr("map('a', 1)")
    )
    replace_partitions(extra_column_df, lake.bronze, BY_LOAD)
    for target, rows in (
        (expected_lake, retained_rows),
        (lake, [loaded("A", 1), loaded("B", 1), *retained_rows]),
    ):
        layers.import_bronze(target, bronze_frame(spark, rows).repartition(4))
        layers.build_silver(target, RUN_TS)
        layers.build_gold(target, RUN_TS)
    files_before = data_files(lake.bronze)
    partial_archive_dir = Path(archive_path, "ingestion_date=2024-03-01")
    partial_archive_dir.mkdir(parents=True)
    shutil.copy(min(files_before), partial_archive_dir)

    run_with_simulated_crashes(
        monkeypatch, lambda: expire_loads(lake, archive_path, 7, RUN_TS)
    )
    assert expire_loads(lake, archive_path, 7, RUN_TS) == []
    archived_df = spark.read.parquet(archive_path, mergeSchema=True)
    assert (
        keys(archived_df) == [("A", 1), ("B", 1), ("C", 2)]
        and "note" in archived_df.columns
    )
    assert_same_layers(lake, collect_all_layers(expected_lake))
    assert data_files(lake.bronze).items() < files_before.items()
    with pytest.raises(ValueError, match="cannot lie in bronze"):
        expire_loads(lake, lake.bronze, 0)


def test_expire_old_loads(spark, data_dir):
    rows = read_table(data_dir, "bronze_listings")
    by_category = defaultdict(lambda: ([], []))
    latest_date = max((row["ingestion_date"] for row in rows), default=None)
    for row in rows:
        by_category[norm(row["category"])][
            latest_date - row["ingestion_date"] <= timedelta(7)
        ].append(row)
    retained_pids = {
        None,
        *(row["pid"] for _, retained in by_category.values() for row in retained),
    }
    expected = []
    for category, (expired, retained) in by_category.items():
        prices = [
            row["selling_price_num"]
            for row in retained
            if row["selling_price_num"] is not None
        ]
        avg_price = fmean(prices) if prices else None
        removed_pids = {row["pid"] for row in expired} - retained_pids
        expected.append(
            (category, len(expired), *[len(retained)] * 3, avg_price, len(removed_pids))
        )
    assert_same_rows(queries.expire_old_loads(spark, data_dir), expected)

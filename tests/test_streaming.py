"""Test that streaming output across micro-batches and crash recovery matches a single-batch run."""

import gzip
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hemline.lake import BY_LOAD, Lake
from hemline.sources.sinks import replace_partitions
from hemline.streaming import ingest, layers, monitors
from hemline.streaming.sinks import await_all
from hemline.streaming.sources import read_landing_stream, read_parquet_stream
from tests.compare import assert_same_rows, read_table
from tests.handmade import (
    TABLES,
    arrow_table,
    bronze_frame,
    csv_bytes,
    day,
    make_listing,
    loaded,
)


def make_keyed_table_reader(table_factory):
    return lambda lake: table_factory(lake).read()


def make_append_table_reader(*path_parts):
    return lambda lake: lake.spark.read.parquet(lake.path(*path_parts)).drop("batch")


# Each entry is (job, source table, readers for all of its output tables).
JOBS = [
    (
        ingest.ingest_files,
        "raw_files",
        [ingest.read_landed, make_append_table_reader("reports", "skipped_landings")],
    ),
    (ingest.drop_redeliveries, "raw_listings", [ingest.read_distinct]),
    (
        layers.track_latest_listings,
        "raw_listings",
        [make_keyed_table_reader(layers.latest_listings)],
    ),
    (
        layers.refine_bronze,
        "bronze_listings",
        [
            make_keyed_table_reader(layers.live_mart),
            make_append_table_reader("silver", "live"),
        ],
    ),
    (
        monitors.monitor_quality,
        "raw_listings",
        [make_keyed_table_reader(monitors.hourly_quality)],
    ),
    (
        monitors.watch_prices,
        "raw_listings",
        [make_keyed_table_reader(monitors.price_drops)],
    ),
]


def write_input_file(input_dir: Path, table: str, rows) -> None:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def catch_up(job, lake, path, table):
    await_all(
        job(
            lake,
            read_parquet_stream(
                lake.spark, str(path), TABLES[table], files_per_batch=1
            ),
        )
    )


def remove_last_checkpoint_commit(lake) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    for commits_dir in Path(lake.path("checkpoints")).glob("*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "readers"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_output_is_independent_of_batching_order_and_crashes(
    lake, odd_dir, tmp_path, job, table, readers
):
    baseline_lake = Lake(lake.spark, str(tmp_path / "at-once"))
    catch_up(job, baseline_lake, f"{odd_dir}/{table}.parquet", table)

    rows = read_table(odd_dir, table)
    input_dir = tmp_path / "inbox"
    random.Random(13).shuffle(rows)
    write_input_file(input_dir, table, rows[0::3])
    write_input_file(input_dir, table, rows[1::3])
    catch_up(job, lake, input_dir, table)
    remove_last_checkpoint_commit(lake)
    write_input_file(input_dir, table, rows[2::3])
    catch_up(job, lake, input_dir, table)
    catch_up(job, lake, input_dir, table)

    for read in readers:
        assert not read(baseline_lake).isEmpty()
        assert_same_rows(
            read(lake).drop("etl_updated_ts"),
            read(baseline_lake).drop("etl_updated_ts"),
        )


def test_product_is_removed_from_price_drops_when_price_recovers(lake, tmp_path):
    crawls = [
        (2, "1000", []),
        (3, "800", [800.0]),
        (1, "2000", [800.0]),
        (4, "1601", []),
    ]
    for crawl_day, price, expected in crawls:
        listing = make_listing(
            "A", selling_price=price, crawled_at=f"0{crawl_day}/03/2024, 10:00:00"
        )
        write_input_file(tmp_path / "inbox", "raw_listings", [listing])
        catch_up(monitors.watch_prices, lake, tmp_path / "inbox", "raw_listings")
        assert [
            row.latest_price for row in monitors.price_drops(lake).read().collect()
        ] == expected


def test_csv_files_are_ingested_from_a_landing_folder(lake, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "empty.csv").touch()
    await_all(
        ingest.ingest_files(lake, read_landing_stream(lake.spark, str(landing_dir)))
    )
    for count, name in enumerate(
        ["first.csv", "same again [1] 100%.csv", "z.csv.gz"], start=1
    ):
        content = csv_bytes([make_listing("A", brand="Café")])
        (landing_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        await_all(
            ingest.ingest_files(lake, read_landing_stream(lake.spark, str(landing_dir)))
        )
        assert (
            ingest.read_landed(lake).select("pid", "brand").collect()
            == [("A", "Café")] * count
        )


def test_stream_reads_partitioned_directory_with_parquet_suffix(lake, tmp_path):
    bronze_dir = tmp_path / "bronze.parquet"
    replace_partitions(
        bronze_frame(lake.spark, [loaded("A", 1)]), str(bronze_dir), BY_LOAD
    )
    catch_up(layers.refine_bronze, lake, bronze_dir, "bronze_listings")
    silver_df = make_append_table_reader("silver", "live")(lake)
    assert silver_df.select("pid", "ingestion_date").collect() == [("A", day(1))]


def test_query_failure_stops_remaining_queries(lake, tmp_path):
    input_dir = tmp_path / "inbox"
    write_input_file(input_dir, "raw_listings", [make_listing("A")])
    stream_df = read_parquet_stream(lake.spark, str(input_dir), TABLES["raw_listings"])
    healthy_queries = monitors.monitor_quality(lake, stream_df, every="1 second")
    failing_queries = monitors.watch_prices(
        lake, stream_df.where("raise_error(pid || ' is lost') IS NULL")
    )
    with pytest.raises(Exception, match="A is lost"):
        await_all(healthy_queries + failing_queries)
    assert not lake.spark.streams.active

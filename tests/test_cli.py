"""Test every CLI command end to end on a landing folder of edge-case files."""

import shlex
from pathlib import Path

import pytest

from hemline import commands
from hemline.cli import main
from tests.handmade import csv_bytes, make_listing, edge_case_files

LAKE_ARGS = "--processed {home}/lake"
RAW_ARGS = "--raw {home}/landing"
OUTPUT_ARGS = "--output {scratch}/out"
FRESH_LAKE_ARGS = "--processed {scratch}/out"
STREAM_ARGS = f"stream {FRESH_LAKE_ARGS} --job"
BRONZE_OUTPUT_GLOB = "out/bronze/listings/ingestion_date=*/*.parquet"

# Maps each command line to either an expected output path glob or expected text in stdout.
EXPECTED_OUTPUT_BY_COMMAND = {
    f"raw-to-bronze {FRESH_LAKE_ARGS} {RAW_ARGS} --encoding detect": BRONZE_OUTPUT_GLOB,
    f"raw-to-bronze {FRESH_LAKE_ARGS} --raw {{data}}/raw_files.parquet --raw-format packed": BRONZE_OUTPUT_GLOB,
    f"raw-to-bronze {FRESH_LAKE_ARGS} {RAW_ARGS} --rules strict_numbers drop_keyless": BRONZE_OUTPUT_GLOB,
    f"workflow {FRESH_LAKE_ARGS} {RAW_ARGS} --incremental": "out/gold/brand_summary/*.parquet",
    f"bronze-to-silver {LAKE_ARGS} --only 2024-03-02": "lake/silver/listings/*03-01/*.parquet",
    f"bronze-to-silver {LAKE_ARGS}": "lake/silver/listings/*/*.parquet",
    f"silver-to-gold {LAKE_ARGS}": "lake/gold/category_summary/*.parquet",
    f"curate {LAKE_ARGS} --mart current": "lake/gold/snapshot_brand_summary/*.parquet",
    f"quality-history {LAKE_ARGS} --results {{scratch}}/out": "last_passing_date",
    f"quarantine-rows {LAKE_ARGS} --results {{scratch}}/out": "out/clean/*.parquet",
    f"backfill {FRESH_LAKE_ARGS} {RAW_ARGS}": "out/reports/skipped_files/backfill/*.parquet",
    f"promote {FRESH_LAKE_ARGS} {RAW_ARGS} --results {{scratch}}/results --min-rows 1": "FAIL",
    f"reconcile {FRESH_LAKE_ARGS} {RAW_ARGS}": "superseded_rows",
    f"snapshot {LAKE_ARGS}": "lake/silver/snapshot/*.parquet",
    f"upsert {LAKE_ARGS} {RAW_ARGS}": "lake/silver/current/*-changes/_SUCCESS",
    f"refresh-gold {LAKE_ARGS}": "acme",
    f"star-schema {LAKE_ARGS}": "lake/gold/dim_seller/*.parquet",
    f"price-history {LAKE_ARGS}": "lake/silver/price_history/*.parquet",
    f"compact {LAKE_ARGS} --rows-per-file 20": "largest_file_rows",
    f"register {LAKE_ARGS} --database registered": "lake/catalog/registered",
    f"bucket {LAKE_ARGS} --database bucketed --buckets 2": "lake/silver/by_product/*.parquet",
    f"report {LAKE_ARGS} --name out_of_stock_rate --table daily.bronze": "Tops",
    f"crawl {LAKE_ARGS} --database crawled": "gold_brand_summary",
    f"crawl-raw {LAKE_ARGS} {RAW_ARGS}": "ship.weight",
    f"sql {LAKE_ARGS} --statement 'SELECT brand, avg_price FROM gold'": "acme",
    f"check-files {RAW_ARGS}": "pid,url",
    f"quarantine-csv {RAW_ARGS} {OUTPUT_ARGS}": "out/records/verdict=quarantined/*.parquet",
    f"recode {RAW_ARGS} {OUTPUT_ARGS}": "out/listings/*/*.csv",
    f"recode {RAW_ARGS} {OUTPUT_ARGS} --clean --loadable": "out/skipped_files/*.parquet",
    f"landing-table {RAW_ARGS} --database landed_cli": "ship.weight",
    f"landing-table {RAW_ARGS} --database landed_cli --statement 'TABLE landing'": "Acme",
    f"schema-gate {LAKE_ARGS}": "stored_type",
    f"expire {LAKE_ARGS} --archive {{scratch}}/out --retention-days 9": "lake/history/marts/*/replaced",
    f"sanitize {RAW_ARGS} {OUTPUT_ARGS}": "out/listings/*.parquet",
    f"growth {LAKE_ARGS} {RAW_ARGS}": "total_distinct",
    f"{STREAM_ARGS} csv-ingest --source {{home}}/landing": "out/bronze/landed/*/*/*.parquet",
    f"{STREAM_ARGS} bronze-to-gold --source {{home}}/lake/bronze/listings": "out/gold/*/*/*",
    **{
        f"report {LAKE_ARGS} --name {name} {OUTPUT_ARGS}": "out/*.parquet"
        for name in commands.REPORTS
    },
    **{
        f"audit-raw {RAW_ARGS} --audit {name} {OUTPUT_ARGS}": "out/*.parquet"
        for name in [*commands.RAW_AUDITS, *commands.FILE_AUDITS]
    },
}


def run(line: str, **folders) -> int:
    return main(shlex.split(line.format(**folders)))


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> Path:
    """Return a directory with a landing folder and a lake loaded from it on two run dates."""
    base_dir = tmp_path_factory.mktemp("home")
    (base_dir / "landing").mkdir()
    for i, content in enumerate(edge_case_files()):
        (base_dir / "landing" / f"{i}.csv").write_bytes(content)
    for run_date in ("2024-03-01", "2024-03-02"):
        line = f"workflow {LAKE_ARGS} {RAW_ARGS} --run-date {run_date} --database daily"
        assert run(line, home=base_dir) == 0
    return base_dir


@pytest.mark.parametrize(
    ("line", "outcome"),
    EXPECTED_OUTPUT_BY_COMMAND.items(),
    ids=EXPECTED_OUTPUT_BY_COMMAND,
)
def test_command_produces_expected_output(
    home, odd_dir, tmp_path, capsys, line, outcome
):
    assert run(line, home=home, scratch=tmp_path, data=odd_dir) == 0
    if "/" in outcome:
        assert [*home.glob(outcome), *tmp_path.glob(outcome)]
    else:
        assert outcome in capsys.readouterr().out


def test_recoded_uploads_are_queryable_as_raw_table(home, tmp_path, capsys):
    assert run(f"recode {RAW_ARGS} {OUTPUT_ARGS}", home=home, scratch=tmp_path) == 0
    query_args = f"--raw-csv {tmp_path}/out/listings --statement 'SELECT DISTINCT brand FROM raw'"
    assert run(f"sql {LAKE_ARGS} --database with_raw {query_args}", home=home) == 0
    assert "Élite" in capsys.readouterr().out


def test_streaming_ingest_respects_encoding_option(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_bytes(
        csv_bytes([make_listing("É")], encoding="utf-8")
    )
    line = f"{STREAM_ARGS} csv-ingest --source {tmp_path}/inbox --encoding UTF-8"
    assert run(line, scratch=tmp_path) == 0
    assert spark.read.parquet(f"{tmp_path}/out/bronze/landed").first().pid == "É"


def test_rolls_back_run_by_name(home, tmp_path, capsys):
    folders = {"home": home, "scratch": tmp_path}
    assert (
        run(f"workflow {FRESH_LAKE_ARGS} {RAW_ARGS} --run-date 2024-03-01", **folders)
        == 0
    )
    assert run(f"roll-back {FRESH_LAKE_ARGS} --run 2024-03-01.2", **folders) == 1
    assert "that date has 2024-03-01.1" in capsys.readouterr().err
    assert run(f"roll-back {FRESH_LAKE_ARGS} --run 2024-03-01.1", **folders) == 0
    assert not list(tmp_path.glob(BRONZE_OUTPUT_GLOB))


def test_rebuild_leaves_silver_empty_when_all_loads_failed(home, tmp_path):
    for command in (f"promote {RAW_ARGS}", "rebuild-promoted"):
        line = f"{command} {FRESH_LAKE_ARGS} --results {tmp_path}/results"
        assert run(line, home=home, scratch=tmp_path) == 0
    assert list(tmp_path.glob(BRONZE_OUTPUT_GLOB)) and not list(
        tmp_path.glob("out/silver/*/*/*.parquet")
    )


def test_failed_quality_gate_exits_nonzero_and_prints_error(home, tmp_path, capsys):
    assert (
        run(f"quality-gate {LAKE_ARGS} --results {tmp_path} --min-rows 500", home=home)
        == 1
    )
    assert "hemline: bronze failed row_count_min_500" in capsys.readouterr().err
    assert list(tmp_path.glob("report/part-*")) and list(
        tmp_path.glob("metrics/*.parquet")
    )


def test_quality_gate_can_filter_by_load_date(home, tmp_path, capsys):
    for option, null_pid_count in {"": 2, "--only 2024-03-02": 1}.items():
        assert (
            run(f"quality-gate {LAKE_ARGS} --results {tmp_path} {option}", home=home)
            == 1
        )
        assert f"no_null_pid (observed {null_pid_count})" in capsys.readouterr().err


def test_quality_gate_accepts_custom_checks(home, tmp_path, capsys):
    check = "--reject untitled 'title IS NULL'"
    assert run(f"quality-gate {LAKE_ARGS} --results {tmp_path} {check}", home=home) == 1
    assert "untitled (observed" in capsys.readouterr().err


def test_predict_requires_trained_model(home, capsys):
    assert run(f"predict {LAKE_ARGS} --model stock_out", home=home) == 1
    assert "no stock_out model has been trained" in capsys.readouterr().err
    for command, column in {
        "train": "naive_error",
        "predict": "next_out_of_stock",
    }.items():
        assert run(f"{command} {LAKE_ARGS} --model stock_out", home=home) == 0
        assert column in capsys.readouterr().out


def test_report_does_not_overwrite_existing_directory(home, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(
            f"report {LAKE_ARGS} --name out_of_stock_rate --output {tmp_path}",
            home=home,
        )
    assert (tmp_path / "notes.txt").read_text() == "mine"

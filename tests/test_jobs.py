"""Test batch job output, idempotency and failure recovery."""

import logging
import math
import os
from collections import Counter
from dataclasses import replace
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, raise_error, when

from hemline import schema
from hemline.ingest.raw import RawBatch, RawSource
from hemline.jobs import compaction, daily, layers, queries, star
from hemline.jobs.incremental import CurrentBrandSummary
from hemline.jobs.upsert import get_current_silver_table, merge_uploads
from hemline.jobs.workflow import run_workflow
from hemline.lake import Lake, create_lake_with_external_bronze
from hemline.plans import bronze, gold, silver
from hemline.plans.rules import Rules
from hemline.quality.checks import BRONZE_CHECKS
from hemline.quality.gate import QualityGateError
from hemline.sources.keyed_table import KeyedTable
from hemline.sources.tables import bronze_listings
from tests.compare import assert_same_rows, data_files, read_table, records
from tests.handmade import (
    bronze_frame,
    csv_bytes,
    day,
    make_listing,
    loaded,
    raw_frame,
    utc,
)
from tests.plain_python import norm

RUN_TS = utc(2024, 3, 11, 6)
SMALL_BATCH_CHECKS = replace(BRONZE_CHECKS, min_rows=2)


def landing(landing_dir: Path, *listings: dict) -> RawSource:
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / "upload.csv").write_bytes(csv_bytes(listings))
    return RawSource(str(landing_dir))


def create_raw_batch(spark, *listings: dict) -> RawBatch:
    return RawBatch(raw_frame(spark, listings), None)


def keys(df) -> list[tuple]:
    return sorted((row.pid, row.ingestion_date.day) for row in df.collect())


def inject_task_failure(df):
    """Return a DataFrame that raises an error in the task that processes product B."""
    failing_pid = when(col("pid") == "B", raise_error("task lost")).otherwise(
        col("pid")
    )
    return df.repartition(2).withColumn("pid", failing_pid)


def test_load_overwrites_only_its_date_partition(lake, tmp_path):
    layers.load_bronze(
        lake, landing(tmp_path / "raw", make_listing("A"), make_listing("B")), day(1)
    )
    initial_files = data_files(lake.bronze)
    layers.load_bronze(
        lake, landing(tmp_path / "raw", make_listing("A"), make_listing("C")), day(2)
    )
    for _ in range(2):
        source = landing(tmp_path / "raw", make_listing("D"), make_listing("D"))
        bronze_df = layers.load_bronze(lake, source, day(2))
        assert keys(bronze_df) == [("A", 1), ("B", 1), ("D", 2)]
    assert initial_files.items() <= data_files(lake.bronze).items()
    assert keys(lake.read_bronze(first_day=day(2))) == [("D", 2)]
    assert lake.spark.read.parquet(lake.bronze).schema == schema.BRONZE


def test_skipped_files_are_reported(lake, tmp_path):
    source = landing(tmp_path / "raw", make_listing("A"))
    incomplete_csv = csv_bytes([make_listing("B")], schema.REQUIRED_COLUMNS[:-1])
    (tmp_path / "raw" / "bad.csv").write_bytes(incomplete_csv)
    assert keys(layers.load_bronze(lake, source, day(1))) == [("A", 1)]
    report_path = lake.path("reports", "skipped_files", "2024-03-01")
    [skipped] = lake.spark.read.parquet(report_path).collect()
    assert (
        skipped.file_name.endswith("/bad.csv")
        and skipped.missing_required == "crawled_at"
    )


def test_hidden_and_empty_uploads_are_reported(lake, tmp_path):
    source = landing(tmp_path / "raw é", make_listing("A"))
    landing(tmp_path / "raw é" / "late", make_listing("B"))
    content = csv_bytes([make_listing("C")])
    for name in ("_export.csv", "late/.upload.csv.part"):
        Path(source.location, name).write_bytes(content)
    for name in ("nothing yet.csv", "_SUCCESS"):
        Path(source.location, name).touch()
    assert keys(layers.load_bronze(lake, source, day(1))) == [("A", 1), ("B", 1)]
    report = lake.spark.read.parquet(
        lake.path("reports", "skipped_files", "2024-03-01")
    ).collect()
    assert sorted((Path(row.file_name).name, row.reason) for row in report) == [
        (".upload.csv.part", "hidden"),
        ("_export.csv", "hidden"),
        ("nothing%20yet.csv", "empty"),
    ]


def test_empty_reload_fails_instead_of_silently_leaving_stale_rows(lake, tmp_path):
    source = landing(tmp_path / "raw", make_listing("A"))
    layers.load_bronze(lake, source, day(1))
    (tmp_path / "raw" / "upload.csv").write_bytes(
        csv_bytes([make_listing("B")], ["pid"])
    )
    with pytest.raises(layers.EmptyLoadError, match="2024-03-01"):
        layers.load_bronze(lake, source, day(1))
    os.utime(tmp_path / "raw" / "upload.csv", (0, utc(2024, 3, 1, 12).timestamp()))
    with pytest.raises(layers.EmptyLoadError, match="2024-03-01"):
        layers.backfill_bronze(lake, source.read(lake.spark))
    assert keys(lake.read_bronze()) == [("A", 1)]
    assert (
        lake.spark.read.parquet(
            lake.path("reports", "skipped_files", "2024-03-01")
        ).count()
        == 1
    )


def test_any_record_rule_deduplicates_by_pid(spark):
    listings = [
        make_listing("A", seller="x"),
        make_listing("A"),
        make_listing(None),
        make_listing(None),
    ]
    bronze_df = bronze.single_load(
        raw_frame(spark, listings), day(1), Rules(any_record=True)
    )
    assert_same_rows(bronze_df.select("pid"), [("A",), (None,)])


def test_workflow_applies_configured_rules(lake, tmp_path):
    details = '[{"Fit": "Slim"}, {"Care": "Cold"}]'
    edge_case_listing = make_listing(
        "A", selling_price="Rs. 799", product_details=details
    )
    expected_by_rules = {
        Rules(): [("A", 0.799, [("Fit", "Slim")]), (None, 800.0, None)],
        Rules(drop_keyless=True, strict_numbers=True, merge_details=True): [
            ("A", 799.0, [("Fit", "Slim"), ("Care", "Cold")])
        ],
    }
    for rules, expected in expected_by_rules.items():
        source = landing(tmp_path / "raw", edge_case_listing, make_listing(None))
        run_workflow(replace(lake, rules=rules), source, day(1))
        silver_df = lake.read_silver().select("pid", "selling_price_num", "details_map")
        assert_same_rows(silver_df, expected)


def test_failed_load_leaves_bronze_unchanged(lake):
    layers.import_bronze(lake, bronze_frame(lake.spark, [loaded("OLD", 1)]))
    failing_df = inject_task_failure(
        bronze_frame(lake.spark, [loaded("A", 1), loaded("B", 1)])
    )
    with pytest.raises(Exception, match="task lost"):
        layers.import_bronze(lake, failing_df)
    assert keys(lake.read_bronze()) == [("OLD", 1)]


def test_external_bronze_is_read_only(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="not this lake's"):
        layers.load_bronze(
            create_lake_with_external_bronze(spark, odd_dir),
            landing(tmp_path, make_listing("A")),
            day(1),
        )


def test_backfill_overwrites_only_affected_partitions(lake):
    layers.import_bronze(
        lake, bronze_frame(lake.spark, [loaded("OLD", 1), loaded("GONE", 4)])
    )
    unaffected_files = data_files(f"{lake.bronze}/ingestion_date=2024-03-01")
    batch = create_raw_batch(
        lake.spark, make_listing("A"), make_listing("A", upload_date=day(5))
    )
    for _ in range(2):
        assert keys(layers.backfill_bronze(lake, batch)) == [
            ("A", 4),
            ("A", 5),
            ("OLD", 1),
        ]
    assert unaffected_files.items() <= data_files(lake.bronze).items()
    with pytest.raises(Exception, match="upload_date"):
        layers.backfill_bronze(
            lake, create_raw_batch(lake.spark, make_listing("A", upload_date=None))
        )


def test_full_refresh_overwrites_silver_and_gold(spark, lake, odd_dir, caplog):
    previous_lake = Lake(spark, lake.root, f"{odd_dir}/bronze_listings.parquet")
    layers.build_silver(previous_lake)
    layers.build_gold(previous_lake)
    bronze_row = loaded("A", 20, product_details='{"Fit": "Slim"}')
    layers.import_bronze(lake, bronze_frame(spark, [bronze_row]))
    with caplog.at_level(logging.INFO, "hemline"):
        layers.build_silver(lake, RUN_TS)
        layers.build_gold(lake, RUN_TS)
    assert (
        "bronze schema: struct<_id" in caplog.text
        and "silver schema: struct<_id" in caplog.text
    )
    [row] = records(spark.read.parquet(lake.silver))
    assert set(row) == set(schema.SILVER.names)
    assert (row["details_map"], row["etl_updated_ts"]) == ([("Fit", "Slim")], RUN_TS)
    for mart in gold.MARTS:
        mart_df = spark.read.parquet(lake.gold(mart.name))
        assert mart_df.schema == mart.columns
        assert_same_rows(
            mart_df.select("total_products", "etl_updated_ts"), [(1, RUN_TS)]
        )


def collect_all_layers(lake):
    layer_dfs = [
        lake.read_bronze(),
        lake.read_silver(),
        *map(lake.read_mart, gold.MARTS),
    ]
    return [records(df) for df in layer_dfs]


@pytest.mark.parametrize(
    ("stage", "module", "step"),
    [
        ("bronze", bronze, "single_load"),
        ("silver", silver, "enrich"),
        ("gold", gold, "subtotals"),
    ],
)
def test_failed_workflow_leaves_layers_intact_and_can_be_restarted(
    lake, tmp_path, monkeypatch, stage, module, step
):
    reference_lake = Lake(lake.spark, str(tmp_path / "undisturbed"))
    source_1 = landing(tmp_path / "1", make_listing("A"))
    source_2 = landing(tmp_path / "2", make_listing("A"), make_listing("B"))
    for target, source, day_num in [
        (reference_lake, source_1, 1),
        (reference_lake, source_2, 2),
        (lake, source_1, 1),
    ]:
        run_workflow(target, source, day(day_num), run_ts=RUN_TS)
    layer_order = ["bronze", "silver", "gold"]
    pending_layers = layer_order[layer_order.index(stage) :]
    files_before = [data_files(lake.path(layer)) for layer in pending_layers]

    original_step = getattr(module, step)

    def failing_step(df, *args):
        return original_step(inject_task_failure(df).dropna(subset="pid"), *args)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="task lost"):
        patch.setattr(module, step, failing_step)
        run_workflow(lake, source_2, day(2), run_ts=RUN_TS)
    assert [data_files(lake.path(layer)) for layer in pending_layers] == files_before

    run_workflow(lake, source_2, day(2), run_ts=RUN_TS, start_at=stage)
    for actual, expected in zip(
        collect_all_layers(lake), collect_all_layers(reference_lake)
    ):
        assert_same_rows(actual, expected)


def test_failed_mart_write_leaves_all_marts_unchanged(lake, tmp_path, monkeypatch):
    run_workflow(lake, landing(tmp_path / "raw", make_listing("A")), day(1))
    marts_before = collect_all_layers(lake)[2:]
    original_summarize = gold.summarize

    def failing_summarize(totals_df, mart, run_ts):
        df = original_summarize(totals_df, mart, run_ts)
        return (
            df.where("isnull(raise_error(brand_norm))")
            if mart == gold.BRAND_SUMMARY
            else df
        )

    monkeypatch.setattr(gold, "summarize", failing_summarize)
    with pytest.raises(Exception, match="acme"):
        run_workflow(lake, landing(tmp_path / "raw", make_listing("B")), day(2))
    assert collect_all_layers(lake)[2:] == marts_before


def test_incremental_runs_match_full_refresh_and_preserve_earlier_partitions(
    lake, tmp_path
):
    full_refresh_lake = Lake(lake.spark, str(tmp_path / "rebuilt"))
    batches = [
        (1, [make_listing("A"), make_listing(None, brand=None)]),
        (2, [make_listing("A", brand="Gone"), make_listing("B")]),
        (
            2,
            [
                make_listing("A", selling_price="300"),
                make_listing("C", category="Bags"),
            ],
        ),
    ]
    initial_files = {}
    for day_num, listings in batches:
        source = landing(tmp_path / "raw", *listings)
        run_workflow(full_refresh_lake, source, day(day_num), run_ts=RUN_TS)
        quality_kwargs = (
            {"results_dir": f"{tmp_path}/results", "suite": SMALL_BATCH_CHECKS}
            if day_num > 1
            else {}
        )
        run_workflow(
            lake,
            source,
            day(day_num),
            run_ts=RUN_TS,
            incremental=True,
            **quality_kwargs,
        )
        initial_files = initial_files or data_files(lake.silver) | data_files(
            lake.load_totals
        )
    assert initial_files.items() <= data_files(lake.root).items()
    for actual, expected in zip(
        collect_all_layers(lake), collect_all_layers(full_refresh_lake)
    ):
        assert_same_rows(actual, expected)


def test_incremental_gold_includes_all_silver_partitions(lake):
    layers.import_bronze(
        lake, bronze_frame(lake.spark, [loaded("A", 1), loaded("A", 2)])
    )
    layers.build_silver(lake)
    assert (
        layers.build_gold(lake, only=[day(2)])["brand_summary"].first().total_products
        == 2
    )


def test_incremental_gold_excludes_partitions_removed_from_silver(spark, lake, odd_dir):
    previous_lake = replace(lake, external_bronze=f"{odd_dir}/bronze_listings.parquet")
    layers.build_silver(previous_lake)
    layers.build_gold(previous_lake)
    layers.import_bronze(lake, bronze_frame(spark, [loaded("A", 20)]))
    layers.build_silver(lake)
    assert layers.build_gold(lake, only=[day(20)])["brand_summary"].count() == 1


def test_incremental_daily_workflow(spark, data_dir):
    expected_df = queries.raw_to_gold_workflow(spark, data_dir)
    assert_same_rows(queries.incremental_daily_workflow(spark, data_dir), expected_df)


def test_quality_gate_failure_stops_workflow_after_bronze(lake, tmp_path):
    source = landing(tmp_path / "raw", make_listing("A"))
    with pytest.raises(QualityGateError, match="row_count_min_100"):
        run_workflow(lake, source, day(1), results_dir=f"{tmp_path}/results")
    assert Path(lake.bronze).exists() and not Path(lake.silver).exists()


def test_promotion_is_idempotent_and_skips_failed_days(lake, tmp_path):
    valid_rows = [
        make_listing(pid, upload_date=day(day_num))
        for pid in "AB"
        for day_num in (4, 7)
    ]
    bad_price_load = [
        make_listing("A", upload_date=day(5)),
        make_listing("B", upload_date=day(5), selling_price="0"),
    ]
    undersized_load = [make_listing("A", upload_date=day(6))]
    for _ in range(2):
        batch = create_raw_batch(
            lake.spark, *valid_rows, *bad_price_load, *undersized_load
        )
        status_df = daily.promote_passing_days(
            lake, batch, str(tmp_path / "results"), SMALL_BATCH_CHECKS
        )
        expected = [(day(day_num), "PASS", 2) for day_num in (4, 7)] + [
            (day(day_num), "FAIL", 0) for day_num in (5, 6)
        ]
        assert_same_rows(
            status_df.select("upload_date", "status", "silver_rows"), expected
        )
        assert lake.read_bronze().count() == 7
        assert lake.read_mart(gold.BRAND_SUMMARY).first().total_products == 4
    corrected_batch = create_raw_batch(
        lake.spark, *(make_listing(pid, upload_date=day(5)) for pid in "AB")
    )
    status_df = daily.promote_passing_days(
        lake, corrected_batch, str(tmp_path / "results"), SMALL_BATCH_CHECKS
    )
    assert_same_rows(status_df.select("upload_date", "status"), [(day(5), "PASS")])
    assert lake.read_mart(gold.BRAND_SUMMARY).first().total_products == 6


def test_rebuild_excludes_loads_that_failed_quality_checks(lake, tmp_path):
    batch = create_raw_batch(
        lake.spark,
        make_listing("A"),
        make_listing("B"),
        make_listing("C", upload_date=day(5)),
    )
    daily.promote_passing_days(
        lake, batch, str(tmp_path / "results"), SMALL_BATCH_CHECKS
    )
    assert len(keys(layers.build_silver(lake))) == 3
    daily.rebuild_promoted(lake, str(tmp_path / "results"))
    assert keys(lake.read_silver()) == [("A", 4), ("B", 4)]
    assert lake.read_mart(gold.BRAND_SUMMARY).first().total_products == 2


def test_reconciliation_fails_when_a_layer_has_lost_rows(lake):
    batch = create_raw_batch(
        lake.spark,
        make_listing("A"),
        make_listing("A"),
        make_listing("A", seller=""),
        make_listing(None),
    )
    assert daily.load_and_reconcile(lake, batch).collect() == [
        (day(4), 4, 1, 1, 2, 2, 2)
    ]
    layers.import_bronze(lake, bronze_frame(lake.spark, [loaded("A", 4)]))
    with pytest.raises(daily.ReconciliationError, match="2024-03-04"):
        daily.reconcile(lake, daily.count_raw_duplicates(batch.listings))


def test_compact_bronze_files(spark, data_dir):
    row_counts = Counter(
        row["ingestion_date"] for row in read_table(data_dir, "bronze_listings")
    )
    expected = [
        (ingestion_date, count, 1, count)
        for ingestion_date, count in row_counts.items()
    ]
    assert_same_rows(queries.compact_bronze_files(spark, data_dir), expected)


@pytest.mark.parametrize("limit", [37, 200])
def test_in_place_compaction_bounds_file_count_and_size_and_preserves_rows(
    lake, sample_dir, limit
):
    layers.import_bronze(lake, bronze_listings(lake.spark, sample_dir).repartition(8))
    compaction.compact_loads(lake.read_bronze(), lake.bronze, limit)
    assert_same_rows(lake.read_bronze(), read_table(sample_dir, "bronze_listings"))
    for partition in compaction.summarize_file_layout(
        lake.spark, lake.bronze
    ).collect():
        min_files = math.ceil(partition.row_count / limit)
        assert (
            min_files <= partition.file_count <= 2 * min_files
            and partition.largest_file_rows <= limit
        )


def test_merge_is_idempotent_and_atomic(lake):
    existing_rows = [loaded(pid, 1, crawled_ts=utc(2024, 3, 1, 10)) for pid in "AB"]
    layers.import_bronze(lake, bronze_frame(lake.spark, existing_rows))
    updated_fields = {
        "crawled_at": "02/03/2024, 10:00:00",
        "selling_price": "500",
        "brand": " NEW ",
    }
    listings = [
        make_listing("A", **updated_fields),
        make_listing("B", brand="Stale"),
        make_listing("C"),
    ]
    uploads_df = raw_frame(lake.spark, listings)
    merged_rows = records(merge_uploads(lake, uploads_df))
    assert_same_rows(
        map(
            itemgetter("pid", "merge_action", "brand_norm", "discount_ratio"),
            merged_rows,
        ),
        [
            ("A", "updated", "new", 0.5),
            ("B", None, "acme", 0.2),
            ("C", "inserted", "acme", 0.2),
        ],
    )
    failing_df = inject_task_failure(
        raw_frame(lake.spark, [make_listing("B", **updated_fields), make_listing("D")])
    )
    with pytest.raises(Exception, match="task lost"):
        merge_uploads(lake, failing_df)
    assert_same_rows(get_current_silver_table(lake).read(), merged_rows)
    assert_same_rows(merge_uploads(lake, uploads_df), merged_rows)


def recompute_brand_summary(lake, as_of):
    silver_df = silver.enrich(lake.read_bronze(last_day=as_of))
    metric_columns = ["selling_price_num", "average_rating_num"]
    current_df = silver.get_current_products(silver_df, "brand_norm", *metric_columns)
    avg_exprs = map(avg, metric_columns)
    return current_df.groupBy("brand_norm").agg(
        F.count("*"), *avg_exprs, F.max("ingestion_date")
    )


def test_incremental_summary_matches_full_recompute_after_every_load(spark, odd_dir):
    lake = create_lake_with_external_bronze(spark, odd_dir)
    summary = CurrentBrandSummary(lake)
    summary.start(as_of=day(2))
    summary.catch_up()
    files_before = data_files(lake.root)
    summary.apply_load(day(15))
    summary.apply_load(day(4))
    assert data_files(lake.root) == files_before
    for as_of in map(day, (2, 4, 9, 15)):
        summary_df = summary.read(as_of).drop("rows_added", "rows_retracted")
        assert_same_rows(summary_df, recompute_brand_summary(lake, as_of))


def test_summary_handles_late_replaced_and_removed_loads(lake):
    def make_load_action(*rows):
        return lambda: layers.import_bronze(lake, bronze_frame(lake.spark, rows))

    actions = [
        make_load_action(loaded("A", 2), loaded("B", 2), loaded("C", 2)),
        make_load_action(loaded("A", 5, selling_price_num=10.0)),
        make_load_action(loaded("A", 3, brand="Late"), loaded("B", 3, brand="Late")),
        make_load_action(loaded("D", 5, brand="Fixed")),
        lambda: lake.take_out(lake.bronze, [day(2)]),
    ]
    for action in actions:
        action()
        CurrentBrandSummary(lake).catch_up()
        summary_df = (
            CurrentBrandSummary(lake).read().drop("rows_added", "rows_retracted")
        )
        assert_same_rows(summary_df, recompute_brand_summary(lake, None))
    files_before = data_files(lake.root)
    CurrentBrandSummary(lake).catch_up()
    assert data_files(lake.root) == files_before


@pytest.mark.parametrize("lost_write", ["upsert", "replace"])
def test_catch_up_completes_partial_load_and_drops_empty_brands(
    lake, monkeypatch, lost_write
):
    rows = [loaded("A", 1, brand="Old"), loaded("B", 1), loaded("C", 2)]
    rows += [loaded("A", 3), loaded("C", 3, brand="New")]
    layers.import_bronze(lake, bronze_frame(lake.spark, rows))
    summary = CurrentBrandSummary(lake)
    summary.start(as_of=day(2))
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, lost_write, lambda *_: None)
        summary.catch_up()
    summary.catch_up()
    counts_df = summary.read().select(
        "brand_norm", "total_products", "rows_added", "rows_retracted"
    )
    assert_same_rows(counts_df, [("acme", 2, 1, 1), ("new", 1, 1, 0)])
    assert keys(summary.members.read()) == [("A", 3), ("B", 1), ("C", 3)]


def assert_star_schema_integrity(denormalized_df, data_dir):
    dim_columns = ["brand", "category", "sub_category", "seller"]
    fact_columns = ["pid", "ingestion_date", "selling_price_num"]
    expected = [
        (
            *(row[name] for name in fact_columns),
            *(norm(row[name]) for name in dim_columns),
        )
        for row in read_table(data_dir, "bronze_listings")
    ]
    assert_same_rows(
        denormalized_df.select(
            *fact_columns, *(f"{name}_norm" for name in dim_columns)
        ),
        expected,
    )
    rows = denormalized_df.collect()
    for dimension, columns in star.DIMENSIONS.items():
        pairs = {
            (row[f"{dimension}_key"], tuple(row[name] for name in columns))
            for row in rows
        }
        distinct_keys = {key for key, _ in pairs} - {None}
        assert len(pairs) == len(distinct_keys) == len({member for _, member in pairs})


def test_gold_star_schema(spark, data_dir):
    assert_star_schema_integrity(queries.gold_star_schema(spark, data_dir), data_dir)


def test_resolves_surrogate_key_collisions_and_detects_orphaned_foreign_keys(
    lake, odd_dir, monkeypatch
):
    original_member_key = star.member_key

    def colliding_member_key(columns, salt):
        return original_member_key(columns, salt) % (2**62 if salt else 2)

    monkeypatch.setattr(star, "member_key", colliding_member_key)
    tables = star.build_star_schema(
        lake, silver.enrich(bronze_listings(lake.spark, odd_dir))
    )
    assert_star_schema_integrity(star.denormalize_star_schema(tables), odd_dir)
    incomplete_dim_df = tables["dim_seller"].where("seller_norm IS NOT NULL")
    with pytest.raises(star.ReferentialIntegrityError, match="seller_key"):
        star.check_foreign_keys({**tables, "dim_seller": incomplete_dim_df})

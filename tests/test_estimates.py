"""Test that approximate reports stay within their error bounds relative to exact counts."""

import random
from collections import Counter, defaultdict

import pytest

from hemline.reports import queries
from hemline.reports.sketches import (
    SKETCH_COLUMNS,
    estimate_catalogue_growth,
    store_daily_sketches,
)
from tests.compare import assert_same_rows, read_table
from tests.handmade import day, make_listing, raw_frame, write_tables
from tests.plain_python import norm


def test_catalogue_growth_is_exact_below_sketch_capacity(spark, data_dir):
    listings = read_table(data_dir, "raw_listings")
    expected = []
    for column in SKETCH_COLUMNS:
        seen = set()
        for upload_date in sorted({row["upload_date"] for row in listings}):
            values = [
                row[column] for row in listings if row["upload_date"] == upload_date
            ]
            values = [value for value in values if value is not None]
            seen.update(values)
            expected.append(
                (upload_date, column, len(values), len(set(values)), len(seen))
            )
    assert_same_rows(queries.approx_catalogue_growth(spark, data_dir), expected)


def test_saturated_sketches_stay_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    listings_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS pid",
        "date_add(DATE '2024-03-01', int(id / 100000)) AS upload_date",
    )

    def estimate_growth(df, subdir):
        sketches_df = store_daily_sketches(df, f"{tmp_path}/{subdir}", ["pid"])
        return estimate_catalogue_growth(sketches_df).drop("filled_rows")

    baseline_df = estimate_growth(listings_df, "once")
    with_duplicates_df = estimate_growth(
        listings_df.union(listings_df).repartition(5), "repeated"
    )
    assert_same_rows(with_duplicates_df, baseline_df)
    estimates = [row.total_distinct for row in sorted(baseline_df.collect())]
    assert estimates == pytest.approx([100_000, 200_000, 200_000], rel=0.05)


def test_new_upload_date_extends_stored_sketches(spark, tmp_path):
    for day_num, pids in {4: "ABC", 5: "CD"}.items():
        uploads_df = raw_frame(
            spark, [make_listing(pid, upload_date=day(day_num)) for pid in pids]
        )
        sketches_df = store_daily_sketches(uploads_df, str(tmp_path), ["pid"])
    assert_same_rows(
        estimate_catalogue_growth(sketches_df),
        [(day(4), "pid", 3, 3, 3), (day(5), "pid", 2, 2, 4)],
    )


def test_price_percentiles_are_within_rank_error(spark, data_dir):
    prices_by_category = defaultdict(list)
    for row in read_table(data_dir, "bronze_listings"):
        if row["selling_price_num"] is not None:
            prices_by_category[norm(row["category"])].append(row["selling_price_num"])
    actual = queries.approx_price_percentiles(spark, data_dir).collect()
    percentiles = (10, 25, 50, 75, 90, 99)
    expected = [
        (name, pct, len(prices))
        for name, prices in prices_by_category.items()
        for pct in percentiles
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    for category, pct, count, price in actual:
        assert price in prices_by_category[category]
        assert (
            sum(other < price for other in prices_by_category[category])
            <= count * (pct + 1) / 100 + 1
        )
        assert (
            sum(other <= price for other in prices_by_category[category])
            >= count * (pct - 1) / 100 - 1
        )


def compute_exact_frequent_values(data_dir):
    listings = read_table(data_dir, "raw_listings")
    counts = Counter(
        (column, row[column]) for row in listings for column in SKETCH_COLUMNS
    )
    return [
        (column, value, count, len(listings))
        for (column, value), count in counts.items()
        if value is not None and count * 100 >= len(listings)
    ]


def test_frequent_values_match_exact_counts(spark, data_dir):
    expected = compute_exact_frequent_values(data_dir)
    assert_same_rows(queries.approx_dominant_values(spark, data_dir), expected)


def test_detects_value_at_frequency_threshold_among_rare_values(spark, tmp_path):
    pids = (
        ["just enough"] * 200
        + ["not quite"] * 199
        + [f"rare {n}" for n in range(19_601)]
    )
    random.Random(9).shuffle(pids)
    data_dir = write_tables(
        tmp_path, raw_listings=[make_listing(pid, brand=None) for pid in pids]
    )
    expected = [("pid", "just enough", 200, 20_000)]
    assert_same_rows(queries.approx_dominant_values(spark, data_dir), expected)

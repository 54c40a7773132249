"""Test the marts that merge brand aliases and deduplicate relisted articles."""

from collections import Counter, defaultdict
from statistics import fmean

from hemline.jobs import curated, queries
from hemline.matching.queries import brand_alias_groups, match_relisted_products
from hemline.plans.silver import enrich
from tests.compare import assert_same_rows
from tests.handmade import bronze_frame, loaded
from tests.plain_python import current_rows, norm


def test_gold_united_brands(spark, data_dir):
    aliases_df = brand_alias_groups(spark, data_dir).select(
        "brand_norm", "canonical_brand"
    )
    canonical_brands = dict(aliases_df.collect())
    prices_by_brand = defaultdict(list)
    for row in current_rows(data_dir):
        brand = norm(row["brand"])
        prices_by_brand[canonical_brands.get(brand, brand)].append(
            row["selling_price_num"]
        )
    expected = []
    for brand, prices in prices_by_brand.items():
        non_null_prices = [price for price in prices if price is not None]
        expected.append(
            (brand, len(prices), fmean(non_null_prices) if non_null_prices else None)
        )
    summary_df = queries.gold_united_brands(spark, data_dir)
    assert_same_rows(
        summary_df.select("brand_norm", "total_products", "avg_selling_price"), expected
    )


def test_article_summary_deduplicates_reloaded_and_relisted_products(lake):
    rows = [
        loaded("A", 1, title="Navy Tee", selling_price_num=100.0),
        loaded("A", 2, title="Navy Tee", selling_price_num=700.0),
        loaded("RELISTED", 2, title="TEE, NAVY"),
        loaded("OTHER", 2, title="Olive Tee", selling_price_num=900.0),
        loaded(None, 2, title="Keyless Tee"),
    ]
    curated.build_article_summary(lake, enrich(bronze_frame(lake.spark, rows)))
    summary_df = lake.read_mart(curated.ARTICLE_SUMMARY).drop("etl_updated_ts")
    assert_same_rows(summary_df, [("acme", "tops", 2, 800.0, 4.0, 0.2)])


def test_gold_article_summary(spark, data_dir):
    article_pids = {
        row.article_pid for row in match_relisted_products(spark, data_dir).collect()
    }
    canonical_rows = [
        row for row in current_rows(data_dir) if row["pid"] in article_pids
    ]
    expected_counts = Counter(
        (norm(row["brand"]), norm(row["category"])) for row in canonical_rows
    )
    summary_df = queries.gold_article_summary(spark, data_dir)
    counts_df = summary_df.select("brand_norm", "category_norm", "total_products")
    assert_same_rows(
        counts_df, [(*group_key, count) for group_key, count in expected_counts.items()]
    )

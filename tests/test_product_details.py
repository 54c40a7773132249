"""Test product details queries against results computed with Python's ``json`` module."""

from collections import Counter, defaultdict
from statistics import fmean

from hemline.jobs.queries import bronze_to_silver
from hemline.reports.queries import (
    attribute_coverage,
    attribute_facets,
    merge_product_details,
)
from tests.compare import assert_same_rows, read_table
from tests.plain_python import current_rows, parse_detail_objects, merged_details, norm


def test_bronze_to_silver(spark, data_dir):
    expected = []
    for row in read_table(data_dir, "bronze_listings"):
        details_text = None
        if objects := parse_detail_objects(row["product_details"]):
            entries = sorted(objects[0].items())
            details_text = "|".join(
                key if value is None else f"{key}={value}" for key, value in entries
            )
        actual = row["actual_price_num"]
        selling = row["selling_price_num"]
        discount = (None, None)
        if actual and selling is not None:
            discount = ((actual - selling) / actual, (actual - selling) / actual > 0)
        keys = (norm(row["brand"]), norm(row["category"]))
        expected.append(
            (row["pid"], row["ingestion_date"], *keys, details_text, *discount)
        )
    assert_same_rows(bronze_to_silver(spark, data_dir), expected)


def test_merge_product_details(spark, data_dir):
    expected = [
        (row["pid"], row["ingestion_date"], *entry)
        for row in read_table(data_dir, "bronze_listings")
        for entry in merged_details(row["product_details"]).items()
    ]
    assert_same_rows(merge_product_details(spark, data_dir), expected)


def test_attribute_facets(spark, data_dir):
    facets = defaultdict(lambda: defaultdict(list))
    for row in current_rows(data_dir):
        for attribute, value in merged_details(row["product_details"]).items():
            if norm(value):
                facet = facets[norm(row["category"]), attribute]
                facet[norm(value)].append(row["selling_price_num"])
    expected = []
    for facet, values in facets.items():
        ranked = sorted(values.items(), key=lambda item: (-len(item[1]), item[0]))[:10]
        for rank, (value, prices) in enumerate(ranked, start=1):
            non_null_prices = [price for price in prices if price is not None]
            expected.append(
                (
                    *facet,
                    rank,
                    value,
                    len(prices),
                    fmean(non_null_prices) if non_null_prices else None,
                )
            )
    assert_same_rows(attribute_facets(spark, data_dir), expected)


def test_attribute_coverage(spark, data_dir):
    category_sizes = Counter()
    attribute_counts = Counter()
    first_object_counts = Counter()
    for row in current_rows(data_dir):
        category, details = norm(row["category"]), row["product_details"]
        category_sizes[category] += 1
        merged_keys, first_object_keys = (
            {(category, key) for key, value in attributes.items() if norm(value)}
            for attributes in (
                merged_details(details),
                (parse_detail_objects(details) or [{}])[0],
            )
        )
        attribute_counts.update(merged_keys)
        first_object_counts.update(first_object_keys & merged_keys)
    expected = [
        (*key, count, first_object_counts[key], count / category_sizes[key[0]])
        for key, count in attribute_counts.items()
    ]
    assert_same_rows(attribute_coverage(spark, data_dir), expected)

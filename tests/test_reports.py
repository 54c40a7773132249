"""Test reports against hand-computed results and check the ordering of sorted reports."""

import pytest

from hemline.history.products import inflated_discounts, lifecycles
from hemline.history.trends import cohort_retention
from hemline.plans.silver import enrich
from hemline.quality.price_audits import misreading_impact
from hemline.reports import queries
from hemline.reports.assortment import attribute_shares
from tests.compare import assert_same_rows
from tests.handmade import bronze_frame, day, loaded

SORT_COLUMN_BY_REPORT = {
    "avg_discount_by_category": "avg_discount",
    "out_of_stock_rate": "out_of_stock_rate",
    "product_distribution": "total_products",
}


@pytest.mark.parametrize(("report", "measure"), SORT_COLUMN_BY_REPORT.items())
def test_report_is_sorted_descending(spark, sample_dir, report, measure):
    values = [
        row[measure] for row in getattr(queries, report)(spark, sample_dir).collect()
    ]
    assert len(set(values)) >= 8
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=True
    )


def test_churned_cohort_has_zero_retention(spark):
    rows = [
        loaded("A", 1),
        loaded("B", 1),
        loaded("C", 2),
        loaded("A", 4),
        loaded(None, 5),
    ]
    expected = [(1, 1, 2, 1.0), (1, 2, 0, 0.0), (1, 4, 1, 0.5), (1, 5, 0, 0.0)]
    expected += [(2, 2, 1, 1.0), (2, 4, 0, 0.0), (2, 5, 0, 0.0)]
    assert_same_rows(
        cohort_retention(bronze_frame(spark, rows)),
        [
            (day(cohort_day), day(load_day), *metrics)
            for cohort_day, load_day, *metrics in expected
        ],
    )


def test_attribute_shares_exclude_null_and_blank_values(spark):
    details = [
        '{"Fit": null}',
        '{"Fit": " "}',
        '{"Fit": "Slim"}',
        '[{"Fit": ""}, {"Fit": "Boxy"}]',
    ]
    rows = [loaded(text, 1, product_details=text) for text in details]
    shares = attribute_shares(enrich(bronze_frame(spark, rows)))
    assert_same_rows(shares, [("tops", "Fit", 2, 1, 0.5)])


def test_null_price_does_not_count_as_price_change(spark):
    prices = {"STEADY": [800.0, None, 800.0], "CUT": [None, 800.0, None, 700.0]}
    rows = [
        loaded(pid, load_day, selling_price_num=price)
        for pid, history in prices.items()
        for load_day, price in enumerate(history, start=1)
    ]
    changes = lifecycles(bronze_frame(spark, rows)).select("pid", "price_changes")
    assert_same_rows(changes, [("STEADY", 0), ("CUT", 1)])


def test_inflated_discounts_flags_only_list_price_markups(spark):
    updated_prices = {
        "RAISED": (1600.0, 800.0),
        "REALLY CUT": (1600.0, 700.0),
        "BARELY RAISED": (1020.0, 800.0),
        "MISREAD": (99_000.0, 800.0),
    }
    rows = [loaded(pid, 1) for pid in updated_prices] + [
        loaded("RAISED", 2, actual_price_num=None)
    ]
    for pid, (list_price, price) in updated_prices.items():
        rows.append(
            loaded(pid, 3, actual_price_num=list_price, selling_price_num=price)
        )
    assert_same_rows(
        inflated_discounts(bronze_frame(spark, rows)),
        [("RAISED", day(3), None, 1000.0, 1600.0, 800.0, 800.0, 0.2, 0.5)],
    )


def test_misparsed_prices_bias_mean_price(spark):
    parsed_prices = {"Rs. 500": 0.5, "1,000": 1000.0, "N/A": None}
    rows = [
        loaded(text, 1, selling_price=text, selling_price_num=price)
        for text, price in parsed_prices.items()
    ]
    impact = misreading_impact(enrich(bronze_frame(spark, rows)))
    assert_same_rows(impact, [("tops", 3, 1, 500.25, 750.0)])

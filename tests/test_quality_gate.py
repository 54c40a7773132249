"""Test the outputs and failure conditions of the data quality jobs."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import Observation

from hemline import schema
from hemline.jobs.layers import import_bronze
from hemline.quality import gate
from hemline.quality.checks import BRONZE_CHECKS, CheckSuite, RowRule
from hemline.quality.queries import bronze_quality_gate, quality_report_page
from tests.compare import assert_same_rows
from tests.handmade import bronze_frame, day, loaded

VALID_ROWS = [loaded(f"P{i}", 1) for i in range(98)] + [
    loaded("", 1, average_rating_num=5.0),
    loaded(
        "UNKNOWN",
        1,
        actual_price_num=None,
        selling_price_num=None,
        average_rating_num=None,
    ),
]
INVALID_ROWS = [
    loaded(
        None, 2, actual_price_num=0.0, selling_price_num=0.0, average_rating_num=5.1
    ),
    loaded("HALF", 2, actual_price_num=None, selling_price_num=-1.0),
]


def render_report_page(results_dir: Path) -> str:
    [report_file] = (results_dir / "report").glob("part-*")
    return report_file.read_text()


def test_quality_gate_writes_results_before_raising(lake, tmp_path):
    results_dir = tmp_path / "results"
    import_bronze(lake, bronze_frame(lake.spark, VALID_ROWS))
    gate.enforce_checks(lake.read_bronze(), str(results_dir))
    assert '<span class="PASS">PASS</span>' in render_report_page(results_dir)

    import_bronze(lake, bronze_frame(lake.spark, INVALID_ROWS))
    with pytest.raises(gate.QualityGateError, match=r"positive_prices \(observed 2\)"):
        gate.enforce_checks(lake.read_bronze(), str(results_dir))
    page = render_report_page(results_dir)
    assert '<span class="FAIL">FAIL</span>' in page
    assert [line for line in page.splitlines() if line.startswith("<tr>")] == [
        "<tr><td>row_count_min_100</td><td>102</td><td>true</td></tr>",
        "<tr><td>no_null_pid</td><td>1</td><td>false</td></tr>",
        "<tr><td>positive_prices</td><td>2</td><td>false</td></tr>",
        "<tr><td>rating_range_0_5</td><td>1</td><td>false</td></tr>",
    ]
    stored_df = lake.spark.read.parquet(str(results_dir / "metrics"))
    metrics = stored_df.select("metric_name", "unit", "value")
    assert_same_rows(
        metrics, [("BronzeDQPass", "Count", 1.0), ("BronzeDQPass", "Count", 0.0)]
    )


def test_quality_report_page(spark, data_dir):
    [(page,)] = quality_report_page(spark, data_dir).collect()
    for name, observed, passed, status, _ in bronze_quality_gate(
        spark, data_dir
    ).collect():
        assert (
            f"<td>{name}</td><td>{observed}</td><td>{str(passed).lower()}</td>" in page
        )
        assert f"<title>Bronze quality: {status}</title>" in page


def test_check_suite_supports_custom_rules(spark):
    rule = RowRule("selling <= list", "dearer", "selling_price_num > actual_price_num")
    suite = CheckSuite(1, (rule,))
    results = suite.results(
        bronze_frame(spark, [loaded("A", 1, selling_price_num=2000.0)])
    )
    expected = [(1, True, "FAIL"), (1, False, "FAIL")]
    assert_same_rows(results.select("observed", "passed", "status"), expected)
    assert (
        "<td>selling &lt;= list</td>" in gate.render_html_report(results).first().html
    )


def test_check_suite_allows_violations_within_tolerance(spark):
    bronze_df = bronze_frame(spark, VALID_ROWS[2:] + INVALID_ROWS)
    for tolerance, expected_failures in {0.0: 3, 0.01: 1, 0.02: 0}.items():
        results = (
            replace(BRONZE_CHECKS, tolerance=tolerance).results(bronze_df).collect()
        )
        assert sum(not check.passed for check in results) == expected_failures
        assert {check.status for check in results} == {
            "FAIL" if expected_failures else "PASS"
        }


def test_counts_can_be_observed_during_a_write(lake):
    observation = Observation()
    observed_df = bronze_frame(lake.spark, INVALID_ROWS).observe(
        observation, *BRONZE_CHECKS.counts()
    )
    import_bronze(lake, observed_df)
    assert observation.get == {
        "row_count": 2,
        "null_pids": 1,
        "bad_prices": 2,
        "bad_ratings": 1,
    }


def test_load_checks_store_one_metric_row_per_load(spark, tmp_path):
    gate.record_load_checks(
        bronze_frame(spark, VALID_ROWS[1:] + INVALID_ROWS), str(tmp_path)
    )
    metrics = gate.record_load_checks(bronze_frame(spark, VALID_ROWS), str(tmp_path))
    columns = ["ingestion_date", "metric_value", "last_passing_date"]
    history = gate.metric_history(metrics).select(*columns)
    assert_same_rows(history, [(day(1), 1.0, day(1)), (day(2), 0.0, day(1))])


def test_rows_are_either_quarantined_or_clean(lake, tmp_path):
    import_bronze(lake, bronze_frame(lake.spark, VALID_ROWS + INVALID_ROWS))
    quarantined_df = gate.quarantine_violations(
        lake.read_bronze(), str(tmp_path / "results")
    )
    assert quarantined_df.columns == ["check_name", *schema.BRONZE.names]
    assert_same_rows(
        quarantined_df.select("pid"), [(None,), (None,), (None,), ("HALF",)]
    )
    clean_df = lake.spark.read.parquet(str(tmp_path / "results" / "clean"))
    assert_same_rows(clean_df, bronze_frame(lake.spark, VALID_ROWS))

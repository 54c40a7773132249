"""Quality gate: validate bronze, publish the results and abort the run if any check fails."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    first,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from hemline.functions.measures import run_timestamp_literal
from hemline.lake import BY_LOAD
from hemline.plans.loads import load_order_window
from hemline.quality.checks import BRONZE_CHECKS, SILVER_CHECKS, CheckSuite
from hemline.runtime import DataError, materialize, run_concurrently
from hemline.sources.sinks import (
    append_rows,
    replace_partitions,
    replace_table,
    replace_text,
)

# Monitoring labels for the pass metric, which is 1.0 on success and 0.0 on failure.
METRIC_LABELS = {
    "namespace": "Listings/Quality",
    "metric_name": "BronzeDQPass",
    "unit": "Count",
}

_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>Bronze quality: %1$s</title>
<style>.PASS { color: green } .FAIL { color: red } td, th { padding: 0.3em 1em }</style>
</head>
<body>
<h1>Bronze quality: <span class="%1$s">%1$s</span></h1>
<table>
<thead><tr><th>Check</th><th>Observed</th><th>Passed</th></tr></thead>
<tbody>
%2$s
</tbody>
</table>
</body>
</html>"""
_TABLE_ROW_TEMPLATE = "<tr><td>%s</td><td>%d</td><td>%s</td></tr>"


class QualityGateError(DataError):
    """Raised when bronze fails a quality check."""


def render_html_report(results: DataFrame) -> DataFrame:
    """Render suite results as an HTML page, returned as a single row with an ``html`` column."""
    escaped_name = expr("replace(replace(check_name, '&', '&amp;'), '<', '&lt;')")
    table_row = format_string(
        _TABLE_ROW_TEMPLATE, escaped_name, "observed", "passed"
    ).alias("line")
    table_rows = sort_array(collect_list(struct("position", table_row)))["line"]
    page = format_string(_PAGE_TEMPLATE, first("status"), array_join(table_rows, "\n"))
    return results.agg(page.alias("html"))


def _metric_labels() -> list[Column]:
    return [lit(label).alias(name) for name, label in METRIC_LABELS.items()]


def publish_checks(
    bronze: DataFrame,
    results_dir: str,
    suite: CheckSuite = BRONZE_CHECKS,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Run the suite on all rows and return the results without raising on failed checks.

    Overwrites ``<results_dir>/report`` and appends a data point to ``<results_dir>/metrics``.
    """
    results = materialize(suite.results(bronze))
    metric = results.where("position = 0").select(
        *_metric_labels(),
        col("metric_value").alias("value"),
        run_timestamp_literal(run_ts).alias("run_ts"),
    )
    run_concurrently(
        bronze.sparkSession,
        lambda: replace_text(render_html_report(results), f"{results_dir}/report"),
        lambda: append_rows(metric, f"{results_dir}/metrics"),
    )
    return results.drop("position")


def enforce_checks(
    bronze: DataFrame,
    results_dir: str,
    suite: CheckSuite = BRONZE_CHECKS,
    run_ts: datetime | None = None,
) -> None:
    """Run :func:`publish_checks`, then raise :class:`QualityGateError` if any check failed."""
    failed = (
        publish_checks(bronze, results_dir, suite, run_ts).where("NOT passed").collect()
    )
    if failed:
        details = ", ".join(
            f"{check.check_name} (observed {check.observed})" for check in failed
        )
        raise QualityGateError(f"bronze failed {details}; see {results_dir}/report")


def check_loads(loads: DataFrame, suite: CheckSuite = SILVER_CHECKS) -> DataFrame:
    """Return the row count, violation counts and a ``passed`` flag for each load."""
    return (
        loads.groupBy(*BY_LOAD)
        .agg(*suite.counts())
        .withColumn("passed", suite.passed())
    )


def record_load_checks(
    loads: DataFrame, results_dir: str, suite: CheckSuite = BRONZE_CHECKS
) -> DataFrame:
    """Write per-load check results to ``<results_dir>/load_metrics`` and return the full table.

    The table has one metric row per load, with its counts. Rechecking a load overwrites its row.
    """
    value = col("passed").cast("double").alias("value")
    metrics = (
        check_loads(loads, suite).select("*", *_metric_labels(), value).drop("passed")
    )
    return replace_partitions(metrics, f"{results_dir}/load_metrics", BY_LOAD)


def metric_history(load_metrics: DataFrame) -> DataFrame:
    """Return each load's counts and pass metric, with the last passing date as of that load."""
    passing_date = when(col("value") == 1.0, col("ingestion_date"))
    history = load_metrics.withColumn(
        "last_passing_date", F.max(passing_date).over(load_order_window())
    )
    return history.drop(*METRIC_LABELS).withColumnRenamed("value", "metric_value")


def quarantine_violations(
    bronze: DataFrame, results_dir: str, suite: CheckSuite = BRONZE_CHECKS
) -> DataFrame:
    """Split rows into ``quarantine`` and ``clean`` under ``results_dir``; return ``quarantine``."""
    quarantined, _ = run_concurrently(
        bronze.sparkSession,
        lambda: replace_table(suite.violations(bronze), f"{results_dir}/quarantine"),
        lambda: replace_table(suite.clean_rows(bronze), f"{results_dir}/clean"),
    )
    return quarantined

"""Entry points that run the quality jobs and audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hemline.plans.silver import enrich
from hemline.quality import gate, price_audits, raw_audits
from hemline.quality.checks import BRONZE_CHECKS
from hemline.quality.drift import load_drift
from hemline.runtime import scratch_folder
from hemline.sources.tables import bronze_listings, raw_listings


def bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all of bronze, publish the report and pass metric, and return the check results."""
    return gate.publish_checks(
        bronze_listings(spark, data_dir), scratch_folder(spark, "quality")
    )


def quality_report_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the quality gate's HTML report for all of bronze."""
    return gate.render_html_report(
        BRONZE_CHECKS.results(bronze_listings(spark, data_dir))
    )


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze rows and return each once per violated rule."""
    loads = bronze_listings(spark, data_dir)
    violations = gate.quarantine_violations(loads, scratch_folder(spark, "quality"))
    numeric_cols = ["actual_price_num", "selling_price_num", "average_rating_num"]
    return violations.select("check_name", "pid", "ingestion_date", *numeric_cols)


def quality_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the check results and pass metric per load, to identify which loads failed."""
    loads = bronze_listings(spark, data_dir)
    return gate.metric_history(
        gate.record_load_checks(loads, scratch_folder(spark, "quality"))
    )


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rule violations per load and check that they are within tolerance."""
    return gate.check_loads(enrich(bronze_listings(spark, data_dir)))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths of every raw column, per upload date."""
    return raw_audits.column_profile(raw_listings(spark, data_dir))


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that parse to null, per upload date and column."""
    return raw_audits.parse_failures(raw_listings(spark, data_dir))


def strict_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price strings that bronze parses incorrectly, with their strictly parsed values."""
    return raw_audits.misread_prices(raw_listings(spark, data_dir))


def duplicate_pid_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products uploaded more than once and how their records conflict."""
    return raw_audits.repeated_products(raw_listings(spark, data_dir))


def crawl_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days between crawl and upload."""
    return raw_audits.crawl_lags(raw_listings(spark, data_dir))


def load_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive bronze loads by size, category mix, products and price level."""
    return load_drift(enrich(bronze_listings(spark, data_dir)))


def discount_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose advertised discount is inconsistent with their prices."""
    return price_audits.misleading_discounts(enrich(bronze_listings(spark, data_dir)))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings priced more than ten times above or below their sub-category median."""
    return price_audits.outlying_prices(enrich(bronze_listings(spark, data_dir)))


def misread_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how price parsing errors affect each category's mean selling price."""
    return price_audits.misreading_impact(enrich(bronze_listings(spark, data_dir)))

"""CLI command implementations. Each command's docstring is used as its help text."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hemline import schema
from hemline.catalog import crawler
from hemline.catalog.buckets import write_bucketed_by_product
from hemline.catalog.landing import register_landing
from hemline.catalog.layers import DEFAULT_DATABASE, GOLD_VIEW_COLUMNS, register_layers
from hemline.functions.encodings import LATIN_1
from hemline.history import products, trends
from hemline.ingest import deliveries
from hemline.ingest.headers import check_headers
from hemline.ingest.quarantine import quarantine_records
from hemline.ingest.raw import RawSource
from hemline.ingest.recode import recode_to_utf8
from hemline.ingest.sanitize import write_sanitized
from hemline.jobs import compaction, curated, daily, layers, upkeep
from hemline.jobs.incremental import CurrentBrandSummary
from hemline.jobs.star import build_star_schema
from hemline.jobs.upsert import merge_uploads
from hemline.jobs.workflow import STAGES, run_workflow
from hemline.lake import Lake
from hemline.matching import brands, images, relistings, rivals
from hemline.models import baseline, premium, segments
from hemline.models.selling_price import SELLING_PRICE
from hemline.models.stock_out import STOCK_OUT
from hemline.models.sub_category import SUB_CATEGORY
from hemline.plans import gold
from hemline.plans.bronze import latest_or_keyless_records
from hemline.plans.loads import loaded_on
from hemline.quality import drift, gate, price_audits, raw_audits
from hemline.quality.checks import CheckSuite
from hemline.quality.stored_schema import StoredBronze
from hemline.reports import assortment, pricing, sketches, standard
from hemline.sources.sinks import create_table
from hemline.streaming import ingest as live_ingest
from hemline.streaming import layers as live_layers
from hemline.streaming import monitors
from hemline.streaming.sinks import await_all
from hemline.streaming.sources import read_landing_stream, read_parquet_stream

# Registered commands, in definition order.
ALL_COMMANDS: list[Callable[..., None]] = []

# Optional filter on the load dates that a command processes.
Dates = Sequence[date] | None

_MAX_DISPLAY_ROWS = 50


def _read_gold_view(lake: Lake) -> DataFrame:
    return lake.read_mart(gold.BRAND_SUMMARY).selectExpr(*GOLD_VIEW_COLUMNS)


def _read_brand_category_mart(lake: Lake) -> DataFrame:
    return lake.read_mart(gold.BRAND_CATEGORY_SUMMARY)


# Report name -> (input table reader, function that computes the report).
REPORTS = {
    "top_brands_by_products": (Lake.read_silver, standard.largest_brands),
    "top_brands_by_price": (Lake.read_silver, standard.dearest_brands),
    "avg_discount_by_category": (Lake.read_silver, standard.category_discounts),
    "price_vs_discount": (Lake.read_silver, standard.price_discount_points),
    "out_of_stock_rate": (Lake.read_silver, standard.stock_out_rates),
    "brand_performance": (_read_gold_view, standard.best_rated_brands),
    "product_distribution": (_read_brand_category_mart, standard.category_sizes),
    "gold_rollup": (Lake.read_silver, gold.drill_down),
    "top_brands_per_category": (Lake.read_silver, assortment.leading_brands),
    "merge_product_details": (Lake.read_silver, assortment.product_attributes),
    "attribute_facets": (Lake.read_silver, assortment.facets),
    "attribute_coverage": (Lake.read_silver, assortment.attribute_shares),
    "seller_scorecard": (Lake.read_silver, assortment.seller_scores),
    "price_discount_correlation": (Lake.read_silver, pricing.discount_against_price),
    "approx_price_percentiles": (Lake.read_silver, pricing.price_percentiles),
    "silver_quality_checks": (Lake.read_silver, gate.check_loads),
    "load_drift_report": (Lake.read_silver, drift.load_drift),
    "discount_label_audit": (Lake.read_silver, price_audits.misleading_discounts),
    "price_outliers": (Lake.read_silver, price_audits.outlying_prices),
    "misread_price_impact": (Lake.read_silver, price_audits.misreading_impact),
    "load_change_feed": (Lake.read_silver, products.change_feed),
    "stock_out_spells": (Lake.read_silver, products.stock_outs),
    "list_price_inflation": (Lake.read_silver, products.inflated_discounts),
    "product_lifecycle_summary": (Lake.read_silver, products.lifecycles),
    "product_cohort_retention": (Lake.read_silver, trends.cohort_retention),
    "brand_kpi_trend": (Lake.read_silver, trends.brand_trend),
    "category_price_index": (Lake.read_silver, trends.price_index),
    "brand_alias_groups": (Lake.read_silver, brands.alias_groups),
    "shared_image_groups": (Lake.read_silver, images.image_groups),
    "comparable_product_prices": (Lake.read_silver, rivals.closest_rivals),
    "match_relisted_products": (Lake.read_silver, relistings.relisted_articles),
    "robust_price_baseline": (Lake.read_silver, baseline.price_baselines),
    "brand_price_premium": (Lake.read_silver, premium.brand_premiums),
    "brand_segments": (Lake.read_silver, segments.segment_brands),
    "predict_selling_price": (Lake.read_silver, SELLING_PRICE.fit_and_predict),
    "predict_sub_category": (Lake.read_silver, SUB_CATEGORY.fit_and_predict),
    "predict_stock_out": (Lake.read_silver, STOCK_OUT.fit_and_predict),
}

# Reports that read raw listings.
RAW_AUDITS = {
    "raw_column_profile": raw_audits.column_profile,
    "parse_failure_report": raw_audits.parse_failures,
    "strict_price_audit": raw_audits.misread_prices,
    "duplicate_pid_audit": raw_audits.repeated_products,
    "crawl_lag_report": raw_audits.crawl_lags,
    "dedupe_latest_listing": latest_or_keyless_records,
    "brand_spelling_variants": brands.spelling_variants,
    "approx_dominant_values": sketches.dominant_values,
}

# Reports that read the uploaded files directly.
FILE_AUDITS = {
    "header_layout_history": deliveries.header_layouts,
    "repeated_upload_audit": deliveries.repeated_files,
}

CURATED_MARTS = {
    "current": curated.build_current_marts,
    "united-brands": curated.build_united_brands,
    "articles": curated.build_article_summary,
}

MODELS = {model.name: model for model in (SELLING_PRICE, SUB_CATEGORY, STOCK_OUT)}

# Streaming job name -> (Parquet input schema or None for CSV, function that starts the job).
STREAMS = {
    "csv-ingest": (None, live_ingest.ingest_files),
    "packed-ingest": (schema.RAW_FILES, live_ingest.ingest_files),
    "drop-redeliveries": (schema.RAW_LISTINGS, live_ingest.drop_redeliveries),
    "latest-listing": (schema.RAW_LISTINGS, live_layers.track_latest_listings),
    "hourly-quality": (schema.RAW_LISTINGS, monitors.monitor_quality),
    "price-drop-watch": (schema.RAW_LISTINGS, monitors.watch_prices),
    "bronze-to-gold": (schema.BRONZE, live_layers.refine_bronze),
}


def _register_command(function: Callable[..., None]) -> Callable[..., None]:
    ALL_COMMANDS.append(function)
    return function


def _today() -> date:
    return datetime.now(timezone.utc).date()


def _read_bronze_loads(lake: Lake, only: Dates) -> DataFrame:
    return lake.read_bronze().where(loaded_on(only)) if only else lake.read_bronze()


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        create_table(df, output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


@_register_command
def workflow(
    lake: Lake,
    raw: RawSource,
    suite: CheckSuite,
    run_date: date | None = None,
    results: str | None = None,
    database: str | None = None,
    start_at: str = STAGES[0],
    incremental: bool = False,
) -> None:
    """Run the raw-to-gold pipeline; --results enables the quality gate, --database registers tables."""
    run_workflow(
        lake,
        raw,
        run_date or _today(),
        results_dir=results,
        suite=suite,
        database=database,
        start_at=start_at,
        incremental=incremental,
    )


@_register_command
def raw_to_bronze(lake: Lake, raw: RawSource, run_date: date | None = None) -> None:
    """Load the uploads into the bronze partition for the run date."""
    layers.load_bronze(lake, raw, run_date or _today())


@_register_command
def bronze_to_silver(lake: Lake, only: Dates = None) -> None:
    """Rebuild silver from bronze."""
    layers.build_silver(lake, only=only)


@_register_command
def silver_to_gold(lake: Lake, only: Dates = None) -> None:
    """Rebuild the three gold marts from silver."""
    layers.build_gold(lake, only=only)


@_register_command
def curate(lake: Lake, mart: str) -> None:
    """Rebuild curated marts, deduplicated by current product or by article."""
    CURATED_MARTS[mart](lake, lake.read_silver())


@_register_command
def quality_gate(
    lake: Lake, results: str, suite: CheckSuite, only: Dates = None
) -> None:
    """Run quality checks on bronze, publish a report and a metric, and fail if any check fails."""
    gate.enforce_checks(layers.read_validated_bronze(lake, only), results, suite)


@_register_command
def schema_gate(lake: Lake, only: Dates = None) -> None:
    """Show schema drift in the stored bronze loads, and fail if a required column is affected."""
    stored_bronze = StoredBronze.inspect(lake.spark, lake.bronze, only)
    _write_or_show(stored_bronze.findings().where("finding <> 'ok'"))
    stored_bronze.checked()


@_register_command
def quality_history(
    lake: Lake, results: str, suite: CheckSuite, only: Dates = None
) -> None:
    """Record and show quality check results for each load."""
    _write_or_show(
        gate.metric_history(
            gate.record_load_checks(_read_bronze_loads(lake, only), results, suite)
        )
    )


@_register_command
def quarantine_rows(lake: Lake, results: str, suite: CheckSuite) -> None:
    """Split bronze into valid rows and rows that violate a quality rule."""
    gate.quarantine_violations(lake.read_bronze(), results, suite)


@_register_command
def backfill(lake: Lake, raw: RawSource) -> None:
    """Backfill bronze with one partition per upload date."""
    layers.backfill_bronze(lake, raw.read(lake.spark))


@_register_command
def promote(lake: Lake, raw: RawSource, results: str, suite: CheckSuite) -> None:
    """Load uploads by date, and promote the loads that pass quality checks to silver and gold."""
    _write_or_show(
        daily.promote_passing_days(lake, raw.read(lake.spark), results, suite)
    )


@_register_command
def rebuild_promoted(lake: Lake, results: str) -> None:
    """Rebuild silver and gold, excluding loads that failed quality checks."""
    daily.rebuild_promoted(lake, results)


@_register_command
def roll_back(lake: Lake, run: str) -> None:
    """Roll back a run, restoring bronze, silver and gold to their prior state."""
    upkeep.roll_back(lake, run)


@_register_command
def expire(lake: Lake, archive: str, retention_days: int) -> None:
    """Archive loads that are past the retention period, and remove them from all layers."""
    print("\n".join(map(str, upkeep.expire_loads(lake, archive, retention_days))))


@_register_command
def reconcile(lake: Lake, raw: RawSource) -> None:
    """Load uploads by date through all layers, and fail if row counts do not reconcile."""
    _write_or_show(daily.load_and_reconcile(lake, raw.read(lake.spark)))


@_register_command
def snapshot(lake: Lake) -> None:
    """Rebuild the silver snapshot, with one row per product."""
    layers.build_snapshot(lake)


@_register_command
def upsert(lake: Lake, raw: RawSource) -> None:
    """Upsert the uploads into the silver table of current products."""
    merge_uploads(lake, raw.read(lake.spark).listings)


@_register_command
def refresh_gold(lake: Lake) -> None:
    """Incrementally update the brand summary of current products from new bronze loads."""
    summary = CurrentBrandSummary(lake)
    summary.catch_up()
    _write_or_show(summary.read())


@_register_command
def star_schema(lake: Lake) -> None:
    """Rebuild the gold fact table and its dimensions from silver."""
    build_star_schema(lake, lake.read_silver())


@_register_command
def price_history(lake: Lake) -> None:
    """Rebuild the versioned price history from bronze."""
    products.build_price_history(lake)


@_register_command
def compact(
    lake: Lake,
    rows_per_file: int = compaction.DEFAULT_ROWS_PER_FILE,
    only: Dates = None,
) -> None:
    """Compact bronze into files of at most --rows-per-file rows."""
    compaction.compact_loads(
        _read_bronze_loads(lake, only), lake.writable_bronze, rows_per_file
    )
    _write_or_show(compaction.summarize_file_layout(lake.spark, lake.bronze))


@_register_command
def register(
    lake: Lake, database: str = DEFAULT_DATABASE, raw_csv: str | None = None
) -> None:
    """Register the layers in the catalog with their declared schemas."""
    register_layers(lake, database, raw_csv)


@_register_command
def bucket(
    lake: Lake, database: str = DEFAULT_DATABASE, buckets: int | None = None
) -> None:
    """Copy silver into the bucketed table silver_by_product to speed up per-product reports."""
    write_bucketed_by_product(lake, lake.read_silver(), database, buckets)


@_register_command
def crawl(lake: Lake, database: str = DEFAULT_DATABASE) -> None:
    """Register every bronze, silver and gold table with the schema inferred from its files."""
    print("\n".join(crawler.crawl_lake(lake, database)))


@_register_command
def crawl_raw(lake: Lake, raw: RawSource) -> None:
    """Infer, save and show the schema of the uploaded files."""
    _write_or_show(crawler.crawl_raw(lake, raw.uploads(lake.spark)))


@_register_command
def landing_table(
    spark: SparkSession,
    raw: RawSource,
    database: str = DEFAULT_DATABASE,
    statement: str | None = None,
    output: str | None = None,
) -> None:
    """Register the uploaded files as the landing view, and optionally run a SQL statement."""
    register_landing(spark, raw, database)
    spark.catalog.setCurrentDatabase(database)
    _write_or_show(spark.sql(statement or "DESCRIBE landing"), output)


@_register_command
def sql(
    lake: Lake,
    statement: str,
    database: str = DEFAULT_DATABASE,
    raw_csv: str | None = None,
    output: str | None = None,
) -> None:
    """Register the layers, run a SQL statement, and preview or save the result."""
    register_layers(lake, database, raw_csv)
    _write_or_show(lake.spark.sql(statement), output)


@_register_command
def report(
    lake: Lake, name: str, table: str | None = None, output: str | None = None
) -> None:
    """Run a report, and preview or save the result."""
    read_input, compute_report = REPORTS[name]
    _write_or_show(
        compute_report(lake.spark.table(table) if table else read_input(lake)), output
    )


@_register_command
def audit_raw(
    spark: SparkSession, raw: RawSource, audit: str, output: str | None = None
) -> None:
    """Run an audit on the uploads, and preview or save the result."""
    if audit in FILE_AUDITS:
        _write_or_show(FILE_AUDITS[audit](raw.uploads(spark)), output)
    else:
        _write_or_show(RAW_AUDITS[audit](raw.read(spark).listings), output)


@_register_command
def train(lake: Lake, model: str) -> None:
    """Train and save a new model version, and show its error on held-out products."""
    _write_or_show(MODELS[model].train(lake))


@_register_command
def predict(lake: Lake, model: str, output: str | None = None) -> None:
    """Score bronze with the latest saved version of a model."""
    _write_or_show(MODELS[model].apply(lake), output)


@_register_command
def growth(lake: Lake, raw: RawSource) -> None:
    """Add the uploads to the daily sketches, and estimate distinct products, brands and sellers."""
    listings_df = raw.read(lake.spark).listings
    sketches_df = sketches.store_daily_sketches(
        listings_df, lake.path("reports", "sketches")
    )
    _write_or_show(sketches.estimate_catalogue_growth(sketches_df))


@_register_command
def check_files(spark: SparkSession, raw: RawSource, output: str | None = None) -> None:
    """Validate the header of every uploaded file."""
    _write_or_show(check_headers(raw.uploads(spark).files), output)


@_register_command
def quarantine_csv(spark: SparkSession, raw: RawSource, output: str) -> None:
    """Split the uploads into valid and malformed records."""
    quarantine_records(raw.uploads(spark), output)


@_register_command
def recode(
    spark: SparkSession,
    raw: RawSource,
    output: str,
    clean: bool = False,
    loadable: bool = False,
) -> None:
    """Rewrite the uploaded files as UTF-8 CSV with normalized column names."""
    required_columns = schema.REQUIRED_COLUMNS if loadable else ()
    recode_to_utf8(raw.uploads(spark), output, clean=clean, required=required_columns)


@_register_command
def sanitize(
    spark: SparkSession, raw: RawSource, output: str, repair: bool = False
) -> None:
    """Strip invisible characters from the uploads, and write the result as a raw table."""
    write_sanitized(raw.read(spark).listings, output, repair=repair)


@_register_command
def stream(
    lake: Lake, job: str, source: str, every: str | None = None, encoding: str = LATIN_1
) -> None:
    """Run a streaming job on new files in a directory, resuming from its checkpoint."""
    input_schema, start_job = STREAMS[job]
    if input_schema:
        stream_df = read_parquet_stream(lake.spark, source, input_schema)
    else:
        stream_df = read_landing_stream(lake.spark, source)
    options = {"encoding": encoding} if start_job is live_ingest.ingest_files else {}
    await_all(start_job(lake, stream_df, every, **options))

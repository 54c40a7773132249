"""Query entry points that fit the models to the tables in a data directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hemline.lake import create_lake_with_external_bronze
from hemline.models.baseline import price_baselines
from hemline.models.premium import brand_premiums
from hemline.models.segments import segment_brands
from hemline.models.selling_price import SELLING_PRICE
from hemline.models.stock_out import STOCK_OUT
from hemline.models.sub_category import SUB_CATEGORY
from hemline.plans.silver import enrich
from hemline.runtime import run_concurrently
from hemline.sources.tables import bronze_listings


def robust_price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sub-category's baseline price after iteratively removing outliers."""
    return price_baselines(bronze_listings(spark, data_dir))


def brand_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's price premium, controlling for its sub-category mix."""
    return brand_premiums(enrich(bronze_listings(spark, data_dir)))


def brand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster brands into four segments by price level, rating and discount ratio."""
    return segment_brands(enrich(bronze_listings(spark, data_dir)))


def predict_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current product's selling price from its attributes."""
    return SELLING_PRICE.fit_and_predict(bronze_listings(spark, data_dir))


def predict_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current product's sub-category from its text."""
    return SUB_CATEGORY.fit_and_predict(bronze_listings(spark, data_dir))


def predict_stock_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product observation, predict the probability of a stock-out at the next one."""
    return STOCK_OUT.fit_and_predict(bronze_listings(spark, data_dir))


def model_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three supervised models, and compare each with a naive baseline."""
    lake = create_lake_with_external_bronze(spark, data_dir)
    training_jobs = (
        partial(learner.train, lake)
        for learner in (SELLING_PRICE, SUB_CATEGORY, STOCK_OUT)
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *training_jobs))

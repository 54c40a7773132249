"""Cluster brands by price level, rating and discount ratio."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    get,
    lit,
    ln,
    stddev_pop,
    struct,
)

from hemline.functions.measures import comparable
from hemline.plans.silver import get_current_products
from hemline.runtime import materialize, run_concurrently

_PROFILE_COLUMNS = ("avg_log_price", "avg_rating", "avg_discount_ratio")

# A standard deviation this small is floating-point noise in a constant feature.
_SPREAD_EPSILON = 1e-12


def segment_brands(silver: DataFrame, segments: int = 4, starts: int = 3) -> DataFrame:
    """Return each brand's ``segment`` and profile, using current products with valid prices and ratings.

    K-means runs on profiles scaled to unit variance. It can converge to a poor local optimum, so the
    lowest-cost model of ``starts`` runs is used. Segments are numbered in ascending price order.
    """
    metric_columns = [
        "selling_price_num",
        "actual_price_num",
        "average_rating_num",
        "discount_ratio",
    ]
    profiles = materialize(
        get_current_products(silver, "brand_norm", *metric_columns)
        .where("brand_norm <> '' AND average_rating_num BETWEEN 0 AND 5")
        .where("selling_price_num > 0 AND selling_price_num <= actual_price_num")
        .groupBy("brand_norm")
        .agg(
            avg(ln("selling_price_num")).alias("avg_log_price"),
            avg("average_rating_num").alias("avg_rating"),
            avg("discount_ratio").alias("avg_discount_ratio"),
        )
    )
    profile_key = struct(*map(comparable, _PROFILE_COLUMNS))
    stats = profiles.agg(
        count_distinct(profile_key), *map(stddev_pop, _PROFILE_COLUMNS)
    )
    distinct_count, *stddevs = stats.fillna(0.0).first()
    scaled_features = [
        col(name) / stddev
        for name, stddev in zip(_PROFILE_COLUMNS, stddevs)
        if stddev > _SPREAD_EPSILON
    ]
    if distinct_count < 2 or not scaled_features:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # K-means fails unless initialization finds k distinct points, which can take one step per point.
    k = min(segments, distinct_count)
    estimators = (
        KMeans(k=k, initSteps=k, seed=seed, maxIter=50, tol=0.02)
        for seed in range(starts)
    )
    training_jobs = (partial(estimator.fit, features_df) for estimator in estimators)
    model = min(
        run_concurrently(silver.sparkSession, *training_jobs),
        key=lambda m: m.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, "prediction").alias("segment")
    return model.transform(features_df).select(*profiles.columns, segment)

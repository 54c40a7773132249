"""Predict a listing's price from its attributes, to impute missing prices and flag anomalies.

The model is a ridge regression of the log price on brand, category, sub-category, title tokens and
attributes. Outliers stay in the training data, but a Huber loss bounds the influence of misparsed
prices. If the training set is empty, every prediction is 1.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    ln,
    lower,
    transform,
    trim,
)

from hemline.functions.details import parse_merged_details
from hemline.functions.text import match_key, words
from hemline.models.features import held_out, tag_terms
from hemline.models.learner import Learner, sql_column_transformer
from hemline.plans.silver import get_current_products

_CATEGORICAL_COLUMNS = ("brand", "category", "sub_category")

# Size of the hashed feature vector, independent of data volume.
NUM_FEATURES = 2**18

# The loss is quadratic for log-price errors up to this size, and linear beyond it.
_HUBER_DELTA = 0.5

# Log prices are clipped to this magnitude so that the price is a finite, positive double.
_LOG_RANGE = 700

# Ridge penalty in pseudo-observations: weights shrink towards 0 about as much as this many rows would cause.
_PRIOR_ROWS = 1.5


def _build_examples(loads: DataFrame) -> DataFrame:
    attributes = transform(
        coalesce(parse_merged_details("product_details"), array()),
        lambda entry: lower(concat(entry["key"], lit("="), trim(entry["value"]))),
    )
    categorical_terms = (
        tag_terms(name, array(match_key(name))) for name in _CATEGORICAL_COLUMNS
    )
    terms = concat(
        *categorical_terms,
        tag_terms("title", words("title")),
        tag_terms("detail", attributes),
    )
    products = get_current_products(
        loads, "selling_price_num", *_CATEGORICAL_COLUMNS, "title", "product_details"
    )
    return products.select("pid", held_out(), "selling_price_num", terms.alias("terms"))


def _fit(training: DataFrame) -> PipelineModel:
    """Fit an approximate least-squares model, then refit with Huber weights from its residuals."""
    if not (row_count := training.count()):
        return PipelineModel([sql_column_transformer("1D", "predicted_price")])
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    features_df = hashing_tf.transform(training).selectExpr(
        "features", "ln(selling_price_num) AS label"
    )
    ridge_params = {
        "regParam": _PRIOR_ROWS / row_count,
        "standardization": False,
        "solver": "l-bfgs",
    }
    initial_model = LinearRegression(maxIter=3, **ridge_params).fit(features_df)
    abs_error = F.abs(col("label") - col("prediction"))
    weight = _HUBER_DELTA / greatest(abs_error, lit(_HUBER_DELTA))
    weighted_df = (
        initial_model.transform(features_df)
        .withColumn("weight", weight)
        .drop("prediction")
    )
    robust_model = LinearRegression(
        maxIter=30, tol=1e-4, weightCol="weight", **ridge_params
    ).fit(weighted_df)
    price_expr = f"exp(least(greatest(prediction, -{_LOG_RANGE}), {_LOG_RANGE}))"
    return PipelineModel(
        [
            hashing_tf,
            robust_model,
            sql_column_transformer(price_expr, "predicted_price"),
        ]
    )


SELLING_PRICE = Learner(
    name="selling_price",
    examples=_build_examples,
    labelled="selling_price_num > 0",
    fit=_fit,
    shown=("pid", "held_out", "selling_price_num"),
    prediction="predicted_price",
    metric="mean absolute error of the log price",
    loss=lambda price: F.abs(ln(price) - ln("selling_price_num")),
    naive_guess="approx_percentile(selling_price_num, 0.5)",
)

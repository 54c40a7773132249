"""Predict the probability that a product is out of stock the next time it is loaded.

The model is a logistic regression on the product's current and historical stock flags. If the
training set is empty or has only one class, it falls back to a smoothed base rate.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, count_if, lag, lead

from hemline.models.features import held_out
from hemline.models.learner import Learner, sql_column_transformer
from hemline.plans.loads import product_history_window


def _build_examples(loads: DataFrame) -> DataFrame:
    """Build features for rows with a known stock status, labelled with the product's next known status."""
    window = product_history_window()
    current_flag = col("out_of_stock_bool").cast("double")
    previous_flag = coalesce(lag(current_flag).over(window), current_flag)
    features = [
        current_flag,
        previous_flag,
        current_flag * previous_flag,
        avg(current_flag).over(window),
    ]
    return loads.where("pid IS NOT NULL AND out_of_stock_bool IS NOT NULL").select(
        "pid",
        "ingestion_date",
        held_out(),
        lead("out_of_stock_bool").over(window).alias("next_out_of_stock"),
        array(*features).alias("signals"),
    )


def _fit(training: DataFrame) -> PipelineModel:
    row_count, stock_out_count = training.agg(
        count("*"), count_if("next_out_of_stock")
    ).first()
    if stock_out_count in (0, row_count):
        return PipelineModel(
            [
                sql_column_transformer(
                    f"{(stock_out_count + 1) / (row_count + 2)}D", "risk"
                )
            ]
        )
    features_df = training.select(
        array_to_vector(col("signals")).alias("features"),
        col("next_out_of_stock").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / row_count, maxIter=25, tol=1e-4).fit(
        features_df
    )
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = " + ".join(f"{weight}D * signals[{index}]" for index, weight in weights)
    return PipelineModel(
        [
            sql_column_transformer(
                f"1 / (1 + exp(-({model.intercept}D + {log_odds})))", "risk"
            )
        ]
    )


STOCK_OUT = Learner(
    name="stock_out",
    examples=_build_examples,
    labelled="next_out_of_stock IS NOT NULL",
    fit=_fit,
    shown=("pid", "ingestion_date", "held_out", "next_out_of_stock"),
    prediction="risk",
    metric="mean squared error of the risk",
    loss=lambda risk: F.pow(risk - col("next_out_of_stock").cast("double"), 2),
    naive_guess="avg(double(next_out_of_stock))",
)

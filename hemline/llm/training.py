"""Shared helpers for the learned operators: a training sample size limit and two link functions."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def limit_by_total_size(
    sample: DataFrame, size: Column, budget: int, *order_by: str
) -> DataFrame:
    """Take rows in order until their cumulative ``size`` reaches ``budget``.

    ``sample`` must already have a bounded row count. This limits how much data very long texts
    add to the process that fits the model.
    """
    preceding_rows = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_size = coalesce(F.sum(size).over(preceding_rows), lit(0))
    return (
        sample.withColumn("spent", preceding_size)
        .where(col("spent") < budget)
        .drop("spent")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)

"""Predict sub-categories from product text, to fill in missing labels and detect incorrect ones.

The model is naive Bayes on the brand and the title and description tokens. It is stored as two
tables joined to the products' terms, so it scales to any number of terms and sub-categories.
A product is scored only against sub-categories with which it shares a term. If there are none, the
prediction is the most frequent label, or null if there is no labelled training data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    ln,
    log1p,
    nullif,
    size,
    struct,
)

from hemline.functions.text import match_key, norm_key, words
from hemline.models.features import held_out, tag_terms
from hemline.models.learner import Learner
from hemline.operators.joins import lookup_join
from hemline.plans.silver import get_current_products
from hemline.runtime import materialize
from hemline.sources.sinks import create_table

_SMOOTHING = 0.01

# Scores are fixed-point (whole millionths), so sums and ties do not depend on row order.
_SCORE_UNIT = 1e-6


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes classifier. ``terms`` holds each term's ``evidence``: its score increment per label.

    ``labels`` holds each label's log ``prior`` and the log-likelihood of an ``unseen`` term.
    """

    terms: DataFrame
    labels: DataFrame

    @classmethod
    def fit(cls, training: DataFrame) -> "NaiveBayes":
        """Fit the model from the term counts in ``training(sub_category_norm, terms)``."""
        labelled = training.withColumnRenamed("sub_category_norm", "label")
        grouped_terms = labelled.select(
            "label", explode("terms").alias("term")
        ).groupBy("term", "label")
        gain = F.round(log1p(col("count") / _SMOOTHING) / _SCORE_UNIT).alias("gain")
        evidence = collect_list(struct("label", gain)).alias("evidence")
        terms = materialize(grouped_terms.count().groupBy("term").agg(evidence))
        smoothed_total = F.sum(size("terms")) + _SMOOTHING * (terms.count() + 1)
        labels = labelled.groupBy("label").agg(
            F.round(ln(count("*")) / _SCORE_UNIT).alias("prior"),
            F.round(ln(_SMOOTHING / smoothed_total) / _SCORE_UNIT).alias("unseen"),
        )
        return cls(terms, materialize(labels))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayes":
        return cls(
            spark.read.parquet(f"{path}/terms"), spark.read.parquet(f"{path}/labels")
        )

    def save(self, path: str) -> None:
        create_table(self.terms, f"{path}/terms")
        create_table(self.labels, f"{path}/labels")

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_sub_category`` to ``examples(pid, terms)``."""
        product_terms = examples.selectExpr(
            "pid", "size(terms) AS size", "explode(terms) AS term"
        )
        gains = (
            lookup_join(product_terms, self.terms, ["term"])
            .select("pid", "size", inline("evidence"))
            .groupBy("pid", "size", "label")
            .agg(F.sum("gain").alias("gain"))
        )
        score = expr("prior + size * unseen + gain")
        grouped_candidates = lookup_join(gains, self.labels, ["label"]).groupBy("pid")
        best_labels = grouped_candidates.agg(
            F.max(struct(score, "label"))["label"].alias("label")
        )
        most_frequent_label = self.labels.agg(
            F.max(struct("prior", "label"))["label"]
        ).first()[0]
        prediction = coalesce("label", lit(most_frequent_label)).alias(
            "predicted_sub_category"
        )
        return examples.join(best_labels, "pid", "left").select(
            *examples.columns, prediction
        )


def _build_examples(loads: DataFrame) -> DataFrame:
    terms = concat(
        tag_terms("title", words("title")),
        tag_terms("description", words("description")),
        tag_terms("brand", array(match_key("brand"))),
    )
    label = nullif(norm_key("sub_category"), lit("")).alias("sub_category_norm")
    products = get_current_products(
        loads, "sub_category", "title", "description", "brand"
    )
    return products.select("pid", held_out(), label, terms.alias("terms"))


SUB_CATEGORY = Learner(
    name="sub_category",
    examples=_build_examples,
    labelled="sub_category_norm IS NOT NULL",
    fit=NaiveBayes.fit,
    load=NaiveBayes.load,
    shown=("pid", "held_out", "sub_category_norm"),
    prediction="predicted_sub_category",
    metric="share of products filed wrongly",
    loss=lambda prediction: (prediction != col("sub_category_norm")).cast("double"),
    naive_guess="mode(sub_category_norm, true)",
)

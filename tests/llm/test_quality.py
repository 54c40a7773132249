"""Test the ordinal model's gradients against finite differences and its held-out accuracy."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hemline.llm import queries
from hemline.llm.quality import fit_quality_model, grade_documents, likelihood_gradients
from hemline.llm.training import sigmoid
from tests.compare import read_table, records
from tests.llm.corpus import documents, make_frame, random_text


def test_cumulative_link_gradients_match_finite_differences():
    levels = np.array([0, 1, 2, 3, 1])
    params = np.array([0.3, -1.0, 2.0, 0.5, 4.0, -1.0, 0.2, 1.5])

    def loss(values):
        scores = values[:5]
        bounds = np.array([-np.inf, *values[5:], np.inf])
        probabilities = sigmoid(bounds[levels + 1] - scores) - sigmoid(
            bounds[levels] - scores
        )
        return -np.log(probabilities).sum()

    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    assert np.allclose(
        np.concatenate(likelihood_gradients(params[:5], levels, params[5:])), expected
    )


@pytest.fixture(scope="module")
def rated(spark):
    """Return documents and ratings with five grades, based on how often ``fine`` occurs."""
    texts = [random_text(i, 400) + " fine" * (i % 5) for i in range(600)]
    docs = make_frame(spark, documents(texts))
    return docs, docs.select("doc_id", (col("doc_id") % 5 * 10).alias("grade"))


def test_model_learns_five_ordered_grades(rated):
    docs, ratings = rated
    model = fit_quality_model(docs, ratings.where("doc_id < 500"))
    assert (
        model.grades.tolist() == [0, 10, 20, 30, 40]
        and (np.diff(model.thresholds) > 0).all()
    )
    predictions = grade_documents(
        docs.where("doc_id >= 500"), model, min_grade=30
    ).toPandas()
    labels = predictions.doc_id % 5 * 10
    assert (predictions.expected_grade - labels).abs().mean() < 3
    assert (predictions.kept == (labels >= 30)).mean() >= 0.95


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(rated):
    docs, ratings = rated
    model = fit_quality_model(docs, ratings, max_rows=50)
    refitted = fit_quality_model(
        docs.union(docs).repartition(3), ratings.union(ratings), max_rows=50
    )
    assert np.array_equal(model.weights, refitted.weights)
    assert len(fit_quality_model(docs, ratings, max_features=1).grades) == 1


def held_out_keep_rates(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    ratings = queries.read_ratings(spark, data_dir)
    model = fit_quality_model(docs, ratings.where("doc_id % 3 > 0"))
    graded_df = grade_documents(docs, model, queries.CLEAN).join(ratings, "doc_id")
    return graded_df.where("doc_id % 3 = 0").toPandas().groupby("grade").kept.mean()


def test_drops_held_out_junk_and_keeps_clean_documents(spark, sample_dir):
    rates = held_out_keep_rates(spark, sample_dir)
    assert (
        rates[queries.JUNK] <= 0.05
        and rates[queries.TOXIC] <= 0.6
        and rates[queries.CLEAN] >= 0.97
    )


def test_detects_toxic_documents_with_a_few_thousand_ratings(spark, sample_dir):
    rates = held_out_keep_rates(spark, str(Path(sample_dir).with_name("sf0.1")))
    assert (
        rates[queries.JUNK] <= 0.02
        and rates[queries.TOXIC] <= 0.2
        and rates[queries.CLEAN] >= 0.99
    )


def test_keeps_all_rows_when_trained_on_fewer_than_two_grades(spark):
    docs = make_frame(spark, documents(["a", None, "a"], ids=[1, None, 1])).withColumn(
        "kept", lit(0)
    )
    ratings = spark.createDataFrame(
        [(1, 0), (None, 2), (1, None), (7, 2)], ["doc_id", "grade"]
    )
    graded_df = grade_documents(docs, fit_quality_model(docs, ratings), min_grade=2)
    assert graded_df.select("tail_probability", "kept").collect() == [(None, True)] * 3


def test_every_document_gets_a_grade(spark, data_dir):
    graded_rows = records(queries.quality_grades(spark, data_dir))
    assert sorted(row["doc_id"] for row in graded_rows) == sorted(
        row["doc_id"] for row in read_table(data_dir, "documents")
    )
    for row in graded_rows:
        assert (
            0 <= 2 * row["tail_probability"] <= row["expected_grade"] + 1e-9 <= 2 + 1e-6
        )
        assert row["kept"] == (row["tail_probability"] >= 0.5)

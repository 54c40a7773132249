"""Test the byte CNN's gradients against finite differences and its accuracy on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hemline.llm import language, queries
from hemline.llm.language import fit_language_model, identify_languages
from tests.compare import read_table, records
from tests.llm.corpus import documents, make_frame, random_text

ALPHABETS = {"aa": "abcdefgh", "bb": "efghklmn", "ru": "абвгдежз"}


def test_cross_entropy_gradients_match_finite_differences():
    windows = np.random.default_rng(1).integers(97, 105, (6, 20), np.uint8)
    labels = np.arange(6) % 3
    fitted = language.fit_network(windows, labels, filters_per_width=2, steps=3)
    network = language.ByteCNN(
        fitted.languages, *(p.astype(float) for p in fitted.parameters)
    )

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for param, grad in zip(network.parameters, network.gradients(windows, labels)):
        direction = np.random.default_rng(2).standard_normal(param.shape)
        base_loss = loss()
        param += 1e-7 * direction
        assert (loss() - base_loss) / 1e-7 == pytest.approx(
            (grad * direction).sum(), abs=1e-5
        )


def test_windows_cover_every_byte():
    texts = ["", "é" * 100, "x" * language.WINDOW_BYTES]
    windows = language.split_byte_windows(pa.array(texts))
    reassembled = [windows[i][:, : language.WINDOW_BYTES].tobytes() for i in range(3)]
    assert [text.decode().rstrip() for text in reassembled] == texts


@pytest.fixture(scope="module")
def network(spark):
    """Train on 30 of 1,010 texts, where the two minority languages have only five texts each."""
    langs = ["aa"] * 1000 + ["bb", "ru"] * 5
    texts = [random_text(seed, 80, ALPHABETS[lang]) for seed, lang in enumerate(langs)]
    return fit_language_model(
        make_frame(spark, documents(texts, langs=langs)), max_rows=30, steps=200
    )


def test_learns_rare_languages_and_predicts_from_full_text(spark, network):
    mixed_text = (
        random_text(1, 2000, ALPHABETS["aa"])
        + " "
        + random_text(2, 100_000, ALPHABETS["bb"])
    )
    cases = {
        mixed_text: "bb",
        random_text(3, 9, ALPHABETS["ru"]).upper(): "ru",
        "12 ?!": "und",
        None: "und",
    }
    docs = make_frame(spark, documents(list(cases))).withColumn("score", lit("clash"))
    predictions = records(identify_languages(docs, network))
    assert {row["text"]: row["lang_pred"] for row in predictions} == cases
    assert all(
        (row["score"] > 0.5) == (row["lang_pred"] != "und") for row in predictions
    )


def test_predicts_undetermined_without_training_data(spark):
    docs = make_frame(spark, documents(["words", "123"], langs=[None, "en"]))
    predictions = identify_languages(docs, fit_language_model(docs)).select(
        "lang_pred", "score"
    )
    assert predictions.collect() == [("und", 0.0)] * 2


def test_document_languages(spark, data_dir):
    docs = {row["doc_id"]: row for row in read_table(data_dir, "documents")}
    predictions = records(queries.document_languages(spark, data_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(docs)
    train_langs = {
        docs[row["doc_id"]]["lang"] for row in predictions if not row["held_out"]
    }
    for row in predictions:
        has_letters = any(map(str.isalpha, docs[row["doc_id"]]["text"] or ""))
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert (
            row["lang_pred"] in (train_langs if has_letters else {"und"})
            and 0 <= row["score"] <= 1
        )
    correct = [
        row["lang_pred"] == docs[row["doc_id"]]["lang"]
        for row in predictions
        if row["held_out"]
    ]
    assert len(correct) < 100 or np.mean(correct) >= 0.97

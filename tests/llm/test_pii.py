"""Test high-confidence PII spans against reference regexes and the model on unseen sentences.

All addresses, numbers and credentials in this module are synthetic.
"""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hemline.llm import queries
from hemline.llm.boosting import fit_boosted_trees
from hemline.llm.pii import detect_pii, fit_pii_model, redact_pii
from hemline.llm.pii_examples import invent_example, generate_synthetic_examples
from hemline.llm.pii_spans import find_spans
from tests.compare import read_table, records
from tests.llm.corpus import documents, make_frame

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

REDACTIONS = {
    "Write to jane.doe@example.org today": "Write to <EMAIL> today",
    "Or to jane [at] example [dot] org, please": "Or to <EMAIL>, please",
    "Écrire à rené.côté@example.fr vite": "Écrire à <EMAIL> vite",
    "Call (212) 555-0147 after six": "Call <PHONE> after six",
    "Telefon: 030 5550 1234": "Telefon: <PHONE>",
    "Both +1 (826) 555-0181 192.0.2.204 here": "Both <PHONE> <IP> here",
    "From 2001:db8:85a3::8a2e:370:7334 again": "From <IP> again",
    "Visa 4111.1111.1111.1111 expired": "Visa <CARD> expired",
    "Two 4111111111111111 5555555555554444 cards": "Two <CARD> <CARD> cards",
    "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to <IBAN> soon",
    "The SSN is 219-09-9999.": "The SSN is <NATIONAL_ID>.",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" ok': 'token = "<SECRET>" ok',
}
NON_PII_TEXTS = [
    "Order 1234567812345678 ships on 2024-03-11 at 10:30:15.",
    "See commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 and ISBN 978-3-16-148410-0.",
    "From 1914-1918, pi was 3.14159265 and the town had 1 250 000 people.",
    "Licensed under the Apache License, Version 2.0. Meet at noon.",
    "the plain 7536784127813051 number",
    "",
    None,
]


def high_confidence_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(
            pattern, text if kind != "email" or "@" in text else ""
        ):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            spans += [(kind, *match.span())] * valid[kind]
    return sorted(spans, key=lambda span: span[1])


@given(
    st.lists(
        st.sampled_from([*"a_.@ +-(\n0٣", "a@b.c", "1.2", "256", "0000000", "41111111"])
    )
)
@settings(deadline=None, derandomize=True, max_examples=500)
def test_high_confidence_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert sorted(find_spans(text)[0]) == sorted(high_confidence_spans(text))


@pytest.mark.parametrize(
    "unit", ["a", "7", "a.", "1.", "a@", "+1", "f:", "key=", "A-", "( ", "1 "]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start = time.process_time()
    find_spans(unit * 30_000 + " @ 1")
    assert time.process_time() - start < 3


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((9000, 4))
    labels = rng.random(9000) < np.where(
        (features[:, 0] > 0.3) != (features[:, 1] > 0.6), 0.9, 0.2
    )
    model = fit_boosted_trees(features[:3000], labels[:3000], trees=15, depth=3)
    probs = model.calibrated(features[3000:6000], labels[3000:6000]).probabilities(
        features[6000:]
    )
    for predicted_class, expected in {True: 0.9, False: 0.2}.items():
        assert labels[6000:][(probs > 0.5) == predicted_class].mean() == pytest.approx(
            expected, abs=0.04
        )
        assert probs[(probs > 0.5) == predicted_class].mean() == pytest.approx(
            expected, abs=0.04
        )


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def test_redacts_pii_without_false_positives(spark, model):
    docs = make_frame(spark, documents([*REDACTIONS, *NON_PII_TEXTS])).withColumn(
        "redacted", lit(1)
    )
    redacted_df = redact_pii(docs, model)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]


def test_precision_and_recall_on_unseen_examples(spark, model):
    texts, annotations = zip(*map(invent_example, range(100_000, 101_000)))
    rows = records(detect_pii(make_frame(spark, documents(texts)), model))
    true_spans = {
        (doc_id, *span) for doc_id, spans in enumerate(annotations) for span in spans
    }
    detected_spans = {
        (row["doc_id"], span["kind"], span["start"], span["end"]): span["certain"]
        for row in rows
        for span in row["spans"]
    }
    model_spans = {
        span for span, high_confidence in detected_spans.items() if not high_confidence
    }
    assert len(true_spans & detected_spans.keys()) >= 0.95 * len(true_spans)
    assert len(true_spans & model_spans) >= 0.95 * len(model_spans) > 300


def test_untrained_model_redacts_only_high_confidence_spans(spark):
    docs = make_frame(spark, documents(["+4111111111111111 a@b.c (212) 555-0147"]))
    untrained = fit_pii_model(generate_synthetic_examples(spark, 0))
    assert redact_pii(docs, untrained).first().text == "+<CARD> <EMAIL> (212) 555-0147"


def test_personal_data_spans(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_table(data_dir, "documents")
    }
    rows = records(queries.personal_data_spans(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        spans = high_confidence_spans(texts[row["doc_id"]])
        expected = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in PATTERNS
        )
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected
        assert (
            re.search(r"@|[0-9]\S{6}|[0-9]{4}", texts[row["doc_id"]])
            or not row["spans"]
        )

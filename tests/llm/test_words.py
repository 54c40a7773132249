"""Test word, term and shingle hashing against plain Python equivalents."""

import re

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from hemline.llm.tasks import annotate, slices
from hemline.llm.words import WORD_PATTERN, shingles, term_hashes, word_hashes
from tests.compare import count_shuffles

TEXTS = st.lists(st.text("aAaaaab1é \t\n\x00.—\xa0汉", max_size=60), max_size=6)


def assert_hashes_match_equality(hashes, expected):
    """Assert that two hashes are equal if and only if their inputs are equal."""
    assert hashes.sizes.tolist() == [len(row) for row in expected]
    pairs = set(zip(hashes.values.tolist(), (item for row in expected for item in row)))
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({item for _, item in pairs})
    )


@given(TEXTS)
@settings(deadline=None, derandomize=True)
def test_word_term_and_shingle_hashes_match_reference(texts):
    batch = pa.array(["left out", *texts])[1:]
    words = [re.findall(WORD_PATTERN, text.replace("A", "a")) for text in texts]
    assert_hashes_match_equality(word_hashes(batch), words)
    assert_hashes_match_equality(
        term_hashes(batch), [regex.findall(r"\w+", text.lower()) for text in texts]
    )
    trigrams = [
        list(zip(row, row[1:], row[2:])) or [tuple(row)] * bool(row) for row in words
    ]
    assert_hashes_match_equality(shingles(word_hashes(batch), 3), trigrams)
    distinct = word_hashes(batch).distinct()
    assert distinct.sizes.tolist() == [len(set(row)) for row in words]


def test_slices_preserve_text_boundaries_and_order():
    texts = ["x" * size for size in (0, 5000, 10, 10, 900, 0)]
    parts = [part.to_pylist() for part in slices(pa.array(texts), 1000)]
    assert len(parts) > 1 and sum(parts, []) == texts


def test_annotate_overwrites_only_output_columns_and_handles_invalid_utf8(spark):
    df = spark.sql(
        "SELECT string(X'61FF') AS text, 1 AS annotation, 2 AS seen, 3 AS `a.b`"
    )
    annotated_df = annotate(
        df, "text", lambda texts: {"seen": texts}, "seen string"
    ).drop("text")
    assert (
        annotated_df.collect() == [(1, "a�", 3)] and count_shuffles(annotated_df) == 0
    )

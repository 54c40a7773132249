"""Test I-Match signatures against pure-Python term sets and on synthetic edits."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from hemline.llm import queries
from hemline.llm.fingerprints import (
    EMPTY_SIGNATURE,
    IMatchSigner,
    add_signatures,
    build_lexicon,
)
from hemline.operators.joins import BROADCAST_BYTES_KEY
from hemline.runtime import session_settings
from tests.compare import assert_same_rows, count_shuffles
from tests.llm.corpus import documents, replace_random_words, make_frame, random_text

TEXTS = [f"The {random_text(seed, 200)} the end" for seed in range(300)]
IDF_BOUNDS = {"min_idf": math.log(5), "max_idf": math.log(80)}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        make_frame(spark, documents(TEXTS)).repartition(3), **IDF_BOUNDS
    )


def extract_terms(text):
    return set(re.findall(r"\w+", text.lower()))


@pytest.fixture(scope="module")
def banded():
    doc_freqs = Counter(term for text in TEXTS for term in extract_terms(text))
    return {term for term, count in doc_freqs.items() if 5 <= len(TEXTS) / count <= 80}


def test_first_signature_identifies_terms_within_idf_bounds(spark, lexicon, banded):
    assert lexicon.count() == len(banded)
    words = TEXTS[0].split()
    texts = [" ".join(words[:i] + words[i + 1 :]) for i in range(60)]
    texts += [", ".join(reversed(words)).upper() + " session4711", *TEXTS[:5]]
    signatures_df = add_signatures(make_frame(spark, documents(texts)), lexicon)
    assert count_shuffles(signatures_df) == 0
    for left, right in itertools.combinations(signatures_df.collect(), 2):
        same_terms = (
            extract_terms(left.text) & banded == extract_terms(right.text) & banded
        )
        assert (left.signatures[0] == right.signatures[0]) == same_terms
        assert not same_terms or left.signatures == right.signatures


def test_signature_similarity_approximates_jaccard(spark, lexicon, banded):
    pairs = [
        (
            num_replaced,
            text,
            " ".join(other.split()[:num_replaced] + text.split()[num_replaced:]),
        )
        for num_replaced in (0, 6, 30, 100, 203)
        for text, other in zip(TEXTS[:40], TEXTS[40:])
    ]
    df = spark.createDataFrame(pairs, "replaced int, text string, other string")
    signatures_df = add_signatures(
        add_signatures(df, lexicon), lexicon, "other", "others"
    )
    avg_similarity = avg(IMatchSigner().likeness(col("signatures"), col("others")))
    means = [
        mean
        for _, mean in sorted(
            signatures_df.groupBy("replaced").agg(avg_similarity).collect()
        )
    ]
    assert means == sorted(means, reverse=True)
    term_sets = [
        (extract_terms(text) & banded, extract_terms(other) & banded)
        for _, text, other in pairs
    ]
    jaccard = np.reshape(
        [len(left & right) / len(left | right) for left, right in term_sets], (5, -1)
    )
    assert means[0] == 1 and means == pytest.approx(jaccard.mean(axis=1), abs=0.05)


def mean_similarity(spark, lexicon, text, others):
    df = spark.createDataFrame(
        [(text, other) for other in others], "text string, other string"
    )
    signatures_df = add_signatures(
        add_signatures(df, lexicon), lexicon, "other", "others"
    )
    return signatures_df.agg(
        avg(IMatchSigner().likeness(col("signatures"), col("others")))
    ).first()[0]


def test_exact_duplicates_do_not_change_lexicon(spark, lexicon):
    docs = make_frame(spark, documents(TEXTS + TEXTS[:1] * 150)).repartition(3)
    assert_same_rows(build_lexicon(docs, **IDF_BOUNDS), lexicon)


@pytest.mark.parametrize("edits", [0, 3], ids=["exact copies", "near copies"])
def test_heavily_duplicated_text_remains_similar_to_edited_copies(spark, edits):
    # The duplicates and their edits are synthetic.
    duplicates = [replace_random_words(TEXTS[0], edits, seed) for seed in range(150)]
    lexicon = build_lexicon(make_frame(spark, documents(TEXTS + duplicates)))
    # Each pair shares a different half of the text because any single estimate is noisy.
    words = TEXTS[0].split() * 2
    variants = [
        " ".join(words[5 * i :][:100] + TEXTS[i].split()[100:]) for i in range(1, 41)
    ]
    assert mean_similarity(spark, lexicon, TEXTS[0], variants) > 0.2
    assert mean_similarity(spark, lexicon, TEXTS[0], TEXTS[1:41]) < 0.05


def test_few_lexicon_terms_do_not_dominate_long_text_signatures(spark, lexicon, banded):
    text = random_text(1, 200, letters="qrstuvwxyz")
    variants = [
        " ".join([text, *sorted(banded)[:num_added]]) for num_added in range(5, 12)
    ]
    assert mean_similarity(spark, lexicon, text, variants) > 0.7


def test_short_texts_differ_and_empty_texts_get_empty_signature(spark, lexicon):
    docs = make_frame(spark, documents(["the zebra", "the yak", "", None, "?!"]))
    zebra, yak, *empty = (
        row.signatures for row in add_signatures(docs, lexicon).collect()
    )
    assert zebra != yak and {value for signatures in empty for value in signatures} == {
        EMPTY_SIGNATURE
    }


def test_signatures_match_with_and_without_broadcast(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    conflicting_columns = dict.fromkeys(["signatures", "text_digest", "terms"], lit(1))
    input_df = docs.union(docs).withColumns(conflicting_columns)
    lexicon = build_lexicon(docs, min_idf=1)
    with session_settings(spark, {BROADCAST_BYTES_KEY: "-1"}):
        joined_df = add_signatures(input_df, lexicon)
    assert_same_rows(
        joined_df.select(input_df.columns), add_signatures(input_df, lexicon)
    )

"""Test licence scanning on injected statements, recomputing similarities in pure Python."""

import itertools
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hemline.llm import queries
from hemline.llm.licence_templates import ALL_RIGHTS_RESERVED, build_standard_templates
from hemline.llm.licences import TemplateIndex, scan_licences
from tests.compare import read_table, records
from tests.llm.corpus import documents, replace_random_words, make_frame, random_text

TEMPLATES = build_standard_templates()
LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))

STATEMENTS = {
    "GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": ALL_RIGHTS_RESERVED,
    "Released under the MIT License": "MIT",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
}


def scan(texts):
    return (
        TemplateIndex.of(TEMPLATES, 0.85).scan(pa.array(texts))["matches"].to_pylist()
    )


def dice_coefficient(*texts):
    word_lists = (re.findall(r"[^\W_]+", text.lower()) for text in texts)
    bigrams_a, bigrams_b = (set(zip(words, words[1:])) for words in word_lists)
    return 2 * len(bigrams_a & bigrams_b) / (len(bigrams_a) + len(bigrams_b))


def test_uniquely_identifies_each_template_in_long_text():
    texts = [
        f"{random_text(1, 500)} — é\n{template_text.upper()}\n{random_text(2)}"
        for _, template_text in TEMPLATES
    ]
    for (licence, template_text), text, matches in zip(TEMPLATES, texts, scan(texts)):
        [match] = matches
        assert (match["licence"], match["similarity"]) == (licence, 1.0)
        assert (
            dice_coefficient(text[match["start"] : match["end"]], template_text) == 1.0
        )


@pytest.mark.parametrize(
    "licence", ["MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib"]
)
def test_reports_dice_similarity_for_edited_licence_in_comment(licence):
    text = "int x;\n// " + replace_random_words(
        LONGEST_TEMPLATES[licence], 4, seed=1
    ).replace(" the ", "\n// the ")
    [[match]] = scan([text])
    assert match["licence"] == licence and 0.85 <= match["similarity"] < 1
    assert match["similarity"] == dice_coefficient(
        text[match["start"] : match["end"]], LONGEST_TEMPLATES[licence]
    )


# The library name and copyright line are fictitious.
@pytest.mark.parametrize(
    "between", ["\n\n", "\n\nlibfrob\nCopyright (c) 2020 Ann Example\n\n"]
)
def test_matches_consecutive_licences_in_full(between):
    long_templates = [template for template in TEMPLATES if len(template[1]) > 150]
    pairs = list(itertools.product(long_templates, repeat=2))
    texts = [first + between + second for (_, first), (_, second) in pairs]
    for pair, text, matches in zip(pairs, texts, scan(texts)):
        matches.sort(key=lambda match: match["start"])
        assert [match["licence"] for match in matches] == [
            licence for licence, _ in pair
        ]
        for match, (_, template_text) in zip(matches, pair):
            assert match["similarity"] == 1.0
            matched_text = text[match["start"] : match["end"]]
            assert re.findall(r"\w+", matched_text) == re.findall(r"\w+", template_text)


def test_finds_all_licences_in_long_notice_list():
    # The edits are synthetic.
    licences = ["MIT", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC"] * 20
    text = "\n\n".join(
        replace_random_words(LONGEST_TEMPLATES[licence], 2, seed)
        for seed, licence in enumerate(licences)
    )
    matches = sorted(scan([text])[0], key=lambda match: match["start"])
    assert [match["licence"] for match in matches] == licences


def test_ignores_licence_mentions_and_fragments():
    texts = [
        "This work is licensed under the Frobnitz License.",
        "She studied at MIT and has a driving license; all rights were reserved for her.",
        LONGEST_TEMPLATES["MIT"][:400],
        "of the " * 500,
        "All rights",
        "reserved",
    ]
    assert scan(texts) == [[]] * len(texts)


def test_handles_custom_templates_duplicate_rows_and_column_conflicts(spark):
    docs = make_frame(
        spark, documents(["Use it, as you LIKE. Bye", None] * 2, ids=[1, None] * 2)
    )
    result = scan_licences(
        docs.withColumn("licence", lit(1)), [("Mine", "use it as you like")]
    )
    assert (
        result.select("licence", "similarity").collect()
        == [("Mine", 1.0), (None, None)] * 2
    )


def test_document_licences(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_table(data_dir, "documents")
    }
    rows = records(queries.document_licences(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        expected = {
            licence
            for line, licence in STATEMENTS.items()
            if line in texts[row["doc_id"]]
        }
        assert set(re.findall(r"([^,]+):\d+:\d+", row["statements"])) == expected
        assert row["licence"] in (expected or {None})

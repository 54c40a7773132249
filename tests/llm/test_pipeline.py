"""Test each stage of the corpus pipeline on the output of the previous stage."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from hemline.llm import queries
from hemline.llm.tokenizing import resolve_tokenizer_path
from hemline.runtime import stage
from tests.compare import read_table, records


def run_stages(spark, docs, data_dir):
    results = {"input": docs}
    for name, transform in corpus_pipeline.STAGES:
        results[name] = docs = stage(transform(spark, docs, data_dir), name)
        assert name == "packing" or docs.columns == corpus_pipeline.COLUMNS
    return {name: records(df) for name, df in results.items()}


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_stages(
        spark, queries.read_table(spark, sample_dir, "documents"), sample_dir
    )


def texts(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def test_quality_filter_drops_low_quality_and_keeps_clean_documents(
    results, sample_dir
):
    retained = texts(results["quality"])
    labels = read_table(sample_dir, "labels")
    clean_retained = [
        row["doc_id"] in retained
        for row in labels
        if row["quality"] and not row["toxic"]
    ]
    assert sum(clean_retained) >= 0.98 * len(clean_retained)
    assert not any(row["doc_id"] in retained for row in labels if not row["quality"])


def test_near_dedup_keeps_one_document_per_duplicate_group(results):
    before = texts(results["quality"])
    after = texts(results["near_dedup"])
    assert after.items() < before.items()
    assert (
        0.8 * len(before)
        < len(after)
        == len(set(after.values()))
        < len(set(before.values()))
    )


def test_redaction_changes_only_pii(results):
    before = texts(results["near_dedup"])
    assert before.keys() == texts(results["pii"]).keys()
    for row in results["pii"]:
        assert "@" not in row["text"] and row["n_chars"] == len(row["text"])
        assert (row["text"] != before[row["doc_id"]]) == bool(
            re.search("<[A-Z]+>", row["text"])
        )
    assert any("<EMAIL>" in row["text"] for row in results["pii"])


def test_mixing_applies_source_weights_and_preserves_total_word_count(results):
    word_counts = Counter()
    for row in results["mixing"]:
        word_counts[row["source"]] += len(row["text"].split())
    total = sum(len(row["text"].split()) for row in results["pii"])
    assert word_counts.total() == pytest.approx(total, abs=len(word_counts))
    high_count, mid_count, low_count = (
        word_counts[source] for source in sorted(word_counts)[:3]
    )
    assert mid_count == pytest.approx(2 * low_count, abs=2) and high_count > mid_count


def test_packing_preserves_token_count(results):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    mixed_texts = [row["text"] for row in results["mixing"]]
    num_tokens = sum(
        len(ids) + 1
        for ids in tokenizer.encode_batch(mixed_texts, add_special_tokens=False)
    )
    assert sum(piece["length"] for piece in results["packing"]) == num_tokens


def test_all_stages_handle_edge_cases_duplicates_and_extra_columns(spark, odd_dir):
    docs = queries.read_table(spark, odd_dir, "documents")
    null_id_df = docs.where("n_chars < 20").withColumn("doc_id", lit(None).cast("long"))
    conflicting_columns = dict.fromkeys(
        ["kept", "spans", "key", "size", "ids", "weight"], lit("mine")
    )
    input_df = docs.union(docs).union(null_id_df).withColumns(conflicting_columns)
    for name, transform in corpus_pipeline.STAGES:
        result = transform(spark, input_df, odd_dir)
        assert records(result) and (
            name == "packing" or result.columns == corpus_pipeline.COLUMNS
        )


def test_empty_corpus_produces_empty_output(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()

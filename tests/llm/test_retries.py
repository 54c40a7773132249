"""Test that results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from hemline.llm import queries
from hemline.llm.mixing import assign_cyclic_weights, mix_sources
from hemline.llm.near_duplicates import near_duplicate_classes
from hemline.llm.packing import PackingConfig, pack_documents
from hemline.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, replace_random_words, make_frame, random_text

OPERATORS = {
    "packing": lambda docs: pack_documents(
        docs, resolve_tokenizer_path(queries.TOKENIZER), PackingConfig(256)
    ),
    "near duplicates": near_duplicate_classes,
    "mixing": lambda docs: mix_sources(
        docs, assign_cyclic_weights(docs, (5, 1))
    ).pieces,
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(spark, tmp_path, operator):
    texts = [
        replace_random_words(random_text(seed % 20), seed % 2, seed)
        for seed in range(120)
    ]
    make_frame(spark, documents(texts, sources="ab")).repartition(3).write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    assert_same_rows(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)), operator(docs)
    )

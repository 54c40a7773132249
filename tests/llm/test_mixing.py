"""Test source mixing against pure-Python reference targets and check the block layout."""

import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from hemline.llm import queries
from hemline.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, permute
from hemline.llm.words import WORD_PATTERN
from hemline.runtime import session_settings, stage
from tests.compare import (
    assert_same_rows,
    physical_plan,
    read_table,
    records,
    count_shuffles,
)
from tests.llm.corpus import documents, make_frame

RECIPE = MixConfig(block_words=8, shard_blocks=50)


def redistribute_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_source_mix(spark, data_dir):
    docs = {row["doc_id"]: row for row in read_table(data_dir, "documents")}
    sizes, sampled_words = Counter(), Counter()
    for row in docs.values():
        row["size"] = len(re.findall(WORD_PATTERN, row["text"] or ""))
        sizes[row["source"]] += row["size"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_targets(
        sizes, dict(zip(sorted_sources, [5, 2, 1] * len(sizes)))
    )

    mix_df = queries.source_mix(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(mix_df))
    rows = records(mix_df)
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    for row in rows:
        source, size = docs[row["doc_id"]]["source"], docs[row["doc_id"]]["size"]
        assert (row["size"], row["source_size"]) == (size, sizes[source])
        assert row["target"] == pytest.approx(targets[source])
        full_epochs = int(targets[source] + 0.5) // max(sizes[source], 1)
        assert full_epochs * size <= row["taken"] <= min(full_epochs + 1, 3) * size
        sampled_words[source] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_permutations_are_bijective_and_differ_by_key(spark):
    df = spark.sql(
        "SELECT count, key, explode(sequence(0, count - 1)) AS place "
        "FROM VALUES (1, 0), (2, 0), (97, 0), (256, 0), (256, 1) AS cases(count, key)"
    )
    permutations = defaultdict(list)
    permuted_col = permute(col("place"), col("count"), col("key"))
    for count, key, new_index in df.select("count", "key", permuted_col).collect():
        permutations[count, key].append(new_index)
    assert all(
        sorted(indices) == list(range(count))
        for (count, _), indices in permutations.items()
    )
    assert sum(a == b for a, b in zip(permutations[256, 0], permutations[256, 1])) < 10


@pytest.fixture(scope="module")
def docs(spark):
    """Build documents of `doc_id:position` words. The largest source gets the lowest weight."""
    texts = [
        " ".join(f"{doc_id}:{i}" for i in range(doc_id * 7 % 40))
        for doc_id in range(400)
    ]
    return make_frame(spark, documents(texts, sources="aabbccccccc")).withColumn(
        "key", lit("mine")
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)), RECIPE)


def test_blocks_are_contiguous_and_shards_mix_sources(mixture):
    blocks = defaultdict(list)
    shards = defaultdict(Counter)
    for piece in mixture.pieces.orderBy("offset").collect():
        block = blocks[piece.shard, piece.position]
        assert piece.offset == sum(previous.length for previous in block)
        block.append(piece)
        shards[piece.shard][piece.stream] += piece.offset == 0
    lengths = Counter(sum(piece.length for piece in block) for block in blocks.values())
    assert max(lengths) == 8 and len(blocks) - lengths[8] <= 3 * RECIPE.max_epochs
    max_weight_stream = mixture.sources.where("source = 'a'").first().stream
    shares = [
        counts[max_weight_stream] / counts.total()
        for counts in shards.values()
        if counts.total() > 40
    ]
    assert len(shares) >= 18 and 0.3 < min(shares) < 0.5 < 0.6 < max(shares) < 0.8


def test_mixed_texts_contain_exactly_the_sampled_words(docs, mixture):
    expected = Counter(
        f"{piece.doc_id}:{piece.start + i}"
        for piece in mixture.pieces.collect()
        for i in range(piece.length)
    )
    texts_df = mixture.texts(docs)
    assert texts_df.columns == docs.columns
    assert (
        Counter(word for row in texts_df.collect() for word in row.text.split())
        == expected
    )
    assert max(expected.values()) == 3


def test_texts_are_shuffled_once(spark, docs, mixture):
    staged = replace(mixture, pieces=stage(mixture.pieces, "pieces"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffles(staged.texts(docs)) == 1 + 2
        ), "one for the texts and two for the pieces"


def test_mix_is_invariant_to_row_order_partitioning_and_duplicates(
    spark, docs, mixture
):
    duplicated_df = docs.union(docs).repartition(5)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        actual = records(
            mix_sources(
                duplicated_df, assign_cyclic_weights(duplicated_df, (5, 2, 1)), RECIPE
            ).pieces
        )
    assert_same_rows(actual, mixture.pieces)


def test_sources_without_positive_weight_are_not_sampled(spark):
    docs = make_frame(
        spark, documents(["one two"] * 4, ids=[None, 1, 1, 2], sources="abcd")
    )
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0), ("c", None)], ["source", "weight"]
    )
    usage = mix_sources(docs, weights).usage().select("source", "target", "taken")
    assert_same_rows(
        usage, [("a", 6.0, 6), ("b", 0.0, 0), ("c", 0.0, 0), ("d", 0.0, 0)]
    )

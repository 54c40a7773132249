"""Test generic operators against brute-force results on their small- and large-data code paths."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import count, create_map, spark_partition_id

from hemline.operators.columns import ColumnError, normalize_columns, project
from hemline.operators.components import connected_components
from hemline.operators.dedupe import keep_any, keep_last_version, keep_latest
from hemline.operators.joins import BROADCAST_BYTES_KEY, lookup_join
from hemline.operators.medians import exact_median
from hemline.operators.ranking import top_n, top_n_per_group
from hemline.runtime import session_settings
from tests import plain_python
from tests.compare import assert_same_rows

NO_BROADCAST = {BROADCAST_BYTES_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_column_names_are_normalized(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 4)], ["ï»¿_ID", " PID ", "Sub Category", "ship.Weight"]
    )
    assert normalize_columns(df).columns == [
        "_id",
        "pid",
        "sub category",
        "ship.weight",
    ]
    assert normalize_columns(df, underscores=True).columns[2] == "sub_category"
    with pytest.raises(ColumnError, match="pid"):
        normalize_columns(df.toDF("pid", "PID", "a", "b"))


def test_projection_allows_only_optional_columns_to_be_missing(spark):
    df = spark.createDataFrame([("1", "2", "3")], ["c", "unknown", "a"])
    assert project(df, ["a", "b", "c"]).columns == ["a", "c"]
    assert project(df, ["a", "b", "c"], pad=True).first() == ("3", None, "1")
    with pytest.raises(ColumnError, match="missing: b"):
        project(df, ["a", "b"], required=["a", "b"])


def test_deduplication_keeps_one_row_per_key(spark):
    keyed_rows = [("a", 1, "z"), ("a", 2, None), ("a", 2, "b"), ("a", None, "z")]
    null_key_rows = [(None, 1, "x"), (None, 3, "w")]
    df = spark.createDataFrame(
        keyed_rows + null_key_rows, "key string, version int, note string"
    )
    latest_df = keep_latest(df, ["key"], ["version"], count("*").alias("copies"))
    assert_same_rows(latest_df, [("a", 2, "b", 4), (None, 3, "w", 2)])
    deduped_rows = keep_any(df, ["key"]).collect()
    assert {row.key for row in deduped_rows} == {"a", None} and set(deduped_rows) < set(
        df.collect()
    )
    map_df = df.where("key IS NULL").withColumn("note", create_map("note", "version"))
    assert keep_last_version(map_df, ["key"], "version").collect() == [
        (None, 3, {"w": 3})
    ]


def test_rankings_break_ties_by_name_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, 5), (1, "b", 5), (1, "B", 5), (1, "a", None), (2, "c", 1)],
        "shelf int, name string, score int",
    )
    assert [row.name for row in top_n(df, "score", "name", 4).collect()] == [
        "B",
        "b",
        None,
        "c",
    ]
    ranked_df = top_n_per_group(df, ["shelf"], "score", "name", 2, "rank")
    assert_same_rows(ranked_df.select("name", "rank"), [("B", 1), ("b", 2), ("c", 1)])


def test_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        None: [3.0],
        "pair far apart": [1e-300, 1e300],
        "around zero": [-2.0, -0.0, 0.0, 1e-9, 7.0, -1e9],
        "mostly one value": [499.0] * 300 + [1.0] * 299,
        "split evenly": [1.0] * 200 + [9.0] * 200,
        "one narrow band": [1000 + rng.random() / 100 for _ in range(400)],
        "wide": [
            rng.lognormvariate(6, 3) * rng.choice([-1, 1, 1]) for _ in range(1001)
        ],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(
        [*rows, ("no values", None)], "name string, value double"
    )
    expected = {name: statistics.median(values) for name, values in groups.items()}
    assert dict(exact_median(df, ["name"], "value", "median").collect()) == expected


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "salted"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_null_safe_and_preserves_rows(spark, settings, how):
    keys = ["hot"] * 600 + [None] * 5 + ["absent"] + [f"k{i}" for i in range(1500)]
    labels = {key: f"label of {key}" for key in keys if key != "absent"}
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    lookup_df = spark.createDataFrame(list(labels.items()), "key string, label string")
    expected = [
        (n, key, labels.get(key))
        for n, key in enumerate(keys)
        if how == "left" or key in labels
    ]
    with session_settings(spark, settings):
        assert_same_rows(lookup_join(df, lookup_df, ["key"], how), expected)


def test_lookup_join_salts_skewed_key_when_broadcast_is_disabled(spark):
    df = spark.range(40_000).selectExpr("id", "IF(id % 10 < 9, 0, id) AS key")
    lookup_df = df.select("key").distinct()
    with session_settings(
        spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}
    ):
        partition_counts = (
            lookup_join(df, lookup_df, ["key"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 40_000 / 4


@pytest.mark.parametrize(
    "links_per_task", [100_000, 100], ids=["one pass", "many passes"]
)
def test_connected_components_handles_long_chains(spark, links_per_task):
    rng = random.Random(6)
    chain = [(f"chain {n:04}", f"chain {n + 1:04}") for n in range(600)]
    star = [("hub", f"spoke {n}") for n in range(400)]
    random_edges = [
        (f"é{rng.randrange(500)}", f"é{rng.randrange(500)}") for _ in range(300)
    ]
    edges = [*chain, *star, *random_edges, ("alone", "alone"), ("", "x"), ("x", "")]
    edges_df = spark.createDataFrame(edges, "source string, target string")
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df, links_per_task).collect():
        nodes_by_component[component].append(node)
    expected = plain_python.components(edges)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )

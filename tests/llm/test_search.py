"""Test pruned nearest-neighbour search against brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hemline.llm import search
from hemline.llm.search import METRICS, nearest_neighbours, segment_statistics
from tests.compare import assert_same_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def test_distance_lower_bounds_tighten_with_shorter_segments():
    vectors = np.random.default_rng(0).integers(-99, 99, (200, 45))
    levels = [segment_statistics(vectors, length) for length in (32, 8, 2, 1)]
    distances = [np.square(level - level[0]).sum(axis=1) for level in levels]
    assert (np.diff(distances, axis=0) >= -1e-6).all()
    assert np.allclose(distances[-1], np.square(vectors - vectors[0]).sum(axis=1))


@pytest.mark.parametrize("metric", METRICS)
def test_matches_brute_force_across_blocks_with_ties_and_duplicate_vectors(
    spark, metric
):
    vectors = np.random.default_rng(1).integers(-3, 4, (900, 19))
    vectors[::3] = vectors[0]
    scores = vectors @ vectors.T
    if metric == "euclidean":
        scores = 2 * scores - scores.diagonal() - scores.diagonal()[:, None]
    expected = []
    for query in range(0, 900, 2):
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores[query], kind="stable")
            if vec_id != query
        ]
        expected += [
            (query, i + 1, int(vec_id), int(scores[query, vec_id]))
            for i, vec_id in enumerate(ranked_ids[:7])
        ]
    df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        df.where("vec_id % 2 = 0"), df, 7, metric, block_rows=300
    )
    assert_same_rows(neighbours_df, expected)


def test_prunes_most_candidates_for_smooth_vectors(monkeypatch):
    random_walks = np.random.default_rng(2).integers(-9, 10, (4000, 64)).cumsum(axis=1)
    block = pa.table({"vec_id": np.arange(4000), "vector": random_walks.tolist()})
    scored_counts = []
    original_exact_scores = search._exact_scores

    def exact_scores_spy(queries, run, rows, *args):
        scored_counts.append(len(rows))
        return original_exact_scores(queries, run, rows, *args)

    monkeypatch.setattr(search, "_exact_scores", exact_scores_spy)
    search._search_block(block[:50], block, 5, True, (32, 8, 2))
    assert sum(scored_counts) < 0.03 * 50 * 4000


def test_handles_nulls_duplicate_ids_and_score_overflow(spark):
    vectors = [
        (1, [2**62]),
        (2, [4]),
        (2, [3]),
        (2, [4]),
        (3, [-4]),
        (4, [1]),
        (None, [9]),
    ]
    df = spark.createDataFrame([*vectors, (5, None), (6, [None])], VECTOR_SCHEMA)
    name_collision_df = df.withColumns({"query_block": lit("x"), "score": lit("x")})
    neighbours_df = nearest_neighbours(
        name_collision_df.where("vec_id = 1"), name_collision_df, 9
    )
    assert_same_rows(
        neighbours_df, [(1, 1, 2, 2**63 - 1), (1, 2, 4, 2**62), (1, 3, 3, -(2**63))]
    )
    assert nearest_neighbours(df, df.limit(0), 3).isEmpty()
    assert nearest_neighbours(df.limit(0), df, 3).isEmpty()

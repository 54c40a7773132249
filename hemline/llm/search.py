"""Exact nearest neighbour search over integer vectors, pruned using segment statistics.

See Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding" (CVPR
2012). Split two vectors into segments of n components. Their squared distance is at least the sum
over the segments of n * ((difference of means)^2 + (difference of standard deviations)^2), and
shorter segments give tighter bounds. As q.x = (|q|^2 + |x|^2 - distance^2) / 2, this also gives an
upper bound on the inner product. Bounds are applied from coarse to fine, and a pair is scored only
if none of them excludes it from the top k.

Queries and candidates are hash-partitioned into blocks, and each task holds one block of each, so
neither side needs to fit on a single machine.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from hemline.llm.ragged import Ragged
from hemline.llm.tasks import add_library_to_worker_path

METRICS = ("inner_product", "euclidean")

_QUERIES_AT_ONCE = 128
_CANDIDATES_AT_ONCE = 1024
_COMPONENTS_AT_ONCE = 2**17

# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering them.
_DENSE_SHARE = 0.03

# Tolerance on the bounds, relative to the squared norms. It far exceeds any rounding error.
_ROUNDING = 1e-9

_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    is_invalid = exists(
        vector, lambda x: x.isNull() | isnan(x) | (F.abs(x) == math.inf)
    )
    return when(
        ~is_invalid, transform(vector, lambda x: floor(scale * x.cast("double")))
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    segment_lengths: tuple[int, ...] = (32, 8, 2),
    block_rows: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs are ``(vec_id, vector)`` with integer components, and a query never matches its own
    id. The score is the inner product or the negative squared distance, clamped to the int64
    range. Ties are broken by the smaller ``vec_id``. Shorter vectors are zero-padded. Rows with a
    null id, vector or component are dropped, and rows are deduplicated by id, keeping the greatest
    vector. Other columns are ignored.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    add_library_to_worker_path(queries.sparkSession)
    queries, num_query_blocks = _assign_blocks(queries, "query_block", block_rows)
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_rows
    )

    def replicate_and_group(rows: DataFrame, block_col: str, num_blocks: int):
        replicated = rows.withColumn(
            block_col, explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        return replicated.groupBy("query_block", "candidate_block")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(
            query_table, candidate_table, k, metric == "euclidean", segment_lengths
        )

    matches = (
        replicate_and_group(queries, "candidate_block", num_candidate_blocks)
        .cogroup(replicate_and_group(candidates, "query_block", num_query_blocks))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _assign_blocks(
    rows: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    num_blocks = max(math.ceil(rows.count() / block_rows), 1)
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    vectors = (
        rows.where(is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(col("vector").cast("array<long>")).alias("vector"))
    )
    return (
        vectors.withColumn(
            block_col, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


@dataclass(frozen=True)
class _Vectors:
    """Vectors sorted by id, with their segment statistics from coarse to fine."""

    ids: np.ndarray
    components: np.ndarray
    squared_norms: np.ndarray
    statistics: list[np.ndarray]

    @classmethod
    def of(
        cls, block: pa.Table, width: int, segment_lengths: tuple[int, ...]
    ) -> "_Vectors":
        block = block.sort_by("vec_id")
        vectors = Ragged.from_arrow(block["vector"])
        components = np.zeros((len(vectors), width), np.int64)
        components[np.arange(width) < vectors.sizes[:, None]] = vectors.values
        statistics = [
            segment_statistics(components, length) for length in segment_lengths
        ]
        squared_norms = np.square(components, dtype=float).sum(axis=1)
        return cls(block["vec_id"].to_numpy(), components, squared_norms, statistics)

    def __getitem__(self, rows: slice) -> "_Vectors":
        statistics = [level[rows] for level in self.statistics]
        return _Vectors(
            self.ids[rows], self.components[rows], self.squared_norms[rows], statistics
        )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return the mean and standard deviation of each segment.

    They are scaled so that norms are preserved and distances never increase.
    """
    num_segments = -(-vectors.shape[1] // length)
    padded = np.pad(
        vectors.astype(float), ((0, 0), (0, num_segments * length - vectors.shape[1]))
    )
    segments = padded.reshape(len(vectors), num_segments, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


def _search_block(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    euclidean: bool,
    segment_lengths: tuple[int, ...],
) -> pa.Table:
    vector_arrays = (
        Ragged.from_arrow(table["vector"]) for table in (query_table, candidate_table)
    )
    width = max(vectors.sizes.max(initial=1) for vectors in vector_arrays)
    queries = _Vectors.of(query_table, width, segment_lengths)
    candidates = _Vectors.of(candidate_table, width, segment_lengths)
    batch_results = [
        _search_top_k(
            queries[start : start + _QUERIES_AT_ONCE], candidates, k, euclidean
        )
        for start in range(0, max(len(query_table), 1), _QUERIES_AT_ONCE)
    ]
    return pa.table(list(np.hstack(batch_results)), ["query_id", "vec_id", "score"])


def _search_top_k(
    queries: _Vectors, candidates: _Vectors, k: int, euclidean: bool
) -> np.ndarray:
    """Scan candidates in growing batches, pruning by each query's current k-th best score."""
    top_k = np.zeros((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(candidates.ids):
        batch = candidates[start : start + min(max(start, k + 1), _CANDIDATES_AT_ONCE)]
        start += len(batch.ids)
        rows, columns = _prune_candidate_pairs(queries, batch, thresholds, euclidean)
        scores = _exact_scores(queries, batch, rows, columns, euclidean)
        scored_pairs = np.stack([rows, batch.ids[columns], scores])
        top_k = np.hstack([top_k, scored_pairs[:, scores >= thresholds[rows]]])
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = 1 + np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
    top_k[0] = queries.ids[top_k[0]]
    return top_k


def _prune_candidate_pairs(
    queries: _Vectors, run: _Vectors, thresholds: np.ndarray, euclidean: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs whose distance bounds allow the query's threshold to be met."""
    norms = queries.squared_norms[:, None] + run.squared_norms
    max_sq_distances = (
        -thresholds[:, None] if euclidean else norms - 2 * thresholds[:, None]
    ) + _ROUNDING * norms
    # The statistics' squared distance is the sum of squared norms minus twice their inner product.
    min_products = (norms - max_sq_distances) / 2
    mask = queries.ids[:, None] != run.ids
    for query_stats, candidate_stats in zip(queries.statistics, run.statistics):
        if np.count_nonzero(mask) > _DENSE_SHARE * mask.size:
            mask &= query_stats @ candidate_stats.T >= min_products
        else:
            pairs = np.nonzero(mask)
            mask[pairs] = (
                _inner_products(query_stats, candidate_stats, *pairs)
                >= min_products[pairs]
            )
    return np.nonzero(mask)


def _exact_scores(
    queries: _Vectors,
    run: _Vectors,
    rows: np.ndarray,
    columns: np.ndarray,
    euclidean: bool,
) -> np.ndarray:
    def compute_scores(dtype: type) -> np.ndarray:
        left = queries.components.astype(dtype)
        right = run.components.astype(dtype)
        products = _inner_products(left, right, rows, columns)
        if not euclidean:
            return products
        return (
            2 * products - (left**2).sum(axis=1)[rows] - (right**2).sum(axis=1)[columns]
        )

    # Integer overflow wraps around, so the result is exact whenever the true score fits in int64.
    scores = compute_scores(np.int64)
    if (
        2 * (queries.squared_norms.max(initial=0) + run.squared_norms.max())
        >= _LONG.max
    ):
        estimates = compute_scores(float)
        scores[estimates >= _LONG.max], scores[estimates <= _LONG.min] = (
            _LONG.max,
            _LONG.min,
        )
    return scores


def _inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner product of ``left[rows[i]]`` and ``right[columns[i]]`` for each ``i``."""
    products = np.empty(len(rows), left.dtype)
    batch_size = 1 + _COMPONENTS_AT_ONCE // left.shape[1]
    for start in range(0, len(rows), batch_size):
        pairs = slice(start, start + batch_size)
        products[pairs] = np.einsum(
            "ij,ij->i", left[rows[pairs]], right[columns[pairs]]
        )
    return products

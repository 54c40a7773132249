"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a digest of each text's shingle set and the LSH bands of its HyperMinHash sketch.
   Documents with the same digest are linked, and only the one with the smallest id continues.
2. Bucket documents by band. Buckets with neighbouring leaders are merged into a candidate group
   (the ``hood`` column), to avoid shuffling a text once per band.
3. Split each group into chunks of bounded size. Within a chunk, one task estimates similarities
   from the sketches and verifies the candidates against the full sets. It skips documents that
   are already connected, and returns a spanning forest rather than all pairs.
4. In groups with multiple chunks, prune documents that share too few shingles with the rest of
   the group to match, and skip pairs within the largest component. Compare the remaining pairs
   chunk against chunk. The number of comparisons is not capped.
5. The connected components of the resulting edges are the duplicate clusters.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from hemline.llm.hyperminhash import (
    compute_band_keys,
    choose_band_width,
    estimate_jaccard,
    sketch,
)
from hemline.llm.ragged import Ragged, mix
from hemline.llm.tasks import (
    annotate,
    sanitize_text,
    slices,
    unused_column_name,
    stage_in_small_batches,
)
from hemline.llm.words import shingles, word_hashes
from hemline.operators.components import connected_components
from hemline.operators.joins import lookup_join
from hemline.runtime import materialize

# Discard candidates whose estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5

# Replicate one in N documents to the next chunk, to connect near duplicates across chunks.
_VISITOR_EVERY = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    ``miss_probability`` bounds the LSH false negative rate at exactly that similarity. The rate is
    far lower for more similar pairs. Chunk sizes affect memory and speed, not the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-4
    chunk_documents: int = 512
    chunk_bytes: int = 4 * 1024 * 1024

    def sets(self, texts: pa.Array) -> Ragged:
        hashed = map(word_hashes, slices(texts))
        return Ragged.stacked(
            shingles(words, self.shingle_words).distinct() for words in hashed
        )

    def reached(self, intersection_size, union_size):
        """Return whether these intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection_size >= self.min_percent * union_size


def near_duplicate_classes(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``docs(doc_id, text)``, returning doc_id, n_shingles, component_id and kept per id.

    ``component_id`` is the smallest id in the connected component, and only that document is kept.
    A text shorter than a shingle counts as one shingle. Null or blank texts have no shingles and
    never match. Rows sharing an id form one document, which can match on any of its texts and
    reports the largest shingle count. A null id never matches, has a null component and is kept.
    Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    profile_schema = "weight double, n_shingles long, digest binary, bands array<long>"
    annotated = annotate(texts, "text", partial(_profile_texts, rule), profile_schema)
    profiles = stage_in_small_batches(annotated.drop("text"), "profiles")

    eligible = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    with_leaders = lookup_join(
        eligible, _find_group_leaders(eligible, "digest"), ["digest"], "left"
    )
    members = _build_candidate_groups(
        with_leaders.where("leader IS NULL OR leader = doc_id")
    )
    exact_edges = with_leaders.where("leader < doc_id").select("leader", "doc_id")
    components = _find_connected_components(
        _find_similarity_edges(texts, members, rule).union(exact_edges)
    )

    documents = profiles.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    component = coalesce("component", "doc_id")
    return documents.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, plus all rows with a null id.

    All columns are preserved. If rows share a kept id, the one whose text sorts first is retained.
    """
    kept_ids = near_duplicate_classes(docs, rule).where("kept").select("doc_id")
    rank_col = unused_column_name(docs, "place")
    ranked = docs.withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    deduped = (
        ranked.where(col(rank_col) == 1)
        .drop(rank_col)
        .join(kept_ids, "doc_id", "left_semi")
    )
    return docs.where("doc_id IS NULL").unionByName(deduped)


def _find_group_leaders(df: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` shared by multiple documents, with the smallest id as ``leader``."""
    id_bounds = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return materialize(id_bounds.where("leader < last").drop("last"))


def _build_candidate_groups(profiles: DataFrame) -> DataFrame:
    """Assign documents to groups (``hood``) so that any two sharing a band also share a group.

    A bucket's group id is the smallest document id that shares any bucket with its leader.
    """
    banded = profiles.select(
        "doc_id", "weight", "n_shingles", explode("bands").alias("band")
    )
    with_leaders = materialize(
        lookup_join(banded, _find_group_leaders(banded, "band"), ["band"])
        .drop("band")
        .distinct()
    )
    leader_groups = materialize(
        with_leaders.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "hood")
    )
    members = lookup_join(with_leaders, leader_groups, ["leader"]).groupBy(
        "hood", "doc_id"
    )
    min_shingles = F.min("n_shingles").alias("smallest")
    return materialize(members.agg(F.max("weight").alias("weight"), min_shingles))


def _find_similarity_edges(
    texts: DataFrame, members: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect all similar documents within each candidate group."""
    sizes = members.groupBy("hood").agg(
        ceil(F.sum("weight")).alias("chunks"), F.min("smallest").alias("smallest")
    )
    large_groups = materialize(sizes.where("chunks > 1"))
    members = members.drop("smallest")
    n_chunks = coalesce("chunks", lit(1))
    is_replicated = pmod(F.hash("doc_id"), lit(_VISITOR_EVERY)) == 0
    chunk_id = _assign_chunk(n_chunks)
    chunk_ids = array_distinct(
        array(chunk_id, (chunk_id + is_replicated.cast("int")) % n_chunks)
    )
    assignments = lookup_join(members, large_groups, ["hood"], "left").withColumn(
        "chunk", explode(chunk_ids)
    )
    intra_chunk_plan = assignments.withColumns(
        {"component": col("doc_id"), "first": col("chunk"), "last": col("chunk")}
    )
    edges = _compare_chunks(texts, intra_chunk_plan, rule)
    if large_groups.isEmpty():
        return edges
    candidates = _prune_large_groups(
        texts, lookup_join(members, large_groups, ["hood"]), rule
    )
    labelled = candidates.join(_find_connected_components(edges), "doc_id", "left")
    cross_chunk_plan = _plan_cross_chunk_comparisons(
        labelled.withColumn("component", coalesce("component", "doc_id"))
    )
    return edges.union(_compare_chunks(texts, cross_chunk_plan, rule))


def _prune_large_groups(
    texts: DataFrame, members: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Drop members of multi-chunk groups that share too few shingles with their group to match.

    The similarity upper bound assumes a match that contains all the document's shared shingles and
    is the group's smallest. This eliminates groups of distant variants, and groups that only have
    a passage in common.
    """

    def partition_shingles(chunk: pa.Table) -> pa.Table:
        return _partition_shingles(chunk, rule)

    with_texts = _join_texts(texts, members.select("doc_id", "hood", "chunks"))
    exclusive_counts = (
        with_texts.withColumn("chunk", _assign_chunk(col("chunks")))
        .groupBy("hood", "chunk")
        .applyInArrow(partition_shingles, "hood long, part long, entries array<long>")
        .groupBy("hood", "part")
        .applyInArrow(
            _count_exclusive_shingles,
            "hood long, doc_id long, n_shingles long, own long",
        )
        .groupBy("hood", "doc_id", "n_shingles")
        .agg(F.sum("own").alias("own"))
    )
    n_shared = col("n_shingles") - col("own")
    can_match = rule.reached(n_shared, col("own") + greatest(n_shared, "smallest"))
    return members.join(exclusive_counts, ["hood", "doc_id"], "left").where(
        isnull("own") | can_match
    )


def _plan_cross_chunk_comparisons(members: DataFrame) -> DataFrame:
    """Chunk each group's largest component separately, and pair the rest with every chunk."""
    members = materialize(members)
    sizes = members.groupBy("hood", "component").agg(F.sum("weight").alias("weight"))
    layouts = sizes.groupBy("hood").agg(
        F.max(struct("weight", "component"))["component"].alias("core"),
        ceil(F.max("weight")).alias("core_chunks"),
        ceil(F.sum("weight") - F.max("weight")).alias("loose_chunks"),
    )
    in_core = col("component") == col("core")
    non_core_chunks = col("loose_chunks")
    return lookup_join(
        members, materialize(layouts.where(non_core_chunks > 0)), ["hood"]
    ).withColumns(
        {
            "chunk": when(
                in_core, non_core_chunks + _assign_chunk(col("core_chunks"))
            ).otherwise(_assign_chunk(non_core_chunks)),
            "first": lit(0).cast("long"),
            "last": non_core_chunks
            - 1
            + when(in_core, 0).otherwise(col("core_chunks")),
        }
    )


def _compare_chunks(
    texts: DataFrame, assignments: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Find edges between each document's ``chunk`` and its group's chunks ``first`` to ``last``."""

    def find_edges(chunk_pair: pa.Table) -> pa.Table:
        return _find_spanning_edges(chunk_pair, rule)

    assignments = assignments.select(
        "doc_id", "hood", "component", "chunk", "first", "last"
    )
    with_texts = _join_texts(texts, assignments)
    chunk_pairs = with_texts.withColumn(
        "partner", explode(sequence("first", "last"))
    ).select(
        *("hood", "doc_id", "component", "chunk", "text"),
        least("chunk", "partner").alias("low"),
        greatest("chunk", "partner").alias("high"),
    )
    edges = chunk_pairs.groupBy("hood", "low", "high").applyInArrow(
        find_edges, "source long, target long"
    )
    return materialize(edges)


def _join_texts(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join each assignment to its text. A document has at most two assignments per band."""
    payload = struct(*(name for name in assignments.columns if name != "doc_id"))
    by_document = materialize(
        assignments.groupBy("doc_id").agg(collect_list(payload).alias("seats"))
    )
    joined = lookup_join(texts, by_document, ["doc_id"]).distinct()
    return joined.select("doc_id", "text", inline("seats"))


def _assign_chunk(n_chunks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_chunks)


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(doc_id, component)`` for linked documents, labelling components by smallest id."""
    labelled = connected_components(edges.toDF("source", "target")).toDF(
        "doc_id", "label"
    )
    with_leaders = lookup_join(
        labelled, _find_group_leaders(labelled, "label"), ["label"]
    )
    return with_leaders.select("doc_id", col("leader").alias("component"))


def _profile_texts(rule: SimilarityConfig, texts: pa.Array) -> dict:
    """Compute each text's weight (fraction of a chunk), shingle count, digest and LSH bands."""
    sets = rule.sets(texts)
    lengths = pc.binary_length(texts).to_numpy()
    digests = np.stack([sets.sums(), sets.holding(mix(sets.values)).sums()], axis=1)
    bands = compute_band_keys(
        sketch(sets), choose_band_width(rule.min_percent / 100, rule.miss_probability)
    )
    return {
        "weight": np.maximum(lengths / rule.chunk_bytes, 1 / rule.chunk_documents),
        "n_shingles": sets.sizes,
        "digest": pa.array([digest.tobytes() for digest in digests], pa.binary()),
        "bands": Ragged.of_sizes(
            bands.ravel(), np.full(len(sets), bands.shape[1])
        ).to_arrow(),
    }


def _find_spanning_edges(chunk_pair: pa.Table, rule: SimilarityConfig) -> pa.Table:
    """Return edges that merge components within one chunk or between two chunks."""
    chunk_pair = chunk_pair.sort_by([("chunk", "ascending"), ("doc_id", "ascending")])
    ids = chunk_pair["doc_id"].to_numpy()
    component = chunk_pair["component"].to_numpy().copy()
    sets = rule.sets(chunk_pair["text"].combine_chunks())
    sizes, registers = sets.sizes, sketch(sets)
    vocabulary, shingle_ids = np.unique(sets.values, return_inverse=True)
    sets = sets.holding(shingle_ids)
    last_seen_row = np.full(len(vocabulary), -1)
    threshold = rule.min_percent / 100
    same_chunk = chunk_pair["low"][0] == chunk_pair["high"][0]
    high_start = np.searchsorted(
        chunk_pair["chunk"].to_numpy(), chunk_pair["high"][0].as_py()
    )

    edges = []
    for row in range(high_start, len(ids)):
        candidates = np.flatnonzero(
            component[: row if same_chunk else high_start] != component[row]
        )
        if not len(candidates):
            continue
        size = sizes[row]
        estimate, n_registers = estimate_jaccard(
            registers[row], size, registers[candidates], sizes[candidates]
        )
        margin = (
            _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_registers)
            + 1 / n_registers
        )
        n_candidates = np.count_nonzero(is_candidate := estimate >= threshold - margin)
        candidates = candidates[is_candidate][np.argsort(-estimate[is_candidate])]
        last_seen_row[sets[row]] = row
        # Verify the top candidates first: one match lets us skip the rest of its component.
        for batch_size in (4, n_candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_sets = sets.take(batch)
            n_shared = batch_sets.holding(
                last_seen_row[batch_sets.values] == row
            ).sums()
            for match_row in batch[
                rule.reached(n_shared, size + sizes[batch] - n_shared)
            ]:
                if component[match_row] != component[row]:
                    component[component == component[match_row]] = component[row]
                    edges.append((match_row, row))
            candidates = candidates[component[candidates] != component[row]]
    endpoints = ids[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"source": endpoints[:, 0], "target": endpoints[:, 1]})


def _partition_shingles(chunk: pa.Table, rule: SimilarityConfig) -> pa.Table:
    """Range-partition a chunk's distinct shingles by hash, with one partition per group chunk.

    Each entry is a triple: the shingle, a document containing it, and that document's shingle
    count. The count is 0 if another text in the chunk has the same shingle or the same id.
    """
    sets = rule.sets(chunk["text"].combine_chunks())
    ids = chunk["doc_id"].to_numpy()
    _, id_inverse, id_counts = np.unique(ids, return_inverse=True, return_counts=True)
    hashes, first_indices, counts = np.unique(
        sets.values, return_index=True, return_counts=True
    )
    rows = sets.rows()[first_indices]
    is_exclusive = (counts == 1) & (id_counts[id_inverse[rows]] == 1)
    entries = np.stack(
        [hashes.view(np.int64), ids[rows], sets.sizes[rows] * is_exclusive], axis=1
    )
    partition_ids = (hashes >> np.uint64(33)).view(np.int64) * chunk["chunks"][
        0
    ].as_py() >> 31
    partitions, sizes = np.unique(partition_ids, return_counts=True)
    packed = Ragged.of_sizes(entries.ravel(), 3 * sizes).to_arrow()
    group_ids = pa.repeat(chunk["hood"][0], len(partitions))
    return pa.table({"hood": group_ids, "part": partitions, "entries": packed})


def _count_exclusive_shingles(part: pa.Table) -> pa.Table:
    """Count the shingles in one hash partition that are unique to each document in its group."""
    entries = Ragged.from_arrow(part["entries"]).values.reshape(-1, 3)
    _, first_indices, counts = np.unique(
        entries[:, 0], return_index=True, return_counts=True
    )
    exclusive = entries[first_indices[(counts == 1) & (entries[first_indices, 2] > 0)]]
    ids, doc_indices, n_exclusive = np.unique(
        exclusive[:, 1], return_index=True, return_counts=True
    )
    group_ids = pa.repeat(part["hood"][0], len(ids))
    return pa.table(
        {
            "hood": group_ids,
            "doc_id": ids,
            "n_shingles": exclusive[doc_indices, 2],
            "own": n_exclusive,
        }
    )

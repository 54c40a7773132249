"""Mix sources to target weights in fixed-length blocks, using only DataFrame functions.

Each source's documents are concatenated in pseudorandom order and split into blocks of words.
Each output shard samples its slot counts per source from a multinomial distribution. A source's
slots are numbered across shards, and a keyed permutation maps each slot number to a block, with a
new key for every epoch. Blocks are therefore sampled without replacement within an epoch.

Planning shuffles only ids and sizes. The sources table (one row per source) is sorted in one task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hemline.llm.tasks import unused_column_name
from hemline.llm.words import WORD_PATTERN
from hemline.operators.columns import prevent_filter_pushdown
from hemline.operators.joins import null_safe_join, lookup_join
from hemline.runtime import materialize, shuffle_partitions, stage

_PERMUTATION_ROUNDS = 24
_STRIPES_PER_TASK = 4
_WORD_WITH_WHITESPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample ``share`` of all words, with at most ``max_epochs`` passes per source."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """The DataFrames that describe a planned mixture.

    ``documents``: key, doc_id, source, stream (the source's hash) and size in words.
    ``sources``: source, stream, source_size and target, the last two in words.
    ``pieces``: spans of ``length`` words from ``start`` in a document (key, doc_id). Each span is
    sampled in ``epoch`` and placed at ``offset`` in the block at ``position`` of ``shard``.
    """

    recipe: MixConfig
    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken and source for each document.

        ``taken`` is the number of words sampled, including repeats.
        """
        word_counts = self.pieces.groupBy("key", "doc_id").agg(
            F.sum("length").alias("taken")
        )
        with_targets = lookup_join(
            self.documents, self.sources.drop("source"), ["stream"]
        )
        doc_usage = null_safe_join(
            with_targets, word_counts, ["key", "doc_id"], "left"
        ).fillna(0, "taken")
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per epoch that samples any of its words.

        A source's last epoch may sample only some of a document's blocks, in which case ``text``
        contains only those words. Other columns are unchanged.
        """
        key_col, copies_col, spans_col = (
            unused_column_name(docs, name) for name in ("key", "copies", "parts")
        )
        spans = sort_array(collect_list(struct("start", "length")))
        copies_by_doc = (
            self.pieces.groupBy("key", "doc_id", "epoch")
            .agg(when(F.sum("length") < F.max("size"), spans).alias(spans_col))
            .groupBy(concat_ws(":", "key", "doc_id").alias(key_col))
            .agg(collect_list(struct(spans_col)).alias(copies_col))
        )
        keyed = docs.withColumn(key_col, concat_ws(":", _key(self.recipe), "doc_id"))
        sampled = (
            keyed.dropDuplicates([key_col])
            .join(copies_by_doc, key_col)
            .select("*", inline(copies_col))
        )
        text = when(col(spans_col).isNull(), col("text")).otherwise(
            _extract_excerpt(col(spans_col))
        )
        return sampled.withColumn("text", text).drop(key_col, copies_col, spans_col)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(weight) for weight in cycle]), source_index % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> Mixture:
    """Plan a mixture of ``docs(doc_id, source, text)`` according to ``weights(source, weight)``.

    Each source contributes its target, rounded to a whole word. The result depends on the seed but
    not on row order or partitioning. Null is a valid source or id, and a source without a positive
    weight contributes nothing. Null or blank texts have size 0 and are never sampled.
    Rows are deduplicated on these three columns. Other columns are ignored.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    stream = xxhash64("source").alias("stream")
    doc_sizes = docs.select(
        _key(config).alias("key"), "doc_id", "source", stream, size.alias("size")
    )
    documents = stage(doc_sizes.distinct(), "sizes")
    sources = materialize(_allocate_word_targets(documents, weights, config))
    # Force a sort-merge join: Spark would broadcast the slots based on their pre-explode size.
    slots = _slots(sources, config).hint("merge")
    pieces = (
        slots.join(_assign_blocks(documents, config.block_words), ["stream", "block"])
        .withColumn("length", least("length", col("slot_words") - col("offset")))
        .where("length > 0")
        .drop("slot_words")
    )
    return Mixture(config, documents, sources, pieces)


def permute(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through the permutation of ``0 .. count - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway 2012), which needs no lookup table.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), count) - position, count)
        should_swap = xxhash64(key, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_PERMUTATION_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def _key(config: MixConfig) -> Column:
    """Return a document's sort key within its source. It also distinguishes rows sharing an id."""
    return xxhash64(lit(config.seed), "doc_id", isnull("source"), "source", "text")


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(cumulative_window) - col(column)


def _allocate_word_targets(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources.

    Sources saturate in order of cap / weight. Each source yields a candidate level (words per unit
    of weight) by assuming only the preceding sources are capped. The true level is the maximum.
    """
    sizes = documents.groupBy("source", "stream").agg(
        F.sum("size").alias("source_size")
    )
    positive_weights = weights.where(nanvl("weight", lit(0.0)) > 0)
    weighted = null_safe_join(
        sizes,
        positive_weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    ).withColumn("cap", when(col("weight") > 0, col("source_size") * config.max_epochs))
    global_window = Window.partitionBy()
    by_saturation = Window.orderBy(col("cap") / col("weight"), "stream")
    budget = config.share * F.sum("source_size").over(global_window)
    remaining_weight = F.sum("weight").over(
        by_saturation.rowsBetween(0, Window.unboundedFollowing)
    )
    levels = weighted.withColumn(
        "level",
        (budget - _exclusive_prefix_sum("cap", by_saturation)) / remaining_weight,
    )
    target = least(
        col("cap").cast("double"), F.max("level").over(global_window) * col("weight")
    )
    target = coalesce(target, lit(0.0))
    return levels.select("source", "stream", "source_size", target.alias("target"))


def _assign_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Map each block of each stream to the document spans it contains.

    Prefix sums are computed per key range (stripe) to spread a large source across all tasks.
    """
    bits = (shuffle_partitions(documents.sparkSession) * _STRIPES_PER_TASK).bit_length()
    striped = documents.where("size > 0").withColumn(
        "stripe", shiftright("key", 64 - bits)
    )
    stripes = striped.groupBy("stream", "stripe").agg(F.sum("size").alias("size"))
    stripe_start = _exclusive_prefix_sum(
        "size", Window.partitionBy("stream").orderBy("stripe")
    )
    local_offset = _exclusive_prefix_sum(
        "size", Window.partitionBy("stream", "stripe").orderBy("key", "doc_id")
    )
    with_offsets = striped.join(
        stripes.select("stream", "stripe", stripe_start.alias("stripe_start")),
        ["stream", "stripe"],
    ).withColumn("first_word", col("stripe_start") + local_offset)

    block_range = f"sequence(first_word div {block_words}, (first_word + size - 1) div {block_words})"
    block_start = col("block") * block_words
    span_start = greatest("first_word", block_start)
    span_end = least(col("first_word") + col("size"), block_start + block_words)
    return with_offsets.withColumn("block", explode(expr(block_range))).select(
        *("stream", "block", "key", "doc_id", "size"),
        (span_start - col("first_word")).alias("start"),
        (span_start - block_start).alias("offset"),
        (span_end - span_start).alias("length"),
    )


def _slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return the shard, position, source block and word count of each output slot.

    A stream's trailing partial block stays at the end of every epoch, so only a source's final
    slot needs truncating to meet the target.
    """
    block_words = config.block_words
    quotas = (
        sources.withColumn("words", F.round("target").cast("long"))
        .where("words > 0")
        .withColumn("blocks", ceil(col("source_size") / block_words))
        .selectExpr(
            *("stream", "source_size", "words", "blocks"),
            f"(words div source_size) * blocks + ceil(words % source_size / {block_words}) AS slots",
        )
    )
    range_start = _exclusive_prefix_sum("slots", Window.orderBy("stream"))
    quotas = materialize(quotas.withColumn("ticket", range_start))
    index = col("draw") % col("blocks")
    epoch = expr("draw div blocks")
    size_col = "source_size"
    full_blocks = expr(f"source_size div {block_words}")
    permuted = permute(index, full_blocks, xxhash64(lit(config.seed), "stream", epoch))
    remaining_words = (
        least(size_col, col("words") - epoch * col(size_col)) - index * block_words
    )
    by_shard = Window.partitionBy("shard").orderBy(xxhash64("stream", "draw"), "stream")
    slots = _assign_slots_to_shards(quotas, config).withColumn(
        "position", row_number().over(by_shard) - 1
    )
    return slots.select(
        *("shard", "position", "stream"),
        epoch.alias("epoch"),
        prevent_filter_pushdown(
            when(index < full_blocks, permuted).otherwise(index)
        ).alias("block"),
        least(lit(block_words), remaining_words).alias("slot_words"),
    )


def _assign_slots_to_shards(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per slot of each source, with its index (``draw``) and shard.

    Each shard position samples a source in proportion to its slot quota, giving multinomial counts
    per shard. To correct for sampling noise, each source's cumulative count is rescaled to end at
    its quota. One pseudocount per source keeps its total above zero.
    """
    spark = quotas.sparkSession
    shard_size = config.shard_blocks
    seed = lit(config.seed)
    total_slots = quotas.agg(F.sum("slots")).first()[0] or 1
    draws = spark.range(total_slots).select(
        expr(f"id div {shard_size}").alias("shard"),
        pmod(xxhash64(seed, "id"), lit(total_slots)).alias("drawn"),
    )
    range_bins = expr(
        f"sequence(ticket div {shard_size}, (ticket + slots - 1) div {shard_size})"
    )
    samples = (
        draws.withColumn("page", expr(f"drawn div {shard_size}"))
        .join(quotas.withColumn("page", explode(range_bins)).hint("merge"), "page")
        .where("drawn >= ticket AND drawn < ticket + slots")
        .select("stream", "shard")
    )
    random_shard = pmod(
        xxhash64(seed, "stream"), lit(math.ceil(total_slots / shard_size))
    )
    counts = (
        samples.union(quotas.select("stream", random_shard))
        .groupBy("stream", "shard")
        .count()
    )

    by_source = Window.partitionBy("stream")
    cumulative = counts.join(quotas, "stream").withColumns(
        {
            "before": _exclusive_prefix_sum("count", by_source.orderBy("shard")).cast(
                "decimal(18, 0)"
            ),
            "wins": F.sum("count").over(by_source),
        }
    )
    start = expr("before * slots div wins")
    end = expr("(before + count) * slots div wins")
    slot_ranges = cumulative.where(start < end).repartition(
        shuffle_partitions(spark), "shard"
    )
    return slot_ranges.withColumn("draw", explode(sequence(start, end - 1)))


def _extract_excerpt(spans: Column) -> Column:
    """Extract the words of ``text`` covered by ``spans``, preserving their trailing whitespace."""

    def extract_spans(words: Column) -> Column:
        word_slices = transform(
            spans, lambda span: F.slice(words, span["start"] + 1, span["length"])
        )
        return array_join(flatten(word_slices), "")

    # Wrap in a one-element array so the text is tokenized once rather than once per span.
    return transform(
        array(regexp_extract_all("text", lit(_WORD_WITH_WHITESPACE_PATTERN), 0)),
        extract_spans,
    )[0]

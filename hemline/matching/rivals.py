"""Match each product to the most similar title from another brand in the same sub-category.

Similarity is the Jaccard index of the title tokens. The search avoids an all-pairs comparison:

1. Tokens used by only one brand cannot match a competitor. Each title is reduced to a *signature*:
   its remaining tokens, rarest first (``shape``), and its total token count (``size``). Signatures
   are deduplicated before the search.
2. Each bucket, whatever its size, keeps two *representatives*: its first and last product by brand.
   If the bucket contains a brand other than the query's, at least one representative has such a brand.
3. Signatures that are equal after deleting at most one token from each share a bucket. This finds
   every product's best near-duplicate in time linear in the catalogue size.
4. The similarity of any other competitor has a provable upper bound. The search continues only for
   products whose match could still improve enough. For each of several random permutations of the
   vocabulary, signatures are bucketed by prefix (Bawa et al., "LSH Forest", WWW 2005). A product is
   compared with two representatives per permutation, from the longest prefix shared with another brand.
5. A *crowded* bucket has more signatures than representatives, so a match in it can be missed. A match
   is guaranteed to be found if it shares one token more than the longest crowded prefix. Permutations
   and longer prefixes are added until each product's miss probability is low enough.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from hemline.functions.text import compact_key, normalize_column, words
from hemline.operators.joins import fits_broadcast, lookup_join
from hemline.plans.silver import get_current_products
from hemline.runtime import materialize

_GROUP = "sub_category_norm"
_PRODUCT = ("pid", _GROUP, "brand_norm", "price")

# Short prefixes find distant matches in sparse sub-categories; long ones find close matches in dense ones.
# This is the initial maximum prefix length. It doubles whenever the longest prefixes are crowded.
_FIRST_DEPTH = 6

# The search for a product stops once the probability of missing a better match falls to this value.
_MISS_CHANCE = 0.05

# Number of hash bits in a signature ID. A collision only costs an extra comparison.
_SHAPE_BITS = 44

# Epsilon that keeps floating-point error from making a filter stricter than its exact form.
_SLACK = 1e-9


def closest_rivals(
    silver: DataFrame,
    min_similarity: float = 0.5,
    tolerance: float = 0.1,
    orders: int = 24,
) -> DataFrame:
    """Match current products to a competitor, within ``tolerance`` of the best with high probability.

    ``similarity`` is exact, and ``price_ratio`` is the product's price divided by the competitor's.
    Matches that are not near-duplicates can be missed. The search for them starts with ``orders``
    permutations and adds more where many titles are similar.
    """
    products = materialize(_with_title_signatures(silver))
    representative = struct("brand_norm", "pid", "price", "size")
    singletons = products.withColumns({"first": representative, "last": representative})
    shapes = materialize(_select_representatives(singletons, "shape"))
    askers = products.select(_GROUP, "shape", "size", "brand_norm", "asker").distinct()
    initial_matches = materialize(
        askers.join(
            _select_best_match(_find_near_duplicates(askers, shapes)), "asker", "left"
        )
    )

    lsh_matches = _select_best_match(
        _likely_matches(initial_matches, shapes, orders, min_similarity, tolerance)
    )
    best_matches = (
        initial_matches.select("asker", "best")
        .unionByName(lsh_matches)
        .where(col("best.similarity") >= min_similarity)
        .groupBy("asker")
        .agg(F.max("best").alias("best"))
    )
    matched_products = lookup_join(
        products.select("pid", "price", "asker"), materialize(best_matches), ["asker"]
    )
    return matched_products.selectExpr(
        "pid",
        "best.pid AS rival_pid",
        "best.similarity",
        "price / best.price AS price_ratio",
    )


def _with_title_signatures(silver: DataFrame) -> DataFrame:
    """Return products with ``shape``, an array of ``(titles, word)``, and their token count ``size``.

    ``asker`` is the query key: products with the same key must get the same match.
    """
    price = col("selling_price_num").alias("price")
    product_tokens = materialize(
        get_current_products(
            silver, normalize_column("sub_category"), "brand_norm", price, "title"
        )
        .where(f"price > 0 AND brand_norm <> '' AND {_GROUP} <> ''")
        .select(*_PRODUCT, words("title").alias("words"))
    ).selectExpr(*_PRODUCT, "size(words) AS size", "explode(words) AS word")
    vocabulary = (
        product_tokens.groupBy(_GROUP, "word")
        .agg(
            count("*").alias("titles"),
            expr("min(brand_norm) < max(brand_norm) AS shared"),
        )
        .where("shared")
    )
    signatures = (
        lookup_join(product_tokens, materialize(vocabulary), [_GROUP, "word"])
        .groupBy(*_PRODUCT, "size")
        .agg(sort_array(collect_list(struct("titles", "word"))).alias("shape"))
    )
    query_json = to_json(struct(_GROUP, "brand_norm", "size", "shape.word"))
    return signatures.withColumn("asker", unhex(sha2(query_json, 256)))


def _select_representatives(df: DataFrame, *keys: str) -> DataFrame:
    """Select two representatives for each combination of sub-category, token count and ``keys``."""
    return df.groupBy(_GROUP, "size", *keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _select_best_match(candidates: DataFrame) -> DataFrame:
    """Select each query's most similar representative from another brand, given the token ``overlap``."""
    query_brand = col("brand_norm")
    first = col("first")
    last = col("last")
    rival = when(first["brand_norm"] != query_brand, first).when(
        last["brand_norm"] != query_brand, last
    )
    similarity = expr("overlap / (size + rival.size - overlap)").alias("similarity")
    return (
        candidates.withColumn("rival", rival)
        .where("rival IS NOT NULL")
        .groupBy("asker")
        .agg(F.max(struct(similarity, "rival.pid", "rival.price")).alias("best"))
    )


def _with_subsets(df: DataFrame) -> DataFrame:
    """Explode each signature into its full token set and every subset with one token deleted."""
    subset_tokens = expr(
        "concat(slice(shape.word, 1, gap), slice(shape.word, gap + 2, size(shape)))"
    )
    return (
        df.withColumn("gap", explode(sequence(lit(0), size("shape"))))
        .withColumns(
            {
                "subset": compact_key(array_join(subset_tokens, " ")),
                "overlap": size(subset_tokens),
            }
        )
        .drop("shape", "gap")
    )


def _find_near_duplicates(askers: DataFrame, shapes: DataFrame) -> DataFrame:
    """Join each query to the representatives of its token subsets, one pair per title length."""
    buckets = (
        _select_representatives(_with_subsets(shapes), "subset")
        .groupBy(_GROUP, "subset")
        .agg(
            collect_list(struct("first", "last")).alias("witnesses"),
            (F.min("first.brand_norm") < F.max("last.brand_norm")).alias("contested"),
        )
        .where("contested")
    )
    candidates = lookup_join(
        _with_subsets(askers), materialize(buckets), [_GROUP, "subset"]
    )
    return candidates.select(
        "asker", "brand_norm", "size", "overlap", inline("witnesses")
    )


def _filter_unresolved(
    askers: DataFrame, min_similarity: float, tolerance: float
) -> DataFrame:
    """Keep queries that have not reached their target similarity (``wanted``) but still could."""
    similarity = col("best.similarity")
    target = when(similarity >= min_similarity, similarity + tolerance).otherwise(
        min_similarity
    )
    upper_bound = size("shape") / (col("size") + 2)
    return askers.withColumn("wanted", target - _SLACK).where(
        upper_bound >= col("wanted")
    )


def _likely_matches(
    askers: DataFrame,
    shapes: DataFrame,
    orders: int,
    min_similarity: float,
    tolerance: float,
) -> DataFrame:
    """Pair each unresolved query with two LSH candidates per permutation, by longest shared prefix.

    Each iteration doubles the total number of permutations for queries whose expected collision
    count (``chances``) is still too low.
    """
    signature_id = pmod(xxhash64(_GROUP, "size", "shape"), lit(2**_SHAPE_BITS))
    shapes = shapes.withColumn("number", signature_id)
    signature_lookup = shapes.select(
        _GROUP, "number", "first", "last", col("shape.word").alias("theirs")
    )
    overlap = size(array_intersect("own", "theirs")).alias("overlap")
    askers = _filter_unresolved(askers, min_similarity, tolerance).withColumn(
        "chances", lit(0.0)
    )
    candidate_dfs = []
    seeds = range(1, max(orders, 1) + 1)
    depth = _FIRST_DEPTH
    while True:
        sampled = materialize(
            askers.join(
                _sample_candidates(askers, shapes, seeds, depth), "asker", "left"
            )
        )
        pairs = sampled.selectExpr(
            "asker",
            _GROUP,
            "brand_norm",
            "size",
            "shape.word AS own",
            "explode(drawn) AS number",
        )
        candidates = lookup_join(pairs, signature_lookup, [_GROUP, "number"])
        candidates = materialize(
            candidates.select("asker", "brand_norm", "size", "first", "last", overlap)
        )
        candidate_dfs.append(candidates)

        crowded_depths = coalesce("crowds", array().cast("array<int>"))
        base_collisions = (
            len(seeds) - size(crowded_depths)
        ) * _prefix_collision_probability(lit(0))
        expected_collisions = aggregate(
            crowded_depths,
            base_collisions,
            lambda acc, x: acc + _prefix_collision_probability(x),
        )
        updated = sampled.join(
            _select_best_match(candidates).withColumnRenamed("best", "new"),
            "asker",
            "left",
        )
        updated = updated.withColumn("best", greatest("best", "new"))
        askers = materialize(
            _filter_unresolved(updated, min_similarity, tolerance)
            .withColumns(
                {
                    "chances": col("chances") + expected_collisions,
                    "crowd": array_max(crowded_depths),
                }
            )
            .where(col("chances") < -math.log(_MISS_CHANCE))
            .drop("new", "drawn", "crowds")
        )
        unresolved_count, max_crowded_depth = askers.agg(
            count("*"), F.max("crowd")
        ).first()
        if not unresolved_count:
            return reduce(lambda acc, df: acc.union(df), candidate_dfs)
        seeds = range(seeds.stop, 2 * seeds.stop - 1)
        depth *= 2 if max_crowded_depth == depth else 1


def _prefix_collision_probability(crowd: Column) -> Column:
    """Return the probability that a match of ``wanted`` similarity shares the first ``crowd`` + 1 tokens.

    Assumes the worst case: the smallest possible token overlap, which also caps the prefix length.
    """
    intersection_size = greatest(ceil(col("wanted") * col("size")), lit(1))
    union_size = intersection_size / greatest("wanted", 1 / (col("size") + 1))
    positions = sequence(lit(0), least(crowd, intersection_size - 1))
    return aggregate(
        positions,
        lit(1.0),
        lambda acc, i: acc * (intersection_size - i) / (union_size - i),
    )


def _with_permutation_prefixes(df: DataFrame, orders: range, depth: int) -> DataFrame:
    """Explode by permutation (``order``) and prefix length up to ``depth``, adding bucket key ``group``."""
    seed = col("order")
    sorted_hashes = sort_array(
        transform("shape.word", lambda token: xxhash64(seed, token))
    )
    depths = sequence(lit(1), least(size("shape"), lit(depth)))
    return (
        df.withColumn("order", explode(sequence(lit(orders[0]), lit(orders[-1]))))
        .withColumn("ordered", sorted_hashes)
        .withColumn("depth", explode(depths))
        .withColumn("group", xxhash64(_GROUP, F.slice("ordered", 1, col("depth"))))
    )


def _sample_candidates(
    askers: DataFrame, shapes: DataFrame, orders: range, depth: int
) -> DataFrame:
    """Return each query's sampled signature IDs (``drawn``) and longest crowded prefix lengths.

    ``crowds`` holds one length for each permutation in which the query collided with another brand.
    A signature's sort key (``lot``) is a hash of its brands followed by its ID. A bucket's minimum
    and maximum keys therefore differ in brand if any two do, and each permutation reorders the brands.
    """
    id_modulus = lit(2**_SHAPE_BITS)
    brand_hash = shiftright(
        xxhash64("order", "first.brand_norm", "last.brand_norm"), _SHAPE_BITS
    )
    sort_key = (brand_hash * id_modulus + col("number")).alias("lot")
    query_prefixes = _with_permutation_prefixes(askers, orders, depth).select(
        "asker", "order", "depth", "group"
    )
    bucket_entries = _with_permutation_prefixes(shapes, orders, depth).select(
        "group", sort_key
    )
    if fits_broadcast(query_buckets := query_prefixes.select("group")):
        bucket_entries = bucket_entries.join(
            broadcast(query_buckets), "group", "left_semi"
        )
    buckets = (
        bucket_entries.groupBy("group")
        .agg(
            *map(
                expr,
                (
                    "min(lot) AS lowest",
                    "max(lot) AS highest",
                    "count(*) > 2 AS crowded",
                ),
            )
        )
        .where(shiftright("lowest", _SHAPE_BITS) < shiftright("highest", _SHAPE_BITS))
    )
    sampled_ids = array(
        *(pmod(max_by(bound, "depth"), id_modulus) for bound in ("lowest", "highest"))
    )
    return (
        lookup_join(query_prefixes, materialize(buckets), ["group"])
        .groupBy("asker", "order")
        .agg(sampled_ids.alias("drawn"), expr("max(if(crowded, depth, 0)) AS crowd"))
        .groupBy("asker")
        .agg(
            array_distinct(flatten(collect_list("drawn"))).alias("drawn"),
            sort_array(collect_list("crowd")).alias("crowds"),
        )
    )

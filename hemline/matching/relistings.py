"""Identify listings with different pids that refer to the same physical article.

A false match harms the marts more than a missed one, so listings must agree on every field that
both of them populate. Text is first cleaned of mojibake, promotional words, stop words and likely
typos. Matches are then narrowed in stages, each using grouping rather than pairwise comparison:

1. A *product* groups pids that differ only in case or padding and have the same title words. Their
   fields are coalesced, since one often lacks the brand or the price that another has.
2. A *family* groups products with the same brand and title words.
3. A *variant* groups products in a family that agree on every attribute with conflicting values in
   that family. A missing value alone does not create a conflict.
4. An *article* groups products in a variant with list prices within a small span of the lowest.

A product without a brand, a title or a list price is never matched to another product.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    ln,
    map_from_entries,
    max_by,
    nullif,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from hemline.functions.details import parse_merged_details
from hemline.functions.encodings import ungarble
from hemline.functions.text import (
    compact_key,
    match_key,
    norm_key,
    strip_invisible,
    words,
)
from hemline.operators.joins import lookup_join
from hemline.operators.spelling import find_likely_misspellings
from hemline.plans.silver import get_current_products
from hemline.runtime import materialize

# Marketing words that sellers add to titles and that do not describe the article.
PROMOTIONAL_WORDS = (
    "bestseller",
    "exclusive",
    "latest",
    "new",
    "sale",
    "trending",
    "新品",
)

# Ignored so that reworded titles match, e.g. "Men Shirt" and "Shirt for Men".
STOP_WORDS = ("and", "by", "for", "from", "in", "of", "the", "with")

# A spelling is corrected to one that is one edit away and this many times more frequent.
_TYPO_RATIO = 10

# Prices are bucketed before sorting, with this many buckets per article price span.
_PRICE_BUCKETS_PER_SPAN = 10


def relisted_articles(loads: DataFrame, max_price_span: float = 0.1) -> DataFrame:
    """Return each current pid with its article's smallest pid (``article_pid``) and pid count.

    ``matched_on`` is ``key`` if the article is one product under several spellings of its pid,
    ``content`` if it merges several products, and null for an unmatched pid.
    """
    products = (
        _normalize_listings(loads)
        .groupBy("product", "title")
        .agg(
            *(
                _latest_non_null(col_name)
                for col_name in ("brand", "attributes", "price")
            ),
            collect_list("pid").alias("pids"),
        )
    )
    price_bucket = floor(
        ln("price") * _PRICE_BUCKETS_PER_SPAN / math.log1p(max_price_span)
    )
    bucketed = materialize(
        _with_variant(materialize(products)).withColumn("step", price_bucket)
    )
    articles = materialize(_cluster_price_buckets(bucketed, max_price_span))
    return lookup_join(bucketed, articles, ["variant", "step"]).select(
        explode("pids").alias("pid"), "article_pid", "article_size", "matched_on"
    )


def _composite_key(*cols: Column | str) -> Column:
    return compact_key(to_json(struct(*cols)))


def _normalize_listings(loads: DataFrame) -> DataFrame:
    """Normalize each current listing for matching. Missing values are null."""
    current = get_current_products(
        loads, "title", "brand", "product_details", "actual_price_num"
    )
    title, brand, details = map(
        ungarble, (current.title, current.brand, current.product_details)
    )
    ignored_words = lit([*PROMOTIONAL_WORDS, *STOP_WORDS])
    cleaned = current.select(
        "pid",
        "ingestion_date",
        array_except(words(strip_invisible(title)), ignored_words).alias("words"),
        nullif(match_key(brand), lit("")).alias("brand"),
        parse_merged_details(details).alias("attributes"),
        expr("IF(actual_price_num > 0, actual_price_num, NULL) AS price"),
    )
    return (
        _correct_typos(materialize(cleaned))
        .withColumn("title", compact_key(array_join(sort_array("words"), " ")))
        .withColumn(
            "product", _composite_key(norm_key("pid", all_white_space=True), "title")
        )
        .withColumn("attributes", expr("IF(size(attributes) > 0, attributes, NULL)"))
        .drop("words")
    )


def _correct_typos(listings: DataFrame) -> DataFrame:
    """Correct likely typos in the ``words`` and ``brand`` columns.

    A term that contains a digit or is used by several brands is never treated as a typo.
    """
    terms = explode(array_union("words", array("brand"))).alias("term")
    listing_terms = listings.where("brand IS NOT NULL").select("pid", "brand", terms)
    vocabulary = listing_terms.groupBy("term").agg(
        count("*").alias("uses"), expr("min(brand) = max(brand) AS of_one_brand")
    )
    typos = find_likely_misspellings(vocabulary, "term", "uses", _TYPO_RATIO).where(
        col("of_one_brand") & ~concat("term", "correction").rlike(r"\p{Nd}")
    )
    corrections = (
        lookup_join(listing_terms, materialize(typos), ["term"])
        .groupBy("pid")
        .agg(
            map_from_entries(collect_list(struct("term", "correction"))).alias("fixes")
        )
    )

    def correct_term(term: Column) -> Column:
        return coalesce(try_element_at("fixes", term), term)

    corrected_cols = {
        "words": array_distinct(transform("words", correct_term)),
        "brand": correct_term(col("brand")),
    }
    return (
        listings.join(corrections, "pid", "left")
        .withColumns(corrected_cols)
        .drop("fixes")
    )


def _latest_non_null(col_name: str) -> Column:
    recency = when(isnotnull(col_name), struct("ingestion_date", "pid"))
    return max_by(col_name, recency).alias(col_name)


def _with_variant(products: DataFrame) -> DataFrame:
    is_matchable = expr("title <> '' AND brand IS NOT NULL AND price IS NOT NULL")
    family_attribute_keys = ["brand", "title", "attribute"]
    attribute_values = (
        products.where(is_matchable)
        .select("product", "brand", "title", inline("attributes"))
        .withColumns({"attribute": match_key("key"), "value": match_key("value")})
        .where("attribute <> '' AND value <> ''")
    )
    conflicting_attributes = (
        attribute_values.groupBy(*family_attribute_keys)
        .agg((F.min("value") < F.max("value")).alias("divided"))
        .where("divided")
    )
    variant_attributes = (
        lookup_join(
            attribute_values, materialize(conflicting_attributes), family_attribute_keys
        )
        .groupBy("product")
        .agg(sort_array(collect_set(struct("attribute", "value"))).alias("stance"))
    )
    variant_key = when(
        is_matchable, _composite_key("brand", "title", "stance")
    ).otherwise(_composite_key("product"))
    return products.join(variant_attributes, "product", "left").select(
        "price", "pids", variant_key.alias("variant")
    )


def _cluster_price_buckets(products: DataFrame, max_price_span: float) -> DataFrame:
    """Assign each price bucket of each variant to an article.

    In ascending price order, a bucket is merged into the previous article if the result stays
    within ``max_price_span``. The number of buckets stays small however many products a variant has.
    """
    buckets = products.groupBy("variant", "step").agg(
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.min(array_min("pids")).alias("first_pid"),
        F.sum(F.size("pids")).alias("pids"),
        count("*").alias("products"),
    )

    def update_base_price(acc: Column, bucket: Column) -> Column:
        return when(bucket["high"] <= acc * (1 + max_price_span), acc).otherwise(
            bucket["low"]
        )

    price_window = Window.partitionBy("variant").orderBy("step")
    cumulative = buckets.withColumn(
        "ladder", collect_list(struct("low", "high")).over(price_window)
    )
    clustered = cumulative.withColumn(
        "article", aggregate("ladder", lit(0.0), update_base_price)
    )
    article_window = Window.partitionBy("variant", "article")
    size = F.sum("pids").over(article_window)
    matched_on = when(F.sum("products").over(article_window) > 1, "content").when(
        size > 1, "key"
    )
    return clustered.select(
        "variant",
        "step",
        F.min("first_pid").over(article_window).alias("article_pid"),
        size.alias("article_size"),
        matched_on.alias("matched_on"),
    )

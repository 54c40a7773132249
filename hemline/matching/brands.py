"""Map brand spellings to a canonical name, so that the marts do not split a brand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from hemline.functions.text import compact_key, match_key
from hemline.matching.groups import with_group_summary
from hemline.operators.columns import prevent_filter_pushdown
from hemline.operators.joins import lookup_join
from hemline.operators.spelling import find_similar_spellings
from hemline.runtime import materialize


def _row_counts(df: DataFrame, col_name: str) -> DataFrame:
    return df.groupBy(col_name).agg(count("*").alias("row_count"))


def _commonest(col_name: str) -> Column:
    return F.min(struct(-col("row_count"), col_name))[col_name]


def spelling_variants(listings: DataFrame) -> DataFrame:
    """Map each brand spelling to the most frequent one with the same letters and digits."""
    key = prevent_filter_pushdown(match_key("brand")).alias("match_key")
    brand_counts = _row_counts(listings, "brand").select("brand", key, "row_count")
    spellings = materialize(brand_counts.where("match_key <> ''"))
    brands = spellings.groupBy("match_key").agg(
        count("*").alias("spelling_count"), _commonest("brand").alias("canonical_brand")
    )
    return lookup_join(spellings, materialize(brands), ["match_key"])


def alias_groups(silver: DataFrame) -> DataFrame:
    """Map each brand name to the most frequent one reachable by a chain of one-character edits.

    Names that are all one edit apart get an edge to the first of them instead of pairwise edges.
    """
    counts = _row_counts(silver.where("brand_norm <> ''"), "brand_norm")
    nodes = materialize(counts.withColumn("node", compact_key("brand_norm")))
    similar_names = find_similar_spellings(nodes, "brand_norm", F.min("node"), "target")
    edges = similar_names.selectExpr("node AS source", "target")
    summary = {
        "canonical_brand": _commonest("brand_norm"),
        "group_names": count("*"),
        "group_rows": F.sum("row_count"),
    }
    return with_group_summary(nodes, edges, summary).drop("node")

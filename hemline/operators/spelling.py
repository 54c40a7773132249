"""Find terms at edit distance 1 without pairwise comparisons.

Patterns are generated by replacing one character with a wildcard, or by inserting a wildcard. Two
distinct terms share a pattern if and only if they differ by one insertion, deletion or
substitution. A pattern matches at most one term per Unicode character, plus one for the empty
match, so group size is bounded regardless of data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, overlay, sequence, struct

from hemline.functions.text import compact_key

# Shorter terms produce too many false positives at edit distance 1.
MIN_LENGTH = 5


def find_similar_spellings(
    terms: DataFrame, term_col: str, aggregate: Column, output_col: str
) -> DataFrame:
    """Return one row per term and wildcard pattern. ``terms`` must be distinct.

    ``output_col`` holds ``aggregate`` over all terms sharing the pattern, including the term itself.
    """
    length, offset = F.length(term_col), col("_gap")
    wildcard_positions = (
        terms.where(length >= MIN_LENGTH)
        .withColumn("_covered", explode(lit([0, 1])))
        .withColumn("_gap", explode(sequence(lit(0), length - col("_covered"))))
    )
    pattern_window = Window.partitionBy(
        offset, compact_key(overlay(term_col, lit(""), offset + 1, "_covered"))
    )
    return wildcard_positions.select(
        *terms.columns, aggregate.over(pattern_window).alias(output_col)
    )


def find_likely_misspellings(
    terms: DataFrame, term_col: str, count_col: str, min_ratio: float
) -> DataFrame:
    """Return the ``terms`` one edit away from a term at least ``min_ratio`` times as frequent.

    The most frequent such term is added as ``correction``.
    """
    candidates = find_similar_spellings(
        terms, term_col, F.max(struct(count_col, term_col)), "_commonest"
    )
    most_frequent = col("_commonest")
    return (
        candidates.where(most_frequent[count_col] >= min_ratio * col(count_col))
        .groupBy(*terms.columns)
        .agg(F.max(most_frequent)[term_col].alias("correction"))
    )

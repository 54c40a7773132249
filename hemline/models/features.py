"""Feature and holdout helpers shared by the supervised models."""

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, col, concat, lit, transform


def held_out() -> Column:
    """Flag products held out from training for evaluation: those whose pid ends in a digit."""
    return col("pid").rlike(r"[0-9]\z").alias("held_out")


def tag_terms(tag: str, terms: Column) -> Column:
    """Drop null terms and prefix the rest with ``tag`` to distinguish them from other fields' terms."""
    return transform(array_compact(terms), lambda term: concat(lit(f"{tag}:"), term))

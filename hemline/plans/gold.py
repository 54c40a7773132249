"""Gold layer: silver aggregated by brand and by category."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    count,
    count_distinct,
    count_if,
    grouping_id,
    try_divide,
)
from pyspark.sql.types import StructType

from hemline import schema
from hemline.functions.text import normalize_column

# Maps each average in the marts to its source column in silver.
MEANS = {
    "avg_selling_price": "selling_price_num",
    "avg_actual_price": "actual_price_num",
    "avg_rating": "average_rating_num",
    "avg_discount_ratio": "discount_ratio",
}

_MEASURE_TYPES = {
    "total_products": schema.BIGINT,
    **dict.fromkeys(MEANS, schema.DOUBLE),
    "num_discounted_products": schema.BIGINT,
    "last_ingestion": schema.DATE,
}


@dataclass(frozen=True)
class Mart:
    """A gold table definition: its name, silver grouping keys and measures."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def columns(self) -> StructType:
        """The schema of the stored mart."""
        key_types = {key: schema.SILVER[key].dataType for key in self.keys}
        measure_types = {measure: _MEASURE_TYPES[measure] for measure in self.measures}
        return schema.struct_of(
            **key_types, **measure_types, etl_updated_ts=schema.TIMESTAMP
        )


_CORE_MEASURES = (
    "total_products",
    "avg_selling_price",
    "avg_rating",
    "avg_discount_ratio",
)

BRAND_SUMMARY = Mart("brand_summary", ("brand_norm",), tuple(_MEASURE_TYPES))
CATEGORY_SUMMARY = Mart("category_summary", ("category_norm",), _CORE_MEASURES)
BRAND_CATEGORY_SUMMARY = Mart(
    "brand_category_summary", ("brand_norm", "category_norm"), _CORE_MEASURES
)
MARTS = (BRAND_SUMMARY, CATEGORY_SUMMARY, BRAND_CATEGORY_SUMMARY)

# Keys and schema of the stored subtotals from which the marts are aggregated.
LOAD_TOTAL_KEYS = ("ingestion_date", "brand_norm", "category_norm")
LOAD_TOTALS = schema.struct_of(
    **{key: schema.SILVER[key].dataType for key in LOAD_TOTAL_KEYS},
    total_products=schema.BIGINT,
    **{f"{mean}_sum": schema.DOUBLE for mean in MEANS},
    **{f"{mean}_count": schema.BIGINT for mean in MEANS},
    num_discounted_products=schema.BIGINT,
    last_ingestion=schema.DATE,
)


def subtotals(silver: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute sums and counts per key. Unlike means they are additive, so marts can share a scan."""
    return silver.groupBy(*keys).agg(
        count("*").alias("total_products"),
        *(F.sum(source).alias(f"{mean}_sum") for mean, source in MEANS.items()),
        *(count(source).alias(f"{mean}_count") for mean, source in MEANS.items()),
        count_if("is_discounted").alias("num_discounted_products"),
        F.max("ingestion_date").alias("last_ingestion"),
    )


def _merge_measure(measure: str) -> Column:
    if measure in MEANS:
        return try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count")).alias(
            measure
        )
    agg_func = F.max if measure == "last_ingestion" else F.sum
    return agg_func(measure).alias(measure)


def summarize(totals: DataFrame, mart: Mart, stamp: Column) -> DataFrame:
    """Build a mart from :func:`subtotals` computed at the same or a finer grain."""
    summary = totals.groupBy(*mart.keys).agg(*map(_merge_measure, mart.measures))
    return summary.withColumn("etl_updated_ts", stamp)


def drill_down(silver: DataFrame) -> DataFrame:
    """Roll up totals for the catalogue (depth 0), category (1), sub-category (2) and brand (3).

    Loads are pre-aggregated by product, so the rollup expands products rather than all input rows.
    """
    per_product = subtotals(
        silver, ["category_norm", normalize_column("sub_category"), "brand_norm", "pid"]
    )
    levels = ("category_norm", "sub_category_norm", "brand_norm")
    totals = per_product.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        _merge_measure("total_products"),
        count_distinct("pid").alias("distinct_products"),
        _merge_measure("avg_selling_price"),
        _merge_measure("avg_rating"),
    )
    return totals.select("depth", *(name for name in totals.columns if name != "depth"))

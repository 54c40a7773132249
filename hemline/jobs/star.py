"""The gold star schema: a listing fact table and its brand, category and seller dimensions.

Surrogate keys are hashes of natural keys, so they are stable across runs and can be added to the
fact table without a join or a shuffle. On a hash collision, the next salt is used.
"""

import itertools
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    struct,
    to_json,
    xxhash64,
)

from hemline.functions.text import normalize_column
from hemline.lake import Lake
from hemline.operators.joins import lookup_join
from hemline.runtime import DataError, materialize, run_concurrently
from hemline.sources.sinks import replace_table

# The natural key columns of each dimension.
DIMENSIONS = {
    "brand": ("brand_norm",),
    "category": ("category_norm", "sub_category_norm"),
    "seller": ("seller_norm",),
}

FACT_TABLE = "fact_listing"
FACTS = (
    "actual_price_num",
    "selling_price_num",
    "average_rating_num",
    "out_of_stock_bool",
)


class ReferentialIntegrityError(DataError):
    """A foreign key in the fact table has no matching dimension row."""


def build_star_schema(lake: Lake, silver: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the fact and ``dim_*`` tables in gold, validate them, and return them by name."""
    listings = silver.select(
        "*", normalize_column("sub_category"), normalize_column("seller")
    )
    members = materialize(_extract_dimension_members(listings))
    salt = next(salt for salt in itertools.count() if _keys_are_unique(members, salt))
    foreign_keys = [
        member_key(array(*columns), salt).alias(f"{name}_key")
        for name, columns in DIMENSIONS.items()
    ]
    tables = {
        FACT_TABLE: listings.select("pid", "ingestion_date", *foreign_keys, *FACTS)
    }
    for name, columns in DIMENSIONS.items():
        tables[f"dim_{name}"] = members.where(col("dimension") == name).select(
            member_key(col("names"), salt).alias(f"{name}_key"),
            *(
                get("names", index).alias(column)
                for index, column in enumerate(columns)
            ),
        )
    writes = (
        partial(replace_table, df, lake.gold(name)) for name, df in tables.items()
    )
    written_tables = dict(zip(tables, run_concurrently(lake.spark, *writes)))
    check_foreign_keys(written_tables)
    return written_tables


def member_key(names: Column, salt: int) -> Column:
    """Hash an array of natural key values into a surrogate key. Null counts as a regular value."""
    return xxhash64(to_json(names), lit(salt))


def _extract_dimension_members(listings: DataFrame) -> DataFrame:
    """Extract the distinct members of all dimensions in a single scan."""
    member_structs = [
        struct(lit(name).alias("dimension"), array(*columns).alias("names"))
        for name, columns in DIMENSIONS.items()
    ]
    return listings.select(inline(array(*member_structs))).distinct()


def _keys_are_unique(members: DataFrame, salt: int) -> bool:
    key_counts = members.groupBy("dimension", member_key(col("names"), salt)).count()
    return key_counts.where("count > 1").isEmpty()


def check_foreign_keys(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`ReferentialIntegrityError` if a key in the fact table has no dimension row."""
    foreign_keys = [f"{name}_key" for name in DIMENSIONS]
    all_keys = (
        tables[FACT_TABLE]
        .unpivot([], foreign_keys, "name", "key")
        .withColumn("known", lit(False))
    )
    for name in DIMENSIONS:
        dimension_keys = tables[f"dim_{name}"].select(
            lit(f"{name}_key"), f"{name}_key", lit(True)
        )
        all_keys = all_keys.union(dimension_keys)
    key_matches = all_keys.groupBy("name", "key").agg(F.max("known").alias("known"))
    if orphan := key_matches.where("NOT known").first():
        raise ReferentialIntegrityError(
            f"{orphan.name} {orphan.key} has no dimension row"
        )


def denormalize_star_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Join the fact table to all of its dimensions."""
    df = tables[FACT_TABLE]
    for name in DIMENSIONS:
        df = lookup_join(df, tables[f"dim_{name}"], [f"{name}_key"])
    return df

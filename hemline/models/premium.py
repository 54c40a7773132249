"""Estimate each brand's price premium, controlling for its sub-category mix.

The log price is modelled as a sub-category effect plus a brand effect, fitted by least squares with
a ridge penalty on the brand effects. Given the sub-category effects, a brand's effect is its mean
residual shrunk towards zero. Substituting that leaves a linear system with one unknown per
sub-category, so the brands, whose number grows with the data, are never collected to the driver.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    get,
    inline,
    lit,
    ln,
    struct,
)

from hemline.functions.text import normalize_column
from hemline.operators.joins import null_safe_join, lookup_join
from hemline.plans.silver import get_current_products
from hemline.runtime import materialize

_GROUP_COLUMN = "sub_category_norm"

# Maximum sub-category count for a direct solve. Larger systems are solved iteratively on the cluster.
DIRECT_SOLVE_LIMIT = 500

# The iterative solver stops when the relative residual norm falls to this value.
_CONVERGENCE_TOLERANCE = 1e-12


def brand_premiums(
    silver: DataFrame,
    penalty: float = 5.0,
    direct_solve_limit: int = DIRECT_SOLVE_LIMIT,
) -> DataFrame:
    """Return each brand's count of current, priced products and its ``premium`` (1 means no premium)."""
    brand_group_stats = materialize(
        get_current_products(
            silver, "brand_norm", normalize_column("sub_category"), "selling_price_num"
        )
        .where("selling_price_num > 0")
        .groupBy("brand_norm", _GROUP_COLUMN)
        .agg(count("*").alias("products"), avg(ln("selling_price_num")).alias("level"))
    )
    groups = [
        row[0]
        for row in brand_group_stats.select(_GROUP_COLUMN)
        .distinct()
        .take(direct_solve_limit + 1)
    ]
    if len(groups) <= direct_solve_limit:
        with_group_effects = _solve_directly(brand_group_stats, groups, penalty)
    else:
        with_group_effects = lookup_join(
            brand_group_stats,
            _solve_iteratively(brand_group_stats, penalty),
            [_GROUP_COLUMN],
        )
    residuals = with_group_effects.withColumn(
        "level", col("level") - col("group_effect")
    )
    return _brand_effects(residuals, penalty).select(
        "brand_norm", "product_count", exp("brand_effect").alias("premium")
    )


def _brand_effects(brand_group_stats: DataFrame, penalty: float) -> DataFrame:
    regularized_mean = F.sum(col("products") * col("level")) / (
        F.sum("products") + penalty
    )
    return brand_group_stats.groupBy("brand_norm").agg(
        F.sum("products").alias("product_count"), regularized_mean.alias("brand_effect")
    )


def _solve_directly(
    brand_group_stats: DataFrame, groups: list[str | None], penalty: float
) -> DataFrame:
    """Add ``group_effect`` by aggregating the normal equations in Spark and solving them with NumPy."""
    non_null_groups = [group for group in groups if group is not None]
    position = array_position(
        lit(non_null_groups).cast("array<string>"), col(_GROUP_COLUMN)
    )
    indexed = brand_group_stats.withColumn(
        "slot", coalesce(position - 1, lit(len(non_null_groups))).cast("int")
    )
    group_count = len(groups)
    brand_stats = indexed.groupBy("brand_norm").agg(
        collect_list(struct("slot", "products", "level")).alias("mix"),
        (F.sum("products") + penalty).alias("weight"),
        F.sum(col("products") * col("level")).alias("level_sum"),
    )
    terms = expr(f"""concat(
            array((slot AS unknown, double(products) AS term),
                  ({group_count} AS unknown, products * (level - level_sum / weight) AS term)),
            transform(mix, other ->
                (other.slot AS unknown, -products * (other.products / weight) AS term))
        )""")
    matrix_entries = (
        brand_stats.select("*", inline("mix"))
        .select("slot", inline(terms))
        .groupBy("slot", "unknown")
        .sum("term")
    )
    augmented_matrix = np.zeros((group_count, group_count + 1))
    for row_index, col_index, value in matrix_entries.collect():
        augmented_matrix[row_index, col_index] = value
    effects = np.linalg.solve(
        augmented_matrix[:, :group_count], augmented_matrix[:, group_count]
    )
    effects_array = lit(effects.tolist()).cast("array<double>")
    return indexed.withColumn("group_effect", get(effects_array, "slot"))


def _sum_group_residuals(brand_group_stats: DataFrame, penalty: float) -> DataFrame:
    """Sum the count-weighted residuals per sub-category as ``total``, after subtracting brand effects."""
    with_brand_effects = lookup_join(
        brand_group_stats,
        materialize(_brand_effects(brand_group_stats, penalty)),
        ["brand_norm"],
    )
    weighted_residual = col("products") * (col("level") - col("brand_effect"))
    return with_brand_effects.groupBy(_GROUP_COLUMN).agg(
        F.sum(weighted_residual).alias("total"), F.sum("products").alias("size")
    )


def _solve_iteratively(brand_group_stats: DataFrame, penalty: float) -> DataFrame:
    """Solve for each sub-category's ``group_effect`` by conjugate gradient, with vectors in DataFrames.

    Sub-category sizes are the preconditioner. Only inner products are collected to the driver.
    """
    state = materialize(
        _sum_group_residuals(brand_group_stats, penalty).selectExpr(
            _GROUP_COLUMN,
            "size",
            "0D AS group_effect",
            "total AS residual",
            "total / size AS direction",
        )
    )

    def inner_product(expression: str) -> float:
        return state.selectExpr(f"sum({expression})").first()[0]

    error = inner_product("residual * residual / size")
    threshold = error * _CONVERGENCE_TOLERANCE**2
    while error > threshold:
        directions = state.selectExpr(_GROUP_COLUMN, "direction AS level")
        with_directions = lookup_join(
            brand_group_stats.drop("level"), directions, [_GROUP_COLUMN]
        )
        matvec = _sum_group_residuals(with_directions, penalty)
        state = materialize(null_safe_join(state, matvec.drop("size"), [_GROUP_COLUMN]))
        step_size = error / inner_product("direction * total")
        state = state.withColumns(
            {
                "group_effect": col("group_effect") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("total"),
            }
        ).drop("total")
        previous_error = error
        error = inner_product("residual * residual / size")
        direction = col("residual") / col("size") + error / previous_error * col(
            "direction"
        )
        state = state.withColumn("direction", direction)
    return state.select(_GROUP_COLUMN, "group_effect")

"""Group the products that share photos: colour variants and relistings of one article."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    regexp_extract_all,
    row_number,
)

from hemline.matching.groups import with_group_summary
from hemline.plans.silver import get_current_products
from hemline.runtime import materialize

# A photo shared by more products than this is treated as a placeholder, not evidence of a match.
MAX_PRODUCTS_PER_PHOTO = 100

_URL_PATTERN = r"""https?://[^'",\[\]\p{IsWhite_Space}]*"""


def image_groups(
    loads: DataFrame, max_products: int = MAX_PRODUCTS_PER_PHOTO
) -> DataFrame:
    """Return each current product with the smallest pid and size of its shared-photo component."""
    products = materialize(
        get_current_products(loads, "images").selectExpr("pid AS node", "images")
    )
    summary = {"group_pid": F.min("node"), "group_size": count("*")}
    edges = _shared_photo_edges(products, max_products)
    groups = with_group_summary(products.select("node"), edges, summary)
    return groups.withColumnRenamed("node", "pid")


def _shared_photo_edges(products: DataFrame, max_products: int) -> DataFrame:
    """Build an edge from each product to the smallest pid with the same photo.

    ``max_products + 1`` rows are enough to detect a placeholder, and Spark applies that limit in
    each task before the shuffle. This avoids skew from a placeholder with millions of products
    without changing the result.
    """
    urls = array_distinct(regexp_extract_all("images", lit(_URL_PATTERN), 0))
    by_url = Window.partitionBy("address")
    return (
        products.select(col("node").alias("source"), explode(urls).alias("address"))
        .withColumn("position", row_number().over(by_url.orderBy("source")))
        .where(col("position") <= max_products + 1)
        .withColumns(
            {
                "target": F.min("source").over(by_url),
                "shown_by": count("*").over(by_url),
            }
        )
        .where(col("shown_by") <= max_products)
        .select("source", "target")
    )

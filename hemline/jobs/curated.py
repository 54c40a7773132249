"""Gold marts of the current product catalogue.

The standard marts count a product once per load and treat each spelling as a separate brand. These
count each product once, and can also merge misspelled brands and deduplicate relisted articles.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hemline.jobs.layers import write_marts
from hemline.lake import Lake
from hemline.matching.brands import alias_groups
from hemline.matching.relistings import relisted_articles
from hemline.plans import gold
from hemline.plans.silver import get_current_products
from hemline.runtime import materialize

CURRENT_MARTS = tuple(
    replace(mart, name=f"snapshot_{mart.name}") for mart in gold.MARTS
)
CANONICAL_BRAND_SUMMARY = replace(gold.BRAND_SUMMARY, name="united_brand_summary")
ARTICLE_SUMMARY = replace(gold.BRAND_CATEGORY_SUMMARY, name="article_summary")

_GROUP_KEYS = gold.BRAND_CATEGORY_SUMMARY.keys


def _select_current_products(silver: DataFrame) -> DataFrame:
    return get_current_products(
        silver, *_GROUP_KEYS, *gold.MEANS.values(), "is_discounted"
    )


def build_current_marts(
    lake: Lake, silver: DataFrame, run_ts: datetime | None = None
) -> dict[str, DataFrame]:
    """Overwrite the three ``snapshot_*`` marts, using the latest record for each product."""
    totals = materialize(gold.subtotals(_select_current_products(silver), _GROUP_KEYS))
    return write_marts(lake, totals, CURRENT_MARTS, run_ts)


def build_united_brands(
    lake: Lake, silver: DataFrame, run_ts: datetime | None = None
) -> DataFrame:
    """Overwrite the summary of current products by canonical brand, merging misspellings.

    Aliases are joined to the subtotals, which have one row per brand name, to avoid join skew.
    """
    aliases = alias_groups(silver).select("brand_norm", "canonical_brand")
    totals = gold.subtotals(_select_current_products(silver), ["brand_norm"]).join(
        aliases, "brand_norm", "left"
    )
    canonical_totals = totals.withColumn(
        "brand_norm", coalesce("canonical_brand", "brand_norm")
    )
    return write_marts(lake, canonical_totals, [CANONICAL_BRAND_SUMMARY], run_ts)[
        CANONICAL_BRAND_SUMMARY.name
    ]


def build_article_summary(
    lake: Lake, silver: DataFrame, run_ts: datetime | None = None
) -> DataFrame:
    """Overwrite the brand by category mart that counts each article once, under its first pid."""
    articles = relisted_articles(silver).where("pid = article_pid")
    totals = gold.subtotals(
        _select_current_products(silver).join(articles, "pid", "left_semi"), _GROUP_KEYS
    )
    return write_marts(lake, totals, [ARTICLE_SUMMARY], run_ts)[ARTICLE_SUMMARY.name]

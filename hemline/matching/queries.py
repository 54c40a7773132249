"""Entry points that run the matching jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hemline.matching.brands import alias_groups, spelling_variants
from hemline.matching.images import image_groups
from hemline.matching.relistings import relisted_articles
from hemline.matching.rivals import closest_rivals
from hemline.plans.silver import enrich
from hemline.sources.tables import bronze_listings, raw_listings


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw brand spelling to its most frequent form."""
    return spelling_variants(raw_listings(spark, data_dir))


def brand_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each brand name with its misspellings and truncated forms."""
    return alias_groups(enrich(bronze_listings(spark, data_dir)))


def shared_image_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each current product to a group based on shared photos."""
    return image_groups(bronze_listings(spark, data_dir))


def comparable_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current product with the most similar product from another brand."""
    return closest_rivals(enrich(bronze_listings(spark, data_dir)))


def match_relisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each current pid to the physical article it lists."""
    return relisted_articles(bronze_listings(spark, data_dir))

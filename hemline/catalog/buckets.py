"""A copy of the silver table bucketed by product ID.

History, latest-record, matching and model jobs all start by grouping rows by product. Bucketing
by pid co-locates those rows, so a single shuffle at write time replaces one in each job.
"""

from pyspark.sql import DataFrame

from hemline.catalog.ddl import create_database, identifier
from hemline.lake import Lake
from hemline.runtime import shuffle_partitions
from hemline.sources.filesystem import qualify_path

TABLE = "silver_by_product"


def write_bucketed_by_product(
    lake: Lake, silver_df: DataFrame, database: str, num_buckets: int | None = None
) -> DataFrame:
    """Overwrite ``silver_by_product`` with one file per bucket and return the table.

    Bucketing metadata is stored only in the catalog, so read the table by name, not by path.
    ``num_buckets`` defaults to the number of shuffle partitions.
    """
    spark = lake.spark
    table = identifier(database, TABLE)
    num_buckets = num_buckets or shuffle_partitions(spark)
    create_database(spark, database, lake.path("catalog", database))
    writer = silver_df.repartition(num_buckets, "pid").write.bucketBy(
        num_buckets, "pid"
    )
    location = qualify_path(spark, lake.path("silver", "by_product"))
    writer.sortBy("pid", "ingestion_date").saveAsTable(
        table, "parquet", "overwrite", path=location
    )
    return spark.table(table)

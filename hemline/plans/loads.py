"""Calendar and window helpers for bronze loads and product history.

A pid appears at most once per load, and there is at most one load per day. The calendar and each
product's history therefore have at most one row per day, regardless of load size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, col, lag, lead


def product_history_window() -> WindowSpec:
    """Return a window partitioned by product and ordered by ingestion date."""
    return Window.partitionBy("pid").orderBy("ingestion_date")


def load_order_window() -> WindowSpec:
    """Return a global window ordered by ingestion date, for tables with one row per load."""
    return Window.orderBy("ingestion_date")


def loaded_on(dates: Sequence[date]) -> Column:
    """Return a filter on the given load dates. It enables partition pruning on stored layers."""
    return col("ingestion_date").isin(list(dates))


def get_load_dates(loads: DataFrame) -> list[date]:
    """Return the distinct load dates in ascending order."""
    return sorted(row[0] for row in loads.select("ingestion_date").distinct().collect())


def build_load_calendar(loads: DataFrame) -> DataFrame:
    """Return each ``ingestion_date`` with the adjacent loads' ``previous_date`` and ``next_date``."""
    load_dates = loads.select("ingestion_date").distinct()
    return broadcast(
        load_dates.select(
            "ingestion_date",
            lag("ingestion_date").over(load_order_window()).alias("previous_date"),
            lead("ingestion_date").over(load_order_window()).alias("next_date"),
        )
    )

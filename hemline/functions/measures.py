"""Numeric expressions shared by the lake layers and reports."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

# Sums of doubles vary slightly between runs. Digits beyond these scales are floating-point noise.
_COMPARISON_SCALE = 6
_PRE_ROUNDING_SCALE = 8


def discount_ratio(
    actual_col: str = "actual_price_num", selling_col: str = "selling_price_num"
) -> Column:
    """Return the discount as a fraction of list price; null if it is zero or either price is null."""
    return try_divide(col(actual_col) - col(selling_col), actual_col)


def percent_true(flag: Column | str) -> Column:
    """Compute the percentage of rows in a group where the flag is true. Nulls count as false."""
    return count_if(flag) * 100.0 / count("*")


def comparable(value: Column | str) -> Column:
    """Round off floating-point noise before ranking a value or comparing it to a threshold."""
    return F.round(value, _COMPARISON_SCALE)


def round_to_two_decimals(value: Column | str) -> Column:
    """Round half up to two decimals, even if floating-point error left a tie just below halfway."""
    return F.round(F.round(value, _PRE_ROUNDING_SCALE), 2)


def run_timestamp_literal(run_ts: datetime | None = None) -> Column:
    """Return the run timestamp as a literal, so it is identical across tables and task retries."""
    return lit(run_ts or datetime.now(timezone.utc))

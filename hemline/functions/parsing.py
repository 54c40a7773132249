"""Parse numbers, booleans and timestamps from crawled text. Unparseable text becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lower,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

# Lowercase forms of the strings that crawlers use for boolean true.
TRUE_VALUES = ("true", "1", "yes", "y")

# Crawl timestamps are day-first and in UTC.
CRAWL_TIME_FORMAT = "dd/MM/yyyy, HH:mm:ss"
_CRAWL_TIME_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}, \d\d:\d\d:\d\d\z"

_SIGNED_NUMBER_PATTERN = r"[-+]?[0-9][0-9,]*(?:\.[0-9]+)?"
_PERCENTAGE_PATTERN = r"(?<![0-9])([0-9]++(?:\.[0-9]++)?)\p{IsWhite_Space}*+%"

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def lenient_number(text: Column | str) -> Column:
    """Parse a number after stripping everything except digits and decimal points.

    The bronze layer uses this rule. It handles currency symbols and thousands separators, but
    parses ``Rs. 799`` as 0.799 and ``-5`` as 5; :func:`strict_number` does not.
    """
    return regexp_replace(text, "[^0-9.]", "").try_cast("double")


def strict_number(text: Column | str) -> Column:
    """Extract the first well-formed number, keeping its sign and ignoring grouping commas."""
    return replace(regexp_extract(text, _SIGNED_NUMBER_PATTERN, 0), lit(",")).try_cast(
        "double"
    )


def percent(text: Column | str) -> Column:
    """Extract the first number followed by a percent sign: ``Up to 57% off`` returns 57."""
    return regexp_extract(text, _PERCENTAGE_PATTERN, 1).try_cast("double")


def flag(text: Column | str) -> Column:
    """Check whether the text is in ``TRUE_VALUES``, ignoring case. Whitespace is not trimmed."""
    return lower(text).isin(*TRUE_VALUES)


def crawl_time(text: Column | str) -> Column:
    """Strictly parse a ``CRAWL_TIME_FORMAT`` timestamp as UTC, regardless of session time zone."""
    timestamp = try_to_timestamp(concat(text, lit("Z")), lit(CRAWL_TIME_FORMAT + "X"))
    return when(regexp_like(text, lit(_CRAWL_TIME_PATTERN)), timestamp)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of session time zone."""
    epoch_hours = floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * _SECONDS_PER_HOUR)

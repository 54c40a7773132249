"""Normalize, clean, tokenize and hash text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    trim,
    unhex,
    when,
)

# Matches control characters (except tab, line feed and carriage return), zero-width
# characters, the byte-order mark and the replacement character.
INVISIBLE_CHAR_CLASS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F\u200B-\u200D\uFEFF\uFFFD]"

# Matches the same characters, but about three times faster by ruling out printable ASCII first.
_INVISIBLE_SEARCH_PATTERN = rf"[^ -~](?<={INVISIBLE_CHAR_CLASS})"

TRIM_PATTERN = r"(?U)^\s++|(?<!\s)\s++\z"
_DIGEST_LENGTH = 64


def norm_key(text: Column | str, *, all_white_space: bool = False) -> Column:
    """Build a grouping key by lowercasing the text and trimming surrounding spaces.

    Tabs and non-breaking spaces are trimmed only if ``all_white_space`` is set.
    """
    if all_white_space:
        return lower(regexp_replace(text, TRIM_PATTERN, ""))
    return lower(trim(text))


def normalize_column(name: str) -> Column:
    """Apply :func:`norm_key` to a column and alias the result as ``<name>_norm``."""
    return norm_key(name).alias(f"{name}_norm")


def match_key(text: Column | str) -> Column:
    """Lowercase the text and keep only letters and digits, preserving accents."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "")


def words(text: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens, or an empty array for null input."""
    lowercased = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowercased, lit(r"[\p{L}\p{Nd}]+"), 0))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def strip_invisible(text: Column | str) -> Column:
    """Remove the characters that match ``INVISIBLE_CHAR_CLASS``."""
    return regexp_replace(text, _INVISIBLE_SEARCH_PATTERN, "")


def count_invisible(text: Column | str) -> Column:
    """Count the characters that match ``INVISIBLE_CHAR_CLASS``."""
    return regexp_count(text, lit(_INVISIBLE_SEARCH_PATTERN))


def compact_key(text: Column | str) -> Column:
    """Build a bounded-length key that uniquely identifies a string.

    Short strings are returned unchanged and long ones are replaced by their SHA-256 digest. The
    two cannot collide, because unhashed strings are always shorter than a digest.
    """
    digest = when(octet_length(text) >= _DIGEST_LENGTH, sha2(text, 256))
    return coalesce(digest, text)


def fingerprint(columns: Sequence[Column | str]) -> Column:
    """Hash string columns into a 32-byte fingerprint to avoid shuffling wide rows.

    Value lengths are also hashed, to distinguish null from empty and preserve column boundaries.
    """
    lengths = array(*map(octet_length, columns)).cast("string")
    return unhex(sha2(concat_ws("", lengths, *columns), 256))

"""Helpers to rename and select columns and to prevent filter pushdown."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit

from hemline.runtime import DataError

# The UTF-8 byte-order mark as it appears in a header decoded as UTF-8 and as Latin-1.
_BYTE_ORDER_MARKS = ("\ufeff", "ï»¿")


class ColumnError(DataError):
    """Raised when a table is missing a required column or has duplicate column names."""


def quoted(name: str) -> str:
    """Quote a column name for Spark so that it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def normalize_name(name: str, *, underscores: bool = False) -> str:
    """Strip the BOM, trim and lowercase a header name; ``underscores`` also replaces inner spaces."""
    for bom in _BYTE_ORDER_MARKS:
        name = name.removeprefix(bom)
    name = name.strip().lower()
    return name.replace(" ", "_") if underscores else name


def normalize_columns(df: DataFrame, *, underscores: bool = False) -> DataFrame:
    """Apply :func:`normalize_name` to every column, raising :class:`ColumnError` on duplicate names."""
    names = [normalize_name(name, underscores=underscores) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ColumnError(f"columns named more than once: {', '.join(duplicates)}")
    return df.toDF(*names)


def project(
    df: DataFrame,
    columns: Sequence[str],
    *,
    required: Sequence[str] = (),
    pad: bool = False,
) -> DataFrame:
    """Select ``columns`` in the given order.

    Raises :class:`ColumnError` if a ``required`` column is missing. Other missing columns are
    skipped or, with ``pad``, added as null string columns.
    """
    existing = set(df.columns)
    missing = [name for name in required if name not in existing]
    if missing:
        raise ColumnError(f"required columns are missing: {', '.join(missing)}")
    null_string = lit(None).cast("string")
    selected = [name for name in columns if pad or name in existing]
    return df.select(
        *(name if name in existing else null_string.alias(name) for name in selected)
    )


def prevent_filter_pushdown(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Catalyst pushes a filter below a projection by inlining the projected expression wherever the
    filter references it. It does not push a filter on a generator's output below that generator.
    """
    return explode(array(expression))

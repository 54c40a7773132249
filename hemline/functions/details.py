"""Parse product attributes, which crawlers deliver as a JSON object or an array of objects."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    concat_ws,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    regexp_like,
    reverse,
    size,
    sort_array,
    transform,
    when,
)

_JSON_OBJECT_TYPE = "map<string,string>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _parse_json_objects(
    text: Column | str, extract_entries: Callable[[Column], Column]
) -> Column:
    """Parse the text once and apply ``extract_entries`` to its objects. Other JSON yields null."""
    objects = when(
        regexp_like(text, lit(r"^\s*+\[")),
        from_json(text, f"array<{_JSON_OBJECT_TYPE}>"),
    ).otherwise(array(from_json(text, _JSON_OBJECT_TYPE)))
    entries = _let(
        objects, lambda parsed: when(forall(parsed, isnotnull), extract_entries(parsed))
    )
    return _let(entries, _deduplicate_keys)


def _deduplicate_keys(entries: Column) -> Column:
    """Keep the last entry for each key, since Spark's JSON reader preserves duplicate keys."""
    count = size(entries)
    deduplicated = _let(
        reverse(entries["key"]),
        lambda reversed_keys: F.filter(
            entries,
            lambda entry, index: array_position(reversed_keys, entry["key"])
            == count - index,
        ),
    )
    return when(size(array_distinct(entries["key"])) < count, deduplicated).otherwise(
        entries
    )


def parse_first_details(text: Column | str) -> Column:
    """Parse silver's attribute map from a JSON object or an array's first object; otherwise null."""
    return map_from_entries(
        _parse_json_objects(text, lambda objects: map_entries(get(objects, 0)))
    )


def parse_merged_details(text: Column | str) -> Column:
    """Merge all objects into ``(key, value)`` entries, keeping the last value for each key."""
    return _parse_json_objects(
        text, lambda objects: flatten(transform(objects, map_entries))
    )


def details_text(details: Column | str) -> Column:
    """Format an attribute map as ``key=value|key=value``, sorted by key. Nulls emit only the key."""
    formatted_entries = transform(
        sort_array(map_entries(details)),
        lambda entry: concat_ws("=", entry["key"], entry["value"]),
    )
    return array_join(formatted_entries, "|")

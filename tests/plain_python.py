"""Simple, unoptimised Python reference implementations of the library's rules, for tests."""

import csv
import io
import json
import re
from datetime import datetime, timezone

from tests.compare import read_table


def norm(text: str | None) -> str | None:
    return None if text is None else text.strip(" ").lower()


def number(text: str | None) -> float | None:
    try:
        return float(
            "".join(character for character in text or "" if character in "0123456789.")
        )
    except ValueError:
        return None


def instant(text: str | None) -> datetime | None:
    ts_format = "%d/%m/%Y, %H:%M:%S"
    try:
        parsed = datetime.strptime(text or "", ts_format)
    except ValueError:
        return None
    return (
        parsed.replace(tzinfo=timezone.utc)
        if parsed.strftime(ts_format) == text
        else None
    )


def csv_rows(content: bytes, encoding: str = "latin-1") -> list[list[str]]:
    text = content.removeprefix(b"\xef\xbb\xbf").decode(encoding)
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def header_and_rows(
    content: bytes, encoding: str = "latin-1"
) -> tuple[list[str], list[list[str]]]:
    header, *rows = csv_rows(content, encoding) or [[]]
    return [name.strip().lower() for name in header], rows


def ends_inside_quotes(content: bytes) -> bool:
    """Detect an unclosed quote: an appended line extends the field instead of adding a row."""
    return len(csv_rows(content + b"\nmore")) == len(csv_rows(content))


def row_to_dict(header: list[str], row: list[str], columns) -> dict:
    cells = dict(reversed(list(zip(header, row))))
    return {name: cells.get(name) or None for name in columns}


def parse_detail_objects(text: str | None) -> list[dict] | None:
    """Parse a details string into objects, converting their non-null values to strings."""

    def to_double_quoted(match: re.Match) -> str:
        return (
            match[0] if match[1] is None else '"' + match[1].replace('"', '\\"') + '"'
        )

    json_text = re.sub(
        r""""(?:[^"\\]|\\.)*"|'([^']*)'""", to_double_quoted, text or ""
    ).lstrip()
    try:
        value, _ = json.JSONDecoder().raw_decode(json_text)
    except ValueError:
        return None
    objects = value if isinstance(value, list) else [value]
    if not all(isinstance(obj, dict) for obj in objects):
        return None

    def stringify(value):
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    return [{key: stringify(value) for key, value in obj.items()} for obj in objects]


def merged_details(text: str | None) -> dict:
    return {
        key: value
        for obj in parse_detail_objects(text) or []
        for key, value in obj.items()
    }


def current_rows(data_dir: str) -> list[dict]:
    sorted_rows = sorted(
        read_table(data_dir, "bronze_listings"), key=lambda row: row["ingestion_date"]
    )
    return list(
        {row["pid"]: row for row in sorted_rows if row["pid"] is not None}.values()
    )


def components(edges) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }

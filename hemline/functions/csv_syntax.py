"""Split CSV text into records and fields.

Spark's CSV reader maps every file in a directory to the first file's header by position, and does
not expose a record's field count. Each upload has its own header and must be validated record by
record, so uploads are parsed with these expressions instead.

CSV dialect: fields are comma-delimited, records end with LF or CRLF, and blank lines are skipped.
A field that starts with a double quote may contain commas, line breaks and doubled quotes, and
extends to the end of the text if it is never closed. Other quotes and all backslashes are literal.

Every repeated group is possessive, so the patterns run in linear time and constant stack on any
input. The character classes inside them are greedy, which Java matches twice as fast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    when,
)

from hemline.functions.text import norm_key

# Large files are distributed across tasks in chunks of this many records.
RECORDS_PER_CHUNK = 256

_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
RECORD_PATTERN = (
    rf'(?:[^"\r\n]+|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"?+|"|\r(?!\n|\z))++'
)
_CHUNK_PATTERN = rf"(?:{RECORD_PATTERN}(?:\r?\n)*+){{1,{RECORDS_PER_CHUNK}}}+"
FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*)'
_BALANCED_QUOTES_PATTERN = (
    rf'^(?:[^"]+|(?<![^,])"{_QUOTED_CONTENT_PATTERN}"|(?<=[^,])")*+\z'
)

# Applied after the opening quote. Matches a doubled quote, or the closing quote and trailing text.
UNQUOTE_PATTERN = r'(?s)"("|.*)'
_EMPTY_FIELDS = ("", '"', '""')


def split_chunks(text: Column | str) -> Column:
    """Split a file's text into chunks of up to ``RECORDS_PER_CHUNK`` records."""
    return regexp_extract_all(text, lit(_CHUNK_PATTERN), 0)


def split_records(text: Column | str) -> Column:
    """Split a file or chunk into records, excluding line terminators."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def split_fields(record: Column | str) -> Column:
    """Split a record into unquoted field values. Empty fields become null."""
    return transform(
        _extract_raw_fields(record),
        lambda field: when(~field.isin(*_EMPTY_FIELDS), _unquote(field)),
    )


def join_fields(fields: Column) -> Column:
    """Serialize fields as a CSV record, quoting each one. Nulls are written as empty strings."""
    escaped = transform(fields, lambda field: replace(field, lit('"'), lit('""')))
    return concat(lit('"'), array_join(escaped, '","', ""), lit('"'))


def count_fields(record: Column | str) -> Column:
    """Count the fields in a record, including empty and unterminated ones."""
    return size(_extract_raw_fields(record))


def has_unclosed_quote(record: Column | str) -> Column:
    """Check whether the record ends in a quoted field with no closing quote."""
    return ~regexp_like(record, lit(_BALANCED_QUOTES_PATTERN))


def parse_header_names(text: Column | str) -> Column:
    """Return the first record's trimmed, lowercase names, or an empty array if there is no record."""
    header_record = regexp_extract(text, RECORD_PATTERN, 0)
    names = transform(
        _extract_raw_fields(header_record),
        lambda field: norm_key(_unquote(field), all_white_space=True),
    )
    return when(header_record != "", names).otherwise(array().cast("array<string>"))


def _extract_raw_fields(record: Column | str) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(substr(field, lit(2)), UNQUOTE_PATTERN, "$1")
    return when(field.startswith('"'), unquoted).otherwise(field)

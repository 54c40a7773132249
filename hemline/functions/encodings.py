"""Decode file contents and repair mojibake caused by decoding with the wrong encoding."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    encode,
    is_valid_utf8,
    length,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    sequence,
    startswith,
    substr,
    translate,
    try_validate_utf8,
    when,
)

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"

# Sentinel for per-file encoding detection: use UTF-8 if valid, otherwise fall back to Latin-1.
DETECT = "detect"

_LATIN_1_CHARACTERS = bytes(range(256)).decode(LATIN_1)
_ASCII_SIZE = 128


def strip_bom(content: Column) -> Column:
    """Remove the leading UTF-8 byte-order mark (BOM), if present."""
    bom = codecs.BOM_UTF8
    without_bom = substr(content, lit(len(bom) + 1))
    return when(startswith(content, lit(bom)), without_bom).otherwise(content)


def is_utf8(content: Column) -> Column:
    """Check whether the bytes are valid UTF-8, which includes plain ASCII."""
    return is_valid_utf8(content.cast("string"))


def resolve_encoding(encoding: str, file_is_utf8: Column) -> Column:
    """Return the encoding that :func:`decode` uses for a file."""
    if encoding == DETECT:
        return when(file_is_utf8, UTF_8).otherwise(LATIN_1)
    return lit(encoding)


def decode(content: Column, encoding: str, file_is_utf8: Column) -> Column:
    """Decode bytes using UTF-8, ``DETECT`` or any single-byte ASCII superset, such as ``cp1252``.

    Bytes that are invalid in the encoding become the replacement character.
    """
    as_latin_1 = F.decode(content, LATIN_1)
    if encoding == DETECT:
        return when(file_is_utf8, content.cast("string")).otherwise(as_latin_1)
    if codecs.lookup(encoding).name == codecs.lookup(UTF_8).name:
        return make_valid_utf8(content.cast("string"))
    decoding_table = bytes(range(256)).decode(encoding, "replace")
    if decoding_table == _LATIN_1_CHARACTERS:
        return as_latin_1
    if len(decoding_table) != 256 or not decoding_table.startswith(
        _LATIN_1_CHARACTERS[:_ASCII_SIZE]
    ):
        raise ValueError(
            f"{encoding} is neither {UTF_8} nor a one-byte extension of ASCII"
        )
    return translate(
        as_latin_1, _LATIN_1_CHARACTERS[_ASCII_SIZE:], decoding_table[_ASCII_SIZE:]
    )


def ungarble(text: Column) -> Column:
    """Repair UTF-8 text that was decoded as Latin-1: ``CafÃ©`` becomes ``Café``.

    Text is changed only if it can be encoded as Latin-1 and the resulting bytes are valid UTF-8.
    This is almost never true of correctly decoded accented text.
    """
    has_non_ascii = octet_length(text) > length(text)
    is_candidate = has_non_ascii & text.rlike(r"^[\x00-\xFF]*+\z")
    repaired = try_validate_utf8(
        encode(when(is_candidate, text), LATIN_1).cast("string")
    )
    return coalesce(repaired, text)


def fix_repeated_mojibake(text: Column) -> Column:
    """Repair repeatedly misdecoded text by applying :func:`ungarble` until it stops changing.

    Each incorrect decode at least doubles the non-ASCII character count, which bounds the number
    of passes needed.
    """
    extra_bytes = octet_length(text) - length(text)
    passes = sequence(lit(0), log2(extra_bytes).cast("int"))
    repaired = aggregate(passes, text, lambda acc, _: ungarble(acc))
    return when(extra_bytes > 1, repaired).otherwise(text)

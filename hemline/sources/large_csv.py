"""Read multiline CSV files in parallel, using multiple tasks per file.

Spark's multiline CSV reader uses one task per file, because a task starting mid-file cannot tell
whether it is inside a quoted field. This module scans each block for both possible starting states,
resolves the actual state from one summary row per block, and reassembles the lines into slices of
complete records. This is the two-pass method described in Ge et al., "Speculative Distributed CSV
Data Parsing for Big Data Analytics" (SIGMOD 2019).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    every,
    expr,
    floor,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from hemline.functions import csv_syntax, encodings
from hemline.functions.csv_syntax import RECORDS_PER_CHUNK

_BLOCK_KEYS = ["file_name", "block"]


def assemble_record_slices(
    text_lines: DataFrame, file_columns: Sequence[Column], encoding: str
) -> DataFrame:
    """Group LF-delimited lines from Spark's ``text`` source into slices of complete CSV records.

    Returns the ``file_columns`` (``file_id``, ``file_name`` and ``uploaded_at``), the file's
    ``encoding``, the slice's ``text`` and its record offset, ``records_before``.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    lines = _accumulate_quote_state(
        _with_quote_transitions(text_lines, file_columns), block_window
    )
    has_open_quote = expr("IF(starts_inside, open_if_inside, open_if_outside)")
    ends_record = ~has_open_quote & ~col("blank")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    record_no = col("records_before") + count_if(ends_record).over(preceding_window)
    slices = (
        lines.join(_block_start_states(lines), _BLOCK_KEYS)
        .withColumn(
            "records_before", floor(record_no / RECORDS_PER_CHUNK) * RECORDS_PER_CHUNK
        )
        .where(has_open_quote | ends_record)
        .groupBy(
            "file_id", "file_name", "uploaded_at", "file_is_utf8", "records_before"
        )
        .agg(collect_list(struct("block", "line_no", "line")).alias("lines"))
    )
    return _decode_slices(slices, encoding)


def first_lines(
    text_lines: DataFrame, file_columns: Sequence[Column], encoding: str
) -> DataFrame:
    """Return each file's first non-blank line as a slice, without shuffling the other lines."""
    lines = _with_quote_transitions(text_lines, file_columns).where("NOT blank")
    is_utf8 = every("is_utf8") if encoding == encodings.DETECT else lit(False)
    first_line_slices = lines.groupBy("file_id", "file_name", "uploaded_at").agg(
        array(F.min(struct("block", "line_no", "line"))).alias("lines"),
        is_utf8.alias("file_is_utf8"),
    )
    return _decode_slices(first_line_slices, encoding)


def _decode_slices(slices: DataFrame, encoding: str) -> DataFrame:
    content = encode(array_join(sort_array("lines")["line"], "\n"), encodings.LATIN_1)
    is_utf8 = col("file_is_utf8")
    decoded_columns = {
        "encoding": encodings.resolve_encoding(encoding, is_utf8),
        "text": encodings.decode(content, encoding, is_utf8),
    }
    return slices.withColumns(decoded_columns).drop("lines", "file_is_utf8")


def _with_quote_transitions(
    text_lines: DataFrame, file_columns: Sequence[Column]
) -> DataFrame:
    """Decode each line as one character per byte; add its final quote state for both start states."""
    content = col("value").cast("binary")
    line = decode(content, encodings.LATIN_1)
    return text_lines.select(
        *file_columns,
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
        line.alias("line"),
        line.isin("", "\r").alias("blank"),
        encodings.is_utf8(content).alias("is_utf8"),
        csv_syntax.has_unclosed_quote(line).alias("open_if_outside"),
        csv_syntax.has_unclosed_quote(concat(lit('"'), line)).alias("open_if_inside"),
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote transitions so ``open_if_*`` is relative to the start of the window.

    A transition preserves the quote state, flips it or resets it to a fixed value. The resulting
    state is the last reset value (or the initial state, if none), inverted once per later flip.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = col("open_if_outside")
    inside = col("open_if_inside")
    flipped = col("flipped")
    last_reset = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(running_window)
    state_columns = {
        "open_if_outside": coalesce(last_reset, lit(False)) != flipped,
        "open_if_inside": coalesce(last_reset, lit(True)) != flipped,
    }
    flip_count = count_if(outside & ~inside).over(running_window)
    return (
        transitions.withColumn("flipped", flip_count % 2 == 1)
        .withColumns(state_columns)
        .drop("flipped")
    )


def _block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state and the number of records that end before it."""
    blocks = lines.groupBy(*_BLOCK_KEYS).agg(
        max_by("open_if_outside", "line_no").alias("open_if_outside"),
        max_by("open_if_inside", "line_no").alias("open_if_inside"),
        count_if(expr("NOT open_if_outside AND NOT blank")).alias("records_if_outside"),
        count_if(expr("NOT open_if_inside AND NOT blank")).alias("records_if_inside"),
        every("is_utf8").alias("is_utf8"),
    )
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("block")
    record_count = expr("IF(starts_inside, records_if_inside, records_if_outside)")
    return (
        _accumulate_quote_state(blocks, ordered_window)
        .withColumn(
            "starts_inside", lag("open_if_outside", 1, False).over(ordered_window)
        )
        .select(
            *_BLOCK_KEYS,
            "starts_inside",
            (F.sum(record_count).over(ordered_window) - record_count).alias(
                "records_before"
            ),
            every("is_utf8").over(file_window).alias("file_is_utf8"),
        )
    )

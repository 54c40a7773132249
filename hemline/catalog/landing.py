"""Register the landing directory in the catalog so uploads can be queried before ingestion.

An external table exposes each file as one row. A view splits those rows into records and maps
fields to columns using each file's own header, following ``functions.csv_syntax``. No data is
copied. Because the view is a single query, each file is read by one task.
"""

import codecs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    lit,
    size,
)

from hemline import schema
from hemline.catalog.ddl import (
    create_database,
    create_external_table,
    identifier,
    literal,
)
from hemline.functions import csv_syntax
from hemline.functions.encodings import DETECT, LATIN_1, UTF_8
from hemline.functions.text import TRIM_PATTERN
from hemline.ingest.raw import RawSource
from hemline.operators.columns import quoted
from hemline.runtime import session_settings

LANDING_VIEW = "landing"

# The view's first column. The leading space avoids collisions with header names, which are trimmed.
FILE_COLUMN = " file"

_LATIN_1_DECODE_EXPR = f"decode(content, '{LATIN_1}')"
_DECODE_EXPRS = {
    LATIN_1: _LATIN_1_DECODE_EXPR,
    UTF_8: "make_valid_utf8(string(content))",
    DETECT: f"coalesce(try_validate_utf8(string(content)), {_LATIN_1_DECODE_EXPR})",
}

_VIEW_TEMPLATE = """
CREATE OR REPLACE VIEW {view} AS
WITH unmarked AS (
    SELECT file, IF(startswith(bytes, {mark}), substr(bytes, 4), bytes) AS content
    FROM (SELECT {file_and_bytes} FROM {table})
),
bound AS (
    SELECT file, text, transform({names}, name -> int(array_position(header, name) - 1)) AS places
    FROM unmarked
    LATERAL VIEW explode(array({decoded})) AS text
    LATERAL VIEW explode(array({header})) AS header
)
SELECT {columns}
FROM bound
LATERAL VIEW posexplode(regexp_extract_all(text, {record}, 0)) AS record_no, record
LATERAL VIEW explode(array({cells})) AS cells
WHERE record_no > 0
"""


def register_landing(
    spark: SparkSession,
    raw_source: RawSource,
    database: str,
    location: str | None = None,
) -> str:
    """Register the uploaded files as the ``landing`` view and return its qualified name.

    The view has one row per record, with ``FILE_COLUMN`` followed by one string column for each
    distinct non-empty header name. Rerunning picks up new files and columns. The database is
    created if it does not exist, at ``location`` or by default in the warehouse.
    """
    if raw_source.encoding not in _DECODE_EXPRS:
        raise ValueError(
            f"a landing folder can be registered as {', '.join(_DECODE_EXPRS)}"
        )
    header_name_rows = (
        raw_source.uploads(spark).files.select(explode("header")).distinct().collect()
    )
    column_names = sorted(name for (name,) in header_name_rows if name)
    create_database(spark, database, location)
    table = identifier(database, f"{LANDING_VIEW}_files")
    view = identifier(database, LANDING_VIEW)
    if raw_source.format == "packed":
        create_external_table(spark, table, raw_source.location, schema.RAW_FILES)
        file_and_bytes = "concat(file_id, '/', file_name) AS file, content AS bytes"
    else:
        read_options = {"wholetext": "true", "recursiveFileLookup": "true"}
        text_schema = schema.struct_of(value=schema.STRING)
        create_external_table(
            spark,
            table,
            raw_source.location,
            text_schema,
            source="text",
            options=read_options,
        )
        file_and_bytes = "_metadata.file_path AS file, binary(value) AS bytes"

    record_pattern = literal(csv_syntax.RECORD_PATTERN)
    normalized_name = f"lower(regexp_replace(name, {literal(TRIM_PATTERN)}, ''))"
    column_exprs = (
        f"nullif(get(cells, places[{i}]), '') AS {quoted(column)}"
        for i, column in enumerate(column_names)
    )
    statement = _VIEW_TEMPLATE.format(
        view=view,
        table=table,
        file_and_bytes=file_and_bytes,
        mark=f"X'{codecs.BOM_UTF8.hex()}'",
        decoded=_DECODE_EXPRS[raw_source.encoding],
        names=f"CAST(array({', '.join(map(literal, column_names))}) AS array<string>)",
        header=f"transform({_split_fields_sql(f'regexp_extract(text, {record_pattern}, 0)')}, name -> {normalized_name})",
        record=record_pattern,
        cells=_split_fields_sql("record"),
        columns=", ".join([f"file AS {quoted(FILE_COLUMN)}", *column_exprs]),
    )
    # Header names are untrusted input, so stop Spark from substituting ${...} in them.
    with session_settings(spark, {"spark.sql.variable.substitute": "false"}):
        spark.sql(statement)
    return view


def profile_categories(landing_df: DataFrame) -> DataFrame:
    """Count the landing view's records, files, distinct pids and non-null values per category."""
    data_columns = {name: col(quoted(name)) for name in landing_df.columns[1:]}
    null_string = lit(None).cast("string")
    non_null_count = size(array_compact(array(null_string, *data_columns.values())))
    return landing_df.groupBy(
        data_columns.get("category", null_string).alias("category")
    ).agg(
        count("*").alias("record_count"),
        count_distinct(quoted(FILE_COLUMN)).alias("file_count"),
        count_distinct(data_columns.get("pid", null_string)).alias("distinct_pids"),
        F.sum(non_null_count).alias("filled_cells"),
    )


def _split_fields_sql(record_expr: str) -> str:
    """Build a SQL expression that splits a CSV record into unquoted field values."""
    raw_fields = f"regexp_extract_all(concat(',', {record_expr}), {literal(csv_syntax.FIELD_PATTERN)}, 1)"
    unquoted_field = (
        f"regexp_replace(substr(cell, 2), {literal(csv_syntax.UNQUOTE_PATTERN)}, '$1')"
    )
    return f"""transform({raw_fields}, cell -> IF(startswith(cell, '"'), {unquoted_field}, cell))"""

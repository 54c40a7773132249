"""Transcode CSV exports to UTF-8 with normalized column names, for use by other tools."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    concat,
    get,
    lit,
    size,
    sort_array,
    transform,
)

from hemline import schema
from hemline.functions import csv_syntax
from hemline.functions.encodings import fix_repeated_mojibake
from hemline.functions.text import strip_invisible
from hemline.ingest.headers import is_valid_header, skipped_files
from hemline.operators.columns import prevent_filter_pushdown
from hemline.runtime import materialize, run_concurrently
from hemline.sources.sinks import replace_csv_layouts, replace_table
from hemline.sources.tables import WRITTEN_CSV_OPTIONS
from hemline.sources.uploads import Uploads, header_indices


def recode_to_utf8(
    uploads: Uploads,
    output_dir: str,
    *,
    clean: bool = False,
    required: Sequence[str] = (),
) -> DataFrame:
    """Write all records to ``<output_dir>/listings`` and read back the listing columns.

    Each output file has the listing columns, followed by any extra columns from its source files.
    Each set of extra columns gets its own directory. If ``clean`` is set, mojibake is repaired and
    invisible characters are removed. Uploads with duplicate columns or missing ``required`` ones
    are skipped and recorded in ``<output_dir>/skipped_files``.
    """
    spark = uploads.files.sparkSession
    normalized_uploads = uploads.with_underscores()
    files = materialize(normalized_uploads.files)
    listing_columns = lit(list(schema.TEXT_COLUMNS))
    columns = concat(
        listing_columns, sort_array(array_except("header", listing_columns))
    )
    records = normalized_uploads.where(is_valid_header(required)).records(
        header_indices(columns).alias("places"),
        csv_syntax.join_fields(columns).alias("new_header"),
    )

    def get_field(index: Column) -> Column:
        text = get("cells", index)
        return strip_invisible(fix_repeated_mojibake(text)) if clean else text

    lines = (
        records.where("record_no > 0")
        .withColumn("cells", prevent_filter_pushdown(csv_syntax.split_fields("record")))
        .select("new_header", csv_syntax.join_fields(transform("places", get_field)))
    )
    _, _, max_columns = run_concurrently(
        spark,
        lambda: replace_csv_layouts(lines, f"{output_dir}/listings"),
        lambda: replace_table(
            skipped_files(files, required), f"{output_dir}/skipped_files"
        ),
        lambda: files.agg(F.max(size(columns))).first()[0] or len(schema.TEXT_COLUMNS),
    )
    reader = spark.read.schema(schema.LISTING_TEXT).options(**WRITTEN_CSV_OPTIONS)
    return reader.csv(f"{output_dir}/listings", maxColumns=max_columns + 1)

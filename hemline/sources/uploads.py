"""Read uploaded CSV files with per-file headers from a landing directory or a table of files."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    length,
    lit,
    posexplode,
    transform,
    translate,
    when,
    xxhash64,
)

from hemline.functions import csv_syntax, encodings
from hemline.functions.encodings import LATIN_1
from hemline.operators.columns import prevent_filter_pushdown
from hemline.operators.joins import lookup_join
from hemline.runtime import materialize
from hemline.sources import large_csv
from hemline.sources.filesystem import (
    qualify_path,
    get_modification_time,
    escape_glob,
    list_hidden_entries,
)

FILE_COLUMNS = ("file_id", "file_name", "uploaded_at", "encoding")

# Files up to this size are parsed by the task that reads them. Larger ones are split across tasks.
WHOLE_FILE_BYTES = 32 * 1024 * 1024

# Assumed ratio of uncompressed to compressed file size.
_COMPRESSION_RATIO = 4

_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zst)\z"


@dataclass(frozen=True)
class Uploads:
    """Two views of a set of CSV files. Both have ``FILE_COLUMNS`` and the file's ``header`` names.

    ``files`` has one row per file. ``slices`` has one row per chunk of complete records, with its
    ``text`` and its record offset in the file (``records_before``). A small file is a single
    slice. An unreadable file has no slices and a null header.
    """

    files: DataFrame
    slices: DataFrame

    def with_underscores(self) -> "Uploads":
        """Replace spaces in header names with underscores."""
        header = transform("header", lambda name: translate(name, " ", "_"))
        return Uploads(
            self.files.withColumn("header", header),
            self.slices.withColumn("header", header),
        )

    def where(self, condition: Column) -> "Uploads":
        """Filter files by a condition on their header or ``FILE_COLUMNS``."""
        return Uploads(self.files.where(condition), self.slices.where(condition))

    def records(self, *per_file_columns: Column) -> DataFrame:
        """Return one row per ``record``, with its index in ``record_no``. The header is record 0.

        Any ``per_file_columns`` are evaluated once per slice and added to each row.
        """
        exploded = posexplode(csv_syntax.split_records("text")).alias(
            "record_no", "record"
        )
        return (
            self.slices.select("*", *per_file_columns)
            .select("*", exploded)
            .withColumn("record_no", col("records_before") + col("record_no"))
            .drop("text", "records_before")
        )

    def cells(self, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
        """Return one row per data record: the ``keep`` columns, then a string column per name.

        Duplicate header names resolve to the first occurrence. Empty or missing fields are null.
        """
        records_df = self.records(
            header_indices(lit(list(names))).alias("places")
        ).where("record_no > 0")
        parsed_df = records_df.withColumn("cells", csv_syntax.split_fields("record"))
        fields = (
            expr(f"get(cells, places[{i}])").alias(name) for i, name in enumerate(names)
        )
        return parsed_df.select(*keep, *fields)


def header_indices(names: Column) -> Column:
    """Return the zero-based index of each name's first match in ``header``, or -1 if missing."""
    return transform(
        names, lambda name: (array_position("header", name) - 1).cast("int")
    )


def read_table_uploads(
    files_df: DataFrame,
    encoding: str = LATIN_1,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> Uploads:
    """Read files stored in a table of ``(file_id, file_name, uploaded_at, content)``.

    Small files are parsed without a shuffle. Only files too large for one task are split into
    slices and repartitioned across the cluster.
    """
    unsplit_uploads = _read_whole_files(files_df, encoding)
    is_small = length("content") <= whole_file_bytes
    if files_df.where(~is_small).isEmpty():
        return unsplit_uploads
    chunks = posexplode(csv_syntax.split_chunks("text")).alias("slice_no", "text")
    large_slices_df = (
        _read_whole_files(files_df.where(~is_small), encoding)
        .slices.select(*unsplit_uploads.files.columns, chunks)
        .repartition("file_id", "slice_no")
        .withColumn(
            "records_before", expr(f"slice_no * {csv_syntax.RECORDS_PER_CHUNK}L")
        )
        .drop("slice_no")
    )
    small_slices_df = _read_whole_files(files_df.where(is_small), encoding).slices
    return Uploads(unsplit_uploads.files, small_slices_df.unionByName(large_slices_df))


def read_folder_uploads(
    spark: SparkSession,
    folder: str,
    encoding: str = LATIN_1,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> Uploads:
    """Recursively read all files in a directory, regardless of size or compression.

    Spark skips zero-byte files and files whose names start with a dot or an underscore.
    These are still listed in ``files`` so that they can be reported.
    """
    uploads = _read_landed_files(spark, [folder], encoding, whole_file_bytes)
    if skipped := _list_skipped_files(spark, folder):
        skipped_df = spark.createDataFrame(
            skipped, "file_name string, at long, header array<string>"
        )
        metadata_df = skipped_df.selectExpr(
            "xxhash64(file_name)",
            "file_name",
            "timestamp_millis(at)",
            "string(NULL)",
            "header",
        )
        return Uploads(uploads.files.union(metadata_df), uploads.slices)
    return uploads


def read_uri_uploads(
    spark: SparkSession, uris: Sequence[str], encoding: str = LATIN_1
) -> Uploads:
    """Read the files at the given URIs with the same reader used for landing directories."""
    paths = [escape_glob(unquote(uri)) for uri in uris]
    return _read_landed_files(spark, paths, encoding, WHOLE_FILE_BYTES)


def _read_landed_files(
    spark: SparkSession, paths: list[str], encoding: str, whole_file_bytes: int
) -> Uploads:
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
    ratio = when(is_compressed, _COMPRESSION_RATIO).otherwise(1)
    is_small = col("_metadata.file_size") * ratio <= whole_file_bytes
    text_df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    content = col("value").cast("binary").alias("content")
    small_uploads = _read_whole_files(
        text_df.where(is_small).select(*_file_metadata_columns(), content), encoding
    )
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).where(
        ~is_small
    )
    if lines_df.isEmpty():
        return small_uploads
    large_uploads = _read_large_files(lines_df, encoding)
    return Uploads(
        small_uploads.files.unionByName(large_uploads.files),
        small_uploads.slices.unionByName(large_uploads.slices),
    )


def _list_skipped_files(
    spark: SparkSession, folder: str
) -> list[tuple[str, int, list | None]]:
    """Return ``(uri, mtime, header)`` for each empty or hidden file, using only file listings."""
    listing_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    uris = [uri.replace(":///", ":/", 1) for uri in listing_df.inputFiles()]
    uris_df = spark.createDataFrame(
        pa.table({"file_path": pa.array(uris, pa.string())})
    )
    empty_files_df = uris_df.join(
        listing_df.select("_metadata.file_path"), "file_path", "left_anti"
    )
    root_depth = urlsplit(qualify_path(spark, folder)).path.count("/")
    max_depth = max(
        (urlsplit(uri).path.count("/") - root_depth for uri in uris), default=1
    )
    hidden = [
        (uri, mtime, None)
        for uri, mtime in list_hidden_entries(spark, folder, max_depth)
    ]
    return hidden + [
        (uri, get_modification_time(spark, uri), [])
        for (uri,) in empty_files_df.collect()
    ]


def _file_metadata_columns() -> list[Column]:
    path = col("_metadata.file_path")
    return [
        xxhash64(path).alias("file_id"),
        path.alias("file_name"),
        col("_metadata.file_modification_time").alias("uploaded_at"),
    ]


def _read_whole_files(files_df: DataFrame, encoding: str) -> Uploads:
    content = encodings.strip_bom(col("content"))
    is_utf8 = encodings.is_utf8(col("content"))
    header = prevent_filter_pushdown(csv_syntax.parse_header_names("text")).alias(
        "header"
    )
    slices_df = (
        files_df.withColumn("encoding", encodings.resolve_encoding(encoding, is_utf8))
        .withColumn("text", encodings.decode(content, encoding, is_utf8))
        .select(*FILE_COLUMNS, header, "text", expr("0L AS records_before"))
    )
    return Uploads(slices_df.select(*FILE_COLUMNS, "header"), slices_df)


def _read_large_files(lines_df: DataFrame, encoding: str) -> Uploads:
    """Read large files. Slices are assembled up front only if a header spans multiple lines."""
    slices_df = large_csv.assemble_record_slices(
        lines_df, _file_metadata_columns(), encoding
    )
    header_text_df = materialize(
        large_csv.first_lines(lines_df, _file_metadata_columns(), encoding)
    )
    if not header_text_df.where(csv_syntax.has_unclosed_quote("text")).isEmpty():
        header_text_df = materialize(slices_df.where("records_before = 0"))
    header = prevent_filter_pushdown(csv_syntax.parse_header_names("text")).alias(
        "header"
    )
    files_df = header_text_df.select(*FILE_COLUMNS, header)
    return Uploads(
        files_df,
        lookup_join(slices_df, files_df.select("file_name", "header"), ["file_name"]),
    )

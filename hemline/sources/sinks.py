"""Table writers. Each task writes its own files, and writers return the output as a DataFrame."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter

from hemline.sources.filesystem import change_extensions
from hemline.sources.tables import WRITTEN_CSV_OPTIONS, read_parquet

MAX_ROWS_PER_FILE = 5_000_000


def _writer(
    rows: DataFrame, mode: str, max_rows: int = MAX_ROWS_PER_FILE
) -> DataFrameWriter:
    return rows.write.mode(mode).option("maxRecordsPerFile", max_rows)


def create_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table, failing if the path already exists."""
    _writer(rows, "errorifexists").parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire Parquet table, including partitions not present in ``rows``."""
    writer = _writer(rows, "overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by))
    return read_parquet(rows.sparkSession, path, rows.schema)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    max_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Spark commits the new files only after every task has succeeded, so a failed write leaves
    the table unchanged. The write is idempotent.
    """
    writer = _writer(rows, "overwrite", max_rows).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, partitionBy=list(partition_by))
    return read_parquet(rows.sparkSession, path, rows.schema)


def append_rows(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows to a Parquet table."""
    _writer(rows, "append").parquet(path, partitionBy=list(partition_by))
    return read_parquet(rows.sparkSession, path, rows.schema)


def replace_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory with UTF-8 CSV files with headers. Empty strings read back as null."""
    _writer(rows, "overwrite").options(**WRITTEN_CSV_OPTIONS).csv(path, quoteAll=True)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(**WRITTEN_CSV_OPTIONS)
        .csv(path)
    )


def replace_csv_layouts(lines_df: DataFrame, path: str) -> None:
    """Overwrite a directory with CSV files, partitioned by header layout.

    ``lines_df`` has two columns of serialized CSV: the record's header and the record itself.
    Spark's CSV writer supports only one header per write, so each task emits its own header rows.
    """

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_layouts = set()
        for batch in batches:
            layouts = batch["layout"]
            records = batch.drop_columns("header")
            for first_index in pc.index_in(pc.unique(layouts), layouts).to_pylist():
                if (layout := layouts[first_index].as_py()) not in seen_layouts:
                    seen_layouts.add(layout)
                    header = batch["header"][first_index : first_index + 1]
                    yield pa.record_batch(
                        [[layout], [False], header], schema=records.schema
                    )
            yield records

    columns = ["hex(xxhash64(header)) AS layout", "true AS is_record", "line", "header"]
    keyed_df = lines_df.toDF("header", "line").selectExpr(*columns)
    with_headers_df = keyed_df.mapInArrow(
        add_headers, "layout string, is_record boolean, line string"
    )
    sorted_df = with_headers_df.sortWithinPartitions("layout", "is_record").drop(
        "is_record"
    )
    writer = _writer(sorted_df, "overwrite", max_rows=0).option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("layout").text(path, compression="none")
    change_extensions(lines_df.sparkSession, path, "layout=*/part-*", ".txt", ".csv")


def replace_text(text_df: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory with the text in a single-row, single-column DataFrame."""
    _writer(text_df, "overwrite").text(path)
    return text_df.sparkSession.read.text(path, wholetext=True).toDF(*text_df.columns)

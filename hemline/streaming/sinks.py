"""Exactly-once sinks for the streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hemline.runtime import session_settings
from hemline.sources.keyed_table import KeyedTable

# State has one row per product or record and never expires, so use RocksDB to keep it off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(
    df: DataFrame, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger_options = {"processingTime": every} if every else {"availableNow": True}
    with session_settings(df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return (
            writer.trigger(**trigger_options)
            .option("checkpointLocation", checkpoint)
            .start()
        )


def append_to(
    df: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log hides uncommitted files.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is ``None``, the query
    processes all available data and stops.
    """
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(list(partition_by))
    )
    return _start(df, writer, checkpoint, every)


def for_each_batch(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch and its ID. The function must be idempotent."""
    return _start(df, df.writeStream.foreachBatch(batch_fn), checkpoint, every)


def upsert_into(
    aggregated_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    every: str | None,
    delete_condition: Column | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, writing only each micro-batch's changed rows.

    The batch ID is the table version. A replayed batch that was already written is still executed,
    because that commits its state, but its output is discarded.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == table.next_version() - 1:
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id, delete_condition)
            table.set_aside_superseded()

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _start(aggregated_df, writer, checkpoint, every)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()

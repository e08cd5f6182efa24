"""Shared streaming helpers for reading file sources, starting queries and deduplicating rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stafflake.session import scoped_settings
from stafflake.sinks.parquet import materialize_table

BatchWriter = Callable[[DataFrame, int], None]

# State grows with the history, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, optionally limiting the files per micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query, resuming from ``checkpoint_path`` if a checkpoint exists."""
    trigger_options = (
        {"availableNow": True} if every is None else {"processingTime": every}
    )
    with scoped_settings(spark, _STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for a self-terminating query to finish, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and id to ``write_batch``.

    The last micro-batch is replayed after a failure, so ``write_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return start(stream_df.sparkSession, writer, checkpoint_path, every)


def for_each_summary(
    stream_df: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
    write_batch: BatchWriter,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a stateful query that passes each micro-batch's summary and id to ``write_batch``.

    A stateful micro-batch must be evaluated exactly once, even if ``write_batch`` reads it twice or
    not at all. The summary is therefore materialized under ``checkpoint_path`` first, overwriting
    the previous one.
    """

    def write_summary(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            materialize_table(summarise(batch_df), f"{checkpoint_path}/summary"),
            batch_id,
        )

    return for_each_batch(stream_df, write_summary, checkpoint_path, every)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream. State for each distinct row is written only when it is first seen."""
    return stream_df.dropDuplicates()

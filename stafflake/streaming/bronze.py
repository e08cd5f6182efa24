"""Streaming ingestion of feed responses into bronze, with lineage from event to response."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stafflake.lake import Lake
from stafflake.schemas import (
    BRONZE_MOVEMENTS,
    INGESTION_DAY,
    INT,
    LONG,
    REJECTED_RESPONSES,
    record,
)
from stafflake.sources.json_feed import OK, decode_responses
from stafflake.sources.parquet import read_table_or_empty
from stafflake.streaming.runtime import start

TRACED_MOVEMENTS = record(*record(response_id=LONG, item_no=INT), *BRONZE_MOVEMENTS)
_LANDED_SCHEMA = record(*TRACED_MOVEMENTS, *REJECTED_RESPONSES[1:-1])
_TABLE = ("bronze", "movimentacoes_stream")


def ingest_responses(
    lake: Lake, responses_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append events from valid responses, and rejected responses in full, to one bronze table.

    Rows are partitioned by fetch date and outcome; any outcome but ``ok`` is quarantined. Each
    response is thus classified once, and Spark's exactly-once file sink commits both atomically.
    """
    dated_df = responses_df.withColumn(
        INGESTION_DAY, F.col("fetched_at").cast("date").cast("string")
    )
    decoded_df = decode_responses(dated_df).select("*", "event.*")
    output_df = decoded_df.filter(
        F.isnotnull("item_no") | (F.col("outcome") != OK)
    ).select(*_LANDED_SCHEMA.names)
    writer = output_df.writeStream.format("parquet").partitionBy(
        INGESTION_DAY, "outcome"
    )
    writer = writer.option("path", lake.path(*_TABLE))
    return start(lake.spark, writer, lake.path("progress", *_TABLE), every)


def read_ingested_events(lake: Lake) -> DataFrame:
    """Read the events written by ``ingest_responses``."""
    return (
        _read_landed_rows(lake)
        .filter(F.col("outcome") == OK)
        .select(*TRACED_MOVEMENTS.names)
    )


def read_quarantined_responses(lake: Lake) -> DataFrame:
    """Read the responses quarantined by ``ingest_responses``."""
    return (
        _read_landed_rows(lake)
        .filter(F.col("outcome") != OK)
        .select(*REJECTED_RESPONSES.names)
    )


def _read_landed_rows(lake: Lake) -> DataFrame:
    return read_table_or_empty(lake.spark, lake.path(*_TABLE), _LANDED_SCHEMA)

"""Fetch event feed pages from their endpoints, in parallel on the executors."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stafflake.frames import materialize, create_small_df
from stafflake.schemas import MOVEMENT_SOURCE, RESPONSES
from stafflake.sources import transports
from stafflake.sources.json_feed import decode_feed
from stafflake.sources.transports import HttpTransport, Transport

# Pickle transports by value so executors can fetch without having this package installed.
cloudpickle.register_pickle_by_value(transports)


def fetch(
    requests_df: DataFrame, transport: Transport | None = None, max_connections: int = 4
) -> DataFrame:
    """Fetch each row's ``url`` through the transport, returning one response per ``response_id``.

    Each task runs up to ``max_connections`` concurrent requests and buffers at most that many
    bodies. Every action on the result fetches again, so materialize it before reuse.
    """
    send_request = transport or HttpTransport()
    arrow_schema = to_arrow_schema(RESPONSES)

    def fetch_response(request: dict) -> dict:
        started_at = datetime.now(timezone.utc).replace(tzinfo=None)
        status, body = send_request(request)
        return {
            **request,
            "fetched_at": started_at,
            "status_code": status,
            "body_text": body,
        }

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_connections) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, max_connections):
                    responses = pool.map(
                        fetch_response, batch.slice(offset, max_connections).to_pylist()
                    )
                    yield pa.RecordBatch.from_pylist(list(responses), arrow_schema)

    # Request rows are tiny but slow to process, so the input splits don't reflect the workload.
    num_partitions = requests_df.sparkSession.sparkContext.defaultParallelism
    return requests_df.repartition(num_partitions, "response_id").mapInArrow(
        fetch_batches, RESPONSES
    )


def fetch_pages(
    spark: SparkSession,
    urls: Sequence[str] | DataFrame,
    transport: Transport | None = None,
) -> DataFrame:
    """Eagerly fetch each URL and materialize the responses so downstream steps see the same data.

    ``urls`` is a list, with response ids assigned from 1, or a DataFrame of requests for ``fetch``.
    """
    if not isinstance(urls, DataFrame):
        urls = create_small_df(spark, enumerate(urls, start=1), RESPONSES[:2])
    return materialize(fetch(urls, transport))


def read_json_endpoint(
    spark: SparkSession,
    urls: Sequence[str] | DataFrame,
    schema: StructType = MOVEMENT_SOURCE,
    transport: Transport | None = None,
    strict: bool = True,
) -> DataFrame:
    """Fetch JSON arrays from endpoints and return one row per object.

    In strict mode, a page with no response, an error status or a malformed body fails the read.
    Otherwise, such pages are skipped.
    """
    feed = decode_feed(fetch_pages(spark, urls, transport), schema)
    if strict:
        feed.require_complete()
    return feed.events

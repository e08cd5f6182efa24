"""Helpers for processing documents in Python workers as size-limited Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stafflake.session import scoped_settings

_MAX_BATCH_BYTES = 1 << 21
_SLICE_BYTES = 1 << 19
_BYTES_PER_LIST_ITEM = 16


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about 2 MB, or one oversized row, inside a ``with`` block.

    Spark's default of 10,000 rows per batch amounts to tens of megabytes of documents, which both
    the executor and its Python worker hold off-heap.
    """
    return scoped_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_MAX_BATCH_BYTES)}
    )


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 512 KB of a text or list column, or one oversized row."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_nested(values.type):
            row_bytes = pc.multiply(pc.list_value_length(values), _BYTES_PER_LIST_ITEM)
        else:
            row_bytes = pc.binary_length(values)
        slice_ids = (
            np.cumsum(row_bytes.fill_null(0).to_numpy(), dtype=np.int64) // _SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema for use in tasks. Requires an active SparkSession."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def rows_to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from a possibly empty sequence of row tuples."""
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.record_batch([list(column) for column in columns], schema=schema)

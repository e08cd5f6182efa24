"""Writers for the lake's Parquet tables. Concurrent writes to the same table are not supported."""

import secrets
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter

from stafflake import files
from stafflake.days import DateLike, as_date, to_iso_date
from stafflake.frames import distinct_days, create_empty_df
from stafflake.operators.dedupe import find_new_rows
from stafflake.operators.rows import stamp_ingestion_date
from stafflake.schemas import INGESTION_DAY
from stafflake.session import scoped_settings, small_splits
from stafflake.sources.parquet import (
    list_partition_days,
    partition_path,
    read_table,
    read_table_or_empty,
)

# File creation dominates small writes to many partitions, so they should still use all cores.
_WRITE_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# By default, a task keeps one file open and sorts all its rows by partition before writing.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Each open file buffers one row group, which is also the smallest unit a downstream task can read.
_ROW_GROUP_BYTES = 8 << 20


def _writer_with_attempt_id(rows: DataFrame) -> DataFrameWriter:
    # A killed write leaves completed task output behind, which the next write with the same attempt
    # id would commit along with its own.
    return rows.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def _write_partitioned(rows: DataFrame, path: str, by: str, mode: str) -> None:
    """Write one file per partition, or several evenly sized files for a skewed partition."""
    writer = _writer_with_attempt_id(rows.hint("rebalance", by)).partitionBy(by)
    with scoped_settings(rows.sparkSession, _WRITE_PARALLELISM_SETTINGS), small_splits(
        rows.sparkSession
    ):
        writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode=mode)


def append_table(rows: DataFrame, path: str) -> None:
    """Append rows to an unpartitioned table in evenly sized files."""
    _writer_with_attempt_id(rows.hint("rebalance")).parquet(path, mode="append")


def overwrite_table(rows: DataFrame, path: str, *own_markers: str) -> None:
    """Overwrite an unpartitioned table. Fails if the directory contains unrelated files."""
    files.require_safe_to_overwrite(
        rows.sparkSession, path, files.OUTPUT_FILE_PREFIXES + own_markers
    )
    rows.write.parquet(path, mode="overwrite")


def materialize_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table and read it back so downstream steps use the stored rows."""
    overwrite_table(rows, path)
    return read_table(rows.sparkSession, path, rows.schema)


def write_unsorted(rows: DataFrame, path: str, by: str, mode: str = "error") -> None:
    """Write rows partitioned on ``by``; ``overwrite`` replaces only the partitions written.

    There is no shuffle. A task falls back to sorting its remaining rows only once it has seen 16
    partition values.
    """
    writer = (
        _writer_with_attempt_id(rows)
        .partitionBy(by)
        .option("partitionOverwriteMode", "dynamic")
    )
    with scoped_settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path, mode=mode)


def write_snapshots(rows: DataFrame, path: str) -> None:
    """Overwrite the ingestion day partitions present in ``rows``, without a shuffle."""
    write_unsorted(rows, path, INGESTION_DAY, "overwrite")


def write_snapshot(rows: DataFrame, path: str, day: DateLike) -> None:
    """Overwrite only the given ingestion day's partition, even if ``rows`` is empty.

    There is no shuffle. If a rerun fails while writing, the partition keeps its previous rows.
    """
    spark = rows.sparkSession
    partition_dir = partition_path(path, INGESTION_DAY, as_date(day))
    existing_files = files.list_names(spark, partition_dir)
    if existing_files:
        # Dynamic overwrite swaps the partition after the write completes, but skips empty input.
        write_snapshots(stamp_ingestion_date(rows, day), path)
        if files.list_names(spark, partition_dir) != existing_files:
            return
        rows = rows.limit(0)
    overwrite_table(rows.drop(INGESTION_DAY), partition_dir)


def append_partitioned(
    rows: DataFrame, path: str, by: str, only_new: bool = False
) -> None:
    """Append rows to a partitioned table. With ``only_new``, deduplicate and skip existing rows."""
    if only_new:
        rows = find_new_rows(
            rows, read_table_or_empty(rows.sparkSession, path, rows.schema)
        )
    _write_partitioned(rows, path, by, "append")


def replace_days(
    rows: DataFrame,
    path: str,
    by: str,
    days: Collection[DateLike | None],
    gather: bool = True,
) -> None:
    """Overwrite the given day partitions with ``rows`` in a single write.

    Listed partitions with no incoming rows are truncated. Other partitions are unchanged. Pass
    ``gather=False`` to skip the shuffle when the rows are already clustered by day.
    """
    spark = rows.sparkSession
    target_days = {None if day is None else to_iso_date(day) for day in days}
    existing_target_days = target_days.intersection(
        list_partition_days(spark, path, by)
    )
    write_fn = _write_partitioned if gather else write_unsorted
    write_fn(rows, path, by, "overwrite")
    if existing_target_days:
        empty_df = create_empty_df(spark, rows.drop(by).schema)
        for day in existing_target_days.difference(distinct_days(rows, by)):
            overwrite_table(empty_df, partition_path(path, by, day))

"""Readers for the Parquet tables of the lake."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stafflake import files
from stafflake.days import DateLike, to_iso_date
from stafflake.errors import MissingDataError
from stafflake.frames import distinct_days, create_empty_df
from stafflake.functions.dates import is_in_days
from stafflake.schemas import INGESTION_DAY, TEXT, quoted, record
from stafflake.session import scoped_settings

# The directory name Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_path(path: str, column: str, day: DateLike | None) -> str:
    """Return the path of a date partition, or of the null partition if ``day`` is None."""
    return f"{path}/{column}={NULL_PARTITION if day is None else to_iso_date(day)}"


def list_partition_days(
    spark: SparkSession, path: str, column: str
) -> list[str | None]:
    """List a table's partition dates from its directory names, without reading any rows."""
    names = files.list_names(spark, path, f"{column}=")
    return [None if name == NULL_PARTITION else name for name in names]


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_paths: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table, restoring partition columns to their declared types and positions.

    If ``partition_paths`` is given, only those partitions are listed and read.
    """
    reader = spark.read.schema(schema)
    if partition_paths is not None:
        if not partition_paths:
            return create_empty_df(spark, schema)
        reader = reader.option("basePath", path)
    # By default, partition discovery runs one mostly idle task per partition directory.
    parallelism = str(spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    with scoped_settings(spark, settings):
        return reader.parquet(*(partition_paths or [path])).select(
            *map(quoted, schema.names)
        )


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a full table, or return an empty DataFrame if it does not exist."""
    if files.exists(spark, path):
        return read_table(spark, path, schema)
    return create_empty_df(spark, schema)


def extend_schema_from_files(
    spark: SparkSession, path: str, declared_schema: StructType, merge: bool = False
) -> StructType:
    """Extend a declared schema with the extra source columns found in the files.

    Declared columns keep their positions but use the stored types, since some loaders write
    numbers as strings. The schema is inferred from a single file unless ``merge`` is set.
    """
    stored_fields = {
        field.name: field
        for field in spark.read.parquet(path, mergeSchema=merge).schema
    }
    stored_fields.pop(INGESTION_DAY, None)
    declared_fields = [
        stored_fields.pop(field.name, field) for field in declared_schema
    ]
    return record(*declared_fields, *stored_fields.values())


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a directory holds a completed write rather than a failed or killed one."""
    names = files.list_names(spark, path)
    return bool(names) and "_temporary" not in names


def read_snapshots(
    spark: SparkSession,
    path: str,
    days: Collection[DateLike],
    schema: StructType,
    keep_extra: bool = False,
) -> DataFrame:
    """Read the given ingestion days in a single scan, skipping any that are missing.

    For a table partitioned by day, only the requested partitions are listed, and any extra columns
    come from the latest one. An unpartitioned table is filtered on the day column instead.
    """
    if _is_unpartitioned(spark, path):
        schema = extend_schema_from_files(spark, path, schema) if keep_extra else schema
        return read_table(spark, path, schema).filter(is_in_days(INGESTION_DAY, days))
    requested_paths = sorted({partition_path(path, INGESTION_DAY, day) for day in days})
    complete_paths = [
        day_path for day_path in requested_paths if is_write_complete(spark, day_path)
    ]
    if complete_paths and keep_extra:
        schema = extend_schema_from_files(spark, complete_paths[-1], schema)
    return read_table(spark, path, schema, complete_paths)


def read_snapshot(
    spark: SparkSession,
    path: str,
    day: DateLike,
    schema: StructType,
    keep_extra: bool = False,
) -> DataFrame:
    """Read one ingestion day, raising ``MissingDataError`` if it was never ingested.

    A completely written partition is a valid snapshot even if it has no rows.
    """
    day = to_iso_date(day)
    snapshot_df = read_snapshots(spark, path, [day], schema, keep_extra)
    if (
        not is_write_complete(spark, partition_path(path, INGESTION_DAY, day))
        and snapshot_df.isEmpty()
    ):
        raise MissingDataError(f"{path} has no ingestion day {day}")
    return snapshot_df


def list_snapshot_days(spark: SparkSession, path: str) -> list[str]:
    """List a table's available ingestion days in ascending order."""
    if _is_unpartitioned(spark, path):
        return distinct_days(
            read_table(spark, path, record(dt_ingestao=TEXT)), INGESTION_DAY
        )
    days = list_partition_days(spark, path, INGESTION_DAY)
    return [
        day
        for day in days
        if is_write_complete(spark, partition_path(path, INGESTION_DAY, day))
    ]


def _is_unpartitioned(spark: SparkSession, path: str) -> bool:
    entries = [
        name
        for name in files.list_names(spark, path)
        if not name.startswith(("_", "."))
    ]
    return bool(entries) and not any(
        name.startswith(f"{INGESTION_DAY}=") for name in entries
    )

"""Helpers to create, repartition and materialize DataFrames without changing their rows."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stafflake import files
from stafflake.session import scoped_settings, unique_work_dir

Materializer = Callable[[DataFrame], DataFrame]

# By default, shuffle files are retained until their plan is garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, such as parameters or metrics."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared work directory and read it back.

    This truncates lineage and tolerates executor loss. Unlike a checkpoint, it also gives the
    planner accurate size statistics for choosing join strategies in iterative jobs.
    """
    return _materialize(rows, unique_work_dir(rows.sparkSession, "step"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose tables are deleted when the context exits.

    Each table's shuffle files are cleaned up as soon as the table is written.
    """

    def materialize_temp(rows: DataFrame) -> DataFrame:
        with scoped_settings(spark, _SHUFFLE_CLEANUP_CONF):
            return _materialize(rows, f"{temp_dir}/{uuid.uuid4().hex}")

    with files.temporary_folder(spark) as temp_dir:
        yield materialize_temp


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the DataFrame has fewer partitions.

    Use this for rows that are expensive to process, such as whole documents. Compressed text
    yields few input splits, which would otherwise leave cores idle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def distinct_days(rows: DataFrame, column: str) -> list[str | None]:
    """Collect a column's distinct dates as ``YYYY-MM-DD`` strings, ascending with nulls first.

    The result size is bounded by the number of calendar dates, regardless of the row count.
    """
    date_rows = (
        rows.select(column).distinct().select(F.col(column).cast("string")).collect()
    )
    return sorted((day for (day,) in date_rows), key=lambda day: day or "")

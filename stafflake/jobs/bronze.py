"""Ingest raw source data into bronze as one snapshot per table and ingestion date."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stafflake.days import DateLike, as_date
from stafflake.errors import InvalidExportError
from stafflake.frames import distinct_days, materialize
from stafflake.functions.dates import is_in_days
from stafflake.labels import EMPLOYEES_TABLE, MOVEMENTS_TABLE
from stafflake.lake import Lake
from stafflake.schemas import (
    BRONZE_EMPLOYEES,
    BRONZE_MOVEMENTS,
    INGESTION_DAY,
    REJECTED_FILES,
    REJECTED_RESPONSES,
)
from stafflake.sinks.parquet import replace_days, write_snapshot, write_snapshots
from stafflake.sources.csv_exports import decode_export
from stafflake.sources.json_feed import Feed
from stafflake.sources.parquet import read_table_or_empty

_REJECTED_RESPONSES_TABLE = ("quarantine", "responses")
_REJECTED_FILES_TABLE = ("quarantine", "employee_files")


@dataclass(frozen=True)
class Sources:
    """Lazy source readers, each called only when its source is needed."""

    employees: Callable[[], DataFrame]
    movements: Callable[[], Feed]


def ingest_employees(
    lake: Lake, records: DataFrame, day: DateLike | None = None
) -> None:
    """Write an employee export as the bronze snapshot for ``day`` (default: today)."""
    write_snapshot(records, lake.bronze_employees, as_date(day))


def ingest_exports_by_header(
    lake: Lake, files_df: DataFrame, strict: bool = False
) -> None:
    """Ingest archived CSV files by column name in one pass, partitioned by ``dt_ingestao``.

    Only partitions present in the input are overwritten. Files with invalid headers are recorded
    in quarantine. In strict mode, their partitions are skipped and the job fails after writing
    the others.
    """
    export = decode_export(files_df)
    rejected_df = materialize(export.rejected)
    failed_days = distinct_days(rejected_df, INGESTION_DAY) if strict else []
    days = distinct_days(files_df, INGESTION_DAY)
    replace_days(rejected_df, lake.path(*_REJECTED_FILES_TABLE), INGESTION_DAY, days)
    records = export.records.filter(~is_in_days(INGESTION_DAY, failed_days))
    replace_days(
        records, lake.bronze_employees, INGESTION_DAY, set(days).difference(failed_days)
    )
    if failed_days:
        raise InvalidExportError(
            f"these days have a file with a wrong header: {', '.join(failed_days)}"
        )


def ingest_movements(
    lake: Lake, feed: Feed, day: DateLike | None = None, strict: bool = False
) -> None:
    """Write a feed's events as the bronze snapshot for ``day`` and quarantine rejected responses.

    In strict mode, a rejected response instead fails the job before anything is written.
    """
    day = as_date(day)
    if strict:
        feed.require_complete()
    if feed.rejected is not None:
        write_snapshot(feed.rejected, lake.path(*_REJECTED_RESPONSES_TABLE), day)
    write_snapshot(feed.events, lake.bronze_movements, day)


def ingest_to_bronze(
    lake: Lake, sources: Sources, day: DateLike | None = None, strict: bool = False
) -> None:
    """Ingest movements, then employees, for ``day`` (default: today); stop at the first failure."""
    day = as_date(day)
    ingest_movements(lake, sources.movements(), day, strict)
    ingest_employees(lake, sources.employees(), day)


def import_snapshots(lake: Lake, employees: DataFrame, movements: DataFrame) -> None:
    """Import externally ingested snapshots into bronze, casting employee ids to string."""
    write_snapshots(movements, lake.bronze_movements)
    write_snapshots(
        employees.withColumn("id", F.col("id").cast("string")), lake.bronze_employees
    )


def read_rejected_responses(lake: Lake) -> DataFrame:
    """Read the quarantined responses, with their outcome and ingestion date."""
    return read_table_or_empty(
        lake.spark, lake.path(*_REJECTED_RESPONSES_TABLE), REJECTED_RESPONSES
    )


def read_rejected_files(lake: Lake) -> DataFrame:
    """Read the quarantined export files, with their missing and duplicate columns."""
    return read_table_or_empty(
        lake.spark, lake.path(*_REJECTED_FILES_TABLE), REJECTED_FILES
    )


def summarize_bronze_partitions(lake: Lake) -> DataFrame:
    """Count total rows and null-id rows per bronze table and ingestion date."""

    def count_rows(
        table_name: str, path: str, schema: StructType, id_column: str
    ) -> DataFrame:
        bronze_df = read_table_or_empty(lake.spark, path, schema)
        return bronze_df.groupBy(
            F.lit(table_name).alias("table_name"), INGESTION_DAY
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(id_column)).alias("null_id_rows"),
        )

    return count_rows(
        EMPLOYEES_TABLE, lake.bronze_employees, BRONZE_EMPLOYEES, "id"
    ).unionByName(
        count_rows(
            MOVEMENTS_TABLE, lake.bronze_movements, BRONZE_MOVEMENTS, "colaborador_id"
        )
    )

"""Source monitoring tables: quarantined rows, and sketches of the employees with events."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from stafflake.days import DateLike
from stafflake.labels import EMPLOYEES_TABLE, MOVEMENTS_TABLE
from stafflake.lake import Lake
from stafflake.plans import activity, quality
from stafflake.schemas import INGESTION_DAY
from stafflake.sinks.parquet import replace_days
from stafflake.sources.parquet import read_table_or_empty


def _overwrite_day_partitions(
    df: DataFrame, path: str, days: Collection[DateLike]
) -> DataFrame:
    replace_days(df, path, INGESTION_DAY, days)
    return read_table_or_empty(df.sparkSession, path, df.schema)


def quarantine_employees(lake: Lake, days: Collection[DateLike]) -> DataFrame:
    """Overwrite the employee quarantine partitions for the given days; return the full table."""
    invalid_df = quality.invalid_employees(lake.raw_employees_on(days))
    return _overwrite_day_partitions(
        invalid_df, lake.path("quarantine", EMPLOYEES_TABLE), days
    )


def quarantine_movements(lake: Lake, days: Collection[DateLike]) -> DataFrame:
    """Overwrite the event quarantine partitions for the given days; return the full table."""
    invalid_df = quality.invalid_movements(lake.raw_movements_on(days))
    return _overwrite_day_partitions(
        invalid_df, lake.path("quarantine", MOVEMENTS_TABLE), days
    )


def update_mover_sketches(lake: Lake, days: Collection[DateLike]) -> DataFrame:
    """Overwrite the given day partitions using ``build_mover_sketches``; return the full table.

    Adding a day processes only that day's rows, since reports merge the stored sketches.
    """
    sketches = activity.build_mover_sketches(lake.raw_movements_on(days))
    return _overwrite_day_partitions(sketches, lake.path("summaries", "movers"), days)

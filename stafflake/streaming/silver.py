"""Streaming jobs that clean bronze rows. They keep no state other than their target tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stafflake.frames import distinct_days
from stafflake.labels import EMPLOYEES_TABLE, MOVEMENTS_TABLE
from stafflake.lake import Lake
from stafflake.plans.history import select_employee_upserts
from stafflake.plans.silver import normalise_employees, normalise_movements
from stafflake.schemas import EVENT_DATE, SILVER_EMPLOYEES
from stafflake.streaming.runtime import for_each_batch
from stafflake.tables.keyed import KeyedTable


def clean_movements(
    lake: Lake, bronze_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's new events to silver, reading only the affected date partitions."""

    def write_batch(events_df: DataFrame, _batch_id: int) -> None:
        lake.silver_movements.append_new(
            events_df, distinct_days(events_df, EVENT_DATE)
        )

    checkpoint_path = lake.path("progress", "silver", MOVEMENTS_TABLE)
    return for_each_batch(
        normalise_movements(bronze_df), write_batch, checkpoint_path, every
    )


def get_latest_employees_table(lake: Lake) -> KeyedTable:
    """Return the table maintained by ``upsert_employees``."""
    return KeyedTable(
        lake.spark, lake.path("live", EMPLOYEES_TABLE), SILVER_EMPLOYEES, ["id"]
    )


def upsert_employees(
    lake: Lake, bronze_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each employee's latest record. Exports may span batches and arrive out of order."""
    table = get_latest_employees_table(lake)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            select_employee_upserts(table.read(among=batch_df), batch_df), batch_id
        )

    checkpoint_path = lake.path("progress", "live", EMPLOYEES_TABLE)
    return for_each_batch(
        normalise_employees(bronze_df), write_batch, checkpoint_path, every
    )

"""Incremental updates to the fact table and weekly counts from a stream of bronze events.

Events are deduplicated using streaming state. Each micro-batch aggregates only its new events and
merges the results into the matching stored rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stafflake.days import DateLike
from stafflake.frames import create_empty_df
from stafflake.functions.events import details_digest
from stafflake.functions.numbers import count_or_zero
from stafflake.lake import Lake
from stafflake.operators.joins import attach, join_by_id, semi_join
from stafflake.plans.activity import (
    weekly_activity_by_department,
    weekly_activity_by_id,
)
from stafflake.plans.fact import employee_profiles, event_aggregates, with_metrics
from stafflake.plans.silver import normalise_movements
from stafflake.schemas import (
    BOOLEAN,
    DATE,
    EVENT_DATE,
    FACT,
    LONG,
    SILVER_MOVEMENTS,
    TEXT,
    record,
)
from stafflake.sinks.parquet import materialize_table
from stafflake.streaming.runtime import deduplicate_stream, for_each_summary
from stafflake.tables.keyed import KeyedTable

# The fact columns, plus the inputs needed to recompute a row when an event arrives.
_PROFILE_SCHEMA = record(
    *FACT, data_de_admissao=DATE, last_event=DATE, event_count=LONG, terminated=BOOLEAN
)
_ACTIVITY_KEY_SCHEMA = record(week_start=DATE, area=TEXT)
_ACTIVITY_COUNTS_SCHEMA = record(event_count=LONG, hires=LONG, terminations=LONG)

_FACT_TABLE = ("live", "fato_colaborador")
_ACTIVITY_TABLE = ("live", "department_activity")


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate events, replacing their potentially large details with a digest."""
    return deduplicate_stream(events_df.withColumn("detalhes", details_digest()))


def _get_profiles_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake.spark, lake.path(*_FACT_TABLE), _PROFILE_SCHEMA, ["id"])


def _get_activity_table(lake: Lake) -> KeyedTable:
    return KeyedTable(
        lake.spark,
        lake.path(*_ACTIVITY_TABLE),
        record(*_ACTIVITY_KEY_SCHEMA, *_ACTIVITY_COUNTS_SCHEMA),
        _ACTIVITY_KEY_SCHEMA.names,
    )


def maintain_fact(
    lake: Lake,
    employees_df: DataFrame,
    bronze_df: DataFrame,
    as_of: DateLike,
    every: str | None = None,
) -> StreamingQuery:
    """Update the fact table for a fixed set of employees after each micro-batch of events.

    On the first run, the table is seeded with the employees and no events.
    """
    table = _get_profiles_table(lake)
    table.seed(
        employee_profiles(
            employees_df, create_empty_df(lake.spark, SILVER_MOVEMENTS), as_of
        )
    )

    def aggregate_events(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy("id").agg(F.struct(*event_aggregates()).alias("new"))

    def write_batch(increments_df: DataFrame, batch_id: int) -> None:
        measures = {
            "last_event": F.greatest("last_event", "new.last_event"),
            "event_count": count_or_zero("event_count") + F.col("new.event_count"),
            "terminated": F.greatest("terminated", "new.terminated"),
        }
        updated_df = join_by_id(
            table.read(among=increments_df), increments_df, "inner"
        ).withColumns(measures)
        table.upsert(with_metrics(updated_df, as_of), batch_id)

    events_df = _deduplicate_events(normalise_movements(bronze_df))
    return for_each_summary(
        events_df,
        aggregate_events,
        write_batch,
        lake.path("progress", *_FACT_TABLE),
        every,
    )


def read_live_fact(lake: Lake, as_of: DateLike | None = None) -> DataFrame:
    """Read the fact table written by ``maintain_fact``.

    Risk rises over time even without new events. Pass ``as_of`` to recompute it for that date.
    """
    profiles_df = _get_profiles_table(lake).read()
    return (profiles_df if as_of is None else with_metrics(profiles_df, as_of)).select(
        *FACT.names
    )


def maintain_department_activity(
    lake: Lake, employees_df: DataFrame, bronze_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update weekly event counts per department after each micro-batch, including past weeks."""
    table = _get_activity_table(lake)
    checkpoint_path = lake.path("progress", *_ACTIVITY_TABLE)

    def write_batch(activity_by_id_df: DataFrame, batch_id: int) -> None:
        affected_employees_df = semi_join(employees_df, activity_by_id_df, ["id"])
        increments_df = materialize_table(
            weekly_activity_by_department(affected_employees_df, activity_by_id_df),
            f"{checkpoint_path}/weeks",
        )
        stored_df = table.read(among=increments_df).select(
            *_ACTIVITY_KEY_SCHEMA.names,
            F.struct(*_ACTIVITY_COUNTS_SCHEMA.names).alias("old"),
        )
        totals = {
            name: F.col(name) + count_or_zero(f"old.{name}")
            for name in _ACTIVITY_COUNTS_SCHEMA.names
        }
        table.upsert(
            attach(increments_df, stored_df, _ACTIVITY_KEY_SCHEMA.names).withColumns(
                totals
            ),
            batch_id,
        )

    events_df = _deduplicate_events(
        normalise_movements(bronze_df).filter(F.isnotnull(EVENT_DATE))
    )
    return for_each_summary(
        events_df, weekly_activity_by_id, write_batch, checkpoint_path, every
    )


def read_department_activity(lake: Lake) -> DataFrame:
    """Read the weekly counts written by ``maintain_department_activity``."""
    return _get_activity_table(lake).read()

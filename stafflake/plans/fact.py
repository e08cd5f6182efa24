"""The gold fact table: one row per employee with last movement, movement count, status and risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stafflake.days import DateLike
from stafflake.functions import metrics
from stafflake.functions.dates import days_since
from stafflake.functions.events import is_event_type
from stafflake.functions.numbers import count_or_zero
from stafflake.labels import ACTIVE, TERMINATION
from stafflake.operators.joins import join_by_id
from stafflake.schemas import (
    EVENT_DATE,
    FACT,
    HIRE_DATE,
    INGESTION_DAY,
    LAST_MOVEMENT,
    MOVEMENT_COUNT,
    RISK,
    STATUS,
)


def event_aggregates() -> list[Column]:
    """Return the per-id event aggregates that the fact table requires."""
    return [
        F.max(EVENT_DATE).alias("last_event"),
        F.count("*").alias("event_count"),
        F.bool_or(is_event_type(TERMINATION)).alias("terminated"),
    ]


def with_metrics(
    profiles: DataFrame, as_of: DateLike | Column | None = None
) -> DataFrame:
    """Add the derived fact columns to employee rows that have the ``event_aggregates`` columns."""
    last_movement = metrics.last_movement_or_hire(F.col("last_event"), F.col(HIRE_DATE))
    movement_count = count_or_zero("event_count")
    status = metrics.employment_status(F.col("terminated"))
    return profiles.withColumns(
        {
            LAST_MOVEMENT: last_movement,
            MOVEMENT_COUNT: movement_count,
            "logins_simulados": metrics.login_estimate(F.col("idade")),
            STATUS: status,
            RISK: metrics.attrition_risk(
                status, metrics.years_in_role(last_movement, as_of), movement_count
            ),
        }
    )


def employee_profiles(
    employees: DataFrame,
    movements: DataFrame,
    as_of: DateLike | None = None,
    *extra_aggregates: Column
) -> DataFrame:
    """Build the fact table, keeping all input columns and adding any extra event aggregates.

    Events are aggregated to one row per id, mostly before the shuffle, and then joined to the
    employees. They are therefore scanned once, and a widely shared id cannot skew the join.
    """
    summary = movements.groupBy("id").agg(*event_aggregates(), *extra_aggregates)
    return with_metrics(join_by_id(employees, summary), as_of)


def employee_fact(
    employees: DataFrame, movements: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Build the fact table from silver. Every row of ``movements`` counts as an event.

    ``as_of``, today by default, is the date up to which time in role is measured. It does not
    filter events: future events count, and any termination is final even if a rehire follows.
    """
    return employee_profiles(employees, movements, as_of).select(*FACT.names)


def fact_by_day(employees_by_day: DataFrame, movements_by_day: DataFrame) -> DataFrame:
    """Build the fact table for every ingestion day, using that day's rows and as of that day."""
    summary = movements_by_day.groupBy("id", INGESTION_DAY).agg(*event_aggregates())
    joined = join_by_id(employees_by_day, summary, within=[INGESTION_DAY])
    return with_metrics(joined, F.col(INGESTION_DAY)).select(INGESTION_DAY, *FACT.names)


def duplicate_event_impact(
    employees: DataFrame, stored_movements: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Return each employee's movement count and risk before and after deduplicating events."""
    distinct_events = stored_movements.groupBy(*stored_movements.columns).agg(
        F.count("*").alias("copies")
    )
    profiles = employee_profiles(
        employees, distinct_events, as_of, F.sum("copies").alias("stored_rows")
    )
    raw_count = count_or_zero("stored_rows")
    years_in_role = metrics.years_in_role(F.col(LAST_MOVEMENT), as_of)
    return profiles.select(
        "id",
        raw_count.alias(MOVEMENT_COUNT),
        metrics.attrition_risk(F.col(STATUS), years_in_role, raw_count).alias(RISK),
        F.col(MOVEMENT_COUNT).alias("distinct_movements"),
        F.col(RISK).alias("distinct_risk"),
    )


def is_active() -> Column:
    """Return a predicate that matches the fact rows of active employees."""
    return F.col(STATUS) == ACTIVE


def active_in_role(fact: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Filter to active employees with a non-null last movement date and add ``days_in_role``."""
    active_employees = fact.filter(is_active() & F.isnotnull(LAST_MOVEMENT))
    return active_employees.withColumn("days_in_role", days_since(LAST_MOVEMENT, as_of))

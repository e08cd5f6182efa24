"""Consistency checks within the employee export and between the export and the career events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stafflake.days import DateLike
from stafflake.frames import materialize
from stafflake.functions.dates import date_or_today
from stafflake.functions.events import is_event_type
from stafflake.functions.metrics import is_unknown
from stafflake.functions.text import spelling_key
from stafflake.labels import HIRE, TERMINATION
from stafflake.operators.aggregates import with_group_aggregates
from stafflake.operators.graphs import connected_components
from stafflake.operators.joins import join_by_id
from stafflake.operators.rows import (
    filter_event_type,
    explode_records,
    require_not_null,
)
from stafflake.operators.similarity import find_one_edit_edges
from stafflake.plans.careers import employee_state_from_events
from stafflake.plans.fact import event_aggregates
from stafflake.plans.silver import parse_id
from stafflake.schemas import EVENT_DATE, HIRE_DATE, INGESTION_DAY

# Maps each field present in both sources to the flag column that marks it as filled from events.
_FILL_FLAG_BY_FIELD = {
    HIRE_DATE: "date_filled",
    "cargo": "cargo_filled",
    "area": "area_filled",
}


def _is_missing(field: str) -> Column:
    return F.isnull(field) if field == HIRE_DATE else is_unknown(field)


def orphan_movements(
    employees: DataFrame, movements: DataFrame, bronze_employees: DataFrame
) -> DataFrame:
    """Summarise events per id missing from ``employees``, with the last export that listed it."""
    summary = movements.groupBy("id").agg(
        F.min(EVENT_DATE).alias("first_date"), *event_aggregates()
    )
    last_listed = (
        F.max(date_or_today(F.col(INGESTION_DAY))).cast("string").alias("last_listed")
    )
    last_exports = bronze_employees.groupBy(parse_id(bronze_employees).alias("id")).agg(
        last_listed
    )
    # An anti join would be pushed below the aggregation, where shared ids still skew the data.
    employee_ids = employees.select("id", F.lit(True).alias("is_employee"))
    orphans = join_by_id(summary, employee_ids).filter(F.isnull("is_employee"))
    return join_by_id(orphans, last_exports).select(
        *("id", "event_count", "first_date"),
        F.col("last_event").alias("last_date"),
        *("terminated", "last_listed"),
    )


def terminated_but_working(
    employees: DataFrame, movements: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Find employees marked as terminated who were rehired or whose termination is future-dated."""
    event_date = F.col(EVENT_DATE)
    is_past = event_date <= date_or_today(as_of)
    status_events = filter_event_type(movements, HIRE, TERMINATION)
    dates = status_events.groupBy("id").agg(
        F.max(F.when(is_event_type(HIRE) & is_past, event_date)).alias("last_hire"),
        F.max(F.when(is_event_type(TERMINATION) & is_past, event_date)).alias(
            "last_termination"
        ),
        F.min(F.when(is_event_type(TERMINATION) & ~is_past, event_date)).alias(
            "next_termination"
        ),
    )
    situation = F.when(F.col("last_hire") > F.col("last_termination"), "rehired").when(
        F.isnull("last_termination") & F.isnotnull("next_termination"), "serving_notice"
    )
    still_employed = join_by_id(
        dates.filter(situation.isNotNull()), employees.select("id"), "inner"
    )
    return still_employed.select("id", situation.alias("situation"), *dates.columns[1:])


def fill_gaps_from_movements(
    employees: DataFrame, movements: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Fill missing hire dates, roles and departments from the events, and flag what was filled."""
    values, flags = [], []
    for field, flag in _FILL_FLAG_BY_FIELD.items():
        value = F.coalesce(F.when(_is_missing(field), F.col("events")[field]), field)
        values.append(value.alias(field))
        flags.append((~value.eqNullSafe(F.col(field))).alias(flag))
    joined = join_by_id(employees, employee_state_from_events(movements, as_of))
    return joined.select("id", *values, *flags)


def snapshot_event_conflicts(
    employees: DataFrame, movements: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """List the hire dates, roles and departments that differ between the export and the events."""
    value_pairs = explode_records(
        {
            "field_name": field,
            "snapshot_value": F.when(~_is_missing(field), F.col(field).cast("string")),
            "event_value": F.col("events")[field].cast("string"),
        }
        for field in _FILL_FLAG_BY_FIELD
    )
    joined = join_by_id(
        employees, employee_state_from_events(movements, as_of), "inner"
    )
    return joined.select("id", value_pairs).filter(
        F.col("snapshot_value") != F.col("event_value")
    )


def label_variants(employees: DataFrame) -> DataFrame:
    """Map each spelling of a role or department to its most frequent variant."""
    labels = explode_records(
        {"field_name": field, "spelling": F.col(field)} for field in ("cargo", "area")
    )
    spellings = (
        employees.select(labels)
        .groupBy("field_name", "spelling")
        .agg(F.count("*").alias("employees"))
    )
    keyed = materialize(spellings.withColumn("key", spelling_key(F.col("spelling"))))
    most_frequent = F.min_by("spelling", F.struct(-F.col("employees"), "spelling"))
    return with_group_aggregates(
        keyed,
        ["field_name", "key"],
        preferred=most_frequent,
        variant_count=F.count("*"),
    ).drop("key")


def duplicate_person_clusters(employees: DataFrame) -> DataFrame:
    """Cluster ids with the same age and hire date whose lowercased names are within one edit."""
    blocking_keys = ["idade", HIRE_DATE]
    comparable = require_not_null(employees, blocking_keys).filter(F.col("nome") != "")
    candidates = comparable.select("id", *blocking_keys, F.lower("nome").alias("text"))
    members = connected_components(
        find_one_edit_edges(candidates, blocking_keys)
    ).selectExpr("node AS id", "component AS cluster_id")
    return with_group_aggregates(members, ["cluster_id"], cluster_size=F.count("*"))

"""Data quality reports: invalid bronze rows, column profiles, reconciliation and gold checks."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stafflake.days import DateLike
from stafflake.frames import materialize
from stafflake.functions.dates import date_or_today
from stafflake.functions.events import get_detail, has_known_type
from stafflake.functions.metrics import is_plausible_age, is_unknown
from stafflake.functions.numbers import count_or_zero, sum_if
from stafflake.functions.parsing import parse_date, to_int
from stafflake.functions.text import is_blank, concat_matching_names
from stafflake.labels import EMPLOYEES_TABLE, EXPECTED_DETAILS, MOVEMENTS_TABLE
from stafflake.operators.rows import all_not_null, filter_event_type, explode_records
from stafflake.operators.skew import HotKeys
from stafflake.plans import silver
from stafflake.schemas import (
    DETAILS,
    EMPLOYEE_SOURCE,
    EVENT_DATE,
    EVENT_TYPE,
    HIRE_DATE,
    INGESTION_DAY,
    LAST_MOVEMENT,
)
from stafflake.session import small_splits


def _filter_and_tag_invalid_rows(
    df: DataFrame,
    failure_conditions: dict[str, Column],
    required_columns: Sequence[str],
) -> DataFrame:
    return df.filter(reduce(or_, failure_conditions.values())).withColumns(
        {
            "faults": concat_matching_names(failure_conditions),
            "incomplete": ~all_not_null(required_columns),
        }
    )


def invalid_employees(bronze_df: DataFrame) -> DataFrame:
    """Return the bronze rows that cleaning drops, blanks or deduplicates, with their failed checks.

    String ids are parsed the same way as in cleaning, so only they can be flagged as ``bad_id``.
    Rows with a null id or a hot key are distributed across tasks to avoid skew.
    """
    keys = ["_id", INGESTION_DAY]
    parsed_df = bronze_df.withColumn("_id", silver.parse_id(bronze_df))
    key_counts = materialize(parsed_df.groupBy(*keys).count())
    duplicate_keys = key_counts.filter(F.isnotnull("_id") & (F.col("count") > 1))
    duplicate_counts = duplicate_keys.withColumnRenamed("count", "_copies")
    failure_conditions = {
        "missing_id": F.isnull("id"),
        "bad_id": F.isnotnull("id") & F.isnull("_id"),
        "missing_name": F.isnull("nome"),
        "blank_name": is_blank(F.col("nome")),
        "bad_age": F.isnotnull("idade") & to_int(F.col("idade")).isNull(),
        "bad_hire_date": F.isnotnull(HIRE_DATE) & parse_date(F.col(HIRE_DATE)).isNull(),
        "repeated_id": F.isnotnull("_copies"),
    }
    joined_df = HotKeys.from_counts(key_counts, keys).join(
        parsed_df, duplicate_counts, by=EMPLOYEE_SOURCE.names
    )
    return _filter_and_tag_invalid_rows(
        joined_df, failure_conditions, silver.REQUIRED_EMPLOYEE_COLUMNS
    ).drop("_id", "_copies")


def invalid_movements(bronze_df: DataFrame) -> DataFrame:
    """Return invalid bronze events with their failed checks, whether or not cleaning drops them."""
    parsed_date = parse_date(F.col(EVENT_DATE))
    failure_conditions = {
        "missing_id": F.isnull("colaborador_id"),
        "missing_date": F.isnull(EVENT_DATE),
        "bad_date": F.isnotnull(EVENT_DATE) & parsed_date.isNull(),
        "future_date": parsed_date > date_or_today(F.col(INGESTION_DAY)),
        "unknown_type": ~has_known_type(),
    }
    return _filter_and_tag_invalid_rows(
        bronze_df, failure_conditions, silver.REQUIRED_MOVEMENT_COLUMNS
    )


def _reconcile_row_counts(
    table_name: str,
    bronze_df: DataFrame,
    silver_df: DataFrame,
    required_columns: Sequence[str],
    date_column: str,
) -> DataFrame:
    bronze_counts = bronze_df.groupBy(INGESTION_DAY).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~all_not_null(required_columns)).alias("incomplete_rows"),
    )
    silver_counts = silver_df.groupBy(INGESTION_DAY).agg(
        F.count("*").alias("kept"), F.count_if(F.isnull(date_column)).alias("undated")
    )
    with small_splits(bronze_df.sparkSession):
        silver_counts = materialize(silver_counts)
    complete_count = F.col("bronze_rows") - F.col("incomplete_rows")
    return bronze_counts.join(silver_counts, INGESTION_DAY, "left").select(
        F.lit(table_name).alias("table_name"),
        *bronze_counts.columns,
        (complete_count - count_or_zero("kept")).alias("duplicate_rows"),
        count_or_zero("kept").alias("silver_rows"),
        count_or_zero("undated").alias("undated_rows"),
    )


def layer_reconciliation(
    bronze_employees: DataFrame, bronze_movements: DataFrame
) -> DataFrame:
    """Reconcile each ingestion day's bronze row count into incomplete, duplicate and silver rows."""
    employees = silver.clean_employees_by_day(bronze_employees)
    movements = silver.clean_movements_by_day(bronze_movements)
    return _reconcile_row_counts(
        EMPLOYEES_TABLE,
        bronze_employees,
        employees,
        silver.REQUIRED_EMPLOYEE_COLUMNS,
        HIRE_DATE,
    ).unionByName(
        _reconcile_row_counts(
            MOVEMENTS_TABLE,
            bronze_movements,
            movements,
            silver.REQUIRED_MOVEMENT_COLUMNS,
            EVENT_DATE,
        )
    )


def _profile_columns(
    table_name: str, bronze_df: DataFrame, columns: list[str]
) -> DataFrame:
    unpivot_expr = F.posexplode(
        F.array(*(F.col(name).cast("string") for name in columns))
    )
    value = F.col("value")
    value_counts = (
        bronze_df.select(INGESTION_DAY, unpivot_expr.alias("place", "value"))
        .groupBy(INGESTION_DAY, "place", value)
        .count()
    )
    column_name = F.get(F.lit(columns), "place").alias("column_name")
    return value_counts.groupBy(
        F.lit(table_name).alias("table_name"), INGESTION_DAY, column_name
    ).agg(
        F.sum("count").alias("row_count"),
        sum_if(value.isNull(), "count").alias("null_count"),
        sum_if(is_blank(value), "count").alias("blank_count"),
        sum_if(~is_blank(value) & (F.trim(value) != value), "count").alias(
            "padded_count"
        ),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )


def bronze_column_profile(
    bronze_employees: DataFrame, bronze_movements: DataFrame
) -> DataFrame:
    """Count null, blank, padded and distinct values per table, ingestion day and column.

    Values are pre-aggregated before the shuffle, so each distinct value is checked only once.
    """
    detail_columns = [f"detalhes.{name}" for name in DETAILS.names]
    movement_columns = ["colaborador_id", EVENT_TYPE, EVENT_DATE, *detail_columns]
    return _profile_columns(
        EMPLOYEES_TABLE, bronze_employees, EMPLOYEE_SOURCE.names
    ).unionByName(_profile_columns(MOVEMENTS_TABLE, bronze_movements, movement_columns))


def movement_details_conformance(movements: DataFrame) -> DataFrame:
    """Count events with a missing or unexpected detail field, per event type and field."""
    counts_by_type = (
        filter_event_type(movements, *EXPECTED_DETAILS)
        .groupBy(EVENT_TYPE)
        .agg(
            F.count("*").alias("events"),
            *(F.count(get_detail(name)).alias(name) for name in DETAILS.names),
        )
    )
    field_records = explode_records(
        {
            "field_name": name,
            "expected": F.col(EVENT_TYPE).isin(
                [
                    event_type
                    for event_type, expected_fields in EXPECTED_DETAILS.items()
                    if name in expected_fields
                ]
            ),
            "event_count": F.col("events"),
            "filled_count": F.col(name),
        }
        for name in DETAILS.names
    )
    filled_count = F.col("filled_count")
    violations = F.when(
        F.col("expected"), F.col("event_count") - filled_count
    ).otherwise(filled_count)
    return counts_by_type.select(EVENT_TYPE, field_records).withColumn(
        "violations", violations
    )


def fact_checks(
    fact: DataFrame, as_of: DateLike | None = None, tolerance: float = 0.02
) -> DataFrame:
    """Count failing fact rows per check. A check passes at a failure rate up to ``tolerance``."""
    failure_conditions = {
        "empty_name": F.col("nome") == "",
        "unknown_role": is_unknown("cargo"),
        "unknown_department": is_unknown("area"),
        "missing_age": F.isnull("idade"),
        "implausible_age": ~is_plausible_age(F.col("idade")),
        "missing_date": F.isnull(LAST_MOVEMENT),
        "future_date": F.col(LAST_MOVEMENT) > date_or_today(as_of),
    }
    counts = fact.agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    check_records = explode_records(
        {"check_name": name, "failing_rows": F.col(name), "total_rows": F.col("rows")}
        for name in failure_conditions
    )
    failure_rate = F.coalesce(F.try_divide("failing_rows", "total_rows"), F.lit(0.0))
    return counts.select(check_records).withColumn("passed", failure_rate <= tolerance)

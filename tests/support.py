"""Test data builders and result comparison helpers."""

import math
import re
import uuid
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from stafflake import schemas
from stafflake.frames import create_small_df
from stafflake.jobs import bronze
from stafflake.labels import HIRE
from stafflake.sources.json_feed import Feed

TABLES = (
    "bronze_colaboradores",
    "bronze_movimentacoes",
    "daily_employee_files",
    "employee_files",
    "movement_responses",
    "sql_requests",
)
DAY_1 = "2025-09-22"
DAY_2 = "2025-09-23"
DAY_3 = "2025-09-24"


def employee(number, name="Ana", age="30", role="Dev", hired="2020-01-01", area="Ops"):
    return (None if number is None else str(number), name, age, role, hired, area)


def event(number, kind=HIRE, day="2020-01-01", **details):
    return (number, kind, day, details or None)


def make_export_df(spark, *rows):
    return create_small_df(spark, rows, schemas.EMPLOYEE_SOURCE)


def make_feed_df(spark, *rows):
    return create_small_df(spark, rows, schemas.MOVEMENT_SOURCE)


def ingest_bronze(lake, day, employees=None, events=None):
    if employees is not None:
        bronze.ingest_employees(
            lake, make_export_df(lake.spark, *employees).coalesce(1), day
        )
    if events is not None:
        bronze.ingest_movements(
            lake, Feed(make_feed_df(lake.spark, *events).coalesce(1)), day
        )


def make_failing_df(rows):
    """Return a DataFrame with the same schema whose tasks fail at execution time."""
    return rows.repartition(1).filter(F.raise_error(F.rand().cast("string")).isNull())


def row_multiset(rows, *columns):
    """Collect a DataFrame into a Counter of row tuples for order-independent comparison."""
    return Counter(
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    )


def values(rows, column):
    return sorted(value for (value,) in rows.select(column).collect())


def executed_plan(rows):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return re.split(r"^\+- == Initial Plan ==", plan, flags=re.MULTILINE)[0]


def collect_stage_metrics(spark, action):
    """Run an action and return the metrics for each of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage():
        spark.sparkContext.setJobGroup(job_group := uuid.uuid4().hex, "")
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    first_stage_id = run_marker_stage()
    action()
    # Long sessions evict skipped stages from the status store first. They did no work, so omit them.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, run_marker_stage()),
    )
    return list(map(jvm_context.statusStore().lastStageAttempt, stage_ids))


def count_shuffled_rows(spark, action):
    """Run an action and return the total shuffle write records across its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def assert_matches_sql(rows, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    actual = [tuple(row) for row in rows.collect()]
    assert rows.columns == columns
    assert len(actual) == len(expected)
    pairs = zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
        strict=True,
    )
    for actual_row, expected_row in pairs:
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual

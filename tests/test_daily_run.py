"""Test the daily pipeline from sources to gold, including reruns, failures and restarts."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from stafflake import files
from stafflake.errors import InvalidFeedError, MissingDataError, VerificationError
from stafflake.jobs import bronze, daily, gold, silver
from stafflake.labels import FACT_TABLE, TERMINATION
from stafflake.lake import Lake
from stafflake.queries.dataset import Dataset
from stafflake.sources.json_feed import Feed
from stafflake.tables.events import EventTable
from tests.support import (
    DAY_1,
    DAY_2,
    row_multiset,
    employee,
    event,
    make_export_df,
    make_feed_df,
    ingest_bronze,
    values,
)


def sources(spark, employees, events):
    return bronze.Sources(
        lambda: make_export_df(spark, *employees),
        lambda: Feed(make_feed_df(spark, *events)),
    )


def unavailable():
    raise ConnectionError("the source is down")


def movement_counts_by_id(fact_df):
    return dict(fact_df.select("id", "total_movimentacoes").collect())


def test_invalid_run_date_fails_ingestion_before_any_write(spark, lake):
    with pytest.raises(ValueError, match="not a real date"):
        bronze.ingest_to_bronze(
            lake, sources(spark, [employee(1)], [event(1)]), "2025-02-30"
        )
    assert not files.exists(spark, lake.root)


def test_ingestion_defaults_to_today_and_fails_fast(spark, lake):
    readers = sources(spark, [employee(1)], [event(1)])
    with pytest.raises(ConnectionError):
        bronze.ingest_to_bronze(lake, replace(readers, movements=unavailable))
    assert (lake.movement_days(), lake.employee_days()) == ([], [])
    with pytest.raises(ConnectionError):
        bronze.ingest_to_bronze(lake, replace(readers, employees=unavailable))
    assert (lake.movement_days(), lake.employee_days()) == (
        [date.today().isoformat()],
        [],
    )


def test_bad_responses_fail_in_strict_mode_and_are_otherwise_reported(
    spark, lake, odd_dir
):
    feed = Dataset(spark, odd_dir).sources().movements()
    with pytest.raises(InvalidFeedError):
        bronze.ingest_movements(lake, feed, DAY_1, strict=True)
    assert not files.exists(spark, lake.root)
    bronze.ingest_movements(lake, feed, DAY_1)
    outcomes = values(bronze.read_rejected_responses(lake), "outcome")
    assert set(outcomes) == {"no_answer", "http_error", "malformed"}


def test_silver_requires_bronze_partition_and_gold_requires_silver(lake):
    ingest_bronze(lake, DAY_1, [employee(1)], [event(1)])
    with pytest.raises(MissingDataError):
        silver.refresh_silver(lake, DAY_2)
    with pytest.raises(ValueError, match="required"):
        silver.refresh_silver(lake, None)
    with pytest.raises(MissingDataError):
        gold.publish_gold(lake)


@pytest.mark.parametrize("name", ["turno", "nr. turno"])
def test_extra_source_columns_propagate_to_silver(spark, lake, name):
    bronze.ingest_employees(
        lake, make_export_df(spark, employee(1)).withColumn(name, F.lit(2)), DAY_1
    )
    silver.replace_employees(lake, DAY_1)
    assert row_multiset(
        lake.silver_employees.read(), "id", "dt_ingestao", f"`{name}`"
    ) == {(1, DAY_1, 2): 1}


@pytest.mark.parametrize(
    ("only_new", "stored"), [(True, [1, 1, 2]), (False, [1] * 6 + [2] * 2)]
)
def test_reruns_skip_existing_events_unless_only_new_is_false(lake, only_new, stored):
    initial_events = [event(1), event(1, None, "undated")]
    ingest_bronze(lake, DAY_1, [employee(1)], initial_events)
    ingest_bronze(lake, DAY_2, [employee(2)], [*initial_events, event(2), event(2)])
    for day in (DAY_1, DAY_2, DAY_2):
        silver.refresh_silver(lake, day, only_new)
    assert values(lake.silver_movements.read(), "id") == stored
    assert values(lake.silver_employees.read(), "id") == [2]


def test_interrupted_run_resumes_without_losing_or_duplicating_events(
    spark, lake, monkeypatch
):
    employees = [employee(1), employee(2)]
    daily.refresh_all(lake, sources(spark, employees, [event(1)]), DAY_1)

    original_append = EventTable.append

    def append_partially_then_interrupt(table, events_df):
        original_append(table, events_df.filter("id = 1"))
        raise KeyboardInterrupt

    day_2_sources = sources(
        spark, employees, [event(1), event(1, TERMINATION), event(2)]
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(EventTable, "append", append_partially_then_interrupt)
        daily.refresh_all(lake, day_2_sources, DAY_2)
    assert daily.RunCheckpoint(lake, DAY_2).finished() == list(daily.STAGES[:3])
    assert movement_counts_by_id(spark.table(FACT_TABLE)) == {1: 1, 2: 0}

    reopened_lake = Lake(spark.newSession(), lake.root)
    fact_df = daily.refresh_all(
        reopened_lake, bronze.Sources(unavailable, unavailable), DAY_2
    )
    assert movement_counts_by_id(fact_df) == {1: 2, 2: 1}
    assert lake.silver_employees.latest().number == 2


def test_rerun_after_failed_quality_checks_publishes_without_reading_sources(
    spark, lake
):
    null_age_sources = sources(spark, [employee(1, age=None)], [event(1)])
    with pytest.raises(VerificationError, match="quality checks"):
        daily.refresh_all(lake, null_age_sources, DAY_1, tolerance=0.02)
    assert lake.gold_fact.latest() is None
    unavailable_sources = bronze.Sources(unavailable, unavailable)
    assert movement_counts_by_id(
        daily.refresh_all(lake, unavailable_sources, DAY_1)
    ) == {1: 1}

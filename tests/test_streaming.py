"""Tests for streaming jobs with late events, duplicates, restarts and replayed batches."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from stafflake import schemas
from stafflake.frames import materialize
from stafflake.labels import HIRE, PROMOTION, TERMINATION
from stafflake.plans.silver import clean_employees
from stafflake.queries.dataset import Dataset
from stafflake.sources.json_feed import decode_feed
from stafflake.streaming import alerts, bronze, gold, silver
from stafflake.streaming.replay import replay
from stafflake.streaming.runtime import read_stream, run_until_idle
from stafflake.tables.events import EventTable
from stafflake.tables.keyed import KeyedTable
from tests.odd_tables import write_table
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    row_multiset,
    employee,
    event,
    make_export_df,
    count_shuffled_rows,
    values,
)


class Inbox:
    """A streaming source directory that tests write bronze rows to, one file at a time."""

    def __init__(self, spark, source_dir, schema):
        source_dir.mkdir()
        self._folder, self._schema = source_dir, schema
        self.stream = read_stream(spark, str(source_dir), schema, files_per_batch=1)

    def deliver(self, *rows, day=DAY_1):
        file_name = f"{len(list(self._folder.iterdir()))}.parquet"
        staging_path = self._folder / f"_{file_name}"
        write_table(staging_path, [(*row, day) for row in rows], self._schema)
        staging_path.rename(self._folder / file_name)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox", schemas.BRONZE_MOVEMENTS)


def crash_and_restart(start_job, patch_target, writer_name, after_writing=True):
    """Inject a failure just before or after a job writes its batch, then restart the job."""
    original_write = getattr(patch_target, writer_name)

    def failing_write(*args, **kwargs):
        if after_writing:
            original_write(*args, **kwargs)
        raise ConnectionError("lost before the progress was saved")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(patch_target, writer_name, failing_write)
        run_until_idle(start_job())
    run_until_idle(start_job())


@pytest.mark.parametrize("after_writing", [True, False])
def test_fact_table_counts_each_event_exactly_once(spark, lake, inbox, after_writing):
    employees_df = clean_employees(make_export_df(spark, employee(1), employee(2)))

    def start_job():
        return gold.maintain_fact(lake, employees_df, inbox.stream, DAY_3)

    promotion = event(1, PROMOTION, "2024-01-01")
    inbox.deliver(promotion, promotion, event(9))
    run_until_idle(start_job())
    assert values(gold.read_live_fact(lake), "total_movimentacoes") == [0, 1]

    inbox.deliver(promotion, event(1, TERMINATION, "2001-01-01"))
    crash_and_restart(start_job, KeyedTable, "upsert", after_writing)
    columns = (
        "id",
        "data_ultima_movimentacao",
        "total_movimentacoes",
        "status_colaborador",
    )
    assert row_multiset(gold.read_live_fact(lake), *columns) == Counter(
        [(1, date(2024, 1, 1), 2, "Desligado"), (2, date(2020, 1, 1), 0, "Ativo")]
    )


def test_late_events_update_past_weeks_without_restart(spark, lake, inbox):
    employees_df = clean_employees(make_export_df(spark, employee(1)))
    inbox.deliver(event(1, HIRE, "2020-01-06"), event(9, HIRE, "2020-01-05"))
    query = gold.maintain_department_activity(
        lake, employees_df, inbox.stream, every="1 second"
    )
    try:
        query.processAllAvailable()
        inbox.deliver(
            event(1, HIRE, "2020-01-06"), event(1, TERMINATION, "2020-01-12"), event(8)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert row_multiset(gold.read_department_activity(lake)) == Counter(
        [(date(2020, 1, 6), "Ops", 2, 1, 1), (date(2019, 12, 30), None, 2, 2, 0)]
    )


def test_silver_write_is_idempotent_on_batch_replay(lake, inbox):
    inbox.deliver(event(1), event(1), event(2, None, "undated"))
    crash_and_restart(
        lambda: silver.clean_movements(lake, inbox.stream), EventTable, "append"
    )
    assert values(lake.silver_movements.read(), "id") == [1, 2]


def test_early_exit_alert_is_emitted_once_after_late_hire_event(lake, inbox):
    def start_job():
        return alerts.alert_early_exits(lake, inbox.stream)

    exit_days = "2019-12-31", "2020-03-31", "2020-04-01"
    inbox.deliver(*(event(1, TERMINATION, day) for day in exit_days))
    run_until_idle(start_job())
    assert alerts.read_early_exits(lake).count() == 0
    inbox.deliver(
        event(1, HIRE, "2020-01-01"), event(1, HIRE, "2020-01-01", cargo="Dev")
    )
    crash_and_restart(start_job, alerts, "append_partitioned")
    assert row_multiset(alerts.read_early_exits(lake)) == {
        (1, date(2020, 1, 1), date(2020, 3, 31), 90): 1
    }


def test_upsert_keeps_latest_employee_record_across_batches(spark, lake, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", schemas.BRONZE_EMPLOYEES)
    inbox.deliver(employee(1, "Caio"), day=DAY_2)
    inbox.deliver(employee(1, "Bia", age=None), day=DAY_2)
    inbox.deliver(employee(1, "Ana"), employee(2, "Davi"), day=DAY_1)
    crash_and_restart(
        lambda: silver.upsert_employees(lake, inbox.stream), KeyedTable, "upsert"
    )
    assert row_multiset(
        silver.get_latest_employees_table(lake).read(), "nome", "idade", "dt_ingestao"
    ) == Counter([("Bia", None, DAY_2), ("Davi", 30, DAY_1)])


def test_bad_responses_are_quarantined_once(spark, lake, odd_dir):
    responses_df = Dataset(spark, odd_dir).responses()
    replay(responses_df, lambda stream: bronze.ingest_responses(lake, stream))
    columns = "response_id", "outcome", "body_text"
    expected = row_multiset(decode_feed(responses_df).rejected, *columns)
    assert row_multiset(bronze.read_quarantined_responses(lake), *columns) == expected


def test_duplicate_event_does_not_update_state(spark, lake, inbox):
    employees_df = clean_employees(make_export_df(spark, employee(1)))
    for _ in range(2):
        inbox.deliver(event(1), event(2))
    query = gold.maintain_fact(lake, employees_df, inbox.stream, DAY_3)
    run_until_idle(query)
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [2, 0]
    assert values(gold.read_live_fact(lake), "total_movimentacoes") == [1]
    risks = [
        values(gold.read_live_fact(lake, day), "risco_saida")
        for day in (None, "2020-06-01")
    ]
    assert risks == [["Médio"], ["Baixo"]]


@pytest.mark.parametrize("job", ["fact", "activity", "alerts"])
def test_small_batch_avoids_full_table_shuffle(spark, lake, inbox, job):
    employee_ids = range(500)
    employees_df = materialize(
        clean_employees(
            make_export_df(spark, *(employee(n, area=str(n)) for n in employee_ids))
        )
    )
    start_job = {
        "fact": lambda: gold.maintain_fact(lake, employees_df, inbox.stream, DAY_3),
        "activity": lambda: gold.maintain_department_activity(
            lake, employees_df, inbox.stream
        ),
        "alerts": lambda: alerts.alert_early_exits(lake, inbox.stream),
    }[job]
    inbox.deliver(
        *(
            event(n, event_type)
            for n in employee_ids
            for event_type in (HIRE, TERMINATION)
        )
    )
    run_until_idle(start_job())
    inbox.deliver(event(1, TERMINATION, "2020-01-02"))
    assert 0 < count_shuffled_rows(spark, lambda: run_until_idle(start_job())) < 30

"""Tests that jobs updating stored tables are idempotent and rewrite only affected data."""

from collections import Counter

import pytest

from stafflake.errors import MissingDataError, VerificationError
from stafflake.jobs import gold, history, maintenance, monitoring, silver
from stafflake.queries import upkeep
from stafflake.queries.dataset import Dataset
from stafflake.tables.events import EventTable
from stafflake.tables.versioned import VersionedTable
from tests.odd_tables import MOVEMENT_DAYS
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    row_multiset,
    employee,
    event,
    ingest_bronze,
    values,
)


def list_input_files(df, substring=""):
    return {file for file in df.inputFiles() if substring in file}


def read_change_log(lake):
    entries = row_multiset(
        maintenance.read_change_log(lake), "dt_ingestao", "change_type", "id"
    )
    return sorted(entries.items())


def test_compaction_deduplicates_and_writes_one_file_per_partition(lake):
    ingest_bronze(lake, DAY_1, events=[event(1), event(2), event(3, day="undated")])
    for _ in range(3):
        silver.append_movements(lake, DAY_1, only_new=False)
    first_report_df = maintenance.compact_movements(lake)
    assert values(lake.silver_movements.read(), "id") == [1, 2, 3]
    assert len(list_input_files(lake.silver_movements.read())) == 2
    second_report_df = maintenance.compact_movements(lake)
    assert row_multiset(first_report_df, "rows_before", "rows_after") == Counter(
        [(6, 2), (3, 1)]
    )
    assert row_multiset(second_report_df, "rows_before", "rows_after") == Counter(
        [(2, 2), (1, 1)]
    )


def test_each_feed_is_appended_as_separate_files(spark, odd_dir):
    lake = upkeep._build_lake_with_appended_feeds(Dataset(spark, odd_dir))
    assert len(list_input_files(lake.silver_movements.read(), "2021-09-24")) == len(
        MOVEMENT_DAYS
    )


def test_compaction_merges_small_files_and_skips_already_compact_partitions(lake):
    ingest_bronze(
        lake, DAY_1, events=[event(1, day="2020-01-01"), event(2, day="2021-01-01")]
    )
    ingest_bronze(lake, DAY_2, events=[event(3, day="2021-01-01")])
    for day in (DAY_1, DAY_2):
        silver.append_movements(lake, day)
    unchanged_files = list_input_files(lake.silver_movements.read(), "2020-01-01")
    maintenance.compact_movements(lake)
    compacted_df = lake.silver_movements.read()
    assert values(compacted_df, "id") == [1, 2, 3]
    assert list_input_files(compacted_df, "2020-01-01") == unchanged_files
    assert len(list_input_files(compacted_df, "2021-01-01")) == 1


def test_sync_mirrors_feed_and_skips_unchanged_partitions(lake):
    untouched = event(1, day="2020-01-01")
    retained = event(2, day="2021-01-01")
    ingest_bronze(
        lake,
        DAY_1,
        events=[untouched, retained, event(3, day="2021-01-01"), event(4, day="?")],
    )
    ingest_bronze(
        lake, DAY_2, events=[untouched, retained, retained, event(5, day="2022-01-01")]
    )
    maintenance.sync_movements(lake, DAY_1)
    unchanged_files = list_input_files(lake.silver_movements.read(), "2020-01-01")
    for day in (DAY_2, DAY_2, DAY_1):
        maintenance.sync_movements(lake, day)
        assert values(lake.silver_movements.read(), "id") == [1, 2, 5]
        assert read_change_log(lake) == [
            ((DAY_2, "added", 5), 1),
            ((DAY_2, "withdrawn", 3), 1),
            ((DAY_2, "withdrawn", 4), 1),
        ]
    assert (
        list_input_files(lake.silver_movements.read(), "2020-01-01") == unchanged_files
    )


def test_initial_sync_on_populated_silver_logs_deletes(lake):
    ingest_bronze(lake, DAY_1, events=[event(1), event(2)])
    ingest_bronze(lake, DAY_2, events=[event(1)])
    silver.append_movements(lake, DAY_1)
    maintenance.sync_movements(lake, DAY_2)
    assert read_change_log(lake) == [((DAY_2, "withdrawn", 2), 1)]


def test_interrupted_sync_can_be_retried_with_corrected_feed(lake, monkeypatch):
    def raise_interrupt(*_args):
        raise KeyboardInterrupt

    ingest_bronze(lake, DAY_1, events=[event(1), event(2)])
    ingest_bronze(lake, DAY_2, events=[event(3, day="2021-01-01")])
    maintenance.sync_movements(lake, DAY_1)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(EventTable, "append", raise_interrupt)
        maintenance.sync_movements(lake, DAY_2)
    ingest_bronze(lake, DAY_2, events=[event(1), event(4)])
    maintenance.sync_movements(lake, DAY_2)
    assert values(lake.silver_movements.read(), "id") == [1, 4]
    assert read_change_log(lake) == [
        ((DAY_2, "added", 4), 1),
        ((DAY_2, "withdrawn", 2), 1),
    ]


def test_roster_upsert_is_independent_of_snapshot_order(lake):
    ingest_bronze(lake, DAY_1, [employee(1, age="30"), employee(2)])
    ingest_bronze(lake, DAY_2, [employee(1, age=None), employee("unreadable")])
    for day in (DAY_2, DAY_1, DAY_2):
        history.upsert_employees(lake, day)
    with pytest.raises(MissingDataError):
        history.upsert_employees(lake, DAY_3)
    columns = "id", "idade", "first_seen", "last_seen", "in_latest"
    assert row_multiset(history.read_roster(lake), *columns) == {
        (1, None, DAY_1, DAY_2, True): 1,
        (2, 30, DAY_1, DAY_1, False): 1,
        (None, 30, DAY_2, DAY_2, True): 1,
    }


def test_scd2_closes_version_of_missing_employee_and_ignores_old_snapshots(lake):
    ingest_bronze(lake, DAY_1, [employee(1), employee(2)])
    ingest_bronze(lake, DAY_2, [employee(2)])
    ingest_bronze(lake, DAY_3, [employee(1), employee(2)])
    for day in (DAY_1, DAY_2, DAY_2, DAY_3, DAY_2):
        history.update_employee_versions(lake, day)
    versions_df = history.read_employee_versions(lake)
    assert row_multiset(
        versions_df, "id", "version_no", "valid_from", "valid_to"
    ) == Counter([(1, 1, DAY_1, DAY_2), (1, 2, DAY_3, None), (2, 1, DAY_1, None)])


def test_interrupted_scd2_update_does_not_duplicate_versions(lake, monkeypatch):
    def raise_interrupt(*_args, **_kwargs):
        raise KeyboardInterrupt

    for day, age in ((DAY_1, "30"), (DAY_2, "31"), (DAY_3, "32")):
        ingest_bronze(lake, day, [employee(1, age=age)])
    for day in (DAY_1, DAY_2):
        history.update_employee_versions(lake, day)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, "replace", raise_interrupt)
        history.update_employee_versions(lake, DAY_3)
    assert values(history.read_employee_versions(lake), "idade") == [30, 31]
    history.update_employee_versions(lake, DAY_3)
    assert values(history.read_employee_versions(lake), "idade") == [30, 31, 32]


def test_backfill_overwrites_one_partition_without_modifying_silver_or_gold(lake):
    ingest_bronze(lake, DAY_1, [employee(1)], [event(1)])
    ingest_bronze(lake, DAY_2, [employee(1)])
    gold.backfill_fact(lake, [DAY_1, DAY_2])
    ingest_bronze(lake, DAY_2, [employee(2)])
    gold.backfill_fact(lake, [DAY_2])
    fact_history_df = gold.read_fact_history(lake)
    assert row_multiset(
        fact_history_df, "dt_ingestao", "id", "total_movimentacoes"
    ) == Counter([(DAY_1, 1, 1), (DAY_2, 2, 0)])
    assert lake.gold_fact.latest() is None
    assert not lake.silver_movements.exists()


def test_gold_merge_matches_full_rebuild_and_rejects_mismatch(lake):
    anniversary_employee = employee(3, hired="2023-09-23")
    ingest_bronze(lake, DAY_1, [employee(1), employee(2), anniversary_employee], [])
    ingest_bronze(lake, DAY_2, [employee(2), anniversary_employee, employee(4)], [])
    gold.publish_fact(lake, gold.rebuild_fact(lake, DAY_1))
    for _ in range(2):
        changes_df = gold.merge_fact_changes(lake, DAY_2)
        assert row_multiset(changes_df, "id", "change_type") == Counter(
            [(1, "delete"), (3, "update"), (4, "insert")]
        )
    rebuilt_df = gold.rebuild_fact(lake, DAY_2)
    with pytest.raises(VerificationError):
        gold.merge_into_fact(
            lake, lake.gold_fact.read(1), changes_df.filter("id > 1"), rebuilt_df, DAY_2
        )
    assert row_multiset(gold.read_published_fact(lake)) == row_multiset(rebuilt_df)


def test_any_two_snapshots_can_be_merged_and_missing_snapshot_raises(spark, small_dir):
    facts = (
        Dataset(spark, small_dir, day, day).fact().collect()
        for day in ("2025-08-31", DAY_1)
    )
    old, new = ({row.id: tuple(row) for row in fact} for fact in facts)
    expected = Counter(("delete", *old[key]) for key in old.keys() - new.keys())
    changed_keys = (key for key in new if new[key] != old.get(key))
    expected.update(
        ("update" if key in old else "insert", *new[key]) for key in changed_keys
    )
    assert (
        row_multiset(upkeep.merge_fact_changes(spark, small_dir, "2025-08-31", DAY_1))
        == expected
    )
    with pytest.raises(MissingDataError):
        Dataset(spark, small_dir, "2025-09-21").fact()


def test_failed_quality_check_blocks_fact_publish(lake):
    ingest_bronze(lake, DAY_1, [employee(0, age=None), *map(employee, range(1, 50))])
    ingest_bronze(lake, DAY_2, [employee(0, age=None), *map(employee, range(1, 49))])
    for day, expected_failures in ((DAY_1, []), (DAY_2, ["missing_age"])):
        report_df = gold.validate_and_publish(lake, gold.rebuild_fact(lake, day), day)
        assert values(report_df.filter("NOT passed"), "check_name") == expected_failures
        assert gold.read_published_fact(lake).count() == 50


def test_reprocessing_corrected_snapshot_clears_its_quarantined_rows(lake):
    ingest_bronze(lake, DAY_1, [employee(1, age="x")])
    ingest_bronze(lake, DAY_2, [employee(2, name=None), employee(2)])
    assert monitoring.quarantine_employees(lake, [DAY_1, DAY_2]).count() == 3
    ingest_bronze(lake, DAY_2, [employee(2)])
    assert values(monitoring.quarantine_employees(lake, [DAY_2]), "faults") == [
        "bad_age"
    ]


def test_quarantine_parses_string_ids_consistently_with_cleaning(lake):
    ingest_bronze(
        lake, DAY_1, [employee("7"), employee("007"), employee("MAT-7"), employee("8")]
    )
    assert row_multiset(
        monitoring.quarantine_employees(lake, [DAY_1]), "id", "faults"
    ) == Counter([("7", "repeated_id"), ("007", "repeated_id"), ("MAT-7", "bad_id")])

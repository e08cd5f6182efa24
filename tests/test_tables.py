"""Tests for versioned, keyed and event tables, with a focus on interrupted writes."""

from collections import Counter
from pathlib import Path

import pytest

from stafflake.errors import LakeError, MissingDataError, VerificationError
from stafflake.frames import create_small_df
from stafflake.plans.silver import normalise_movements
from stafflake.schemas import LONG, TEXT, record
from stafflake.sinks.parquet import replace_days
from stafflake.tables import events as event_tables
from stafflake.tables.keyed import KeyedTable
from stafflake.tables.versioned import VersionedTable
from tests.support import DAY_1, DAY_2, DAY_3, row_multiset, event, make_feed_df, values

NOTES_SCHEMA = record(id=LONG, note=TEXT)


def make_notes_df(spark, *rows):
    return create_small_df(spark, rows, NOTES_SCHEMA)


def events(spark, *days):
    return normalise_movements(
        make_feed_df(spark, *(event(n, day=day) for n, day in enumerate(days)))
    )


def test_versions_stay_readable_and_can_be_restored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), NOTES_SCHEMA)
    with pytest.raises(MissingDataError):
        table.read()
    assert [
        table.replace(make_notes_df(spark, (row_id, "x"))) for row_id in (10, 20)
    ] == [1, 2]
    assert table.restore(1) == 3
    assert [values(table.read(version), "id") for version in (1, 2, None)] == [
        [10],
        [20],
        [10],
    ]
    with pytest.raises(MissingDataError, match="no version 4"):
        table.read(4)


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    def fail_verification(_df):
        raise VerificationError

    table = VersionedTable(spark, str(tmp_path), NOTES_SCHEMA)
    table.replace(make_notes_df(spark, (1, "kept")))
    with pytest.raises(VerificationError):
        table.replace(make_notes_df(spark, (2, "rejected")), verify=fail_verification)
    assert values(table.read(), "note") == ["kept"]
    with pytest.raises(MissingDataError):
        table.read(2)
    assert table.replace(make_notes_df(spark, (3, "next"))) == 2
    assert values(table.read(), "note") == ["next"]


def test_keyed_table_upserts_batches_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"], fold_every=2)
    expected = {}
    batches = [
        [(1, "a"), (None, "a")],
        [(2, "b")],
        [(None, "c")],
        [],
        [(1, None)],
        [(2, "f")],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(make_notes_df(spark, *rows), batch_id)
        table.upsert(make_notes_df(spark, (1, "replayed")), batch_id)
        expected.update(rows)
        assert row_multiset(table.read()) == Counter(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert row_multiset(table.read(among=make_notes_df(spark, (None, "x")))) == Counter(
        [(None, "c")]
    )
    with pytest.raises(LakeError, match="ahead"):
        table.upsert(make_notes_df(spark), 0)


def test_read_period_prunes_partitions_outside_date_range(spark, lake):
    table = lake.silver_movements
    table.append(events(spark, DAY_1, DAY_2, DAY_3, "undated"))
    # Corrupt the other partitions' files so the read fails if it opens any of them.
    for file in table.read().inputFiles():
        if DAY_2 not in file:
            Path(file.removeprefix("file://")).write_bytes(b"not parquet")
    assert values(table.read_period(DAY_2, DAY_2), "id") == [1]
    assert table.read_period("2001-01-01", "2001-12-31").count() == 0


def test_interrupted_rewrite_does_not_lose_data(spark, lake, monkeypatch):
    def clear_partitions_and_interrupt(df, path, by, days):
        replace_days(df.limit(0), path, by, days)
        raise KeyboardInterrupt

    table = lake.silver_movements
    table.append(events(spark, DAY_1, DAY_1, DAY_2, "undated", "undated"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(event_tables, "replace_days", clear_partitions_and_interrupt)
        table.rewrite(table.read_for_update().filter("id NOT IN (0, 3)"), [DAY_1, None])
    assert values(table.read(), "id") == [1, 2, 4]
    assert values(table.read_period(DAY_1, DAY_1), "id") == [1]

    table.append_new(events(spark, DAY_1, DAY_1))
    assert values(spark.read.parquet(table.path), "id") == [0, 1, 2, 4]

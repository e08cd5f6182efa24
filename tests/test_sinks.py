"""Tests for sink behaviour on reruns and failed writes."""

import json
from collections import Counter
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from stafflake.errors import UnsafeOverwriteError, MissingDataError
from stafflake.frames import create_small_df
from stafflake.schemas import DATE, LONG, TEXT, record
from stafflake.sinks.json_records import write_json_records
from stafflake.sinks.parquet import (
    append_partitioned,
    overwrite_table,
    replace_days,
    write_snapshot,
)
from stafflake.sources.parquet import (
    read_snapshot,
    read_snapshots,
    read_table,
    list_snapshot_days,
)
from tests.support import DAY_1, DAY_2, DAY_3, row_multiset, make_failing_df, values

SNAPSHOT_SCHEMA = record(id=LONG, dt_ingestao=TEXT)
DATED_SCHEMA = record(id=LONG, day=DATE, note=TEXT)
MONDAY = date(2025, 9, 22)
TUESDAY = date(2025, 9, 23)
WRITE_FAILURES = (PySparkException, Py4JJavaError)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def make_ids_df(spark, *ids):
    return create_small_df(spark, [(row_id,) for row_id in ids], record(id=LONG))


def test_snapshot_overwrites_only_its_partition_even_when_empty(spark, path):
    write_snapshot(make_ids_df(spark, 1), path, DAY_1)
    for ids in ([2, 3], [4], [], [5]):
        write_snapshot(make_ids_df(spark, *ids), path, DAY_2)
        assert values(read_snapshot(spark, path, DAY_2, SNAPSHOT_SCHEMA), "id") == ids
    assert row_multiset(read_table(spark, path, SNAPSHOT_SCHEMA)) == Counter(
        [(1, DAY_1), (5, DAY_2)]
    )


def test_failed_write_does_not_replace_or_add_snapshots(spark, path):
    write_snapshot(make_ids_df(spark, 1), path, DAY_1)
    for day in (DAY_1, DAY_2):
        with pytest.raises(WRITE_FAILURES):
            write_snapshot(make_failing_df(make_ids_df(spark, 2)), path, day)
    assert values(read_snapshot(spark, path, DAY_1, SNAPSHOT_SCHEMA), "id") == [1]
    for day in (DAY_2, DAY_3):
        with pytest.raises(MissingDataError):
            read_snapshot(spark, path, day, SNAPSHOT_SCHEMA)
    assert list_snapshot_days(spark, path) == [DAY_1]


def test_read_snapshots_lists_only_requested_partitions(spark, path):
    for row_id, day in enumerate((DAY_1, DAY_2)):
        write_snapshot(make_ids_df(spark, row_id), path, day)
    df = read_snapshots(spark, path, [DAY_2, DAY_3], SNAPSHOT_SCHEMA)
    assert row_multiset(df) == {(1, DAY_2): 1}
    assert {DAY_2 in file for file in df.inputFiles()} == {True}


def test_missing_snapshot_in_unpartitioned_table_raises(spark, small_dir):
    with pytest.raises(MissingDataError):
        read_snapshot(
            spark, f"{small_dir}/bronze_colaboradores.parquet", DAY_3, SNAPSHOT_SCHEMA
        )


def test_appending_only_new_rows_treats_nulls_as_equal(spark, path):
    df = create_small_df(
        spark, [(1, None, None), (1, None, None), (2, MONDAY, None)], DATED_SCHEMA
    )
    for only_new, expected_ids in (
        (True, [1, 2]),
        (True, [1, 2]),
        (False, [1, 1, 1, 2, 2]),
    ):
        append_partitioned(df, path, "day", only_new)
        assert values(read_table(spark, path, DATED_SCHEMA), "id") == expected_ids


def test_append_does_not_commit_stale_task_output(spark, path):
    df = create_small_df(spark, [(1, MONDAY, "x")], DATED_SCHEMA)
    stale_task_dir = f"{path}/_temporary/0/task_202509240000_0001_m_000000/day={MONDAY}"
    df.drop("day").write.parquet(stale_task_dir)
    append_partitioned(df, path, "day", only_new=True)
    assert values(read_table(spark, path, DATED_SCHEMA), "id") == [1]


def test_overwrite_clears_target_partitions_without_new_rows(spark, path):
    existing_df = create_small_df(
        spark, [(1, MONDAY, ""), (2, TUESDAY, ""), (3, None, "")], DATED_SCHEMA
    )
    append_partitioned(existing_df, path, "day")
    replace_days(
        create_small_df(spark, [(4, MONDAY, "")], DATED_SCHEMA),
        path,
        "day",
        [MONDAY, None],
    )
    assert values(read_table(spark, path, DATED_SCHEMA), "id") == [2, 4]


@pytest.mark.parametrize("write", [overwrite_table, write_json_records])
def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path, write):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for unsafe_path in (tmp_path, unrelated_file):
        with pytest.raises(UnsafeOverwriteError, match="notes.txt"):
            write(make_ids_df(spark, 1), str(unsafe_path))
    assert unrelated_file.read_text() == "keep"


def test_json_export_preserves_nulls_and_dates_and_overwrites_output(spark, tmp_path):
    write_json_records(make_ids_df(spark, 9), str(tmp_path))
    note = 'é/"\\\n\x1f\N{GRINNING FACE}'
    write_json_records(
        create_small_df(spark, [(None, date(1, 1, 1), note)], DATED_SCHEMA),
        str(tmp_path),
    )
    text = "".join(part.read_text(encoding="utf-8") for part in tmp_path.glob("part-*"))
    assert (
        text
        == '{"id":null,"day":"0001-01-01","note":"é/\\"\\\\\\n\\u001F\N{GRINNING FACE}"}\n'
    )
    assert json.loads(text)["note"] == note

"""Test that erasure removes the requested employees from every file and preserves all other rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stafflake.errors import LakeError
from stafflake.jobs import erasure, gold, maintenance, silver
from stafflake.queries.dataset import Dataset
from stafflake.sinks.parquet import overwrite_table
from stafflake.tables.versioned import VersionedTable
from tests.support import (
    DAY_1,
    DAY_2,
    row_multiset,
    employee,
    event,
    ingest_bronze,
    count_shuffled_rows,
    values,
)


def list_data_files(lake, subdir=""):
    return set(Path(lake.root.removeprefix("file:"), subdir).rglob("*.parquet"))


def find_files_containing(lake, text):
    contents = {
        file: str(pq.ParquetFile(file).read().to_pylist())
        for file in list_data_files(lake)
    }
    return [file for file, content in contents.items() if text in content]


def test_interrupted_erasure_resumes_with_original_ids(spark, lake, monkeypatch):
    def truncate_version_then_interrupt(table, version, df):
        overwrite_table(df.limit(0), table.folder(version.number))
        raise KeyboardInterrupt

    employees = [
        employee(1),
        employee("007", "Gone"),
        employee(None),
        employee(2, "Later"),
    ]
    events = [
        event(1),
        event(None),
        event(7, motivo="Gone"),
        event(7, day="?", motivo="Gone"),
    ]
    ingest_bronze(lake, DAY_1, employees, events)
    ingest_bronze(lake, DAY_2, [employee(1)], [event(1, day="2021-01-01")])
    for day in (DAY_1, DAY_2, DAY_1):
        silver.refresh_silver(lake, day, only_new=False)
    maintenance.compact_movements(lake)
    gold.publish_gold(lake)
    unaffected_files = list_data_files(
        lake, f"bronze/colaboradores/dt_ingestao={DAY_2}"
    )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, "rewrite", truncate_version_then_interrupt)
        erasure.erase_employees(lake, lambda: spark.range(7, 8), "first")
    report_df = erasure.erase_employees(lake, lambda: spark.range(9), "first")

    assert sorted(row_multiset(report_df)) == [
        ("bronze_colaboradores", DAY_1, 4, 3),
        ("bronze_colaboradores", DAY_2, 1, 1),
        ("bronze_movimentacoes", DAY_1, 4, 2),
        ("bronze_movimentacoes", DAY_2, 1, 1),
        ("fato_colaborador", "all", 3, 2),
        ("silver_colaboradores", "all", 3, 2),
        ("silver_movimentacoes", "2020-01-01", 2, 1),
        ("silver_movimentacoes", "2021-01-01", 1, 1),
        ("silver_movimentacoes", "undated", 1, 0),
    ]
    assert not find_files_containing(lake, "Gone")
    assert unaffected_files <= list_data_files(lake)
    assert values(lake.silver_employees.read(1), "id") == [1, 2]
    assert values(spark.table(lake.table_name()), "id") == [1, 2]
    assert not [
        file
        for file in find_files_containing(lake, "Later")
        if "erasures" in file.parts
    ]

    silver_files = list_data_files(lake, "silver")
    rerun_report_df = erasure.erase_employees(lake, lambda: spark.range(9), "first")
    assert rerun_report_df.filter("rows_before != rows_after").isEmpty()
    assert {
        file for file in silver_files if "_rewrites" not in file.parts
    } <= list_data_files(lake)


def test_erasure_rejects_bronze_read_in_place(spark, odd_dir):
    with pytest.raises(LakeError, match="in place"):
        erasure.erase_employees(
            Dataset(spark, odd_dir).bronze_lake(), lambda: spark.range(1), "any"
        )


@pytest.mark.parametrize(("most_ids", "is_shuffled"), [(2, False), (1, True)])
def test_bronze_is_shuffled_only_when_ids_exceed_broadcast_threshold(
    spark, lake, monkeypatch, most_ids, is_shuffled
):
    monkeypatch.setattr(erasure, "_MOST_IDS_TO_BROADCAST", most_ids, raising=False)
    ingest_bronze(lake, DAY_1, [employee(5)], [event(None), *map(event, range(1000))])
    shuffled_count = count_shuffled_rows(
        spark, lambda: erasure.erase_employees(lake, lambda: spark.range(2), "a")
    )
    assert (shuffled_count > 900) == is_shuffled
    remaining_ids = row_multiset(lake.raw_movements(DAY_1), "colaborador_id")
    assert remaining_ids == {
        (employee_id,): 1 for employee_id in (None, *range(2, 1000))
    }

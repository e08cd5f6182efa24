"""End-to-end CLI tests, from source files to query results."""

import json
from collections import Counter
from datetime import datetime

import pytest

from stafflake.cli import main
from stafflake.frames import create_small_df
from stafflake.jobs import gold, history, maintenance, silver
from stafflake.labels import FACT_TABLE, TERMINATION
from stafflake.schemas import RESPONSES
from stafflake.streaming.alerts import read_early_exits
from stafflake.streaming.bronze import read_ingested_events
from stafflake.streaming.gold import read_department_activity, read_live_fact
from stafflake.streaming.silver import get_latest_employees_table
from tests.support import (
    DAY_1,
    DAY_2,
    row_multiset,
    employee,
    event,
    ingest_bronze,
    values,
)

EXPORT = """id,nome,idade,cargo,data_de_admissao,area
1,Ana,31,Dev,2019-01-01,Ops
2,Bia,45,Dev,2019-01-01,Ops
3,Caio,NA,Ops
"""
FEED = [
    {
        "colaborador_id": 2,
        "tipo_movimentacao": "Desligamento",
        "data_movimentacao": "2024-01-01",
    },
    {
        "colaborador_id": 9,
        "tipo_movimentacao": "Admissão",
        "data_movimentacao": "2024-01-01",
    },
]


@pytest.fixture
def call(spark, lake):
    return lambda *args: main([*map(str, args), "--lake", lake.root], spark)


@pytest.fixture
def source_files(tmp_path):
    (tmp_path / "staff.csv").write_text(EXPORT)
    (tmp_path / "feed.json").write_text(json.dumps(FEED, indent=2))
    return tmp_path / "staff.csv", tmp_path / "feed.json"


def test_ask_and_report_commands_after_full_run(
    spark, call, source_files, tmp_path, capsys
):
    csv_path, feed_path = source_files
    source_args = "--employees-csv", csv_path, "--movements-url", feed_path.as_uri()
    assert call("run", *source_args, "--day", DAY_1, "--as-of", DAY_1, "--strict") == 0

    sql = f"SELECT nome FROM {FACT_TABLE} WHERE risco_saida = :level"
    assert call("ask", sql, "--parameters", '{"level": "Alto"}') == 0
    assert capsys.readouterr().out == '{"nome":"Ana"}\n'
    assert call("ask", f"DROP TABLE {FACT_TABLE}") == 1

    assert (
        call("report", "orphan_movements", "--day", DAY_1, "--out", tmp_path / "out")
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "id") == [9]
    assert (
        call("report", "orphan_movements", "--day", DAY_2, "--out", tmp_path / "out")
        == 1
    )


def test_unreachable_url_or_invalid_header_fails_run_by_default(
    lake, call, source_files, tmp_path
):
    csv_path, feed_path = source_files
    bad_url_args = "--movements-url", (tmp_path / "missing.json").as_uri()
    assert (
        call("run", "--employees-csv", csv_path, *bad_url_args)
        == call("ingest", *bad_url_args)
        == 1
    )
    csv_path.write_text(EXPORT.replace("cargo", "role"))
    assert call("run", "--employees-csv", csv_path, "--movements-json", feed_path) == 1
    assert (lake.movement_days(), lake.employee_days(), lake.gold_fact.latest()) == (
        [],
        [],
        None,
    )
    assert call("ingest", "--employees-csv", csv_path, "--lenient") == 0


@pytest.mark.parametrize("name", ["query", "publish_table", "merge_fact_changes"])
def test_report_does_not_change_published_table_location(
    spark, lake, call, tmp_path, name
):
    ingest_bronze(lake, DAY_1, [employee(1)], [event(1)])
    gold.publish_fact(lake, gold.rebuild_fact(lake, DAY_1))
    published_files = spark.table(FACT_TABLE).inputFiles()
    assert call("report", name, "--day", DAY_1, "--out", tmp_path / "out") == 1
    assert spark.table(FACT_TABLE).inputFiles() == published_files


def test_maintenance_commands(lake, call):
    for day, employee_id in ((DAY_1, 1), (DAY_2, 2)):
        ingest_bronze(lake, day, [employee(employee_id)], [event(employee_id)])
        assert [call(job, "--day", day) for job in ("sync", "clean", "track")] == [
            0,
            0,
            0,
        ]
    assert call("quarantine", "--day", DAY_2) == call("compact") == 0
    assert call("restore", "--version", 1) == 0
    assert values(lake.silver_employees.read(), "id") == [1]
    assert values(history.read_roster(lake), "id") == [1, 2]
    assert values(gold.read_fact_history(lake), "id") == [1, 2]
    assert row_multiset(
        maintenance.read_change_log(lake), "id", "change_type"
    ) == Counter([(1, "withdrawn"), (2, "added")])


def test_backfills_history_and_merges_gold(lake, call):
    for day, employee_id in ((DAY_1, 1), (DAY_2, 2)):
        ingest_bronze(lake, day, [employee(employee_id)], [event(employee_id)])
    assert call("backfill", "--first", DAY_2) == call("merge", "--day", DAY_1) == 0
    assert values(gold.read_fact_history(lake), "id") == [2]
    assert values(gold.read_published_fact(lake), "id") == [1]


@pytest.mark.parametrize(
    ("table", "read", "column", "expected"),
    [
        (
            "employees",
            lambda lake: get_latest_employees_table(lake).read(),
            "dt_ingestao",
            [DAY_2],
        ),
        ("movements", lambda lake: lake.silver_movements.read(), "id", [1, 1]),
        ("fact", read_live_fact, "total_movimentacoes", [2]),
        ("activity", read_department_activity, "event_count", [2]),
        ("early-exits", read_early_exits, "days_employed", [0]),
    ],
)
def test_streams_process_new_bronze_partitions(
    lake, call, table, read, column, expected
):
    for day, events in (
        (DAY_1, [event(1)]),
        (DAY_2, [event(1), event(1, TERMINATION)]),
    ):
        ingest_bronze(lake, day, [employee(1)], events)
        silver.replace_employees(lake, day)
        assert call("stream", table) == 0
    assert values(read(lake), column) == expected


def test_streams_responses_from_source_directory(spark, lake, call, tmp_path):
    response = (1, "page", datetime(2025, 9, 22), 200, json.dumps(FEED))
    create_small_df(spark, [response], RESPONSES).write.parquet(f"{tmp_path}/inbox")
    assert call("stream", "responses", "--source", tmp_path / "inbox") == 0
    assert values(read_ingested_events(lake), "colaborador_id") == [2, 9]


def test_invalid_date_exits_with_usage_error(call):
    with pytest.raises(SystemExit, match="2"):
        call("clean", "--day", "2025-02-30")

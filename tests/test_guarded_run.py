"""Tests for the daily pipeline's validation checks and header-based export ingestion."""

import json
from collections import Counter
from datetime import datetime

import pytest

from stafflake import schemas
from stafflake.errors import InvalidExportError
from stafflake.frames import create_small_df
from stafflake.jobs import bronze
from stafflake.queries import layers
from stafflake.sources.json_feed import Feed
from tests.odd_tables import write_table
from tests.support import DAY_1, DAY_2, DAY_3, row_multiset, values

HEADER = "id,nome,idade,cargo,data_de_admissao,area\n"
EMPLOYEES_CSV = HEADER + "1,Ana,30,Dev,2019-01-01,Ops\n2,Bia,30,Dev,2019-01-01,Ops\n"
REORDERED_CSV = 'AREA,"Nome",Turno,id,idade,cargo,data_de_admissao\nOps,Ana,NA,1\nOps,Caio,,3,4,5,6,7\n'


def make_response_body(*employee_ids):
    return json.dumps(
        [{"colaborador_id": n, "data_movimentacao": "2020-01-01"} for n in employee_ids]
    )


def make_archive_df(spark, *files):
    rows = [(i, f"{i}.csv", *file) for i, file in enumerate(files)]
    return create_small_df(spark, rows, schemas.DAILY_EMPLOYEE_FILES)


def test_only_valid_daily_batches_update_the_lake(spark, tmp_path):
    daily_batches = {
        "2025-10-01": (
            [EMPLOYEES_CSV],
            [("a", 200, make_response_body(1)), ("b", 503, make_response_body())],
        ),
        "2025-10-02": (
            [EMPLOYEES_CSV],
            [("a", None, None), ("a", 200, make_response_body(1))],
        ),
        "2025-10-04": ([EMPLOYEES_CSV, "id;nome"], [("a", 200, make_response_body(2))]),
        "2025-10-05": (
            [EMPLOYEES_CSV, EMPLOYEES_CSV],
            [("a", 200, make_response_body(2))],
        ),
        "2025-10-06": ([REORDERED_CSV], [("a", 200, make_response_body(3))]),
    }
    files = [
        (0, "a.csv", text, day)
        for day, (texts, _) in daily_batches.items()
        for text in texts
    ]
    responses = [
        (0, url, datetime(2025, 10, 1), status, body, day)
        for day, (_, attempts) in daily_batches.items()
        for url, status, body in attempts
    ]
    write_table(
        tmp_path / "daily_employee_files.parquet", files, schemas.DAILY_EMPLOYEE_FILES
    )
    write_table(
        tmp_path / "daily_movement_responses.parquet",
        responses,
        schemas.DAILY_RESPONSES,
    )
    first_gold_state = ("2025-10-02", 1, 2, 1, 1, 1, 0)
    assert sorted(row_multiset(layers.guarded_daily_runs(spark, str(tmp_path)))) == [
        ("2025-10-01", "feed_failed", None, 0, 0, 0, 0, 0, 0),
        ("2025-10-02", "published", *first_gold_state),
        ("2025-10-03", "feed_failed", *first_gold_state),
        ("2025-10-04", "export_failed", *first_gold_state),
        ("2025-10-05", "held", *first_gold_state),
        ("2025-10-06", "published", "2025-10-06", 2, 2, 2, 0, 2, 0),
    ]


def test_ingests_exports_by_column_name_and_reports_invalid_headers(spark, lake):
    files_df = make_archive_df(
        spark,
        (REORDERED_CSV, DAY_1),
        ("ID,id, nome,idade,cargo", DAY_1),
        (EMPLOYEES_CSV, DAY_2),
    )
    bronze.ingest_exports_by_header(lake, files_df)
    columns = "id", "nome", "data_de_admissao", "other_columns"
    assert row_multiset(lake.raw_employees(DAY_1), *columns) == Counter(
        [
            ("1", "Ana", None, '[{"name":"Turno","value":"NA"}]'),
            ("3", "Caio", "6", '[{"name":"Turno","value":""}]'),
        ]
    )
    assert row_multiset(bronze.read_rejected_files(lake)) == {
        (1, "1.csv", "nome,data_de_admissao,area", "id", DAY_1): 1
    }

    rerun_files_df = make_archive_df(
        spark,
        (EMPLOYEES_CSV, DAY_1),
        ("", DAY_1),
        (HEADER, DAY_2),
        (EMPLOYEES_CSV, DAY_3),
    )
    with pytest.raises(InvalidExportError, match=DAY_1):
        bronze.ingest_exports_by_header(lake, rerun_files_df, strict=True)
    ingested_ids = [
        values(lake.raw_employees(day), "id") for day in (DAY_1, DAY_2, DAY_3)
    ]
    assert ingested_ids == [["1", "3"], [], ["1", "2"]]

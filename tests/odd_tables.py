"""Generate small synthetic input tables in which nearly every row is an edge case.

Values are sampled from short lists so that ties, duplicates and boundary cases often coincide.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stafflake import schemas
from stafflake.labels import EVENT_TYPES, EXPECTED_DETAILS, HIRE, TERMINATION

SHARED_ID = 7
IDS = [*range(120), -5, 2**31, 2**53 + 1, 2**63 - 1, -(2**63)]
NAMES = [
    *(
        "Ana Lima",
        "ana lima",
        "Ana Lina",
        "Anna Lima",
        "Ana Lin",
        " Ana Lima ",
        "Ana Lima\t",
    ),
    *("A", "b", "", "  ", None, 'Zé "Q", Jr.\\', "duas\nlinhas", "\x1f\x7f/"),
    *(
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
        "x" * 400 + "y",
        "x" * 401,
        "\xa0Ana Lima",
    ),
]
AGES = [
    *(
        "13",
        "14",
        "24",
        "25",
        "29",
        "30",
        "39",
        "40",
        "49",
        "50",
        "100",
        "101",
        "-15",
        "0",
    ),
    *(
        " 30 ",
        "\t30\n",
        "030",
        "+30",
        "30.",
        "30.9",
        ".5",
        "-0.9",
        "3e1",
        "350E-1",
        "2147483647",
    ),
    *("2147483648", "30 anos", "30,5", "1d", "0x1E", "NaN", "Infinity", "", None),
]
DATES = [
    *(
        "0001-01-01",
        "1900-01-01",
        "2016-12-31",
        "2017-03-31",
        "2020-02-29",
        "2021-09-24",
    ),
    *(
        "2022-09-24",
        "2022-09-25",
        "2022-12-23",
        "2023-09-24",
        "2023-09-25",
        "2023-12-24",
    ),
    *(
        "2024-09-23",
        "2024-09-24",
        "2025-06-25",
        "2025-06-26",
        "2025-08-22",
        "2025-09-24",
    ),
    *("2025-09-25", "9999-12-31"),
]
BAD_DATES = [
    None,
    "",
    "2021-02-30",
    "2021-3-1",
    "0000-01-01",
    " 2021-09-24",
    "2021-09-24\n",
]
ROLES = [
    *("Caixa", "Caixa", "Técnico", "Gerente", "Diretor", " Caixa ", "CAIXA", "Tecnico"),
    *("Te\N{COMBINING ACUTE ACCENT}cnico", "Não Informado", "", " ", None),
]
AREAS = [
    *(
        "Loja Sul",
        "Loja Sul",
        "Loja Sul",
        "Sede",
        "Depósito",
        "Loja \xa0Sul",
        "loja\tsul",
        "Sede ",
    ),
    *(
        "Obras, Imóveis",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
        "Não Informada",
        "",
        None,
    ),
]
REASONS = [
    "Pedido",
    " Pedido ",
    "pedido",
    "Acordo",
    "Não Informado",
    "z" * 3000,
    " ",
    None,
]
TYPES = [
    *EVENT_TYPES * 4,
    HIRE,
    None,
    "desligamento",
    "Desligamento ",
    "Admissao",
    "Férias",
]

# The two earliest dates each appear in only one table. Cleaning drops every row for 2025-08-31.
EMPLOYEE_DAYS = ["2025-06-30", "2025-07-31", "2025-09-22", "2025-09-23"]
MOVEMENT_DAYS = ["2025-05-31", "2025-07-31", "2025-09-22", "2025-09-23"]
INVALID_DATA_DAY = "2025-08-31"

BAD_BODIES = [
    None,
    "",
    "null",
    "{}",
    "[",
    "[{}",
    "[{}]]",
    "[{}][{}]",
    "[{},null]",
    '["{}"]',
    "<p>",
]
EDGE_CASE_HEADERS = [
    (1, 'area,"ID",turno,nome,,idade,cargo,data_de_admissao,turno'),
    (2, "id,nome,idade,cargo,data_de_admissao,area,Area"),
    (3, "id, nome,idade,cargo,data_de_admissao,area"),
]
REQUESTS = [
    "SELECT * FROM gold.fato_colaborador;",
    "SELECT id, id FROM gold.fato_colaborador WHERE nome = ';' -- none",
    "SELECT 1 / (id - id) FROM gold.fato_colaborador",
    "DROP TABLE gold.fato_colaborador",
]


def _make_employee(choice, employee_id):
    is_duplicate_candidate = employee_id in range(60, 100)
    age = "30" if is_duplicate_candidate else choice(AGES)
    hire_date = (
        "2020-02-29" if is_duplicate_candidate else choice(DATES * 2 + BAD_DATES)
    )
    return [employee_id, choice(NAMES), age, choice(ROLES), hire_date, choice(AREAS)]


def _make_event(choice):
    event_type = choice(TYPES)
    field_names = choice(
        [EXPECTED_DETAILS.get(event_type, ())] * 6 + [schemas.DETAILS.names, (), None]
    )
    value_pools = {"cargo": ROLES, "area": AREAS, "motivo": REASONS}
    details = field_names and {
        name: choice(pool)
        for name in field_names
        for keyword, pool in value_pools.items()
        if keyword in name
    }
    employee_id = choice(
        [SHARED_ID, choice(IDS[:70]), choice([*IDS[:70], *IDS[-5:], 900, 901, None])]
    )
    return [
        employee_id,
        event_type,
        choice(DATES * 3 + BAD_DATES),
        {} if field_names == () else details,
    ]


def _make_export_rows(rng, employees):
    rows = [row for row in employees if rng.random() < 0.9]
    extra_rows = [
        _make_employee(rng.choice, rng.choice([*IDS, None])) for _ in range(25)
    ]
    return rows + extra_rows + rng.sample(rows, 5)


def _make_feed_rows(rng, events):
    rows = [row for row in events if rng.random() < 0.85]
    return rows + rng.sample(rows, 20)


def _make_csv_files(rng, records):
    contents = [
        "",
        "\n \n",
        "id,nome",
        "\N{BOM}" + ",".join(schemas.EMPLOYEE_SOURCE.names),
    ]
    for start in range(0, len(records), 20):
        line_ending = rng.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        writer.writerow(
            rng.choice([schemas.EMPLOYEE_SOURCE.names] * 3 + [["ID", "NOME"]])
        )
        for employee_id, *fields in records[start : start + 20]:
            id_format = rng.choice(
                ["{}", "{}", "{}", " {} ", "{}.0", "{}0e-1", "MAT-{}", "NA"]
            )
            num_columns = rng.choice([5, 6, 6, 6, 7])
            writer.writerow([id_format.format(employee_id), *fields, ""][:num_columns])
            buffer.write(rng.choice([""] * 8 + [line_ending, "  " + line_ending]))
        contents.append(
            rng.choice(["", "\N{BOM}"]) + buffer.getvalue().removesuffix(line_ending)
        )
    return [(i, f"part-{i}.csv", content) for i, content in enumerate(contents)]


def _make_responses(rng, events):
    responses = [(200, body) for body in [*BAD_BODIES, "[]", " [ { } ]\n"]]
    for start in range(0, len(events), 30):
        records = []
        for row in events[start : start + 30]:
            fields = list(zip(schemas.MOVEMENT_SOURCE.names, row, strict=True))
            fields.append(
                ("extra", rng.choice([None, True, 1.5, "1", '"', [], {"a": {}}]))
            )
            if row[3] and rng.random() < 0.2:
                fields[3] = (
                    "detalhes",
                    {**row[3], "Nível": rng.choice([1, "s", [False]])},
                )
            records.append(dict(rng.sample(fields, rng.choice([4, 5, 5, 5, 5, 5]))))
        body = json.dumps(
            records, ensure_ascii=start % 60 == 0, indent=rng.choice([None, 1])
        )
        responses += [
            (rng.choice([200, 399]), body),
            (rng.choice([None, 400, 503, 200]), body),
        ]
    start_time = datetime(2025, 9, 23, 23, 50)
    return [
        (
            i,
            f"https://feed.invalid/{i // 3}",
            start_time + timedelta(minutes=i),
            *response,
        )
        for i, response in enumerate(responses)
    ]


def write_table(path, rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    base_employees = [_make_employee(rng.choice, employee_id) for employee_id in IDS]
    base_employees += [
        [200 + n, "Sem Eventos", "41", "Caixa", day, "Sede"]
        for n, day in enumerate(DATES)
    ]
    base_events = [_make_event(rng.choice) for _ in range(420)]
    base_events += [
        [910 + n, TERMINATION, "2024-09-23", {"area": "Fechada"}] for n in range(5)
    ]

    employees = [
        [*row, day]
        for day in EMPLOYEE_DAYS
        for row in _make_export_rows(rng, base_employees)
    ]
    employees.append([1, None, None, None, None, None, INVALID_DATA_DAY])
    movements = [
        [*row, day]
        for day in MOVEMENT_DAYS
        for row in _make_feed_rows(rng, base_events)
    ]
    for ingestion_date, event_date in zip(MOVEMENT_DAYS, DATES[3:], strict=False):
        movements.append([920, None, event_date, None, ingestion_date])
    movements.append([None, None, None, None, INVALID_DATA_DAY])
    requests = [
        (request_id, datetime(2025, 9, 24), sql)
        for request_id, sql in enumerate(REQUESTS, -1)
    ]
    tables = {
        "bronze_colaboradores": (employees, schemas.BRONZE_EMPLOYEES_NUMERIC_ID),
        "bronze_movimentacoes": (movements, schemas.BRONZE_MOVEMENTS),
        "employee_files": (
            _make_csv_files(rng, _make_export_rows(rng, base_employees)),
            schemas.EMPLOYEE_FILES,
        ),
        "movement_responses": (
            _make_responses(rng, _make_feed_rows(rng, base_events)),
            schemas.RESPONSES,
        ),
        "sql_requests": (requests, schemas.SQL_REQUESTS),
    }
    daily_files = [
        (*file, EMPLOYEE_DAYS[file[0] % 3]) for file in tables["employee_files"][0]
    ]
    daily_files += [
        (-n, "odd.csv", f"{header}\n{'x,' * 9}\n1", "2025-10-01")
        for n, header in EDGE_CASE_HEADERS
    ]
    tables["daily_employee_files"] = (daily_files, schemas.DAILY_EMPLOYEE_FILES)
    for name, (rows, schema) in tables.items():
        write_table(f"{output_dir}/{name}.parquet", rng.sample(rows, len(rows)), schema)

"""Explicit schemas for the sources and every layer, so reads never rely on schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

INGESTION_DAY = "dt_ingestao"
HIRE_DATE = "data_de_admissao"
EVENT_DATE = "data_movimentacao"
EVENT_TYPE = "tipo_movimentacao"
LAST_MOVEMENT = "data_ultima_movimentacao"
MOVEMENT_COUNT = "total_movimentacoes"
STATUS = "status_colaborador"
RISK = "risco_saida"


def record(*base_fields: StructField, **types: DataType) -> StructType:
    """Build a schema from existing fields, followed by a nullable field per keyword argument."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


def quoted(name: str) -> str:
    """Backtick-quote a source column name so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


EMPLOYEE_FILES = record(file_id=LONG, file_name=TEXT, csv_text=TEXT)
RESPONSES = record(
    response_id=LONG, url=TEXT, fetched_at=TIMESTAMP, status_code=INT, body_text=TEXT
)
DAILY_EMPLOYEE_FILES = record(*EMPLOYEE_FILES, dt_ingestao=TEXT)
DAILY_RESPONSES = record(*RESPONSES, dt_ingestao=TEXT)
REJECTED_FILES = record(
    *EMPLOYEE_FILES[:2], missing=TEXT, repeated=TEXT, dt_ingestao=TEXT
)
REJECTED_RESPONSES = record(*RESPONSES, outcome=TEXT, dt_ingestao=TEXT)
SQL_REQUESTS = record(request_id=LONG, asked_at=TIMESTAMP, sql_text=TEXT)

DETAILS = record(
    cargo=TEXT,
    area=TEXT,
    cargo_anterior=TEXT,
    novo_cargo=TEXT,
    area_anterior=TEXT,
    nova_area=TEXT,
    motivo=TEXT,
)
EMPLOYEE_SOURCE = record(
    id=TEXT, nome=TEXT, idade=TEXT, cargo=TEXT, data_de_admissao=TEXT, area=TEXT
)
MOVEMENT_SOURCE = record(
    colaborador_id=LONG,
    tipo_movimentacao=TEXT,
    data_movimentacao=TEXT,
    detalhes=DETAILS,
)

# Exports ingested from CSV store ids as strings. Partitions loaded by typed tools use numeric ids.
BRONZE_EMPLOYEES = record(*EMPLOYEE_SOURCE, dt_ingestao=TEXT)
BRONZE_EMPLOYEES_NUMERIC_ID = record(StructField("id", LONG), *BRONZE_EMPLOYEES[1:])
BRONZE_MOVEMENTS = record(*MOVEMENT_SOURCE, dt_ingestao=TEXT)

# Employee attributes, in the order used to break ties between rows with the same id.
EMPLOYEE_ATTRIBUTES = record(
    nome=TEXT, idade=INT, cargo=TEXT, data_de_admissao=DATE, area=TEXT
)
EMPLOYEE = record(StructField("id", LONG), *EMPLOYEE_ATTRIBUTES)
SILVER_EMPLOYEES = record(*EMPLOYEE, dt_ingestao=TEXT)
SILVER_MOVEMENTS = record(
    id=LONG, tipo_movimentacao=TEXT, data_movimentacao=DATE, detalhes=DETAILS
)

FACT = record(
    id=LONG,
    nome=TEXT,
    idade=INT,
    cargo=TEXT,
    area=TEXT,
    data_ultima_movimentacao=DATE,
    total_movimentacoes=LONG,
    logins_simulados=INT,
    status_colaborador=TEXT,
    risco_saida=TEXT,
)

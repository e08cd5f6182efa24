"""Cleaning rules that turn raw bronze rows into silver employees and career events.

Rows with null required columns are dropped before parsing, so a value that is present but
unparseable becomes null and its row is retained.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, IntegralType

from stafflake.functions.parsing import parse_date, to_int, to_long
from stafflake.labels import POSITION_DEFAULTS
from stafflake.operators.dedupe import dedupe_by_key, dedupe_rows
from stafflake.operators.rows import (
    fill_defaults,
    project_rename,
    require_not_null,
    trim_text,
)
from stafflake.schemas import (
    EMPLOYEE_ATTRIBUTES,
    EVENT_DATE,
    EVENT_TYPE,
    HIRE_DATE,
    INGESTION_DAY,
    SILVER_EMPLOYEES,
    quoted,
)

REQUIRED_EMPLOYEE_COLUMNS = ("id", "nome")
REQUIRED_MOVEMENT_COLUMNS = ("colaborador_id", EVENT_DATE)
TRIMMED_COLUMNS = ("nome", "cargo", "area")
MOVEMENT_COLUMN_MAPPING = {
    "colaborador_id": "id",
    EVENT_TYPE: EVENT_TYPE,
    EVENT_DATE: EVENT_DATE,
    "detalhes": "detalhes",
}


def parse_id(df: DataFrame, column: str = "id") -> Column:
    """Parse an integer or string id column as ``bigint``."""
    if isinstance(df.schema[column].dataType, IntegralType):
        return F.col(column).cast("bigint")
    return to_long(F.col(column))


def normalise_employees(bronze_df: DataFrame) -> DataFrame:
    """Apply row-level cleaning to employees without deduplicating."""
    return (
        bronze_df.transform(require_not_null, REQUIRED_EMPLOYEE_COLUMNS)
        .transform(fill_defaults, POSITION_DEFAULTS)
        .transform(trim_text, TRIMMED_COLUMNS)
        .withColumns(
            {
                "id": parse_id(bronze_df),
                "idade": to_int(F.col("idade")),
                HIRE_DATE: parse_date(F.col(HIRE_DATE)),
            }
        )
    )


def employee_tiebreak_order() -> list[Column]:
    """Return the sort order that makes deduplication deterministic regardless of input order."""
    return [F.asc_nulls_last(name) for name in EMPLOYEE_ATTRIBUTES.names]


def _dedupe_employees(bronze_df: DataFrame, keys: list[str]) -> DataFrame:
    extra_tiebreakers = [
        F.asc_nulls_last(quoted(field.name))
        for field in bronze_df.schema
        if field.name not in SILVER_EMPLOYEES.names
        and isinstance(field.dataType, AtomicType)
    ]
    return dedupe_by_key(
        normalise_employees(bronze_df),
        keys,
        [*employee_tiebreak_order(), *extra_tiebreakers],
    )


def clean_employees(bronze_df: DataFrame) -> DataFrame:
    """Clean a single export and deduplicate by id. Extra columns pass through."""
    return _dedupe_employees(bronze_df, ["id"])


def clean_employees_by_day(bronze_df: DataFrame) -> DataFrame:
    """Clean multiple exports and deduplicate by id within each ingestion day."""
    return _dedupe_employees(bronze_df, ["id", INGESTION_DAY])


def normalise_movements(bronze_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply row-level cleaning to events without deduplicating, retaining ``extra_columns``."""
    complete_df = require_not_null(bronze_df, REQUIRED_MOVEMENT_COLUMNS)
    events = project_rename(
        complete_df, MOVEMENT_COLUMN_MAPPING | {name: name for name in extra_columns}
    )
    return events.withColumns(
        {"id": parse_id(events), EVENT_DATE: parse_date(F.col(EVENT_DATE))}
    )


def clean_movements(bronze_df: DataFrame) -> DataFrame:
    """Clean feed rows and deduplicate on all columns, since events have no unique key."""
    return dedupe_rows(normalise_movements(bronze_df))


def clean_movements_by_day(bronze_df: DataFrame) -> DataFrame:
    """Clean multiple feeds and deduplicate events within each ingestion day."""
    return dedupe_rows(normalise_movements(bronze_df, INGESTION_DAY))

"""Projections and filters. All are shuffle-free and support streaming DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stafflake.days import DateLike, to_iso_date
from stafflake.schemas import EVENT_TYPE, INGESTION_DAY


def stamp_ingestion_date(
    rows: DataFrame, run_date: DateLike | None = None
) -> DataFrame:
    """Add the validated run date, today by default, as the string column ``dt_ingestao``."""
    return rows.withColumn(INGESTION_DAY, F.lit(to_iso_date(run_date)))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns), F.lit(True))


def require_not_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.filter(all_not_null(columns))


def fill_defaults(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls in each given column with its default value."""
    return rows.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()}
    )


def trim_text(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces from the columns, keeping tabs and non-breaking spaces."""
    return rows.withColumns({name: F.trim(name) for name in columns})


def project_rename(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using an old-to-new name mapping, in mapping order."""
    return rows.select(*(F.col(old).alias(new) for old, new in mapping.items()))


def filter_event_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Filter events to the given types. Case, accents and spaces must match exactly."""
    return events.filter(F.col(EVENT_TYPE).isin(*event_types))


def flatten_details(events: DataFrame) -> DataFrame:
    """Flatten ``detalhes`` into a ``has_detalhes`` flag and its fields, keeping column order."""
    index = events.columns.index("detalhes")
    return events.select(
        *events.columns[:index],
        F.isnotnull("detalhes").alias("has_detalhes"),
        "detalhes.*",
        *events.columns[index + 1 :],
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record. Records map names to columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
        for fields in records
    )
    return F.inline(F.array(*structs))

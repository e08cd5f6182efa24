"""Audits of raw source data, before ingestion normalises it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stafflake.frames import materialize
from stafflake.operators.aggregates import with_group_aggregates
from stafflake.operators.rows import explode_records
from stafflake.schemas import DETAILS, EMPLOYEE_SOURCE, MOVEMENT_SOURCE
from stafflake.sources.csv_exports import split_fields, split_records
from stafflake.sources.json_feed import OK, classify_responses, valid_body_or_null

_DECLARED_KEYS = [
    *MOVEMENT_SOURCE.names,
    *(f"detalhes.{name}" for name in DETAILS.names),
]

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def employee_file_audit(files: DataFrame) -> DataFrame:
    """Validate each archived CSV file's header and count records with too few or too many fields."""
    expected_columns = EMPLOYEE_SOURCE.names
    records = F.col("records")
    data_records = F.slice(records, 2, F.array_size(records))
    records_df = files.withColumn("records", split_records(F.col("csv_text")))
    field_counts_df = records_df.withColumn(
        "widths",
        F.transform(data_records, lambda line: F.array_size(split_fields(line))),
    )
    short_records = F.filter(
        "widths", lambda field_count: field_count < len(expected_columns)
    )
    long_records = F.filter(
        "widths", lambda field_count: field_count > len(expected_columns)
    )
    return field_counts_df.select(
        "file_id",
        "file_name",
        split_fields(F.get(records, 0))
        .eqNullSafe(F.lit(expected_columns))
        .alias("header_ok"),
        F.array_size("widths").cast("bigint").alias("record_count"),
        F.array_size(short_records).cast("bigint").alias("short_records"),
        F.array_size(long_records).cast("bigint").alias("long_records"),
    )


def fetch_report(responses: DataFrame) -> DataFrame:
    """Report each fetch's outcome and event count, and whether any fetch of its URL succeeded.

    Outcomes are materialized before aggregation, so each response is fetched and parsed once.
    """
    outcomes = classify_responses(responses).select(
        "response_id", "url", "outcome", "event_count"
    )
    any_succeeded = F.bool_or(F.col("outcome") == OK)
    return with_group_aggregates(
        materialize(outcomes), ["url"], url_served=any_succeeded
    )


def _count_json_members(marked_pages: DataFrame) -> DataFrame:
    """Count event fields, including those in ``detalhes``, by key and the value's first character.

    An exploded field is counted once per nested field; ``is_first`` flags one of those rows so
    callers can avoid double counting the parent.
    """
    events = marked_pages.select(
        F.explode(F.from_json("page", "array<map<string, string>>")).alias("event")
    )
    key, value = F.col("key"), F.col("value")
    details = F.when(
        (key == f"{_STRING_MARKER}detalhes") & value.startswith("{"), value
    )
    nested_fields = F.posexplode_outer(F.from_json(details, "map<string, string>"))
    fields = events.select(F.explode("event")).select(
        key, value, nested_fields.alias("place", "inner_key", "inner_value")
    )
    return fields.groupBy(
        key,
        F.substring(value, 1, 1).alias("start"),
        "inner_key",
        F.substring("inner_value", 1, 1).alias("inner_start"),
        (F.coalesce("place", F.lit(0)) == 0).alias("is_first"),
    ).count()


def _json_type(first_char: Column) -> Column:
    type_expr = F.when(first_char.isNull(), "null")
    for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(first_char == prefix, type_name)
    return type_expr.otherwise("number")


def feed_schema_drift(responses: DataFrame) -> DataFrame:
    """Count event keys and JSON types in valid responses, including those nested in ``detalhes``.

    Spark returns values with no declared type as strings, making the string "1" and the number 1
    indistinguishable. Prefixing every JSON string with a marker preserves the distinction.
    """
    marked_body = F.regexp_replace(
        valid_body_or_null(), _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"'
    )
    field_counts = _count_json_members(responses.select(marked_body.alias("page")))
    field_name, nested_name = (F.substr(key, F.lit(2)) for key in ("key", "inner_key"))
    top_level_field = {
        "key_path": F.when(F.col("is_first"), field_name),
        "start": F.col("start"),
    }
    nested_field = {
        "key_path": F.concat(field_name, F.lit("."), nested_name),
        "start": F.col("inner_start"),
    }
    return (
        field_counts.select("count", explode_records([top_level_field, nested_field]))
        .filter(F.isnotnull("key_path"))
        .groupBy("key_path", _json_type(F.col("start")).alias("json_type"))
        .agg(F.sum("count").alias("occurrences"))
        .withColumn("declared", F.col("key_path").isin(_DECLARED_KEYS))
    )

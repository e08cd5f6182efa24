"""Readers for the employee export: a directory of CSV files or an archive table of their contents.

Both use the same CSV dialect. Fields are separated by commas and records by LF or CRLF. Quoted
fields may contain commas, line breaks and doubled quotes; backslash is not an escape character. The
first record is the header. Fields are mapped either by position, padded with nulls or truncated to
fit the schema, or by the names in each file's header.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stafflake.errors import InvalidExportError
from stafflake.frames import materialize, spread
from stafflake.schemas import EMPLOYEE_FILES, EMPLOYEE_SOURCE
from stafflake.sources import text_files

OTHER_COLUMNS = "other_columns"

# Strings parsed as null in exports. These match the default NA values in pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and non-recursive, regardless of record length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_UNQUOTED_LINE = r'[^"\r\n]*+'
_LINE = rf"({_UNQUOTED_LINE}|{_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
# Matches a line whose last field has an unclosed quote.
_UNCLOSED_QUOTE_LINE = (
    rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
)


@dataclass(frozen=True)
class Export:
    """Records from files with valid headers, plus each file's header validation result."""

    records: DataFrame
    headers: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """Files with invalid headers, with their ``missing`` and ``repeated`` columns."""
        return self.headers.where(~_has_valid_header())

    def complete_records(self) -> DataFrame:
        """Return the records, raising if the export has no files or any file was rejected."""
        header_check = self.headers.orderBy(_has_valid_header(), "file_name").first()
        if header_check is None:
            raise InvalidExportError("the export has no file")
        if header_check.missing or header_check.repeated:
            error_details = (
                f"lacks [{header_check.missing}] and repeats [{header_check.repeated}]"
            )
            raise InvalidExportError(
                f"the header of {header_check.file_name} {error_details}"
            )
        return self.records


def _has_valid_header() -> Column:
    return F.concat("missing", "repeated") == ""


def _cast_fields(raw_values: list[Column], schema: StructType) -> list[Column]:
    return [
        F.when(~value.isin(*NULL_TOKENS), value)
        .try_cast(field.dataType)
        .alias(field.name)
        for value, field in zip(raw_values, schema, strict=True)
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = EMPLOYEE_SOURCE,
    multiline: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Read records from a CSV file or directory. Fails if the path does not exist.

    In ``strict`` mode, columns are resolved by name and an invalid header fails the read.

    An initial scan detects files with quoted line breaks. Each of those is read by a single task,
    and all others are split. If an export has none, ``multiline=False`` skips that scan. Any line
    that matches the schema's column names in order is then treated as a header, and a strict read
    fails on a file without one.
    """
    if strict and text_files.count_empty_files(spark, path):
        raise InvalidExportError(f"{path} has an empty file")
    if not multiline:
        return _parse_lines(text_files.read_lines(spark, path), schema, strict)
    lines_df = text_files.read_raw_lines(spark, path)
    lines_df = lines_df.withColumn("line", F.regexp_replace("text", r"\r\z", ""))
    layouts_df = materialize(_detect_file_layouts(lines_df))
    whole_file_names = [
        name for (name,) in layouts_df.where("is_whole").select("file_name").collect()
    ]
    whole_files_df = text_files.read_whole_files(
        spark, path, whole_file_names
    ).withColumnRenamed("text", "csv_text")
    splittable_df = layouts_df.where("NOT is_whole").select("file_name", "first_line")
    if not strict:
        fields_df = _drop_header_lines(lines_df, splittable_df).select(
            split_fields(F.col("line")).alias("fields")
        )
        return parse_csv_texts(whole_files_df, schema).union(
            _map_fields_by_position(fields_df, schema)
        )
    export = decode_export(whole_files_df, schema)
    splittable_df = _with_header_columns(splittable_df, F.col("first_line"), schema)
    records_df = _map_fields_by_name(
        _drop_header_lines(lines_df, splittable_df), schema, []
    )
    headers_df = export.headers.union(splittable_df.select(export.headers.columns))
    return Export(export.records.union(records_df), headers_df).complete_records()


def _detect_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return each file's first non-blank line and whether the file must be read whole."""
    text = F.col("text")
    line = F.col("line")
    position = F.col("place")
    # The lines don't show whether a trailing CR was followed by LF, so infer it from the file size,
    # allowing for an optional 3-byte BOM. Without an LF, the CR belongs to the last field.
    missing_final_lf = (F.max("file_size") - F.sum(F.octet_length(text) + 1)).isin(
        -1, 2
    )
    ends_in_cr = missing_final_lf & F.max_by(text.endswith("\r"), position)
    return lines_df.groupBy("file_name").agg(
        F.min_by(line, F.when(F.trim(line) != "", position)).alias("first_line"),
        (
            F.bool_or(text.contains('"') & text.rlike(_UNCLOSED_QUOTE_LINE))
            | ends_in_cr
        ).alias("is_whole"),
    )


def _drop_header_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the given files' lines, dropping blanks and one occurrence of each ``first_line``."""
    file_lines_df = lines_df.select("file_name", "line").join(
        F.broadcast(files_df), "file_name"
    )
    header_counts_df = (
        file_lines_df.where("line = first_line").groupBy(file_lines_df.columns).count()
    )
    repeated_header = F.explode(F.array_repeat("line", F.col("count").cast("int") - 1))
    repeated_headers_df = header_counts_df.withColumn("line", repeated_header).select(
        file_lines_df.columns
    )
    return file_lines_df.where("line != first_line AND trim(line) != ''").union(
        repeated_headers_df
    )


def _parse_files(files_df: DataFrame, schema: StructType, strict: bool) -> DataFrame:
    if strict:
        return decode_export(
            files_df.select("file_name", "csv_text"), schema
        ).complete_records()
    return parse_csv_texts(files_df, schema)


def _parse_lines(lines_df: DataFrame, schema: StructType, strict: bool) -> DataFrame:
    fields_df = lines_df.withColumn("fields", split_fields(F.col("text")))
    is_header = _normalize_column_names(
        F.slice("fields", 1, len(schema))
    ) == _normalize_column_names(F.lit(schema.names))
    if strict:
        files_df = fields_df.groupBy("file_name").agg(
            F.bool_or(is_header).alias("has_header")
        )
        if invalid_file := files_df.where("NOT has_header").first():
            raise InvalidExportError(
                f"{invalid_file.file_name} lacks the header {','.join(schema.names)}"
            )
    return _map_fields_by_position(fields_df.where(~is_header), schema)


def _map_fields_by_position(fields_df: DataFrame, schema: StructType) -> DataFrame:
    return fields_df.select(
        *_cast_fields([F.get("fields", i) for i in range(len(schema))], schema)
    )


def _normalize_column_names(names: Column) -> Column:
    return F.transform(
        names, lambda name: F.translate(name, ascii_uppercase, ascii_lowercase)
    )


def split_records(text: Column) -> Column:
    """Split a CSV file's contents into records, header first, skipping blank lines."""
    lines = F.regexp_extract_all(text_files.strip_bom(text), F.lit(_LINE))
    return F.filter(lines, lambda line: F.trim(line) != "")


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split one CSV record into unquoted fields."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_csv_texts(
    files_df: DataFrame, schema: StructType = EMPLOYEE_SOURCE
) -> DataFrame:
    """Parse records from a DataFrame with one file's contents per row in ``csv_text``."""
    lines_df = files_df.select(
        F.posexplode(split_records(F.col("csv_text"))).alias("place", "line")
    )
    fields_df = lines_df.where(F.col("place") > 0).select(
        split_fields(F.col("line")).alias("fields")
    )
    return _map_fields_by_position(fields_df, schema)


def decode_export(files_df: DataFrame, schema: StructType = EMPLOYEE_SOURCE) -> Export:
    """Parse files, given as ``file_name`` and ``csv_text``, resolving columns by header name.

    A header must contain each schema column exactly once, in any order and ignoring ASCII case. The
    names and values of extra CSV columns are stored as JSON in ``other_columns``. Other columns of
    ``files_df``, such as an id, pass through to the records.
    """
    passthrough_cols = files_df.drop("file_name", "csv_text").columns
    parsed_df = files_df.withColumn("lines", split_records(F.col("csv_text")))
    parsed_df = _with_header_columns(parsed_df, F.get("lines", 0), schema)
    data_lines = F.when(_has_valid_header(), F.slice("lines", 2, F.size("lines")))
    lines_df = parsed_df.select(
        *passthrough_cols,
        "header",
        "names",
        "others",
        F.explode(data_lines).alias("line"),
    )
    records_df = _map_fields_by_name(lines_df, schema, passthrough_cols)
    return Export(
        records_df,
        parsed_df.select(*passthrough_cols, "file_name", "missing", "repeated"),
    )


def _with_header_columns(
    files_df: DataFrame, header_line: Column, schema: StructType
) -> DataFrame:
    """Add the parsed ``header``, normalized ``names``, and missing, repeated and extra columns."""
    expected_names = [name.lower() for name in schema.names]

    def count_occurrences(name: Column) -> Column:
        return F.size(F.filter("names", lambda header_name: header_name == name))

    extra_indices = F.transform(
        "names", lambda name, i: F.when(~name.isin("", *expected_names), i)
    )
    return (
        files_df.withColumn("header", split_fields(F.coalesce(header_line, F.lit(""))))
        .withColumn("names", _normalize_column_names(F.col("header")))
        .withColumns(
            {
                "missing": F.filter(
                    F.lit(expected_names), lambda name: count_occurrences(name) == 0
                ),
                "repeated": F.filter(
                    F.lit(expected_names), lambda name: count_occurrences(name) > 1
                ),
                "others": F.array_compact(extra_indices),
            }
        )
        .withColumns(
            {name: F.array_join(name, ",") for name in ("missing", "repeated")}
        )
    )


def _map_fields_by_name(
    lines_df: DataFrame, schema: StructType, passthrough_cols: list[str]
) -> DataFrame:
    header, fields = F.col("header"), F.col("fields")
    expected_names = [name.lower() for name in schema.names]
    raw_values = [
        F.get(fields, F.array_position("names", name).cast("int") - 1)
        for name in expected_names
    ]
    extra_fields = F.transform(
        "others",
        lambda i: F.struct(header[i].alias("name"), F.get(fields, i).alias("value")),
    )
    return lines_df.withColumn("fields", split_fields(F.col("line"))).select(
        *passthrough_cols,
        *_cast_fields(raw_values, schema),
        F.when(F.size("others") > 0, F.to_json(extra_fields)).alias(OTHER_COLUMNS),
    )


def read_file_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with one row per exported file. Fails if the path does not exist."""
    return spread(spark.read.schema(EMPLOYEE_FILES).parquet(path))


def read_csv_archive(
    spark: SparkSession,
    path: str,
    schema: StructType = EMPLOYEE_SOURCE,
    strict: bool = False,
) -> DataFrame:
    """Parse all CSV files archived in a Parquet table, using the same rules as ``read_csv``."""
    return _parse_files(read_file_archive(spark, path), schema, strict)

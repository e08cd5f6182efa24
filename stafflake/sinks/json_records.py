"""JSON serialization and export of DataFrame rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake import files

_JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def to_json_records(rows: DataFrame) -> DataFrame:
    """Serialize each row as a compact JSON object in the ``record`` column.

    Keys follow the column order. Nulls are kept, dates become ISO strings and numbers stay numeric.
    """
    return rows.select(F.to_json(F.struct("*"), _JSON_OPTIONS).alias("record"))


def write_json_records(rows: DataFrame, path: str) -> None:
    """Write rows as UTF-8 JSON Lines files, overwriting any previous export.

    Fails if the directory contains anything other than a previous export.
    """
    files.require_safe_to_overwrite(rows.sparkSession, path)
    to_json_records(rows).write.mode("overwrite").text(path)

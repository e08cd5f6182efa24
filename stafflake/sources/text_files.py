"""Whole-file and line-based UTF-8 text readers for the CSV and JSON parsers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stafflake.frames import spread


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark (BOM)."""
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def read_whole_files(
    spark: SparkSession, path: str, file_paths: list[str] | None = None
) -> DataFrame:
    """Read each non-empty file as a row of ``file_name`` and ``text``. Fail if ``path`` is missing.

    If given, only ``file_paths`` are opened. They must match the line readers' ``file_name`` values.
    """
    files_df = spark.read.format("binaryFile").load(path)
    if file_paths is not None:
        files_df = files_df.filter(F.col("_metadata.file_path").isin(file_paths))
    return spread(
        files_df.selectExpr("path AS file_name", "CAST(content AS STRING) AS text")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank line as a row of ``file_name`` and ``text``. Large files are split.

    Lines end in LF or CRLF. A lone CR is not treated as a line separator.
    """
    text = F.regexp_replace(strip_bom(F.col("value")), r"\r\z", "")
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), text.alias("text")
    )
    return lines_df.filter(F.trim("text") != "")


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each LF-delimited line, unmodified, as ``text``. Large files are split.

    Each row also has ``file_name``, ``file_size`` and ``place``, a sort key for the line order.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        "_metadata.file_size",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.col("value").alias("text"),
    )


def count_empty_files(spark: SparkSession, path: str) -> int:
    """Count zero-byte files, which Spark's readers silently skip."""
    files_df = spark.read.format("binaryFile").load(path)
    return len(files_df._jdf.inputFiles()) - files_df.count()

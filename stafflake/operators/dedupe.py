"""Deduplication operators. Each drops most duplicates map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, treating nulls as equal."""
    return df.distinct()


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 in ``rank_col``.

    Spark also applies the limit map-side, so each task shuffles few rows even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """Keep one row per key: the first by ``order_by``, or an arbitrary one if it is omitted."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return one row per key with the greatest ``order_by`` value, sorting nulls last."""
    return dedupe_by_key(df, [key], [F.desc_nulls_last(order_by)])


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``, treating nulls as equal.

    A single aggregation removes both duplicates and existing rows, whereas a distinct followed by
    an anti join would shuffle the new rows twice.
    """
    flagged = df.withColumn("_seen", F.lit(False)).unionByName(
        existing_df.select(*df.columns, F.lit(True).alias("_seen"))
    )
    deduped = flagged.groupBy(*df.columns).agg(F.bool_or("_seen").alias("_seen"))
    return deduped.filter(~F.col("_seen")).drop("_seen")


def find_new_rows_by_digest(
    df: DataFrame, existing_df: DataFrame, wide_col: str, digest: Column
) -> DataFrame:
    """Like ``find_new_rows``, but shuffle only a ``digest`` of ``wide_col`` for existing rows."""
    narrow_cols = [name for name in df.columns if name != wide_col]
    existing = existing_df.select(
        *narrow_cols, digest.alias("_digest"), F.lit(True).alias("_seen")
    )
    incoming = df.withColumns({"_digest": digest, "_seen": F.lit(False)})
    flagged = incoming.unionByName(existing, allowMissingColumns=True)
    deduped = dedupe_by_key(flagged, [*narrow_cols, "_digest"], [F.desc("_seen")])
    return deduped.filter(~F.col("_seen")).select(*df.columns)

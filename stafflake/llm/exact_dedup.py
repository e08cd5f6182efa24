"""Sort-based exact deduplication of texts, using only DataFrame operations.

Rows are range-partitioned on their normalised bytes using sampled boundaries. Each task sorts its
partition, spilling if needed, and keeps a row unless its full content equals the previous row's.
Hashes are used only for partitioning, so a collision can never merge two distinct texts.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stafflake.llm.corpus import row_struct, text_or_empty
from stafflake.operators.joins import attach
from stafflake.operators.skew import SALT_COLUMN, HotKeys

Normaliser = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

# The range key is a prefix of this many bytes plus a hash of the full content. This keeps the
# boundary sample small while still distributing texts with a common prefix across partitions.
_RANGE_KEY_BYTES = 32
_ID_ORDERS = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def unchanged(text: Column) -> Column:
    """Return the text without normalisation."""
    return text


def fold_case_and_spacing(text: Column) -> Column:
    """Lowercase the text, collapse each run of whitespace to one space, and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def mark_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``content`` for every row.

    ``content`` is the normalised text in UTF-8. In each group with equal content, exactly one row
    is ``kept``, even if rows are fully duplicated: the one with the smallest or largest id, which
    becomes the group's ``keep_id``. Null ids rank last. Null and empty texts form one group.
    Texts are compared in full regardless of length. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    marked = _mark_duplicate_rows(docs, normalise, keep)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "content")


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with their original columns."""
    return _mark_duplicate_rows(docs, normalise, keep).filter("kept").select("row.*")


def _mark_duplicate_rows(
    docs: DataFrame, normalise: Normaliser, keep: KeepPolicy
) -> DataFrame:
    def to_content(text: Column) -> Column:
        return F.coalesce(normalise(F.coalesce(text, F.lit(""))), F.lit("")).cast(
            "binary"
        )

    def sort_and_mark(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        partitioned = df.repartitionByRange(*partition_keys)
        with_content = partitioned.withColumn("content", to_content(F.col("row.text")))
        return _mark_adjacent_duplicates(
            with_content, partition_keys, _ID_ORDERS[keep]("doc_id")
        )

    df = docs.select(
        F.col("doc_id").cast("long"),
        F.substring(to_content(text_or_empty()), 1, _RANGE_KEY_BYTES).alias("opening"),
        F.xxhash64(to_content(text_or_empty())).alias("digest"),
        F.lit(1).alias("weight"),
        row_struct(docs),
    )
    hot_keys = HotKeys.of(df, ["digest"])
    df = hot_keys.scatter(df, by=["doc_id"])
    salted_keys = ["opening", "digest", SALT_COLUMN]

    # Hot keys are deduplicated per salt bucket, then a second, small sort merges the results.
    partials = sort_and_mark(hot_keys.only(df), salted_keys).filter("kept")
    merged = sort_and_mark(
        partials.withColumn("weight", F.col("group_size")), ["opening", "digest"]
    )
    overrides = merged.select(
        "digest",
        SALT_COLUMN,
        F.struct("keep_id", "group_size", "kept").alias("final"),
        F.col("doc_id").alias("keep_id"),
    )
    marked = attach(
        sort_and_mark(df, salted_keys),
        F.broadcast(overrides),
        ["digest", SALT_COLUMN, "keep_id"],
    )
    return marked.withColumns(
        {
            "keep_id": F.coalesce("final.keep_id", "keep_id"),
            "group_size": F.coalesce("final.group_size", "group_size"),
            "kept": F.col("kept") & F.coalesce("final.kept", F.lit(True)),
        }
    )


def _mark_adjacent_duplicates(
    df: DataFrame, partition_keys: Sequence[str], id_order: Column
) -> DataFrame:
    """Mark runs of equal content. Both windows reuse the range partitioning and share one sort."""
    partition_window = Window.partitionBy(*partition_keys).orderBy("content", id_order)
    group_window = Window.partitionBy(*partition_keys, "content").orderBy(id_order)
    full_group = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_in_group = ~F.col("content").eqNullSafe(
        F.lag("content").over(partition_window)
    )
    return df.withColumn("kept", is_first_in_group).withColumns(
        {
            "keep_id": F.first("doc_id").over(full_group),
            "group_size": F.sum("weight").over(full_group),
        }
    )

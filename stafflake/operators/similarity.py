"""Exact search for strings within edit distance 1, without pairwise comparison.

Two strings are one edit apart when both match a pattern with a single wildcard that stands for zero
or one character. All strings sharing a pattern match each other, so linking each to the pattern's
minimum id yields the same connected components as comparing all pairs.

A string of length n matches 2n + 1 patterns. To avoid generating them all, the search first removes
one window at a time from each string, and only expands windows where another string has the same
remainder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stafflake.frames import materialize
from stafflake.operators.aggregates import with_group_aggregates
from stafflake.operators.joins import attach

_MIN_WINDOW_WIDTH = 12


def _split_into_windows(texts: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    """Return each window's substring (``piece``) and remainder hash, for both pattern lengths."""
    text, length, width, offset = (
        F.col(name) for name in ("text", "length", "width", "offset")
    )
    # The gap is 1 when the wildcard matches zero characters, so the pattern is longer than the text.
    gap = F.col("gap")
    windows = (
        texts.withColumn("gap", F.explode(F.lit([0, 1])))
        .withColumn("length", F.length(text) + gap)
        .filter(length > 0)
        .withColumn(
            "width", F.greatest(F.sqrt(length).cast("int"), F.lit(_MIN_WINDOW_WIDTH))
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), length - 1, width)))
    )
    remainder = F.concat(F.left(text, offset), F.substr(text, offset + width - gap + 1))
    context = F.to_json(
        F.struct(*blocking_keys, length, offset, remainder.alias("rest"))
    )
    return windows.select(
        "id",
        "gap",
        F.substr(text, offset + 1, width - gap).alias("piece"),
        F.unhex(F.sha2(context, 256)).alias("context"),
    )


def _build_pattern_edges(windows: DataFrame) -> DataFrame:
    """Build edges between ids whose substrings match the same pattern in the same context."""
    substring = F.col("piece")
    position = F.col("place")
    gap = F.col("gap")
    positions = F.explode(F.sequence(F.lit(0), F.length(substring) + gap - 1))
    fixed_chars = F.concat(
        F.left(substring, position), F.substr(substring, position + 2 - gap)
    )
    # Distinct texts sharing a pattern differ by one character, so alphabet size bounds this window.
    pattern_window = Window.partitionBy("context", position, fixed_chars)
    return windows.withColumn("place", positions).select(
        F.col("id").alias("source"), F.min("id").over(pattern_window).alias("target")
    )


def find_one_edit_edges(df: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    """Build edges between rows whose ``text`` values are within edit distance 1.

    ``id`` must be unique, and only rows with equal ``blocking_keys`` can match. The edge table has
    the same connected components as the set of all matching pairs, but grows linearly even if one
    block is very large.
    """
    texts = materialize(df.select("id", "text", *blocking_keys))
    exact_matches = with_group_aggregates(
        texts, [*blocking_keys, "text"], target=F.min("id")
    )
    distinct_texts = texts.groupBy(*blocking_keys, "text").agg(F.min("id").alias("id"))

    windows = _split_into_windows(distinct_texts, blocking_keys)
    shared_contexts = (
        windows.groupBy("context").count().filter(F.col("count") > 1).select("context")
    )
    fuzzy_edges = _build_pattern_edges(
        attach(windows, shared_contexts, ["context"], "inner")
    )
    edges = fuzzy_edges.unionByName(exact_matches.selectExpr("id AS source", "target"))
    return edges.filter(F.col("source") != F.col("target"))

"""Skew-resistant aggregations that never shuffle all rows of a group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stafflake.functions.numbers import count_or_zero
from stafflake.operators.joins import attach


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Count the rows for each key as ``row_count``."""
    return df.groupBy(key).agg(F.count("*").alias("row_count"))


def flag_keys(df: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Return the distinct keys of rows matching the predicate, with ``flagged`` set to true."""
    return (
        df.filter(predicate).select(key).distinct().withColumn("flagged", F.lit(True))
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and join the results back to each row.

    This replaces an unbounded window, which would send all rows of a hot key to one task.
    """
    agg_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return attach(df, agg_df, keys)


def day_statistics(
    df: DataFrame, keys: Sequence[str], days_col: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``row_count``, ``mean`` and exact percentiles of a duration in days, per key.

    Percentiles use linear interpolation. They are computed from a histogram, whose size per key is
    bounded by the date range rather than the row count.
    """
    histogram = df.groupBy(*keys, days_col).agg(F.count("*").alias("_rows"))
    return histogram.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"),
        (F.sum(F.col(days_col) * F.col("_rows")) / F.sum("_rows")).alias("mean"),
        *(
            F.percentile(days_col, fraction, F.col("_rows")).alias(name)
            for name, fraction in percentiles.items()
        ),
    )


def count_later_events(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """For each distinct key and date in ``probes``, count that key's strictly later events.

    Returns the count as ``later_count`` and the next event date as ``next_day``. Both inputs are
    unioned into one timeline per key, which avoids a range join between probes and events.
    """
    combined = probes.select(*keys, date_col, F.lit(True).alias("_probe")).unionByName(
        events.select(*keys, date_col, F.lit(False).alias("_probe"))
    )
    timeline = combined.groupBy(*keys, date_col).agg(
        F.bool_or("_probe").alias("_probed"),
        F.count_if(~F.col("_probe")).alias("_events"),
    )
    desc_window = Window.partitionBy(*keys).orderBy(F.desc(date_col))
    later_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    with_later_events = timeline.withColumns(
        {
            "later_count": count_or_zero(F.sum("_events").over(later_window)),
            "next_day": F.min(F.when(F.col("_events") > 0, F.col(date_col))).over(
                later_window
            ),
        }
    )
    return with_later_events.filter("_probed").drop("_probed", "_events")

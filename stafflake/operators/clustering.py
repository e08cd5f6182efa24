"""Weighted k-means with deterministic initialisation, so that clusters are reproducible.

Each input row has a ``point`` array and a ``weight``. Each iteration is a single aggregation, and
only the centres are collected to the driver. MLlib's k-means does not accept initial centres, and
its random initialisation depends on how the input is partitioned.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stafflake.frames import materialize

Centres = list[list[float]]


def _squared_distances(centres: Centres) -> str:
    """Build a SQL expression for the array of squared distances from ``point`` to each centre."""

    def squared_distance_sql(centre: list[float]) -> str:
        diffs = (f"(point[{axis}] - {value!r}D)" for axis, value in enumerate(centre))
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return f"array({', '.join(map(squared_distance_sql, centres))})"


def nearest_centre(centres: Centres) -> Column:
    """Return the zero-based index of the centre nearest to ``point``, or the lowest if tied."""
    distances = _squared_distances(centres)
    return F.expr(
        f"CAST(array_position({distances}, array_min({distances})) - 1 AS INT)"
    )


def _weighted_mean(dimensions: int) -> Column:
    means = (f"sum(point[{axis}] * weight) / sum(weight)" for axis in range(dimensions))
    return F.expr(f"array({', '.join(means)})")


def _init_centres_by_quantiles(points: DataFrame, dimensions: int, k: int) -> Centres:
    """Split each axis into equal-weight bins and return the bin means of the lowest-variance split.

    Points are pre-aggregated by coordinate, so each window has one row per distinct value.
    """
    axis_values = (
        points.select("*", F.posexplode("point").alias("axis", "value"))
        .groupBy("axis", "value")
        .agg(_weighted_mean(dimensions).alias("point"), F.sum("weight").alias("weight"))
    )
    window = Window.partitionBy("axis")
    cumulative = F.sum("weight").over(window.orderBy("value"))
    total = F.sum("weight").over(window)
    intervals = axis_values.withColumns(
        {
            "low": (cumulative - F.col("weight")) * k / total,
            "high": cumulative * k / total,
        }
    )
    overlap = F.least("high", F.col("slice") + 1) - F.greatest("low", "slice")
    binned = intervals.withColumn(
        "slice", F.explode(F.sequence(F.floor("low"), F.ceil("high") - 1))
    )
    bins = binned.withColumn("weight", overlap).groupBy("axis", "slice")
    means_by_axis: dict[int, Centres] = {}
    for axis, _, mean in sorted(bins.agg(_weighted_mean(dimensions)).collect()):
        means_by_axis.setdefault(axis, []).append(mean)
    # With equal-weight bins, maximising the variance of the means minimises within-bin variance.
    return max(
        means_by_axis.values(),
        key=lambda means: np.var(means, axis=0).sum(),
        default=[],
    )


def _find_farthest_point(points: DataFrame, centres: Centres) -> Centres:
    min_sq_distance = F.array_min(F.expr(_squared_distances(centres)))
    candidates = points.filter(min_sq_distance > 1e-18).orderBy(
        min_sq_distance.desc(), "point"
    )
    return [row.point for row in candidates.take(1)]


def _compute_cluster_means(
    points: DataFrame, centres: Centres, prev_centres: Centres
) -> tuple[Centres, float]:
    """Return the means of the non-empty clusters and the fraction of weight reassigned."""
    assigned = points.withColumns(
        {"cluster": nearest_centre(centres), "before": nearest_centre(prev_centres)}
    )
    cluster_stats = assigned.groupBy("cluster").agg(
        _weighted_mean(len(centres[0])).alias("mean"),
        F.expr("sum(weight) AS total"),
        F.expr("sum(if(cluster = before, 0, weight)) AS moved"),
    )
    rows = sorted(cluster_stats.collect())
    reassigned_fraction = sum(row.moved for row in rows) / sum(
        row.total for row in rows
    )
    return [row.mean for row in rows], reassigned_fraction


def k_means(
    points: DataFrame, dimensions: int, k: int, tolerance: float = 0.01
) -> Centres:
    """Run weighted k-means until convergence and return the cluster centres.

    Converges when updating the centres reassigns at most a ``tolerance`` fraction of the weight.
    The squared error never increases, so it is no worse than that of equal-weight bins along any
    axis. An empty cluster is reseeded at the farthest point; fewer than ``k`` centres are returned
    only if there are too few distinct points.
    """
    points = materialize(points)
    centres = prev_centres = _init_centres_by_quantiles(points, dimensions, k)
    cluster_ids_stable = False
    while centres:
        means, reassigned_fraction = _compute_cluster_means(
            points, centres, prev_centres
        )
        if cluster_ids_stable and reassigned_fraction <= tolerance:
            break
        reseeded = _find_farthest_point(points, means) if len(means) < k else []
        cluster_ids_stable = len(means) == len(centres) and not reseeded
        prev_centres, centres = centres, means + reseeded
    return prev_centres

"""Message passing and PageRank over weighted edges from ``source`` to ``target``."""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake.frames import materialize
from stafflake.operators.rows import explode_records

_STEPS_PER_PASS = 10
# A node's amount at the start of a pass and after each step, and the deltas between steps.
_AMOUNT_COLUMNS = [f"after_{step}" for step in range(_STEPS_PER_PASS + 1)]
_DELTA_EXPRESSIONS = [
    f"({after} - {before})" for before, after in pairwise(_AMOUNT_COLUMNS)
]


def propagate(amounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate each ``node``'s ``amount`` along its edges, summing by target with ``weight``.

    Each edge also adds a constant ``inflow`` to its target. Every node needs a self-loop, of any
    weight, so that the node and any extra columns are preserved in the result.
    """
    extra_cols = [name for name in amounts.columns if name not in ("node", "amount")]
    messages = edges.join(
        amounts.withColumnRenamed("node", "source").hint("shuffle_hash"), "source"
    )
    return messages.groupBy(F.expr("target AS node")).agg(
        F.expr("sum(amount * weight + inflow) AS amount"),
        *(
            F.expr(f"max({name}) FILTER (WHERE source = target) AS {name}")
            for name in extra_cols
        ),
    )


def _run_pass(ranks: DataFrame, graph: DataFrame) -> DataFrame:
    """Run several propagation steps in one query and materialize the amounts from every step."""
    iterates = ranks.select("node", "amount")
    for name in _AMOUNT_COLUMNS[:-1]:
        iterates = propagate(iterates.withColumn(name, F.col("amount")), graph)
    return materialize(iterates.withColumnRenamed("amount", _AMOUNT_COLUMNS[-1]))


def _fit_extrapolation_weights(iterates: DataFrame) -> list[float]:
    """Fit per-step weights that sum to 1 and minimise the combined residual of a pass."""
    sums = (
        f"sum({left} * {right} / {_AMOUNT_COLUMNS[-1]})"
        for left in _DELTA_EXPRESSIONS
        for right in _DELTA_EXPRESSIONS
    )
    (inner_products,) = iterates.selectExpr(f"array({', '.join(sums)})").first()
    gram_matrix = np.reshape(inner_products, (_STEPS_PER_PASS, _STEPS_PER_PASS))
    # Regularise: a small graph has fewer independent deltas than steps, making the matrix singular.
    ridge = np.eye(_STEPS_PER_PASS) * (np.trace(gram_matrix) * 1e-14 or 1)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(_STEPS_PER_PASS))
    return (weights / weights.sum()).tolist()


def _weighted_sum_sql(weights: list[float], terms: list[str]) -> str:
    return " + ".join(
        f"{weight!r}D * {term}" for weight, term in zip(weights, terms, strict=True)
    )


def _solve_fixed_point(graph: DataFrame, tolerance: float) -> DataFrame:
    """Iterate ``propagate`` to a fixed point and normalise the amounts to sum to 1.

    Each pass ends with the optimal linear combination of its iterates rather than just the last one
    (reduced rank extrapolation), which typically saves more than half of the shuffles.
    """
    ranks = graph.filter("source = target").selectExpr(
        "source AS node", "inflow AS amount"
    )
    while True:
        iterates = _run_pass(ranks, graph)
        weights = _fit_extrapolation_weights(iterates)
        ranks = iterates.selectExpr(
            "node",
            f"greatest({_weighted_sum_sql(weights, _AMOUNT_COLUMNS[1:])}, 1D) AS amount",
            f"{_weighted_sum_sql(weights, _DELTA_EXPRESSIONS)} AS move",
        )
        total, max_relative_delta = ranks.selectExpr(
            "sum(amount)", "max(abs(move) / amount)"
        ).first()
        if max_relative_delta <= tolerance:
            return ranks.select("node", (F.col("amount") / total).alias("score"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, normalised to sum to 1.

    The ``weight`` values of each source's edges must sum to 1. Dangling nodes distribute their
    score over all nodes. Iterates until no score's relative change exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    source, target = F.col("source"), F.col("target")
    damped_edge = {
        "source": source,
        "target": target,
        "weight": F.col("weight") * damping,
    }
    self_loops = [
        {"source": node, "target": node, "weight": 0.0} for node in (source, target)
    ]
    grouped_edges = edges.select(explode_records([damped_edge, *self_loops])).groupBy(
        source, target
    )
    # The uniform term (teleportation and dangling nodes) only scales the solution, so set it to 1.
    inflow = (source == target).cast("double").alias("inflow")
    graph = materialize(grouped_edges.agg(F.sum("weight").alias("weight"), inflow))
    if graph.isEmpty():
        return graph.selectExpr("source AS node", "weight AS score")
    return _solve_fixed_point(graph, tolerance)

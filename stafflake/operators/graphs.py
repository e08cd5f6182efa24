"""Graph algorithms as iterative joins over an edge table with ``source`` and ``target`` columns.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
Only counts are collected to the driver between iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake.frames import materialize
from stafflake.operators.aggregates import with_group_aggregates
from stafflake.operators.rows import explode_records


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path length, ``steps``, from each node to every other reachable node.

    Each iteration extends the longest paths found so far by every known path, doubling the search
    depth, and materializes only the newly found pairs.
    """
    pair_keys = ["source", "target"]
    not_self_loop = F.col("source") != F.col("target")
    direct_paths = edges.filter(not_self_loop).select(
        *pair_keys, F.lit(1).alias("steps")
    )
    paths = new_paths = materialize(direct_paths.distinct())
    depth = 1
    while not (frontier := new_paths.filter(F.col("steps") == depth)).isEmpty():
        suffixes = paths.withColumnRenamed("source", "via")
        extended = frontier.selectExpr("source", "target AS via").join(suffixes, "via")
        shortest = extended.groupBy(*pair_keys).agg(
            (F.min("steps") + depth).alias("steps")
        )
        new_paths = materialize(
            shortest.filter(not_self_loop).join(paths, pair_keys, "left_anti")
        )
        paths = paths.unionByName(new_paths)
        depth = 2 * depth
    return paths


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    node, parent = F.col("node"), F.col("parent")
    bidirectional = edges.select(
        explode_records(
            [{"centre": node, "other": parent}, {"centre": parent, "other": node}]
        )
    )
    stars = with_group_aggregates(
        bidirectional, ["centre"], parent=F.min(F.least("centre", "other"))
    )
    return stars.filter(F.col("other") > F.col("centre")).selectExpr(
        "other AS node", "parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    stars = with_group_aggregates(edges, ["node"], least=F.min("parent"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return stars.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with the minimum node id of its ``component``.

    Edges are treated as undirected. Uses the alternating large-star and small-star algorithm
    (Kiveris et al., 2014), whose iteration count grows logarithmically with component size.
    """
    oriented_edges = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("parent"),
    )
    parent_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    members = parent_edges.select(
        F.explode(F.array("node", "parent")).alias("node"),
        F.col("parent").alias("component"),
    )
    return members.distinct()

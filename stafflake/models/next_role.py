"""Next-role recommendations based on historical promotions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake.days import DateLike
from stafflake.frames import materialize
from stafflake.functions.dates import date_or_today
from stafflake.functions.numbers import count_or_zero, sum_if
from stafflake.operators.dedupe import top_n_per_key
from stafflake.operators.joins import attach
from stafflake.plans.mobility import promotion_edges
from stafflake.schemas import EVENT_DATE
from stafflake.sinks.parquet import overwrite_table, materialize_table


def _count_promotions(movements: DataFrame, last_training_day: DateLike) -> DataFrame:
    transitions = promotion_edges(movements).filter(F.col("source") != F.col("target"))
    is_training = F.col(EVENT_DATE) <= date_or_today(last_training_day)
    return transitions.groupBy(F.col("source").alias("cargo"), "target").agg(
        F.count_if(is_training).alias("earlier"),
        F.count_if(~is_training).alias("later"),
    )


def _recommend_roles(training: DataFrame, top_n: int) -> DataFrame:
    """Recommend each role's most frequent successors, padded with the most frequent overall."""
    top_per_role = top_n_per_key(
        training, ["cargo"], [F.desc("earlier"), "target"], top_n
    )
    ranked_targets = F.sort_array(F.collect_list(F.struct("place", "target")))["target"]
    # Take one extra, since the source role may be in the list and is excluded below.
    top_overall = (
        training.groupBy("target")
        .agg((-F.sum("earlier")).alias("place"))
        .orderBy("place", "target")
        .limit(top_n + 1)
    )
    candidates = F.array_union("successors", top_overall.agg(ranked_targets).scalar())
    selected = F.slice(F.array_except(candidates, F.array("cargo")), 1, top_n)
    return (
        top_per_role.groupBy("cargo")
        .agg(ranked_targets.alias("successors"))
        .withColumn("chosen", selected)
        .select("cargo", F.posexplode("chosen"))
        .selectExpr("cargo", "pos + 1 AS place", "col AS suggested_role")
    )


def _compute_hit_rate(counts: DataFrame, suggestions: DataFrame) -> DataFrame:
    suggestions_by_role = suggestions.groupBy("cargo").agg(
        F.collect_list("suggested_role").alias("offered")
    )
    totals = attach(counts, suggestions_by_role, ["cargo"], "inner").agg(
        count_or_zero(F.sum("later")).alias("promotions"),
        sum_if(F.array_contains("offered", F.col("target")), "later").alias("hits"),
    )
    return totals.withColumn("hit_rate", F.try_divide("hits", "promotions"))


def recommend_next_roles(
    movements: DataFrame, last_training_day: DateLike, output_dir: str, top_n: int = 3
) -> DataFrame:
    """Recommend ``top_n`` other roles, best first, for each role that people were promoted from.

    Writes ``suggestions`` and ``metrics`` (the hit rate on promotions after ``last_training_day``)
    to ``output_dir``.
    """
    counts = materialize(_count_promotions(movements, last_training_day))
    training = counts.filter(F.col("earlier") > 0)
    suggestions = materialize_table(
        _recommend_roles(training, top_n), f"{output_dir}/suggestions"
    )
    overwrite_table(_compute_hit_rate(counts, suggestions), f"{output_dir}/metrics")
    return suggestions

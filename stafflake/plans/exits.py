"""Attrition reports: exit reasons, monthly trends, exposure to colleague exits and rehire rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stafflake.frames import materialize
from stafflake.functions.dates import month_number
from stafflake.functions.numbers import count_or_zero, sum_if
from stafflake.labels import UNKNOWN_REASON
from stafflake.operators.aggregates import count_later_events
from stafflake.operators.dedupe import top_n_per_key
from stafflake.operators.joins import attach
from stafflake.operators.rows import fill_defaults
from stafflake.plans.fact import active_in_role
from stafflake.schemas import LAST_MOVEMENT

_BASELINE_MONTHS = 12


def monthly_exits(exits: DataFrame) -> DataFrame:
    """Count exits per department and calendar month, omitting months with no exits."""
    month = F.trunc("exit_date", "month").alias("month_start")
    return exits.groupBy("area", month).agg(F.count("*").alias("exits"))


def termination_reasons(exits: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the most frequent exit reasons per year and department, with their share of exits."""
    keys = ["exit_year", "area"]
    reasons = (
        fill_defaults(exits, {"motivo": UNKNOWN_REASON})
        .groupBy(F.year("exit_date").alias("exit_year"), "area", "motivo")
        .agg(F.count("*").alias("exits"))
    )
    totals = reasons.groupBy(*keys).agg(F.sum("exits").alias("all_exits"))
    top_reasons = top_n_per_key(reasons, keys, [F.desc("exits"), "motivo"], top_n)
    return attach(top_reasons, totals, keys).select(
        *keys,
        "place",
        "motivo",
        "exits",
        (F.col("exits") / F.col("all_exits")).alias("share")
    )


def rehire_rates(breaks: DataFrame) -> DataFrame:
    """Compute the rehire rate and median days to rehire per exit reason in ``career_breaks``."""
    break_counts = (
        fill_defaults(breaks, {"motivo": UNKNOWN_REASON})
        .groupBy("motivo", "days_away")
        .count()
    )
    exits = F.sum("count")
    rehires = sum_if(F.isnotnull("days_away"), "count")
    return break_counts.groupBy("motivo").agg(
        exits.alias("exits"),
        rehires.alias("rehires"),
        (rehires / exits).alias("rehire_rate"),
        F.percentile("days_away", 0.5, F.col("count")).alias("median_days_away"),
    )


def termination_spikes(
    exits: DataFrame, min_exits: int = 5, factor: float = 3
) -> DataFrame:
    """Find months when a department's exits exceed ``factor`` times its prior 12-month mean."""
    month_window = Window.partitionBy("area").orderBy(
        month_number(F.col("month_start"))
    )
    prior_exits = F.sum("exits").over(month_window.rangeBetween(-_BASELINE_MONTHS, -1))
    monthly_counts = monthly_exits(exits).withColumn(
        "prior_exits", count_or_zero(prior_exits)
    )
    exceeds_threshold = (
        F.col("exits") * _BASELINE_MONTHS > F.col("prior_exits") * factor
    )
    return monthly_counts.filter((F.col("exits") >= min_exits) & exceeds_threshold)


def colleague_exit_exposure(fact: DataFrame, exits: DataFrame) -> DataFrame:
    """Count the exits from each active employee's department, and role, since their last movement.

    Both inputs are used several times, so the few required columns are materialized first.
    """
    active_employees = active_in_role(fact).select(
        "id", "area", "cargo", F.col(LAST_MOVEMENT).alias("day")
    )
    exit_events = exits.select("area", "cargo", F.col("exit_date").alias("day"))
    active_employees = materialize(active_employees)
    exit_events = materialize(exit_events)
    department_exits = count_later_events(
        active_employees, exit_events, ["area"], "day"
    ).withColumnsRenamed({"later_count": "colleague_exits", "next_day": "first_exit"})
    role_exits = count_later_events(
        active_employees, exit_events, ["area", "cargo"], "day"
    ).withColumnRenamed("later_count", "same_role_exits")
    return (
        active_employees.transform(attach, department_exits, ["area", "day"])
        .transform(attach, role_exits, ["area", "cargo", "day"])
        .select("id", "area", "colleague_exits", "same_role_exits", "first_exit")
    )

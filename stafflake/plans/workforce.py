"""Reports on the current workforce, built from the employee fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stafflake.days import DateLike
from stafflake.functions.dates import DAYS_PER_YEAR, days_since
from stafflake.functions.metrics import age_band
from stafflake.operators.aggregates import day_statistics, with_group_aggregates
from stafflake.operators.joins import attach
from stafflake.plans.fact import active_in_role, is_active
from stafflake.schemas import HIRE_DATE, LAST_MOVEMENT, MOVEMENT_COUNT, RISK, STATUS

_ROLE_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
_TENURE_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def headcount_by_department_status(fact: DataFrame) -> DataFrame:
    """Compute headcount, mean age and estimated logins per department and employment status."""
    return fact.groupBy("area", STATUS).agg(
        F.count("*").alias("employees"),
        F.avg("idade").alias("mean_age"),
        F.sum("logins_simulados").alias("total_logins"),
    )


def longest_without_movement(
    fact: DataFrame, as_of: DateLike | None = None, top_n: int = 10
) -> DataFrame:
    """Rank the ``top_n`` active employees with the oldest last movement, breaking ties by id."""
    output_columns = ["id", "nome", "cargo", "area", LAST_MOVEMENT, "days_in_role"]
    top_employees = (
        active_in_role(fact, as_of).orderBy(LAST_MOVEMENT, "id").limit(top_n)
    )
    entry = F.struct(LAST_MOVEMENT, F.struct(*output_columns).alias("employee"))
    ranking = top_employees.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return ranking.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias("place"), "col.employee.*"
    )


def above_department_mean_movements(fact: DataFrame) -> DataFrame:
    """List the employees, of either status, with more movements than their department's mean."""
    employees = fact.select("id", "nome", "area", MOVEMENT_COUNT)
    employees_with_mean = with_group_aggregates(
        employees, ["area"], department_mean=F.avg(MOVEMENT_COUNT)
    )
    return employees_with_mean.filter(F.col(MOVEMENT_COUNT) > F.col("department_mean"))


def positions_without_terminations(fact: DataFrame) -> DataFrame:
    """List the department and role pairs with no terminated employees, and their headcount."""
    positions = fact.groupBy("area", "cargo").agg(
        F.count("*").alias("employees"), F.bool_and(is_active()).alias("all_active")
    )
    return positions.filter("all_active").drop("all_active")


def workforce_cube(fact: DataFrame) -> DataFrame:
    """Build a cube over department, age band and risk level; a null dimension means all values.

    The fact table is pre-aggregated to the finest grain needed, so only the aggregated rows are
    expanded into the eight grouping sets.
    """
    pre_aggregated_df = fact.groupBy(
        "area", age_band(F.col("idade")).alias("age_band"), RISK, "cargo"
    ).agg(
        F.count("*").alias("employees"),
        F.count_if(is_active()).alias("active_employees"),
        F.sum(MOVEMENT_COUNT).alias("movements"),
    )
    return pre_aggregated_df.cube("area", "age_band", RISK).agg(
        *(
            F.sum(name).alias(name)
            for name in ("employees", "active_employees", "movements")
        ),
        F.count_distinct("cargo").alias("role_count"),
    )


def time_in_role_percentiles(
    fact: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Compute exact quartiles and p90 of active employees' years in role per department."""
    day_stats = day_statistics(
        active_in_role(fact, as_of), ["area"], "days_in_role", _ROLE_PERCENTILES
    )
    return day_stats.select(
        "area",
        F.col("row_count").alias("employees"),
        *((F.col(name) / DAYS_PER_YEAR).alias(name) for name in _ROLE_PERCENTILES),
    )


def peer_stagnation_rank(fact: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Rank active employees by days in role within each department and role.

    Ranks are computed on each peer group's histogram of days, whose size is bounded by the date
    range. This avoids sorting a whole group in a single task.
    """
    join_keys = ["area", "cargo", "days_in_role"]
    employees = active_in_role(fact, as_of).select("id", *join_keys)
    peer_window = Window.partitionBy("area", "cargo")
    peer_count = F.sum("count").over(peer_window)
    cumulative_count = F.sum("count").over(peer_window.orderBy(F.desc("days_in_role")))
    histogram = employees.groupBy(*join_keys).count()
    ranks = histogram.select(
        *join_keys,
        peer_count.alias("peers"),
        (cumulative_count - F.col("count") + 1).alias("peer_rank"),
        ((peer_count - cumulative_count) / peer_count).alias("longer_than_share"),
    )
    return attach(employees, ranks.hint("merge"), join_keys)


def approx_tenure_percentiles(
    profiles: DataFrame, as_of: DateLike | None = None, accuracy: int = 1000
) -> DataFrame:
    """Estimate active employees' tenure percentiles in days, per department and overall (null area).

    Takes the output of ``employee_profiles``. The estimates come from fixed-size, mergeable
    quantile sketches with a rank error of ``1 / accuracy``.
    """
    tenures = profiles.filter(is_active() & F.isnotnull(HIRE_DATE)).select(
        "area", days_since(HIRE_DATE, as_of).alias("tenure")
    )
    quantiles = list(_TENURE_PERCENTILES.values())
    summaries = tenures.rollup("area").agg(
        F.count("*").alias("employees"),
        F.percentile_approx("tenure", quantiles, accuracy).alias("estimates"),
    )
    return summaries.select(
        "area",
        "employees",
        *(
            F.get("estimates", index).alias(name)
            for index, name in enumerate(_TENURE_PERCENTILES)
        ),
    )

"""Reports on rule-based attrition risk: distribution, transitions and predictive performance."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stafflake.days import DateLike, as_date
from stafflake.frames import materialize, create_small_df
from stafflake.functions import metrics
from stafflake.functions.dates import DAYS_PER_YEAR, date_or_today, days_since
from stafflake.functions.events import is_event_type
from stafflake.functions.numbers import count_or_zero, sum_if
from stafflake.labels import (
    HIGH_RISK,
    HIRE,
    LOW_RISK,
    MEDIUM_RISK,
    PROMOTION,
    TERMINATION,
    TRANSFER,
)
from stafflake.operators.changes import pair_consecutive_snapshots
from stafflake.operators.joins import join_by_id
from stafflake.operators.rows import explode_records
from stafflake.plans.fact import active_in_role, employee_profiles, is_active
from stafflake.schemas import (
    EVENT_DATE,
    HIRE_DATE,
    INGESTION_DAY,
    LAST_MOVEMENT,
    LONG,
    MOVEMENT_COUNT,
    RISK,
    STATUS,
    record,
)

ABSENT = "absent"
_ACTIVE_LEVELS = {
    "high_risk": HIGH_RISK,
    "medium_risk": MEDIUM_RISK,
    "low_risk": LOW_RISK,
}


def employees_by_risk(fact: DataFrame, level: str = HIGH_RISK) -> DataFrame:
    """List the employees with the given risk level."""
    return fact.filter(F.col(RISK) == level)


def risk_share_by_department(fact: DataFrame) -> DataFrame:
    """Compute each risk level's share of active staff per department, and its lift vs. the company."""
    employee_count = F.col("employees")
    counts = (
        fact.filter(is_active())
        .groupBy("area", RISK)
        .agg(F.count("*").alias("employees"))
    )
    counts = materialize(counts)
    levels = list(_ACTIVE_LEVELS.values())
    shares = [
        sum_if(F.col(RISK) == level, employee_count) / F.sum(employee_count)
        for level in levels
    ]
    company_share = counts.agg(
        F.map_from_arrays(F.lit(levels), F.array(*shares))
    ).scalar()
    department_share = employee_count / F.sum(employee_count).over(
        Window.partitionBy("area")
    )
    return counts.withColumn("share", department_share).withColumn(
        "lift", F.col("share") / company_share[F.col(RISK)]
    )


def roles_at_risk(fact: DataFrame, threshold: int = 5) -> DataFrame:
    """List the roles with more than ``threshold`` high- or medium-risk employees."""
    is_at_risk = F.col(RISK).isin(HIGH_RISK, MEDIUM_RISK)
    role_stats = fact.groupBy("cargo").agg(
        F.count_if(is_at_risk).alias("at_risk"),
        F.count_if(F.col(RISK) == HIGH_RISK).alias("high_risk"),
        F.count_if(is_active()).alias("active_employees"),
        F.try_divide(F.count_if(is_at_risk), F.count_if(is_active())).alias(
            "at_risk_share"
        ),
        F.count_distinct(F.when(is_at_risk, F.col("area"))).alias("departments"),
    )
    return role_stats.filter(F.col("at_risk") > threshold)


def upcoming_risk_changes(
    fact: DataFrame, as_of: DateLike | None = None, horizon_days: int = 90
) -> DataFrame:
    """List the employees whose risk level will rise within the horizon without a new movement.

    The level can change only on the day after one of the two time-in-role thresholds is reached,
    so only the next such date is evaluated.
    """
    lower_threshold, upper_threshold = sorted(
        years * DAYS_PER_YEAR
        for years in (metrics.MEDIUM_RISK_YEARS, metrics.HIGH_RISK_YEARS)
    )
    next_threshold = F.when(
        F.col("days_in_role") <= lower_threshold, lower_threshold
    ).otherwise(upper_threshold)
    change_date = F.date_add(LAST_MOVEMENT, next_threshold + 1)
    years_at_change = metrics.years_in_role(F.col(LAST_MOVEMENT), change_date)
    next_risk = metrics.stagnation_risk(years_at_change, F.col(MOVEMENT_COUNT))
    is_within_horizon = F.datediff(change_date, date_or_today(as_of)).between(
        1, horizon_days
    )
    upcoming_changes = active_in_role(fact, as_of).filter(
        is_within_horizon & (next_risk != F.col(RISK))
    )
    return upcoming_changes.select(
        "id",
        "area",
        "cargo",
        RISK,
        next_risk.alias("next_risk"),
        change_date.alias("changes_on"),
    )


def risk_transitions(fact_by_day: DataFrame, days: Sequence[str]) -> DataFrame:
    """Count risk level transitions between consecutive ingestion days.

    An id missing from either snapshot is labelled ``absent`` for that day.
    """
    snapshot_pairs = pair_consecutive_snapshots(
        fact_by_day.select(INGESTION_DAY, "id", RISK), "id", days
    )
    transition_counts = snapshot_pairs.groupBy(
        "from_day",
        "to_day",
        F.coalesce(f"before.{RISK}", F.lit(ABSENT)).alias("from_risk"),
        F.coalesce(f"after.{RISK}", F.lit(ABSENT)).alias("to_risk"),
    ).agg(F.count("*").alias("employees"))
    from_risk_window = Window.partitionBy("to_day", "from_risk")
    return transition_counts.withColumn(
        "share", F.col("employees") / F.sum("employees").over(from_risk_window)
    )


def risk_threshold_scenarios(
    employees: DataFrame,
    movements: DataFrame,
    as_of: DateLike | None = None,
    high_years: Sequence[int] = (3, 4, 5),
    medium_years: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Count active employees per risk level and threshold pair, with and without hire events.

    Employees are pre-aggregated by the rule's inputs, so only the few distinct combinations are
    evaluated against each scenario.
    """
    non_hire_count = F.count_if(~is_event_type(HIRE)).alias("other_events")
    active_profiles = employee_profiles(
        employees, movements, as_of, non_hire_count
    ).filter(is_active())
    input_groups = active_profiles.groupBy(
        days_since(LAST_MOVEMENT, as_of).alias("days"),
        F.least(MOVEMENT_COUNT, F.lit(2)).alias("with_hires"),
        F.least(count_or_zero("other_events"), F.lit(2)).alias("without_hires"),
    ).agg(F.count("*").alias("employees"))
    # A zero-count placeholder keeps every scenario in the report, even without active employees.
    placeholder_df = create_small_df(
        employees.sparkSession, [(0,)], record(employees=LONG)
    )

    scenarios = explode_records(
        {"high_years": high, "medium_years": medium, "hires_count": include_hires}
        for high, medium, include_hires in product(
            high_years, medium_years, (True, False)
        )
    )
    level = metrics.stagnation_risk(
        F.col("days") / DAYS_PER_YEAR,
        F.when(F.col("hires_count"), F.col("with_hires")).otherwise(
            F.col("without_hires")
        ),
        F.col("high_years"),
        F.col("medium_years"),
    )
    scenario_inputs = input_groups.unionByName(
        placeholder_df, allowMissingColumns=True
    ).select("*", scenarios)
    return scenario_inputs.groupBy("high_years", "medium_years", "hires_count").agg(
        *(
            sum_if(level == label, "employees").alias(name)
            for name, label in _ACTIVE_LEVELS.items()
        )
    )


def corrected_risk(
    employees: DataFrame, movements: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Return the published status and risk alongside corrected values from the career history.

    The published rule counts hires as movements, accepts future dates and treats terminations as
    permanent. The corrected rule uses only dates up to ``as_of``, counts only promotions and
    transfers as movements, and reactivates employees rehired after their latest termination.
    """
    event_date = F.col(EVENT_DATE)
    hire_date = F.col(HIRE_DATE)
    as_of_date = date_or_today(as_of)
    is_career_move = (event_date <= as_of_date) & (
        is_event_type(PROMOTION) | is_event_type(TRANSFER)
    )
    profiles = employee_profiles(
        employees,
        movements,
        as_of,
        F.count_if(is_career_move).alias("moves"),
        F.max(F.when(is_career_move, event_date)).alias("last_move"),
        F.max(
            F.when((event_date <= as_of_date) & is_event_type(HIRE), event_date)
        ).alias("last_hire"),
        F.max(
            F.when((event_date <= as_of_date) & is_event_type(TERMINATION), event_date)
        ).alias("last_exit"),
    )
    latest_hire_date = F.greatest(
        "last_hire", F.when(hire_date <= as_of_date, hire_date)
    )
    status = metrics.employment_status(
        F.col("last_exit") >= F.coalesce(latest_hire_date, "last_exit")
    )
    role_start_date = F.greatest(latest_hire_date, "last_move")
    move_count = count_or_zero("moves")
    risk = metrics.attrition_risk(
        status, metrics.years_in_role(role_start_date, as_of), move_count
    )
    return profiles.select(
        *("id", STATUS, RISK),
        status.alias("corrected_status"),
        role_start_date.alias("in_role_since"),
        move_count.alias("career_moves"),
        risk.alias("corrected_risk"),
    )


def fact_at_cutoffs(
    employees: DataFrame,
    movements: DataFrame,
    cutoffs: Sequence[DateLike],
    as_of: DateLike | None = None,
) -> DataFrame:
    """Build point-in-time risk features and a one-year exit label for staff employed at each cutoff.

    Events after a cutoff affect only ``left_within_year``. Ages are valid at ``as_of`` and are
    adjusted to each cutoff in whole years. Events are aggregated once for all cutoffs.
    """
    event_date = F.col(EVENT_DATE)
    hire_date = F.col(HIRE_DATE)
    age = F.col("idade")
    agg_exprs = [
        F.min(F.when(is_event_type(TERMINATION), event_date)).alias("first_exit")
    ]
    cutoff_records = []
    for index, day in enumerate(cutoffs):
        cutoff = date_or_today(day)
        agg_exprs.append(F.count_if(event_date <= cutoff).alias(f"events_{index}"))
        agg_exprs.append(
            F.max(F.when(event_date <= cutoff, event_date)).alias(f"latest_{index}")
        )
        cutoff_records.append(
            {
                "cutoff": cutoff,
                "years_ago": as_date(as_of).year - as_date(day).year,
                "movements": count_or_zero(f"events_{index}"),
                "since": metrics.last_movement_or_hire(
                    F.col(f"latest_{index}"), hire_date
                ),
            }
        )
    careers = join_by_id(employees, movements.groupBy("id").agg(*agg_exprs))
    snapshots = careers.select(
        "id", age, hire_date, "first_exit", explode_records(cutoff_records)
    )

    cutoff = F.col("cutoff")
    role_start_date = F.col("since")
    days_to_exit = F.datediff("first_exit", cutoff)
    is_employed = (hire_date <= cutoff) & (days_to_exit.isNull() | (days_to_exit > 0))
    risk = metrics.stagnation_risk(
        metrics.years_in_role(role_start_date, cutoff), F.col("movements")
    )
    return snapshots.filter(is_employed).select(
        cutoff,
        "id",
        F.when(metrics.is_plausible_age(age), age - F.col("years_ago")).alias("age"),
        days_since(hire_date, cutoff).alias("tenure_days"),
        "movements",
        days_since(role_start_date, cutoff).alias("days_in_role"),
        risk.alias(RISK),
        F.coalesce(days_to_exit <= DAYS_PER_YEAR, F.lit(False)).alias(
            "left_within_year"
        ),
    )


def risk_rule_backtest(snapshots: DataFrame) -> DataFrame:
    """Compute the exit rate per cutoff and risk level from the output of ``fact_at_cutoffs``."""
    level_counts = snapshots.groupBy("cutoff", RISK).agg(
        F.count("*").alias("employees"), F.count_if("left_within_year").alias("leavers")
    )
    cutoff_window = Window.partitionBy("cutoff")
    total_leavers = F.sum("leavers").over(cutoff_window)
    leave_rate = F.col("leavers") / F.col("employees")
    return level_counts.withColumns(
        {
            "leave_rate": leave_rate,
            "lift": F.try_divide(
                leave_rate, total_leavers / F.sum("employees").over(cutoff_window)
            ),
            "leaver_share": F.try_divide("leavers", total_leavers),
        }
    )

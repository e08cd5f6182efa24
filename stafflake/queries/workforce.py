"""Reports on the current workforce and its attrition risk."""

from pyspark.sql import DataFrame, SparkSession

from stafflake.days import subtract_years
from stafflake.labels import HIGH_RISK
from stafflake.plans import risk, silver, workforce
from stafflake.plans.fact import fact_by_day
from stafflake.queries.dataset import DataDir, resolve_dataset


def employees_by_risk(
    spark: SparkSession, data_dir: DataDir, level: str = HIGH_RISK
) -> DataFrame:
    """List employees at the given attrition risk level (high by default)."""
    return risk.employees_by_risk(resolve_dataset(spark, data_dir).fact(), level)


def headcount_by_department_status(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return headcount, mean age and estimated logins per department and status."""
    return workforce.headcount_by_department_status(
        resolve_dataset(spark, data_dir).fact()
    )


def risk_share_by_department(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each risk level's share of active employees per department and company-wide."""
    return risk.risk_share_by_department(resolve_dataset(spark, data_dir).fact())


def longest_without_movement(
    spark: SparkSession, data_dir: DataDir, count: int = 10
) -> DataFrame:
    """List the active employees who have gone longest without a movement."""
    dataset = resolve_dataset(spark, data_dir)
    return workforce.longest_without_movement(dataset.fact(), dataset.run_day, count)


def roles_at_risk(
    spark: SparkSession, data_dir: DataDir, more_than: int = 5
) -> DataFrame:
    """Find roles where the number of employees at risk of attrition exceeds a threshold."""
    return risk.roles_at_risk(resolve_dataset(spark, data_dir).fact(), more_than)


def above_department_mean_movements(
    spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    """List the employees with more movements than their department's mean."""
    return workforce.above_department_mean_movements(
        resolve_dataset(spark, data_dir).fact()
    )


def positions_without_terminations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the (department, role) pairs with no terminations."""
    return workforce.positions_without_terminations(
        resolve_dataset(spark, data_dir).fact()
    )


def workforce_cube(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return dashboard totals for every combination of department, age band and risk level."""
    return workforce.workforce_cube(resolve_dataset(spark, data_dir).fact())


def time_in_role_percentiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute exact percentiles of years in role per department."""
    dataset = resolve_dataset(spark, data_dir)
    return workforce.time_in_role_percentiles(dataset.fact(), dataset.run_day)


def approx_tenure_percentiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate tenure percentiles of active employees per department and company-wide."""
    dataset = resolve_dataset(spark, data_dir)
    return workforce.approx_tenure_percentiles(dataset.profiles(), dataset.run_day)


def peer_stagnation_rank(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank active employees by time in role among peers in the same department and role."""
    dataset = resolve_dataset(spark, data_dir)
    return workforce.peer_stagnation_rank(dataset.fact(), dataset.run_day)


def upcoming_risk_changes(
    spark: SparkSession, data_dir: DataDir, horizon_days: int = 90
) -> DataFrame:
    """List employees whose risk level will rise within ``horizon_days`` without a new movement."""
    dataset = resolve_dataset(spark, data_dir)
    return risk.upcoming_risk_changes(dataset.fact(), dataset.run_day, horizon_days)


def risk_transitions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count risk level transitions between consecutive ingestion days."""
    dataset = resolve_dataset(spark, data_dir)
    daily_fact_df = fact_by_day(
        silver.clean_employees_by_day(dataset.bronze_employees()),
        silver.clean_movements_by_day(dataset.bronze_movements()),
    )
    return risk.risk_transitions(daily_fact_df, dataset.employee_days())


def risk_threshold_scenarios(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each risk level under alternative year thresholds and with hire events excluded."""
    dataset = resolve_dataset(spark, data_dir)
    return risk.risk_threshold_scenarios(
        dataset.employees(), dataset.movements(), dataset.run_day
    )


def corrected_risk(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Recompute risk, treating rehires as active and only promotions and transfers as movements."""
    dataset = resolve_dataset(spark, data_dir)
    return risk.corrected_risk(
        dataset.employees(), dataset.movements(), dataset.run_day
    )


def fact_at_cutoffs(
    spark: SparkSession, data_dir: DataDir, years: int = 4
) -> DataFrame:
    """Rebuild risk inputs as of the run day in past years, with subsequent attrition outcomes."""
    dataset = resolve_dataset(spark, data_dir)
    cutoffs = [
        subtract_years(dataset.run_day, years_ago) for years_ago in range(years, 0, -1)
    ]
    return risk.fact_at_cutoffs(
        dataset.employees(), dataset.movements(), cutoffs, dataset.run_day
    )


def risk_rule_backtest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Backtest historical risk levels against actual attrition."""
    return risk.risk_rule_backtest(fact_at_cutoffs(spark, data_dir))

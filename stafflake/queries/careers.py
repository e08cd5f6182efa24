"""Career history reports: events, employment spells, positions, retention, mobility and exits."""

from pyspark.sql import DataFrame, SparkSession

from stafflake.days import DateLike, last_quarter_end
from stafflake.jobs.monitoring import update_mover_sketches
from stafflake.plans import activity, careers, exits, mobility, retention
from stafflake.queries.dataset import DataDir, Dataset, resolve_dataset

# Default start date for the monthly and quarterly time series.
DEFAULT_START_DATE = "2017-01-01"


def _department_stays(dataset: Dataset) -> DataFrame:
    return careers.department_stays(
        dataset.employees(), dataset.movements_with_repeats(), dataset.run_day
    )


def latest_movement(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest career event for each id."""
    return activity.latest_movement(resolve_dataset(spark, data_dir).movements())


def monthly_movements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count hires, promotions, transfers and terminations per month."""
    return activity.monthly_movements(resolve_dataset(spark, data_dir).movements())


def approx_distinct_movers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct ids per event type and year from stored daily sketches."""
    lake = resolve_dataset(spark, data_dir).bronze_lake()
    return activity.approx_distinct_movers(
        update_mover_sketches(lake, lake.movement_days())
    )


def employment_spells(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Derive employment periods from hires, terminations and rehires."""
    dataset = resolve_dataset(spark, data_dir)
    return careers.employment_spells(
        dataset.employees(), dataset.movements_with_repeats(), dataset.run_day
    )


def position_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconstruct the role and department history of each id, with effective dates."""
    dataset = resolve_dataset(spark, data_dir)
    return careers.position_history(dataset.movements_with_repeats(), dataset.run_day)


def career_patterns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the frequency and duration of each three-event career sequence."""
    dataset = resolve_dataset(spark, data_dir)
    return careers.career_patterns(dataset.movements_with_repeats(), dataset.run_day)


def monthly_turnover(
    spark: SparkSession,
    data_dir: DataDir,
    first: DateLike = DEFAULT_START_DATE,
    last: DateLike | None = None,
) -> DataFrame:
    """Report monthly headcount, starts, exits and turnover, by default up to the run date."""
    dataset = resolve_dataset(spark, data_dir)
    return retention.monthly_turnover(
        employment_spells(spark, dataset), first, last or dataset.run_day
    )


def department_headcount_history(
    spark: SparkSession,
    data_dir: DataDir,
    first: DateLike = DEFAULT_START_DATE,
    last: DateLike | None = None,
) -> DataFrame:
    """Report point-in-time headcount by department for each completed quarter."""
    dataset = resolve_dataset(spark, data_dir)
    last = last or last_quarter_end(dataset.run_day)
    return retention.department_headcount_history(
        _department_stays(dataset), first, last
    )


def headcount_bridge(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break down each department's quarterly headcount change into hires, transfers and exits."""
    dataset = resolve_dataset(spark, data_dir)
    timeline = careers.career_timeline_with_department(
        dataset.employees(), dataset.movements_with_repeats(), dataset.run_day
    )
    return retention.headcount_bridge(timeline)


def hire_cohort_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute retention rates for quarterly hire cohorts, from 90 days to three years."""
    dataset = resolve_dataset(spark, data_dir)
    return retention.hire_cohort_retention(
        employment_spells(spark, dataset), dataset.run_day
    )


def retention_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate a survival curve per hiring department, right-censoring ongoing employment."""
    dataset = resolve_dataset(spark, data_dir)
    events = dataset.movements_with_repeats()
    spells = careers.employment_spells(
        dataset.employees(), events, dataset.run_day, with_area=True
    )
    return retention.retention_curve(spells)


def headcount_projection(
    spark: SparkSession, data_dir: DataDir, years: int = 5
) -> DataFrame:
    """Project each department's headcount from the past year's hires, transfers and exits."""
    dataset = resolve_dataset(spark, data_dir)
    stays = _department_stays(dataset)
    return retention.headcount_projection(
        stays, dataset.year_ago, dataset.run_day, years
    )


def time_to_promotion(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure the time spent in each role before promotion."""
    dataset = resolve_dataset(spark, data_dir)
    return mobility.time_to_promotion(dataset.movements(), dataset.run_day)


def internal_fill_rate(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the share of openings filled by promotion rather than hiring, by year and role."""
    dataset = resolve_dataset(spark, data_dir)
    return mobility.internal_fill_rate(dataset.movements(), dataset.run_day)


def promotion_rates_by_age(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the past year's promotion rates across age bands within each department."""
    dataset = resolve_dataset(spark, data_dir)
    return mobility.promotion_rates_by_age(
        dataset.employees(), dataset.movements(), dataset.run_day
    )


def transfer_flows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count transfers between each pair of departments, with the net flow."""
    return mobility.transfer_flows(resolve_dataset(spark, data_dir).movements())


def department_attraction(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score departments by their centrality in the directed graph of internal transfers."""
    return mobility.department_attraction(transfer_flows(spark, data_dir))


def promotion_ladder_distances(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute shortest path lengths between roles in the graph of observed promotions."""
    return mobility.promotion_ladder_distances(
        resolve_dataset(spark, data_dir).movements_with_repeats()
    )


def role_families(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group roles into families connected by promotions, with each role's active headcount."""
    dataset = resolve_dataset(spark, data_dir)
    return mobility.role_families(dataset.fact(), dataset.movements_with_repeats())


def exit_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Enrich each termination with the role, department and tenure as of the termination date."""
    return resolve_dataset(spark, data_dir).exits()


def termination_reasons(
    spark: SparkSession, data_dir: DataDir, count: int = 3
) -> DataFrame:
    """Report the most frequent termination reasons by year and department."""
    return exits.termination_reasons(exit_records(spark, data_dir), count)


def rehire_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the rehire rate and time to rehire for each termination reason."""
    dataset = resolve_dataset(spark, data_dir)
    events = dataset.movements_with_repeats()
    return exits.rehire_rates(
        careers.career_breaks(dataset.employees(), events, dataset.run_day)
    )


def termination_spikes(
    spark: SparkSession, data_dir: DataDir, min_exits: int = 5, factor: float = 3
) -> DataFrame:
    """Flag months when a department's termination count was well above its baseline."""
    return exits.termination_spikes(exit_records(spark, data_dir), min_exits, factor)


def colleague_exit_exposure(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count colleague exits since each active employee's last movement."""
    dataset = resolve_dataset(spark, data_dir)
    return exits.colleague_exit_exposure(dataset.fact(), dataset.exits())

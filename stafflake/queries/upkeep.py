"""Multi-day table maintenance jobs: merges, history tracking and repairs."""

from pyspark.sql import DataFrame, SparkSession

from stafflake.days import DateLike, to_iso_date, subtract_years
from stafflake.frames import spread
from stafflake.jobs import bronze, erasure, gold, history, maintenance, silver
from stafflake.labels import TERMINATION
from stafflake.lake import Lake
from stafflake.operators.rows import filter_event_type, flatten_details
from stafflake.plans.careers import former_employees
from stafflake.plans.fact import duplicate_event_impact
from stafflake.queries.dataset import DataDir, Dataset, resolve_dataset


def _build_lake_with_appended_feeds(dataset: Dataset) -> Lake:
    lake = dataset.bronze_lake()
    for day in lake.movement_days():
        silver.append_movements(lake, day, only_new=False)
    return lake


def append_every_run_fact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Append each day's full feed to silver and report how duplicates affect counts and risk."""
    dataset = resolve_dataset(spark, data_dir)
    movements_df = _build_lake_with_appended_feeds(
        dataset
    ).silver_movements.read_or_empty()
    return duplicate_event_impact(dataset.employees(), movements_df, dataset.run_day)


def compact_silver_movements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compact silver after appending every full feed; return per-date counts before and after."""
    return maintenance.compact_movements(
        _build_lake_with_appended_feeds(resolve_dataset(spark, data_dir))
    )


def sync_movements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sync silver with each day's feed in order and return the change log."""
    lake = resolve_dataset(spark, data_dir).bronze_lake()
    for day in lake.movement_days():
        maintenance.sync_movements(lake, day)
    return flatten_details(maintenance.read_change_log(lake))


def movements_in_period(
    spark: SparkSession,
    data_dir: DataDir,
    event_type: str = TERMINATION,
    first: str = "2025-01-01",
    last: str = "2025-06-30",
) -> DataFrame:
    """Read silver events of one type within a date range, using partition pruning."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.bronze_lake()
    silver.append_movements(lake, dataset.snapshot_day)
    period_df = lake.silver_movements.read_period(first, last)
    return flatten_details(filter_event_type(period_df, event_type))


def upsert_employees(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert each export into a cumulative employee roster, then replay the first export."""
    lake = resolve_dataset(spark, data_dir).bronze_lake()
    days = lake.employee_days()
    for day in days + days[:1]:
        history.upsert_employees(lake, day)
    return history.read_roster(lake)


def employee_versions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build validity intervals for employee versions (SCD Type 2), one export at a time."""
    lake = resolve_dataset(spark, data_dir).bronze_lake()
    for day in lake.employee_days():
        history.update_employee_versions(lake, day)
    return history.read_employee_versions(lake)


def silver_time_travel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Overwrite silver employees daily, roll back a first-day rerun and describe each version."""
    lake = resolve_dataset(spark, data_dir).bronze_lake()
    days = lake.employee_days()
    versions = [silver.replace_employees(lake, day) for day in days]
    if days:
        silver.replace_employees(lake, days[0])
        lake.silver_employees.restore(versions[-1])
    return history.describe_silver_versions(lake)


def backfill_fact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Backfill a point-in-time snapshot of the fact table for every ingestion day."""
    lake = resolve_dataset(spark, data_dir).bronze_lake()
    gold.backfill_fact(lake, lake.employee_days())
    return gold.read_fact_history(lake)


def merge_fact_changes(
    spark: SparkSession,
    data_dir: DataDir,
    old_day: DateLike | None = None,
    new_day: DateLike | None = None,
) -> DataFrame:
    """Merge one day's changes into an earlier day's gold fact table and return the changes.

    ``new_day`` defaults to the snapshot day, and ``old_day`` to the latest export before it.
    """
    dataset = resolve_dataset(spark, data_dir)
    lake, new_day = dataset.bronze_lake(), to_iso_date(new_day or dataset.snapshot_day)
    old_day = old_day or max(
        (day for day in lake.employee_days() if day < new_day), default=None
    )
    if old_day is not None:
        gold.publish_fact(lake, gold.rebuild_fact(lake, old_day))
    return gold.merge_fact_changes(lake, new_day)


def purge_former_employees(
    spark: SparkSession, data_dir: DataDir, left_before: DateLike | None = None
) -> DataFrame:
    """Purge former employees from a populated lake and return row counts before and after.

    The ``left_before`` cutoff defaults to five years before the run day.
    """
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.empty_lake()
    cutoff = to_iso_date(left_before or subtract_years(dataset.run_day, 5))
    bronze.import_snapshots(
        lake, spread(dataset.bronze_employees()), spread(dataset.bronze_movements())
    )
    silver.catch_up_silver(lake, lake.complete_days())
    gold.publish_gold(lake, dataset.run_day)

    def find_employees_to_purge() -> DataFrame:
        events_df = dataset.movements_with_repeats()
        return former_employees(dataset.employees(), events_df, cutoff, dataset.run_day)

    return erasure.erase_employees(
        lake, find_employees_to_purge, name=f"left-before-{cutoff}"
    )

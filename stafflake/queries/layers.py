"""Daily jobs that load source data through the bronze, silver and gold layers."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stafflake.days import to_iso_date, spanning_date_range
from stafflake.frames import distinct_days, spread
from stafflake.jobs import bronze, daily, gold, guarded, mart, silver
from stafflake.operators.rows import flatten_details
from stafflake.plans.source_audits import fetch_report
from stafflake.queries.dataset import DataDir, resolve_dataset
from stafflake.schemas import BRONZE_EMPLOYEES, INGESTION_DAY, LONG, record
from stafflake.sinks.parquet import write_snapshot
from stafflake.sources.endpoints import fetch
from stafflake.sources.parquet import read_table_or_empty
from stafflake.sources.transports import replay


def ingest_employees(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Ingest the CSV export into bronze and return the stored rows."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.empty_lake()
    bronze.ingest_employees(lake, dataset.sources().employees(), dataset.run_day)
    return lake.raw_employees(dataset.run_day)


def ingest_employees_by_header(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Ingest a series of CSV exports, matching columns by name, and return the stored rows."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.empty_lake()
    bronze.ingest_exports_by_header(lake, spread(dataset.daily_files()))
    schema_with_file_id = record(*record(file_id=LONG), *BRONZE_EMPLOYEES)
    return read_table_or_empty(spark, lake.bronze_employees, schema_with_file_id)


def ingest_movements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Ingest events from valid feed responses into bronze and return the stored rows."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.empty_lake()
    bronze.ingest_movements(lake, dataset.sources().movements(), dataset.run_day)
    return flatten_details(lake.raw_movements(dataset.run_day))


def fetch_movement_endpoints(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replay the recorded requests on the executors and report which returned usable events."""
    return fetch_report(fetch(resolve_dataset(spark, data_dir).responses(), replay))


def ingest_to_bronze(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Seed a lake with earlier snapshots, ingest both sources twice, and return the row counts."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.empty_lake()
    bronze.import_snapshots(
        lake, spread(dataset.bronze_employees()), spread(dataset.bronze_movements())
    )
    for _ in range(2):
        bronze.ingest_to_bronze(lake, dataset.sources(), dataset.run_day)
    return bronze.summarize_bronze_partitions(lake)


def clean_employees(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Clean one bronze employee snapshot, write it to silver, and return the stored rows."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.bronze_lake()
    silver.replace_employees(lake, dataset.snapshot_day)
    return lake.silver_employees.read()


def clean_movements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Clean one bronze event snapshot, append it to silver, and return the stored rows."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.bronze_lake()
    silver.append_movements(lake, dataset.snapshot_day)
    return flatten_details(lake.silver_movements.read())


def refresh_silver(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Refresh silver for each day, rerun the last, and return events with ``known_employee``."""
    lake = resolve_dataset(spark, data_dir).bronze_lake()
    days = lake.complete_days()
    for day in days + days[-1:]:
        silver.refresh_silver(lake, day)
    employee_ids = lake.silver_employees.read_or_empty().select(
        "id", F.lit(True).alias("listed")
    )
    events = flatten_details(lake.silver_movements.read_or_empty()).join(
        employee_ids, "id", "left"
    )
    return events.withColumn("known_employee", F.isnotnull("listed")).drop("listed")


def employee_fact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Enrich each employee with their last movement, movement count, status and attrition risk."""
    return resolve_dataset(spark, data_dir).fact()


def publish_gold(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Backfill silver, publish gold, and read the fact table from the catalog.

    Gold is first published as of one year before the run date, then overwritten as of the run date.
    """
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.bronze_lake()
    silver.catch_up_silver(lake, lake.complete_days())
    for as_of in (dataset.year_ago, dataset.run_day):
        gold.publish_gold(lake, as_of)
    return gold.read_published_fact(lake)


def refresh_all(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run the daily pipeline end to end on an empty lake and return the published fact table."""
    dataset = resolve_dataset(spark, data_dir)
    return daily.refresh_all(
        dataset.empty_lake(), dataset.sources(), dataset.run_day, as_of=dataset.run_day
    )


def guarded_daily_runs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run each calendar day in a series with quality gates, reporting lake metrics after each."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.empty_lake()
    daily_inputs = dataset.daily_files().unionByName(
        dataset.daily_responses(), allowMissingColumns=True
    )

    def build_run_report(outcomes: DataFrame) -> DataFrame:
        lake_metrics = (
            guarded.lake_figures(lake).select(F.struct("*")).scalar().alias("figures")
        )
        outcomes_with_metrics = outcomes.select(INGESTION_DAY, "outcome", lake_metrics)
        return outcomes_with_metrics.select(INGESTION_DAY, "outcome", "figures.*")

    report_path = lake.path("summaries", "daily_runs")
    schema = build_run_report(guarded.read_outcomes(lake)).schema
    for day in spanning_date_range(distinct_days(daily_inputs, INGESTION_DAY)):
        with suppress(*guarded.REFUSALS):
            guarded.run_day(lake, dataset.daily_sources(day), day, as_of=day)
        outcome = guarded.read_outcomes(lake).filter(
            F.col(INGESTION_DAY) == to_iso_date(day)
        )
        write_snapshot(build_run_report(outcome), report_path, day)
    return read_table_or_empty(spark, report_path, schema)


def publish_movement_mart(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load each day's events into the movement star schema and read it from the catalog."""
    lake = resolve_dataset(spark, data_dir).bronze_lake()
    for day in lake.movement_days():
        mart.load_movement_mart(lake, day)
    return mart.read_published_movements(lake)

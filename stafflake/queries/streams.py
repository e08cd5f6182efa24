"""Streaming jobs, each run by replaying a full table in batches with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from stafflake.frames import materialize, spread
from stafflake.operators.rows import flatten_details
from stafflake.queries.dataset import DataDir, resolve_dataset
from stafflake.session import small_splits
from stafflake.streaming import alerts, bronze, gold, silver
from stafflake.streaming.replay import StartJob, replay


def _replay_table(df: DataFrame, start_job: StartJob) -> None:
    """Replay a table as a stream using all cores.

    Repartitioning sorts each input split, so only small tables are repartitioned.
    """
    with small_splits(df.sparkSession):
        replay(spread(df), start_job)


def stream_ingest_movements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream feed responses into bronze and return each stored event with its source."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.empty_lake()
    replay(dataset.responses(), lambda stream: bronze.ingest_responses(lake, stream))
    return flatten_details(bronze.read_ingested_events(lake))


def stream_clean_movements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Clean all bronze events as one stream and return the deduplicated silver events."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.empty_lake()
    _replay_table(
        dataset.bronze_movements(), lambda stream: silver.clean_movements(lake, stream)
    )
    return flatten_details(lake.silver_movements.read_or_empty())


def stream_upsert_employees(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert a stream of all exports and return the latest stored row for each employee."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.empty_lake()
    _replay_table(
        dataset.bronze_employees(), lambda stream: silver.upsert_employees(lake, stream)
    )
    return silver.get_latest_employees_table(lake).read()


def stream_employee_fact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Update the fact table from a stream of all events and return the stored rows."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.empty_lake()
    employees = dataset.employees()
    _replay_table(
        dataset.bronze_movements(),
        lambda stream: gold.maintain_fact(lake, employees, stream, dataset.run_day),
    )
    return gold.read_live_fact(lake)


def stream_department_activity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Maintain weekly event counts per department from a stream of all events."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.empty_lake()
    with small_splits(spark):
        employees = materialize(dataset.employees().select("id", "area"))
    _replay_table(
        dataset.bronze_movements(),
        lambda stream: gold.maintain_department_activity(lake, employees, stream),
    )
    return gold.read_department_activity(lake)


def stream_early_exits(
    spark: SparkSession, data_dir: DataDir, within_days: int = 90
) -> DataFrame:
    """Stream all events and alert on each termination within ``within_days`` days of a hire."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.empty_lake()
    _replay_table(
        dataset.bronze_movements(),
        lambda stream: alerts.alert_early_exits(lake, stream, within_days),
    )
    return alerts.read_early_exits(lake)

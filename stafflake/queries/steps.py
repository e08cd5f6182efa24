"""Daily pipeline steps run in isolation, for tracing which step produced a value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stafflake import schemas
from stafflake.functions import metrics, parsing
from stafflake.functions.events import is_event_type
from stafflake.jobs import gold, questions
from stafflake.labels import ACTIVE, FACT_TABLE, POSITION_DEFAULTS, TERMINATION
from stafflake.operators import aggregates, dedupe, joins, rows
from stafflake.operators.rows import flatten_details
from stafflake.plans import silver
from stafflake.queries.dataset import DataDir, resolve_dataset
from stafflake.queries.serving import embedded_database
from stafflake.schemas import (
    EVENT_DATE,
    HIRE_DATE,
    INGESTION_DAY,
    LAST_MOVEMENT,
    MOVEMENT_COUNT,
    RISK,
    STATUS,
)
from stafflake.session import unique_work_dir
from stafflake.sinks import catalog, database, json_records
from stafflake.sinks import parquet as parquet_sinks
from stafflake.sources import endpoints, transports
from stafflake.sources import parquet as parquet_sources

ROLE_MIX_SQL = f"""
    SELECT cargo, risco_saida, count(*) AS employees, avg(idade) AS mean_age,
           min(data_ultima_movimentacao) AS oldest_movement
    FROM {FACT_TABLE}
    WHERE status_colaborador = :status
    GROUP BY cargo, risco_saida;
"""


def read_json_endpoint(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replay the recorded requests and return the events from successful responses."""
    requests = resolve_dataset(spark, data_dir).responses()
    return flatten_details(
        endpoints.read_json_endpoint(
            spark, requests, transport=transports.replay, strict=False
        )
    )


def read_snapshot(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read bronze employees for the snapshot date, raising an error if the snapshot is missing."""
    dataset = resolve_dataset(spark, data_dir)
    return dataset.bronze_lake().raw_employees(dataset.snapshot_day)


def read_table(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read bronze events for all ingestion dates using the declared schema."""
    path = resolve_dataset(spark, data_dir).path("bronze_movimentacoes")
    return flatten_details(
        parquet_sources.read_table(spark, path, schemas.BRONZE_MOVEMENTS)
    )


def write_snapshot(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Write each daily export as a snapshot, rewrite the last one, and read the table back."""
    dataset = resolve_dataset(spark, data_dir)
    path = unique_work_dir(spark, "snapshots")
    days = dataset.employee_days()
    for day in days + days[-1:]:
        parquet_sinks.write_snapshot(dataset.bronze_employees(day), path, day)
    return parquet_sources.read_table_or_empty(
        spark, path, schemas.BRONZE_EMPLOYEES_NUMERIC_ID
    )


def overwrite_table(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Write one day's cleaned employees, overwrite them with the next day's, and read them back."""
    dataset = resolve_dataset(spark, data_dir)
    path = unique_work_dir(spark, "employees")
    for day in (dataset.previous_day, dataset.snapshot_day):
        parquet_sinks.overwrite_table(
            silver.clean_employees(dataset.bronze_employees(day)), path
        )
    return parquet_sources.read_table(spark, path, schemas.SILVER_EMPLOYEES)


def append_partitioned(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Append all distinct events to a table partitioned by event date and read it back."""
    events = silver.normalise_movements(
        resolve_dataset(spark, data_dir).bronze_movements()
    )
    path = unique_work_dir(spark, "events")
    parquet_sinks.append_partitioned(events, path, EVENT_DATE, only_new=True)
    return flatten_details(
        parquet_sources.read_table(spark, path, schemas.SILVER_MOVEMENTS)
    )


def write_jdbc(
    spark: SparkSession, data_dir: DataDir, target: database.Database | None = None
) -> DataFrame:
    """Write the cleaned employees to a database (embedded by default) and read them back."""
    target = target or embedded_database(spark, "employees")
    database.write_jdbc(
        resolve_dataset(spark, data_dir).employees(), target, "silver.colaboradores"
    )
    return database.read_jdbc(spark, target, "silver.colaboradores", split_on="id")


def publish_table(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Publish the snapshot's fact table to the catalog and read it back by name."""
    dataset = resolve_dataset(spark, data_dir)
    lake = dataset.empty_lake()
    catalog.publish_table(dataset.fact(), lake.table_name(), lake.gold_fact.path)
    return spark.table(lake.table_name())


def to_json_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Serialise each fact row as a JSON object."""
    return json_records.to_json_records(resolve_dataset(spark, data_dir).fact())


def stamp_ingestion_date(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Add the run date as the ingestion date of each CSV export record."""
    dataset = resolve_dataset(spark, data_dir)
    return rows.stamp_ingestion_date(dataset.sources().employees(), dataset.run_day)


def require_not_null(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Filter raw employee rows to those with a non-null id and name."""
    bronze_employees = resolve_dataset(spark, data_dir).bronze_employees()
    return rows.require_not_null(bronze_employees, silver.REQUIRED_EMPLOYEE_COLUMNS)


def fill_defaults(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fill missing roles and departments in the raw employee rows with default labels."""
    return rows.fill_defaults(
        resolve_dataset(spark, data_dir).bronze_employees(), POSITION_DEFAULTS
    )


def trim_text(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Trim leading and trailing spaces from the raw names, roles and departments."""
    return rows.trim_text(
        resolve_dataset(spark, data_dir).bronze_employees(), silver.TRIMMED_COLUMNS
    )


def project_rename(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Select and rename the raw event columns to match the silver schema."""
    bronze_movements = resolve_dataset(spark, data_dir).bronze_movements()
    return flatten_details(
        rows.project_rename(bronze_movements, silver.MOVEMENT_COLUMN_MAPPING)
    )


def filter_event_type(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Filter the cleaned events to terminations."""
    movements = resolve_dataset(spark, data_dir).movements()
    return flatten_details(rows.filter_event_type(movements, TERMINATION))


def to_int(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each raw age with its parsed integer value."""
    age = parsing.to_int(F.col("idade")).alias("age")
    return (
        resolve_dataset(spark, data_dir)
        .bronze_employees()
        .select(INGESTION_DAY, "id", "idade", age)
    )


def parse_date(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each raw event date with its parsed value."""
    parsed_date = parsing.parse_date(F.col(EVENT_DATE)).alias("event_date")
    bronze_movements = resolve_dataset(spark, data_dir).bronze_movements()
    return bronze_movements.select(
        INGESTION_DAY, "colaborador_id", EVENT_DATE, parsed_date
    )


def dedupe_by_key(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate employees by id and ingestion date using the tiebreak order."""
    employees = silver.normalise_employees(
        resolve_dataset(spark, data_dir).bronze_employees()
    )
    return dedupe.dedupe_by_key(
        employees, ["id", INGESTION_DAY], silver.employee_tiebreak_order()
    )


def dedupe_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate events across all ingestion dates."""
    events = silver.normalise_movements(
        resolve_dataset(spark, data_dir).bronze_movements()
    )
    return flatten_details(dedupe.dedupe_rows(events))


def count_by_key(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count events per id."""
    return aggregates.count_by_key(resolve_dataset(spark, data_dir).movements(), "id")


def flag_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flag the ids that have a termination event."""
    events = resolve_dataset(spark, data_dir).movements_with_repeats()
    return aggregates.flag_keys(events, "id", is_event_type(TERMINATION))


def latest_per_key(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest event date for each id."""
    event_dates = (
        resolve_dataset(spark, data_dir)
        .movements_with_repeats()
        .select("id", EVENT_DATE)
    )
    return dedupe.latest_per_key(event_dates, "id", EVENT_DATE)


def join_last_movement(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Left join employees to their latest event date."""
    employees = resolve_dataset(spark, data_dir).employees()
    return joins.join_last_movement(employees, latest_per_key(spark, data_dir))


def join_movement_count(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Left join employees to their event count."""
    employees = resolve_dataset(spark, data_dir).employees()
    return joins.join_movement_count(employees, count_by_key(spark, data_dir))


def join_termination_flag(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Left join employees to their termination flag."""
    employees = resolve_dataset(spark, data_dir).employees()
    return joins.join_termination_flag(employees, flag_keys(spark, data_dir))


def last_movement_or_hire(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each employee's last movement date with the event and hire dates it derives from."""
    return (
        resolve_dataset(spark, data_dir)
        .profiles()
        .select("id", "last_event", HIRE_DATE, LAST_MOVEMENT)
    )


def count_or_zero(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each employee's movement count with the nullable count from the join."""
    return (
        resolve_dataset(spark, data_dir)
        .profiles()
        .select("id", "event_count", MOVEMENT_COUNT)
    )


def login_estimate(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each employee's age and the login estimate derived from it."""
    logins = metrics.login_estimate(F.col("idade")).alias("logins_simulados")
    return resolve_dataset(spark, data_dir).employees().select("id", "idade", logins)


def employment_status(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each employee's termination flag and the status derived from it."""
    return (
        resolve_dataset(spark, data_dir).profiles().select("id", "terminated", STATUS)
    )


def years_in_role(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each employee's years in role, an unpublished input to the fact table."""
    dataset = resolve_dataset(spark, data_dir)
    years = metrics.years_in_role(F.col(LAST_MOVEMENT), dataset.run_day).alias(
        "years_in_role"
    )
    return dataset.fact().select("id", LAST_MOVEMENT, years)


def attrition_risk(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each employee's attrition risk level with the three inputs to the rule."""
    dataset = resolve_dataset(spark, data_dir)
    years = metrics.years_in_role(F.col(LAST_MOVEMENT), dataset.run_day).alias(
        "years_in_role"
    )
    return dataset.fact().select("id", STATUS, years, MOVEMENT_COUNT, RISK)


def query(spark: SparkSession, data_dir: DataDir, status: str = ACTIVE) -> DataFrame:
    """Publish the fact table and query the risk distribution by role with parameterised SQL."""
    dataset = resolve_dataset(spark, data_dir)
    gold.publish_fact(dataset.empty_lake(), dataset.fact())
    return questions.query(spark, ROLE_MIX_SQL, {"status": status})

"""Employee history tables, updated incrementally from daily bronze snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake.days import DateLike, to_iso_date
from stafflake.lake import Lake
from stafflake.plans import history
from stafflake.plans.silver import clean_employees
from stafflake.schemas import HIRE_DATE, INGESTION_DAY, TEXT, record
from stafflake.sinks.parquet import write_snapshot
from stafflake.sources.parquet import read_table_or_empty
from stafflake.tables.versioned import VERSION, VersionedTable

_SUPERSEDED_TABLE = ("history", "superseded_employee_versions")
_ARCHIVED_VERSIONS_SCHEMA = record(*history.VERSION_SCHEMA, dt_ingestao=TEXT)


def _roster_table(lake: Lake) -> VersionedTable:
    return VersionedTable(
        lake.spark, lake.path("history", "roster"), history.ROSTER_SCHEMA
    )


def _recent_versions_table(lake: Lake) -> VersionedTable:
    return VersionedTable(
        lake.spark, lake.path("history", "employee_versions"), history.VERSION_SCHEMA
    )


def upsert_employees(lake: Lake, day: DateLike) -> None:
    """Upsert a bronze snapshot into the roster, retaining employees missing from the export."""
    table = _roster_table(lake)
    employees = clean_employees(lake.raw_employees(day))
    table.replace(history.merge_roster(table.read_or_empty(), employees, day))


def read_roster(lake: Lake) -> DataFrame:
    """Read the roster; ``in_latest`` flags employees present in the latest bronze snapshot."""
    latest_day = max(lake.employee_days(), default=None)
    in_latest = F.col("last_seen").eqNullSafe(latest_day)
    return _roster_table(lake).read_or_empty().withColumn("in_latest", in_latest)


def update_employee_versions(lake: Lake, day: DateLike) -> None:
    """Apply a bronze snapshot to the SCD Type 2 history, unless it already extends to that day.

    Versions superseded by the previous load are immutable. They are first archived under that
    load's date, so the cost of a daily run scales with headcount rather than with history size.
    """
    table = _recent_versions_table(lake)
    day = to_iso_date(day)
    latest = table.latest()
    if latest is not None and latest.tag >= day:
        return
    employees = clean_employees(lake.raw_employees(day))
    recent_versions = table.read_or_empty()
    if latest is not None:
        write_snapshot(
            recent_versions.filter("NOT is_newest"),
            lake.path(*_SUPERSEDED_TABLE),
            latest.tag,
        )
    table.replace(
        history.update_scd2_versions(
            recent_versions.filter("is_newest"), employees, day
        ),
        tag=day,
    )


def read_employee_versions(lake: Lake) -> DataFrame:
    """Read all employee versions, each valid from ``valid_from`` to ``valid_to`` (exclusive)."""
    table = _recent_versions_table(lake)
    latest = table.latest()
    versions = table.read_or_empty()
    if latest is not None:
        archived_versions = read_table_or_empty(
            lake.spark, lake.path(*_SUPERSEDED_TABLE), _ARCHIVED_VERSIONS_SCHEMA
        )
        earlier_versions = archived_versions.filter(
            F.col(INGESTION_DAY) < latest.tag
        ).drop(INGESTION_DAY)
        versions = versions.unionByName(earlier_versions)
    return versions.drop("is_newest")


def describe_silver_versions(lake: Lake) -> DataFrame:
    """Return headcount and latest hire date per department for each retained silver version."""
    table = lake.silver_employees
    versions = table.read_versions([version.number for version in table.history()])
    return versions.groupBy(VERSION, "area").agg(
        F.count("*").alias("employees"), F.max(HIRE_DATE).alias("latest_hire")
    )

"""Jobs that build, validate and publish the gold employee fact table."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from stafflake.days import DateLike, as_date, to_iso_date
from stafflake.errors import VerificationError
from stafflake.frames import create_empty_df, materialize
from stafflake.labels import FACT_TABLE
from stafflake.lake import Lake
from stafflake.operators.changes import apply_changes, diff_by_key
from stafflake.plans import silver
from stafflake.plans.fact import employee_fact, fact_by_day
from stafflake.plans.quality import fact_checks
from stafflake.schemas import FACT, INGESTION_DAY, TEXT, record
from stafflake.session import small_splits
from stafflake.sinks.catalog import publish_table, register_table
from stafflake.sinks.database import Database, write_jdbc
from stafflake.sinks.parquet import replace_days, write_snapshot
from stafflake.sources.parquet import read_snapshot, read_table_or_empty

FACT_HISTORY = record(*record(dt_ingestao=TEXT), *FACT)
_HISTORY_TABLE = ("history", "fato_colaborador")
_CHANGES_TABLE = ("changes", "fato_colaborador")
_QUALITY_TABLE = ("quality", "fato_colaborador")

_log = logging.getLogger(__name__)


def build_fact(lake: Lake, as_of: DateLike | None = None) -> DataFrame:
    """Build the fact from the two stored silver tables, as of today by default."""
    return employee_fact(
        lake.silver_employees.read(), lake.silver_movements.read(), as_date(as_of)
    )


def rebuild_fact(lake: Lake, day: DateLike) -> DataFrame:
    """Build the fact as of ``day`` from that day's bronze snapshots only, bypassing silver."""
    employees = silver.clean_employees(lake.raw_employees(day))
    return employee_fact(
        employees, silver.clean_movements(lake.raw_movements_on([day])), day
    )


def publish_fact(lake: Lake, fact: DataFrame, database: Database | None = None) -> None:
    """Replace ``gold.fato_colaborador`` in the catalog and, if one is given, in a database."""
    with small_splits(lake.spark):
        publish_table(fact, lake.table_name(), lake.gold_fact.path)
    if database is not None:
        write_jdbc(lake.gold_fact.read(), database, FACT_TABLE)


def read_published_fact(lake: Lake) -> DataFrame:
    """Register the published fact table in this session's catalog and read it by name."""
    register_table(lake.gold_fact, lake.table_name())
    return lake.spark.table(lake.table_name())


def _materialize_snapshot(
    lake: Lake, df: DataFrame, table: tuple[str, str], day: DateLike
) -> DataFrame:
    write_snapshot(df, lake.path(*table), day)
    return read_snapshot(lake.spark, lake.path(*table), day, df.schema)


def _get_failed_checks(report: DataFrame) -> list[str]:
    return [check.check_name for check in report.filter("NOT passed").collect()]


def validate_and_publish(
    lake: Lake,
    fact: DataFrame,
    as_of: DateLike | None = None,
    tolerance: float = 0.02,
    database: Database | None = None,
) -> DataFrame:
    """Publish the fact only if it passes every quality check, and return the stored report.

    The fact is materialized first, so the published rows are exactly those that were validated.
    """
    as_of = as_date(as_of)
    with small_splits(lake.spark):
        candidate = materialize(fact)
    report = _materialize_snapshot(
        lake, fact_checks(candidate, as_of, tolerance), _QUALITY_TABLE, as_of
    )
    failed_checks = _get_failed_checks(report)
    if failed_checks:
        _log.warning(
            "%s is held back by these checks: %s", FACT_TABLE, ", ".join(failed_checks)
        )
    else:
        publish_fact(lake, candidate, database)
    return report


def publish_gold(
    lake: Lake,
    as_of: DateLike | None = None,
    database: Database | None = None,
    tolerance: float | None = None,
) -> None:
    """Build the fact from the silver tables and publish it.

    If ``tolerance`` is set and any quality check's row failure rate exceeds it, raise
    ``VerificationError`` instead of publishing.
    """
    fact = build_fact(lake, as_of)
    if tolerance is None:
        publish_fact(lake, fact, database)
    elif _get_failed_checks(
        validate_and_publish(lake, fact, as_of, tolerance, database)
    ):
        raise VerificationError(
            f"{FACT_TABLE} failed its quality checks and was not published"
        )


def merge_into_fact(
    lake: Lake, base: DataFrame, changes: DataFrame, expected: DataFrame, day: DateLike
) -> None:
    """Publish ``base`` with a day's changes applied, provided the result equals ``expected``."""

    def verify(merged: DataFrame) -> None:
        if not diff_by_key(merged, expected, "id").isEmpty():
            raise VerificationError(
                f"merging {day} into {FACT_TABLE} differs from a full rebuild"
            )

    lake.gold_fact.replace(apply_changes(base, changes, "id"), to_iso_date(day), verify)
    register_table(lake.gold_fact, lake.table_name())


def merge_fact_changes(lake: Lake, day: DateLike) -> DataFrame:
    """Merge a bronze snapshot into gold as inserts, updates and deletes; return the stored changes.

    Changes are computed against the gold version preceding that day, so reruns are idempotent. Only
    the changes and the merged table are written; the full rebuild is recomputed for verification.
    """
    fact_table = lake.gold_fact
    previous_version = next(
        (
            version
            for version in fact_table.history()
            if version.tag != to_iso_date(day)
        ),
        None,
    )
    base = (
        fact_table.read(previous_version.number)
        if previous_version
        else create_empty_df(lake.spark, FACT)
    )
    rebuilt_fact = rebuild_fact(lake, day)
    changes = _materialize_snapshot(
        lake, diff_by_key(base, rebuilt_fact, "id"), _CHANGES_TABLE, day
    )
    merge_into_fact(lake, base, changes, rebuilt_fact, day)
    return changes


def backfill_fact(lake: Lake, days: Collection[DateLike]) -> None:
    """Backfill the fact history for the given days in one pass; silver and gold are unchanged."""
    employees = silver.clean_employees_by_day(lake.raw_employees_on(days))
    movements = silver.clean_movements_by_day(lake.raw_movements_on(days))
    replace_days(
        fact_by_day(employees, movements),
        lake.path(*_HISTORY_TABLE),
        INGESTION_DAY,
        days,
    )


def read_fact_history(lake: Lake) -> DataFrame:
    """Read all day partitions written by ``backfill_fact``."""
    return read_table_or_empty(lake.spark, lake.path(*_HISTORY_TABLE), FACT_HISTORY)

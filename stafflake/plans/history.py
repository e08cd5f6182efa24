"""Employee history that the daily silver overwrite would lose: the full roster and row changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stafflake.days import DateLike, to_iso_date
from stafflake.operators.changes import pair_consecutive_snapshots
from stafflake.operators.dedupe import dedupe_by_key
from stafflake.operators.rows import explode_records
from stafflake.plans.silver import employee_tiebreak_order
from stafflake.schemas import (
    BOOLEAN,
    EMPLOYEE,
    EMPLOYEE_ATTRIBUTES,
    INGESTION_DAY,
    INT,
    SILVER_EMPLOYEES,
    TEXT,
    record,
)

ROSTER_SCHEMA = record(*EMPLOYEE, first_seen=TEXT, last_seen=TEXT)
VERSION_SCHEMA = record(
    *EMPLOYEE, version_no=INT, valid_from=TEXT, valid_to=TEXT, is_newest=BOOLEAN
)


def _pair_by_id(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Full outer join two tables on id, as the nullable structs ``stored`` and ``export``."""
    return stored.select(F.struct("*").alias("stored")).join(
        export.select(F.struct(*EMPLOYEE.names).alias("export")),
        F.col("stored.id").eqNullSafe(F.col("export.id")),
        "full",
    )


def _stored_employee() -> Column:
    return F.struct(*(F.col("stored")[name].alias(name) for name in EMPLOYEE.names))


def merge_roster(roster: DataFrame, employees: DataFrame, day: DateLike) -> DataFrame:
    """Upsert one day's cleaned employees into the roster of all employees ever exported.

    Each id keeps the full row from its latest day, so merges are idempotent and order-independent.
    """
    snapshot_date = F.lit(to_iso_date(day))
    is_newer = F.isnotnull("export") & (
        F.isnull("stored") | (F.col("stored.last_seen") <= snapshot_date)
    )
    merged = _pair_by_id(roster, employees).select(
        F.when(is_newer, F.col("export"))
        .otherwise(_stored_employee())
        .alias("employee"),
        F.when(F.isnotnull("export"), snapshot_date).alias("seen"),
        "stored",
    )
    return merged.select(
        "employee.*",
        F.least("stored.first_seen", "seen").alias("first_seen"),
        F.greatest("stored.last_seen", "seen").alias("last_seen"),
    )


def update_scd2_versions(
    latest_versions: DataFrame, employees: DataFrame, day: DateLike
) -> DataFrame:
    """Close outdated SCD Type 2 versions and open new ones from one day's cleaned employees.

    Takes each id's latest version. Superseded versions are returned with ``is_newest`` false.
    """
    snapshot_date = F.lit(to_iso_date(day))
    stored, export = F.col("stored"), F.col("export")
    is_open = stored.isNotNull() & stored["valid_to"].isNull()
    is_unchanged = is_open & _stored_employee().eqNullSafe(export)
    needs_new_version = export.isNotNull() & ~is_unchanged

    valid_to = F.when(~is_unchanged, F.coalesce(stored["valid_to"], snapshot_date))
    existing_version = stored.withField("valid_to", valid_to).withField(
        "is_newest", ~needs_new_version
    )
    new_version = (
        export.withField("version_no", F.coalesce(stored["version_no"], F.lit(0)) + 1)
        .withField("valid_from", snapshot_date)
        .withField("valid_to", F.lit(None).cast("string"))
        .withField("is_newest", F.lit(True))
    )
    return _pair_by_id(latest_versions, employees).select(
        F.inline(
            F.array_compact(
                F.array(existing_version, F.when(needs_new_version, new_version))
            )
        )
    )


def select_employee_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Select each id's incoming row that supersedes the stored one, by day and then tiebreak."""
    columns = SILVER_EMPLOYEES.names
    candidates = stored.select(*columns, F.lit(False).alias("arrived")).unionByName(
        incoming.select(*columns, F.lit(True).alias("arrived"))
    )
    order = [F.desc(INGESTION_DAY), *employee_tiebreak_order(), "arrived"]
    return dedupe_by_key(candidates, ["id"], order).filter("arrived").drop("arrived")


def snapshot_field_changes(
    employees_by_day: DataFrame, days: Sequence[str]
) -> DataFrame:
    """List field changes between consecutive ingestion days, with old and new values as strings.

    An id present on only one of the two days produces a single row, for the field ``id``.
    """
    before, after = F.col("before"), F.col("after")
    on_both_days = before.isNotNull() & after.isNotNull()
    value_pairs = {
        "id": [F.when(state.isNotNull(), F.col("id")) for state in (before, after)]
    }
    for name in EMPLOYEE_ATTRIBUTES.names:
        value_pairs[name] = [
            F.when(on_both_days, state[name]) for state in (before, after)
        ]
    fields = explode_records(
        {
            "field_name": name,
            "old_value": old.cast("string"),
            "new_value": new.cast("string"),
        }
        for name, (old, new) in value_pairs.items()
    )
    snapshot_pairs = pair_consecutive_snapshots(
        employees_by_day.select(*SILVER_EMPLOYEES.names), "id", days
    )
    changed = snapshot_pairs.filter(~before.eqNullSafe(after))
    return changed.select(F.col("to_day").alias(INGESTION_DAY), "id", fields).filter(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )

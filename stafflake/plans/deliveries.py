"""Monitoring of the daily deliveries: volume changes, late-arriving events and corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stafflake.frames import materialize
from stafflake.functions.dates import DAYS_PER_YEAR, date_or_today
from stafflake.functions.numbers import count_or_zero
from stafflake.labels import EMPLOYEES_TABLE, MOVEMENTS_TABLE
from stafflake.operators.aggregates import with_group_aggregates
from stafflake.operators.rows import explode_records
from stafflake.plans.silver import normalise_movements
from stafflake.schemas import EVENT_DATE, EVENT_TYPE, INGESTION_DAY, SILVER_MOVEMENTS
from stafflake.session import small_splits

_MAX_DAYS_IN_MONTH = 31


def source_volume_alerts(
    bronze_employees: DataFrame, bronze_movements: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare each source's row count per ingestion day with that of its previous delivery.

    Both sources send daily full snapshots, so row counts change slowly. ``alert`` is ``missing`` if
    only the other source has the day, ``shrank`` or ``surged`` beyond the tolerance, else null.
    """
    tables = {EMPLOYEES_TABLE: bronze_employees, MOVEMENTS_TABLE: bronze_movements}
    employee_counts, movement_counts = (
        df.groupBy(INGESTION_DAY).agg(F.count("*").alias(name))
        for name, df in tables.items()
    )
    row_counts = employee_counts.join(movement_counts, INGESTION_DAY, "full").select(
        explode_records({"table_name": name, "rows": F.col(name)} for name in tables),
        INGESTION_DAY,
    )
    window = Window.partitionBy("table_name").orderBy(INGESTION_DAY)
    previous_rows = F.last("rows", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    growth = F.col("rows") / previous_rows - 1
    alert = (
        F.when(F.isnull("rows"), "missing")
        .when(growth < -tolerance, "shrank")
        .when(growth > tolerance, "surged")
    )
    return row_counts.select(
        *("table_name", INGESTION_DAY),
        count_or_zero("rows").alias("row_count"),
        previous_rows.alias("previous_rows"),
        growth.alias("growth"),
        alert.alias("alert"),
    )


def _first_and_last_seen(bronze: DataFrame) -> DataFrame:
    """Return the first and last ingestion date of each distinct event."""
    ingestion_date = date_or_today(F.col(INGESTION_DAY))
    events = normalise_movements(bronze, INGESTION_DAY).groupBy(*SILVER_MOVEMENTS.names)
    seen_dates = events.agg(
        F.min(ingestion_date).alias("first_seen"),
        F.max(ingestion_date).alias("last_seen"),
    )
    with small_splits(bronze.sparkSession):
        return materialize(seen_dates)


def late_movements(bronze: DataFrame) -> DataFrame:
    """Bucket each ingestion day's new events by arrival delay, excluding the initial load."""
    initial_load = bronze.agg(F.min(date_or_today(F.col(INGESTION_DAY)))).scalar()
    first_seen = F.col("first_seen")
    delay = F.datediff("first_seen", EVENT_DATE)
    lateness = (
        F.when(delay.isNull(), "undated")
        .when(delay < 0, "ahead")
        .when(delay <= _MAX_DAYS_IN_MONTH, "month")
        .when(delay <= DAYS_PER_YEAR, "year")
        .otherwise("older")
    )
    return (
        _first_and_last_seen(bronze)
        .filter(first_seen > initial_load)
        .groupBy(
            first_seen.cast("string").alias(INGESTION_DAY), lateness.alias("lateness")
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("id").alias("id_count"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def _successor_sort_key(old: Column, added_events: Column) -> Column:
    """Return the sort key of a removed event's best successor: added soonest, then nearest date."""

    def build_sort_key(new: Column) -> Column:
        distance = F.abs(F.datediff(new["day"], old["day"]))
        return F.struct(
            F.datediff(new["seen"], old["seen"]).alias("wait"),
            distance.isNull().alias("is_undated"),
            distance.alias("distance"),
            old.alias("old"),
            new.alias("new"),
        )

    candidates = F.filter(added_events, lambda new: new["seen"] > old["seen"])
    return F.array_min(F.transform(candidates, build_sort_key))


def _match_corrections(removed_events: Column, added_events: Column) -> Column:
    """Greedily match removed events to added events one-to-one, closest match first."""
    best_matches = F.transform(
        removed_events, lambda old: _successor_sort_key(old, added_events)
    )
    candidates = F.sort_array(F.array_compact(best_matches))

    def append_match(pairs: Column, candidate: Column) -> Column:
        best_available = _successor_sort_key(
            candidate["old"], F.array_except(added_events, pairs["new"])
        )
        return F.array_compact(F.array_append(pairs, best_available))

    return F.aggregate(candidates, F.slice(candidates, 1, 0), append_match)


def redated_movements(bronze: DataFrame) -> DataFrame:
    """Find events whose date was corrected in the feed and that therefore appear twice in silver.

    Returns one row per event that was removed from the feed and replaced by one differing only in
    date, even if the replacement was later removed. Unparseable dates are included, as null.
    Events are grouped by every field but the date, so the number of dates bounds each group's size.
    """
    first_ingestion, latest_ingestion = (
        bronze.agg(agg_fn(date_or_today(F.col(INGESTION_DAY)))).scalar()
        for agg_fn in (F.min, F.max)
    )

    def collect_changes(flag_col: str, seen_col: str) -> Column:
        change = F.struct(F.col(seen_col).alias("seen"), F.col(EVENT_DATE).alias("day"))
        return F.collect_list(F.when(F.col(flag_col), change))

    flagged = _first_and_last_seen(bronze).withColumns(
        {
            "left": F.col("last_seen") < latest_ingestion,
            "arrived": F.col("first_seen") > first_ingestion,
        }
    )
    groups = (
        flagged.filter(F.col("left") | F.col("arrived"))
        .groupBy("id", EVENT_TYPE, "detalhes")
        .agg(
            collect_changes("left", "last_seen").alias("gone"),
            collect_changes("arrived", "first_seen").alias("came"),
        )
    )
    pairs = groups.select(
        "id", EVENT_TYPE, F.inline(_match_corrections(F.col("gone"), F.col("came")))
    )
    return pairs.select(
        *("id", EVENT_TYPE),
        F.col("old.day").alias("old_date"),
        F.col("new.day").alias("new_date"),
        F.datediff("new.day", "old.day").alias("days_moved"),
        F.col("new.seen").cast("string").alias(INGESTION_DAY),
    )


def frequent_movement_ids(bronze: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find ids that account for at least ``min_share`` of a day's feed rows with a non-null id.

    Partial aggregation before the shuffle makes exact counts cheap, so no sketch is needed.
    """
    rows_with_id = bronze.filter(F.isnotnull("colaborador_id"))
    counts = rows_with_id.groupBy(INGESTION_DAY, "colaborador_id").agg(
        F.count("*").alias("approx_rows")
    )
    with_totals = with_group_aggregates(
        counts, [INGESTION_DAY], day_rows=F.sum("approx_rows")
    )
    return with_totals.filter(F.col("approx_rows") / F.col("day_rows") >= min_share)

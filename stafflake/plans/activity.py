"""Activity metrics aggregated from career events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake.functions.events import has_known_type, is_event_type
from stafflake.labels import HIRE, PROMOTION, TERMINATION, TRANSFER
from stafflake.operators.dedupe import latest_per_key
from stafflake.operators.joins import join_by_id
from stafflake.plans.silver import normalise_movements
from stafflake.schemas import EVENT_DATE, EVENT_TYPE, INGESTION_DAY

OTHER_KIND = "other"
# 2**14 registers give a standard error of 0.8%, using at most 8 KB per sketch.
_SKETCH_BITS = 14


def latest_movement(movements: DataFrame) -> DataFrame:
    """Return each id's latest event date, with the minimum type and event count on that date."""
    daily_events = movements.groupBy("id", EVENT_DATE).agg(
        F.min(EVENT_TYPE).alias(EVENT_TYPE), F.count("*").alias("tied_events")
    )
    return latest_per_key(daily_events, "id", EVENT_DATE)


def monthly_movements(movements: DataFrame) -> DataFrame:
    """Count events by type, and distinct ids, per month. Undated events have a null month."""
    return movements.groupBy(F.trunc(EVENT_DATE, "month").alias("month_start")).agg(
        F.count_if(is_event_type(HIRE)).alias("hires"),
        F.count_if(is_event_type(PROMOTION)).alias("promotions"),
        F.count_if(is_event_type(TRANSFER)).alias("transfers"),
        F.count_if(is_event_type(TERMINATION)).alias("terminations"),
        F.count_if(~has_known_type()).alias("other_events"),
        F.count_distinct("id").alias("id_count"),
    )


def weekly_activity_by_id(movements: DataFrame) -> DataFrame:
    """Count dated events per id and week (starting Monday), reducing a hot id to a few rows."""
    week = F.trunc(EVENT_DATE, "week").alias("week_start")
    dated_events = movements.filter(F.isnotnull(EVENT_DATE))
    return dated_events.groupBy("id", week).agg(
        F.count("*").alias("event_count"),
        F.count_if(is_event_type(HIRE)).alias("hires"),
        F.count_if(is_event_type(TERMINATION)).alias("terminations"),
    )


def weekly_activity_by_department(
    employees: DataFrame, weekly_activity: DataFrame
) -> DataFrame:
    """Sum ``weekly_activity_by_id`` by week and department. Unknown ids have a null department."""
    with_department = join_by_id(weekly_activity, employees.select("id", "area"))
    return with_department.groupBy("week_start", "area").agg(
        *(F.sum(name).alias(name) for name in ("event_count", "hires", "terminations"))
    )


def build_mover_sketches(bronze_movements: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of ids with dated events per ingestion day, year and kind."""
    dated_events = normalise_movements(bronze_movements, INGESTION_DAY).filter(
        F.isnotnull(EVENT_DATE)
    )
    kind = (
        F.when(has_known_type(), F.col(EVENT_TYPE)).otherwise(OTHER_KIND).alias("kind")
    )
    groups = dated_events.groupBy(
        F.year(EVENT_DATE).alias("event_year"), kind, INGESTION_DAY
    )
    return groups.agg(F.hll_sketch_agg("id", _SKETCH_BITS).alias("sketch"))


def approx_distinct_movers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per year and kind by merging the output of ``build_mover_sketches``.

    A null year or kind marks the total across that dimension.
    """
    merged = sketches.groupBy("event_year", "kind").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return merged.cube("event_year", "kind").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_ids")
    )

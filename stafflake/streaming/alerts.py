"""Alerts for employees terminated soon after being hired, regardless of event arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stafflake.functions.events import is_event_type
from stafflake.labels import HIRE, TERMINATION
from stafflake.lake import Lake
from stafflake.operators.dedupe import find_new_rows
from stafflake.operators.joins import semi_join
from stafflake.operators.rows import filter_event_type
from stafflake.plans.silver import normalise_movements
from stafflake.schemas import DATE, EVENT_DATE, EVENT_TYPE, INT, LONG, record
from stafflake.sinks.parquet import append_partitioned
from stafflake.sources.parquet import read_table_or_empty
from stafflake.streaming.runtime import deduplicate_stream, for_each_summary

EARLY_EXITS = record(id=LONG, hire_date=DATE, exit_date=DATE, days_employed=INT)
_ALERTS_TABLE = ("live", "early_exits")


def _collect_dates_by_period(events: DataFrame, within_days: int) -> DataFrame:
    """Collect hire dates and candidate exit dates for each id and period.

    A period spans ``within_days + 1`` days, so an exit can only match hires in the same or the
    previous period. This bounds the size of both date sets, however many events an id has.
    """
    event_date = F.col(EVENT_DATE)
    period = F.floor(F.unix_date(event_date) / (within_days + 1))
    periods = F.when(is_event_type(HIRE), F.array(period)).otherwise(
        F.array(period - 1, period)
    )
    hires_and_exits_df = filter_event_type(events, HIRE, TERMINATION).filter(
        event_date.isNotNull()
    )
    return (
        deduplicate_stream(hires_and_exits_df.select("id", EVENT_TYPE, event_date))
        .withColumn("period", F.explode(periods))
        .groupBy("id", "period")
        .agg(
            F.collect_set(F.when(is_event_type(HIRE), event_date)).alias("hires"),
            F.collect_set(F.when(is_event_type(TERMINATION), event_date)).alias(
                "exits"
            ),
        )
    )


def _find_early_exits(periods_df: DataFrame, within_days: int) -> DataFrame:
    early_exit_dates = F.filter(
        "exits", lambda day: F.datediff(day, "hire_date").between(0, within_days)
    )
    return (
        periods_df.select("id", "exits", F.explode("hires").alias("hire_date"))
        .select("id", "hire_date", F.explode(early_exit_dates).alias("exit_date"))
        .withColumn("days_employed", F.datediff("exit_date", "hire_date"))
    )


def alert_early_exits(
    lake: Lake, bronze_df: DataFrame, within_days: int = 90, every: str | None = None
) -> StreamingQuery:
    """Append one alert per id, hire date and termination date at most ``within_days`` later."""

    def build_alerts(periods_df: DataFrame) -> DataFrame:
        return _find_early_exits(periods_df, within_days).withColumn(
            "exit_year", F.year("exit_date")
        )

    def write_batch(alerts_df: DataFrame, _batch_id: int) -> None:
        path = lake.path(*_ALERTS_TABLE)
        years = [year for (year,) in alerts_df.select("exit_year").distinct().collect()]
        stored_df = read_table_or_empty(lake.spark, path, alerts_df.schema)
        existing_alerts_df = semi_join(
            stored_df.filter(F.col("exit_year").isin(years)), alerts_df, ["id"]
        )
        append_partitioned(
            find_new_rows(alerts_df, existing_alerts_df), path, "exit_year"
        )

    periods_df = _collect_dates_by_period(normalise_movements(bronze_df), within_days)
    return for_each_summary(
        periods_df,
        build_alerts,
        write_batch,
        lake.path("progress", *_ALERTS_TABLE),
        every,
    )


def read_early_exits(lake: Lake) -> DataFrame:
    """Read the alerts written by ``alert_early_exits``."""
    return read_table_or_empty(lake.spark, lake.path(*_ALERTS_TABLE), EARLY_EXITS)

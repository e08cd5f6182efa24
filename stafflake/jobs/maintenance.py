"""Maintenance jobs for the silver events: compaction, and syncing deletions from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake import files
from stafflake.days import DateLike, to_iso_date
from stafflake.frames import distinct_days, materialize
from stafflake.functions.dates import is_in_days
from stafflake.lake import Lake
from stafflake.operators.aggregates import count_by_key
from stafflake.operators.changes import CHANGE_TYPE
from stafflake.operators.dedupe import dedupe_rows
from stafflake.operators.joins import attach
from stafflake.plans.silver import normalise_movements
from stafflake.schemas import EVENT_DATE, INGESTION_DAY, SILVER_MOVEMENTS, TEXT, record
from stafflake.sinks.parquet import write_snapshot
from stafflake.sources.parquet import (
    list_partition_days,
    read_snapshots,
    read_table_or_empty,
)

ADDED, WITHDRAWN = "added", "withdrawn"
CHANGE_LOG = record(*record(dt_ingestao=TEXT, change_type=TEXT), *SILVER_MOVEMENTS)
_CHANGE_LOG_TABLE = ("changes", "movimentacoes")


def _compute_partition_stats(stored_df: DataFrame, rows_per_file: int) -> DataFrame:
    """Count rows per date partition; flag those with duplicates or excess files as ``untidy``.

    Only hashes are shuffled. A hash collision just causes an unnecessary partition rewrite.
    """
    with_file_df = stored_df.withColumn("file", F.xxhash64(F.input_file_name()))
    event_counts = with_file_df.groupBy(EVENT_DATE, F.xxhash64(*stored_df.columns)).agg(
        F.count("*").alias("copies"), F.min("file").alias("file")
    )
    row_count = F.sum("copies")
    has_excess_files = F.count_distinct("file") > F.ceil(row_count / rows_per_file)
    return event_counts.groupBy(EVENT_DATE).agg(
        row_count.alias("rows_before"),
        ((F.max("copies") > 1) | has_excess_files).alias("untidy"),
    )


def compact_movements(lake: Lake, rows_per_file: int = 100_000) -> DataFrame:
    """Deduplicate and compact the silver events; return row counts per date before and after.

    A partition is skipped if it has no duplicates and at most one file per ``rows_per_file`` rows.
    """
    table = lake.silver_movements
    stored_df = table.read_for_update()
    stats_before = materialize(_compute_partition_stats(stored_df, rows_per_file))
    table.rewrite(
        dedupe_rows(stored_df), distinct_days(stats_before.filter("untidy"), EVENT_DATE)
    )
    counts_after = count_by_key(table.read_for_update(), EVENT_DATE).toDF(
        EVENT_DATE, "rows_after"
    )
    return attach(stats_before.drop("untidy"), counts_after, [EVENT_DATE])


def _diff_against_feed(
    stored_df: DataFrame, feed_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Return events that differ between the feed and the table, now or before this day's run.

    The table's prior state is reconstructed from the day's change log, even after a partial run.
    """
    event_columns = SILVER_MOVEMENTS.names
    tagged_events = (
        stored_df.select(*event_columns, F.lit("stored").alias("place"))
        .unionByName(feed_df.select(*event_columns, F.lit("sent").alias("place")))
        .unionByName(log_df.select(*event_columns, F.col(CHANGE_TYPE).alias("place")))
    )
    is_stored, is_sent, was_added, was_withdrawn = (
        F.bool_or(F.col("place") == source)
        for source in ("stored", "sent", ADDED, WITHDRAWN)
    )
    presence_flags = tagged_events.groupBy(*event_columns).agg(
        is_stored.alias("is_stored"),
        is_sent.alias("is_sent"),
        (was_withdrawn | (is_stored & ~was_added)).alias("was_stored"),
    )
    return presence_flags.filter("is_sent != is_stored OR is_sent != was_stored")


def sync_movements(lake: Lake, day: DateLike) -> None:
    """Sync the silver events to a bronze snapshot, and log the added and withdrawn events.

    The initial load into an empty table logs nothing, and days before the last sync are ignored.
    Only partitions with deletions are rewritten; others are appended to or left unchanged. The log
    is written before the table, so rerunning a day neither loses nor duplicates its entries.
    """
    day = to_iso_date(day)
    log_path = lake.path(*_CHANGE_LOG_TABLE)
    synced_days = list_partition_days(lake.spark, log_path, INGESTION_DAY)
    if synced_days and day < synced_days[-1]:
        return
    table = lake.silver_movements
    feed_df = normalise_movements(lake.raw_movements(day))
    first_load_marker = f"{log_path}/_FIRST_LOAD.{day}"
    if not synced_days and table.read_for_update().isEmpty():
        files.create_marker(lake.spark, first_load_marker)
    log_df = read_snapshots(lake.spark, log_path, [day], CHANGE_LOG)
    diff_df = materialize(_diff_against_feed(table.read_for_update(), feed_df, log_df))

    change_type = (
        F.when(F.col("is_sent"), ADDED).otherwise(WITHDRAWN).alias(CHANGE_TYPE)
    )
    log_entries = diff_df.filter("is_sent != was_stored").select(
        change_type, *feed_df.columns
    )
    write_snapshot(
        (
            log_entries.limit(0)
            if files.exists(lake.spark, first_load_marker)
            else log_entries
        ),
        log_path,
        day,
    )

    days_with_deletes = distinct_days(
        diff_df.filter("is_stored AND NOT is_sent"), EVENT_DATE
    )
    table.rewrite(dedupe_rows(feed_df), days_with_deletes)
    new_events = diff_df.filter("is_sent AND NOT is_stored")
    table.append(new_events.filter(~is_in_days(EVENT_DATE, days_with_deletes)))


def read_change_log(lake: Lake) -> DataFrame:
    """Read every event added or withdrawn by ``sync_movements``, with its ingestion day."""
    return read_table_or_empty(lake.spark, lake.path(*_CHANGE_LOG_TABLE), CHANGE_LOG)

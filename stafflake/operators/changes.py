"""Change data capture (CDC) between snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stafflake.frames import create_small_df
from stafflake.operators.joins import attach
from stafflake.operators.rows import explode_records
from stafflake.schemas import INGESTION_DAY, TEXT, record

CHANGE_TYPE = "change_type"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_ADJACENT_DAYS_SCHEMA = record(dt_ingestao=TEXT, day_before=TEXT, day_after=TEXT)


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_df`` into ``new_df``.

    Both inputs must have one row per key, and key comparison is null-safe. Inserts and updates
    contain the new row; deletes contain the old row.
    """
    before, after = F.col("before"), F.col("after")
    joined = old_df.select(F.struct(*new_df.columns).alias("before")).join(
        new_df.select(F.struct(*new_df.columns).alias("after")),
        before[key].eqNullSafe(after[key]),
        "full",
    )
    change_type = (
        F.when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        joined.filter(~before.eqNullSafe(after))
        .select(change_type.alias(CHANGE_TYPE), F.coalesce(after, before).alias("row"))
        .select(CHANGE_TYPE, "row.*")
    )


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the output of ``diff_by_key`` to a table. This operation is idempotent."""
    unchanged = attach(table, changes.select(key), [key], "left_anti")
    return unchanged.unionByName(
        changes.filter(F.col(CHANGE_TYPE) != DELETE).select(*table.columns)
    )


def pair_consecutive_snapshots(
    snapshots: DataFrame, key: str, days: Sequence[str]
) -> DataFrame:
    """Pair each key's states on consecutive ingestion days.

    ``snapshots`` must have one row per key and day, and ``days`` must list all days in ascending
    order. Returns the key, ``from_day``, ``to_day`` and the structs ``before`` and ``after``, one
    of which is null if the key is missing on that day. With at most one row per key and day, the
    number of days bounds both the window partition size and the broadcast adjacent-day lookup.
    """
    adjacent_days = zip(days, [None, *days], [*days[1:], None], strict=False)
    day_lookup = F.broadcast(
        create_small_df(snapshots.sparkSession, adjacent_days, _ADJACENT_DAYS_SCHEMA)
    )
    value_cols = [
        name for name in snapshots.columns if name not in (key, INGESTION_DAY)
    ]
    states = snapshots.select(key, INGESTION_DAY, F.struct(*value_cols).alias("state"))

    day, state = F.col(INGESTION_DAY), F.col("state")
    day_before = F.col("day_before")
    day_after = F.col("day_after")
    window = Window.partitionBy(key).orderBy(day)
    transitions = states.join(day_lookup, INGESTION_DAY).withColumns(
        {
            "earlier": F.when(
                F.lag(day).over(window) == day_before, F.lag(state).over(window)
            ),
            "gone_on": F.when(
                ~F.lead(day).over(window).eqNullSafe(day_after), day_after
            ),
        }
    )
    upsert_pair = {
        "from_day": day_before,
        "to_day": day,
        "before": F.col("earlier"),
        "after": state,
    }
    delete_pair = {
        "from_day": day,
        "to_day": F.col("gone_on"),
        "before": state,
        "after": None,
    }
    pairs = transitions.select(key, explode_records([upsert_pair, delete_pair]))
    return pairs.filter(F.isnotnull("from_day") & F.isnotnull("to_day"))

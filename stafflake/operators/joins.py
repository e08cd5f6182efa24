"""Many-to-one joins. The right side has one row per key, so there is no fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake.schemas import EVENT_DATE


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``keys`` using null-safe equality.

    Use this when ``rows`` may be skewed. Adaptive query execution broadcasts the lookup if it is
    small, and otherwise splits the skewed partitions of ``rows`` across tasks. Splitting requires
    both sides to come directly from a shuffle, which is not true of a lookup just aggregated on
    the join keys. The null-safe condition forces that extra shuffle on the lookup.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    broadcast_up_to: int = 250_000,
) -> DataFrame:
    """Keep the rows whose keys exist in ``lookup``, using null-safe equality.

    Triggers a count of ``lookup``. A small lookup is broadcast to avoid shuffling ``rows``; a large
    one uses a sort-merge join.
    """
    lookup_keys = lookup.select(*keys)
    if lookup_keys.count() <= broadcast_up_to:
        return attach(rows, F.broadcast(lookup_keys), keys, "left_semi")
    return attach(rows, lookup_keys.distinct().hint("merge"), keys, "left_semi")


def join_by_id(
    rows: DataFrame, lookup: DataFrame, how: str = "left", within: Sequence[str] = ()
) -> DataFrame:
    """Sort-merge join on ``id`` and any ``within`` columns.

    Both sides scale with the workforce, so neither is broadcast. They are usually already
    partitioned by the join keys, which a sort-merge join reuses. ``rows`` must have a bounded
    number of rows per id, and null ids never match.
    """
    return rows.join(lookup.hint("merge"), ["id", *within], how)


def _join_measure(
    employees: DataFrame, lookup: DataFrame, column: str, alias: str
) -> DataFrame:
    return join_by_id(employees, lookup.select("id", F.col(column).alias(alias)))


def join_last_movement(employees: DataFrame, latest: DataFrame) -> DataFrame:
    """Add ``last_event``, each id's event date from ``latest_per_key``; null if unmatched."""
    return _join_measure(employees, latest, EVENT_DATE, "last_event")


def join_movement_count(employees: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``event_count`` from the output of ``count_by_key``; null for ids with no events."""
    return _join_measure(employees, counts, "row_count", "event_count")


def join_termination_flag(employees: DataFrame, flags: DataFrame) -> DataFrame:
    """Add ``terminated`` from the output of ``flag_keys``; null for unflagged ids."""
    return _join_measure(employees, flags, "flagged", "terminated")

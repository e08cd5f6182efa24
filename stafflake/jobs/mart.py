"""A star schema of career events in gold: a movement fact, with role and department dimensions.

Dashboards store the surrogate keys, so a key never changes once assigned. Key 0 represents a
missing label. Dimensions are written before the fact to preserve referential integrity.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake import files
from stafflake.days import DateLike
from stafflake.errors import MissingDataError
from stafflake.frames import materialize, create_small_df
from stafflake.functions.events import get_detail, details_digest
from stafflake.labels import GOLD
from stafflake.lake import Lake
from stafflake.operators.joins import attach
from stafflake.operators.numbering import add_row_numbers
from stafflake.plans.silver import normalise_movements
from stafflake.schemas import (
    BINARY,
    EVENT_DATE,
    EVENT_TYPE,
    LONG,
    SILVER_MOVEMENTS,
    TEXT,
    record,
)
from stafflake.session import small_splits
from stafflake.sinks.catalog import register_folder, register_table
from stafflake.sinks.parquet import append_table
from stafflake.sources.parquet import read_table_or_empty
from stafflake.tables.versioned import VersionedTable

MOVEMENT_FACT = "fato_movimentacao"

# Events are identified by the full row. The digest distinguishes those with the same fact keys.
_DIGEST_COLUMN = "details_digest"
_DEDUP_KEYS = ["id", EVENT_TYPE, EVENT_DATE, _DIGEST_COLUMN]
_PUBLISHED_SCHEMA = record(
    *SILVER_MOVEMENTS[:3],
    role_key=LONG,
    old_role_key=LONG,
    area_key=LONG,
    old_area_key=LONG,
)
_STORED_SCHEMA = record(*_PUBLISHED_SCHEMA, **{_DIGEST_COLUMN: BINARY})
_MAX_BROADCAST_LABELS = 500_000


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the event detail fields holding its current, new and old labels."""

    name: str
    key: str
    label: str
    new_label: str
    old_label: str

    def table(self, lake: Lake) -> VersionedTable:
        """Return the versioned table of surrogate keys and labels."""
        schema = record(**{self.key: LONG, self.label: TEXT})
        return VersionedTable(lake.spark, lake.path(GOLD, self.name), schema)

    @property
    def fields(self) -> tuple[str, str, str]:
        """The event detail fields that supply this dimension's labels."""
        return self.label, self.new_label, self.old_label


ROLE_DIMENSION = Dimension(
    "dim_cargo", "role_key", "cargo", "novo_cargo", "cargo_anterior"
)
DEPARTMENT_DIMENSION = Dimension(
    "dim_area", "area_key", "area", "nova_area", "area_anterior"
)


def load_movement_mart(lake: Lake, day: DateLike) -> None:
    """Load new labels and events from a bronze snapshot, and register all three catalog tables.

    New labels are assigned keys in code point order. The load is idempotent: rerunning a day, even
    after a partial failure, inserts only the missing rows.
    """
    fact_path = lake.path(GOLD, MOVEMENT_FACT)
    label_columns = (
        get_detail(field).alias(field)
        for field in ROLE_DIMENSION.fields + DEPARTMENT_DIMENSION.fields
    )
    feed_df = normalise_movements(lake.raw_movements(day)).withColumn(
        _DIGEST_COLUMN, details_digest()
    )
    existing_keys = read_table_or_empty(lake.spark, fact_path, _STORED_SCHEMA).select(
        *_DEDUP_KEYS
    )
    # Most of the feed is already stored, so deduplicate only after the anti join.
    unmatched_df = attach(
        feed_df.select(*_DEDUP_KEYS, *label_columns),
        existing_keys.hint("merge"),
        _DEDUP_KEYS,
        "left_anti",
    )
    with small_splits(lake.spark):
        fact_df = new_events = materialize(unmatched_df.distinct())
    for dimension in (ROLE_DIMENSION, DEPARTMENT_DIMENSION):
        table = dimension.table(lake)
        _insert_new_labels(table, dimension, new_events)
        register_table(table, lake.table_name(dimension.name))
        fact_df = _join_dimension_keys(fact_df, dimension, table.read())
    append_table(fact_df.select(*_STORED_SCHEMA.names), fact_path)
    read_published_movements(lake)


def read_published_movements(lake: Lake) -> DataFrame:
    """Register the movement fact table in this session's catalog and read it by name."""
    name = lake.table_name(MOVEMENT_FACT)
    path = lake.path(GOLD, MOVEMENT_FACT)
    if not files.exists(lake.spark, path):
        raise MissingDataError(f"{path} has not been written yet")
    register_folder(lake.spark, name, _PUBLISHED_SCHEMA, path, home=lake.path(GOLD))
    return lake.spark.table(name)


def _insert_new_labels(
    table: VersionedTable, dimension: Dimension, events: DataFrame
) -> None:
    is_new_table = table.latest() is None
    existing_df = (
        create_small_df(table.spark, [(0, None)], table.schema)
        if is_new_table
        else table.read()
    )
    event_labels = events.select(
        F.explode(F.array(*dimension.fields)).alias(dimension.label)
    ).distinct()
    new_labels = materialize(
        attach(
            event_labels,
            existing_df.drop(dimension.key),
            [dimension.label],
            "left_anti",
        )
    )
    if is_new_table or not new_labels.isEmpty():
        keyed_labels = add_row_numbers(
            new_labels, dimension.label, dimension.key, first=existing_df.count()
        )
        table.replace(existing_df.unionByName(keyed_labels))


def _join_dimension_keys(
    events: DataFrame, dimension: Dimension, lookup_df: DataFrame
) -> DataFrame:
    if lookup_df.count() <= _MAX_BROADCAST_LABELS:
        lookup_df = F.broadcast(lookup_df)
    labelled_events = events.withColumn(
        dimension.label, F.coalesce(dimension.new_label, dimension.label)
    )
    old_lookup_df = lookup_df.toDF(f"old_{dimension.key}", dimension.old_label)
    return attach(
        attach(labelled_events, lookup_df, [dimension.label]),
        old_lookup_df,
        [dimension.old_label],
    )

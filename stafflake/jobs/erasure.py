"""Delete employees from bronze, silver and the employee fact, including superseded versions.

Only the slices (day partitions or table versions) that contain a target id are rewritten. Their
remaining rows are fully staged first, so an interrupted run loses no data and is resumed by the
next run with the same name.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stafflake import files
from stafflake.frames import distinct_days, create_empty_df, create_small_df
from stafflake.lake import Lake
from stafflake.plans.silver import parse_id
from stafflake.schemas import (
    BRONZE_EMPLOYEES,
    BRONZE_MOVEMENTS,
    EVENT_DATE,
    INGESTION_DAY,
    SILVER_MOVEMENTS,
    TEXT,
    record,
)
from stafflake.sinks.parquet import overwrite_table, replace_days, materialize_table
from stafflake.sources.parquet import (
    extend_schema_from_files,
    list_partition_days,
    read_table_or_empty,
)
from stafflake.tables.versioned import Version, VersionedTable

_SLICE, _PERSON = "_slice", "_person"
_READY = "_COMMITTED"
_APPLIED = "applied"
_FINISHED = "finished"
# A broadcast table of this many 64-bit ids takes about 200 MB.
_MOST_IDS_TO_BROADCAST = 4_000_000


@dataclass(frozen=True)
class _PartitionedTable:
    """A table whose slices can be overwritten independently. ``read`` adds a ``_SLICE`` column."""

    name: str
    id_column: str
    read: Callable[[], DataFrame]
    replace: Callable[[DataFrame, Sequence[str | None]], None]
    count: Callable[[], DataFrame]


def erase_employees(
    lake: Lake, select_ids: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Delete all rows for the selected ids; return ``rows_before`` and ``rows_after`` per slice.

    The ids are selected once per ``name``, before any deletion, and persisted under ``erasures``
    for restarts and for deleting them again from later loads. Tables derived by other jobs, such
    as history, quarantine and mart tables, are not covered.
    """
    erasure_path = lake.path("erasures", name)
    ids = _read_or_compute(
        lake,
        f"{erasure_path}/ids",
        lambda: select_ids().select("id").dropna().distinct(),
    )
    last_run = max(
        map(int, files.list_names(lake.spark, erasure_path, "run-")), default=1
    )
    is_finished = files.exists(lake.spark, f"{erasure_path}/run-{last_run}/{_FINISHED}")
    run_path = f"{erasure_path}/run-{last_run + is_finished}"

    lake.silver_movements.clear_staged_rewrites()
    tables = _tables(lake)

    def count_all_tables() -> DataFrame:
        counts = (
            table.count().withColumn("table_name", F.lit(table.name))
            for table in tables
        )
        return reduce(DataFrame.unionByName, counts)

    counts_before = _read_or_compute(lake, f"{run_path}/before", count_all_tables)
    counts_before = counts_before.withColumnRenamed("count", "rows_before")
    target_ids = ids.toDF(_PERSON)
    target_ids = target_ids.hint(
        "broadcast" if ids.count() <= _MOST_IDS_TO_BROADCAST else "merge"
    )
    for table in tables:
        _erase_from_table(lake, table, target_ids, f"{run_path}/{table.name}")
    joined_counts = counts_before.join(
        count_all_tables(), ["table_name", "slice"], "left"
    ).fillna({"count": 0})
    report = materialize_table(
        joined_counts.withColumnRenamed("count", "rows_after"), f"{run_path}/report"
    )
    files.create_marker(lake.spark, f"{run_path}/{_FINISHED}")
    return report


def _read_or_compute(
    lake: Lake, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    if not files.exists(lake.spark, f"{path}/{_READY}"):
        overwrite_table(compute(), path)
        files.create_marker(lake.spark, f"{path}/{_READY}")
    return lake.spark.read.parquet(path)


def _erase_from_table(
    lake: Lake, table: _PartitionedTable, ids: DataFrame, staging_path: str
) -> None:
    def join_target_ids(df: DataFrame, how: str) -> DataFrame:
        return df.join(ids, parse_id(df, table.id_column) == F.col(_PERSON), how)

    def find_affected_slices() -> DataFrame:
        slice_names = distinct_days(join_target_ids(table.read(), "left_semi"), _SLICE)
        return create_small_df(lake.spark, zip(slice_names), record(**{_SLICE: TEXT}))

    def get_retained_rows() -> DataFrame:
        is_affected = F.coalesce(_SLICE, F.lit("")).isin(
            [name or "" for name in slices]
        )
        return join_target_ids(table.read().filter(is_affected), "left_anti")

    slices = distinct_days(
        _read_or_compute(lake, f"{staging_path}/slices", find_affected_slices), _SLICE
    )
    if not slices:
        return
    if not files.exists(lake.spark, f"{staging_path}/{_APPLIED}"):
        table.replace(
            _read_or_compute(lake, f"{staging_path}/rows", get_retained_rows), slices
        )
        files.create_marker(lake.spark, f"{staging_path}/{_APPLIED}")
    # Clear the staged copy: it contains other employees' data, which a later erasure would miss.
    overwrite_table(create_empty_df(lake.spark, ids.schema), f"{staging_path}/rows")


def _tables(lake: Lake) -> list[_PartitionedTable]:
    def wrap_daily_table(
        name: str, id_column: str, path: str, base_schema: StructType, day_column: str
    ) -> _PartitionedTable:
        def read() -> DataFrame:
            merge_schema = day_column == INGESTION_DAY and list_partition_days(
                lake.spark, path, day_column
            )
            schema = (
                extend_schema_from_files(lake.spark, path, base_schema, merge=True)
                if merge_schema
                else base_schema
            )
            df = read_table_or_empty(lake.spark, path, schema)
            return df.withColumn(_SLICE, F.col(day_column).cast("string"))

        def replace(df: DataFrame, days: Sequence[str | None]) -> None:
            replace_days(
                df.drop(_SLICE),
                path,
                day_column,
                days,
                gather=day_column != INGESTION_DAY,
            )

        def count() -> DataFrame:
            return (
                read()
                .groupBy(F.coalesce(_SLICE, F.lit("undated")).alias("slice"))
                .count()
            )

        return _PartitionedTable(name, id_column, read, replace, count)

    def wrap_versioned_table(name: str, table: VersionedTable) -> _PartitionedTable:
        def read() -> DataFrame:
            df = create_empty_df(lake.spark, record(*table.schema, **{_SLICE: TEXT}))
            for number, tag in table.history():
                version_df = table.read(number).withColumn(
                    _SLICE, F.lit(f"{number}.{tag}")
                )
                df = df.unionByName(version_df, allowMissingColumns=True)
            return df

        def replace(df: DataFrame, versions: Sequence[str]) -> None:
            for version in versions:
                number, _, tag = version.partition(".")
                version_df = df.filter(F.col(_SLICE) == version).drop(_SLICE)
                table.rewrite(Version(int(number), tag), version_df)

        def count() -> DataFrame:
            return table.read_or_empty().groupBy(F.lit("all").alias("slice")).count()

        return _PartitionedTable(name, "id", read, replace, count)

    bronze_employees_path, bronze_movements_path = lake.own_bronze()
    silver_movements_path = lake.silver_movements.path
    return [
        wrap_daily_table(
            "bronze_colaboradores",
            "id",
            bronze_employees_path,
            BRONZE_EMPLOYEES,
            INGESTION_DAY,
        ),
        wrap_daily_table(
            "bronze_movimentacoes",
            "colaborador_id",
            bronze_movements_path,
            BRONZE_MOVEMENTS,
            INGESTION_DAY,
        ),
        wrap_versioned_table("silver_colaboradores", lake.silver_employees),
        wrap_daily_table(
            "silver_movimentacoes",
            "id",
            silver_movements_path,
            SILVER_MOVEMENTS,
            EVENT_DATE,
        ),
        wrap_versioned_table("fato_colaborador", lake.gold_fact),
    ]

"""Data lake layout: the location of each table under one root directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from stafflake import files, schemas
from stafflake.days import DateLike
from stafflake.errors import LakeError
from stafflake.labels import EMPLOYEE_FACT, EMPLOYEES_TABLE, GOLD, MOVEMENTS_TABLE
from stafflake.sources.parquet import read_snapshot, read_snapshots, list_snapshot_days
from stafflake.tables.events import EventTable
from stafflake.tables.versioned import VersionedTable


class Lake:
    """The bronze, silver and gold tables under ``root``, which may be any Hadoop URI.

    External bronze tables can be read in place by passing their paths. Setting ``namespace`` to
    ``None`` prevents the lake from publishing to the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bronze_employees: str | None = None,
        bronze_movements: str | None = None,
        namespace: str | None = GOLD,
    ) -> None:
        self.spark = spark
        self.namespace = namespace
        self.root = files.qualify_path(spark, root)
        self.bronze_employees = bronze_employees or self.path("bronze", EMPLOYEES_TABLE)
        self.bronze_movements = bronze_movements or self.path("bronze", MOVEMENTS_TABLE)
        self.silver_employees = VersionedTable(
            spark,
            self.path("silver", EMPLOYEES_TABLE),
            schemas.SILVER_EMPLOYEES,
            keep_extra=True,
        )
        self.silver_movements = EventTable(spark, self.path("silver", MOVEMENTS_TABLE))
        self.gold_fact = VersionedTable(
            spark, self.path(GOLD, EMPLOYEE_FACT), schemas.FACT
        )

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join((self.root, *parts))

    def table_name(self, table: str = EMPLOYEE_FACT) -> str:
        """Return a gold table's qualified catalog name; fail if the lake has no namespace."""
        if self.namespace is None:
            raise LakeError(
                f"a scratch lake must not publish {table} in place of the real one"
            )
        return f"{self.namespace}.{table}"

    def own_bronze(self) -> tuple[str, str]:
        """Return the bronze employee and movement paths; fail if either is outside the root."""
        paths = self.bronze_employees, self.bronze_movements
        if not all(path.startswith(f"{self.root}/") for path in paths):
            raise LakeError("bronze tables that are used in place cannot be changed")
        return paths

    def raw_employees(self, day: DateLike) -> DataFrame:
        """Read one bronze employee snapshot, with any extra columns; fail if it is missing."""
        return read_snapshot(
            self.spark,
            self.bronze_employees,
            day,
            schemas.BRONZE_EMPLOYEES,
            keep_extra=True,
        )

    def raw_movements(self, day: DateLike) -> DataFrame:
        """Read one bronze career event snapshot; fail if it is missing."""
        return read_snapshot(
            self.spark, self.bronze_movements, day, schemas.BRONZE_MOVEMENTS
        )

    def raw_employees_on(self, days: Collection[DateLike]) -> DataFrame:
        """Read the bronze employee snapshots for the given days, skipping missing days."""
        return read_snapshots(
            self.spark,
            self.bronze_employees,
            days,
            schemas.BRONZE_EMPLOYEES,
            keep_extra=True,
        )

    def raw_movements_on(self, days: Collection[DateLike]) -> DataFrame:
        """Read the bronze career event snapshots for the given days, skipping missing days."""
        return read_snapshots(
            self.spark, self.bronze_movements, days, schemas.BRONZE_MOVEMENTS
        )

    def employee_days(self) -> list[str]:
        """List the days on which an employee export was ingested, in ascending order."""
        return list_snapshot_days(self.spark, self.bronze_employees)

    def movement_days(self) -> list[str]:
        """List the days on which the event feed was ingested, in ascending order."""
        return list_snapshot_days(self.spark, self.bronze_movements)

    def complete_days(self) -> list[str]:
        """List the days on which both sources were ingested, in ascending order."""
        return sorted(set(self.employee_days()) & set(self.movement_days()))

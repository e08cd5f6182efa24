"""Input tables and reporting dates for the built-in queries."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stafflake import schemas
from stafflake.days import DateLike, as_date, to_iso_date, subtract_years
from stafflake.errors import MissingDataError
from stafflake.frames import spread
from stafflake.jobs.bronze import Sources
from stafflake.labels import GOLD
from stafflake.lake import Lake
from stafflake.plans import careers, silver
from stafflake.plans.fact import employee_fact, employee_profiles
from stafflake.schemas import INGESTION_DAY
from stafflake.session import unique_work_dir
from stafflake.sources.csv_exports import (
    decode_export,
    parse_csv_texts,
    read_file_archive,
)
from stafflake.sources.json_feed import decode_feed, read_responses
from stafflake.sources.parquet import (
    read_snapshot,
    read_snapshots,
    read_table,
    list_snapshot_days,
)

_EMPLOYEES_TABLE = "bronze_colaboradores"
_MOVEMENTS_TABLE = "bronze_movimentacoes"


@dataclass(frozen=True)
class Dataset:
    """A directory with two bronze tables, the raw sources for the next run and the SQL requests.

    Reports clean the ``snapshot_day`` bronze snapshot and describe the workforce as of ``run_day``,
    which is also the date of the next run. Reading a missing snapshot raises an error.
    """

    spark: SparkSession
    folder: str
    snapshot_day: DateLike = "2025-09-23"
    run_day: DateLike = "2025-09-24"

    employee_schema = schemas.BRONZE_EMPLOYEES_NUMERIC_ID
    namespace = GOLD

    @property
    def previous_day(self) -> date:
        """The day before the snapshot date."""
        return as_date(self.snapshot_day) - timedelta(days=1)

    @property
    def year_ago(self) -> date:
        """The date one year before the run date."""
        return subtract_years(self.run_day, 1)

    def path(self, table: str) -> str:
        """Return the path to a table's Parquet file or directory."""
        return f"{self.folder}/{table}.parquet"

    def bronze_employees(self, day: DateLike | None = None) -> DataFrame:
        """Read bronze employees for one ingestion date, or all dates by default."""
        return self._bronze(_EMPLOYEES_TABLE, self.employee_schema, day)

    def bronze_movements(self, day: DateLike | None = None) -> DataFrame:
        """Read bronze events for one ingestion date, or all dates by default."""
        return self._bronze(_MOVEMENTS_TABLE, schemas.BRONZE_MOVEMENTS, day)

    def employee_days(self) -> list[str]:
        """List the ingestion dates of the employee exports in ascending order."""
        return list_snapshot_days(self.spark, self.path(_EMPLOYEES_TABLE))

    def employee_files(self) -> DataFrame:
        """Read the next run's CSV files, one per row."""
        return read_file_archive(self.spark, self.path("employee_files"))

    def responses(self) -> DataFrame:
        """Read the next run's recorded feed responses."""
        return read_responses(self.spark, self.path("movement_responses"))

    def sql_requests(self) -> DataFrame:
        """Read the SQL requests submitted to the query tool."""
        return read_table(self.spark, self.path("sql_requests"), schemas.SQL_REQUESTS)

    def sources(self) -> Sources:
        """Return the employee and movement source readers for the next run."""
        return Sources(
            employees=lambda: parse_csv_texts(self.employee_files()),
            movements=lambda: decode_feed(self.responses()),
        )

    def daily_files(self) -> DataFrame:
        """Read the CSV files for a series of daily runs, each with its ``dt_ingestao``."""
        schema = schemas.DAILY_EMPLOYEE_FILES
        return read_table(self.spark, self.path("daily_employee_files"), schema)

    def daily_responses(self) -> DataFrame:
        """Read the feed responses for the same runs as ``daily_files``."""
        schema = schemas.DAILY_RESPONSES
        return read_table(self.spark, self.path("daily_movement_responses"), schema)

    def daily_sources(self, day: DateLike) -> Sources:
        """Return the source readers for one daily run, matching CSV columns by name."""

        def filter_to_day(df: DataFrame) -> DataFrame:
            return spread(
                df.filter(F.col(INGESTION_DAY) == to_iso_date(day)).drop(INGESTION_DAY)
            )

        return Sources(
            employees=lambda: decode_export(
                filter_to_day(self.daily_files())
            ).complete_records(),
            movements=lambda: decode_feed(filter_to_day(self.daily_responses())),
        )

    def empty_lake(self) -> Lake:
        """Create an empty lake."""
        return Lake(
            self.spark, unique_work_dir(self.spark, "lake"), namespace=self.namespace
        )

    def bronze_lake(self) -> Lake:
        """Create a lake that reads this dataset's bronze tables in place."""
        bronze_paths = self.path(_EMPLOYEES_TABLE), self.path(_MOVEMENTS_TABLE)
        return Lake(
            self.spark,
            unique_work_dir(self.spark, "lake"),
            *bronze_paths,
            self.namespace,
        )

    def employees(self) -> DataFrame:
        """Return the cleaned employees for the snapshot date."""
        return silver.clean_employees(self.bronze_employees(self.snapshot_day))

    def movements(self) -> DataFrame:
        """Return the cleaned events for the snapshot date."""
        return silver.clean_movements(self.bronze_movements(self.snapshot_day))

    def movements_with_repeats(self) -> DataFrame:
        """Normalise the snapshot's events, skipping deduplication to avoid a shuffle."""
        return silver.normalise_movements(self.bronze_movements(self.snapshot_day))

    def profiles(self) -> DataFrame:
        """Build the fact table for the snapshot date, retaining its input columns."""
        return employee_profiles(self.employees(), self.movements(), self.run_day)

    def fact(self) -> DataFrame:
        """Build the fact table for the snapshot date."""
        return employee_fact(self.employees(), self.movements(), self.run_day)

    def exits(self) -> DataFrame:
        """Build exit records up to the run date from the snapshot's events."""
        return careers.exit_records(self.movements_with_repeats(), self.run_day)

    def _bronze(
        self, table: str, schema: StructType, day: DateLike | None
    ) -> DataFrame:
        if day is None:
            return read_table(self.spark, self.path(table), schema)
        return read_snapshot(self.spark, self.path(table), day, schema)


class LakeDataset(Dataset):
    """A dataset for running reports on the bronze tables of the lake rooted at ``folder``."""

    employee_schema = schemas.BRONZE_EMPLOYEES
    # A query's scratch lake must not overwrite the real lake's catalog entries.
    namespace = None

    def path(self, table: str) -> str:
        """Return a bronze table's directory, or raise ``MissingDataError`` for any other table."""
        lake = Lake(self.spark, self.folder)
        table_paths = {
            _EMPLOYEES_TABLE: lake.bronze_employees,
            _MOVEMENTS_TABLE: lake.bronze_movements,
        }
        if table not in table_paths:
            raise MissingDataError(
                f"this query reads {table}, which is not part of a lake"
            )
        return table_paths[table]

    def _bronze(
        self, table: str, schema: StructType, day: DateLike | None
    ) -> DataFrame:
        path = self.path(table)
        if day is None:
            return read_snapshots(
                self.spark, path, list_snapshot_days(self.spark, path), schema
            )
        return read_snapshot(self.spark, path, day, schema)


DataDir = str | Dataset


def resolve_dataset(spark: SparkSession, data_dir: DataDir) -> Dataset:
    """Return a ``Dataset`` unchanged, or create one with the default dates from a path."""
    return data_dir if isinstance(data_dir, Dataset) else Dataset(spark, str(data_dir))

"""The silver table of career events, partitioned by event date."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stafflake import files
from stafflake.days import DateLike, as_date, to_iso_date
from stafflake.errors import MissingDataError
from stafflake.frames import distinct_days, create_empty_df, create_small_df
from stafflake.functions.dates import is_in_days
from stafflake.functions.events import details_digest
from stafflake.operators.dedupe import dedupe_rows, find_new_rows_by_digest
from stafflake.schemas import BOOLEAN, DATE, EVENT_DATE, SILVER_MOVEMENTS, record
from stafflake.sinks.parquet import append_partitioned, overwrite_table, replace_days
from stafflake.sources.parquet import list_partition_days, partition_path, read_table

# A staged rewrite contains the new events, plus one marker row per date to overwrite.
_REPLACED_DATE_SCHEMA = record(data_movimentacao=DATE, names_date=BOOLEAN)
_STAGING_SCHEMA = record(*SILVER_MOVEMENTS, names_date=BOOLEAN)
_READY, _APPLIED = "_READY", "_APPLIED"


@dataclass(frozen=True)
class EventTable:
    """A plain partitioned Parquet table that stores undated events in the null partition.

    Spark does not overwrite partitions atomically, so an interrupted job could lose one. Each
    rewrite is therefore fully staged first. Until it is marked as applied, readers get the
    affected dates from staging, and the next writer completes it.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path)

    def read(self, dates: Collection[DateLike | None] | None = None) -> DataFrame:
        """Read all events, or only the given date partitions. Raise if the table does not exist."""
        if not self.exists():
            raise MissingDataError(f"{self.path} has not been written yet")
        events = read_table(
            self.spark, self.path, SILVER_MOVEMENTS, self._folders(dates)
        )
        staging_path = self._unfinished_rewrite()
        if staging_path is None:
            return events
        staged_df, replaced_dates = self._staged(staging_path)
        if dates is not None:
            staged_df = staged_df.filter(is_in_days(EVENT_DATE, dates))
        return events.filter(~is_in_days(EVENT_DATE, replaced_dates)).unionByName(
            staged_df
        )

    def read_or_empty(
        self, dates: Collection[DateLike | None] | None = None
    ) -> DataFrame:
        """Read events, or return an empty DataFrame if the table does not exist."""
        return (
            self.read(dates)
            if self.exists()
            else create_empty_df(self.spark, SILVER_MOVEMENTS)
        )

    def read_period(self, first: DateLike, last: DateLike) -> DataFrame:
        """Read events in an inclusive date range, listing files only in the matching partitions."""
        staging_path = self._unfinished_rewrite()
        available_dates = self._stored_dates() + (
            self._staged(staging_path)[1] if staging_path else []
        )
        return self.read(
            {
                day
                for day in available_dates
                if day and to_iso_date(first) <= day <= to_iso_date(last)
            }
        )

    def read_for_update(
        self, dates: Collection[DateLike | None] | None = None
    ) -> DataFrame:
        """Read events for a write, first applying any pending rewrite that would move the files."""
        self.finish_rewrite()
        return self.read_or_empty(dates)

    def append(self, events: DataFrame) -> None:
        """Append events without checking for duplicates."""
        self.finish_rewrite()
        append_partitioned(
            events.select(*SILVER_MOVEMENTS.names), self.path, EVENT_DATE
        )

    def append_new(
        self, events: DataFrame, dates: Collection[DateLike | None] | None = None
    ) -> None:
        """Deduplicate events and append those that are not already in the table.

        Rerunning after a partial write appends only the missing rows. Pass the events' ``dates``,
        if known, to avoid reading other partitions.
        """
        incoming_df = events.select(*SILVER_MOVEMENTS.names)
        if self.exists():
            stored_df = self.read_for_update(dates)
            self.append(
                find_new_rows_by_digest(
                    incoming_df, stored_df, "detalhes", details_digest()
                )
            )
        else:
            # With no stored details to compare against, digests would only increase shuffle size.
            self.append(dedupe_rows(incoming_df))

    def rewrite(self, events: DataFrame, dates: Collection[DateLike | None]) -> None:
        """Overwrite only the given date partitions with the matching rows from ``events``.

        ``events`` may be derived from ``read_for_update``.
        """
        self.finish_rewrite()
        if not dates:
            return
        marker_rows = [(None if day is None else as_date(day), True) for day in dates]
        staged_df = events.filter(is_in_days(EVENT_DATE, dates)).unionByName(
            create_small_df(self.spark, marker_rows, _REPLACED_DATE_SCHEMA).coalesce(1),
            allowMissingColumns=True,
        )
        staging_path = self._staging(self._last_rewrite() + 1)
        overwrite_table(staged_df.select(*_STAGING_SCHEMA.names), staging_path)
        files.create_marker(self.spark, f"{staging_path}/{_READY}")
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Apply the staged rewrite, if one is ready and has not been applied yet."""
        staging_path = self._unfinished_rewrite()
        if staging_path is not None:
            events, dates = self._staged(staging_path)
            replace_days(events, self.path, EVENT_DATE, dates)
            files.create_marker(self.spark, f"{staging_path}/{_APPLIED}")

    def clear_staged_rewrites(self) -> None:
        """Apply any pending rewrite, then truncate staging so events remain only in the table."""
        self.finish_rewrite()
        empty_df = create_empty_df(self.spark, _STAGING_SCHEMA)
        for rewrite_id in map(
            int, files.list_names(self.spark, f"{self.path}/_rewrites")
        ):
            overwrite_table(empty_df, self._staging(rewrite_id), _READY, _APPLIED)

    def _stored_dates(self) -> list[str | None]:
        return list_partition_days(self.spark, self.path, EVENT_DATE)

    def _folders(self, dates: Collection[DateLike | None] | None) -> list[str] | None:
        if dates is None:
            return None
        matching_dates = {day and to_iso_date(day) for day in dates}.intersection(
            self._stored_dates()
        )
        return sorted(
            partition_path(self.path, EVENT_DATE, day) for day in matching_dates
        )

    def _staging(self, rewrite_id: int) -> str:
        return f"{self.path}/_rewrites/{rewrite_id}"

    def _last_rewrite(self) -> int:
        return max(
            map(int, files.list_names(self.spark, f"{self.path}/_rewrites")), default=0
        )

    def _unfinished_rewrite(self) -> str | None:
        staging_path = self._staging(self._last_rewrite())
        is_ready = files.exists(self.spark, f"{staging_path}/{_READY}")
        return (
            staging_path
            if is_ready and not files.exists(self.spark, f"{staging_path}/{_APPLIED}")
            else None
        )

    def _staged(self, staging_path: str) -> tuple[DataFrame, list[str | None]]:
        staged_df = read_table(self.spark, staging_path, _STAGING_SCHEMA)
        dates = distinct_days(staged_df.filter("names_date"), EVENT_DATE)
        return staged_df.filter(F.isnull("names_date")).drop("names_date"), dates

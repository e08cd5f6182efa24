"""Resumable daily pipeline from raw sources to the published gold layer."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from stafflake import files
from stafflake.days import DateLike, as_date, to_iso_date
from stafflake.jobs import bronze, gold, silver
from stafflake.jobs.bronze import Sources
from stafflake.lake import Lake
from stafflake.sinks.database import Database

STAGES = (
    "bronze_movements",
    "bronze_employees",
    "silver_employees",
    "silver_movements",
    "gold",
)

_log = logging.getLogger(__name__)


class RunCheckpoint:
    """Tracks the completed stages of a day's latest run using marker files in the lake."""

    def __init__(self, lake: Lake, day: DateLike) -> None:
        self._spark = lake.spark
        self._folder = lake.path("runs", to_iso_date(day))
        self._run = max(
            map(int, files.list_names(self._spark, self._folder)), default=1
        )

    def finished(self) -> list[str]:
        """Return the completed stages in execution order."""
        markers = files.list_names(self._spark, f"{self._folder}/{self._run}")
        return [stage for stage in STAGES if stage in markers]

    def finish(self, stage: str) -> None:
        """Mark a stage as complete once its output is fully written."""
        files.create_marker(self._spark, f"{self._folder}/{self._run}/{stage}")

    def start_over(self) -> None:
        """Start a new run for the same day with no completed stages."""
        self._run += 1
        files.create_marker(self._spark, f"{self._folder}/{self._run}/started")


def refresh_all(
    lake: Lake,
    sources: Sources,
    day: DateLike | None = None,
    as_of: DateLike | None = None,
    *,
    strict: bool = False,
    database: Database | None = None,
    tolerance: float | None = None,
    resume: bool = True,
) -> DataFrame:
    """Run the bronze, silver and gold stages for one day and return the published fact table.

    Each stage reads persisted upstream output, and the first failure aborts the run. The next
    call for that day resumes from the failed stage unless ``resume`` is false. A completed day
    is reprocessed from its sources. Both dates default to today. If ``tolerance`` is set, gold
    is published only if it passes the quality checks.
    """
    day, as_of = as_date(day), as_date(as_of)
    stage_fns: list[Callable[[], object]] = [
        lambda: bronze.ingest_movements(lake, sources.movements(), day, strict),
        lambda: bronze.ingest_employees(lake, sources.employees(), day),
        lambda: silver.replace_employees(lake, day),
        lambda: silver.append_movements(lake, day),
        lambda: gold.publish_gold(lake, as_of, database, tolerance),
    ]
    checkpoint = RunCheckpoint(lake, day)
    if not resume or len(checkpoint.finished()) == len(STAGES):
        checkpoint.start_over()
    completed_stages = checkpoint.finished()
    for stage, stage_fn in zip(STAGES, stage_fns, strict=True):
        if stage not in completed_stages:
            _log.info("%s: running %s", day, stage)
            start_time = time.monotonic()
            stage_fn()
            checkpoint.finish(stage)
            _log.info(
                "%s: finished %s in %.0f s", day, stage, time.monotonic() - start_time
            )
    return gold.read_published_fact(lake)

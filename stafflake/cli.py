"""The command line: one command per job, for a scheduler to call. Any failure exits with 1."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stafflake import schemas
from stafflake.days import as_date
from stafflake.errors import LakeError, MissingDataError
from stafflake.jobs import (
    bronze,
    erasure,
    gold,
    guarded,
    history,
    maintenance,
    monitoring,
    questions,
    silver,
)
from stafflake.jobs.mart import load_movement_mart
from stafflake.lake import Lake
from stafflake.plans.careers import former_employees
from stafflake.queries.dataset import LakeDataset
from stafflake.queries.index import all_queries
from stafflake.session import build_session, cancelled_after
from stafflake.sinks.database import Database
from stafflake.sinks.json_records import to_json_records
from stafflake.sinks.parquet import overwrite_table
from stafflake.sources import csv_exports, endpoints, json_feed
from stafflake.streaming import alerts
from stafflake.streaming import bronze as live_bronze
from stafflake.streaming import gold as live_gold
from stafflake.streaming import silver as live_silver
from stafflake.streaming.runtime import read_stream, run_until_idle

_STREAMING_TABLES = (
    "responses",
    "employees",
    "movements",
    "fact",
    "activity",
    "early-exits",
)

_log = logging.getLogger(__name__)


def _read_employee_source(lake: Lake, args: Namespace) -> DataFrame:
    by_name = not args.lenient
    if args.employees_csv:
        whole = not args.by_line
        return csv_exports.read_csv(
            lake.spark, args.employees_csv, multiline=whole, strict=by_name
        )
    return csv_exports.read_csv_archive(
        lake.spark, args.employees_archive, strict=by_name
    )


def _read_movement_source(lake: Lake, args: Namespace) -> json_feed.Feed:
    if args.movements_json:
        events = json_feed.read_json_records(
            lake.spark, args.movements_json, lines=args.by_line
        )
        return json_feed.Feed(events)
    if args.movements_url:
        return json_feed.decode_feed(
            endpoints.fetch_pages(lake.spark, args.movements_url)
        )
    return json_feed.decode_feed(
        json_feed.read_responses(lake.spark, args.movements_archive)
    )


def _database_from_args(args: Namespace) -> Database | None:
    if args.database is None:
        return None
    options = json.loads(args.database.read_text(encoding="utf-8"))
    return Database(
        options.pop("url"), {key: str(value) for key, value in options.items()}
    )


def ingest(lake: Lake, args: Namespace) -> None:
    """Land the event feed, the employee export or both in bronze."""
    has_movements = args.movements_json or args.movements_url or args.movements_archive
    has_employees = args.employees_csv or args.employees_archive
    if not has_movements and not has_employees:
        raise MissingDataError("name at least one source")
    day = as_date(args.day)
    if has_movements:
        feed = _read_movement_source(lake, args)
        if not args.lenient:
            feed.require_every_page()
        bronze.ingest_movements(lake, feed, day, args.strict)
    if has_employees:
        bronze.ingest_employees(lake, _read_employee_source(lake, args), day)


def clean(lake: Lake, args: Namespace) -> None:
    """Clean one bronze day into silver."""
    silver.refresh_silver(lake, args.day, only_new=not args.append_all)


def publish(lake: Lake, args: Namespace) -> None:
    """Build the fact from silver and publish it."""
    gold.publish_gold(lake, args.as_of, _database_from_args(args), args.tolerance)


def run(lake: Lake, args: Namespace) -> None:
    """Check one day's sources and take them to gold, or resume a run that stopped."""
    sources = bronze.Sources(
        lambda: _read_employee_source(lake, args),
        lambda: _read_movement_source(lake, args),
    )
    guarded.run_day(
        lake,
        sources,
        args.day,
        guarded.Guards(
            not args.lenient, None if args.lenient else args.volume_tolerance
        ),
        as_of=args.as_of,
        strict=args.strict,
        database=_database_from_args(args),
        tolerance=args.tolerance,
        resume=not args.start_over,
    )


def ask(lake: Lake, args: Namespace) -> None:
    """Answer one read-only SQL query on the published fact, as JSON lines."""
    gold.read_published_fact(lake)
    desk = questions.ReadOnlyQueryRunner(lake.spark, time_limit=args.time_limit)
    if args.out:
        desk.answer(args.sql, args.out, args.parameters)
        return
    with cancelled_after(lake.spark, args.time_limit):
        for row in to_json_records(
            desk.query(args.sql, args.parameters)
        ).toLocalIterator():
            print(row.record)


def report(lake: Lake, args: Namespace) -> None:
    """Run a ready-made query on the lake's bronze tables, and store its result as Parquet."""
    data = LakeDataset(lake.spark, lake.root, args.day, as_date(args.as_of))
    overwrite_table(all_queries()[args.name](lake.spark, data), args.out)


def track(lake: Lake, args: Namespace) -> None:
    """Add one bronze day to the roster, the employee versions and the fact's history."""
    history.upsert_employees(lake, args.day)
    history.update_employee_versions(lake, args.day)
    gold.backfill_fact(lake, [args.day])


def backfill(lake: Lake, args: Namespace) -> None:
    """Rebuild the fact's history for every bronze day of a period."""
    days = [
        day for day in lake.employee_days() if args.first <= as_date(day) <= args.last
    ]
    gold.backfill_fact(lake, days)


def merge(lake: Lake, args: Namespace) -> None:
    """Bring gold up to one bronze day by merging, and log the rows that changed."""
    gold.merge_fact_changes(lake, args.day)


def _start_stream(lake: Lake, args: Namespace) -> StreamingQuery:
    def arrivals(usual_folder: str, schema: StructType) -> DataFrame:
        return read_stream(
            lake.spark, args.source or usual_folder, schema, args.files_per_batch
        )

    if args.table == "responses":
        responses = arrivals(lake.path("inbox"), schemas.RESPONSES)
        return live_bronze.ingest_responses(lake, responses, args.every)
    if args.table == "employees":
        exports = arrivals(lake.bronze_employees, schemas.BRONZE_EMPLOYEES)
        return live_silver.upsert_employees(lake, exports, args.every)
    events = arrivals(lake.bronze_movements, schemas.BRONZE_MOVEMENTS)
    if args.table == "movements":
        return live_silver.clean_movements(lake, events, args.every)
    if args.table == "early-exits":
        return alerts.alert_early_exits(lake, events, every=args.every)
    staff = lake.silver_employees.read()
    if args.table == "activity":
        return live_gold.maintain_department_activity(lake, staff, events, args.every)
    return live_gold.maintain_fact(lake, staff, events, as_date(args.as_of), args.every)


def stream(lake: Lake, args: Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    run_until_idle(_start_stream(lake, args))


def quarantine(lake: Lake, args: Namespace) -> None:
    """Set aside the faulty rows of one bronze day."""
    monitoring.quarantine_employees(lake, [args.day])
    monitoring.quarantine_movements(lake, [args.day])


def sync(lake: Lake, args: Namespace) -> None:
    """Make the silver events equal to one day's feed, and log the changes."""
    maintenance.sync_movements(lake, args.day)


def compact(lake: Lake, _args: Namespace) -> None:
    """Remove the copies and merge the small files of the silver events."""
    maintenance.compact_movements(lake)


def mart(lake: Lake, args: Namespace) -> None:
    """Add one bronze day's events to the movement fact and its dimensions."""
    load_movement_mart(lake, args.day)


def purge(lake: Lake, args: Namespace) -> None:
    """Erase the people who left before a date from bronze, silver and the employee fact."""
    data = LakeDataset(lake.spark, lake.root, args.day)
    erasure.erase_employees(
        lake,
        lambda: former_employees(
            data.employees(), data.movements_with_repeats(), args.left_before
        ),
        name=f"left-before-{args.left_before}",
    )


def restore(lake: Lake, args: Namespace) -> None:
    """Make an earlier version of the silver employees the current one."""
    lake.silver_employees.restore(args.version)


def _add_source_args(command: ArgumentParser, required: bool) -> None:
    employees = command.add_mutually_exclusive_group(required=required)
    employees.add_argument(
        "--employees-csv", metavar="PATH", help="a CSV file or folder"
    )
    employees.add_argument(
        "--employees-archive", metavar="PATH", help="a table of CSV texts"
    )
    movements = command.add_mutually_exclusive_group(required=required)
    movements.add_argument(
        "--movements-json", metavar="PATH", help="a JSON file or folder"
    )
    movements.add_argument(
        "--movements-url", metavar="URL", nargs="+", help="the feed's pages"
    )
    movements.add_argument(
        "--movements-archive", metavar="PATH", help="a table of responses"
    )
    checks = command.add_mutually_exclusive_group()
    checks.add_argument(
        "--strict", action="store_true", help="fail even if a retry went well"
    )
    checks.add_argument(
        "--lenient",
        action="store_true",
        help="check no page, header or volume; read by position",
    )
    command.add_argument(
        "--by-line",
        action="store_true",
        help="split large files: no record spans several lines",
    )
    command.add_argument("--day", type=as_date, help="the run date (default: today)")


def _add_as_of_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "--as-of", type=as_date, help="the reporting date (default: today)"
    )


def _add_publish_args(command: ArgumentParser) -> None:
    _add_as_of_arg(command)
    command.add_argument(
        "--database",
        type=Path,
        metavar="FILE",
        help="JSON with a JDBC url and its options",
    )
    command.add_argument(
        "--tolerance",
        type=float,
        help="publish only if at most this share fails each check",
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stafflake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        job: Callable[[Lake, Namespace], None], needs_day: bool = False
    ) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--lake", required=True, metavar="URI", help="the lake's root folder"
        )
        if needs_day:
            command.add_argument(
                "--day", type=as_date, required=True, help="the bronze day"
            )
        return command

    command = add(run)
    _add_source_args(command, required=True)
    _add_publish_args(command)
    command.add_argument(
        "--volume-tolerance",
        type=float,
        default=guarded.Guards.volume_tolerance,
        metavar="SHARE",
        help="hold the day if a source's rows changed by more (default: %(default)s)",
    )
    command.add_argument(
        "--start-over", action="store_true", help="repeat finished stages too"
    )

    _add_source_args(add(ingest), required=False)

    command = add(clean, needs_day=True)
    command.add_argument(
        "--append-all", action="store_true", help="also add known events again"
    )

    _add_publish_args(add(publish))

    command = add(ask)
    command.add_argument("sql")
    command.add_argument(
        "--parameters", type=json.loads, metavar="JSON", help="values to bind"
    )
    command.add_argument(
        "--out", metavar="PATH", help="a folder to replace, instead of printing"
    )
    command.add_argument(
        "--time-limit", type=float, metavar="SECONDS", help="cancel after this"
    )

    command = add(report, needs_day=True)
    command.add_argument("name", choices=all_queries(), metavar="NAME")
    command.add_argument(
        "--out", required=True, metavar="PATH", help="the folder to replace"
    )
    _add_as_of_arg(command)

    command = add(stream)
    command.add_argument("table", choices=_STREAMING_TABLES)
    command.add_argument(
        "--source", metavar="PATH", help="the folder (default: the lake's own)"
    )
    command.add_argument(
        "--every", metavar="INTERVAL", help="keep running (default: stop if idle)"
    )
    command.add_argument("--files-per-batch", type=int, metavar="N")
    _add_as_of_arg(command)

    command = add(backfill)
    command.add_argument(
        "--first", type=as_date, default=date.min, help="default: the earliest"
    )
    command.add_argument(
        "--last", type=as_date, default=date.max, help="default: the latest"
    )

    add(purge, needs_day=True).add_argument(
        "--left-before", type=as_date, required=True
    )

    for job in (track, merge, mart, quarantine, sync):
        add(job, needs_day=True)
    add(compact)
    add(restore).add_argument("--version", type=int, required=True)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.job(Lake(spark or build_session(), args.lake), args)
    except LakeError as error:
        _log.error("%s", error)
        return 1
    except Exception:
        _log.exception("%s failed", args.job.__name__)
        return 1
    return 0

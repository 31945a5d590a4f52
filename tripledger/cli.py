"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripledger import catalog
from tripledger.audits.feed import check_files
from tripledger.operators.admission import SCHEDULED_RULES, LoadRules
from tripledger.plans import database_load, history, interval_load, restate
from tripledger.plans.archive import archive_trips
from tripledger.plans.catch_up import catch_up
from tripledger.plans.compaction import compact_raw
from tripledger.plans.fare_cents import restore_cents
from tripledger.plans.quarantine import ACCEPTED_TABLE, quarantine_bad_trips
from tripledger.plans.refresh import refresh_summaries
from tripledger.plans.replay import replay_requests
from tripledger.schedule import Interval, Schedule
from tripledger.session import create_session
from tripledger.sources.database import Database, Schemas
from tripledger.sources.landing import LandingZone
from tripledger.sources.parquet import read_trips
from tripledger.sources.tables import ConcurrentWriteError, MissingTableError
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming import loads, totals
from tripledger.streaming.runner import TriggerConfig

MAX_DISPLAY_ROWS = 40

_OPTIONS = {
    "--warehouse": {"required": True, "help": "the folder of the stored tables"},
    "--wide-counts": {
        "action": "store_true",
        "help": "create the summaries with 64-bit counts",
    },
    "--landing": {"required": True, "help": "the folder that holds data/yyyy-MM/"},
    "--date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the execution date; its month picks the file",
    },
    "--start": {
        "type": datetime.fromisoformat,
        "help": "the first pickup time (default: 23:00 on the date)",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "help": "the pickup time to stop before (default: 23:00 the next day)",
    },
    "--no-profile": {
        "action": "store_true",
        "help": "don't scan the whole file to log its columns' value counts",
    },
    "--first-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day the first interval starts",
    },
    "--last-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day the last interval starts",
    },
    "--complete-boundary": {
        "action": "store_true",
        "help": "also load the first day of each month",
    },
    "--keep-cents": {
        "action": "store_true",
        "help": "don't round fares to whole numbers",
    },
    "--period": {"required": True, "help": "a month, as yyyy-MM"},
    "--before": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the first pickup time that stays",
    },
    "--at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the time up to which deliveries count",
    },
    "--full": {
        "action": "store_true",
        "help": "scan the whole raw table, not only what changed",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
    "--inbox": {"required": True, "help": "the folder in which Parquet files arrive"},
    "--trips": {"required": True, "help": "Parquet data in the raw table's columns"},
    "--source": {
        "required": True,
        "help": "Parquet data in the feed's columns, with file_month",
    },
    "--deliveries": {
        "required": True,
        "help": "Parquet data in the feed's columns, with file_month and delivered_at",
    },
    "--requests": {
        "required": True,
        "help": "Parquet data with run_id, execution_date, start_date and end_date",
    },
    "--zones": {"required": True, "help": "Parquet data with a row per location_id"},
    "--clean-landing": {
        "help": "also lay the accepted trips out as monthly files in this folder, to load from"
    },
    "--jdbc-url": {
        "required": True,
        "help": "the database, which every executor must be able to reach",
    },
    "--jdbc-properties": {
        "type": Path,
        "help": "a local file of key=value lines, such as user and password",
    },
    "--staging-schema": {
        "help": "the schema of the staging tables (default: the connection's own)"
    },
    "--target-schema": {
        "help": "the schema of the raw and summary tables (default: the connection's own)"
    },
    "--data": {
        "required": True,
        "help": "a folder with NAME.parquet for each input table",
    },
    "--output": {
        "help": f"write the result to this new Parquet folder, and don't show its first {MAX_DISPLAY_ROWS} rows"
    },
    "table": {"help": "a stored table, such as daily_trips"},
    "query": {
        "choices": catalog.queries(),
        "metavar": "query",
        "help": "a name from the list that 'queries' prints",
    },
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--wide-counts")
_INTERVAL_OPTIONS = ("--date", "--start", "--end")
_SCHEDULE_OPTIONS = ("--first-day", "--last-day")
_RULE_OPTIONS = ("--complete-boundary", "--keep-cents")
_TRIGGER_OPTIONS = ("--every", "--files-per-batch")
_STREAM_OPTIONS = ("--warehouse", "--inbox", *_TRIGGER_OPTIONS)
_DATABASE_OPTIONS = (
    "--jdbc-url",
    "--jdbc-properties",
    "--staging-schema",
    "--target-schema",
)


class _CommandContext:
    """Build job inputs from parsed CLI arguments. The Spark session is created lazily."""

    def __init__(self, args: argparse.Namespace) -> None:
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return create_session()

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.args.warehouse, getattr(self.args, "wide_counts", False)
        )

    @property
    def landing(self) -> LandingZone:
        return LandingZone(self.spark, self.args.landing)

    @property
    def interval(self) -> Interval:
        default_interval = Interval.starting_on(self.args.date)
        return Interval(
            self.args.start or default_interval.start,
            self.args.end or default_interval.end,
        )

    @property
    def schedule(self) -> Schedule:
        return Schedule(self.args.first_day, self.args.last_day)

    @property
    def rules(self) -> LoadRules | None:
        """The requested load rules, or None if no rule flag is set, so the raw table's stored rules apply."""
        requested_rules = LoadRules(
            self.args.complete_boundary, whole_fares=not self.args.keep_cents
        )
        return None if requested_rules == SCHEDULED_RULES else requested_rules

    @property
    def schemas(self) -> Schemas:
        return Schemas(self.args.staging_schema, self.args.target_schema)

    @property
    def pace(self) -> TriggerConfig:
        return TriggerConfig(self.args.every, self.args.files_per_batch)

    @property
    def database(self) -> Database:
        lines = (
            self.args.jdbc_properties.read_text().splitlines()
            if self.args.jdbc_properties
            else []
        )
        pairs = (
            line.split("=", 1)
            for line in lines
            if "=" in line and not line.startswith("#")
        )
        return Database(
            self.spark,
            self.args.jdbc_url,
            {key.strip(): value.strip() for key, value in pairs},
        )

    def read(self, path: str) -> DataFrame:
        return read_trips(self.spark, path)

    def deliver(self, result_df: DataFrame) -> None:
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            result_df.show(MAX_DISPLAY_ROWS, truncate=40)


_Command = Callable[[_CommandContext], int | None]
_COMMANDS: dict[str, tuple[_Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[_Command], _Command]:
    """Register a function as a subcommand, with its docstring as help text and its return value as exit status."""

    def register(function: _Command) -> _Command:
        _COMMANDS[name] = function, options
        return function

    return register


@_command(
    "run",
    *_WAREHOUSE_OPTIONS,
    "--landing",
    *_INTERVAL_OPTIONS,
    *_RULE_OPTIONS,
    "--no-profile",
)
def _run(call: _CommandContext) -> None:
    """Load one interval unless it is loaded already, and refresh the summaries."""
    profile = not call.args.no_profile
    interval_load.run_interval(
        call.warehouse, call.landing, call.args.date, call.interval, profile, call.rules
    )


@_command("promote", *_WAREHOUSE_OPTIONS, *_INTERVAL_OPTIONS)
def _promote(call: _CommandContext) -> None:
    """Finish a run that stopped after staging its interval."""
    interval_load.promote_staging(call.warehouse, call.interval)
    refresh_summaries(call.warehouse)


@_command(
    "catch-up", *_WAREHOUSE_OPTIONS, "--landing", *_SCHEDULE_OPTIONS, *_RULE_OPTIONS
)
def _catch_up(call: _CommandContext) -> int:
    """Backfill all empty intervals of a schedule in one job. Exits with 1 if a source file is missing."""
    return (
        1
        if catch_up(
            call.warehouse, call.landing, call.schedule, call.rules
        ).missing_months
        else 0
    )


@_command(
    "watch",
    *_WAREHOUSE_OPTIONS,
    "--landing",
    *_SCHEDULE_OPTIONS,
    *_RULE_OPTIONS,
    *_TRIGGER_OPTIONS,
)
def _watch(call: _CommandContext) -> None:
    """Load monthly files as they arrive."""
    loads.start_landing_stream(
        call.warehouse, call.landing, call.schedule, call.rules, call.pace
    ).awaitTermination()


@_command("watch-deliveries", *_STREAM_OPTIONS, *_SCHEDULE_OPTIONS)
def _watch_deliveries(call: _CommandContext) -> None:
    """Load each interval from the first delivery that contains it, and log rejections from later deliveries."""
    loads.start_deliveries_stream(
        call.warehouse, call.args.inbox, call.schedule, call.pace
    ).awaitTermination()


@_command("watch-distinct", *_STREAM_OPTIONS)
def _watch_distinct(call: _CommandContext) -> None:
    """Deduplicate trips from incoming deliveries into distinct_trips."""
    loads.start_distinct_trips_stream(
        call.warehouse, call.args.inbox, call.pace
    ).awaitTermination()


@_command("watch-summary", *_STREAM_OPTIONS, "--wide-counts")
def _watch_summary(call: _CommandContext) -> None:
    """Update daily_trips from incoming raw trips, in a warehouse without a raw table."""
    totals.start_summary_stream(
        call.warehouse, call.args.inbox, pace=call.pace
    ).awaitTermination()


@_command("watch-totals", *_STREAM_OPTIONS)
def _watch_totals(call: _CommandContext) -> None:
    """Maintain per-interval control totals of incoming source trips in source_interval_totals."""
    totals.start_control_totals_stream(
        call.warehouse, call.args.inbox, call.pace
    ).awaitTermination()


@_command("watch-demand", *_STREAM_OPTIONS, "--zones")
def _watch_demand(call: _CommandContext) -> None:
    """Aggregate incoming source trips into rolling three-hour demand per borough, in borough_demand."""
    zones_df = call.read(call.args.zones)
    totals.start_borough_demand_stream(
        call.warehouse, call.args.inbox, zones_df, call.pace
    ).awaitTermination()


@_command(
    "replay", *_WAREHOUSE_OPTIONS, "--landing", "--requests", *_RULE_OPTIONS, "--output"
)
def _replay(call: _CommandContext) -> None:
    """Replay a table of run requests and report the outcome of each."""
    run_log_df = replay_requests(
        call.warehouse, call.landing, call.read(call.args.requests), call.rules
    )
    refresh_summaries(call.warehouse)
    call.deliver(run_log_df)


@_command("refresh", *_WAREHOUSE_OPTIONS, "--full")
def _refresh(call: _CommandContext) -> None:
    """Refresh both summaries from the raw table."""
    refresh_summaries(call.warehouse, full=call.args.full)


@_command(
    "merge-late",
    *_WAREHOUSE_OPTIONS,
    "--deliveries",
    *_SCHEDULE_OPTIONS,
    *_RULE_OPTIONS,
)
def _merge_late(call: _CommandContext) -> None:
    """Insert late-arriving rows missing from the raw table, even into already loaded intervals."""
    restate.merge_late_rows(
        call.warehouse, call.read(call.args.deliveries), call.schedule, call.rules
    )
    refresh_summaries(call.warehouse)


@_command(
    "correct", *_WAREHOUSE_OPTIONS, "--deliveries", *_SCHEDULE_OPTIONS, *_RULE_OPTIONS
)
def _upsert_corrections(call: _CommandContext) -> None:
    """Upsert the latest delivered version of each trip."""
    restate.apply_corrections(
        call.warehouse, call.read(call.args.deliveries), call.schedule, call.rules
    )
    refresh_summaries(call.warehouse)


@_command(
    "reload",
    *_WAREHOUSE_OPTIONS,
    "--landing",
    "--period",
    *_SCHEDULE_OPTIONS,
    *_RULE_OPTIONS,
)
def _reload(call: _CommandContext) -> None:
    """Overwrite one period with the current contents of its source file."""
    restate.reload_period(
        call.warehouse, call.landing, call.args.period, call.schedule, call.rules
    )


@_command(
    "repair", *_WAREHOUSE_OPTIONS, "--landing", *_SCHEDULE_OPTIONS, *_RULE_OPTIONS
)
def _repair(call: _CommandContext) -> None:
    """Insert missing trips and remove duplicates in already loaded intervals."""
    restate.repair_intervals(call.warehouse, call.landing, call.schedule, call.rules)


@_command("restore-cents", *_WAREHOUSE_OPTIONS, "--landing", "--output")
def _restore_cents(call: _CommandContext) -> None:
    """Restore unrounded fares from the monthly files, and disable fare rounding for future loads."""
    call.deliver(
        restore_cents(call.warehouse, call.landing).groupBy("fare_status").count()
    )


@_command("set-rules", "--warehouse", *_RULE_OPTIONS)
def _set_rules(call: _CommandContext) -> None:
    """Set the rules for future loads. Existing trips are not modified."""
    raw_table = call.warehouse.raw()
    raw_table.note_rules(call.rules or SCHEDULED_RULES)
    raw_table.commit(raw_table.parts, {})


@_command("archive", *_WAREHOUSE_OPTIONS, "--before")
def _archive(call: _CommandContext) -> None:
    """Move old trips from the raw table to archived_trips. The summaries and later loads still count them."""
    archive_trips(call.warehouse, call.args.before)


@_command("history", "--warehouse", "--deliveries", *_SCHEDULE_OPTIONS)
def _update_history(call: _CommandContext) -> None:
    """Add new trip versions from deliveries to trip_history."""
    history.extend_history(
        call.warehouse, call.read(call.args.deliveries), call.schedule
    )


@_command("as-of", "--warehouse", "--at", "--output")
def _as_of(call: _CommandContext) -> None:
    """Show or export a point-in-time snapshot of the trips in trip_history."""
    call.deliver(history.trips_as_of(call.warehouse, call.args.at))


@_command("compact", *_WAREHOUSE_OPTIONS, "--output")
def _compact(call: _CommandContext) -> None:
    """Deduplicate the raw table and rewrite it with one directory per interval."""
    counts_df = compact_raw(call.warehouse)
    refresh_summaries(call.warehouse)
    call.deliver(counts_df)


@_command("attach", *_WAREHOUSE_OPTIONS, "--trips")
def _attach(call: _CommandContext) -> None:
    """Attach externally loaded trips to the raw table without copying them."""
    call.warehouse.raw().attach(call.args.trips)
    refresh_summaries(call.warehouse)


@_command("publish", "--source", "--landing")
def _publish(call: _CommandContext) -> None:
    """Write a table of source trips to the landing zone as monthly files."""
    call.landing.publish(call.read(call.args.source))


@_command("check-files", "--landing", *_SCHEDULE_OPTIONS, "--output")
def _check_files(call: _CommandContext) -> int:
    """Check the monthly files of a schedule. Exits with 1 if any is missing, unreadable or lacks columns."""
    report_df = check_files(call.landing, call.schedule.months())
    call.deliver(report_df)
    return 0 if report_df.filter(report_df.status != "ok").isEmpty() else 1


@_command(
    "quarantine", "--warehouse", "--landing", "--zones", "--clean-landing", "--output"
)
def _quarantine(call: _CommandContext) -> None:
    """Split source trips into accepted and quarantine tables, and count them by rule."""
    call.deliver(
        quarantine_bad_trips(
            call.warehouse, call.landing.read_all(), call.read(call.args.zones)
        )
    )
    if call.args.clean_landing:
        LandingZone(call.spark, call.args.clean_landing).publish(
            call.warehouse.table(ACCEPTED_TABLE).read()
        )


@_command(
    "load-database", *_DATABASE_OPTIONS, "--landing", *_SCHEDULE_OPTIONS, *_RULE_OPTIONS
)
def _load_database(call: _CommandContext) -> int:
    """Backfill the raw table and summaries in a relational database. Exits with 1 if a source file is missing."""
    rules = call.rules or SCHEDULED_RULES
    result = database_load.load_database(
        call.database, call.landing, call.schedule, rules, call.schemas
    )
    return 1 if result.missing_months else 0


@_command(
    "run-database", *_DATABASE_OPTIONS, "--landing", *_INTERVAL_OPTIONS, *_RULE_OPTIONS
)
def _run_database(call: _CommandContext) -> None:
    """Load one interval into a relational database unless it is loaded already, and reload the summaries there."""
    rules = call.rules or SCHEDULED_RULES
    database_load.run_database_interval(
        call.database, call.landing, call.args.date, call.interval, call.schemas, rules
    )


@_command("export", "--warehouse", *_DATABASE_OPTIONS)
def _export(call: _CommandContext) -> None:
    """Export both warehouse summaries to a relational database."""
    database_load.export_summaries(call.warehouse, call.database, call.schemas)


@_command("show", "table", "--warehouse", "--output")
def _show(call: _CommandContext) -> None:
    """Show or export a warehouse table."""
    call.deliver(call.warehouse.read(call.args.table))


@_command("unused", "table", "--warehouse")
def _list_unused_folders(call: _CommandContext) -> None:
    """List the directories that a table no longer references, for a retention job to remove."""
    for directory in call.warehouse.table(call.args.table).unused_folders():
        print(directory)


@_command("queries")
def _list_queries(_call: _CommandContext) -> None:
    """List the built-in loads, audits, reports and models."""
    for name, query in catalog.queries().items():
        print(f"{name:28}{query.__doc__}")


@_command("query", "query", "--data", "--output")
def _run_query(call: _CommandContext) -> None:
    """Run a built-in query against a data directory without modifying the input."""
    call.deliver(catalog.queries()[call.args.query](call.spark, call.args.data))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripledger", description="Load trip files once and keep their summaries."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (function, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripledger").setLevel(logging.INFO)
    try:
        return args.function(_CommandContext(args)) or 0
    except (
        OSError,
        ValueError,
        OverflowError,
        AnalysisException,
        MissingTableError,
        ConcurrentWriteError,
    ) as error:
        print(f"tripledger: {error}", file=sys.stderr)
        return 1

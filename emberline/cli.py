"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from emberline.analysis import climbs
from emberline.functions.conditions import ALLOWED_DELAY
from emberline.functions.times import MINUTE, to_interval_string
from emberline.jobs import (
    extracts,
    fixes,
    ingestion,
    limits,
    monitoring,
    retention,
    revisions,
)
from emberline.monitor import DEFAULT_RULES, Rules
from emberline.plans.index import QUERIES
from emberline.session import build_session
from emberline.sinks.writing import append_stream_writer
from emberline.sources import tables
from emberline.sources.telemetry import ARRIVAL_ORDER, RACK, fill_arrival_from_file_time
from emberline.streaming import feed, monitors, shutdowns, subscribers, watchers
from emberline.streaming.ending import signal_end_of_stream, with_final_heartbeat
from emberline.streaming.matcher import match_stream
from emberline.streaming.replay import run_available
from emberline.streaming.turns import arrival_feed

# The timestamp column that defines the delivery order of each streaming table.
TIME_COLUMNS = {
    "telemetry": "arrived_at",
    "rack_limits": "valid_from",
    "shutdowns": "tripped_at",
}


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# An option without a default is required.
OPTIONS = {
    "input": {"help": "the table to read, or the folder to watch"},
    "format": {"help": "the format of the input files", "default": "parquet"},
    "output": {"help": "the folder for the job's tables and checkpoints"},
    "threshold": {
        "help": "hot from here on",
        "type": float,
        "default": DEFAULT_RULES.threshold,
    },
    "warning-within": {
        "help": "seconds",
        "type": seconds,
        "default": DEFAULT_RULES.warning_within,
    },
    "alert-within": {
        "help": "seconds",
        "type": seconds,
        "default": DEFAULT_RULES.alert_within,
    },
    "allowed-delay": {"help": "seconds", "type": seconds, "default": ALLOWED_DELAY},
    "every": {
        "help": "seconds between micro-batches",
        "type": seconds,
        "default": seconds("5"),
    },
    "once": {
        "help": "stop when the input is used up",
        "action": "store_true",
        "default": False,
    },
    "final": {
        "help": "like --once, but the input is over for good, so finish all that still waits",
        "action": "store_true",
        "default": False,
    },
    "batch-bytes": {
        "help": "input per micro-batch",
        "type": int,
        "default": tables.BATCH_BYTES,
    },
    "idle-after": {
        "help": "seconds without input after which time moves on with the job's own clock",
        "type": seconds,
        "default": seconds("10"),
    },
    "disorder": {
        "help": "seconds by which files may overtake",
        "type": seconds,
        "default": MINUTE,
    },
    "before": {"help": "the first date that is left whole", "type": date.fromisoformat},
    "echo": {
        "help": "also print to standard output",
        "action": "store_true",
        "default": False,
    },
    "start": {"help": "the first instant of the range", "type": moment},
    "end": {"help": "the first instant after the range", "type": moment},
    "history": {"help": "stored telemetry that precedes the stream", "default": None},
    "fixes": {"help": "the table of corrections"},
    "racks": {"help": "the inventory"},
    "catalog": {"help": "the Parquet table of sequence rules"},
    "changes": {"help": "the folder in which threshold changes appear"},
    "shutdowns": {"help": "the folder in which shutdowns appear"},
    "share": {"help": "the share of each site's racks", "type": float, "default": 0.1},
    "seed": {"help": "the seed of the draw", "type": int, "default": 0},
    "name": {"help": "the query to run", "choices": sorted(QUERIES), "metavar": "NAME"},
    "data": {"help": "the folder that holds the tables as NAME.parquet"},
    "save": {
        "help": "write the result here as Parquet instead of showing it",
        "default": None,
    },
}
FILE_OPTIONS = ("input", "format", "output")
RULE_OPTIONS = ("threshold", "warning-within", "alert-within")
STREAM_OPTIONS = (*FILE_OPTIONS, "every", "once", "final", "batch-bytes")
EVENT_TIME_OPTIONS = (*STREAM_OPTIONS, *RULE_OPTIONS, "allowed-delay")


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and parsed arguments for a command."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def rules(self) -> Rules:
        """The monitor rules built from the command-line options."""
        return Rules(
            self.args.threshold, self.args.warning_within, self.args.alert_within
        )

    def table(self, name: str = "telemetry", option: str = "input") -> DataFrame:
        """Read a batch table from the path given by `option`."""
        return tables.read(
            self.spark, name, getattr(self.args, option), self.args.format
        )

    def stream(self, name: str = "telemetry", option: str = "input") -> DataFrame:
        """Read a file stream from the directory given by `option`."""
        args = self.args
        input_dir = getattr(args, option)
        stream_df = tables.read_stream(
            self.spark, name, input_dir, args.format, args.batch_bytes
        )
        stream_df = (
            fill_arrival_from_file_time(stream_df) if name == "telemetry" else stream_df
        )
        return with_final_heartbeat(stream_df, TIME_COLUMNS[name], args.output)

    def start(self, *queries: DataStreamWriter) -> None:
        """Run streaming queries until all available input is processed or any query terminates."""
        if self.args.final:
            run_available(*queries)
            signal_end_of_stream(self.spark, self.args.output)
        if self.args.once or self.args.final:
            run_available(*queries)
            return
        for query in queries:
            query.trigger(processingTime=to_interval_string(self.args.every)).start()
        self.spark.streams.awaitAnyTermination()


Command = Callable[[CommandContext], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as the subcommand `name`, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("query", "name", "data", "save")
def _query(run: CommandContext) -> None:
    """Run a ready-made query over a data folder."""
    result = QUERIES[run.args.name](run.spark, run.args.data)
    if run.args.save:
        result.write.parquet(run.args.save)
    else:
        result.show(truncate=False)


@command("monitor", *FILE_OPTIONS, *RULE_OPTIONS)
def _monitor(run: CommandContext) -> None:
    """Find the warnings and alerts in stored telemetry."""
    monitoring.run_monitor(run.table(), run.args.output, run.rules)


@command("replay-console", *FILE_OPTIONS, *RULE_OPTIONS)
def _replay_console(run: CommandContext) -> None:
    """Find the warnings and alerts in captured console lines."""
    monitoring.replay_console(run.table("console_lines"), run.args.output, run.rules)


@command("backfill", *FILE_OPTIONS, *RULE_OPTIONS, "start", "end")
def _backfill(run: CommandContext) -> None:
    """Recompute a range of stored results under new rules."""
    monitoring.backfill(
        run.table(), run.args.output, run.args.start, run.args.end, run.rules
    )


@command("catch-up", *FILE_OPTIONS, *RULE_OPTIONS)
def _catch_up(run: CommandContext) -> None:
    """Load each finished hour of arrivals that has not been loaded yet."""
    revisions.catch_up(run.table(), run.args.output, run.rules, until=datetime.now(UTC))


@command("restate", *FILE_OPTIONS, *RULE_OPTIONS, "fixes")
def _restate(run: CommandContext) -> None:
    """Bring stored results in line with corrected telemetry."""
    corrections = run.table("telemetry_fixes", "fixes")
    revisions.restate(run.table(), corrections, run.args.output, run.rules).show()


@command("merge-fixes", *FILE_OPTIONS, "fixes")
def _merge_fixes(run: CommandContext) -> None:
    """Merge corrections into a telemetry table, which the first run creates from the input."""
    table = fixes.TelemetryTable(run.spark, run.args.output)
    table.create(run.table())
    table.merge(run.table("telemetry_fixes", "fixes"))


@command("merge-limits", *FILE_OPTIONS)
def _merge_limits(run: CommandContext) -> None:
    """Merge threshold changes into the history of limits."""
    limits.merge_limit_changes(run.table("rack_limits"), run.args.output)


@command("load-messages", *FILE_OPTIONS)
def _load_messages(run: CommandContext) -> None:
    """Parse raw JSON and CSV messages into a telemetry table."""
    ingestion.load_messages(run.table("feed_lines"), run.args.output)


@command("minute-stats", *FILE_OPTIONS)
def _minute_stats(run: CommandContext) -> None:
    """Condense telemetry into one row per rack and minute."""
    extracts.write_minute_stats(run.table(), run.args.output)


@command("sample", *FILE_OPTIONS, "racks", "share", "seed")
def _sample(run: CommandContext) -> None:
    """Copy the whole histories of some of each site's racks."""
    racks = run.table("racks", "racks")
    extracts.sample_racks(
        run.table(), racks, run.args.output, run.args.share, run.args.seed
    )


@command("retain", *FILE_OPTIONS, "before", "threshold")
def _retain(run: CommandContext) -> None:
    """Thin the old dates of an archive, which the first run creates from the input."""
    archive = retention.EventArchive(run.spark, run.args.output)
    archive.create(run.table())
    for obsolete_dir in archive.thin(run.args.before, run.args.threshold):
        print(f"no longer needed: {obsolete_dir}")


@command("live", *STREAM_OPTIONS, *RULE_OPTIONS, "echo", "idle-after")
def _live(run: CommandContext) -> None:
    """Stamp events on arrival, and print warnings and alerts as they arise."""
    settings = run.args.output, run.rules, run.args.echo, run.args.idle_after
    run.start(monitors.live_monitor(run.stream(), *settings))


@command("live-climbs", *STREAM_OPTIONS, "idle-after")
def _live_climbs(run: CommandContext) -> None:
    """Report three rising readings in a row, and the levels that they cross."""
    settings = (
        run.args.output,
        RACK,
        ARRIVAL_ORDER,
        run.args.idle_after,
        climbs.CAPTURED_COLUMNS,
    )
    events = arrival_feed(run.stream())
    run.start(
        match_stream(events, climbs.CLIMB_PATTERN, climbs.climb_records, *settings)
    )


@command("live-event-time", *EVENT_TIME_OPTIONS, "history")
def _live_event_time(run: CommandContext) -> None:
    """Monitor a feed by the racks' own clocks, optionally after stored history."""
    history = run.table(option="history") if run.args.history else None
    settings = run.args.output, run.rules, run.args.allowed_delay
    run.start(monitors.event_time_monitor(run.stream(), *settings, history))


@command("live-limits", *EVENT_TIME_OPTIONS, "changes")
def _live_limits(run: CommandContext) -> None:
    """Raise warnings while a second feed changes the racks' thresholds."""
    streams = run.stream(), run.stream("rack_limits", "changes")
    run.start(
        monitors.limit_monitor(
            *streams, run.args.output, run.rules, run.args.allowed_delay
        )
    )


@command("live-catalog", *STREAM_OPTIONS, "allowed-delay", "catalog")
def _live_catalog(run: CommandContext) -> None:
    """Run a catalog of sequence rules over a feed."""
    settings = run.args.catalog, run.args.output, run.args.allowed_delay
    run.start(monitors.catalog_monitor(run.stream(), *settings))


@command("live-pages", *EVENT_TIME_OPTIONS)
def _live_pages(run: CommandContext) -> None:
    """Page for each rack's alerts at most once a minute."""
    run.start(
        watchers.pager(run.stream(), run.args.output, run.rules, run.args.allowed_delay)
    )


@command("live-alarms", *EVENT_TIME_OPTIONS)
def _live_alarms(run: CommandContext) -> None:
    """Switch each rack's alarm on at a warning and off once it has cooled."""
    settings = run.args.output, run.rules, run.args.allowed_delay
    run.start(watchers.alarm_switcher(run.stream(), *settings))


@command("live-partial-matches", *EVENT_TIME_OPTIONS)
def _live_partial_matches(run: CommandContext) -> None:
    """Report how each partial match ends."""
    settings = run.args.output, run.rules, run.args.allowed_delay
    run.start(watchers.partial_match_tracker(run.stream(), *settings))


@command("live-silences", *STREAM_OPTIONS, "allowed-delay")
def _live_silences(run: CommandContext) -> None:
    """Report racks that stop sending."""
    run.start(
        watchers.silence_detector(run.stream(), run.args.output, run.args.allowed_delay)
    )


@command("live-shutdowns", *STREAM_OPTIONS, "threshold", "allowed-delay", "shutdowns")
def _live_shutdowns(run: CommandContext) -> None:
    """Attach the last hot readings to each thermal shutdown."""
    streams = run.stream(), run.stream("shutdowns", "shutdowns")
    settings = run.args.output, run.args.threshold, run.args.allowed_delay
    run.start(shutdowns.shutdown_context(*streams, *settings))


@command("live-archive", *STREAM_OPTIONS)
def _live_archive(run: CommandContext) -> None:
    """Land a feed in a dated archive, each event once."""
    run.start(feed.archiver(run.stream(), run.args.output))


@command("live-status", *STREAM_OPTIONS)
def _live_status(run: CommandContext) -> None:
    """Keep a table of each rack's latest temperature and voltage."""
    run.start(feed.status_keeper(run.stream(), run.args.output))


@command("live-delays", *STREAM_OPTIONS, "racks", "disorder")
def _live_delays(run: CommandContext) -> None:
    """Estimate how late each site's events arrive."""
    racks = run.table("racks", "racks")
    output_dir = run.args.output
    run.start(
        feed.delay_publisher(run.stream(), racks, output_dir, run.args.disorder),
        append_stream_writer(
            feed.delay_quantiles(run.spark, output_dir), output_dir, "delays"
        ),
    )


@command("live-dashboard", *STREAM_OPTIONS, "racks")
def _live_dashboard(run: CommandContext) -> None:
    """Turn the output folder of live-event-time into site windows and episodes."""
    warnings = subscribers.read_warning_feed(run.spark, run.args.input)
    windows = subscribers.site_windows(warnings, run.table("racks", "racks"))
    run.start(
        append_stream_writer(windows, run.args.output, "site_windows"),
        append_stream_writer(
            subscribers.warning_episodes(warnings), run.args.output, "episodes"
        ),
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        prog="emberline", description="Watch racks for overheating."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            spec = OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in spec, **spec
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.command)
    handler, _ = COMMANDS[args.command]
    handler(CommandContext(spark, args))

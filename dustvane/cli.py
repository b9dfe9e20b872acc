"""Jobs and reports for a network of weather and particulate-matter sensors."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from dustvane.analytics.runs import with_speedup
from dustvane.feeds import DISTRIBUTED, FEEDS, PM, SINGLE_NODE, WEATHER
from dustvane.jobs.archive import quarantine
from dustvane.jobs.backfill import backfill_days
from dustvane.jobs.benchmark import benchmark_modes
from dustvane.jobs.loads import CurrentPmReadings, HourlyWeather, filter_by_load_date
from dustvane.jobs.publish import correlate_files, publish_files
from dustvane.jobs.report import report_on_runs
from dustvane.jobs.republish import republish_repaired
from dustvane.operators.history import sensor_districts
from dustvane.operators.windows import WINDOW_SECONDS
from dustvane.plans.catalog import all_plans
from dustvane.session import build_session
from dustvane.sources.tables import Tables
from dustvane.sources.topics import EARLIEST, LATEST, open_channel
from dustvane.streaming import alerts, districts, network, running, sensors
from dustvane.streaming.correlation import start_window_correlation
from dustvane.streaming.run import TRIGGER_INTERVAL, StreamRun, as_queries

_DEFAULT_BROKER = "kafka://localhost:9092"
_CHANNEL_HELP = "kafka://host:port, or a folder of messages (default: %(default)s)"
_TABLES_HELP = "the folder that holds the network's Parquet tables"
_PARTITIONS_HELP = (
    f"tasks and files per batch in cluster mode (default: {DISTRIBUTED.partitions})"
)
_START_HELP = (
    "for a fresh checkpoint (default: latest, but earliest with --available-now)"
)
_FEEDS = {feed.name: feed for feed in FEEDS}

_MESSAGE_JOBS = {
    "merged-windows": network.start_merged_windows,
    "windows-with-grace": network.start_windows_with_grace,
    "running-correlation": running.start_running_correlation,
    "feed-health": network.start_feed_health,
}
# Job name -> (start function, input feeds, whether it needs the sensor-to-district lookup).
_READING_JOBS = {
    "drop-resends": (sensors.start_drop_resends, [WEATHER], False),
    "sensor-sessions": (sensors.start_sensor_sessions, [WEATHER], False),
    "latest-status": (sensors.start_latest_status, [PM], False),
    "unhealthy-alerts": (alerts.start_unhealthy_alerts, [PM], False),
    "sliding-air-quality": (districts.start_sliding_air_quality, [PM], True),
    "district-alignment": (districts.start_district_alignment, [WEATHER, PM], True),
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the main job: average both topics by window, correlate them and write batch folders."""
    mode = SINGLE_NODE
    if args.partitions is not None:
        mode = replace(DISTRIBUTED, partitions=args.partitions)
    elif args.distributed:
        mode = DISTRIBUTED
    run = _build_stream_run(args)
    messages = args.source.subscribe(
        spark, run.checkpoint_path, _resolve_starting_offsets(args), mode.partitions
    )
    _await_all(
        start_window_correlation(
            messages, args.output_path, run, mode, args.window_seconds
        )
    )


def _watch_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the stream of messages."""
    messages = args.source.subscribe(
        spark, args.checkpoint_path, _resolve_starting_offsets(args)
    )
    _await_all(
        _MESSAGE_JOBS[args.job](messages, args.output_path, _build_stream_run(args))
    )


def _watch_readings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the files that are added to the tables of readings."""
    start_job, feeds, needs_districts = _READING_JOBS[args.job]
    tables = Tables(spark, args.tables)
    inputs = [tables.stream(feed) for feed in feeds]
    if needs_districts:
        inputs.append(sensor_districts(tables.sensors, tables.sites))
    _await_all(start_job(*inputs, args.output_path, _build_stream_run(args)))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a feed's JSON-lines files as messages keyed by sensor."""
    feed = _FEEDS[args.feed]
    publish_files(
        spark, args.input_path, feed, args.sink, args.topic, args.skipped_path
    )


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the logged messages that the main job drops, with the reason for each."""
    quarantine(Tables(spark, args.tables).payloads, args.output_path)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair quarantined messages where possible and publish them again, each only once."""
    republish_repaired(spark, args.quarantine_path, args.sink, args.state_path)


def _correlate_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the whole chain on both feeds' files, as a single batch."""
    correlate_files(
        spark, args.weather_path, args.pm_path, args.output_path, args.window_seconds
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarise a single-node and a distributed run as CSV, and show the speedup."""
    summaries = report_on_runs(
        spark,
        args.single_path,
        args.distributed_path,
        args.output_csv,
        args.single_elapsed_seconds,
        args.distributed_elapsed_seconds,
    )
    with_speedup(summaries).show(truncate=False, vertical=True)


def _benchmark(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay the message log in both execution modes, time each run and report on them."""
    paths = args.single_path, args.distributed_path, args.output_csv
    report = benchmark_modes(
        Tables(spark, args.tables).payloads, *paths, args.partitions
    )
    report.show(truncate=False, vertical=True)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute aligned windows from the stored readings, replacing the given dates."""
    tables = Tables(spark, args.tables)
    date_range = (args.first_date, args.last_date)
    backfill_days(
        tables.weather, tables.pm, args.output_path, *date_range, args.window_seconds
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply one day's load to the current particulate table or to the hourly weather table."""
    tables = Tables(spark, args.tables)
    if args.feed == PM.name:
        CurrentPmReadings(spark, args.output_path).merge(
            filter_by_load_date(tables.pm, args.date)
        )
    else:
        HourlyWeather(spark, args.output_path).apply(
            args.date, filter_by_load_date(tables.weather, args.date)
        )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and write its rows as Parquet or show the first ones."""
    result = all_plans()[args.name](spark, args.tables)
    if args.output_path:
        result.write.parquet(args.output_path)
    else:
        result.show(truncate=False)


def _resolve_starting_offsets(args: argparse.Namespace) -> str:
    """Return the starting offsets. Available-now runs default to earliest to read the backlog."""
    return args.start_at or (EARLIEST if args.available_now else LATEST)


def _build_stream_run(args: argparse.Namespace) -> StreamRun:
    interval = None if args.available_now else args.trigger_interval
    return StreamRun(args.checkpoint_path, interval, args.end_signal_path)


def _await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Poll a job's queries until all terminate, raising promptly if any of them fails."""
    active_queries = as_queries(queries)
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output-path", required=True)
    parser.add_argument(
        "--checkpoint-path", required=True, help="reuse it to resume the job"
    )
    parser.add_argument(
        "--trigger-interval", default=TRIGGER_INTERVAL, help="default: %(default)s"
    )
    parser.add_argument(
        "--available-now", action="store_true", help="stop after the backlog"
    )
    parser.add_argument(
        "--end-signal-path", help="a folder in which any text closes open windows"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dustvane", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master URL, unless spark-submit provides one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    stream = add_command("stream", _stream)
    stream.add_argument(
        "--distributed", action="store_true", help="run in cluster mode"
    )
    stream.add_argument(
        "--partitions", type=int, help=f"{_PARTITIONS_HELP}; implies --distributed"
    )

    watch_messages = add_command("watch-messages", _watch_messages)
    watch_messages.add_argument("job", choices=_MESSAGE_JOBS)

    watch_readings = add_command("watch-readings", _watch_readings)
    watch_readings.add_argument("job", choices=_READING_JOBS)

    publish = add_command("publish", _publish)
    publish.add_argument("feed", choices=_FEEDS)
    publish.add_argument(
        "--input-path", required=True, help="a file, a folder or a glob"
    )
    publish.add_argument("--topic", help="default: the feed's own topic")
    publish.add_argument(
        "--skipped-path", help="a table to which malformed lines are added"
    )

    quarantine_parser = add_command("quarantine", _quarantine)

    repair = add_command("repair", _repair)
    repair.add_argument("--quarantine-path", required=True)
    repair.add_argument(
        "--state-path", required=True, help="reuse it to publish nothing twice"
    )

    correlate = add_command("correlate-files", _correlate_files)
    correlate.add_argument("--weather-path", required=True)
    correlate.add_argument("--pm-path", required=True)

    report = add_command("report", _report)
    benchmark = add_command("benchmark", _benchmark)
    benchmark.add_argument(
        "--partitions", type=int, default=DISTRIBUTED.partitions, help=_PARTITIONS_HELP
    )
    for mode in ("single", "distributed"):
        report.add_argument(f"--{mode}-elapsed-seconds", type=float)
    for subparser in (report, benchmark):
        for option in ("--single-path", "--distributed-path", "--output-csv"):
            subparser.add_argument(option, required=True)

    backfill = add_command("backfill", _backfill)
    backfill.add_argument(
        "--first-date", type=date.fromisoformat, help="default: the earliest"
    )
    backfill.add_argument(
        "--last-date", type=date.fromisoformat, help="default: the latest"
    )

    load = add_command("load", _load)
    load.add_argument("feed", choices=_FEEDS)
    load.add_argument("date", type=date.fromisoformat, help="the UTC date of arrival")

    plans = all_plans()
    query = add_command("query", _query)
    query.add_argument("name", choices=plans, metavar="name")
    query.add_argument("--output-path", help="a folder that doesn't exist yet")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {plans[name].__doc__.splitlines()[0]}" for name in plans
    )

    for subparser in (stream, watch_messages, watch_readings):
        _add_stream_options(subparser)
    for subparser in (stream, watch_messages):
        subparser.add_argument(
            "--source", type=open_channel, default=_DEFAULT_BROKER, help=_CHANNEL_HELP
        )
        subparser.add_argument(
            "--start-at", choices=(EARLIEST, LATEST), help=_START_HELP
        )
    for subparser in (publish, repair):
        subparser.add_argument(
            "--sink", type=open_channel, default=_DEFAULT_BROKER, help=_CHANNEL_HELP
        )
    for subparser in (
        watch_readings,
        quarantine_parser,
        benchmark,
        backfill,
        load,
        query,
    ):
        subparser.add_argument("--tables", required=True, help=_TABLES_HELP)
    for subparser in (correlate, quarantine_parser, backfill, load):
        subparser.add_argument("--output-path", required=True)
    for subparser in (stream, correlate, backfill):
        subparser.add_argument("--window-seconds", type=int, default=WINDOW_SECONDS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dustvane").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"dustvane: {error}\n")

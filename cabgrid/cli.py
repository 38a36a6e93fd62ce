"""The `cabgrid` command: run a job; import, load or replay trip files; or consume a topic."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from cabgrid.archive.importer import import_trip_files
from cabgrid.archive.loader import RideLoader
from cabgrid.operators.replay import DEFAULT_SPEED
from cabgrid.operators.windows import Windows
from cabgrid.plans import (
    archive,
    areas,
    dispatch,
    fleet,
    history,
    live,
    models,
    rankings,
    replay,
    rides,
    routes,
)
from cabgrid.session import build_session, working_tables
from cabgrid.sinks.tables import write_table
from cabgrid.sources.tables import TABLE_SCHEMAS, read_rides
from cabgrid.sources.topics import open_topic
from cabgrid.sources.trip_files import read_trip_files
from cabgrid.streaming.areas import AreaMedians, DemandSurges
from cabgrid.streaming.arrivals import RoutesByArrival
from cabgrid.streaming.consumer import REFRESH_SECS
from cabgrid.streaming.fare_check import FareCheck
from cabgrid.streaming.final_rankings import FinalRankings
from cabgrid.streaming.fleet import LastPositions, QuickTurnarounds, Shifts
from cabgrid.streaming.heavy_routes import HeavyRoutes
from cabgrid.streaming.lateness import LateRides
from cabgrid.streaming.publisher import publish_lines
from cabgrid.streaming.rankings import LiveRankings, MapRefresher
from cabgrid.streaming.recorders import MessageRecorder, PartitionPositions, TripArchive

PLAN_MODULES = (
    rankings,
    history,
    rides,
    routes,
    areas,
    fleet,
    archive,
    replay,
    live,
    dispatch,
    models,
)

JOBS = {
    name: job
    for module in PLAN_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

CONSUMERS = {
    "maps": MapRefresher,
    "rankings": LiveRankings,
    "final-rankings": FinalRankings,
    "routes-by-arrival": RoutesByArrival,
    "heavy-routes": HeavyRoutes,
    "area-medians": AreaMedians,
    "surges": DemandSurges,
    "fare-check": FareCheck,
    "late-rides": LateRides,
    "last-positions": LastPositions,
    "shifts": Shifts,
    "turnarounds": QuickTurnarounds,
    "trips": TripArchive,
    "messages": MessageRecorder,
    "offsets": PartitionPositions,
}


def _windows(text: str) -> Windows:
    length, slide = text.split("/")
    return Windows(int(length), int(slide))


def _days(text: str) -> tuple[date, date]:
    start, end = text.split("..")
    return date.fromisoformat(start), date.fromisoformat(end)


def _spark_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


# Parameters accepted by some jobs and consumers, as name -> (parser, help text).
SETTINGS = {
    "windows": (_windows, "window length and slide in seconds, such as 1800/300"),
    "days": (_days, "first and last day to backfill, such as 2025-06-01..2025-06-02"),
    "speed": (int, "how many times faster than real time to replay"),
    "accuracy": (
        int,
        "an approximate median of n values is off by at most n / accuracy places",
    ),
    "lateness_secs": (int, "how far a ride may be behind its partition"),
    "disorder_secs": (
        int,
        "how long a window of arrivals waits for messages out of order",
    ),
    "idle_secs": (int, "a partition without rides for this long keeps no window open"),
    "interval_secs": (float, "how often a consumer looks for new messages; default: 5"),
    "delivery_secs": (int, "how much of a recording is published at a time"),
    "half_life_secs": (float, "after how long a future fare is worth half"),
    "attach_at": (str, "when a new consumer attaches, such as '2025-06-06 00:00:00'"),
    "test_day": (date.fromisoformat, "the first day that a model does not learn from"),
    "source_area": (str, "the area from which to measure travel times"),
    "sites": (int, "how many taxi stands to place"),
}


def _settings_for(
    target: Callable, args: argparse.Namespace, *excluded: str
) -> dict[str, object]:
    """Return the settings provided for a job or consumer, skipping `excluded` ones used elsewhere."""
    names = SETTINGS.keys() - excluded
    provided = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    if unsupported := provided.keys() - inspect.signature(target).parameters.keys():
        raise SystemExit(f"{args.name} does not take {', '.join(sorted(unsupported))}")
    return provided


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    settings = _settings_for(job, args)
    if "output" in inspect.signature(job).parameters:
        settings["output"] = args.output
    result = job(spark, args.data_dir, **settings)
    if args.output:
        result = write_table(result, f"{args.output}/{args.name}")
    result.show(truncate=40)


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    import_trip_files(spark, args.input, args.data_dir)
    print(f"imported {read_rides(spark, args.data_dir).count()} rides")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    loader = RideLoader(spark, args.output)
    loader.load(args.input)
    loader.receipts.read().orderBy("file_name").show(truncate=False)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.input.rstrip("/").endswith(".parquet"):
        lines = spark.read.schema(TABLE_SCHEMAS["ride_lines"]).parquet(args.input)
    else:
        lines = read_trip_files(spark, args.input, by_path=True)
    topic = open_topic(spark, args.topic or f"{args.output}/topic")
    publish_lines(lines, topic, args.output, args.speed, args.keep_anchor)


def _install_interrupt_handler() -> Callable[[], bool]:
    interrupted = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: interrupted.set())
    return interrupted.is_set


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    consumer_cls = CONSUMERS[args.name]
    interval_secs = REFRESH_SECS if args.interval_secs is None else args.interval_secs
    consumer = consumer_cls(
        spark, args.output, **_settings_for(consumer_cls, args, "interval_secs")
    )
    if hasattr(consumer, "learn"):
        if not args.data_dir:
            raise SystemExit(f"{args.name} needs --data-dir, the archive to learn from")
        consumer.learn(read_rides(spark, args.data_dir))
    should_stop = _install_interrupt_handler() if args.follow else None
    consumer.run(open_topic(spark, args.topic), args.start, should_stop, interval_secs)
    consumer.result().show(truncate=40)


def _add_settings(parser: argparse.ArgumentParser) -> None:
    for name, (parse, help_text) in SETTINGS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=parse, help=help_text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabgrid", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_spark_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run_cmd = commands.add_parser("run", help="run a job over a data folder")
    run_cmd.set_defaults(action=_run)
    run_cmd.add_argument("name", choices=JOBS, metavar="job")
    run_cmd.add_argument("data_dir", help="the folder that holds the Parquet tables")
    run_cmd.add_argument(
        "--output", help="a folder for the result and for the job's own tables"
    )
    _add_settings(run_cmd)

    import_cmd = commands.add_parser(
        "import", help="start a data folder from trip files"
    )
    import_cmd.set_defaults(action=_import)
    import_cmd.add_argument("input", help="a trip file, or a folder of them")
    import_cmd.add_argument("data_dir", help="the folder in which to write the archive")

    load_cmd = commands.add_parser(
        "load", help="load new trip files into a typed table"
    )
    load_cmd.set_defaults(action=_load)
    load_cmd.add_argument("input", help="a folder of trip files")
    load_cmd.add_argument(
        "output", help="a folder for the rides, the quarantine and the receipts"
    )

    replay_cmd = commands.add_parser(
        "replay", help="publish trip lines with compressed times"
    )
    replay_cmd.set_defaults(action=_replay)
    replay_cmd.add_argument(
        "input", help="trip files, or a .parquet table of their lines"
    )
    replay_cmd.add_argument(
        "output", help="a folder for the malformed lines and the topic"
    )
    replay_cmd.add_argument(
        "--topic", help="another folder, or kafka://servers/name[/group]"
    )
    replay_cmd.add_argument(
        "--speed", type=int, default=DEFAULT_SPEED, help="default: %(default)s"
    )
    replay_cmd.add_argument(
        "--keep-anchor", action="store_true", help="publish the first ride too"
    )

    consume_cmd = commands.add_parser("consume", help="run a streaming consumer")
    consume_cmd.set_defaults(action=_consume)
    consume_cmd.add_argument("name", choices=CONSUMERS)
    consume_cmd.add_argument("topic", help="a folder, or kafka://servers/name[/group]")
    consume_cmd.add_argument(
        "output", help="a folder for the consumer's tables and its progress"
    )
    consume_cmd.add_argument(
        "--follow", action="store_true", help="keep reading until interrupted"
    )
    consume_cmd.add_argument(
        "--start", choices=("earliest", "latest"), default="earliest"
    )
    consume_cmd.add_argument(
        "--data-dir", help="the archive, for consumers that compare with it"
    )
    _add_settings(consume_cmd)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            summary = inspect.getdoc(job).split("\n\n")[0]
            print(f"{name:30} {' '.join(summary.split())}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cabgrid").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(settings=dict(args.conf))
    with working_tables():
        args.action(spark, args)

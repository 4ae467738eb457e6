"""Batch and streaming analytics for taxi trip records."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from farelake.catalog import get_all_jobs
from farelake.operators.sizing import MEGABYTE
from farelake.operators.summaries import SUMMARIES
from farelake.plans.backfill import MONTHLY_TABLE, MonthlySilver, list_delivery_months
from farelake.plans.compaction import DailySilver
from farelake.plans.lake import Lake, publish_summary, read_silver, refresh
from farelake.schemas import REVISIONS_SCHEMA, TRIPS_SCHEMA, SchemaError
from farelake.session import local_session, get_or_create_session
from farelake.sources.arrivals import read_parquet_stream
from farelake.sources.dataset import derive_silver, read_table
from farelake.sources.key_value import redis_sink
from farelake.sources.scratch import scratch_scope
from farelake.sources.topics import open_topic
from farelake.sources.zone_files import read_zone_file
from farelake.streaming import feed, views
from farelake.streaming.adjustments import append_adjustments
from farelake.streaming.alerts import append_fare_alerts
from farelake.streaming.archive import archive_messages
from farelake.streaming.counters import FareCounters, publish_and_count_fares
from farelake.streaming.deduplication import serve_deduplicated_totals
from farelake.streaming.layers import follow_trips
from farelake.streaming.leaderboard import serve_leaderboard
from farelake.streaming.runner import StreamWorkspace, await_all
from farelake.streaming.sessions import serve_activity

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

# Consumers whose only input is the topic.
CONSUMERS = {
    "activity": serve_activity,
    "archive": archive_messages,
    "deduplicated-totals": serve_deduplicated_totals,
    "distinct-trips": views.serve_distinct_trips,
    "fare-alerts": append_fare_alerts,
    "hourly-fares": views.serve_hourly_fares,
    "leaderboard": serve_leaderboard,
    "sliding-demand": views.serve_sliding_demand,
}
ORDERED_CONSUMERS = ("deduplicated-totals", "fare-alerts")


class CommandError(Exception):
    """Raised with a user-facing message when a command cannot be completed."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    if options.command is None:
        for name, job_func in get_all_jobs().items():
            print(f"{name:30}{_get_docstring_summary(job_func)}")
        return 0
    spark = local_session(options.local) if options.local else get_or_create_session()
    try:
        with scratch_scope():
            options.command(spark, options)
    except (CommandError, FileNotFoundError, SchemaError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the trips and the zone lookup, rebuild silver and publish the gold summaries."""
    refresh(spark, _resolve_lake(options), options.trips, options.zones)


def _gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish one gold summary from the stored silver table."""
    publish_summary(spark, _resolve_lake(options), options.summary)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the monthly silver table for one delivery month or all missing months."""
    path = _resolve_lake(options).processed(MONTHLY_TABLE)
    table = MonthlySilver(derive_silver(spark, options.data, for_writing=True), path)
    if options.month:
        table.load(options.month)
    else:
        table.catch_up(list_delivery_months(read_table(spark, options.data, "trips")))


def _publish_sample(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a deterministic sample of the silver table to a topic."""
    lake = _resolve_lake(options)
    sent = feed.publish_sample(
        spark, lake, options.topic, options.size, options.seed, options.wait
    )
    if not sent:
        raise CommandError("no sample was published")


def _publish_arrivals(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally publish rows from new silver files to a topic."""
    if options.folder:
        path = options.folder
        silver = spark.read.parquet(options.folder)
    else:
        lake = _resolve_lake(options)
        path = lake.processed()
        silver = read_silver(spark, lake, options.wait)
    await_all(
        feed.publish_arrivals(spark, path, silver.schema, options.topic, _home(options))
    )


def _count_fares(spark: SparkSession, options: argparse.Namespace) -> None:
    """Consume a topic and maintain a running fare total per vendor."""
    counters = FareCounters(
        spark, _home(options), options.redis and redis_sink(options.redis)
    )
    if options.counters:
        counters.start_from(spark.read.parquet(options.counters))
    await_all(counters.consume(options.topic.subscribe(spark)))


def _redrive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repair and reprocess messages quarantined by count-fares, which must be stopped first."""
    sink = options.redis and redis_sink(options.redis)
    FareCounters(spark, StreamWorkspace(options.home), sink).redrive().groupBy(
        "status"
    ).count().show()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in a silver table that is loaded daily."""
    DailySilver(spark, options.table).compact(options.megabytes * MEGABYTE)


def _end_to_end(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the lake, publish all silver rows (reruns republish them) and aggregate fares."""
    _refresh(spark, options)
    publish_and_count_fares(
        spark, _resolve_lake(options), options.topic, _home(options)
    )


def _consume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Consume a topic into one of the streaming views."""
    messages = options.topic.subscribe(
        spark, in_order=options.view in ORDERED_CONSUMERS
    )
    await_all(CONSUMERS[options.view](messages, _home(options)))


def _borough_flows(spark: SparkSession, options: argparse.Namespace) -> None:
    """Consume a topic and maintain running trip counts between boroughs."""
    zone_lookup = read_zone_file(spark, options.zones)
    await_all(
        views.serve_borough_flows(
            options.topic.subscribe(spark), zone_lookup, _home(options)
        )
    )


def _adjustments(spark: SparkSession, options: argparse.Namespace) -> None:
    """Join a topic's messages with a file stream of revisions."""
    revisions = read_parquet_stream(spark, options.revisions, REVISIONS_SCHEMA)
    await_all(
        append_adjustments(options.topic.subscribe(spark), revisions, _home(options))
    )


def _follow_trips(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update silver and an hourly summary from a file stream of trips."""
    trips = read_parquet_stream(spark, options.trips, TRIPS_SCHEMA)
    await_all(
        *follow_trips(trips, read_zone_file(spark, options.zones), _home(options))
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the first rows of a stream's serving table."""
    StreamWorkspace(options.home).served(spark).read().show(truncate=False)


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List orphaned directories left in a serving table by earlier runs."""
    for path in StreamWorkspace(options.home).served(spark).unused_folders():
        print(path)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named job on a data directory and write or show its result."""
    job_func = get_all_jobs()[options.job]
    job_kwargs = dict(options.set)
    if options.lake:
        job_kwargs["lake"] = Lake.under(options.lake)
    if options.strict:
        job_kwargs["strict"] = True
    unknown_params = (
        job_kwargs.keys() - list(inspect.signature(job_func).parameters)[2:]
    )
    if unknown_params:
        raise CommandError(
            f"{options.job} takes no {' or '.join(sorted(unknown_params))}"
        )
    result = job_func(spark, options.data, **job_kwargs)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


def _resolve_lake(options: argparse.Namespace) -> Lake:
    roots = (options.bronze, options.silver, options.gold)
    if all(roots) and not options.lake:
        return Lake(*roots)
    if options.lake and not any(roots):
        return Lake.under(options.lake)
    raise CommandError("give either --lake or all of --bronze, --silver and --gold")


def _home(options: argparse.Namespace) -> StreamWorkspace:
    return StreamWorkspace(options.home, options.every)


def _parse_month(text: str) -> dt.date:
    return dt.date.fromisoformat(f"{text}-01")


def _parse_named_date(text: str) -> tuple[str, dt.date]:
    name, _, value = text.partition("=")
    return name, dt.date.fromisoformat(value)


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    option_specs = {
        "summary": {"choices": SUMMARIES},
        "view": {"choices": CONSUMERS},
        "job": {
            "choices": get_all_jobs(),
            "metavar": "JOB",
            "help": "a name from `farelake jobs`",
        },
        "--lake": {"help": "folder that holds bronze/, silver/ and gold/"},
        "--bronze": {"help": "root of the bronze layer, instead of --lake"},
        "--silver": {"help": "root of the silver layer, instead of --lake"},
        "--gold": {"help": "root of the gold layer, instead of --lake"},
        "--data": {
            "required": True,
            "help": "folder of input tables, each <name>.parquet",
        },
        "--trips": {"required": True, "help": "where the Parquet trip records are"},
        "--zones": {"required": True, "help": "where the CSV zone lookup is"},
        "--revisions": {
            "required": True,
            "help": "folder in which revision files arrive",
        },
        "--folder": {"help": "silver table that is appended to, instead of the lake's"},
        "--topic": {
            "required": True,
            "type": open_topic,
            "help": "folder or kafka://host/name",
        },
        "--home": {
            "required": True,
            "help": "folder for the stream's checkpoint and table",
        },
        "--every": {"help": "keep running, at an interval such as '30 seconds'"},
        "--redis": {
            "help": "add onto the totals at this redis:// address, and keep them current"
        },
        "--counters": {
            "help": "Parquet table of counter_key and counter_value to start from"
        },
        "--table": {"required": True, "help": "folder of the table"},
        "--megabytes": {
            "type": int,
            "default": 128,
            "help": "size of a file to aim for",
        },
        "--month": {
            "type": _parse_month,
            "help": "delivery month to load or reload, as YYYY-MM",
        },
        "--size": {"type": int, "default": feed.SAMPLE_SIZE, "help": "rows to draw"},
        "--seed": {
            "type": int,
            "default": feed.SAMPLE_SEED,
            "help": "seed of the draw",
        },
        "--wait": {
            "type": float,
            "default": feed.SILVER_WAIT_SECONDS,
            "help": "seconds to wait",
        },
        "--out": {"help": "new folder for the result, as Parquet"},
        "--strict": {
            "action": "store_true",
            "help": "fail on input that cannot be parsed",
        },
        "--set": {
            "type": _parse_named_date,
            "action": "append",
            "default": [],
            "metavar": "NAME=DATE",
        },
    }
    lake_flags = ("--lake", "--bronze", "--silver", "--gold")
    stream_flags = ("--home", "--every")
    commands: dict[str, tuple[Command, Sequence[str]]] = {
        "refresh": (_refresh, ("--trips", "--zones", *lake_flags)),
        "gold": (_gold, ("summary", *lake_flags)),
        "backfill": (_backfill, ("--data", "--month", *lake_flags)),
        "publish-sample": (
            _publish_sample,
            ("--topic", "--size", "--seed", "--wait", *lake_flags),
        ),
        "publish-arrivals": (
            _publish_arrivals,
            ("--topic", "--folder", "--wait", *stream_flags, *lake_flags),
        ),
        "count-fares": (
            _count_fares,
            ("--topic", "--redis", "--counters", *stream_flags),
        ),
        "redrive": (_redrive, ("--home", "--redis")),
        "compact": (_compact, ("--table", "--megabytes")),
        "end-to-end": (
            _end_to_end,
            ("--trips", "--zones", "--topic", *stream_flags, *lake_flags),
        ),
        "consume": (_consume, ("view", "--topic", *stream_flags)),
        "borough-flows": (_borough_flows, ("--topic", "--zones", *stream_flags)),
        "adjustments": (_adjustments, ("--topic", "--revisions", *stream_flags)),
        "follow-trips": (_follow_trips, ("--trips", "--zones", *stream_flags)),
        "show": (_show, ("--home",)),
        "unused": (_unused, ("--home",)),
        "run": (_run, ("job", "--data", "--out", "--lake", "--set", "--strict")),
    }

    parser = argparse.ArgumentParser(prog="farelake", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="List the named jobs.").set_defaults(
        command=None
    )
    for name, (command, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(command), description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(option, **option_specs[option])
    return parser

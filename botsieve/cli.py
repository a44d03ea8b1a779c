"""Command-line interface for the streaming services, history maintenance, and every job in ``botsieve.plans``."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from botsieve.functions.epoch import SECONDS_PER_MINUTE
from botsieve.operators.decoding import LATENESS_S
from botsieve.operators.rules import BurstRule, Rule, WindowRule
from botsieve.plans import (
    bans,
    detection,
    ingest,
    learning,
    networks,
    reports,
    stores,
    streams,
    summaries,
)
from botsieve.session import build_session
from botsieve.sources.logs import stream_click_lines, write_click_lines
from botsieve.sources.synthetic import Load, generate_click_table
from botsieve.sources.tables import read_table
from botsieve.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from botsieve.stores.audit import audit_history
from botsieve.stores.connectors import CassandraHistory, RedisRegistry
from botsieve.stores.counts import ClickCounts
from botsieve.stores.history import ClickHistory
from botsieve.stores.registry import BotRegistry
from botsieve.stores.retention import expire_clicks
from botsieve.streaming.ingest import publish_clicks
from botsieve.streaming.live import start_live_detector
from botsieve.streaming.runtime import StreamSettings

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public ``botsieve.plans`` functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (
            detection,
            ingest,
            stores,
            bans,
            reports,
            networks,
            summaries,
            streams,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def _job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        option.name: getattr(args, option.name) for option in _job_options(args.job)
    }
    _output_result(args.job(spark, args.data, **options), args)


def _rule(args: argparse.Namespace) -> Rule:
    return {"window": WindowRule, "burst": BurstRule}[args.rule](
        args.threshold, args.window_s
    )


def _build_topic(args: argparse.Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, dict(args.kafka_option))
    return FolderTopic(args.topic_folder, name=args.topic)


def _run_streaming_query(query: StreamingQuery, once: bool) -> None:
    try:
        if once:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    profile = Load(args.users, args.events_per_second, args.seed)
    start = int(time.time()) - args.count // profile.events_per_second
    log.info(
        "Wrote %d clicks",
        write_click_lines(
            generate_click_table(spark, args.count, start, profile), args.log
        ),
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    lines_df = stream_click_lines(spark, args.log, args.max_files_per_batch)
    _run_streaming_query(
        publish_clicks(
            lines_df,
            _build_topic(args),
            args.checkpoint,
            StreamSettings(trigger_s=args.trigger_s),
        ),
        args.once,
    )


def _detect(spark: SparkSession, args: argparse.Namespace) -> None:
    topic = _build_topic(args)
    if args.cassandra_table:
        history = CassandraHistory(
            spark, *args.cassandra_table, dict(args.cassandra_option)
        )
    else:
        history = ClickHistory(spark, args.history, topic.origin)
    registry = BotRegistry(
        spark, args.registry, args.ttl_minutes * SECONDS_PER_MINUTE, args.expiry
    )
    if args.redis_table:
        registry = RedisRegistry(registry, args.redis_table, dict(args.redis_option))
    settings = StreamSettings(
        args.lateness_s, state_partitions=args.partitions, trigger_s=args.trigger_s
    )
    query = start_live_detector(
        spark,
        topic,
        history,
        registry,
        args.checkpoint,
        starting=args.starting,
        rule=_rule(args),
        settings=settings,
        backlog=args.backlog,
    )
    _run_streaming_query(query, args.once)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    history = ClickHistory.open(spark, args.history)
    log.info("Compacted the history to %d clicks", history.compact())
    for path in history.table.obsolete_paths():
        print(path)


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    if not args.history and not args.checkpoint:
        raise SystemExit("expire: name a --history, a --checkpoint or both")
    cutoff = int(time.time()) - args.retention_s
    tables = []
    if args.history:
        history = ClickHistory.open(spark, args.history)
        expire_clicks(history, cutoff)
        tables.append(history.table)
    for checkpoint in args.checkpoint:
        counts = ClickCounts(spark, checkpoint)
        counts.expire(cutoff)
        tables.append(counts.table)
    for table in tables:
        for path in table.obsolete_paths():
            print(path)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    records_df = read_table(spark, args.data, "click_topic")
    history = ClickHistory.open(spark, args.history)
    _output_result(
        audit_history(records_df, history, _rule(args), args.lateness_s).problems, args
    )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_settings_argument(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    topic_group.add_argument("--topic-folder", help="a folder that stands in for Kafka")
    parser.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="the topic's name (default: %(default)s)"
    )
    _add_settings_argument(
        parser,
        "--kafka-option",
        "an option of the Kafka connector, such as maxOffsetsPerTrigger",
    )
    parser.add_argument(
        "--checkpoint", required=True, help="where the job keeps its position and state"
    )
    parser.add_argument(
        "--trigger-s",
        type=int,
        help="seconds between batches (default: as soon as there is input)",
    )
    parser.add_argument(
        "--once", action="store_true", help="stop when there is no more input"
    )


def _add_generate_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--log", required=True, help="the log folder to append to")
    parser.add_argument(
        "--users",
        type=int,
        default=1,
        help="how many addresses click (default: %(default)s)",
    )
    parser.add_argument(
        "--events-per-second",
        type=int,
        default=1,
        help="their joint rate (default: %(default)s)",
    )
    parser.add_argument("--seed", type=int, default=0)
    parser.add_argument(
        "--count", type=int, required=True, help="write this many clicks, ending now"
    )


def _add_ingest_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--log", required=True, help="the log folder to follow")
    parser.add_argument("--max-files-per-batch", type=int)
    _add_stream_arguments(parser)


def _add_rule_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rule", choices=("window", "burst"), default="window")
    parser.add_argument(
        "--threshold",
        type=int,
        default=20,
        help="clicks that make a bot (default: %(default)s)",
    )
    parser.add_argument(
        "--window-s",
        type=int,
        default=10,
        help="within these seconds (default: %(default)s)",
    )
    parser.add_argument(
        "--lateness-s",
        type=int,
        default=LATENESS_S,
        help="how late or early a click may be",
    )


def _add_data_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="the folder of the captured tables"
    )
    parser.add_argument(
        "--result",
        help="write the returned rows to this new folder instead of showing a few",
    )


def _add_detect_arguments(parser: argparse.ArgumentParser) -> None:
    _add_stream_arguments(parser)
    parser.add_argument(
        "--starting",
        choices=("latest", "earliest"),
        default="latest",
        help="on the first run",
    )
    history_group = parser.add_mutually_exclusive_group(required=True)
    history_group.add_argument(
        "--history", help="the folder of a click history on Parquet"
    )
    history_group.add_argument(
        "--cassandra-table",
        nargs=2,
        metavar=("KEYSPACE", "TABLE"),
        help="a history in Cassandra",
    )
    _add_settings_argument(
        parser,
        "--cassandra-option",
        "an option of its connector, such as spark.cassandra.connection.host",
    )
    parser.add_argument(
        "--registry", required=True, help="the folder of the bot registry"
    )
    parser.add_argument(
        "--redis-table",
        help="also publish the registry to Redis, under this key prefix",
    )
    _add_settings_argument(
        parser, "--redis-option", "an option of its connector, such as host"
    )
    parser.add_argument(
        "--ttl-minutes",
        type=int,
        default=10,
        help="how long a bot is listed (default: %(default)s)",
    )
    parser.add_argument(
        "--expiry",
        choices=("event", "write"),
        default="event",
        help="what that time counts from",
    )
    _add_rule_arguments(parser)
    parser.add_argument(
        "--backlog",
        action="store_true",
        help="accept old clicks, as in old or slowly rolled logs",
    )
    parser.add_argument(
        "--partitions",
        "--state-partitions",
        type=int,
        help="shuffle partitions of a batch",
    )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _add_data_arguments(parser)
    hints = typing.get_type_hints(job)
    for option in _job_options(job):
        option_type = (typing.get_args(hints[option.name]) or (hints[option.name],))[0]
        flag = f"--{option.name.replace('_', '-')}"
        parser.add_argument(
            flag, type=option_type, default=option.default, help="default: %(default)s"
        )
    parser.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets a ``handler`` that takes a SparkSession and the parsed args."""
    parser = argparse.ArgumentParser(
        prog="botsieve", description="Click-stream bot detection on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="a Spark master, such as local[*] (default: as submitted, else local)",
    )
    _add_settings_argument(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, description: str
    ) -> argparse.ArgumentParser:
        description = description.replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(handler=handler)
        return subparser

    _add_generate_arguments(
        add_command("generate", _generate, "Append made-up clicks to a log folder.")
    )
    _add_ingest_arguments(
        add_command(
            "ingest", _ingest, "Follow a log folder and publish its lines to the topic."
        )
    )
    _add_detect_arguments(
        add_command("detect", _detect, "Run the detector on a live topic.")
    )
    compact_parser = add_command(
        "compact",
        _compact,
        "Compact a history and print the paths that it no longer needs.",
    )
    expire_parser = add_command(
        "expire",
        _expire,
        "Replace old clicks by daily totals, and print the paths no longer needed.",
    )
    audit_parser = add_command(
        "audit",
        _audit,
        "List the topic's clicks that a history lacks or has labelled wrongly.",
    )
    for maintenance_parser in (compact_parser, expire_parser, audit_parser):
        maintenance_parser.add_argument(
            "--history",
            required=maintenance_parser is not expire_parser,
            help="the folder of the click history",
        )
    expire_parser.add_argument(
        "--retention-s",
        type=int,
        required=True,
        help="keep the clicks of so many seconds before now",
    )
    expire_parser.add_argument(
        "--checkpoint",
        action="append",
        default=[],
        help="of a stopped job whose counts are to expire",
    )
    _add_data_arguments(audit_parser)
    _add_rule_arguments(audit_parser)
    for name, job in discover_jobs().items():
        _add_job_arguments(add_command(name, _run_job, inspect.getdoc(job)), job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("botsieve").setLevel(logging.INFO)
    args.handler(build_session(args.master, dict(args.conf)), args)

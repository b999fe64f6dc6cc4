"""Command-line interface with one subcommand per job, including jobs that read live topics."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.recommend import Recommender
from threadmill.plans.audit import audit_reports
from threadmill.plans.catalog import discover_jobs
from threadmill.plans.steps import read_target_audience
from threadmill.session import build_session
from threadmill.sources.backlog import BATCH_BYTES
from threadmill.sources.filesystem import Location
from threadmill.sources.messages import EVENT_TOPICS
from threadmill.sources.output import Output
from threadmill.sources.topics import DEDUP_WINDOW, FolderTopics, KafkaTopics, Topics
from threadmill.streaming.job import LiveJob
from threadmill.streaming.reports import (
    active_post_reports,
    follow_reports,
    topic_post_stats,
)
from threadmill.streaming.topic_clock import Clock
from threadmill.streaming.topic_windows import topic_windows

KAFKA_PREFIX = "kafka://"
TOPICS_HELP = f"a folder, or {KAFKA_PREFIX}host:port"
DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``30m``, ``12h`` or ``4d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration like 90s, 30m, 12h or 4d"
        )
    return timedelta(**{DURATION_UNITS[match[2]]: int(match[1])})


def moment(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def ids(text: str) -> tuple[int, ...]:
    """Parse comma-separated ids."""
    return tuple(int(part) for part in text.split(","))


def setting(text: str) -> tuple[str, str]:
    """Read a name and its value, such as ``kafka.max.request.size=8000000``."""
    name, value = text.split("=", 1)
    return name, value


READERS = {int: int, float: float, timedelta: duration, datetime: moment, tuple: ids}


def _get_option_defaults(function: Callable[..., Any]) -> dict[str, Any]:
    """Return the defaults of the parameters exposed as CLI options, keyed by name."""
    parameters = inspect.signature(function).parameters.values()
    defaults = {
        p.name: p.default for p in parameters if not isinstance(p.default, Clock)
    }
    return {
        n: d
        for n, d in defaults.items()
        if type(d) in READERS or dataclasses.is_dataclass(d)
    }


def _add_options(parser: argparse.ArgumentParser, function: Callable[..., Any]) -> None:
    """Add an option per configurable parameter or dataclass field, such as ``--weights-online``."""
    for name, default in _get_option_defaults(function).items():
        values = {name: default}
        if dataclasses.is_dataclass(default):
            values = {
                f"{name}_{field}": value for field, value in vars(default).items()
            }
        for option, value in values.items():
            converter = READERS[type(value)]
            parser.add_argument(
                f"--{option.replace('_', '-')}",
                type=converter,
                default=value,
                metavar=converter.__name__.upper(),
                help="default: %(default)s",
            )


def _get_option_values(
    args: argparse.Namespace, function: Callable[..., Any]
) -> dict[str, Any]:
    def get_value(name: str, default: Any) -> Any:
        if not dataclasses.is_dataclass(default):
            return getattr(args, name)
        return type(default)(
            **{field: getattr(args, f"{name}_{field}") for field in vars(default)}
        )

    return {
        name: get_value(name, default)
        for name, default in _get_option_defaults(function).items()
    }


def _add_kafka_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--kafka-option",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of Spark's Kafka connector; may be repeated",
    )
    parser.add_argument(
        "--repeat-window",
        type=duration,
        default=DEDUP_WINDOW,
        help="how long a stream recognises a Kafka record that is sent again",
    )


def _create_topics(
    spark: SparkSession, address: str, args: argparse.Namespace
) -> Topics:
    if address.startswith(KAFKA_PREFIX):
        servers = address.removeprefix(KAFKA_PREFIX)
        return KafkaTopics(
            spark, servers, args.repeat_window, **dict(args.kafka_option)
        )
    return FolderTopics(Location(spark, address))


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, args: argparse.Namespace
) -> None:
    options = _get_option_values(args, job)
    if "output_dir" in args:
        options["output_dir"] = args.output_dir
    if getattr(args, "topics", None):
        options["topics"] = _create_topics(spark, args.topics, args)
    result = job(spark, args.data_dir, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


def _get_topic_options(
    function: Callable[..., Any], spark: SparkSession, args: argparse.Namespace
) -> dict[str, Any]:
    options = _get_option_values(args, function)
    if "profiles_dir" in args:
        audience = read_target_audience(spark, args.profiles_dir)
        options["recommender"] = Recommender(
            audience, **_get_option_values(args, Recommender)
        )
    if "results" in args:
        options["results"] = _create_topics(spark, args.results or args.topics, args)
    return options


def _run_live(
    start: Callable[..., Any], spark: SparkSession, args: argparse.Namespace
) -> None:
    job = LiveJob(Output(spark, args.output_dir), args.interval)
    messages = _create_topics(spark, args.topics, args).subscribe(
        EVENT_TOPICS.values(), args.batch_bytes
    )
    clock = Clock(args.event_clock, args.end_of_input, idle_timeout=args.idle_timeout)
    start(job, messages, clock=clock, **_get_topic_options(start, spark, args))
    job.run()


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    messages = _create_topics(spark, args.topics, args).read(EVENT_TOPICS.values())
    options = _get_topic_options(audit_reports, spark, args)
    audit_reports(Output(spark, args.output_dir), messages, **options).show()


def _add_command(
    subparsers: Any, name: str, function: Callable[..., Any]
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    command = subparsers.add_parser(
        name, help=description.split("\n")[0], description=description
    )
    _add_options(command, function)
    return command


def _add_topic_command(
    subparsers: Any, name: str, function: Callable[..., Any]
) -> argparse.ArgumentParser:
    command = _add_command(subparsers, name, function)
    parameters = inspect.signature(function).parameters
    command.add_argument("topics", help=f"where the events are: {TOPICS_HELP}")
    if "recommender" in parameters:
        command.add_argument(
            "profiles_dir", help="the folder with persons and their profiles"
        )
        _add_options(command, Recommender)
    command.add_argument("output_dir", help="the folder for what the job stores")
    if "results" in parameters:
        command.add_argument(
            "--results", help="where the reports are, if not beside the events"
        )
    _add_kafka_options(command)
    return command


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands, deriving each job's options from its signature."""
    parser = argparse.ArgumentParser(
        prog="threadmill", description="Run a job on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    for name, job in discover_jobs().items():
        command = _add_command(subparsers, name, job)
        parameters = inspect.signature(job).parameters
        command.add_argument("data_dir", help="the folder that holds the input")
        if "output_dir" in parameters:
            command.add_argument(
                "output_dir", help="the folder for what the job stores"
            )
        if "topics" in parameters:
            command.add_argument("--topics", help=TOPICS_HELP)
            _add_kafka_options(command)
        command.add_argument(
            "--result", help="write the returned rows to this new Parquet folder"
        )
        command.set_defaults(run=partial(_run_job, job))

    for start in (active_post_reports, follow_reports, topic_post_stats, topic_windows):
        command = _add_topic_command(subparsers, f"live_{start.__name__}", start)
        command.add_argument(
            "--interval", type=duration, help="keep running and poll this often"
        )
        command.add_argument(
            "--event-clock", action="store_true", help="follow the slowest topic"
        )
        command.add_argument(
            "--idle-timeout",
            type=duration,
            default=timedelta(0),
            help="with --event-clock, stop waiting for a topic that is silent this long",
        )
        command.add_argument(
            "--end-of-input", action="store_true", help="then close all windows"
        )
        command.add_argument(
            "--batch-bytes", type=int, default=BATCH_BYTES, help="size of a batch"
        )
        command.set_defaults(run=partial(_run_live, start))
    _add_topic_command(subparsers, "audit_reports", audit_reports).set_defaults(
        run=_run_audit
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("threadmill").setLevel(logging.INFO)
    args.run(build_session(args.local), args)

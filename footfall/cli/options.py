"""Shared CLI options and helpers that build objects from the parsed arguments."""

import argparse
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.reports import TOP_N, TOP_N_PER_REGION
from footfall.plans.loading import DetailTarget, RejectPolicy
from footfall.settings import DEFAULT_SITE, Site
from footfall.sources.console import preview
from footfall.sources.database import Database
from footfall.sources.day_tables import read_detail
from footfall.sources.history_tables import (
    DatabaseHistory,
    FolderHistory,
    get_history_table_name,
)
from footfall.sources.report_stores import (
    DatabaseReportStore,
    FolderReportStore,
    ReportStore,
)
from footfall.sources.serving_stores import (
    FolderServingStore,
    RedisServingStore,
    ServingStore,
)
from footfall.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopic,
    KafkaTopic,
    Position,
    Topic,
)
from footfall.streaming.runs import Mode, StreamRun

Action = Callable[[SparkSession, argparse.Namespace], None]
Option = tuple[str, dict[str, Any]]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand whose name and help text come from its function's name and docstring."""

    action: Action
    options: Sequence[Option]

    def add_to(self, subparsers: Any) -> None:
        name = self.action.__name__.replace("_", "-")
        description = self.action.__doc__
        parser = subparsers.add_parser(name, help=description, description=description)
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.action)


class CommandRegistry(list[Command]):
    """The commands registered by one module."""

    def add(self, *options: Option) -> Callable[[Action], Action]:
        """Return a decorator that registers a function as a command with the given options."""

        def register(action: Action) -> Action:
            self.append(Command(action, options))
            return action

        return register


def required(flag: str, description: str, **kwargs: Any) -> Option:
    """Define a required option."""
    return flag, {"required": True, "help": description, **kwargs}


def optional(flag: str, description: str, **kwargs: Any) -> Option:
    """Define an optional argument, appending its default, if any, to the help text."""
    suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return flag, {"help": description + suffix, **kwargs}


def _position(text: str) -> Position:
    return text if text in (EARLIEST, LATEST) else int(text)


def _typed_path(text: str) -> tuple[str, str]:
    log_type, _, path = text.partition("=")
    if not log_type or not path:
        raise argparse.ArgumentTypeError("expected TYPE=FOLDER")
    return log_type, path


def log_folders_option(flag: str) -> Option:
    """Define a required option that takes one folder per log type."""
    return required(
        flag,
        "one folder per log type",
        nargs="+",
        metavar="TYPE=FOLDER",
        type=_typed_path,
    )


TOPIC_HELP = "kafka://SERVERS/TOPIC[?OPTION=VALUE&...] or a folder"

IP_RANGES = required(
    "--ip-ranges",
    "address ranges: a Parquet table, or a .txt list of first|last|region",
)
TIME_ZONE = optional(
    "--time-zone",
    "zone of local times: an offset or a name",
    default=DEFAULT_SITE.time_zone,
)
SITE = (
    optional(
        "--site-prefix", "what content urls start with", default=DEFAULT_SITE.prefix
    ),
    TIME_ZONE,
)
BLOCKED_IPS = optional(
    "--blocked-ips",
    "addresses to leave out",
    nargs="*",
    default=list(DEFAULT_SITE.blocked_ips),
)
REJECTS = (
    optional("--rejects", "set unreadable lines aside in this folder"),
    optional(
        "--fail-on-rejects",
        "fail, without writing, if a line is unreadable",
        action="store_true",
    ),
)
DETAIL = required("--detail", "folder of the detail table")
DETAIL_FORMAT = optional(
    "--format",
    "how the detail table is stored",
    choices=["parquet", "csv"],
    default="parquet",
)
DETAIL_SOURCE = (
    DETAIL,
    DETAIL_FORMAT,
    optional("--days", "only these days, as yyyyMMdd", nargs="+"),
)
DETAIL_TARGET = (
    DETAIL,
    optional("--csv-copy", "also keep a CSV copy in this folder"),
    optional(
        "--only-days",
        "load only these days, as yyyyMMdd, and drop stray lines of others",
        nargs="+",
    ),
    optional(
        "--replace-all",
        "replace the whole table, not just the days loaded",
        action="store_true",
    ),
    optional("--show", "print the schema and 20 stored rows", action="store_true"),
)
REQUESTS = required("--requests", "folder of the request table")
REPORTS = required("--reports", "the report tables: a JDBC url or a folder")
TOP = optional("--top", "length of a ranking", type=int, default=TOP_N)
TOP_PER_REGION = optional(
    "--top-per-region",
    "length of a region's ranking",
    type=int,
    default=TOP_N_PER_REGION,
)
STREAM_RUN = (
    required("--checkpoints", "shared folder from which the job resumes after a stop"),
    optional(
        "--mode",
        "at the end of the input, live waits for more, catch-up stops, and backlog closes all windows and stops",
        choices=[mode.value for mode in Mode],
        default=Mode.LIVE.value,
    ),
    optional(
        "--disorder-seconds",
        "how late a visit may be",
        type=int,
        default=StreamRun.disorder_seconds,
    ),
    optional(
        "--trigger-seconds",
        "time between live batches",
        type=int,
        default=StreamRun.trigger_seconds,
    ),
    optional(
        "--starting",
        "earliest, latest or epoch ms (default: latest if live, else earliest)",
        type=_position,
    ),
    optional(
        "--max-lead-seconds",
        "live metrics set aside visits dated further than this after their arrival",
        type=int,
        default=StreamRun.max_lead_seconds,
    ),
    optional(
        "--state-partitions", "parts of the state, fixed at the first start", type=int
    ),
)
RESULT = (
    optional("--rows", "how many rows to print", type=int, default=20),
    optional("--output", "write the whole result to this new Parquet folder instead"),
)


def site(args: argparse.Namespace) -> Site:
    """Build the site config, using defaults for options that the command does not define."""
    return Site(
        prefix=getattr(args, "site_prefix", DEFAULT_SITE.prefix),
        time_zone=args.time_zone,
        blocked_ips=tuple(getattr(args, "blocked_ips", DEFAULT_SITE.blocked_ips)),
    )


def build_reject_policy(args: argparse.Namespace) -> RejectPolicy:
    """Build the reject policy from the :data:`REJECTS` options."""
    return RejectPolicy(args.rejects, args.fail_on_rejects)


def detail(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the detail table using the :data:`DETAIL_SOURCE` options."""
    return read_detail(spark, args.detail, args.days, args.format)


def build_detail_target(args: argparse.Namespace) -> DetailTarget:
    """Build the detail table's write config from the :data:`DETAIL_TARGET` options."""
    return DetailTarget(
        args.detail, args.csv_copy, args.replace_all, args.show, args.only_days
    )


def build_stream_run(args: argparse.Namespace) -> StreamRun:
    """Build the streaming run config from the :data:`STREAM_RUN` options."""
    return StreamRun(
        args.checkpoints,
        Mode(args.mode),
        disorder_seconds=args.disorder_seconds,
        trigger_seconds=args.trigger_seconds,
        starting=args.starting,
        max_lead_seconds=args.max_lead_seconds,
        state_partitions=args.state_partitions,
    )


def deliver(result: DataFrame, args: argparse.Namespace) -> None:
    """Print a result or write it to Parquet, depending on the :data:`RESULT` options."""
    if args.output is None:
        preview(result, args.rows)
    else:
        result.write.parquet(args.output)


def topic(spark: SparkSession, location: str) -> Topic:
    """Open a Kafka topic for ``kafka://servers/name``, or a file-based topic for any other location."""
    if not location.startswith("kafka://"):
        return FolderTopic(spark, location)
    url = urlsplit(location)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(f"expected kafka://SERVERS/TOPIC, got {location}")
    return KafkaTopic(
        spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query))
    )


def database(spark: SparkSession, location: str) -> Database | None:
    """Return the database for a JDBC URL, else None. Credentials come from env vars to keep them out of process listings."""
    if not location.startswith("jdbc:"):
        return None
    credentials = {
        "user": os.environ.get("FOOTFALL_DB_USER"),
        "password": os.environ.get("FOOTFALL_DB_PASSWORD"),
    }
    return Database(
        spark,
        location,
        {name: value for name, value in credentials.items() if value is not None},
    )


def open_report_store(spark: SparkSession, location: str) -> ReportStore:
    """Open the report store at a JDBC URL or folder path."""
    db = database(spark, location)
    return FolderReportStore(spark, location) if db is None else DatabaseReportStore(db)


def open_history_table(
    spark: SparkSession, args: argparse.Namespace, metric_name: str
) -> DatabaseHistory | FolderHistory:
    """Open a metric's history table at the JDBC URL or folder path given by ``--history``."""
    db = database(spark, args.history)
    if db is None:
        return FolderHistory(spark, f"{args.history}/{metric_name}")
    return DatabaseHistory(db, get_history_table_name(metric_name), site(args))


def open_serving_store(spark: SparkSession, location: str) -> ServingStore:
    """Open the serving store at a Redis URL or folder path."""
    if location.startswith(("redis://", "rediss://")):
        return RedisServingStore.from_url(location)
    return FolderServingStore(spark, location)

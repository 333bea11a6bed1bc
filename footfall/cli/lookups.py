"""CLI commands for read-only queries."""

import inspect
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.cli import options
from footfall.cli.options import CommandRegistry, optional, required
from footfall.functions.times import wall_clock_ms
from footfall.metrics import history, serving
from footfall.operators.reports import REPORT_NAMES
from footfall.plans import live
from footfall.queries.catalog import QUERIES
from footfall.sources.serving_stores import FolderServingStore
from footfall.streaming.metrics import metric_schema

COMMANDS = CommandRegistry()


@COMMANDS.add()
def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query_fn)}")


@COMMANDS.add(
    ("name", {"choices": list(QUERIES), "metavar": "NAME", "help": "see list-queries"}),
    required("--data", "the dataset folder"),
    *options.RESULT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a dataset."""
    options.deliver(QUERIES[args.name](spark, args.data), args)


@COMMANDS.add(
    options.REPORTS,
    required("--day", "the day, as yyyyMMdd"),
    optional("--names", "only these reports", nargs="+", choices=REPORT_NAMES),
    *options.RESULT,
)
def show_reports(spark: SparkSession, args: Namespace) -> None:
    """Show the stored reports for one day."""
    reports = options.open_report_store(spark, args.reports).read(args.day, args.names)
    options.deliver(
        reports.orderBy("report", "city", reports.amount.desc(), "cms_id", "ip"), args
    )


@COMMANDS.add(
    required("--history", "the history tables: a JDBC url or a folder"),
    optional(
        "--view",
        "what to show",
        choices=["page-views", "rankings", "online"],
        default="page-views",
    ),
    optional("--limit", "how many of the newest rows", type=int, default=20),
    options.TIME_ZONE,
    *options.RESULT,
)
def show_history(spark: SparkSession, args: Namespace) -> None:
    """Show the latest rows in a streaming metric's history table."""

    def read_history(output: live.MetricOutput) -> DataFrame:
        return options.open_history_table(spark, args, output.name).read(
            metric_schema(spark, output.metric), args.limit
        )

    if args.view == "page-views":
        latest_rows = history.get_latest_page_views(
            read_history(live.page_views()), args.limit
        )
    elif args.view == "rankings":
        latest_rows = history.get_ranking_history(
            read_history(live.hot_content()), limit=args.limit
        )
    else:
        latest_rows = history.get_online_trend(
            read_history(live.online_visitors()), args.limit
        )
    options.deliver(latest_rows, args)


@COMMANDS.add(
    required("--store", "folder of the serving store"),
    optional(
        "--view",
        "what to show",
        choices=["keys", "page-views", "rankings", "online"],
        default="keys",
    ),
    optional("--prefix", "only keys that start with this", default="realtime:"),
    options.TIME_ZONE,
    *options.RESULT,
)
def show_store(spark: SparkSession, args: Namespace) -> None:
    """Show the unexpired entries in a file-based serving store."""
    views = {
        "keys": serving.list_keys,
        "page-views": partial(serving.read_page_views, site=options.site(args)),
        "rankings": serving.top_members,
        "online": partial(serving.read_online_counts, site=options.site(args)),
    }
    entries = FolderServingStore(spark, args.store).read()
    options.deliver(
        views[args.view](
            entries.filter(entries.store_key.startswith(args.prefix)), wall_clock_ms()
        ),
        args,
    )

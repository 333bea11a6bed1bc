"""CLI commands for streaming jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from footfall import schemas
from footfall.cli import options
from footfall.cli.options import TOPIC_HELP, CommandRegistry, optional, required
from footfall.functions.times import wall_clock_ms
from footfall.metrics import counts, lateness, monitoring
from footfall.models.anomalies import AnomalyScores, NormalTraffic
from footfall.operators.cleaning import decode_visits
from footfall.plans import feeds, live
from footfall.sources.console import ConsolePreviewHistory, console_sink
from footfall.sources.day_tables import compact_day_partitions, read_detail
from footfall.sources.files import file_stream_reader, list_child_names
from footfall.sources.history_tables import FolderHistory, HistoryTable
from footfall.sources.ip_ranges import read_ip_ranges
from footfall.sources.serving_stores import FolderServingStore
from footfall.sources.text import read_lines
from footfall.sources.topics import FolderTopic
from footfall.streaming.lateness import start_lateness_audit
from footfall.workspace import materialize

COMMANDS = CommandRegistry()

_DEFAULT_OUTPUTS = ["page_views", "hot_content", "online_visitors", "active_visitors"]
_EXTRA_OUTPUTS = [
    "content_hits",
    "estimated_online",
    "online_spells",
    "burst_alerts",
    "region_activity",
    "anomalies",
]

_RAW = required("--raw", f"the raw topic: {TOPIC_HELP}")
_CLEANED = required("--cleaned", f"the cleaned topic: {TOPIC_HELP}")
_VISITS = required(
    "--visits", "a folder in which Parquet files of decoded visits arrive"
)
_METRIC_OPTIONS = (
    optional(
        "--outputs",
        f"the metrics; further ones are {', '.join(_EXTRA_OUTPUTS)}",
        nargs="+",
        metavar="NAME",
        choices=_DEFAULT_OUTPUTS + _EXTRA_OUTPUTS,
        default=_DEFAULT_OUTPUTS,
    ),
    optional("--store", "the serving store: a Redis url or a folder"),
    optional(
        "--history",
        "the history tables: a JDBC url or a folder (default: beside the checkpoints)",
    ),
    options.TOP,
    optional(
        "--burst-hits",
        "hits a minute that make a burst",
        type=int,
        default=monitoring.BurstAlerts.threshold,
    ),
    optional("--detail", "the detail table from which anomalies learn normal traffic"),
    *options.STREAM_RUN,
)


@COMMANDS.add(options.log_folders_option("--watch"), _RAW, *options.STREAM_RUN)
def collect_logs(spark: SparkSession, args: Namespace) -> None:
    """Stream lines from new log files into the raw topic, tagged by source."""
    raw_topic = options.topic(spark, args.raw)
    feeds.start_log_collection(
        spark, dict(args.watch), raw_topic, options.build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(_RAW, _CLEANED, options.IP_RANGES, *options.SITE, *options.STREAM_RUN)
def clean_stream(spark: SparkSession, args: Namespace) -> None:
    """Clean raw messages of any format and publish the valid visits as JSON."""
    raw_topic = options.topic(spark, args.raw)
    cleaned_topic = options.topic(spark, args.cleaned)
    ip_ranges = read_ip_ranges(spark, args.ip_ranges)
    feeds.start_cleaning(
        raw_topic,
        ip_ranges,
        cleaned_topic,
        options.build_stream_run(args),
        options.site(args),
    ).awaitTermination()


@COMMANDS.add(
    _CLEANED,
    optional("--ip-ranges", "address ranges, for region_activity"),
    options.TIME_ZONE,
    *_METRIC_OPTIONS,
)
def metrics(spark: SparkSession, args: Namespace) -> None:
    """Compute streaming metrics from the cleaned topic and write them to the serving store or history tables."""
    cleaned_topic = options.topic(spark, args.cleaned)
    outputs = _build_outputs(spark, args)
    sinks = _build_targets(spark, args, outputs)
    live.start_metrics(
        cleaned_topic,
        outputs,
        sinks,
        options.build_stream_run(args),
        options.site(args),
    ).wait()


@COMMANDS.add(_RAW, _CLEANED, options.IP_RANGES, *options.SITE, *_METRIC_OPTIONS)
def live_chain(spark: SparkSession, args: Namespace) -> None:
    """Run the full streaming pipeline: cleaning and downstream metrics."""
    outputs = _build_outputs(spark, args)
    live.start_pipeline(
        options.topic(spark, args.raw),
        read_ip_ranges(spark, args.ip_ranges),
        options.topic(spark, args.cleaned),
        outputs,
        _build_targets(spark, args, outputs),
        options.build_stream_run(args),
        options.site(args),
    ).wait()


@COMMANDS.add(
    required(
        "--messages",
        "a folder of cleaned messages, such as an archive of the cleaned topic",
    ),
    required("--store", "the serving store: a Redis url or a folder"),
    options.TOP,
    options.TIME_ZONE,
)
def recompute_metrics(spark: SparkSession, args: Namespace) -> None:
    """Recompute the serving metrics from stored messages to include late-arriving visits."""
    site = options.site(args)
    store = options.open_serving_store(spark, args.store)
    decoded = decode_visits(FolderTopic(spark, args.messages).read(), site)
    visits = materialize(
        decoded.select("time_ms", "cms_type", "cms_id", "ip"), "visits"
    )
    live.recompute_metrics(
        visits,
        live.build_serving_outputs(args.top),
        store,
        f"recomputed-{wall_clock_ms()}",
        site,
    )


@COMMANDS.add(
    _VISITS,
    required("--output", "folder of a table partitioned by gate: passed or failed"),
    optional("--check-type", "also require a known site section", action="store_true"),
    optional("--check-id", "also require an item id", action="store_true"),
    *options.STREAM_RUN,
)
def gate_visits(spark: SparkSession, args: Namespace) -> None:
    """Run data quality checks on decoded visits, partitioning by pass or fail and recording the failure reason."""
    visits = file_stream_reader(spark).schema(schemas.VISITS).parquet(args.visits)
    run = options.build_stream_run(args)
    feeds.start_quality_gate(
        visits, args.output, run, args.check_type, args.check_id
    ).awaitTermination()


@COMMANDS.add(
    _CLEANED,
    required("--detail", "the detail table"),
    options.TIME_ZONE,
    *options.STREAM_RUN,
)
def land_visits(spark: SparkSession, args: Namespace) -> None:
    """Append visits from the cleaned topic to a day-partitioned detail table."""
    run = options.build_stream_run(args)
    site = options.site(args)
    visits = decode_visits(
        run.subscribe("landing", options.topic(spark, args.cleaned)), site
    )
    feeds.start_landing(visits, args.detail, run, site).awaitTermination()


@COMMANDS.add(
    _CLEANED,
    required("--output", "folder of the findings"),
    options.TIME_ZONE,
    *options.STREAM_RUN,
)
def audit_lateness(spark: SparkSession, args: Namespace) -> None:
    """Record visits that exceed the allowed lateness."""
    run = options.build_stream_run(args)
    audit_table = FolderHistory(spark, args.output)
    visits = decode_visits(
        run.subscribe("lateness", options.topic(spark, args.cleaned)),
        options.site(args),
    )
    start_lateness_audit(
        "lateness", visits, lateness.late_visits, run, audit_table.append
    ).awaitTermination()


@COMMANDS.add(
    _VISITS, required("--output", "folder of the health table"), *options.STREAM_RUN
)
def watch_feed(spark: SparkSession, args: Namespace) -> None:
    """Track per-minute volume, delay and idle time for each topic partition, and quarantine future-dated visits."""
    visits = file_stream_reader(spark).schema(schemas.VISIT_EVENTS).parquet(args.visits)
    live.start_feed_health(
        visits, FolderHistory(spark, args.output), options.build_stream_run(args)
    ).wait()


@COMMANDS.add(
    required("--topic", TOPIC_HELP),
    required("--output", "folder of the archive"),
    *options.STREAM_RUN,
)
def archive_topic(spark: SparkSession, args: Namespace) -> None:
    """Archive a topic's messages to a folder and record the consumed offsets."""
    archive_table, offsets_table = (
        FolderHistory(spark, f"{args.output}/{name}")
        for name in ("messages", "positions")
    )
    source = options.topic(spark, args.topic)
    feeds.start_archiving(
        source, archive_table, offsets_table, options.build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(required("--topic", TOPIC_HELP), *options.STREAM_RUN)
def print_topic(spark: SparkSession, args: Namespace) -> None:
    """Print a preview of each micro-batch read from a topic."""
    run = options.build_stream_run(args)
    messages = run.subscribe("console", options.topic(spark, args.topic))
    run.start(spark, "console", console_sink(messages)).awaitTermination()


@COMMANDS.add(
    required("--input", "a CSV copy of the detail table"),
    _CLEANED,
    optional(
        "--restamp", "stamp every visit with the present time", action="store_true"
    ),
    options.TIME_ZONE,
)
def republish(spark: SparkSession, args: Namespace) -> None:
    """Backfill the cleaned topic from a CSV export of the detail table."""
    lines = read_lines(spark, args.input)
    cleaned_topic = options.topic(spark, args.cleaned)
    print(
        feeds.republish_export(
            lines, cleaned_topic, wall_clock_ms(), args.restamp, options.site(args)
        ),
        "messages sent",
    )


@COMMANDS.add(required("--store", "folder of the serving store"))
def compact_store(spark: SparkSession, args: Namespace) -> None:
    """Remove superseded and expired entries from a file-based serving store. Stop any streams writing to it first."""
    FolderServingStore(spark, args.store).compact()


@COMMANDS.add(
    optional("--detail", "folder of the detail table"),
    optional("--history", "folder of the history tables"),
)
def compact_tables(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files appended by streaming jobs. Stop those jobs first."""
    compacted_days = (
        0 if args.detail is None else compact_day_partitions(spark, args.detail)
    )
    for name in [] if args.history is None else list_child_names(spark, args.history):
        compacted_days += FolderHistory(spark, f"{args.history}/{name}").compact()
    print(compacted_days, "days compacted")


def _build_outputs(spark: SparkSession, args: Namespace) -> list[live.MetricOutput]:
    def require_option(option: str) -> str:
        if getattr(args, option) is None:
            raise ValueError(f"these outputs need --{option.replace('_', '-')}")
        return getattr(args, option)

    serving_outputs = {
        output.name: output for output in live.build_serving_outputs(args.top)
    }
    metric_factories = {
        "active_visitors": lambda: counts.ACTIVE_VISITORS,
        "content_hits": counts.ContentHits,
        "estimated_online": monitoring.EstimatedOnlineVisitors,
        "online_spells": monitoring.OnlineSessions,
        "burst_alerts": lambda: monitoring.BurstAlerts(args.burst_hits),
        "region_activity": lambda: monitoring.RegionActivity(
            read_ip_ranges(spark, require_option("ip_ranges"))
        ),
        "anomalies": lambda: AnomalyScores(
            NormalTraffic.learn(read_detail(spark, require_option("detail")))
        ),
    }
    return [
        serving_outputs.get(name) or live.MetricOutput(name, metric_factories[name]())
        for name in dict.fromkeys(args.outputs)
    ]


def _build_targets(
    spark: SparkSession, args: Namespace, outputs: list[live.MetricOutput]
) -> live.MetricSinks:
    store = (
        None if args.store is None else options.open_serving_store(spark, args.store)
    )
    history_tables: dict[str, HistoryTable] = {}
    for output in outputs:
        if args.history is not None:
            history_tables[output.name] = options.open_history_table(
                spark, args, output.name
            )
        elif store is None or output.to_entries is None:
            history_path = f"{args.checkpoints}/history/{output.name}"
            history_tables[output.name] = ConsolePreviewHistory(
                FolderHistory(spark, history_path), history_path
            )
    return live.MetricSinks(store, history_tables)

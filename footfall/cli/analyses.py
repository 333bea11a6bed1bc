"""Commands that run analyses or train models on the stored detail table."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from footfall import schemas
from footfall.analytics import audits, estimates, journeys, service, traffic, visitors
from footfall.cli import options
from footfall.cli.options import CommandRegistry, optional, required
from footfall.models.forecast import forecast_hourly_views
from footfall.models.recommendations import Recommender
from footfall.models.robots import score_robots
from footfall.models.segments import segment_visitors
from footfall.operators import reports
from footfall.plans.derived_tables import read_region_summaries
from footfall.settings import DEFAULT_SITE, Site
from footfall.sources.day_tables import read_day_partitions
from footfall.sources.ip_ranges import read_ip_ranges

COMMANDS = CommandRegistry()

# Analyses whose only input is the detail table.
ANALYSES = {
    "site-summary": traffic.site_summary,
    "regions": traffic.region_distribution,
    "bandwidth": traffic.peak_bandwidth,
    "unusual-hours": traffic.hourly_anomalies,
    "leaderboard": reports.video_leaderboard,
    "rank-changes": reports.video_rank_changes,
    "estimated-visitors": estimates.daily_content_visitors,
    "response-sizes": estimates.response_size_quantiles,
    "heavy-urls": estimates.heavy_urls,
    "sessions": visitors.sessions,
    "retention": visitors.retention,
    "weekly-visitors": visitors.rolling_visitors,
    "funnel": visitors.learning_funnel,
    "segments": segment_visitors,
    "transitions": journeys.transitions,
    "co-visits": journeys.co_visits,
    "importance": journeys.importance,
    "tracks": journeys.tracks,
}

_ANALYSIS_OPTIONS = (*options.DETAIL_SOURCE, *options.RESULT)


@COMMANDS.add(
    (
        "name",
        {"choices": list(ANALYSES), "metavar": "NAME", "help": "one of %(choices)s"},
    ),
    *_ANALYSIS_OPTIONS,
)
def analyse(spark: SparkSession, args: Namespace) -> None:
    """Run a traffic, visitor or user journey analysis on the detail table."""
    options.deliver(ANALYSES[args.name](options.detail(spark, args)), args)


@COMMANDS.add(options.IP_RANGES, *_ANALYSIS_OPTIONS)
def providers(spark: SparkSession, args: Namespace) -> None:
    """Aggregate daily traffic by country and network provider."""
    options.deliver(
        traffic.provider_traffic(
            options.detail(spark, args), read_ip_ranges(spark, args.ip_ranges)
        ),
        args,
    )


@COMMANDS.add(
    optional("--domain", "the site's own domain", default=DEFAULT_SITE.domain),
    *_ANALYSIS_OPTIONS,
)
def referrers(spark: SparkSession, args: Namespace) -> None:
    """Aggregate daily traffic by referrer host."""
    options.deliver(
        traffic.referrer_hosts(options.detail(spark, args), Site(domain=args.domain)),
        args,
    )


@COMMANDS.add(required("--sketches", "the output of sketch-regions"), *options.RESULT)
def weekly_regions(spark: SparkSession, args: Namespace) -> None:
    """Estimate each region's seven-day visitors from the stored daily sketches."""
    options.deliver(
        estimates.estimate_rolling_region_visitors(
            read_region_summaries(spark, args.sketches)
        ),
        args,
    )


@COMMANDS.add(
    options.REQUESTS,
    optional("--days", "only these days, as yyyyMMdd", nargs="+"),
    *options.RESULT,
)
def service_health(spark: SparkSession, args: Namespace) -> None:
    """Show errors and response times per hour, for each endpoint and each backend server."""
    options.deliver(
        service.service_health(
            read_day_partitions(spark, args.requests, schemas.REQUESTS, args.days)
        ),
        args,
    )


@COMMANDS.add(options.REPORTS, *_ANALYSIS_OPTIONS)
def audit_reports(spark: SparkSession, args: Namespace) -> None:
    """Check the stored reports for days with missing, duplicate or stale rows."""
    stored = options.open_report_store(spark, args.reports).read()
    if args.days is not None:
        stored = stored.filter(stored.log_day.isin(args.days))
    options.deliver(
        audits.detect_report_drift(stored, options.detail(spark, args)).orderBy(
            "log_day", "report"
        ),
        args,
    )


@COMMANDS.add(
    required("--labels", "a Parquet table of ip and is_robot"), *_ANALYSIS_OPTIONS
)
def find_robots(spark: SparkSession, args: Namespace) -> None:
    """Score each visitor's bot probability using a model trained on labelled IP addresses."""
    labels = spark.read.schema(schemas.VISITOR_LABELS).parquet(args.labels)
    scores = score_robots(options.detail(spark, args), labels)
    print("area under the ROC curve on held-out addresses:", scores.test_auc)
    options.deliver(scores.visitors, args)


@COMMANDS.add(
    optional("--items", "how many to recommend to each visitor", type=int, default=5),
    optional(
        "--proposals",
        "how many candidates each item that was used proposes",
        type=int,
        default=50,
    ),
    *_ANALYSIS_OPTIONS,
)
def recommend(spark: SparkSession, args: Namespace) -> None:
    """Recommend unseen items to every visitor."""
    options.deliver(
        Recommender.fit(options.detail(spark, args), args.proposals).recommend(
            args.items
        ),
        args,
    )


@COMMANDS.add(
    required(
        "--start",
        "the first hour to forecast, as local yyyy-MM-dd HH:00",
        type=datetime.fromisoformat,
    ),
    optional("--hours", "how many hours to forecast", type=int, default=168),
    *_ANALYSIS_OPTIONS,
)
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast the hourly page views of each content type."""
    predictions = forecast_hourly_views(
        options.detail(spark, args), args.start, args.hours
    ).hours
    options.deliver(predictions.orderBy("hour_start", "cms_type"), args)

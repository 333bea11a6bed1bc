"""Jobs that compute streaming metrics and write them to the serving store or history tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from footfall import schemas
from footfall.metrics import serving
from footfall.metrics.counts import (
    ACTIVE_VISITORS,
    CountMetric,
    HotContent,
    OnlineVisitors,
    PageViews,
    SharedCounts,
)
from footfall.metrics.monitoring import FeedHealth, with_idle_minutes
from footfall.metrics.windows import WindowMetric
from footfall.operators.cleaning import decode_visits
from footfall.operators.quality import has_time, is_ahead
from footfall.plans.feeds import start_cleaning
from footfall.settings import DEFAULT_SITE, Site
from footfall.sources import appends
from footfall.sources.history_tables import FolderHistory, HistoryTable
from footfall.sources.serving_stores import ServingStore
from footfall.sources.topics import EARLIEST, Topic
from footfall.streaming.metrics import start_metric, start_window_aggregation
from footfall.streaming.runs import Mode, Running, StreamGroup, StreamRun
from footfall.workspace import materialize


@dataclass(frozen=True)
class MetricOutput:
    """A streaming metric and the name used for its checkpoint and history table.

    Attributes:
        to_entries: Converts the metric's rows to serving store entries. ``None`` if the metric is not served.
    """

    name: str
    metric: WindowMetric
    to_entries: Callable[[DataFrame, Site], DataFrame] | None = None


def page_views(sizes: tuple[int, ...] = (1, 5)) -> MetricOutput:
    """Build the output for page views and unique visitors per item, with window ``sizes`` in minutes."""
    return MetricOutput("page_views", PageViews(sizes), serving.page_view_entries)


def hot_content(n: int = 10) -> MetricOutput:
    """Build the output for the top ``n`` items in a five-minute window that slides every minute."""
    return MetricOutput("hot_content", HotContent(n=n), serving.ranking_entries)


def online_visitors() -> MetricOutput:
    """Build the output for unique visitors in a five-minute window that slides every minute."""
    return MetricOutput("online_visitors", OnlineVisitors(), serving.online_entries)


def active_visitors() -> MetricOutput:
    """Build the output for unique visitors per minute. It is reported but not written to the serving store."""
    return MetricOutput("active_visitors", ACTIVE_VISITORS)


def build_serving_outputs(n: int = 10) -> list[MetricOutput]:
    """Build the three metric outputs used by dashboards."""
    return [page_views(), hot_content(n), online_visitors()]


@dataclass(frozen=True)
class MetricSinks:
    """Sinks for closed windows: a serving store, history tables keyed by output name, or both."""

    store: ServingStore | None = None
    history: Mapping[str, HistoryTable] = field(default_factory=dict)

    def check(self, output: MetricOutput) -> None:
        """Raise ``ValueError`` if the output has no sink."""
        if output.name not in self.history and (
            self.store is None or output.to_entries is None
        ):
            raise ValueError(
                f"{output.name} has no target: give it a history table or, if it is served, a store"
            )

    def write(
        self,
        outputs: Sequence[MetricOutput],
        windows: DataFrame,
        write_id: str,
        site: Site = DEFAULT_SITE,
    ) -> None:
        """Finalize closed windows per output, write all serving entries in one upsert and append to history tables."""
        results = [(output, output.metric.finish(windows)) for output in outputs]
        entries = [
            output.to_entries(df, site)
            for output, df in results
            if output.to_entries is not None
        ]
        if self.store is not None and entries:
            self.store.upsert(reduce(DataFrame.unionByName, entries), write_id)
        for output, df in results:
            if output.name in self.history:
                self.history[output.name].append(df, write_id)


def start_metrics(
    cleaned: Topic,
    outputs: Sequence[MetricOutput],
    targets: MetricSinks,
    run: StreamRun,
    site: Site = DEFAULT_SITE,
) -> StreamGroup:
    """Compute metrics from the cleaned topic.

    All count metrics share one query, so each message is decoded only once for all of them. Its checkpoint
    is named after its outputs. Every other metric runs as a separate query. To add an output to a running job
    without affecting that checkpoint, start it with a separate call.
    """

    def start_query(group: Sequence[MetricOutput]) -> Running:
        name = "-".join(sorted(output.name for output in group))
        metric = (
            group[0].metric
            if len(group) == 1
            else SharedCounts(tuple(output.metric for output in group))
        )
        visits = decode_visits(run.subscribe(name, cleaned), site)
        return start_window_aggregation(
            name, visits, metric, run, partial(targets.write, group, site=site)
        )

    for output in outputs:
        targets.check(output)
    count_outputs = [
        output for output in outputs if isinstance(output.metric, CountMetric)
    ]
    standalone_groups = [
        [output] for output in outputs if not isinstance(output.metric, CountMetric)
    ]
    return StreamGroup(
        *(
            partial(start_query, group)
            for group in [count_outputs, *standalone_groups]
            if group
        )
    )


def start_pipeline(
    raw: Topic,
    ip_ranges: DataFrame,
    cleaned: Topic,
    outputs: Sequence[MetricOutput],
    targets: MetricSinks,
    run: StreamRun,
    site: Site = DEFAULT_SITE,
) -> StreamGroup:
    """Start the full streaming pipeline: clean the raw topic, then compute metrics from the cleaned topic.

    In live mode, all stages run concurrently. In other modes, the metric queries stop at the end of the available
    data, so they start after cleaning finishes, and ``run.starting`` applies only to the raw topic.
    """
    start_cleaning_query = partial(start_cleaning, raw, ip_ranges, cleaned, run, site)
    if run.mode is Mode.LIVE:
        return StreamGroup(
            start_cleaning_query,
            partial(start_metrics, cleaned, outputs, targets, run, site),
        )
    StreamGroup(start_cleaning_query).wait()
    return start_metrics(
        cleaned, outputs, targets, replace(run, starting=EARLIEST), site
    )


def start_feed_health(
    visits: DataFrame, health_table: FolderHistory, run: StreamRun
) -> StreamGroup:
    """Append volume, lag and idle time per topic partition and arrival minute to ``health_table``.

    Visits that lag by more than ``run.disorder_seconds`` count as delayed. Visits future-dated by more than
    ``run.max_lead_seconds`` count as ahead and are quarantined unchanged in the ``set_aside`` table ``feed_health``.
    """
    spark = visits.sparkSession

    def append_health_metrics(minute_metrics: DataFrame, write_id: str) -> None:
        health_table.append(
            with_idle_minutes(minute_metrics, health_table.read(schemas.FEED_HEALTH)),
            write_id,
        )

    def quarantine_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            run.set_aside(spark, "feed_health").append(
                batch, appends.write_id(batch, batch_id)
            )

    metric = FeedHealth(run.max_lead_seconds, max_lag_seconds=run.disorder_seconds)
    future_visits = visits.filter(has_time() & is_ahead(run.max_lead_seconds))
    return StreamGroup(
        partial(
            start_metric, "feed_health", visits, metric, run, append_health_metrics
        ),
        partial(
            run.start,
            spark,
            "feed_ahead",
            future_visits.writeStream.foreachBatch(quarantine_batch),
        ),
    )


def recompute_metrics(
    visits: DataFrame,
    outputs: Sequence[MetricOutput],
    store: ServingStore,
    write_id: str,
    site: Site = DEFAULT_SITE,
) -> None:
    """Recompute count metrics from a table of visits and upsert them into the store to account for late data.

    ``visits`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    windows = materialize(
        SharedCounts(tuple(output.metric for output in outputs)).over(visits), "counts"
    )
    MetricSinks(store).write(outputs, windows, write_id, site)

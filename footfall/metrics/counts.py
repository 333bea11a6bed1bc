"""Real-time dashboard metrics: page views, hot content and online visitors.

Each metric counts hits per window, grouped by item, visitor or both. Any number of them can therefore share a
single topic read, shuffle and state store; see :class:`SharedCounts`.
"""

from abc import abstractmethod
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from footfall.functions.measures import visitor
from footfall.functions.times import MINUTE_MS
from footfall.metrics.windows import (
    WINDOW_COLUMNS,
    WindowMetric,
    group_by_window,
    add_minutes,
    period_start,
    total_hits,
    window_starts,
    with_windows,
)
from footfall.operators.quality import is_content, is_identified
from footfall.operators.ranking import top_n_per_group

_ITEM = ("cms_type", "cms_id")

# In batch mode, sliding windows are aggregated in time slices that each span this many window lengths.
_SLICE_WINDOWS = 12


@dataclass(frozen=True)
class CountSpec:
    """Specification for counting ``hits`` in windows of length ``minutes`` that start every ``slide`` minutes.

    Attributes:
        per_item: Group by content item. Otherwise count across all pages, including only requests that have an
            IP address.
        with_visitors: Also compute the exact distinct count of ``visitors``.
    """

    minutes: int
    slide: int
    per_item: bool
    with_visitors: bool

    @property
    def label(self) -> str:
        """Identifier for this spec's rows in shared state. Kept short because it is stored in every state row."""
        return f"{self.minutes}/{self.slide}{'i' * self.per_item}{'v' * self.with_visitors}"

    def counts_visit(self) -> Column:
        """Return a predicate that selects the visits to count."""
        return is_content() if self.per_item else is_identified()

    def subject(self) -> list[Column]:
        """Return the grouping columns, excluding the window bounds. Unused columns are null."""
        return [
            lit(self.label).alias("tally"),
            (col("cms_type") if self.per_item else lit(None).cast("string")).alias(
                "cms_type"
            ),
            (col("cms_id") if self.per_item else lit(None).cast("long")).alias(
                "cms_id"
            ),
            (visitor() if self.with_visitors else lit(None).cast("string")).alias(
                "visitor"
            ),
        ]

    def keys(self) -> list[Column]:
        """Return one grouping key per candidate window, null where the visit is not counted."""
        group_columns = self.subject()

        def build_key(start: Column) -> Column:
            bounds = [
                start.alias("window_start"),
                add_minutes(start, self.minutes).alias("window_end"),
            ]
            return when(
                self.counts_visit() & start.isNotNull(), struct(*bounds, *group_columns)
            )

        return [build_key(start) for start in window_starts(self.minutes, self.slide)]


class CountMetric(WindowMetric):
    """Base class for metrics derived from one or more count specs."""

    @property
    @abstractmethod
    def tallies(self) -> tuple[CountSpec, ...]:
        """The count specs this metric requires."""

    @property
    def keys(self) -> tuple[str, ...]:
        needs_item = any(spec.per_item for spec in self.tallies)
        needs_ip = any(spec.with_visitors or not spec.per_item for spec in self.tallies)
        return _ITEM * needs_item + ("ip",) * needs_ip

    def accumulate(self, visits: DataFrame) -> DataFrame:
        keys = array(
            *(key for spec in dict.fromkeys(self.tallies) for key in spec.keys())
        )
        keyed = visits.select(
            "hits", *["event_time"] * visits.isStreaming, inline(keys)
        ).filter(isnotnull("tally"))
        return group_by_window(keyed, "tally", *_ITEM, "visitor").agg(total_hits())

    def condense(self, closed_windows: DataFrame) -> DataFrame:
        keys = [*WINDOW_COLUMNS, "tally", *_ITEM]
        if not any(spec.with_visitors for spec in self.tallies):
            return closed_windows.select(*keys, "hits")
        return closed_windows.groupBy(*keys).agg(
            total_hits(), count("visitor").alias("visitors")
        )

    def own_rows(self, closed_windows: DataFrame) -> DataFrame:
        """Filter the output of :meth:`condense` to this metric's count specs."""
        return closed_windows.filter(
            col("tally").isin(*(spec.label for spec in self.tallies))
        )

    def newest(self, visits: DataFrame, num_window_ends: int) -> DataFrame:
        """Compute all rows for at least the latest ``num_window_ends`` window ends in a batch, skipping older windows.

        The first scan finds the periods that contain visits and shuffles very little data. The second scan then
        filters out visits too old to fall in the requested windows before aggregating.
        """
        finest_spec = min(self.tallies, key=lambda spec: spec.slide)
        eligible_visits = self.prepare(visits).filter(finest_spec.counts_visit())
        periods = eligible_visits.select(
            period_start(finest_spec.slide).alias("period")
        ).distinct()
        num_periods, first_ms = (
            periods.orderBy(desc("period"))
            .limit(num_window_ends)
            .agg(count("*"), F.min("period"))
            .first()
        )
        cutoff_ms = first_ms if 0 < num_periods == num_window_ends else 0
        recent_visits = visits.filter(
            col("time_ms") >= cutoff_ms - self.minutes * MINUTE_MS
        )
        return self.over(recent_visits).filter(col("window_end") > cutoff_ms)


@dataclass(frozen=True)
class PageViews(CountMetric):
    """``pv`` (hits) and ``uv`` (exact unique visitors) per item, in tumbling windows of ``sizes`` minutes.

    Distinct counts are not additive across windows, so each window size is computed directly from the visits.
    """

    sizes: tuple[int, ...] = (1, 5)

    @property
    def minutes(self) -> int:
        return max(self.sizes)

    @property
    def tallies(self) -> tuple[CountSpec, ...]:
        return tuple(
            CountSpec(size, size, per_item=True, with_visitors=True)
            for size in self.sizes
        )

    def finish(self, closed_windows: DataFrame) -> DataFrame:
        counts = self.own_rows(closed_windows)
        return counts.select(
            *WINDOW_COLUMNS,
            *_ITEM,
            col("hits").alias("pv"),
            col("visitors").alias("uv"),
        )


@dataclass(frozen=True)
class ContentHits(CountMetric):
    """``access_count`` per item over the last ``minutes``, computed every ``slide`` minutes."""

    minutes: int = 5
    slide: int = 1

    @property
    def tallies(self) -> tuple[CountSpec, ...]:
        return (
            CountSpec(self.minutes, self.slide, per_item=True, with_visitors=False),
        )

    def finish(self, closed_windows: DataFrame) -> DataFrame:
        return self.own_rows(closed_windows).select(
            *WINDOW_COLUMNS, *_ITEM, col("hits").alias("access_count")
        )


@dataclass(frozen=True)
class HotContent(ContentHits):
    """Top ``n`` items by hits per window, across all content types. Ties are broken by type, then ID."""

    n: int = 10

    def finish(self, closed_windows: DataFrame) -> DataFrame:
        order_by = [desc("access_count"), *_ITEM]
        return top_n_per_group(
            super().finish(closed_windows), ["window_end"], order_by, self.n, "rank_num"
        )


@dataclass(frozen=True)
class OnlineVisitors(CountMetric):
    """``online_count``: the exact number of unique visitors seen on any page in the last ``minutes``."""

    minutes: int = 5
    slide: int = 1

    @property
    def tallies(self) -> tuple[CountSpec, ...]:
        return (
            CountSpec(self.minutes, self.slide, per_item=False, with_visitors=True),
        )

    def finish(self, closed_windows: DataFrame) -> DataFrame:
        return self.own_rows(closed_windows).select(
            *WINDOW_COLUMNS, col("visitors").alias("online_count")
        )


ACTIVE_VISITORS = OnlineVisitors(minutes=1)


@dataclass(frozen=True)
class SharedCounts(CountMetric):
    """A single aggregation shared by several metrics. Each metric's ``finish`` selects its own rows."""

    metrics: tuple[CountMetric, ...]

    @property
    def minutes(self) -> int:
        return max(metric.minutes for metric in self.metrics)

    @property
    def tallies(self) -> tuple[CountSpec, ...]:
        return tuple(spec for metric in self.metrics for spec in metric.tallies)

    def over(self, visits: DataFrame) -> DataFrame:
        """Return the rolled-up counts for all specs. ``visits`` is scanned once per spec, so materialize it first.

        Unlike a topic, a table is cheap to rescan, and aggregating each spec separately shuffles only its own keys.
        """
        spec_counts = [
            _SingleCountMetric(spec).over(visits)
            for spec in dict.fromkeys(self.tallies)
        ]
        counts = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), spec_counts
        )
        return (
            counts.fillna({"visitors": 0}) if "visitors" in counts.columns else counts
        )


@dataclass(frozen=True)
class _SingleCountMetric(CountMetric):
    """Rolled-up counts for a single count spec."""

    tally: CountSpec

    @property
    def tallies(self) -> tuple[CountSpec, ...]:
        return (self.tally,)

    def over(self, visits: DataFrame) -> DataFrame:
        eligible_visits = self.prepare(visits).filter(self.tally.counts_visit())
        if self.tally.slide >= self.tally.minutes:
            return self.condense(self.accumulate(eligible_visits))
        return self.condense(self._accumulate_by_slice(self.reduce(eligible_visits)))

    def _accumulate_by_slice(self, minute_counts: DataFrame) -> DataFrame:
        """Aggregate like :meth:`accumulate`, but explode rows into windows after the shuffle rather than before.

        Each task receives an item's or visitor's rows for the windows that start in one time slice. That is at most
        one row per minute, regardless of traffic.
        """
        spec = self.tally
        window_ms = self.tally.minutes * MINUTE_MS

        def get_slice_id(time_ms: Column) -> Column:
            return call_function("div", time_ms, lit(_SLICE_WINDOWS * window_ms))

        slice_ids = sequence(
            get_slice_id(col("time_ms") - window_ms + MINUTE_MS),
            get_slice_id(col("time_ms")),
        )
        sliced = minute_counts.select(
            "time_ms", "hits", *spec.subject(), explode(slice_ids).alias("slice")
        )
        # An explicit partition count stops AQE from coalescing small partitions just before the explode expands them.
        num_partitions = int(
            minute_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = sliced.repartition(
            num_partitions,
            "slice",
            *_ITEM * spec.per_item,
            *["visitor"] * spec.with_visitors,
        )
        windowed = with_windows(repartitioned, spec.minutes, spec.slide)
        windows_in_slice = windowed.filter(
            get_slice_id(col("window_start")) == col("slice")
        )
        return group_by_window(
            windows_in_slice, "slice", "tally", *_ITEM, "visitor"
        ).agg(total_hits())

"""Event-time window helpers and the base class for window metrics.

Windows are half-open and epoch-aligned, and empty windows produce no rows. Bounds are epoch milliseconds computed
with integer arithmetic, so they also work for times far outside the supported timestamp range.

Each metric has one windowed aggregation. In streaming mode this is the only stateful operator, and it emits all rows
of a window together when the window closes. Later stages process closed windows as batch data, so they can rank,
join and count distinct values, which a streaming aggregation cannot. Batch inputs and backlogs are pre-aggregated
per minute, and only those aggregates are exploded into overlapping windows.

Exact visitor counts keep one small state row per visitor rather than one set per window, so the state for a hot
item, or for the whole site, is distributed across all partitions.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    pmod,
    timestamp_millis,
    try_add,
    when,
)

from footfall.functions.times import MINUTE_MS
from footfall.operators.quality import has_time

WINDOW_COLUMNS = ("window_start", "window_end")

_MAX_TIME_MS = 2**63 - 1


def period_start(minutes: int = 1) -> Column:
    """Round ``time_ms`` down to a multiple of ``minutes``."""
    return col("time_ms") - pmod("time_ms", lit(minutes * MINUTE_MS))


def add_minutes(time_ms: Column, minutes: int | Column) -> Column:
    """Add ``minutes`` to ``time_ms``, returning the maximum long value on overflow."""
    return coalesce(try_add(time_ms, lit(MINUTE_MS) * minutes), lit(_MAX_TIME_MS))


def window_starts(minutes: int, slide: int) -> list[Column]:
    """Return the start of each candidate window, null where the window does not contain ``time_ms``.

    Windows are ``minutes`` long and start every ``slide`` minutes.
    """
    starts = [
        period_start(slide) - i * slide * MINUTE_MS
        for i in range(math.ceil(minutes / slide))
    ]
    return [
        *starts[:-1],
        when(col("time_ms") - starts[-1] < minutes * MINUTE_MS, starts[-1]),
    ]


def with_windows(
    visits: DataFrame, minutes: int, slide: int | None = None
) -> DataFrame:
    """Explode each visit into one row per window, adding the bounds. Windows are tumbling unless ``slide`` is set."""
    windowed = visits.withColumn(
        "window_start", explode(array(*window_starts(minutes, slide or minutes)))
    )
    window_end = add_minutes(col("window_start"), minutes)
    return windowed.filter(isnotnull("window_start")).withColumn(
        "window_end", window_end
    )


def group_by_window(windowed: DataFrame, *keys: str) -> GroupedData:
    """Group by window bounds and ``keys``. In streaming mode, a window closes when the watermark reaches its end."""
    if not windowed.isStreaming:
        return windowed.groupBy(*WINDOW_COLUMNS, *keys)
    # Propagate the watermark by copying the event-time column's metadata, as Spark's built-in ``window`` does.
    closes_at = timestamp_millis("window_end").alias(
        "closes_at", metadata=windowed.schema["event_time"].metadata
    )
    return (
        windowed.select("*", closes_at)
        .drop("event_time")
        .groupBy("closes_at", *WINDOW_COLUMNS, *keys)
    )


def total_hits() -> Column:
    """Sum ``hits`` to count visits, since a pre-aggregated row can represent more than one."""
    return F.sum("hits").alias("hits")


def window_size_label() -> Column:
    """Format the duration from ``window_start`` to ``window_end`` as a label such as ``5m``."""
    return concat(
        ceil((col("window_end") - col("window_start")) / MINUTE_MS).cast("string"),
        lit("m"),
    )


class WindowMetric(ABC):
    """Base class for metrics whose rows are final at most ``minutes`` after the last visit they include."""

    minutes: int

    @property
    @abstractmethod
    def keys(self) -> tuple[str, ...]:
        """The grouping columns for per-minute pre-aggregation."""

    def measures(self) -> list[Column]:
        """Return the pre-aggregation expressions, aliased to match the column names of a single visit."""
        return [F.min(period_start()).alias("time_ms"), total_hits()]

    def prepare(self, visits: DataFrame) -> DataFrame:
        """Filter to visits that have an event time and set ``hits`` to 1."""
        return visits.filter(has_time()).withColumn("hits", lit(1))

    def reduce(self, prepared: DataFrame, *extra_keys: Column) -> DataFrame:
        """Pre-aggregate prepared visits by minute. Results from separate batches can be accumulated together."""
        by_minute = prepared.groupBy(
            period_start().alias("minute"), *self.keys, *extra_keys
        )
        return by_minute.agg(*self.measures()).drop("minute")

    @abstractmethod
    def accumulate(self, visits: DataFrame) -> DataFrame:
        """Aggregate prepared or pre-aggregated visits by window. The result includes :data:`WINDOW_COLUMNS`."""

    def condense(self, closed_windows: DataFrame) -> DataFrame:
        """Roll up the aggregated rows of closed windows in a single pass. Streaming queries cache the result."""
        return closed_windows

    def finish(self, closed_windows: DataFrame) -> DataFrame:
        """Convert the rolled-up rows of closed windows into the metric's output rows."""
        return closed_windows

    def over(self, visits: DataFrame) -> DataFrame:
        """Compute the metric over a batch of visits. For streaming, see :mod:`footfall.streaming.metrics`."""
        return self.finish(
            self.condense(self.accumulate(self.reduce(self.prepare(visits))))
        )

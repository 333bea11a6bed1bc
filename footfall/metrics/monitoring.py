"""Real-time monitoring metrics: audience size, regional activity, traffic bursts, sessions and feed health."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    hll_sketch_estimate,
    isnotnull,
    lag,
    lit,
    session_window,
    unix_millis,
    when,
)

from footfall.functions.measures import total_traffic, visitor_sketch
from footfall.functions.times import MINUTE_MS, SECOND_MS
from footfall.metrics.windows import (
    WINDOW_COLUMNS,
    WindowMetric,
    group_by_window,
    add_minutes,
    total_hits,
    with_windows,
)
from footfall.operators.quality import has_time, is_ahead, is_identified
from footfall.operators.regions import with_city
from footfall.operators.salting import with_group_totals


@dataclass(frozen=True)
class EstimatedOnlineVisitors(WindowMetric):
    """Approximate unique visitors in the last ``minutes``, using one fixed-size HyperLogLog sketch per window."""

    minutes: int = 5
    slide: int = 1
    keys = ("ip",)

    def accumulate(self, visits: DataFrame) -> DataFrame:
        windowed = with_windows(
            visits.filter(is_identified()), self.minutes, self.slide
        )
        return group_by_window(windowed).agg(total_hits(), visitor_sketch())

    def finish(self, closed_windows: DataFrame) -> DataFrame:
        return closed_windows.select(
            *WINDOW_COLUMNS,
            "hits",
            hll_sketch_estimate("visitors").alias("approx_online"),
        )


class _VisitorTrafficMetric(WindowMetric):
    """Base class for metrics derived from hits and bytes per IP address."""

    keys = ("ip",)

    def measures(self) -> list[Column]:
        return [*super().measures(), total_traffic().alias("traffic")]


@dataclass(frozen=True)
class RegionActivity(_VisitorTrafficMetric):
    """Hits, exact unique visitors and bytes per region. Regions are recomputed by a lookup in ``ip_ranges``."""

    ip_ranges: DataFrame
    minutes: int = 5

    def accumulate(self, visits: DataFrame) -> DataFrame:
        geolocated = with_city(visits.filter(is_identified()), self.ip_ranges)
        return group_by_window(
            with_windows(geolocated, self.minutes), "city", "ip"
        ).agg(total_hits(), total_traffic())

    def condense(self, closed_windows: DataFrame) -> DataFrame:
        by_region = closed_windows.groupBy(*WINDOW_COLUMNS, "city")
        return by_region.agg(
            F.sum("hits").alias("pv"),
            count("*").alias("uv"),
            F.sum("traffics").alias("traffics"),
        )


@dataclass(frozen=True)
class BurstAlerts(_VisitorTrafficMetric):
    """IP addresses with at least ``threshold`` hits in a window, with the site-wide total in ``site_hits``."""

    threshold: int = 20
    minutes: int = 1

    def accumulate(self, visits: DataFrame) -> DataFrame:
        windowed = with_windows(visits.filter(is_identified()), self.minutes)
        return group_by_window(windowed, "ip").agg(total_hits(), total_traffic())

    def condense(self, closed_windows: DataFrame) -> DataFrame:
        """Roll up IP addresses below the threshold into one row per window with a null ``ip``."""
        flagged_ip = when(col("hits") >= self.threshold, col("ip")).alias("ip")
        return closed_windows.groupBy(*WINDOW_COLUMNS, flagged_ip).agg(
            total_hits(), F.sum("traffics").alias("traffics")
        )

    def finish(self, closed_windows: DataFrame) -> DataFrame:
        totals = with_group_totals(
            closed_windows,
            ["window_start"],
            F.sum("hits").alias("site_hits"),
            spread_by="ip",
        )
        return totals.filter(isnotnull("ip")).select(
            *WINDOW_COLUMNS, "ip", "hits", "traffics", "site_hits"
        )


@dataclass(frozen=True)
class OnlineSessions(WindowMetric):
    """Sessions per visitor. A session ends ``minutes`` after a request unless another occurs by then."""

    minutes: int = 5
    keys = ("ip",)

    def measures(self) -> list[Column]:
        """Keep only each minute's first and last event time, since a gap within a minute cannot end a session."""
        time_bounds = [
            F.min("time_ms").alias("time_ms"),
            F.max("time_ms").alias("last_ms"),
        ]
        return [*time_bounds, total_hits(), total_traffic().alias("traffic")]

    def accumulate(self, visits: DataFrame) -> DataFrame:
        visits = visits.filter(is_identified())
        if visits.isStreaming:
            sessions = visits.groupBy(
                "ip", session_window("event_time", f"{self.minutes} minutes")
            )
            bounds = {
                f"window_{bound}": unix_millis(f"session_window.{bound}")
                for bound in ("start", "end")
            }
            return (
                sessions.agg(total_hits(), total_traffic())
                .withColumns(bounds)
                .drop("session_window")
            )
        ip_window = Window.partitionBy("ip").orderBy("time_ms", "last_ms")
        gap_ms = col("time_ms") - F.max("last_ms").over(
            ip_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        start_ms = when(gap_ms <= self.minutes * MINUTE_MS, None).otherwise(
            col("time_ms")
        )
        sessionized = visits.withColumn("opening", start_ms).withColumn(
            "window_start", F.max("opening").over(ip_window)
        )
        end_ms = add_minutes(F.max("last_ms"), self.minutes).alias("window_end")
        return sessionized.groupBy("ip", "window_start").agg(
            end_ms, total_hits(), total_traffic()
        )

    def finish(self, closed_windows: DataFrame) -> DataFrame:
        return closed_windows.select("ip", *WINDOW_COLUMNS, "hits", "traffics").toDF(
            "ip", "start_ms", "end_ms", "hits", "traffics"
        )


@dataclass(frozen=True)
class FeedHealth(WindowMetric):
    """Message counts, timestamp quality and ingestion lag per topic partition and arrival minute.

    Windows use only the broker timestamp, so event times in the payload cannot stall or close them.
    """

    max_lead_seconds: int
    max_lag_seconds: int
    minutes = 1
    keys = ("partition_no", "kind")

    def prepare(self, visits: DataFrame) -> DataFrame:
        arrival_ms = unix_millis("arrived_at")
        lag_ms = when(
            has_time() & ~is_ahead(self.max_lead_seconds), arrival_ms - col("time_ms")
        )
        kind = (
            when(~has_time(), "undated")
            .when(lag_ms.isNull(), "ahead")
            .when(lag_ms > self.max_lag_seconds * SECOND_MS, "delayed")
            .otherwise("prompt")
        )
        return visits.withColumns(
            {"kind": kind, "lag_ms": lag_ms, "time_ms": arrival_ms, "hits": lit(1)}
        )

    def measures(self) -> list[Column]:
        return [*super().measures(), F.max("lag_ms").alias("lag_ms")]

    def accumulate(self, visits: DataFrame) -> DataFrame:
        def count_messages(*kinds: str) -> Column:
            return F.sum(when(col("kind").isin(*kinds), col("hits")).otherwise(0))

        return group_by_window(with_windows(visits, self.minutes), "partition_no").agg(
            F.sum("hits").alias("messages"),
            count_messages("undated").alias("undated"),
            count_messages("ahead").alias("ahead"),
            count_messages("prompt", "delayed").alias("timed"),
            count_messages("delayed").alias("delayed"),
            F.max("lag_ms").alias("max_lag_ms"),
        )

    def finish(self, closed_windows: DataFrame) -> DataFrame:
        metric_columns = [
            "messages",
            "undated",
            "ahead",
            "timed",
            "delayed",
            "max_lag_ms",
        ]
        return closed_windows.select(
            "partition_no", col("window_start").alias("minute_start"), *metric_columns
        )


def with_idle_minutes(health: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``idle_minutes`` to :class:`FeedHealth` rows: the empty minutes since the partition's previous row.

    The previous row may come from either ``health`` or ``history``.
    """
    last_known = history.groupBy("partition_no").agg(
        F.max("minute_start").alias("minute_start")
    )
    previous_minute = lag("minute_start").over(
        Window.partitionBy("partition_no").orderBy("minute_start")
    )
    idle_minutes = coalesce(
        floor((col("minute_start") - previous_minute) / MINUTE_MS) - 1, lit(0)
    )
    combined = health.unionByName(last_known, allowMissingColumns=True).withColumn(
        "idle_minutes", idle_minutes
    )
    return combined.filter(isnotnull("messages"))

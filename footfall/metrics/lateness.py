"""Measure out-of-order arrival of a topic's visits and its impact on the real-time counts.

A visit's watermark is the maximum event time at earlier offsets in its topic partition, minus the watermark delay.
It depends only on offset order, so unlike the watermark of a running query it is deterministic across replays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    try_subtract,
)

from footfall.functions.times import MINUTE_MS, SECOND_MS
from footfall.metrics.windows import with_windows
from footfall.operators.quality import has_time, is_content

OFFSETS_PER_BLOCK = 1 << 16


def latest_times(visits: DataFrame) -> DataFrame:
    """Return the maximum ``time_ms`` for each topic partition."""
    return visits.groupBy("partition_no").agg(F.max("time_ms").alias("time_ms"))


def with_watermark_ms(
    visits: DataFrame,
    delay_ms: int,
    previous_max_times: DataFrame | None = None,
    offsets_per_block: int = OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Add ``watermark_ms`` to each visit. It is null for the first visit in a partition.

    Topics have few partitions, so a running maximum per partition would limit parallelism. Offsets are split into
    blocks instead: the running maximum is computed within blocks in parallel, then across blocks using one row each.

    Args:
        previous_max_times: :func:`latest_times` of the visits at earlier offsets, if any.
    """
    block_keys = ["partition_no", "_block"]
    bucketed = visits.withColumn(
        "_block", col("offset_no") - pmod("offset_no", lit(offsets_per_block))
    )
    preceding_max = (
        bucketed.groupBy(*block_keys)
        .agg(F.max("time_ms").alias("time_ms"))
        .select(
            *block_keys,
            _max_preceding_time(["partition_no"], "_block").alias("_carried")
        )
    )
    if previous_max_times is not None:
        preceding_max = preceding_max.join(previous_max_times, "partition_no", "left")
        preceding_max = preceding_max.select(
            *block_keys, greatest("_carried", "time_ms").alias("_carried")
        )
    max_event_time = greatest("_carried", _max_preceding_time(block_keys, "offset_no"))
    joined = bucketed.join(preceding_max, block_keys)
    return joined.select(
        *visits.columns,
        try_subtract(max_event_time, lit(delay_ms)).alias("watermark_ms")
    )


def late_visits(marked: DataFrame, minutes: int = 5) -> DataFrame:
    """Return visits older than their watermark, with the number of their sliding windows that had already closed."""
    late = marked.filter(has_time() & (col("time_ms") < col("watermark_ms")))
    minute_start = col("time_ms") - col("time_ms") % MINUTE_MS
    num_closed_windows = floor((col("watermark_ms") - minute_start) / MINUTE_MS)
    return late.select(
        "partition_no",
        "offset_no",
        "time_ms",
        "watermark_ms",
        (col("watermark_ms") - col("time_ms")).alias("late_ms"),
        least(num_closed_windows, lit(minutes)).cast("int").alias("lost_windows"),
    )


def counts_after_lateness(marked: DataFrame, minutes: int = 5) -> DataFrame:
    """Count on-time hits and hits that arrived after the window closed, per sliding window and item."""
    is_dropped = coalesce(col("window_end") <= col("watermark_ms"), lit(False))
    return (
        with_windows(marked.filter(is_content() & has_time()), minutes, slide=1)
        .groupBy("window_start", "window_end", "cms_type", "cms_id")
        .agg(
            count_if(~is_dropped).alias("access_count"),
            count_if(is_dropped).alias("lost_count"),
        )
    )


def merge_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum the :func:`counts_after_lateness` results from consecutive offset ranges of a topic."""
    grouped = partial_counts.groupBy("window_start", "window_end", "cms_type", "cms_id")
    return grouped.agg(
        F.sum("access_count").alias("access_count"),
        F.sum("lost_count").alias("lost_count"),
    )


def disorder_tradeoff(
    visits: DataFrame, delays_seconds: Sequence[int] = (0, 1, 5, 15, 60, 300, 3600)
) -> DataFrame:
    """Count late visits and visits dropped from their one-minute window, per watermark delay (``disorder_seconds``).

    A longer delay drops fewer visits but adds that much latency to every result. All delays are evaluated in one pass.
    """
    watermarked = with_watermark_ms(
        visits.select("partition_no", "offset_no", "time_ms"), 0
    ).filter(has_time())
    lateness_ms = greatest("watermark_ms", "time_ms") - col("time_ms")
    rest_of_minute_ms = MINUTE_MS - col("time_ms") % MINUTE_MS

    def build_stats(delay_seconds: int) -> Column:
        return struct(
            lit(delay_seconds).alias("disorder_seconds"),
            count("*").alias("visits"),
            count_if(lateness_ms > delay_seconds * SECOND_MS).alias("late_visits"),
            count_if(
                lateness_ms >= rest_of_minute_ms + delay_seconds * SECOND_MS
            ).alias("lost_visits"),
        )

    return watermarked.agg(
        array(*map(build_stats, delays_seconds)).alias("outcomes")
    ).select(inline("outcomes"))


def _max_preceding_time(partition_by: list[str], order_by: str) -> Column:
    return F.max("time_ms").over(
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

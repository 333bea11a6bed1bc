"""Compute a window metric over a stream of visits."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    struct,
    timestamp_millis,
)
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.metrics.windows import WindowMetric
from footfall.operators.quality import is_ahead
from footfall.sources.appends import write_id
from footfall.sources.files import empty_table
from footfall.streaming.backlog import BacklogQuery, get_first_open_window_ms
from footfall.streaming.runs import BatchSink, Mode, Running, StreamRun
from footfall.workspace import cached

log = logging.getLogger(__name__)


def start_metric(
    name: str, visits: DataFrame, metric: WindowMetric, run: StreamRun, sink: BatchSink
) -> Running:
    """Start a query that writes each window's rows to ``sink`` once, when the window closes.

    An interrupted batch is replayed with the same rows and write ID. Except in backlog mode, visits whose event time
    is too far ahead of their arrival time are not counted and are quarantined in ``run.set_aside(spark, name)``.
    """
    return start_window_aggregation(
        name,
        visits,
        metric,
        run,
        lambda closed_df, batch_write_id: sink(
            metric.finish(closed_df), batch_write_id
        ),
    )


def start_window_aggregation(
    name: str, visits: DataFrame, metric: WindowMetric, run: StreamRun, sink: BatchSink
) -> Running:
    """Like :func:`start_metric`, but pass ``sink`` the cached ``metric.condense`` result to build several outputs."""
    spark = visits.sparkSession
    if "arrived_at" not in visits.columns:
        visits = visits.withColumn("arrived_at", current_timestamp())
    prepared_df = metric.prepare(visits)
    if run.mode is Mode.BACKLOG:
        return BacklogQuery(name, prepared_df, metric, run, sink)
    first_open_ms = get_first_open_window_ms(spark, name, run)
    is_future_dated = is_ahead(run.max_lead_seconds)
    is_closed = col("window_start") >= first_open_ms
    is_quarantined = isnotnull("_stray")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Consuming the batch commits the state, so evaluate it once and in full regardless of what the sink does.
            closed_count, quarantined_count = batch_df.agg(
                count_if(is_closed), count_if(is_quarantined)
            ).first()
            if quarantined_count:
                log.warning(
                    "%s: %d visits dated after their arrival were set aside",
                    name,
                    quarantined_count,
                )
                run.set_aside(spark, name).append(
                    batch_df.filter(is_quarantined).select("_stray.*"),
                    write_id(batch_df, batch_id),
                )
            if closed_count:
                with cached(
                    metric.condense(
                        batch_df.filter(is_closed).drop("_stray", "closes_at")
                    )
                ) as closed_df:
                    sink(closed_df, write_id(batch_df, batch_id))

    totals_df = metric.accumulate(
        with_watermark(
            prepared_df.filter(~is_future_dated & (col("time_ms") >= first_open_ms)),
            run,
        )
    )
    quarantined_df = prepared_df.filter(is_future_dated).select(
        struct(*visits.columns).alias("_stray")
    )
    return run.start(
        spark,
        name,
        totals_df.unionByName(
            quarantined_df, allowMissingColumns=True
        ).writeStream.foreachBatch(write_batch),
    )


def with_watermark(visits: DataFrame, run: StreamRun) -> DataFrame:
    """Add an ``event_time`` column with a watermark delay of ``run.disorder_seconds``.

    Every visit contributes to the watermark, even if a metric later filters it out: ``observe`` blocks filter pushdown.
    """
    timestamped_df = visits.withColumn("event_time", timestamp_millis("time_ms"))
    return timestamped_df.withWatermark(
        "event_time", f"{run.disorder_seconds} seconds"
    ).observe("visits", count("*"))


def metric_schema(spark: SparkSession, metric: WindowMetric) -> StructType:
    """Return the schema of the rows that a metric writes to its sinks."""
    return metric.over(empty_table(spark, schemas.VISIT_EVENTS)).schema

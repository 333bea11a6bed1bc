"""Streaming jobs, run to completion on a dataset's topics."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, timestamp_millis, when

from footfall import schemas
from footfall.functions.times import SECOND_MS, wall_clock_ms
from footfall.metrics import history
from footfall.operators import quality
from footfall.operators.cleaning import read_encoded_visits
from footfall.plans import feeds, live, loading
from footfall.queries import inputs
from footfall.sources.dataset import read_table, stream_table
from footfall.sources.day_tables import (
    repartition_by_day,
    compact_day_partitions,
    read_detail,
    write_day_partitions,
)
from footfall.sources.history_tables import FolderHistory
from footfall.sources.serving_stores import FolderServingStore
from footfall.sources.topics import FolderTopic
from footfall.streaming.metrics import metric_schema
from footfall.workspace import make_scratch_folder

log = logging.getLogger(__name__)

# Fallback time for exported visits with an unparseable timestamp: 11 March 2024, 00:00 at UTC+8.
EXPORT_SEND_TIME_MS = 1_710_086_400_000


def stream_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw topic's messages, publish them to a cleaned topic and return the published visits."""
    work_dir = make_scratch_folder(spark, "cleaning")
    raw_topic = inputs.topic(spark, data_dir, "raw_messages")
    cleaned_topic = FolderTopic(spark, f"{work_dir}/cleaned")
    feeds.start_cleaning(
        raw_topic,
        inputs.ip_ranges(spark, data_dir),
        cleaned_topic,
        inputs.create_backlog_run(work_dir),
    ).awaitTermination()
    return read_encoded_visits(cleaned_topic.read().select("payload"))


def republish_detail_job(
    spark: SparkSession, data_dir: str, send_time_ms: int = EXPORT_SEND_TIME_MS
) -> DataFrame:
    """Backfill a cleaned topic from the CSV export and return the published visits with their message keys."""
    cleaned_topic = FolderTopic(
        spark, f"{make_scratch_folder(spark, 'republish')}/cleaned"
    )
    lines_df = read_table(spark, data_dir, "detail_csv_lines")
    log.info(
        "%d messages sent",
        feeds.republish_export(lines_df, cleaned_topic, send_time_ms),
    )
    return read_encoded_visits(cleaned_topic.read().select("msg_key", "payload"))


def read_topic_from_latest(
    spark: SparkSession, data_dir: str, subscribed_ms: int = 1_710_081_060_000
) -> DataFrame:
    """Archive the raw topic, starting from its latest offsets as of ``subscribed_ms``, and return the archive."""
    work_dir = make_scratch_folder(spark, "archive")
    archive_table = FolderHistory(spark, f"{work_dir}/messages")
    offsets_table = FolderHistory(spark, f"{work_dir}/positions")
    run = replace(inputs.create_backlog_run(work_dir), starting=subscribed_ms)
    feeds.start_archiving(
        inputs.topic(spark, data_dir, "raw_messages"), archive_table, offsets_table, run
    ).awaitTermination()
    return archive_table.read(schemas.MESSAGES).drop("arrived_at")


def visit_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the visit stream and return each visit's result with and without the optional content checks."""
    work_dir = make_scratch_folder(spark, "gate")
    visits_df = stream_table(spark, data_dir, "visit_events")
    feeds.start_quality_gate(
        visits_df, f"{work_dir}/visits", inputs.create_backlog_run(work_dir)
    ).awaitTermination()
    strict_verdict = when(
        col("verdict") == quality.OK, quality.content_verdict()
    ).otherwise(col("verdict"))
    validated_df = spark.read.schema(schemas.VALIDATED_VISITS).parquet(
        f"{work_dir}/visits"
    )
    return validated_df.select(
        "partition_no", "offset_no", "verdict", strict_verdict.alias("strict_verdict")
    )


def land_visits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid visits into a detail table partitioned by day and return that table."""
    work_dir = make_scratch_folder(spark, "landing")
    visits_df = stream_table(spark, data_dir, "visit_events")
    feeds.start_landing(
        visits_df, f"{work_dir}/detail", inputs.create_backlog_run(work_dir)
    ).awaitTermination()
    return read_detail(spark, f"{work_dir}/detail")


def close_day_job(
    spark: SparkSession,
    data_dir: str,
    day: str = "20240310",
    closing_ms: int = 1_710_086_700_000,
) -> DataFrame:
    """Stream visits into a copy of the detail table, then compact and return it.

    The partition for ``day`` is overwritten from the server logs once the visits that arrived before
    ``closing_ms`` have been written. The remaining visits are written afterwards.
    """
    work_dir = make_scratch_folder(spark, "closing")
    detail_path = f"{work_dir}/detail"
    visits_df = stream_table(spark, data_dir, "visit_events")
    is_before_cutoff = col("arrived_at") < timestamp_millis(lit(closing_ms))
    write_day_partitions(
        repartition_by_day(inputs.detail(spark, data_dir)), detail_path
    )
    feeds.start_landing(
        visits_df.filter(is_before_cutoff),
        detail_path,
        inputs.create_backlog_run(f"{work_dir}/before"),
    ).awaitTermination()
    lines_df = inputs.read_web_server_lines(spark, data_dir)
    ip_ranges_df = inputs.ip_ranges(spark, data_dir)
    log.info("%s", loading.close_day(lines_df, ip_ranges_df, detail_path, day))
    feeds.start_landing(
        visits_df.filter(~is_before_cutoff),
        detail_path,
        inputs.create_backlog_run(f"{work_dir}/after"),
    ).awaitTermination()
    compact_day_partitions(spark, detail_path)
    return read_detail(spark, detail_path)


def feed_health_job(
    spark: SparkSession, data_dir: str, max_lead_seconds: int = 60
) -> DataFrame:
    """Monitor the visit stream and return each partition's volume, delay and idle time per arrival minute."""
    work_dir = make_scratch_folder(spark, "health")
    health_table = FolderHistory(spark, f"{work_dir}/health")
    run = inputs.create_backlog_run(work_dir)
    visits_df = stream_table(spark, data_dir, "visit_events")
    live.start_feed_health(
        visits_df, health_table, replace(run, max_lead_seconds=max_lead_seconds)
    ).wait()
    return health_table.read(schemas.FEED_HEALTH)


def pv_uv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve page views and unique visitors per item from the cleaned topic and return the store's entries."""
    return _run_serving_job(spark, data_dir, [live.page_views()])


def hot_content_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Serve the top-N content ranking from the cleaned topic and return the store's entries."""
    return _run_serving_job(spark, data_dir, [live.hot_content(n)])


def online_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve online visitor counts and return the store's entries.

    Active visitors per minute are written to a separate history table.
    """
    return _run_serving_job(
        spark, data_dir, [live.online_visitors(), live.active_visitors()]
    )


def stream_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned topic's streaming metrics to three history tables and return their union."""
    work_dir = make_scratch_folder(spark, "history")
    outputs = live.build_serving_outputs()
    history_tables = {
        output.name: FolderHistory(spark, f"{work_dir}/{output.name}")
        for output in outputs
    }
    cleaned_topic = inputs.topic(spark, data_dir, "visit_messages")
    live.start_metrics(
        cleaned_topic,
        outputs,
        live.MetricSinks(history=history_tables),
        inputs.create_backlog_run(work_dir),
    ).wait()
    return history.union_histories(
        *(
            history_tables[output.name].read(metric_schema(spark, output.metric))
            for output in outputs
        )
    )


def realtime_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming pipeline, from the raw topic to the serving store, and return the store's entries."""
    work_dir = make_scratch_folder(spark, "chain")
    now_ms = wall_clock_ms()
    store = FolderServingStore(spark, f"{work_dir}/store", clock=lambda: now_ms)
    live.start_pipeline(
        inputs.topic(spark, data_dir, "raw_messages"),
        inputs.ip_ranges(spark, data_dir),
        FolderTopic(spark, f"{work_dir}/cleaned"),
        live.build_serving_outputs(),
        live.MetricSinks(store),
        inputs.create_backlog_run(work_dir),
    ).wait()
    return _with_ttl_seconds(store.read(), now_ms)


def _run_serving_job(
    spark: SparkSession, data_dir: str, outputs: Sequence[live.MetricOutput]
) -> DataFrame:
    """Compute ``outputs`` from the cleaned topic and return the serving store's entries with their TTL.

    The store's clock is frozen, so the result does not depend on how long the run takes.
    """
    work_dir = make_scratch_folder(spark, "serving")
    now_ms = wall_clock_ms()
    store = FolderServingStore(spark, f"{work_dir}/store", clock=lambda: now_ms)
    history_tables = {
        output.name: FolderHistory(spark, f"{work_dir}/{output.name}")
        for output in outputs
        if output.to_entries is None
    }
    cleaned_topic = inputs.topic(spark, data_dir, "visit_messages")
    live.start_metrics(
        cleaned_topic,
        outputs,
        live.MetricSinks(store, history_tables),
        inputs.create_backlog_run(work_dir),
    ).wait()
    return _with_ttl_seconds(store.read(), now_ms)


def _with_ttl_seconds(entries_df: DataFrame, now_ms: int) -> DataFrame:
    return entries_df.withColumn(
        "ttl_seconds", floor((col("expires_ms") - now_ms) / SECOND_MS)
    ).drop("expires_ms")

"""Jobs that move log lines and visits between log folders, topics and the detail table."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import MAX_CALENDAR_MS, format_day, to_local_time
from footfall.operators import cleaning
from footfall.operators.detail import visits_to_detail
from footfall.operators.quality import filter_accepted_visits, with_quality_verdict
from footfall.settings import DEFAULT_SITE, Site
from footfall.sources import files
from footfall.sources.appends import write_id
from footfall.sources.day_tables import append_day_partitions, list_closed_days
from footfall.sources.history_tables import HistoryTable
from footfall.sources.text import stream_log_folders
from footfall.sources.topics import Topic, get_latest_offsets
from footfall.streaming.runs import StreamRun
from footfall.workspace import cached

log = logging.getLogger(__name__)


def start_log_collection(
    spark: SparkSession,
    folders: Mapping[str, str],
    topic: Topic,
    run: StreamRun,
    line_sep: str = "\n",
) -> StreamingQuery:
    """Watch one folder per log type and publish each line of incoming files unchanged, tagged with its ``log_type``."""
    messages = stream_log_folders(spark, folders, line_sep).withColumnRenamed(
        "line", "payload"
    )
    return run.start(spark, "log_collection", topic.sink(messages))


def start_cleaning(
    raw: Topic,
    ip_ranges: DataFrame,
    cleaned: Topic,
    run: StreamRun,
    site: Site = DEFAULT_SITE,
) -> StreamingQuery:
    """Clean raw messages of any format and publish the visits that pass the quality checks as JSON.

    Malformed messages are dropped without failing the stream. No shuffle is required.
    """
    visits = filter_accepted_visits(
        cleaning.clean_mixed_messages(run.subscribe("cleaning", raw), ip_ranges, site)
    )
    return run.start(
        visits.sparkSession, "cleaning", cleaned.sink(cleaning.encode_visits(visits))
    )


def start_quality_gate(
    visits: DataFrame,
    folder: str,
    run: StreamRun,
    check_type: bool = False,
    check_id: bool = False,
) -> StreamingQuery:
    """Write each visit and its ``verdict`` to the ``gate=passed`` or ``gate=failed`` partition of a table."""
    validated_visits = with_quality_verdict(visits, check_type, check_id)
    sink = (
        validated_visits.writeStream.format("parquet")
        .option("path", folder)
        .partitionBy("gate")
    )
    return run.start(visits.sparkSession, "quality_gate", sink)


def start_landing(
    visits: DataFrame, folder: str, run: StreamRun, site: Site = DEFAULT_SITE
) -> StreamingQuery:
    """Append visits that pass the quality checks to a detail table by event date, regardless of lateness.

    Visits for closed days or with out-of-range timestamps are counted and quarantined in ``run.set_aside``.
    """
    spark = visits.sparkSession
    files.make_folder(spark, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        day = format_day(to_local_time(col("time_ms"), site.time_zone))
        is_writable = (col("time_ms") <= MAX_CALENDAR_MS) & ~day.isin(
            list_closed_days(spark, folder)
        )
        with cached(batch):
            append_day_partitions(
                visits_to_detail(batch.filter(is_writable), site),
                folder,
                write_id(batch, batch_id),
            )
            if quarantined_count := batch.filter(~is_writable).count():
                log.warning(
                    "%d visits of closed days or beyond the calendar were set aside",
                    quarantined_count,
                )
                run.set_aside(spark, "landing").append(
                    batch.filter(~is_writable), write_id(batch, batch_id)
                )

    return run.start(
        spark,
        "landing",
        filter_accepted_visits(visits).writeStream.foreachBatch(write_batch),
    )


def start_archiving(
    topic: Topic, archive: HistoryTable, offsets: HistoryTable, run: StreamRun
) -> StreamingQuery:
    """Archive a topic's messages to a table exactly once and record the latest offset of each partition."""

    def archive_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            archive.append(batch, write_id(batch, batch_id))
            offsets.append(get_latest_offsets(batch), write_id(batch, batch_id))

    messages = run.subscribe("archiving", topic)
    return run.start(
        messages.sparkSession,
        "archiving",
        messages.writeStream.foreachBatch(archive_batch),
    )


def republish_export(
    lines: DataFrame,
    topic: Topic,
    send_time_ms: int,
    restamp: bool = False,
    site: Site = DEFAULT_SITE,
) -> int:
    """Backfill the cleaned topic from a CSV export, keyed by IP address, and return the number of messages sent.

    Unlike the other jobs, this one is not idempotent: topics are append-only, so a rerun publishes duplicates.

    Args:
        send_time_ms: Fallback timestamp for visits whose event time is missing or unparseable.
        restamp: Use ``send_time_ms`` for all visits, so that running metric jobs treat them as current.
    """
    send_time = lit(send_time_ms).cast("long")
    visits = cleaning.read_export_lines(lines, send_time, site)
    if restamp:
        visits = visits.withColumn("time_ms", send_time)
    observation = Observation()
    topic.publish(
        cleaning.encode_visits(visits, keyed=True).observe(
            observation, count("*").alias("messages")
        )
    )
    return observation.get["messages"]

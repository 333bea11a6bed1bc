"""Detect late visits in a stream based on topic offset order, across micro-batches and restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import SECOND_MS
from footfall.metrics.lateness import latest_times, with_watermark_ms
from footfall.sources.appends import write_id
from footfall.streaming.runs import BatchSink, StreamRun

AUDITED_COLUMNS = ("partition_no", "offset_no", "time_ms", "cms_type", "cms_id")


def start_lateness_audit(
    name: str,
    visits_df: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    run: StreamRun,
    sink: BatchSink,
) -> StreamingQuery:
    """Start a query that adds ``watermark_ms``, applies ``build_report`` to each batch and writes to ``sink``.

    The only state is the maximum event time per topic partition. It is stored in a small table with the checkpoint,
    because grouping the stream by topic partition would send each partition to a single task. Batches alternate
    between two state tables, reading one and writing the other, so a replayed batch starts from the same state.

    Args:
        visits_df: A stream whose batches are in offset order within each partition.
        build_report: :func:`~footfall.metrics.lateness.late_visits` or
            :func:`~footfall.metrics.lateness.counts_after_lateness`.
    """

    def get_state_path(batch_id: int) -> str:
        return f"{run.checkpoint(name)}/latest_times/{batch_id % 2}"

    def audit_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_times_df = batch_df.select("partition_no", "time_ms")
        previous_state_df = None
        if batch_id > 0:
            previous_state_df = batch_df.sparkSession.read.schema(
                event_times_df.schema
            ).parquet(get_state_path(batch_id - 1))
            event_times_df = event_times_df.unionByName(previous_state_df)
        sink(
            build_report(
                with_watermark_ms(
                    batch_df, run.disorder_seconds * SECOND_MS, previous_state_df
                )
            ),
            write_id(batch_df, batch_id),
        )
        latest_times(event_times_df).write.parquet(
            get_state_path(batch_id), mode="overwrite"
        )

    return run.start(
        visits_df.sparkSession,
        name,
        visits_df.select(*AUDITED_COLUMNS).writeStream.foreachBatch(audit_batch),
    )

"""Compute a window metric over a backlog of existing input without dropping any of it as late.

No window can close until all input is read, so Spark's state store would have to hold every window. Instead, each
bounded batch is pre-aggregated to per-minute counts stored with the checkpoint, and the windows are finalized from
those counts at the end.

An iteration is one run to the end of the input. Its folder contains ``counts``, a ``sealed`` marker once it stops
accepting counts, and an ``open_from=<ms>`` marker once its windows are written to the sink. After an interruption,
only the step in progress is repeated.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from footfall.metrics.windows import WindowMetric, add_minutes, period_start
from footfall.operators.quality import is_ahead
from footfall.sources import files
from footfall.streaming.runs import BatchSink, StreamRun, get_backlog_query_name
from footfall.workspace import cached

log = logging.getLogger(__name__)

_OPEN_FROM_PREFIX = "open_from="


class BacklogQuery:
    """A running backlog query. It can be stopped or awaited like a streaming query; awaiting closes its windows."""

    def __init__(
        self,
        name: str,
        prepared_df: DataFrame,
        metric: WindowMetric,
        run: StreamRun,
        sink: BatchSink,
    ):
        self._spark = prepared_df.sparkSession
        self._name = name
        self._metric = metric
        self._run = run
        self._sink = sink
        self._rounds = _get_iterations_folder(name, run)
        self._round = sum(
            self._has(n, "sealed")
            for n in files.list_child_names(self._spark, self._rounds)
        )
        self._is_over = False
        is_future_dated = is_ahead(run.max_lead_seconds).alias("is_ahead")
        self._schema = metric.reduce(
            files.empty_table(self._spark, prepared_df.schema), is_future_dated
        ).schema

        def write_batch_counts(batch_df: DataFrame, batch_id: int) -> None:
            counts_path = f"{self._rounds}/{self._round}/counts/{batch_id}"
            metric.reduce(batch_df, is_future_dated).write.parquet(
                counts_path, mode="overwrite"
            )

        self._query = run.start(
            self._spark,
            get_backlog_query_name(name),
            prepared_df.writeStream.foreachBatch(write_batch_counts),
        )

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for all input to be read, then close all windows. Return False if ``timeout`` seconds elapse first."""
        if self._query.awaitTermination(timeout) is False:
            return False
        if not self._is_over:
            for iteration in range(self._round + 1):
                if self._has(iteration, "counts") and not self._has(
                    iteration, _OPEN_FROM_PREFIX
                ):
                    self._close(iteration)
            self._is_over = True
        return True

    def stop(self) -> None:
        """Stop the query without closing any windows. Restarting the job resumes it."""
        self._is_over = True
        self._query.stop()

    def _has(self, iteration: int | str, prefix: str) -> bool:
        return any(
            name.startswith(prefix)
            for name in files.list_child_names(
                self._spark, f"{self._rounds}/{iteration}"
            )
        )

    def _close(self, iteration: int) -> None:
        spark = self._spark
        metric = self._metric
        folder = f"{self._rounds}/{iteration}"
        files.touch(spark, f"{folder}/sealed")
        counts_df = spark.read.schema(self._schema).parquet(
            f"{folder}/counts", recursiveFileLookup=True
        )
        first_open_ms = get_first_open_window_ms(spark, self._name, self._run)
        row_count, late_count, next_open_ms = counts_df.agg(
            count("*"),
            F.sum(when(col("time_ms") < first_open_ms, col("hits"))),
            F.max(when(~col("is_ahead"), add_minutes(period_start(), 1))),
        ).first()
        if late_count:
            log.warning(
                "%s: %d visits are missing, as an earlier run had closed their windows",
                self._name,
                late_count,
            )
        if row_count:
            windows_df = metric.accumulate(counts_df).filter(
                col("window_start") >= first_open_ms
            )
            with cached(metric.condense(windows_df)) as closed_df:
                self._sink(closed_df, f"{self._query.id}-{iteration}")
        files.touch(
            spark,
            f"{folder}/{_OPEN_FROM_PREFIX}{first_open_ms if next_open_ms is None else next_open_ms}",
        )


def get_first_open_window_ms(spark: SparkSession, name: str, run: StreamRun) -> int:
    """Return the earliest window start not yet emitted by a backlog run of query ``name``."""
    iterations_folder = _get_iterations_folder(name, run)
    markers = [
        marker
        for n in files.list_child_names(spark, iterations_folder)
        for marker in files.list_child_names(spark, f"{iterations_folder}/{n}")
    ]
    return max(
        (
            int(marker.removeprefix(_OPEN_FROM_PREFIX))
            for marker in markers
            if marker.startswith(_OPEN_FROM_PREFIX)
        ),
        default=-(2**63),
    )


def _get_iterations_folder(name: str, run: StreamRun) -> str:
    return f"{run.checkpoint(get_backlog_query_name(name))}/rounds"

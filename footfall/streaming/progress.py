"""Progress logging for streaming queries."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

log = logging.getLogger(__name__)

_FINAL_EVENTS_TIMEOUT_SECONDS = 10


class ProgressLogger(StreamingQueryListener):
    """Logs each non-empty batch and warns about late visits, which the watermark would otherwise drop silently."""

    def __init__(self) -> None:
        self._running = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("query %s started", event.id)
        with self._changed:
            self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.numInputRows:
            log.info(
                "query %s read %d rows in %d ms",
                progress.id,
                progress.numInputRows,
                progress.batchDuration,
            )
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            log.warning(
                "query %s: late visits are missing from %d counts whose window had closed",
                progress.id,
                dropped_count,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("query %s %s", event.id, "failed" if event.exception else "ended")
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def await_last_events(self) -> None:
        """Wait for termination events. They arrive asynchronously; exiting early loses them with a Spark error."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._running, _FINAL_EVENTS_TIMEOUT_SECONDS
            )


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log the progress of the session's streaming queries within a ``with`` block."""
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.await_last_events()
        spark.streams.removeListener(listener)

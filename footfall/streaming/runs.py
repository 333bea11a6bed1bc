"""Start, await and stop streaming queries."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.sources import files
from footfall.sources.history_tables import FolderHistory
from footfall.sources.topics import EARLIEST, LATEST, Position, Topic

BatchSink = Callable[[DataFrame, str], None]

# State store defaults, applied unless already set on the session.
_STATE_DEFAULTS = {
    # RocksDB keeps state off-heap so it can exceed memory; each batch uploads only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle, so a high-volume IP shuffles a few sessions instead of all its requests.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_MIN_PARTITIONS = 8
_POLL_SECONDS = 0.2
_SETTINGS_LOCK = threading.Lock()


class Mode(Enum):
    """What a run does after processing all available input."""

    LIVE = "live"
    """Wait for new input. Windows close as the watermark passes them."""

    CATCH_UP = "catch-up"
    """Stop. Windows that are still open stay in the checkpoint for the next run."""

    BACKLOG = "backlog"
    """Close every window, then stop. Windows stay open until all input is read, so none of it is late."""


class Running(Protocol):
    """A streaming query, or any object that can be awaited and stopped like one."""

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        """Wait for termination. If ``timeout`` is set, return whether the query ended within that many seconds."""

    def stop(self) -> None:
        """Stop the query, leaving the job resumable."""


def get_backlog_query_name(name: str) -> str:
    """Return the query name used when metric ``name`` runs in backlog mode."""
    return f"{name}/backlog"


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for the queries of a streaming job.

    Attributes:
        checkpoints: Checkpoint root on shared storage. Each query stores its offsets and state in a subfolder and
            resumes from it after a stop or executor loss.
        disorder_seconds: Watermark delay: how far a visit may lag the latest event time and still be counted.
        trigger_seconds: Micro-batch trigger interval in live mode.
        starting: Starting position for a new subscription. Defaults to the latest offsets for a live run that does
            not follow a backlog run, and to the earliest offsets otherwise.
        max_lead_seconds: Live metrics quarantine visits whose event time exceeds their arrival time by more than this.
            Otherwise, clock skew on one producer could close windows early and make all other visits late.
        state_partitions: Number of state store partitions, fixed on the first run. Defaults to
            ``spark.sql.shuffle.partitions`` if that is set or dynamic allocation is enabled, otherwise one per core.
    """

    checkpoints: str
    mode: Mode = Mode.LIVE
    disorder_seconds: int = 5
    trigger_seconds: int = 5
    starting: Position | None = None
    max_lead_seconds: int = 60
    state_partitions: int | None = None

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for query ``name``."""
        return f"{self.checkpoints}/{name}"

    def set_aside(self, spark: SparkSession, name: str) -> FolderHistory:
        """Return the quarantine table for rows rejected by query ``name``."""
        return FolderHistory(spark, f"{self.checkpoints}/set_aside/{name}")

    def subscribe(self, name: str, topic: Topic) -> DataFrame:
        """Subscribe query ``name`` to ``topic`` and return the message stream."""
        start_from_latest = self.mode is Mode.LIVE and not files.exists(
            topic.spark, self.checkpoint(get_backlog_query_name(name))
        )
        default_position = LATEST if start_from_latest else EARLIEST
        return topic.subscribe(
            self.checkpoint(name),
            default_position if self.starting is None else self.starting,
        )

    def start(
        self, spark: SparkSession, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start query ``name``, or resume it from its checkpoint."""
        writer = writer.outputMode("append").option(
            "checkpointLocation", self.checkpoint(name)
        )
        if self.mode is Mode.LIVE:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        with _SETTINGS_LOCK, _temporary_settings(spark, self._state_settings(spark)):
            return writer.start()

    def _state_settings(self, spark: SparkSession) -> dict[str, str]:
        settings = {
            key: value
            for key, value in _STATE_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        # Unlike batch shuffle partitions, small state partitions are not coalesced by adaptive query execution.
        uses_dynamic_allocation = (
            spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
        )
        if self.state_partitions or not (
            uses_dynamic_allocation
            or spark.conf.get("spark.sql.shuffle.partitions", None)
        ):
            default_partitions = max(
                spark.sparkContext.defaultParallelism, _MIN_PARTITIONS
            )
            settings["spark.sql.shuffle.partitions"] = str(
                self.state_partitions or default_partitions
            )
        return settings


class StreamGroup:
    """The running queries of one job. All are stopped when one fails or the ``with`` block exits."""

    def __init__(self, *start_fns: Callable[[], "Running | StreamGroup"]):
        """Start queries or groups in order. If one fails to start, stop those already running."""
        self.queries: list[Running] = []
        try:
            for start_fn in start_fns:
                query_or_group = start_fn()
                self.queries += (
                    query_or_group.queries
                    if isinstance(query_or_group, StreamGroup)
                    else [query_or_group]
                )
        except BaseException:
            self.stop()
            raise

    def wait(self) -> None:
        """Block until all queries terminate, raising the first failure."""
        with self:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]

    def stop(self) -> None:
        """Stop all queries. Restarting the job resumes them."""
        for query in self.queries:
            query.stop()

    def __enter__(self) -> "StreamGroup":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so a query can copy them at startup."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Key-value stores for :mod:`footfall.metrics.serving` entries: Redis, or Parquet with the same semantics."""

import time
from collections.abc import Callable, Iterable
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import LongType, StructField, StructType

from footfall import schemas
from footfall.functions.times import SECOND_MS, wall_clock_ms
from footfall.metrics import serving
from footfall.operators.joins import is_hot_key
from footfall.operators.ranking import top_n_per_group
from footfall.sources import files
from footfall.sources.history_tables import FolderHistory

_UPSERT_SCHEMA = StructType(
    [*schemas.SERVING_ENTRIES, StructField("written_ns", LongType())]
)
_ENTRIES_PER_REQUEST = 1_000


class ServingStore(Protocol):
    """A key-value store where each key has a fixed TTL that resets on every write."""

    def upsert(self, entries: DataFrame, write_id: str) -> None:
        """Upsert entries by key and field. Amounts are overwritten, not incremented, so replays are idempotent."""


class FolderServingStore:
    """Stores entries in two Parquet tables that Spark can query: a snapshot and a log of later upserts.

    Upserts are append-only, so their cost is independent of store size and streams can write concurrently.
    The two tables are merged on read. :meth:`compact` writes the unexpired entries to a new generation; run it only
    when no stream is writing. Older generations are never read again and are left to the storage retention policy.

    Args:
        clock: Returns the current time in epoch milliseconds, used to refresh TTLs and expire keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ttl_seconds: int = serving.TTL_SECONDS,
        clock: Callable[[], int] = wall_clock_ms,
    ):
        self._spark = spark
        self._folder = folder
        self._ttl_seconds = ttl_seconds
        self._clock = clock

    def upsert(self, entries: DataFrame, write_id: str) -> None:
        timestamps = {
            "expires_ms": self._clock() + self._ttl_seconds * SECOND_MS,
            "written_ns": time.time_ns(),
        }
        timestamped_df = entries.withColumns(
            {name: lit(value).cast("long") for name, value in timestamps.items()}
        )
        self._upserts(self._generation()).append(timestamped_df, write_id)

    def read(self) -> DataFrame:
        """Read the unexpired entries, including their ``expires_ms``."""
        generation = self._generation()
        upserts_df = self._upserts(generation).read(_UPSERT_SCHEMA)
        latest_df = top_n_per_group(
            upserts_df, ["store_key", "field_name"], [desc("written_ns")], 1
        )
        updates_df = latest_df.select(schemas.SERVING_ENTRIES.names)
        snapshot_df = files.read_parquet_or_empty(
            self._spark, self._snapshot(generation), schemas.SERVING_ENTRIES
        )
        if not upserts_df.inputFiles():
            return serving.filter_unexpired_entries(snapshot_df, self._clock())
        is_hot = is_hot_key(
            snapshot_df.select("store_key").union(upserts_df.select("store_key")),
            ["store_key"],
        )
        return serving.filter_unexpired_entries(
            serving.merge_entries(snapshot_df, updates_df, is_hot), self._clock()
        )

    def load(self, entries: DataFrame) -> None:
        """Replace the store's contents with ``entries``. Readers see the old data until the write completes."""
        snapshot_path = self._snapshot(max(self._begun_generations(), default=0) + 1)
        entries.select(schemas.SERVING_ENTRIES.names).write.parquet(snapshot_path)

    def compact(self) -> None:
        """Merge the upserts into a new snapshot, dropping superseded and expired entries."""
        self.load(self.read())

    def _begun_generations(self) -> list[int]:
        return [
            int(name)
            for name in files.list_child_names(self._spark, self._folder)
            if name.isdigit()
        ]

    def _generation(self) -> int:
        generations_desc = sorted(self._begun_generations(), reverse=True)
        return next(
            (
                n
                for n in generations_desc
                if files.is_complete(self._spark, self._snapshot(n))
            ),
            0,
        )

    def _snapshot(self, generation: int) -> str:
        return f"{self._folder}/{generation}/snapshot"

    def _upserts(self, generation: int) -> FolderHistory:
        return FolderHistory(self._spark, f"{self._folder}/{generation}/upserts")


class RedisServingStore:
    """Writes entries to Redis from the executors, with one pipelined connection per task.

    Args:
        connect: Factory for a client compatible with the ``redis`` package. It is serialized to the executors.
    """

    def __init__(
        self, connect: Callable[[], Any], ttl_seconds: int = serving.TTL_SECONDS
    ):
        self._connect = connect
        self._ttl_seconds = ttl_seconds

    @classmethod
    def from_url(
        cls, url: str, ttl_seconds: int = serving.TTL_SECONDS
    ) -> "RedisServingStore":
        """Create a store from a ``redis://host:port/db`` URL. Requires the ``redis`` package on every node."""
        try:
            import redis
        except ImportError as error:
            raise ImportError(
                "writing to Redis needs the redis package: install footfall[redis]"
            ) from error
        return cls(partial(redis.Redis.from_url, url), ttl_seconds)

    def upsert(self, entries: DataFrame, write_id: str) -> None:
        entries.foreachPartition(
            partial(_send_entries, self._connect, self._ttl_seconds)
        )


def _send_entries(
    connect: Callable[[], Any], ttl_seconds: int, entries: Iterable[Row]
) -> None:
    with connect() as client:
        pipeline = client.pipeline(transaction=False)
        for entry_count, entry in enumerate(entries, start=1):
            if entry.kind == serving.HASH:
                pipeline.hset(entry.store_key, entry.field_name, entry.amount)
            elif entry.kind == serving.SORTED_SET:
                pipeline.zadd(entry.store_key, {entry.field_name: entry.amount})
            else:
                pipeline.set(entry.store_key, entry.amount)
            pipeline.expire(entry.store_key, ttl_seconds)
            if entry_count % _ENTRIES_PER_REQUEST == 0:
                pipeline.execute()
        pipeline.execute()

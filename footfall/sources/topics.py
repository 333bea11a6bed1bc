"""Message topics backed by Kafka, or by a folder of Parquet files when no broker is available.

Publishers provide a ``payload`` and, optionally, a ``msg_key`` to partition by and a ``log_type`` identifying the
message's source. Subscribers receive all three, preceded by ``partition_no``, ``offset_no`` and ``arrived_at``.

A subscription's ``starting_position`` is :data:`EARLIEST`, :data:`LATEST` or a timestamp in epoch milliseconds. It
only applies to the first run; a restart resumes from the checkpoint.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    get,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    timestamp_millis,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from footfall import schemas
from footfall.operators.joins import skew_safe_join
from footfall.sources import appends, files

EARLIEST, LATEST = "earliest", "latest"

Position = str | int

_BATCH_MESSAGES_PER_CORE = 1_000_000
_ROWS_PER_TASK = 1 << 33


class Topic(Protocol):
    """A publish/subscribe topic of text messages."""

    spark: SparkSession

    def subscribe(
        self, checkpoint_path: str, starting_position: Position = LATEST
    ) -> DataFrame:
        """Stream messages from ``starting_position`` in bounded batches, for the query using ``checkpoint_path``."""

    def sink(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish a batch DataFrame of messages."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's ``spark-sql-kafka-0-10`` connector must be on the classpath.

    Spark writes to Kafka with at-least-once semantics, so a retried task may produce duplicates.

    Attributes:
        options: Additional connector options, such as ``kafka.security.protocol`` or ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self, checkpoint_path: str, starting_position: Position = LATEST
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(starting_position)
        )
        return from_kafka_records(reader.load())

    def sink(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_records(messages_df)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def publish(self, messages_df: DataFrame) -> None:
        to_kafka_records(messages_df).write.format("kafka").options(
            **self.write_options()
        ).save()

    def read_options(self, starting_position: Position) -> dict[str, str]:
        """Return the Kafka source options."""
        if isinstance(starting_position, int):
            offset_options = {
                "startingTimestamp": str(starting_position),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        else:
            offset_options = {"startingOffsets": starting_position}
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **offset_options,
        }
        cores = self.spark.sparkContext.defaultParallelism
        # Without ``minPartitions``, each Kafka partition maps to one task and a skewed partition delays every batch.
        sizing_options = {
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(cores * _BATCH_MESSAGES_PER_CORE),
        }
        return {**options, **sizing_options, "includeHeaders": "true", **self.options}

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages."""
    log_type = get(F.filter("headers", lambda header: header["key"] == "log_type"), 0)[
        "value"
    ]
    text_columns = {
        "payload": col("value"),
        "msg_key": col("key"),
        "log_type": log_type,
    }
    return records_df.select(
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("arrived_at"),
        *(
            make_valid_utf8(column.cast("string")).alias(name)
            for name, column in text_columns.items()
        ),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows. ``log_type`` is a header because keying on it would skew partitions."""
    columns = [col("payload").alias("value")]
    if "msg_key" in messages_df.columns:
        columns.append(col("msg_key").alias("key"))
    if "log_type" in messages_df.columns:
        header = struct(
            lit("log_type").alias("key"), col("log_type").cast("binary").alias("value")
        )
        columns.append(array(header).alias("headers"))
    return messages_df.select(columns)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet under ``path``, with exactly-once writes from any number of streams and batch jobs.

    Each publisher task writes to its own topic partition, so publishers do not need to coordinate offsets.
    """

    spark: SparkSession
    path: str

    def subscribe(
        self, checkpoint_path: str, starting_position: Position = LATEST
    ) -> DataFrame:
        messages_df = (
            files.file_stream_reader(self.spark)
            .schema(schemas.TOPIC_MESSAGES)
            .parquet(self.path)
        )
        if starting_position == EARLIEST:
            return messages_df
        skipped_offsets_df = self._skipped_offsets(
            f"{checkpoint_path}/starting_offsets", starting_position
        )
        joined_df = skew_safe_join(
            messages_df,
            skipped_offsets_df.withColumnRenamed("offset_no", "_skipped"),
            ["partition_no"],
            "left",
        )
        return joined_df.filter(
            isnull("_skipped") | (col("offset_no") > col("_skipped"))
        ).drop("_skipped")

    def sink(self, messages_df: DataFrame) -> DataStreamWriter:
        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._append(batch_df, appends.write_id(batch_df, batch_id), batch_id)

        files.make_folder(self.spark, self.path)
        return messages_df.writeStream.foreachBatch(publish_batch)

    def publish(self, messages_df: DataFrame) -> None:
        self._append(messages_df, uuid.uuid4().hex, batch_id=0)

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return self.spark.read.schema(schemas.TOPIC_MESSAGES).parquet(self.path)

    def _append(self, messages_df: DataFrame, write_id: str, batch_id: int) -> None:
        task_hash = xxhash64(lit(appends.get_writer_id(write_id)), spark_partition_id())
        metadata_columns = {
            "partition_no": shiftrightunsigned(task_hash, 1),
            "offset_no": monotonically_increasing_id() % _ROWS_PER_TASK
            + batch_id * _ROWS_PER_TASK,
            "arrived_at": current_timestamp(),
        }
        appends.append_idempotent(
            messages_df.withColumns(metadata_columns), self.path, write_id
        )

    def _skipped_offsets(
        self, offsets_path: str, starting_position: Position
    ) -> DataFrame:
        """Return the last offset to skip in each partition. Persisted once, so restarts skip no further messages."""
        if not files.is_complete(self.spark, offsets_path):
            skipped_df = self.read()
            if starting_position != LATEST:
                skipped_df = skipped_df.filter(
                    col("arrived_at") < timestamp_millis(lit(int(starting_position)))
                )
            get_latest_offsets(skipped_df).write.parquet(offsets_path, mode="overwrite")
        return self.spark.read.schema(schemas.OFFSETS).parquet(offsets_path)


def get_latest_offsets(messages_df: DataFrame) -> DataFrame:
    """Return the maximum ``offset_no`` for each partition."""
    return messages_df.groupBy("partition_no").agg(
        F.max("offset_no").alias("offset_no")
    )

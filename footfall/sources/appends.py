"""Exactly-once appends to a plain Parquet directory that streaming and batch jobs can share.

Spark's built-in file sink keeps a commit log that hides other writers' files. Instead, each write goes to a hidden
per-writer staging directory, gets a completion marker, and is then moved into the table file by file. A retry finds
the marker and moves only the remaining files. Readers may briefly see a partial write, but never duplicate rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import files

_STAGING_DIR = "_staging"
_STAGED_PREFIX = "_staged-"
_APPENDED_PREFIX = "part-appended-"


def write_id(batch_df: DataFrame, batch_id: int) -> str:
    """Return a write ID for a micro-batch that is stable across replays and differs between checkpoints."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"


def get_writer_id(append_id: str) -> str:
    """Return the writer ID, the part of ``append_id`` before its last dash. Each writer runs one write at a time."""
    return append_id.rpartition("-")[0] or append_id


def append_idempotent(
    df: DataFrame,
    folder: str,
    append_id: str,
    partition_col: str | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Append ``df`` unless the writer's latest write already used ``append_id``.

    If ``partition_col`` is set, rows are rebalanced on it to limit the number of files per partition.
    """
    spark = df.sparkSession
    staging_dir = f"{folder}/{_STAGING_DIR}/{get_writer_id(append_id)}"
    files.require_no_commit_log(spark, folder)
    if not files.exists(spark, f"{staging_dir}/{_STAGED_PREFIX}{append_id}"):
        writer = (
            df.write
            if partition_col is None
            else df.hint("rebalance", partition_col).write.partitionBy(partition_col)
        )
        writer.options(**(options or {}), partitionOverwriteMode="static").parquet(
            staging_dir, mode="overwrite"
        )
        files.touch(spark, f"{staging_dir}/{_STAGED_PREFIX}{append_id}")
    _commit_staged_files(spark, staging_dir, folder)


def recover_pending_appends(spark: SparkSession, folder: str) -> None:
    """Finish any writes that were interrupted while committing their staged files."""
    for marker in files.matching(spark, folder, f"{_STAGING_DIR}/*/{_STAGED_PREFIX}*"):
        _commit_staged_files(spark, f"{folder}/{marker.rpartition('/')[0]}", folder)


def compact(
    spark: SparkSession,
    folder: str,
    partition_col: str,
    options: Mapping[str, str] | None = None,
) -> int:
    """Compact the partitions that have appended files and return how many were rewritten.

    Row contents and other partitions are unchanged. Run only when nothing else is writing to the table.
    """
    recover_pending_appends(spark, folder)
    appended_files = files.matching(
        spark, folder, f"{partition_col}=*/{_APPENDED_PREFIX}*"
    )
    paths = sorted({f"{folder}/{path.partition('/')[0]}" for path in appended_files})
    if paths:
        schema = spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        ).schema.add(partition_col, "string")
        df = (
            spark.read.schema(schema)
            .option("basePath", folder)
            .parquet(*paths)
            .hint("rebalance", partition_col)
        )
        writer = df.write.options(**(options or {}), partitionOverwriteMode="dynamic")
        writer.parquet(folder, mode="overwrite", partitionBy=partition_col)
    return len(paths)


def _commit_staged_files(spark: SparkSession, staging_dir: str, folder: str) -> None:
    for path in files.matching(spark, staging_dir, "part-*") + files.matching(
        spark, staging_dir, "*=*/part-*"
    ):
        partition, _, name = path.rpartition("/")
        files.move(
            spark,
            f"{staging_dir}/{path}",
            f"{folder}/{partition}/{_APPENDED_PREFIX}{name.removeprefix('part-')}",
        )

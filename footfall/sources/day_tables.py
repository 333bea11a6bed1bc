"""Readers and writers for tables partitioned by ``log_day``, primarily the detail table."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, substring
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.sources import appends, files

_FORMAT_OPTIONS = {
    # On access logs, this compression level is twice as fast as the default, with similar file sizes.
    "parquet": {"compression": "gzip", "zlib.compress.level": "FOUR"},
    "csv": {
        "header": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
_DAY_PREFIX = "log_day="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CLOSED_MARKER = "_closed"


@dataclass(frozen=True)
class WriteResult:
    """The row count and day partitions of a completed write."""

    rows: int
    days: list[str]


def repartition_by_day(df: DataFrame, sections: Sequence[str] = ()) -> DataFrame:
    """Rebalance by day for well-sized output files: a small day gets one file, a large day is split across tasks."""
    return df.hint("rebalance", *sections, "log_day")


def repartition_by_day_if_needed(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Apply :func:`repartition_by_day`, skipping the shuffle if ``source_df`` is stored in day partitions.

    Assumes ``df`` is derived row by row from ``source_df``.
    """
    paths = source_df.inputFiles()
    return (
        df
        if paths and all(f"/{_DAY_PREFIX}" in path for path in paths)
        else repartition_by_day(df)
    )


def repartition_by_hour(requests: DataFrame) -> DataFrame:
    """Rebalance requests by day and hour, so even a single day runs in parallel and each file covers few hours."""
    return repartition_by_day(
        requests.withColumn("_hour", substring("log_time", 12, 2)), ["_hour"]
    ).drop("_hour")


def write_day_partitions(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    sections: Sequence[str] = (),
    replace_all: bool = False,
) -> WriteResult:
    """Overwrite only the day partitions present in ``df``, or the whole table if ``replace_all`` is set.

    New files are staged and committed only after all tasks succeed, so reruns never duplicate data.
    This does not shuffle: call :func:`repartition_by_day` first unless the input is from a day-partitioned table.

    Args:
        file_format: ``parquet`` (gzip) or ``csv`` (no header).
        sections: Partition columns that precede ``log_day``.
    """
    files.require_no_commit_log(df.sparkSession, folder)
    appends.recover_pending_appends(df.sparkSession, folder)
    if replace_all:
        files.require_safe_to_overwrite(
            df.sparkSession, folder, f"{[*sections, 'log_day'][0]}="
        )
    observation = Observation()
    (
        df.observe(
            observation, count("*").alias("rows"), collect_set("log_day").alias("days")
        )
        .write.format(file_format)
        .options(
            **_FORMAT_OPTIONS[file_format],
            partitionOverwriteMode="static" if replace_all else "dynamic",
        )
        .partitionBy(*sections, "log_day")
        .save(folder, mode="overwrite")
    )
    return WriteResult(observation.get["rows"], sorted(observation.get["days"]))


def append_day_partitions(df: DataFrame, folder: str, write_id: str) -> None:
    """Append a micro-batch to its day partitions exactly once. They can still be overwritten and compacted."""
    appends.append_idempotent(
        df, folder, write_id, "log_day", _FORMAT_OPTIONS["parquet"]
    )


def compact_day_partitions(spark: SparkSession, folder: str) -> int:
    """Compact day partitions that have appended files and return their count. Run only when no stream is writing."""
    return appends.compact(spark, folder, "log_day", _FORMAT_OPTIONS["parquet"])


def mark_day_closed(spark: SparkSession, folder: str, day: str) -> None:
    """Mark a day as complete so that streams stop appending to it."""
    files.touch(spark, f"{folder}/{_CLOSED_MARKER}/{_DAY_PREFIX}{quote(day, safe='')}")


def list_closed_days(spark: SparkSession, folder: str) -> list[str]:
    """Return the days marked by :func:`mark_day_closed`."""
    return list(_list_partition_paths(spark, f"{folder}/{_CLOSED_MARKER}"))


def read_day_partitions(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    days: Sequence[str] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a day-partitioned table, listing and loading only ``days`` if given. ``log_day`` stays a string."""
    reader = spark.read.format(file_format).schema(schema)
    if days is not None and (paths_by_day := _list_partition_paths(spark, folder)):
        paths = [paths_by_day[day] for day in set(days) if day in paths_by_day]
        df = (
            reader.option("basePath", folder).load(paths)
            if paths
            else files.empty_table(spark, schema)
        )
    else:
        df = reader.load(folder)
    # Partition paths cannot distinguish an empty string from null, and ``log_day`` is never null.
    df = df.withColumn("log_day", coalesce("log_day", lit(""))).select(schema.names)
    return df if days is None else df.filter(col("log_day").isin(*days))


def read_detail(
    spark: SparkSession,
    folder: str,
    days: Sequence[str] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the detail table or its CSV copy. For CSV, null strings are replaced with empty strings."""
    detail = read_day_partitions(spark, folder, schemas.DETAIL, days, file_format)
    return detail.fillna("") if file_format == "csv" else detail


def _list_partition_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    names = [
        name
        for name in files.list_child_names(spark, folder)
        if name.startswith(_DAY_PREFIX)
    ]
    return {
        unquote(
            name.removeprefix(_DAY_PREFIX).removeprefix(_NULL_PARTITION)
        ): f"{folder}/{name}"
        for name in names
    }

"""Readers and writers for text log files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    monotonically_increasing_id,
    split,
)

from footfall import schemas
from footfall.functions.layouts import TabLine
from footfall.operators.joins import skew_safe_join
from footfall.sources import files
from footfall.workspace import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, folder or glob into one ``line`` per row. Compressed files are decompressed."""
    return spark.read.text(path, recursiveFileLookup=True).select(
        col("value").alias("line")
    )


def read_file_lines(
    spark: SparkSession, paths_by_log_type: Mapping[str, str]
) -> DataFrame:
    """Read lines from one path per log type, adding ``log_type``, ``log_file`` and the per-file ``line_no``.

    Lines are numbered within each file split, then offset by the line counts of the preceding splits.
    """
    lines = [
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("log_file"),
            col("_metadata.file_block_start").alias("part"),
            monotonically_increasing_id().alias("line_no"),
            lit(log_type).alias("log_type"),
            col("value").alias("line"),
        )
        for log_type, path in paths_by_log_type.items()
    ]
    lines = materialize(reduce(DataFrame.union, lines), "lines")
    split_keys = ["log_type", "log_file", "part"]
    splits_df = lines.groupBy(split_keys).agg(
        count("*").alias("size"), F.max("line_no").alias("last")
    )
    line_offset = F.sum("size").over(
        Window.partitionBy("log_type", "log_file").orderBy("part")
    ) - col("last")
    joined_df = skew_safe_join(
        lines, splits_df.select(*split_keys, line_offset.alias("shift")), split_keys
    )
    return joined_df.withColumn("line_no", col("line_no") + col("shift")).select(
        schemas.LOG_FILE_LINES.names
    )


def read_day_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``log_day`` and ``line`` from text files partitioned as ``log_day=...``."""
    lines_df = spark.read.schema("value string, log_day string").text(folder)
    return lines_df.select(
        coalesce("log_day", lit("")).alias("log_day"), col("value").alias("line")
    )


def stream_log_folders(
    spark: SparkSession, paths_by_log_type: Mapping[str, str], line_sep: str = "\n"
) -> DataFrame:
    """Stream ``log_type`` and ``line`` from files arriving in one folder per log type.

    Each file is read once, so it must be complete when it appears: rotate logs into the folder. Lines are split only
    on ``line_sep``, so carriage returns are preserved. A byte order mark at the start of a file is stripped.
    """
    streams = [
        files.file_stream_reader(spark)
        .text(folder, lineSep=line_sep, recursiveFileLookup=True)
        .select(lit(log_type).alias("log_type"), col("value").alias("line"))
        for log_type, folder in sorted(
            paths_by_log_type.items()
        )  # Checkpoints identify sources by position
    ]
    return reduce(DataFrame.unionByName, streams)


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write the ``line`` column as text, overwriting previous output. Fail if the folder contains other files."""
    files.require_safe_to_overwrite(lines_df.sparkSession, folder, "part-")
    lines_df.select("line").write.mode("overwrite").text(folder)


def write_formatted(formatted_df: DataFrame, folder: str) -> None:
    """Write tab-separated lines with no header or quoting, overwriting previous output."""
    write_lines(formatted_df.select(TabLine.render().alias("line")), folder)


def read_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_formatted`. Rows matching :func:`has_tab_or_newline` do not round-trip."""
    fields = (
        get(split("line", "\t"), index).alias(name)
        for index, name in enumerate(schemas.FORMATTED.names)
    )
    return read_lines(spark, folder).select(*fields)


def has_tab_or_newline() -> Column:
    """Return whether a formatted row contains a tab or line break, which unquoted TSV cannot represent."""
    return ~concat("url", "traffic", "ip").rlike(r"^[^\t\r\n]*+\z")

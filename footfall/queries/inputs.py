"""Helpers that load a dataset's tables as job inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.sources.dataset import read_table, table_pattern
from footfall.sources.topics import FolderTopic
from footfall.streaming.runs import Mode, StreamRun


def detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored detail table."""
    return read_table(spark, data_dir, "visit_detail")


def ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps IP ranges to regions."""
    return read_table(spark, data_dir, "ip_ranges")


def read_web_server_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web server log lines. Application server lines are excluded because they have no referer."""
    return (
        read_table(spark, data_dir, "access_lines")
        .filter(col("log_type") == "nginx")
        .select("line")
    )


def topic(spark: SparkSession, data_dir: str, table_name: str) -> FolderTopic:
    """Return a topic backed by a table of messages."""
    return FolderTopic(spark, table_pattern(data_dir, table_name))


def create_backlog_run(work_dir: str) -> StreamRun:
    """Create a run that processes all input, closes all windows and stops, checkpointing under ``work_dir``."""
    return StreamRun(f"{work_dir}/checkpoints", Mode.BACKLOG)

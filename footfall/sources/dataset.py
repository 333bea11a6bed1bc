"""Readers for a dataset directory, which stores each table as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.sources.files import file_stream_reader

TABLES = {
    "access_lines": schemas.LOG_FILE_LINES,
    "formatted_lines": schemas.LINES,
    "visit_detail": schemas.DETAIL,
    "detail_csv_lines": schemas.DAY_LINES,
    "raw_messages": schemas.MESSAGES,
    "visit_messages": schemas.MESSAGES,
    "visit_events": schemas.VISIT_EVENTS,
    "ip_ranges": schemas.IP_RANGES,
    "stored_reports": schemas.REPORTS,
    "serving_entries": schemas.SERVING_ENTRIES,
    "visitor_labels": schemas.VISITOR_LABELS,
}


def table_pattern(data_dir: str, name: str) -> str:
    """Return a glob matching only the named table. Streaming sources accept a single file only as a glob."""
    return f"{data_dir}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`TABLES` as a batch DataFrame."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, in_one_batch: bool = False
) -> DataFrame:
    """Read one of :data:`TABLES` as a stream. Files are unordered, so only ``in_one_batch`` preserves offset order."""
    reader = spark.readStream if in_one_batch else file_stream_reader(spark)
    return reader.schema(TABLES[name]).parquet(table_pattern(data_dir, name))

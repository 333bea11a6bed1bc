"""Batch jobs that derive additional day-partitioned tables from the detail table.

Each job overwrites only the day partitions it writes, so it can run incrementally or as a full backfill.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from footfall import schemas
from footfall.analytics.estimates import summarize_daily_regions
from footfall.analytics.profiles import profiles, aggregate_daily_visitor_activity
from footfall.analytics.traffic import content_rollup
from footfall.operators.detail import mask, refresh_regions
from footfall.sources import files
from footfall.sources.day_tables import (
    WriteResult,
    repartition_by_day,
    repartition_by_day_if_needed,
    read_day_partitions,
    write_day_partitions,
)


def write_refreshed_regions(detail: DataFrame, ip_ranges: DataFrame, path: str) -> int:
    """Write ``detail`` with refreshed regions and return the number of rows whose region changed.

    The output keeps the ``changed`` flag, which readers of the detail table ignore.
    """
    refreshed = repartition_by_day_if_needed(refresh_regions(detail, ip_ranges), detail)
    observation = Observation()
    write_day_partitions(
        refreshed.observe(observation, count_if("changed").alias("rows")), path
    )
    return observation.get["rows"]


def write_masked_detail(detail: DataFrame, path: str) -> WriteResult:
    """Write a shareable copy of ``detail`` with IP addresses masked and URL parameters removed."""
    return write_day_partitions(
        repartition_by_day_if_needed(mask(detail), detail), path
    )


def write_content_rollup(detail: DataFrame, path: str) -> WriteResult:
    """Write the content rollup, partitioned by grain and day."""
    return write_day_partitions(
        repartition_by_day(content_rollup(detail), ["grain"]), path, sections=["grain"]
    )


def read_content_rollup(
    spark: SparkSession, path: str, grain: str | None = None, day: str | None = None
) -> DataFrame:
    """Read the content rollup, optionally pruning partitions to one grain or day."""
    rollup = read_day_partitions(
        spark, path, schemas.CONTENT_ROLLUP, None if day is None else [day]
    )
    return rollup if grain is None else rollup.filter(col("grain") == grain)


def write_region_summaries(detail: DataFrame, path: str) -> WriteResult:
    """Write one visitor sketch per day and region. Sketches can be merged to estimate any longer period."""
    return write_day_partitions(
        repartition_by_day(summarize_daily_regions(detail)), path
    )


def read_region_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored visitor sketches."""
    return read_day_partitions(spark, path, schemas.REGION_SUMMARIES)


def merge_into_profiles(detail: DataFrame, path: str) -> WriteResult:
    """Update ``<path>/profiles`` from ``detail``, which must hold complete days. Merging a day is idempotent."""
    spark = detail.sparkSession
    result = write_day_partitions(
        repartition_by_day(aggregate_daily_visitor_activity(detail)), f"{path}/days"
    )
    files.overwrite_table(
        profiles(read_day_partitions(spark, f"{path}/days", schemas.VISITOR_DAYS)),
        f"{path}/profiles",
    )
    return result


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored profiles, one row per visitor."""
    schema = profiles(files.empty_table(spark, schemas.VISITOR_DAYS)).schema
    return files.read_parquet_or_empty(spark, f"{path}/profiles", schema)

"""History tables that support idempotent micro-batch appends."""

import logging
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    desc,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from footfall.functions.times import (
    MAX_CALENDAR_MS,
    format_day,
    to_epoch_ms,
    to_local_time,
)
from footfall.settings import DEFAULT_SITE, Site
from footfall.sources import appends, files
from footfall.sources.database import MAX_TEXT_LENGTH, Database

log = logging.getLogger(__name__)

# Database table names that dashboards expect for the three served metrics.
_DATABASE_TABLES = {
    "page_views": "realtime_pv_uv_stat",
    "hot_content": "realtime_hot_course_stat",
    "online_visitors": "realtime_online_user_stat",
}
# Each index is created only on tables that have all of its columns.
_INDEXES = [
    ("write_id",),
    ("window_end",),
    ("cms_type", "cms_id"),
    ("window_end", "rank_num"),
]
_PARTITION_COLUMN = "window_day"


def get_history_table_name(metric_name: str) -> str:
    """Return the name of the database table that stores a metric's history."""
    return _DATABASE_TABLES.get(metric_name, f"realtime_{metric_name}_stat")


class HistoryTable(Protocol):
    """An idempotent sink for streaming micro-batches."""

    def append(self, df: DataFrame, write_id: str) -> None:
        """Append ``df``. Replaying the last call, as a stream does after a restart, has no further effect."""


class FolderHistory:
    """Parquet-backed history table. Window and session rows are partitioned by their UTC end date."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def append(self, df: DataFrame, write_id: str) -> None:
        end_col = next(
            (name for name in ("window_end", "end_ms") if name in df.columns), None
        )
        if end_col is not None:
            df = df.withColumn(
                _PARTITION_COLUMN,
                format_day(
                    to_local_time(least(end_col, lit(MAX_CALENDAR_MS)), "+00:00")
                ),
            )
        appends.append_idempotent(
            df, self._folder, write_id, None if end_col is None else _PARTITION_COLUMN
        )

    def read(self, schema: StructType, newest: int | None = None) -> DataFrame:
        """Read all rows, or just enough of the latest day partitions to cover ``newest`` rows."""
        days = [
            name
            for name in files.list_child_names(self._spark, self._folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        if newest is None or not days:
            return files.read_parquet_or_empty(self._spark, self._folder, schema)
        paths, row_count = [], 0
        while days and row_count < max(newest, 1):
            paths.append(f"{self._folder}/{days.pop()}")
            row_count += self._spark.read.schema(schema).parquet(paths[-1]).count()
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def compact(self) -> int:
        """Compact day partitions with appended files and return their count. Run only when no stream is writing."""
        return appends.compact(self._spark, self._folder, _PARTITION_COLUMN)


class DatabaseHistory:
    """Database-backed history table for a windowed metric, with window bounds stored as local timestamps.

    Each write replaces the rows with the same ``write_id``, so manually created tables also need that string column.
    Rows with oversized strings or out-of-range timestamps are counted and quarantined as JSON in
    ``<table>_set_aside``.
    """

    def __init__(self, database: Database, table: str, site: Site = DEFAULT_SITE):
        self._database = database
        self._table = table
        self._site = site

    def create(self, schema: StructType) -> None:
        """Create the table and its indexes for ``schema`` if the table does not exist."""
        self._ensure(
            self._table,
            self._convert_bounds(
                files.empty_table(self._database.spark, schema), to_local_time
            ),
        )

    def append(self, df: DataFrame, write_id: str) -> None:
        length_violations = [
            octet_length(name) > MAX_TEXT_LENGTH
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        time_violations = [col(name) > MAX_CALENDAR_MS for name in self._bounds(df)]
        is_invalid = array_max(array(lit(False), *length_violations, *time_violations))
        self._replace(
            self._table,
            self._convert_bounds(df.filter(~is_invalid), to_local_time),
            write_id,
        )

        invalid_df = df.filter(is_invalid).select(to_json(struct("*")).alias("payload"))
        if invalid_count := invalid_df.count():
            quarantine_table = f"{self._table}_set_aside"
            log.warning(
                "%d rows do not fit %s and were written to %s",
                invalid_count,
                self._table,
                quarantine_table,
            )
            self._ensure(quarantine_table, invalid_df)
            self._database.run_transaction([self._deletion(quarantine_table, write_id)])
            self._database.append(
                invalid_df.withColumn("write_id", lit(write_id)), quarantine_table
            )

    def read(self, schema: StructType, newest: int | None = None) -> DataFrame:
        """Read the table, converting window bounds back to epoch milliseconds.

        If ``newest`` is set, use the database indexes to read only the latest windows that cover that many rows.
        """
        df = self._database.read(self._table).select(schema.names)
        if newest is not None:
            latest_rows = (
                df.select("window_end")
                .orderBy(desc("window_end"))
                .limit(newest)
                .collect()
            )
            cutoff = (
                lit(str(latest_rows[-1].window_end)).cast("timestamp_ntz")
                if latest_rows
                else col("window_end")
            )
            df = df.filter(col("window_end") >= cutoff)
        return self._convert_bounds(df, to_epoch_ms)

    def _replace(self, table: str, df: DataFrame, write_id: str) -> None:
        self._ensure(table, df)
        database = self._database
        columns = self._database.quoted(*df.columns, "write_id")
        # Task retries can stage duplicates. The digest stops DISTINCT merging rows that a collation treats as equal.
        metadata_cols = {
            "write_id": lit(write_id),
            "digest": sha2(to_json(struct(*df.columns)), 256),
        }
        with database.staged(df.withColumns(metadata_cols)) as staging_table:
            insert_sql = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM (SELECT DISTINCT * FROM {staging_table}) s"
            database.run_transaction([self._deletion(table, write_id), insert_sql])

    def _ensure(self, table: str, df: DataFrame) -> None:
        schema = StructType([*df.schema]).add("write_id", "string")
        indexes = [index for index in _INDEXES if set(index) <= set(schema.names)]
        self._database.ensure_table(table, schema, indexes=indexes)

    def _deletion(self, table: str, write_id: str) -> str:
        escaped_id = write_id.replace("'", "''")
        return f"DELETE FROM {table} WHERE {self._database.quoted('write_id')} = '{escaped_id}'"

    def _bounds(self, df: DataFrame) -> list[str]:
        return [name for name in ("window_start", "window_end") if name in df.columns]

    def _convert_bounds(
        self, df: DataFrame, convert: Callable[[Column, str], Column]
    ) -> DataFrame:
        return df.withColumns(
            {
                bound: convert(col(bound), self._site.time_zone)
                for bound in self._bounds(df)
            }
        )

"""Parquet and database storage for the six daily reports.

Both stores read and write the reports as one stacked DataFrame with the schema :data:`footfall.schemas.REPORTS`.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, explode, isnotnull, lit
from pyspark.sql.types import StructField, StructType

from footfall import schemas
from footfall.operators.reports import REPORT_NAMES
from footfall.sources import files
from footfall.sources.database import Database

# Table name and columns for each report. Dashboards depend on these names.
REPORT_TABLES = {
    "video": ("day_video_access_topn_stat", ("day", "cms_id", "times")),
    "video_city": (
        "day_video_city_access_topn_stat",
        ("day", "cms_id", "city", "times", "times_rank"),
    ),
    "video_traffic": ("day_video_traffics_topn_stat", ("day", "cms_id", "traffics")),
    "article": ("day_article_access_topn_stat", ("day", "cms_id", "times")),
    "code": ("day_code_access_topn_stat", ("day", "cms_id", "times")),
    "ip": ("day_ip_access_topn_stat", ("day", "ip", "times")),
}
_MEASURES = ("times", "traffics", "times_rank")
_STACKED_COLUMN_NAMES = {"day": "log_day", "times": "amount", "traffics": "amount"}


class ReportStore(Protocol):
    """Storage interface for the six report tables."""

    def replace_days(self, reports_df: DataFrame, days_df: DataFrame) -> None:
        """Overwrite each ``log_day`` in ``days_df`` with the rows in ``reports_df``, across all six tables.

        Existing rows for those days are deleted even if a report has no new rows. Other days are unaffected.
        """

    def read(
        self, day: str | None = None, report_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the stored rows, optionally filtered by day and report name."""


def select_reports(
    reports_df: DataFrame,
    day: str | None = None,
    report_names: Sequence[str] | None = None,
) -> DataFrame:
    """Filter stacked reports by day and report name. Both predicates are pushed down to the store."""
    if day is not None:
        reports_df = reports_df.filter(col("log_day") == day)
    return (
        reports_df
        if report_names is None
        else reports_df.filter(col("report").isin(*report_names))
    )


class FolderReportStore:
    """Stores one Parquet table per report, partitioned as ``report=<name>/log_day=<day>``.

    Dynamic partition overwrite only replaces partitions that receive rows, so a report with no rows for a day
    writes a marker row with a null ``amount``, which :meth:`read` filters out. This lets a single job overwrite
    any number of days across all six tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def load(self, reports_df: DataFrame) -> None:
        """Import existing report rows unchanged, for example from another store."""
        self._write(self._by_partition(reports_df))

    def replace_days(self, reports_df: DataFrame, days_df: DataFrame) -> None:
        partitioned_df = self._by_partition(_with_day_markers(reports_df, days_df))
        report_row_count = count("amount").over(Window.partitionBy("report", "log_day"))
        self._write(
            partitioned_df.withColumn("_size", report_row_count).filter(
                isnotnull("amount") | (col("_size") == 0)
            )
        )

    def read(
        self, day: str | None = None, report_names: Sequence[str] | None = None
    ) -> DataFrame:
        stored_df = files.read_parquet_or_empty(
            self._spark, self._folder, schemas.REPORTS
        )
        return select_reports(
            stored_df.filter(isnotnull("amount")).fillna("", ["report", "log_day"]),
            day,
            report_names,
        )

    def _by_partition(self, reports_df: DataFrame) -> DataFrame:
        """Repartition to a fixed task count, since file creation dominates the cost of writing many small reports."""
        return reports_df.repartition(
            self._spark.sparkContext.defaultParallelism, "report", "log_day"
        )

    def _write(self, reports_df: DataFrame) -> None:
        writer = reports_df.select(schemas.REPORTS.names).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self._folder, mode="overwrite", partitionBy=["report", "log_day"]
        )


class DatabaseReportStore:
    """Stores reports in :data:`REPORT_TABLES`. Creates missing tables and updates all six in one transaction."""

    def __init__(self, database: Database):
        self._database = database

    def replace_days(self, reports_df: DataFrame, days_df: DataFrame) -> None:
        database = self._database
        quoted = self._database.quoted
        for table, columns in REPORT_TABLES.values():
            key_columns = [column for column in columns if column not in _MEASURES]
            fields = [
                StructField(
                    column, schemas.REPORTS[_get_stacked_column_name(column)].dataType
                )
                for column in columns
            ]
            database.ensure_table(table, StructType(fields), key_columns)
        # Some databases reject null strings. Columns a report does not use are never copied out of the staging table.
        with database.staged(
            _with_day_markers(reports_df, days_df).fillna("")
        ) as staging_table:
            statements = []
            for report_name, (table, columns) in REPORT_TABLES.items():
                statements += [
                    f"DELETE FROM {table} WHERE {quoted('day')} IN (SELECT {quoted('log_day')} FROM {staging_table})",
                    f"INSERT INTO {table} ({quoted(*columns)}) SELECT DISTINCT {quoted(*map(_get_stacked_column_name, columns))} "
                    f"FROM {staging_table} WHERE {quoted('report')} = '{report_name}' AND {quoted('amount')} IS NOT NULL",
                ]
            database.run_transaction(statements)

    def read(
        self, day: str | None = None, report_names: Sequence[str] | None = None
    ) -> DataFrame:
        report_dfs = [files.empty_table(self._database.spark, schemas.REPORTS)]
        for report_name in REPORT_NAMES if report_names is None else report_names:
            table, columns = REPORT_TABLES[report_name]
            aliased_columns = (
                col(column).alias(_get_stacked_column_name(column))
                for column in columns
            )
            report_dfs.append(
                self._database.read(table).select(
                    lit(report_name).alias("report"), *aliased_columns
                )
            )
        return select_reports(
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
                report_dfs,
            ),
            day,
        )


def _get_stacked_column_name(column: str) -> str:
    return _STACKED_COLUMN_NAMES.get(column, column)


def _with_day_markers(reports_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Append a marker row with a null ``amount`` for each report and day being overwritten."""
    markers_df = (
        days_df.select("log_day")
        .distinct()
        .withColumn("report", explode(lit(list(REPORT_NAMES))))
    )
    return reports_df.unionByName(markers_df, allowMissingColumns=True)

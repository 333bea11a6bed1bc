"""Ranking and row numbering without sorting an entire table or large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from footfall.workspace import materialize

Ordering = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Ordering, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``. ``order`` should break all ties.

    Spark applies a constant limit on a row number both before and after the shuffle, so a group's task
    receives at most ``n`` rows from each input partition, however large the group. This holds for ``n`` up
    to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def leaderboard(df: DataFrame, order: Ordering, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, ranked in ``place``. Only those rows are moved to a single partition."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def with_global_row_number(df: DataFrame, order: Ordering) -> DataFrame:
    """Add a global 1-based row number as ``place``. ``order`` must break all ties.

    A distributed sort range-partitions the rows. Each partition is numbered independently, then offset by the
    row count of the preceding partitions. The range boundaries are sampled, so the partitions are materialized
    before they are counted: a retried task must see the same partitions.
    """
    position_columns = {
        "_range": spark_partition_id(),
        "_number": monotonically_increasing_id(),
    }
    ordered = materialize(df.orderBy(*order).withColumns(position_columns), "ranges")
    offsets, next_row_number = [], 1
    for partition_id, min_id, size in sorted(
        ordered.groupBy("_range").agg(F.min("_number"), count("*")).collect()
    ):
        offsets += [lit(partition_id), lit(next_row_number - min_id)]
        next_row_number += size
    offset = create_map(*offsets).cast("map<int, long>")[col("_range")]
    return ordered.select((col("_number") + offset).alias("place"), *df.columns)

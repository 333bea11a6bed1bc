"""Aggregate expressions shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    lit,
    nullif,
)


def visitor() -> Column:
    """Return the IP address as the visitor ID, mapping empty strings to null so that counts skip them."""
    return nullif(col("ip"), lit(""))


def total_traffic() -> Column:
    """Sum the bytes served as ``traffics``, treating nulls as 0."""
    return F.sum(coalesce("traffic", lit(0))).alias("traffics")


def traffic_aggs() -> list[Column]:
    """Return the ``pv`` (requests), ``uv`` (exact distinct visitors) and ``traffics`` aggregates.

    Spark computes a distinct count in two stages, the first keyed by group and visitor, so even a skewed group
    with a third of all requests is distributed across the cluster.
    """
    return [
        count("*").alias("pv"),
        count_distinct(visitor()).alias("uv"),
        total_traffic(),
    ]


def visitor_sketch() -> Column:
    """Aggregate IP addresses into ``visitors``, a mergeable HyperLogLog sketch (at most 8 KB, about 1% error)."""
    return hll_sketch_agg("ip", 13).alias("visitors")

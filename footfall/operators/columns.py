"""Add expensive columns to a DataFrame without re-evaluating them in downstream filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them so later filters do not recompute them.

    Spark pushes a filter through a projection by inlining the projected expressions, so a filter on five parsed
    fields would parse each line five more times. A generator acts as a pushdown barrier, and one that yields
    exactly one row stays within whole-stage codegen. Filters on other columns are still pushed down to the scan.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_columns, inline(array(record)))

"""Event-time parsing and time bucketing for detail rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_date,
    try_element_at,
)

from footfall.functions.times import to_local_seconds, parse_local_time
from footfall.operators.columns import with_columns_no_pushdown

DAY_SECONDS = 24 * 60 * 60

# Ingestion replaces unparseable timestamps with a placeholder in 1970.
_MIN_VALID_YEAR = "1971"


def timed(detail: DataFrame) -> DataFrame:
    """Keep rows with a valid ``log_time``, adding ``date`` and ``seconds`` (local wall-clock seconds since 1970).

    Ingestion does not validate ``log_time``, so placeholder, invalid and wrongly formatted values are dropped here.
    """
    filtered = detail.filter(col("log_time") >= _MIN_VALID_YEAR)
    parsed = with_columns_no_pushdown(
        filtered, _time=parse_local_time(col("log_time"))
    ).filter(isnotnull("_time"))
    return parsed.withColumns(
        {"date": to_date("_time"), "seconds": to_local_seconds(col("_time"))}
    ).drop("_time")


def slot_of_day(slot_seconds: int) -> Column:
    """Return the index of the time slot containing ``seconds``, starting from 0 at midnight."""
    return floor(col("seconds") % DAY_SECONDS / slot_seconds).cast("int")


def fill_missing_slots(
    totals: DataFrame, slot: str, slots_per_day: int, measure: str
) -> DataFrame:
    """Fill in the missing time slots for each ``date`` in ``totals``, setting their ``measure`` to 0."""
    slot_maps = totals.groupBy("date").agg(
        map_from_entries(collect_list(struct(slot, measure))).alias("_slots")
    )
    grid = slot_maps.withColumn(slot, explode(sequence(lit(0), lit(slots_per_day - 1))))
    return grid.select(
        "date",
        slot,
        coalesce(try_element_at("_slots", col(slot)), lit(0)).alias(measure),
    )

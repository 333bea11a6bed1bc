"""Validation of report rows against the key and column constraints of the report tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
)

from footfall import schemas
from footfall.operators.reports import REPORT_NAMES, is_report_key_column
from footfall.operators.salting import with_group_totals

LOADED = "loaded"
REPEAT = "repeat"
CONFLICT = "conflict"
INVALID = "invalid"

# Maximum lengths of the report tables' string columns.
MAX_DAY_LENGTH = 10
MAX_CITY_LENGTH = 50

_KEY_COLUMNS = ("cms_id", "city", "ip")
_COPIES_AT_ONCE = 1000


def validate_reports(reports: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each row of the combined reports and null out the columns its report does not use.

    The outcome is ``invalid`` if the report is unknown, a required value is null or a string is too long, and
    ``conflict`` if valid rows with the same key differ. Otherwise one row per key is ``loaded`` and its duplicates
    are marked ``repeat``.
    """
    is_known = col("report").isin(*REPORT_NAMES)
    is_regional = col("report") == "video_city"
    required = {name: is_report_key_column(name) for name in _KEY_COLUMNS} | {
        "times_rank": is_regional
    }
    df = reports.withColumns(
        {
            name: when(~is_known | is_required, col(name))
            for name, is_required in required.items()
        }
    )

    is_valid = is_known & isnotnull("amount") & (length("log_day") <= MAX_DAY_LENGTH)
    is_valid &= ~is_regional | (length("city") <= MAX_CITY_LENGTH)
    for name, is_required in required.items():
        is_valid &= ~is_required | isnotnull(name)
    key = struct("report", "log_day", *_KEY_COLUMNS)
    distinct = df.groupBy(schemas.REPORTS.names).count().withColumn("key", key)
    distinct = with_group_totals(
        distinct, ["key"], count_if(is_valid).alias("versions"), spread_by="amount"
    )

    # Explode in two steps so that a heavily duplicated row does not produce one huge array.
    batches = distinct.withColumn(
        "first", explode(sequence(lit(1), "count", lit(_COPIES_AT_ONCE)))
    )
    batch_end = least("count", col("first") + _COPIES_AT_ONCE - 1)
    exploded = batches.withColumn("copy", explode(sequence("first", batch_end)))
    outcome = (
        when(col("versions") > 1, CONFLICT)
        .when(col("copy") == 1, LOADED)
        .otherwise(REPEAT)
    )
    return exploded.select(
        *schemas.REPORTS.names,
        when(is_valid, outcome).otherwise(INVALID).alias("outcome")
    )

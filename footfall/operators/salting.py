"""Key salting for joining group aggregates back to their rows without sending a whole group to one task.

Each row gets one of 64 salts. The per-key aggregation also records the salts in use in a bitmask. Aggregates
are replicated only for those salts, so a key with one row has one copy, while a hot key is spread across
64 tasks, which adaptive query execution may split further. Hot keys do not need to be detected in advance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

SALT = "_salt"
SALTS_IN_USE = "_salts_in_use"

_NUM_SALTS = 64


def with_salt(df: DataFrame, *spread_by: str | Column) -> DataFrame:
    """Add :data:`SALT` as a hash of ``spread_by``, so that it is deterministic across task retries."""
    return df.withColumn(SALT, pmod(xxhash64(*spread_by), lit(_NUM_SALTS)).cast("int"))


def salts_in_use() -> Column:
    """Aggregate a group's salts into the :data:`SALTS_IN_USE` bitmask, with one bit per salt."""
    return bit_or(expr(f"shiftleft(1L, {SALT})")).alias(SALTS_IN_USE)


def replicate_per_salt(groups: DataFrame) -> DataFrame:
    """Replicate each row once per salt in its :data:`SALTS_IN_USE`, for joining on its key and :data:`SALT`."""
    salts = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)),
        lambda salt: bit_get(col(SALTS_IN_USE), salt) == 1,
    )
    return groups.withColumn(SALT, explode(salts)).drop(SALTS_IN_USE)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: str | Column
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, like a window function. Rows with a null key are dropped."""
    salted = with_salt(df, spread_by)
    groups = salted.groupBy(*keys).agg(*aggregates, salts_in_use())
    return salted.join(replicate_per_salt(groups), [*keys, SALT]).drop(SALT)

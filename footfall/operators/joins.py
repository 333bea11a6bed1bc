"""Joins between a large table with potentially skewed keys and a lookup table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024

# Approximate size of a hash table row with a few numeric columns.
ROW_OVERHEAD_BYTES = 64

# With threshold N, a key is hot if it has at least N rows and at least 1/N of all rows, so at most N keys are hot.
_HOT_KEY_THRESHOLD = 1000
_NUM_SALTS = 64

# Bloom filter keys per 64-bit word. At four bits per key, the false positive rate is about 1 in 200.
_KEYS_PER_WORD = 4


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
    where: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all ``df`` rows of a hot key to one task.

    A lookup within the size limit is broadcast, so ``df`` is not shuffled. A larger lookup uses a sort-merge
    join, which can spill to disk. In that case only hot keys are salted, and their lookup rows replicated, to
    spread them across tasks. A stream's hot keys cannot be detected in advance; its batch size bounds the skew.

    Args:
        on: The join keys, which must have the same names and types on both sides.
        lookup_bytes: An upper bound on the lookup's size. If omitted, a Spark job is run to estimate it.
        where: An additional join condition on non-key columns.
    """
    if (
        estimate_size_bytes(lookup) if lookup_bytes is None else lookup_bytes
    ) <= limit_bytes:
        return _join(df, broadcast(lookup), on, how, where)
    num_salts = when(
        xxhash64(*on).isin([] if df.isStreaming else _find_hot_key_hashes(df, on)),
        _NUM_SALTS,
    ).otherwise(1)
    # Unlike a random salt, the partition id is stable across task retries.
    salted = df.withColumn("_copy", spark_partition_id() % num_salts)
    replicated = lookup.withColumn("_copy", explode(sequence(lit(0), num_salts - 1)))
    return _join(salted, replicated.hint("merge"), [*on, "_copy"], how, where).drop(
        "_copy"
    )


def prefilter_by_keys(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Filter ``df`` to rows whose key is in ``lookup``, plus a few false positives, without shuffling ``df``.

    This reduces the input to a join in which most rows have no match. Only a Bloom filter of the keys is broadcast.
    It stays within the size limit however large the lookup is, at the cost of more false positives.

    Args:
        on: The join keys, which must have the same names and types on both sides.
    """
    num_words = max(
        1, min(lookup.count() // _KEYS_PER_WORD, limit_bytes // ROW_OVERHEAD_BYTES)
    )
    key_hash = xxhash64(*on)
    word_index = shiftrightunsigned(key_hash, 24) % num_words
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in positions),
    )
    bloom = lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bloom),
        [word_index == col("_word"), mask.bitwiseAND(col("_bits")) == mask],
        "semi",
    )


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return whether a row's key is hot in ``df``. Runs a Spark job to find the hot keys (at most 1,000)."""
    return xxhash64(*keys).isin(_find_hot_key_hashes(df, keys))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` as a hash table."""
    row_bytes = octet_length(struct(*df.columns).cast("string")) + ROW_OVERHEAD_BYTES
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    counts = df.select(xxhash64(*keys).alias("key")).rollup("key").count()
    top_counts = dict(
        counts.orderBy(desc("count")).limit(_HOT_KEY_THRESHOLD + 1).collect()
    )
    min_count = max(_HOT_KEY_THRESHOLD, top_counts.pop(None, 0) / _HOT_KEY_THRESHOLD)
    return [key for key, count in top_counts.items() if count >= min_count]


def _join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    if where is None:
        return df.join(lookup, list(keys), how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return df.join(
        lookup.withColumnsRenamed(key_aliases), [*key_conditions, where], how
    ).drop(*key_aliases.values())

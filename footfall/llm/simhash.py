"""Near-duplicate detection with SimHash, using covering locality-sensitive hashing (LSH) to find similar fingerprints.

Based on Pagh, "Locality-sensitive Hashing without False Negatives" (2016). For a Hamming radius ``r`` there are
``2^(r+1) - 1`` bit masks. For any two fingerprints within the radius, at least one mask clears all their differing
bits, so the pair shares a bucket in that mask's hash table and there are no false negatives.

Identical fingerprints are deduplicated first. Oversized buckets are split rather than truncated or compared pairwise:
their members differ only in the masked-out bits, so a covering family over those bits splits them without losing pairs.
"""

import random
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    map_from_arrays,
    row_number,
    struct,
    udf,
)

from footfall.llm.texts import pack_row, row_key, text_bytes
from footfall.operators.graphs import connected_components
from footfall.operators.salting import (
    SALT,
    replicate_per_salt,
    salts_in_use,
    with_group_totals,
    with_salt,
)
from footfall.workspace import materialize, ship_package

BITS = 64
SEED = 42
MAX_DISTANCE = 7

_SHINGLES_PER_BATCH = 60_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed long) and near-duplicate group ``component_id``.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, and ``component_id`` is the smallest id
    in the connected component. Texts that are null or have no words get fingerprint 0 and are matched as usual.

    Each row is fingerprinted from its own text, even if its id is null or duplicated. A group with only null ids has
    a null ``component_id``. Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row content.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    keys_to_keep = grouped.filter(col("key") == col("leader")).select("key").distinct()
    rows = docs.select(
        row_key().alias("key"),
        pack_row(docs, "text").cast("string").alias("tiebreak"),
        pack_row(docs),
    )
    row_num = row_number().over(
        Window.partitionBy("key").orderBy("tiebreak", isnull("row.text"))
    )
    return (
        rows.withColumn("place", row_num)
        .filter(col("place") == 1)
        .join(keys_to_keep, "key", "semi")
        .select("row.*")
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle forms a single shingle.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(0, np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks (signed longs) that extend ``base_mask``, such that some mask excludes any ``radius`` other bits.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits. The mask for a vector ``v`` contains the bits
    whose dot product with ``v`` is odd. For any ``radius`` vectors, some non-zero ``v`` is orthogonal to all of them.
    """
    vectors = list(range(1, 2 << radius))
    random.Random(SEED).shuffle(vectors)
    # Put the unit vectors first so that every mask gains a bit as long as more than ``radius`` bits are free.
    vectors.sort(key=lambda vector: vector.bit_count() > 1)
    free_bits = [bit for bit in range(BITS) if not base_mask >> bit & 1]
    masks = {
        base_mask
        | sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    }
    return sorted((mask + 2**63) % 2**64 - 2**63 for mask in masks)


def find_hamming_pairs(
    fingerprints: DataFrame, radius: int, max_bucket: int = 128
) -> DataFrame:
    """Return all (``source``, ``target``) pairs of the distinct ``fingerprint`` values within ``radius`` bits.

    The output may contain duplicate pairs. Buckets larger than ``max_bucket`` are split without losing any pairs.
    """
    if not 0 <= radius <= MAX_DISTANCE or max_bucket < 2**radius:
        raise ValueError(
            f"the radius must lie in [0, {MAX_DISTANCE}], and a bucket must hold 2^radius fingerprints"
        )
    members = reduce(
        DataFrame.union, _iter_candidate_buckets(fingerprints, radius, max_bucket)
    )
    buckets = members.groupBy("level", "mask", "bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    source = col("source")
    neighbors = F.filter(
        "members",
        lambda other: (other < source)
        & (bit_count(other.bitwiseXOR(source)) <= radius),
    )
    return buckets.withColumn("source", explode("members")).select(
        "source", explode(neighbors).alias("target")
    )


def _iter_candidate_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield each level's fingerprints in buckets of size 2 to ``max_bucket``. Each level halves the masked-out bits."""
    to_split, masks, level = (
        fingerprints.select("fingerprint", lit(0).cast("long").alias("mask")),
        [0],
        0,
    )
    while masks:
        families = [
            lit(build_covering_masks(radius, mask)).cast("array<long>")
            for mask in masks
        ]
        family = map_from_arrays(lit(masks).cast("array<long>"), array(*families))[
            col("mask")
        ]
        bucketed = to_split.select("fingerprint", explode(family).alias("mask"))
        if len(masks) > 1:
            bucketed = bucketed.distinct()
        bucketed = bucketed.withColumn(
            "bucket", col("fingerprint").bitwiseAND(col("mask"))
        )
        counted = with_group_totals(
            bucketed,
            ["mask", "bucket"],
            count("*").alias("size"),
            spread_by="fingerprint",
        )
        counted = materialize(counted.filter(col("size") > 1), "buckets")
        yield counted.filter(col("size") <= max_bucket).withColumn("level", lit(level))
        to_split, level = counted.filter(col("size") > max_bucket), level + 1
        masks = [row.mask for row in to_split.select("mask").distinct().collect()]


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's smallest key (null ids last) as ``leader``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    ship_package(docs.sparkSession)
    simhash_udf = udf(
        partial(simhash, shingle_words=shingle_words), "long", useArrow=True
    )
    rows = docs.select(
        row_key().alias("key"), simhash_udf(text_bytes()).alias("fingerprint")
    )
    rows = with_salt(materialize(rows, "fingerprints"), "key")
    min_key = F.min(struct(isnull("key.doc_id").alias("lacks_id"), "key")).alias(
        "first"
    )
    deduped = materialize(
        rows.groupBy("fingerprint").agg(min_key, salts_in_use()), "copies"
    )

    components = connected_components(find_hamming_pairs(deduped, max_distance)).toDF(
        "fingerprint", "component"
    )
    deduped = deduped.join(components, "fingerprint", "left").withColumn(
        "group", coalesce("component", "fingerprint")
    )
    grouped = with_group_totals(
        deduped,
        ["group"],
        F.min("first")["key"].alias("leader"),
        spread_by="fingerprint",
    )
    return rows.join(replicate_per_salt(grouped), ["fingerprint", SALT]).select(
        "key", "fingerprint", "leader"
    )

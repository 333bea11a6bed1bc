"""Sequence packing of tokenised documents using Karmarkar-Karp multiway differencing.

Documents are hash-partitioned into groups of a few megabytes, which mixes sources and avoids skew from a hot source.
Each group is tokenised and packed in one task, so text is shuffled once and token IDs are never shuffled. The result
is independent of row order and cluster configuration. The exception is a row with enough exact duplicates (same ID
and text) to fill a group: these are salted with their input partition ID so that no single task receives them all.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    octet_length,
    pmod,
    rpad,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from footfall.llm.encoders import ID_BYTES, encoder_of, pack_ids, broadcast_tokenizer
from footfall.llm.texts import sanitized_text

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)
_SEQUENCES_PER_GROUP = 1 << 32
# Hot rows beyond this limit are not salted. Each one's duplicates stay in one group and are under 0.1% of the corpus.
_MAX_SPREAD_ROWS = 1000


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    group_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each document is tokenised and terminated with ``end_id``, which ``doc_tokens`` includes. A document is split only
    where it fills a whole sequence. A piece's ``ids`` hold ``length`` tokens from position ``start`` in the document,
    placed at ``offset`` in ``sequence_id``. Pieces in a sequence are contiguous, but sequence IDs are not consecutive.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and null IDs. Ties
    are broken by a hash of ID and text. Empty input returns no rows, and other columns are ignored.

    Args:
        group_bytes: Approximate text size of each group. Larger groups need less padding but more memory.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    row_hash = xxhash64("doc_id", "text")
    partitioned = texts.withColumn(
        "group", _assign_group(texts, row_hash, group_bytes)
    ).repartition("group")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_of(tokenizer.value).encode_packed
        end_token = pack_ids([end_id])
        for group, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("group")
        ):
            pieces = (
                piece
                for row in rows
                for piece in _split_document(
                    row["doc_id"], encode(row["text"]) + end_token, capacity
                )
            )
            sequence_ids = count(group * _SEQUENCES_PER_GROUP)
            for piece_batch in _batch_pieces(pieces, max_tokens=2 * group_bytes):
                yield _pack_pieces(piece_batch, capacity, sequence_ids)

    schema = ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"])
    return partitioned.sortWithinPartitions("group", row_hash).mapInArrow(
        pack_partition, schema
    )


def build_training_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, padding to ``capacity`` unless ``n_tokens`` is a power of two."""
    ordered_ids = array_sort(collect_list(struct("offset", "ids")))["ids"]
    token_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), token_ids.alias("ids")
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.withColumn(
        "ids", rpad("ids", padded_length * ID_BYTES, lit(pack_ids([pad_id])))
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Group the indices of ``lengths`` into balanced bins, adding one bin at a time until none exceeds ``capacity``."""
    min_bins = max(
        math.ceil(sum(lengths) / capacity),
        sum(2 * length > capacity for length in lengths),
    )
    for n_bins in range(min_bins, len(lengths) + 1):
        bins = karmarkar_karp_partition(lengths, n_bins)
        if all(total <= capacity for total, _ in bins):
            return [indices for _, indices in bins]
    raise ValueError("a length exceeds the capacity")


def karmarkar_karp_partition(
    lengths: Sequence[int], n_bins: int
) -> list[tuple[int, list[int]]]:
    """Partition ``lengths`` into at most ``n_bins`` ``(total, indices)`` bins using the largest differencing method.

    Each length starts as its own partial partition. The two partitions with the largest spread are merged, pairing
    the largest bin of one with the smallest of the other, until one remains. Each partition is a heap of its
    non-empty bins, so a merge only iterates over the smaller of the two.
    """
    partitions = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_total, first), (_, _, other_max_total, second) = (
            heapq.heappop(partitions),
            heapq.heappop(partitions),
        )
        bins, incoming_bins = (
            (first, second) if len(first) >= len(second) else (second, first)
        )
        incoming_bins.sort(reverse=True)
        n_empty = n_bins - len(bins)
        for i, (total, indices) in enumerate(incoming_bins[n_empty:], n_empty):
            smallest_total, smallest_indices = heapq.heappop(bins)
            incoming_bins[i] = (smallest_total + total, smallest_indices + indices)
        for incoming_bin in incoming_bins:
            heapq.heappush(bins, incoming_bin)
        min_total = bins[0][0] if len(bins) == n_bins else 0
        max_total = max(max_total, other_max_total, max(incoming_bins)[0])
        heapq.heappush(partitions, (min_total - max_total, tiebreaker, max_total, bins))
    return partitions[0][-1] if partitions else []


def _assign_group(texts: DataFrame, row_hash: Column, group_bytes: int) -> Column:
    """Return each row's group ID. Scans once, without shuffling text, to size the corpus and find hot rows to salt."""
    sizes = texts.select(
        row_hash.alias("hash"), (octet_length("text").cast("long") + 1).alias("bytes")
    )
    sizes = sizes.groupBy("hash").agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("copies")
    )
    hot_hash = when((col("copies") > 1) & (col("bytes") > group_bytes), col("hash"))
    sizes = (
        sizes.withColumn("hash", hot_hash)
        .rollup("hash")
        .agg(F.sum("bytes").alias("bytes"))
    )
    top_sizes = (
        sizes.orderBy(desc("bytes"), "hash").limit(_MAX_SPREAD_ROWS + 2).collect()
    )
    n_groups = math.ceil(top_sizes[0].bytes / group_bytes) if top_sizes else 1
    if hashes_to_salt := [row.hash for row in top_sizes if row.hash is not None]:
        # Unlike a random salt, the partition ID is stable across task retries.
        row_hash = when(
            row_hash.isin(hashes_to_salt), xxhash64(row_hash, spark_partition_id())
        ).otherwise(row_hash)
    return pmod(row_hash, lit(n_groups))


def _split_document(
    doc_id: int | None, token_ids: bytes, capacity: int
) -> Iterator[_Piece]:
    n_tokens = len(token_ids) // ID_BYTES
    for start in range(0, n_tokens, capacity):
        length = min(capacity, n_tokens - start)
        yield _Piece(
            doc_id,
            start,
            length,
            n_tokens,
            token_ids[start * ID_BYTES : (start + length) * ID_BYTES],
        )


def _batch_pieces(pieces: Iterable[_Piece], max_tokens: int) -> Iterator[list[_Piece]]:
    """Batch pieces by ``max_tokens``. A group needs several batches only if it has a huge document or a hot row."""
    batch, n_tokens = [], 0
    for piece in pieces:
        if n_tokens >= max_tokens:
            yield batch
            batch, n_tokens = [], 0
        batch.append(piece)
        n_tokens += piece.length
    yield batch


def _pack_pieces(
    pieces: list[_Piece], capacity: int, sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    short_pieces = [piece for piece in pieces if piece.length < capacity]
    sequences = [[piece] for piece in pieces if piece.length == capacity]
    sequences += [
        [short_pieces[i] for i in indices]
        for indices in pack_windows([piece.length for piece in short_pieces], capacity)
    ]
    rows = []
    for sequence, sequence_id in zip(sequences, sequence_ids, strict=False):
        offset = 0
        for piece in sequence:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                    piece.ids,
                )
            )
            offset += piece.length
    return pa.record_batch(list(zip(*rows, strict=True)), schema=_PIECE_SCHEMA)

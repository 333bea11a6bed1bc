"""Byte-level BPE encoding and decoding, with chunk-level deduplication so that repeated text is encoded once.

Texts are split by content-defined chunking: a rolling hash picks boundaries from nearby bytes only, so a passage
yields the same chunks wherever it occurs. Repeated chunks are identified by digest, encoded once from the first
document that contains them, and joined back to their documents. A boundary may fall inside a word, so the tokens
around it are then re-encoded until they agree with both sides.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    map_from_entries,
    posexplode,
    struct,
    udf,
)

from footfall.llm.encoders import Encoder, encoder_of, pack_ids, broadcast_tokenizer
from footfall.llm.texts import pack_row, row_key, slice_by_bytes, text_bytes
from footfall.operators.salting import (
    SALT,
    SALTS_IN_USE,
    replicate_per_salt,
    salts_in_use,
    with_salt,
)
from footfall.workspace import IterationCheckpointer, releasing_shuffles

_GEAR_TABLE = np.random.RandomState(0).randint(0, 1 << 32, 256, np.uint32)
_WORD_END = re.compile(rb"[^\s]\s")

# A chunk's ids are replicated to one more task per this many occurrences, up to the total number of salts.
_OCCURRENCES_PER_SALT = 64


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Replace ``text`` with token ``ids``, and add the total and reused chunk counts, ``n_chunks`` and ``n_reused``.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding, and are stored as
    little-endian unsigned 32-bit integers. They do not depend on ``chunk_bytes``, the mean chunk size.

    A null or empty text yields no token ids. Document ids may be null or duplicated, duplicate rows are preserved,
    and empty input gives empty output. Other columns pass through unless they collide with an output column.

    Args:
        round_trip: Also return the ``text`` decoded from the ids. Calling :func:`decode_documents` separately gives
            the same result, but needs a second Python worker per task.
    """
    tokenizer = _broadcast_lossless_tokenizer(docs, tokenizer_file)
    with releasing_shuffles(docs.sparkSession):
        occurrences = _find_repeated_chunks(docs, chunk_bytes)

    # Texts are shuffled once, for the join with their chunks. Compressing them cuts disk usage by a third.
    @udf("binary", useArrow=True)
    def compress(text: bytes) -> bytes:
        return zstandard.compress(text, level=1)

    @udf("ids binary, n_chunks long, n_reused long, text string", useArrow=True)
    def encode_document(
        compressed: bytes, reused_ids: dict[int, bytes] | None
    ) -> tuple:
        encoder = encoder_of(tokenizer.value)
        reused_ids = reused_ids or {}
        ids = []
        chunks = split_chunks(zstandard.decompress(compressed), chunk_bytes)
        for index, chunk in enumerate(chunks):
            if index in reused_ids:
                extend_with_boundary_repair(
                    ids,
                    np.frombuffer(reused_ids[index], _id_dtype(encoder)).tolist(),
                    encoder,
                )
            else:
                extend_with_boundary_repair(ids, encoder.encode(_text(chunk)), encoder)
        packed = pack_ids(ids)
        return (
            packed,
            len(chunks),
            len(reused_ids),
            encoder.decode(packed) if round_trip else None,
        )

    passthrough = pack_row(docs, "text", "ids", "n_chunks", "n_reused")
    keyed = docs.select(
        passthrough, row_key().alias("key"), compress(text_bytes()).alias("text")
    )
    keyed = keyed.join(
        _encode_repeated_chunks(keyed, occurrences, tokenizer, chunk_bytes),
        "key",
        "left",
    )
    encoded = keyed.select(
        "row", encode_document("text", "known").alias("encoded")
    ).select("row.*", "encoded.*")
    return encoded if round_trip else encoded.drop("text")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer = _broadcast_lossless_tokenizer(encoded, tokenizer_file)
    decode = udf(
        lambda ids: encoder_of(tokenizer.value).decode(ids or b""),
        "string",
        useArrow=True,
    )
    return encoded.withColumn("text", decode("ids"))


def split_chunks(text: bytes, mean_bytes: int) -> list[bytes]:
    """Split UTF-8 text at character boundaries where the gear hash of the last 16 bytes is below a threshold.

    Each word is split at most once, so that a long run without whitespace is not re-encoded repeatedly.
    """
    data = np.frombuffer(text, np.uint8)
    rolling_hash = _GEAR_TABLE.take(data)
    for width in (1, 2, 4, 8):
        rolling_hash[width:] += rolling_hash[:-width] << np.uint32(2 * width)
    boundaries, search_start = [0], 0
    for offset in np.flatnonzero(
        rolling_hash <= ((1 << 32) - 1) // mean_bytes
    ).tolist():
        if text[offset] & 0xC0 != 0x80:
            if _WORD_END.search(text, search_start, offset):
                boundaries.append(offset)
            search_start = offset
    return [
        text[start:end]
        for start, end in pairwise([*boundaries, len(text)])
        if start < end
    ]


def extend_with_boundary_repair(
    ids: list[int], next_ids: list[int], encoder: Encoder
) -> None:
    """Extend ``ids`` in place with ``next_ids``, merging two exact encodings into that of the concatenated text.

    A window around the boundary is re-encoded, growing by one word on each side until its first and last ids are
    unchanged. The window is aligned to word boundaries, which no split pattern or special token looks across. A
    sequence is the canonical BPE encoding if every adjacent pair is, so ids outside the window do not change.
    """
    if not ids or not next_ids:
        ids += next_ids
        return
    token_bytes = encoder.token_bytes
    n_next = len(next_ids)
    start, end = len(ids), 0
    while True:
        start = next(
            (
                i
                for i in range(start - 1, 0, -1)
                if _is_word_boundary(ids, i, token_bytes)
            ),
            0,
        )
        end = next(
            (
                i
                for i in range(end + 1, n_next)
                if _is_word_boundary(next_ids, i, token_bytes)
            ),
            n_next,
        )
        window = ids[start:] + next_ids[:end]
        reencoded = encoder.encode(
            _text(b"".join(map(token_bytes.__getitem__, window)))
        )
        if (start == 0 or reencoded[0] == window[0]) and (
            end == n_next or reencoded[-1] == window[-1]
        ):
            ids[start:] = reencoded + next_ids[end:]
            return


def _is_word_boundary(ids: list[int], position: int, token_bytes: list[bytes]) -> bool:
    """Check whether the token starts with ASCII whitespace and is not preceded by any Unicode whitespace."""
    if not token_bytes[ids[position]][:1].isspace():
        return False
    preceding = b"".join(
        map(token_bytes.__getitem__, ids[max(position - 3, 0) : position])
    )
    return not _text(preceding)[-1].isspace()


def _find_repeated_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per occurrence of a repeated chunk: document ``key``, chunk ``number``, ``digest`` and salt."""

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            digests = [
                list(map(_digest, split_chunks(text, chunk_bytes)))
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digests": pa.array(digests, pa.list_(pa.binary())),
                }
            )

    texts = docs.select(row_key().alias("key"), text_bytes().alias("text"))
    chunks = texts.mapInArrow(
        hash_chunks, "key struct<doc_id: long, text_hash: long>, digests array<binary>"
    )
    chunks = with_salt(
        chunks.select("key", posexplode("digests").alias("number", "digest")), "key"
    )

    repeated = (
        chunks.groupBy("digest")
        .agg(count("*").alias("uses"), salts_in_use())
        .filter(col("uses") > 1)
    )
    occurrences = chunks.join(replicate_per_salt(repeated), ["digest", SALT])
    reduced_salt = (col(SALT) % ceil(col("uses") / _OCCURRENCES_PER_SALT)).cast("int")
    return IterationCheckpointer(docs.sparkSession, "shared-chunks").advance(
        occurrences.withColumn(SALT, reduced_salt).drop("uses")
    )


def _encode_repeated_chunks(
    docs: DataFrame, occurrences: DataFrame, tokenizer: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Encode each repeated chunk once and return ``known``, a map of chunk number to ids, per ``key`` that has any.

    ``docs`` holds compressed texts. All its columns are kept in the join, as in the caller's join, so that both
    reuse the same shuffle.
    """

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            encoder, records = encoder_of(tokenizer.value), []
            for compressed, requested in zip(
                batch["text"].to_pylist(), batch["wanted"].to_pylist(), strict=True
            ):
                chunks = split_chunks(zstandard.decompress(compressed), chunk_bytes)
                for chunk in requested:
                    ids = np.array(
                        encoder.encode(_text(chunks[chunk["number"]])),
                        _id_dtype(encoder),
                    )
                    records.append(
                        {
                            "digest": chunk["digest"],
                            "ids": ids.tobytes(),
                            SALTS_IN_USE: chunk[SALTS_IN_USE],
                        }
                    )
            yield pa.RecordBatch.from_pylist(records)

    first_seen = occurrences.groupBy("digest").agg(
        F.min(struct("key", "number")).alias("first"), salts_in_use()
    )
    requested = collect_list(struct("first.number", "digest", SALTS_IN_USE)).alias(
        "wanted"
    )
    sources = docs.join(
        first_seen.groupBy(col("first.key").alias("key")).agg(requested), "key"
    ).dropDuplicates(["key"])
    encoded = sources.mapInArrow(
        encode_chunks, f"digest binary, ids binary, {SALTS_IN_USE} long"
    )

    # The join adds the chunk's ids to every occurrence, so these deceptively small partitions must not be coalesced.
    repartitioned = occurrences.repartition(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "digest", SALT
    )
    ids_map = map_from_entries(array_distinct(collect_list(struct("number", "ids"))))
    return (
        repartitioned.join(replicate_per_salt(encoded), ["digest", SALT])
        .groupBy("key")
        .agg(ids_map.alias("known"))
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], 4 << 20)
    )


def _broadcast_lossless_tokenizer(df: DataFrame, tokenizer_file: str) -> Broadcast:
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_file)
    if not encoder_of(tokenizer.value).is_lossless:
        raise ValueError(
            f"{tokenizer_file} is not a byte-level BPE that keeps the text as it is"
        )
    return tokenizer


def _digest(chunk: bytes) -> bytes:
    return hashlib.sha256(chunk).digest()[:16]


def _id_dtype(encoder: Encoder) -> str:
    return "<u2" if len(encoder.token_bytes) <= 1 << 16 else "<u4"


def _text(utf8: bytes) -> str:
    return utf8.decode(errors="replace")

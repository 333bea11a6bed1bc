"""Exact substring deduplication with a partitioned suffix array.

The full array is never built on one node. Suffixes are partitioned so that equal windows share a bucket (see
:mod:`~footfall.llm.segments`), each bucket is sorted by the deep-shallow method (see
:mod:`~footfall.llm.suffix_sort`), and only the repeated spans are joined back to their documents.

Very frequent passages do not cause bucket skew. Their duplicates are resolved map-side, and the windows of a hot
anchor are partitioned individually by a hash of their full content.

Suffixes are shuffled in compressed blocks, one for each bucket that a task writes to. If there are so many buckets
that the blocks would be tiny, partitioning runs in stages: first into a few coarse buckets, then into finer ones.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    flatten,
    isnotnull,
    octet_length,
    udf,
    when,
)

from footfall.llm.segments import MAX_WINDOW, Segments, mean_windows
from footfall.llm.suffix_sort import WORD_BYTES
from footfall.llm.texts import (
    pack_row,
    byte_buffer,
    slice_by_key,
    slice_by_bytes,
    text_bytes,
)
from footfall.workspace import materialize, releasing_shuffles, ship_package

# Caps the broadcast size (four bytes per anchor). Any further anchors are not split, which gives the same result.
MAX_HOT_ANCHORS = 1_000_000

_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_Block = tuple[int, bytes, bytes | None]
_BLOCK_SCHEMA = "bucket long, header binary, body binary"
_SPAN_SCHEMA = "doc_id long, text_hash int, span long"
_SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("text_hash", "<i4"), ("span", "<i8")])
_RESULT_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
)

_BATCH_BYTES = 8 << 20
_BLOCK_BATCH_BYTES = 16 << 20
_SEGMENTS_PER_BATCH = 30_000
_HOT_ANCHOR_SAMPLE_HITS = 64


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = 50,
    whole_characters: bool = False,
    passes: int = 2,
    bucket_bytes: int = 16 << 20,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Replaces each row's ``text`` with ``kept_bytes`` and adds ``removed_spans``: the maximal removed runs, as
    half-open ranges of the text's UTF-8 bytes. Substrings are matched against the original input, never cross
    document boundaries, and may overlap. A substring that repeats only within one document is kept.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other, and rows with a
    null id are excluded from matching. Duplicate rows are preserved and empty input returns no rows. Other columns
    are kept unless their names collide with an output column.

    ``docs`` should be a stored table: it is read several times, and a retried task must see its rows in the same
    order.

    Args:
        whole_characters: Expand spans to character boundaries so that the remaining text is valid UTF-8.
        passes: Number of passes used to sort the buckets. Each reads the texts once and frees its shuffle files,
            so more passes need less disk.
        bucket_bytes: Approximate amount of text that one task sorts at a time. Does not affect the result.
        fan_out: Maximum fan-out per partitioning stage. Each extra stage adds a shuffle but gives the same result.
    """
    if not WORD_BYTES <= min_length < MAX_WINDOW:
        raise ValueError(f"min_length must lie in [{WORD_BYTES}, {MAX_WINDOW})")
    if passes < 1 or fan_out < 2:
        raise ValueError("passes must be at least 1 and fan_out at least 2")
    ship_package(docs.sparkSession)
    rows = docs.select(
        pack_row(docs, "text", "kept_bytes", "removed_spans"),
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_bytes()).alias("text_hash"),
        text_bytes().alias("text"),
    )
    spans = _find_repeated_spans(
        rows.drop("row").filter(isnotnull("doc_id")),
        min_length,
        passes,
        bucket_bytes,
        fan_out,
    )
    remove_udf = udf(
        partial(_remove_spans, whole_characters=whole_characters),
        _RESULT_SCHEMA,
        useArrow=True,
    )
    return (
        rows.join(spans, _ROW_KEY_COLUMNS, "left")
        .select("row", remove_udf("text", "spans").alias("cut"))
        .select("row.*", "cut.*")
    )


def deduplicate_substrings(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Deduplicate the ``text`` column with :func:`remove_repeated_spans`, preserving all rows and columns.

    Only whole characters are removed. A fully duplicated text becomes empty, and a null text stays null.
    """
    rows = docs.select(
        "doc_id", "text", isnotnull("text").alias("has_text"), pack_row(docs, "text")
    )
    deduped = remove_repeated_spans(rows, min_length, whole_characters=True)
    text = when(col("has_text"), col("kept_bytes").cast("string"))
    return deduped.select(
        *(
            (text if name.lower() == "text" else col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def plan_bucket_counts(n_buckets: int, fan_out: int) -> list[int]:
    """Return the bucket count per stage, reaching ``n_buckets`` in the fewest stages. Each count divides the next."""
    n_stages = next(n_stages for n_stages in count(1) if fan_out**n_stages >= n_buckets)
    factor = next(factor for factor in count(1) if factor**n_stages >= n_buckets)
    return [factor**stage for stage in range(1, n_stages + 1)]


def _find_repeated_spans(
    texts: DataFrame, window: int, passes: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Return the ``spans`` of each row with repeats: unsorted, possibly overlapping, as ``start << 32 | end``."""
    spark = texts.sparkSession
    segments_per_bucket = bucket_bytes / (window + mean_windows(window))
    n_segments = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / mean_windows(window)
    n_buckets = max(
        math.ceil(n_segments / segments_per_bucket / passes),
        spark.sparkContext.defaultParallelism,
    )
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(texts, window, segments_per_bucket / 4)
    )
    results = []
    with releasing_shuffles(spark):
        for pass_id in range(passes):
            first, *rest = (
                _BlockPartitioner(window, n, passes, pass_id, hot_anchors)
                for n in plan_bucket_counts(n_buckets, fan_out)
            )
            blocks = texts.mapInArrow(first.deal, _BLOCK_SCHEMA)
            for partitioner in rest:
                # A coarse bucket can span multiple tasks, so adaptive query execution may split it.
                blocks = blocks.hint("rebalance", "bucket").sortWithinPartitions(
                    "bucket"
                )
                blocks = blocks.mapInArrow(partitioner.relay, _BLOCK_SCHEMA)
            spans = blocks.groupBy("bucket").applyInArrow(
                lambda bucket: _find_bucket_repeats(bucket, window), _SPAN_SCHEMA
            )
            results.append(
                materialize(
                    spans.groupBy(*_ROW_KEY_COLUMNS).agg(
                        collect_list("span").alias("spans")
                    ),
                    "repeats",
                )
            )
    return (
        reduce(DataFrame.union, results)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(flatten(collect_list("spans")).alias("spans"))
    )


def _find_hot_anchors(texts: DataFrame, window: int, min_segments: float) -> np.ndarray:
    """Find anchors with roughly ``min_segments`` or more segments. Sampling affects partitioning, not the result."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _iter_segments(batches, window):
            yield pa.record_batch({"anchor": segments.rows["anchor"].astype(np.int64)})

    fraction = min(1.0, _HOT_ANCHOR_SAMPLE_HITS / min_segments)
    counts = (
        texts.sample(fraction, seed=0)
        .mapInArrow(extract_anchors, "anchor long")
        .groupBy("anchor")
        .count()
    )
    hot = (
        counts.filter(col("count") >= min_segments * fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_ANCHORS)
    )
    return np.array([row.anchor for row in hot.collect()], np.uint32)


def _iter_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Segments]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
            chunk = batch[row_slice]
            yield Segments.cut(
                window,
                *byte_buffer(chunk["text"]),
                *(chunk[name].to_numpy() for name in _ROW_KEY_COLUMNS),
            )


@dataclass(frozen=True)
class _BlockPartitioner:
    """Partitions texts into shuffle blocks for one pass. A block with a null body holds already resolved spans."""

    window: int
    buckets: int
    passes: int
    number: int
    hot_anchors: Broadcast

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _iter_segments(batches, self.window):
            yield from _to_record_batches(
                self._blocks(
                    segments.where(segments.rows["anchor"] % self.passes == self.number)
                )
            )

    def relay(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repartition blocks from coarser buckets, decompressing a bounded amount at a time.

        No duplicates are resolved here: shuffled blocks arrive in any order, and retries must partition identically.
        """
        for batch in batches:
            yield from _to_record_batches(
                self._span_blocks(_read_resolved_spans(batch))
            )
            unresolved = batch.drop_null()
            sizes = np.array(
                [
                    zstandard.frame_content_size(body.as_buffer())
                    for body in unresolved["body"]
                ],
                np.int64,
            )
            for row_slice in slice_by_key(np.cumsum(sizes) // _BLOCK_BATCH_BYTES):
                segments = _unpack_segments(unresolved[row_slice], self.window)
                is_hot = self._is_hot(segments)
                yield from _to_record_batches(
                    self._segment_blocks(
                        segments.where(~is_hot), segments.where(is_hot)
                    )
                )

    def _blocks(self, segments: Segments) -> Iterator[_Block]:
        is_repeat = segments.is_repeat()
        is_hot = self._is_hot(segments)
        unsplit = segments.where(~is_repeat & ~is_hot)
        windows = segments.where(~is_repeat & is_hot).single_windows()
        is_repeat_window = windows.is_repeat()
        resolved = np.concatenate(
            [
                _merge_into_spans(segments.where(is_repeat)),
                _merge_into_spans(windows.where(is_repeat_window)),
            ]
        )
        yield from self._segment_blocks(unsplit, windows.where(~is_repeat_window))
        yield from self._span_blocks(resolved)

    def _is_hot(self, segments: Segments) -> np.ndarray:
        return np.isin(segments.rows["anchor"], self.hot_anchors.value)

    def _segment_blocks(self, unsplit: Segments, windows: Segments) -> Iterator[_Block]:
        compressor = zstandard.ZstdCompressor(level=1)
        for part, keys in (
            (unsplit, unsplit.rows["anchor"] // self.passes),
            (windows, windows.first_window_hashes()),
        ):
            for bucket, indices in self._by_bucket(keys):
                yield bucket, *part.take(indices).pack(compressor)

    def _span_blocks(self, resolved: np.ndarray) -> Iterator[_Block]:
        for bucket, indices in self._by_bucket(
            resolved["doc_id"] ^ resolved["span"] >> 32
        ):
            yield bucket, resolved.take(indices).tobytes(), None

    def _by_bucket(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        buckets = (keys % self.buckets).astype(np.min_scalar_type(self.buckets))
        order = np.argsort(buckets, kind="stable")
        for run in slice_by_key(buckets[order]):
            yield int(buckets[order[run.start]]), order[run]


def _to_record_batches(blocks: Iterable[_Block]) -> Iterator[pa.RecordBatch]:
    if blocks := list(blocks):
        buckets, headers, bodies = zip(*blocks, strict=True)
        yield pa.record_batch(
            {
                "bucket": buckets,
                "header": headers,
                "body": pa.array(bodies, pa.binary()),
            }
        )


def _read_resolved_spans(blocks: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(
        b"".join(blocks["header"].filter(blocks["body"].is_null()).to_pylist()),
        _SPAN_DTYPE,
    )


def _unpack_segments(blocks: pa.Table | pa.RecordBatch, window: int) -> Segments:
    return Segments.unpack(
        window, blocks["header"].to_pylist(), blocks["body"].to_pylist()
    )


def _find_bucket_repeats(blocks: pa.Table, window: int) -> pa.Table:
    """Find the repeated spans in one bucket. Whole segments are ranked first to avoid expanding duplicates."""
    span_arrays = [_read_resolved_spans(blocks)]
    if len(unresolved := blocks.drop_null()):
        segments = _unpack_segments(unresolved, window).with_shared_anchor()
        anchors = segments.rows["anchor"]
        for run in slice_by_key(
            np.searchsorted(anchors, anchors) // _SEGMENTS_PER_BATCH
        ):
            chunk = segments.take(np.arange(run.start, run.stop))
            is_repeat = chunk.is_repeat()
            windows = chunk.where(~is_repeat).with_shared_anchor().single_windows()
            span_arrays += [
                _merge_into_spans(chunk.where(is_repeat)),
                _merge_into_spans(windows.where(windows.is_repeat())),
            ]
    spans = np.concatenate(span_arrays)
    return pa.table(
        {name: np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names}
    )


def _merge_into_spans(segments: Segments) -> np.ndarray:
    """Return the byte spans covered by ``segments``, merging consecutive segments from the same text."""
    rows = segments.rows
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = rows["start"][1:] != (rows["start"] + rows["windows"])[:-1]
    for name in _ROW_KEY_COLUMNS:
        is_boundary[1:-1] |= rows[name][1:] != rows[name][:-1]
    first_segs = segments.where(is_boundary[:-1])
    last_segs = segments.where(is_boundary[1:])
    spans = np.empty(len(first_segs.rows), _SPAN_DTYPE)
    spans["doc_id"], spans["text_hash"] = (
        first_segs.rows["doc_id"],
        first_segs.rows["text_hash"],
    )
    spans["span"] = first_segs.rows["start"].astype(np.int64) << 32 | (
        last_segs.rows["start"] + last_segs.lengths
    )
    return spans


def _remove_spans(
    text: bytes, spans: list[int] | None, whole_characters: bool
) -> tuple[bytes, list[tuple[int, int]]]:
    removed: list[tuple[int, int]] = []
    for span in sorted(spans or ()):
        start, end = divmod(span, 1 << 32)
        while whole_characters and _is_continuation_byte(text, start):
            start -= 1
        while whole_characters and _is_continuation_byte(text, end):
            end += 1
        if removed and start <= removed[-1][1]:
            removed[-1] = (removed[-1][0], max(end, removed[-1][1]))
        else:
            removed.append((start, end))
    bounds = [0, *(offset for span in removed for offset in span), len(text)]
    return (
        b"".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ),
        removed,
    )


def _is_continuation_byte(text: bytes, position: int) -> bool:
    return position < len(text) and text[position] & 0xC0 == 0x80

"""Text segments used to shuffle suffixes between tasks.

A window is the first ``window`` bytes of a suffix. Its anchor (minimizer) is the short substring with the smallest
hash. Equal windows have equal anchors, so the anchor can be the partition key of a suffix array. Adjacent windows
usually share an anchor and are shuffled as one segment, costing about 4 bytes per corpus byte instead of 50.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.suffix_sort import WORD_BYTES, rank_suffixes, uint64_view
from footfall.llm.texts import run_starts

MAX_WINDOW = 4096

# Per-segment block header: document key, start offset in the document, window count and anchor offset.
_HEADER_FIELDS = [
    ("doc_id", "<i8"),
    ("text_hash", "<i4"),
    ("start", "<i4"),
    ("windows", "<i2"),
    ("anchor_at", "<i2"),
]
_HEADER_BYTES = np.dtype(_HEADER_FIELDS).itemsize
_SEGMENT = np.dtype([*_HEADER_FIELDS, ("anchor", "<u4"), ("offset", "<i8")])

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_IN_CACHE = 1 << 15


def anchor_length(window: int) -> int:
    """Return the anchor length in bytes. Longer anchors collide less often; shorter ones produce longer segments."""
    return max(WORD_BYTES, min(32, 2 * window // 5))


def mean_windows(window: int) -> float:
    """Return the expected number of windows per segment."""
    return (window - anchor_length(window) + 2) / 2


@dataclass(frozen=True)
class Segments:
    """Runs of consecutive windows sharing an anchor. Each entry in ``rows`` stores its ``offset`` into ``text``."""

    window: int
    text: np.ndarray
    rows: np.ndarray

    @classmethod
    def cut(
        cls,
        window: int,
        text: np.ndarray,
        bounds: np.ndarray,
        doc_ids: np.ndarray,
        text_hashes: np.ndarray,
    ) -> "Segments":
        """Split the documents delimited by ``bounds`` in ``text`` into segments. No window crosses a boundary."""
        text = _pad_text(text, window)
        changes, anchors = map(
            np.concatenate,
            zip(*_find_anchor_changes(text, int(bounds[-1]), window), strict=True),
        )
        stops = np.maximum(bounds[1:] - window + 1, bounds[:-1])
        split_points = np.sort(np.concatenate([changes, bounds, stops]))
        starts = split_points[:-1]
        sizes = np.diff(split_points)
        doc_indices = np.searchsorted(bounds[:-1], starts, "right") - 1
        is_valid = (sizes > 0) & (starts < stops[doc_indices])
        starts = starts[is_valid]
        doc_indices = doc_indices[is_valid]
        rows = np.empty(len(starts), _SEGMENT)
        rows["doc_id"], rows["text_hash"], rows["start"] = (
            doc_ids[doc_indices],
            text_hashes[doc_indices],
            starts - bounds[doc_indices],
        )
        rows["windows"], rows["offset"] = sizes[is_valid], starts
        rows["anchor_at"] = (
            anchors[np.searchsorted(changes, starts, "right") - 1] - starts
        )
        return cls(window, text, rows)._with_anchors()

    @classmethod
    def unpack(
        cls, window: int, headers: list[bytes], bodies: list[bytes]
    ) -> "Segments":
        """Deserialize and concatenate blocks produced by :meth:`pack`."""
        decompress = zstandard.ZstdDecompressor().decompress
        planes = np.hstack(
            [
                np.frombuffer(decompress(header), np.uint8).reshape(_HEADER_BYTES, -1)
                for header in headers
            ]
        )
        rows = np.empty(planes.shape[1], _SEGMENT)
        _header_bytes(rows)[:] = planes.T
        segments = cls(
            window,
            _pad_text(
                np.frombuffer(b"".join(map(decompress, bodies)), np.uint8), window
            ),
            rows,
        )
        rows["offset"] = np.cumsum(segments.lengths) - segments.lengths
        return segments._with_anchors()

    def pack(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Serialize to a compressed ``(header, body)`` block. The header uses byte planes for better compression."""
        max_length = int(self.lengths.max())
        padded = sliding_window_view(self.text, max_length)[self.rows["offset"]]
        body = padded[np.arange(max_length, dtype=np.int16) < self.lengths[:, None]]
        return compressor.compress(
            _header_bytes(self.rows).T.tobytes()
        ), compressor.compress(body)

    @property
    def lengths(self) -> np.ndarray:
        return self.rows["windows"] + (self.window - 1)

    def take(self, indices: np.ndarray) -> "Segments":
        return replace(self, rows=self.rows.take(indices))

    def where(self, mask: np.ndarray) -> "Segments":
        return self.take(np.flatnonzero(mask))

    def single_windows(self) -> "Segments":
        """Explode into one segment per window."""
        counts = self.rows["windows"].astype(np.int64)
        rows = self.rows.repeat(counts)
        window_offsets = np.arange(len(rows)) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        rows["windows"] = 1
        rows["offset"] += window_offsets
        rows["start"] += window_offsets
        rows["anchor_at"] -= window_offsets
        return replace(self, rows=rows)

    def first_window_hashes(self) -> np.ndarray:
        return self._hashes(self.rows["offset"], self.window)

    def with_shared_anchor(self) -> "Segments":
        """Keep segments whose anchor occurs in multiple documents. Only these can contain duplicate windows."""
        return self.take(self._contested(self.rows["anchor"])[0])

    def is_repeat(self) -> np.ndarray:
        """Use suffix ranks to flag segments that duplicate one from a document with a smaller ID."""
        shape_keys = (
            self.rows["anchor_at"].astype(np.int64) * MAX_WINDOW + self.rows["windows"]
        )
        candidates, bucket_sizes = self._contested(
            shape_keys << 32 | self.rows["anchor"]
        )
        depths = self.lengths[candidates[np.cumsum(bucket_sizes) - 1]]
        ranks = rank_suffixes(
            self.text, self.rows["offset"][candidates], depths, bucket_sizes
        )
        doc_ids = self.rows["doc_id"][candidates]
        min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, ranks, doc_ids)
        is_duplicate = np.zeros(len(self.rows), bool)
        is_duplicate[candidates] = doc_ids > min_doc_ids[ranks]
        return is_duplicate

    def _contested(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket rows by ``keys`` and return the row indices (in bucket order) and sizes of multi-document buckets."""
        order = np.argsort(keys)
        bucket_starts = run_starts(keys[order])
        doc_ids = self.rows["doc_id"][order]
        bucket_sizes = np.diff(bucket_starts, append=len(order))
        is_multi_doc = np.minimum.reduceat(
            doc_ids, bucket_starts
        ) < np.maximum.reduceat(doc_ids, bucket_starts)
        return order[np.repeat(is_multi_doc, bucket_sizes)], bucket_sizes[is_multi_doc]

    def _with_anchors(self) -> "Segments":
        self.rows["anchor"] = self._hashes(
            self.rows["offset"] + self.rows["anchor_at"], anchor_length(self.window)
        )
        return self

    def _hashes(self, offsets: np.ndarray, length: int) -> np.ndarray:
        words = uint64_view(self.text)
        return (
            _mix([words[offsets + step] for step in _word_offsets(length)])
            >> np.uint64(32)
        ).astype(np.uint32)


def _find_anchor_changes(
    text: np.ndarray, n_windows: int, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions where the anchor changes, and the new anchor offsets, for the first ``n_windows`` windows."""
    length = anchor_length(window)
    candidates_per_window = window - length + 1
    for batch_start in range(0, max(n_windows, 1), _WINDOWS_IN_CACHE):
        n_candidates = (
            min(_WINDOWS_IN_CACHE, n_windows - batch_start) + candidates_per_window - 1
        )
        words = uint64_view(text)[
            batch_start : batch_start + n_candidates + length
        ].copy()
        minimizers = (
            _mix([words[step : step + n_candidates] for step in _word_offsets(length)])
            & ~_POSITION_MASK
        )
        minimizers |= np.arange(n_candidates, dtype=np.uint64)
        span = 1
        while span < candidates_per_window:
            step = min(span, candidates_per_window - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        changes = run_starts(minimizers)
        yield batch_start + changes, batch_start + (
            minimizers[changes] & _POSITION_MASK
        ).astype(np.int64)


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of 64-bit words covering exactly ``length`` bytes. The last two may overlap."""
    return [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]


def _mix(words: list[np.ndarray]) -> np.ndarray:
    hashes = words[0] * _HASH_MULTIPLIER
    for word in words[1:]:
        hashes ^= hashes >> np.uint64(29)
        hashes += word
        hashes *= _HASH_MULTIPLIER
    return hashes


def _pad_text(text: np.ndarray, window: int) -> np.ndarray:
    return np.concatenate([text, np.zeros(2 * window + WORD_BYTES, np.uint8)])


def _header_bytes(rows: np.ndarray) -> np.ndarray:
    return rows.view(np.uint8).reshape(len(rows), _SEGMENT.itemsize)[:, :_HEADER_BYTES]

"""Deep-shallow suffix sorting of one partition, vectorized across all of its buckets.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004). Multikey
quicksort separates most suffixes within a few bytes. Groups that are still tied at the shallow depth have long
common prefixes; a blind trie orders them by comparing only the positions where they branch.
"""

import numpy as np

WORD_BYTES = 8
SHALLOW_BYTES = 24


def uint64_view(text: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each offset, as little-endian integers."""
    return np.ndarray((len(text) - WORD_BYTES + 1,), "<u8", text, strides=(1,))


def rank_suffixes(
    text: np.ndarray, starts: np.ndarray, depths: np.ndarray, bucket_sizes: np.ndarray
) -> np.ndarray:
    """Return each suffix's rank in the suffix array. Suffixes that are equal up to their depth share the lowest rank.

    Args:
        text: Byte buffer, padded with at least :data:`WORD_BYTES` bytes after the last compared byte.
        starts: Suffix start offsets, grouped by bucket. Bucket order is preserved.
        depths: Number of bytes to compare for the suffixes in each bucket.
        bucket_sizes: Number of suffixes in each bucket.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    cutoff = min(SHALLOW_BYTES, int(depths.min()) // WORD_BYTES * WORD_BYTES)
    ranks = _multikey_quicksort(uint64_view(text), starts, bucket_sizes, cutoff)
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    tries = _BlindTries(
        text,
        starts[tied] + cutoff,
        np.repeat(depths, bucket_sizes)[tied] - cutoff,
        ranks[tied],
    )
    ranks[tied] += tries.leaf_ranks()
    return ranks


def _multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_depth: int
) -> np.ndarray:
    """Rank by the first ``max_depth`` bytes. Each pass three-way partitions every active group around a pivot word."""
    ranks = np.empty(len(starts), np.int64)
    active = np.arange(len(starts))
    base_ranks = np.cumsum(sizes) - sizes
    depths = np.zeros(len(sizes), np.int64)
    while True:
        is_done = (sizes <= 1) | (depths >= max_depth)
        is_ranked = np.repeat(is_done, sizes)
        ranks[active[is_ranked]] = np.repeat(base_ranks[is_done], sizes[is_done])
        active = active[~is_ranked]
        sizes = sizes[~is_done]
        base_ranks = base_ranks[~is_done]
        depths = depths[~is_done]
        if not len(active):
            return ranks
        group_starts = np.cumsum(sizes) - sizes
        keys = words[starts[active] + np.repeat(depths, sizes)].byteswap()
        pivots = np.repeat(keys[group_starts + sizes // 2], sizes)
        less, equal = keys < pivots, keys == pivots
        n_less = np.add.reduceat(less, group_starts)
        n_equal = np.add.reduceat(equal, group_starts)
        active = np.concatenate([active[less], active[equal], active[~(less | equal)]])
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + n_less, base_ranks + n_less + n_equal]
        )
        depths = np.concatenate([depths, depths + WORD_BYTES, depths])


class _BlindTries:
    """One binary Patricia trie per group of strings. A node stores only the position of the bit it tests.

    String ``i`` may add internal node ``i``, whose children are in slots ``2i`` and ``2i + 1`` of ``_links``.
    Root slots come last. A link to an internal node is its index, and a link to the leaf of string ``i`` is ``~i``.
    """

    def __init__(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        groups: np.ndarray,
    ) -> None:
        self._text = text
        self._starts = starts
        self._bit_lengths = 8 * lengths.astype(np.int64)
        _, first_indices, groups = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self._roots = 2 * len(starts) + groups
        self._links = np.concatenate(
            [np.zeros(2 * len(starts), np.int64), ~first_indices]
        )
        self._tested_bit = np.zeros(len(starts), np.int64)
        pending = np.delete(np.arange(len(starts)), first_indices)
        while len(pending):
            pending = self._insert(pending)

    def leaf_ranks(self) -> np.ndarray:
        """Return each string's rank within its group: the number of strings in leaves to the left of its own."""
        ranks = np.zeros(len(self._starts), np.int64)
        strings = np.arange(len(ranks))
        nodes = self._links[self._roots]
        while len(strings := strings[nodes >= 0]):
            nodes = nodes[nodes >= 0]
            branches = self._bit(strings, self._tested_bit[nodes])
            ranks[strings] += (
                branches
                * np.bincount(nodes[branches == 0], minlength=len(ranks))[nodes]
            )
            nodes = self._links[2 * nodes + branches]
        return ranks

    def _insert(self, strings: np.ndarray) -> np.ndarray:
        """Insert at most one string per link, and return the conflicting strings to retry."""
        leaves = ~self._links[self._descend(strings, self._bit_lengths[strings])]
        bits = self._first_difference(strings, leaves)
        is_new = bits < self._bit_lengths[strings]
        strings, bits = strings[is_new], bits[is_new]
        slots, selected = np.unique(self._descend(strings, bits), return_index=True)
        nodes = strings[selected]
        branches = self._bit(strings[selected], bits[selected])
        self._tested_bit[nodes] = bits[selected]
        self._links[2 * nodes + branches] = ~nodes
        self._links[2 * nodes + 1 - branches] = self._links[slots]
        self._links[slots] = nodes
        return np.delete(strings, selected)

    def _descend(self, strings: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the slot where each string reaches a leaf, or a node that tests its stop bit or a later one."""
        slots = self._roots[strings]
        active = np.arange(len(strings))
        while len(active):
            nodes = self._links[slots[active]]
            can_descend = (nodes >= 0) & (self._tested_bit[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit(
                strings[active], self._tested_bit[nodes]
            )
        return slots

    def _first_difference(self, strings: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the first differing bit position for each pair of strings, or at least their bit length if equal."""
        words = uint64_view(self._text)
        bits = self._bit_lengths[strings]
        pairs, depth = np.arange(len(strings)), 0
        while len(pairs := pairs[bits[pairs] > 8 * depth]):
            diff = (
                words[self._starts[strings[pairs]] + depth]
                ^ words[self._starts[others[pairs]] + depth]
            )
            has_diff = diff != 0
            bits[pairs[has_diff]] = 8 * depth + np.unpackbits(
                diff[has_diff].view(np.uint8)
            ).reshape(-1, 64).argmax(1)
            pairs = pairs[~has_diff]
            depth = depth + WORD_BYTES
        return bits

    def _bit(self, strings: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self._text[self._starts[strings] + (positions >> 3)]
            >> (7 - (positions & 7))
        ) & 1

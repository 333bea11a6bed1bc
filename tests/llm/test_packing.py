"""Tests for sequence packing against a naive Karmarkar-Karp implementation and the ``tokenizers`` library."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.encoders import pack_ids, tokenizer_path
from footfall.llm.packing import (
    karmarkar_karp_partition,
    pack_windows,
    pack_documents,
    build_training_sequences,
)
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support import (
    to_multiset,
    make_df,
    group_by_key,
    collect_rows,
    read_table_rows,
)


def reference_totals(lengths, n_windows):
    partitions = [[0] * (n_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda totals: totals[-1] - totals[0])
        partitions.append(
            sorted(a + b for a, b in zip(partitions.pop(), reversed(partitions.pop())))
        )
    return partitions[0]


def reference_pieces(rows, capacity):
    """Yield the document id, start offset, document token count and packed token ids of each piece."""
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), pack_ids(ids[start : start + capacity])


def sequence_lengths(pieces):
    """Yield the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    for sequence in group_by_key(
        sorted(pieces, key=lambda piece: piece.offset), lambda piece: piece.sequence_id
    ).values():
        end_offsets = np.cumsum([piece.length for piece in sequence]).tolist()
        assert [piece.offset for piece in sequence] == [0, *end_offsets[:-1]]
        yield end_offsets[-1]


def test_karmarkar_karp_matches_textbook_examples():
    assert sorted(
        total for total, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        total for total, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]


@pytest.mark.parametrize("n_windows", [1, 2, 7, 40])
def test_heap_based_karmarkar_karp_matches_reference(n_windows):
    lengths = random.Random(n_windows).sample(range(1, 10**12), 150)
    assert sorted(
        total for total, _ in karmarkar_karp_partition(lengths, n_windows)
    ) == reference_totals(lengths, n_windows)


def test_window_count_increases_on_overflow():
    assert [
        len(pack_windows([8, 7, 6, 5, 4], capacity)) for capacity in (30, 16, 15, 8)
    ] == [1, 2, 3, 5]


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_packs_each_item_once_within_window_capacity(lengths):
    windows = pack_windows(lengths, 50)
    assert sorted(i for window in windows for i in window) == list(range(len(lengths)))
    assert all(0 < sum(lengths[i] for i in window) <= 50 for window in windows)


def test_packing_edge_case_rows_is_lossless_and_order_independent(spark):
    rows = make_edge_case_documents() + [
        (20 + i, generate_text(i, i)) for i in range(60)
    ]
    path = tokenizer_path(queries.PACKING_TOKENIZER)
    pieces, reordered_pieces = (
        pack_documents(
            docs_df, path, end_id=2, capacity=64, group_bytes=20_000
        ).collect()
        for docs_df in (
            documents(spark, rows),
            documents(spark, rows[::-1]).repartition(3),
        )
    )
    assert to_multiset(
        (p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces
    ) == to_multiset(reference_pieces(rows, 64))
    assert max(sequence_lengths(pieces)) == 64 and all(
        len(piece.ids) == 4 * piece.length for piece in pieces
    )
    assert to_multiset(pieces) == to_multiset(reordered_pieces)


def test_heavily_duplicated_rows_are_all_packed_and_spread_across_groups(spark):
    rows = [(None, generate_text(0, 30))] * 400 + [
        (i, generate_text(i, 30)) for i in range(1, 800)
    ]
    docs_df = documents(spark, rows).repartition(16)
    path = tokenizer_path(queries.PACKING_TOKENIZER)
    pieces = pack_documents(
        docs_df, path, end_id=2, capacity=256, group_bytes=5000
    ).collect()
    assert to_multiset(
        (p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces
    ) == to_multiset(reference_pieces(rows, 256))
    assert max(sequence_lengths(pieces)) <= 256
    groups = group_by_key(
        [piece for piece in pieces if piece.doc_id is None],
        lambda piece: piece.sequence_id >> 32,
    )
    assert max(map(len, groups.values())) <= 100


def test_invalid_utf8_is_packed_as_replacement_characters(spark):
    # The corrupted text is synthetic test data.
    (piece,) = queries.pack_for_training(
        spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS string) AS text")
    ).collect()
    assert [(1, 0, piece.doc_tokens, bytes(piece.ids))] == list(
        reference_pieces([(1, "a\ufffd")], 4096)
    )


def test_empty_input_returns_no_pieces(spark):
    assert collect_rows(queries.pack_for_training(documents(spark, []))) == []


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [
        (1, 2, 1, pack_ids([9])),
        (1, 0, 2, pack_ids([7, 8])),
        (2, 0, 2, pack_ids([5, 6])),
    ]
    sequences_df = build_training_sequences(
        make_df(spark, rows, "sequence_id long, offset long, length long, ids binary"),
        300,
        6,
    )
    assert to_multiset(sequences_df) == to_multiset(
        [(1, 3, pack_ids([7, 8, 9, 300, 300, 300])), (2, 2, pack_ids([5, 6]))]
    )


def test_query_achieves_high_packing_efficiency(spark, datasets):
    rows = [
        (row.doc_id, row.text)
        for row in read_table_rows(datasets / "sf0.01", "documents")
    ]
    pieces = queries.packed_pieces(spark, str(datasets / "sf0.01")).collect()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_pieces(rows, 4096)
    ]
    assert to_multiset(
        (p.doc_id, p.start, p.doc_tokens, p.ids_crc32) for p in pieces
    ) == to_multiset(expected)
    lengths = list(sequence_lengths(pieces))
    assert max(lengths) <= 4096 and sum(lengths) >= 0.97 * 4096 * len(lengths)

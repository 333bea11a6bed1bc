"""Tests for substring deduplication and suffix sorting, checked against naive reference implementations."""

import hashlib
import random
from bisect import bisect_left
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries, substring_dedup
from footfall.llm.segments import Segments
from footfall.llm.substring_dedup import (
    plan_bucket_counts,
    remove_repeated_spans,
    deduplicate_substrings,
)
from footfall.llm.suffix_sort import rank_suffixes
from tests.llm.support import (
    INTERNAL_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_multiset, read_table_rows


def reference_substring_dedup(rows, min_length):
    """Yield the expected document ID, kept bytes and removed spans for each row."""
    rows, min_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        min_doc_ids |= dict.fromkeys(
            (text[pos : pos + min_length] for pos in range(len(text) - min_length + 1)),
            doc_id,
        )
    for doc_id, text in rows:
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - min_length + 1 if doc_id is not None else 0):
            if min_doc_ids[text[pos : pos + min_length]] < doc_id:
                removed_mask[pos : pos + min_length] = True
        bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, np.frombuffer(text, np.uint8)[~removed_mask].tobytes(), tuple(
            zip(bounds[::2], bounds[1::2])
        )


def run_substring_dedup(docs, **options):
    rows = remove_repeated_spans(docs, **options).collect()
    return to_multiset(
        (row.doc_id, bytes(row.kept_bytes), tuple(map(tuple, row.removed_spans)))
        for row in rows
    )


@settings(max_examples=150, deadline=None)
@given(
    chunks=st.lists(
        st.sampled_from([b"\x00", b"\xff", b"a" * 30, b"ab" * 20, b"abc", b"\x80" * 9]),
        max_size=25,
    ),
    depths=st.lists(st.integers(1, 90), min_size=1, max_size=3),
)
def test_suffix_ranks_match_builtin_sort(chunks, depths):
    text = b"".join(chunks) + b"a" * 95
    buckets = [
        range(bucket_id, len(text) - depth + 1, len(depths))
        for bucket_id, depth in enumerate(depths)
    ]
    keys = [
        (bucket_id, text[pos : pos + depths[bucket_id]])
        for bucket_id, bucket in enumerate(buckets)
        for pos in bucket
    ]
    padded = np.frombuffer(text + b"spare..." * 2, np.uint8)
    bucket_sizes = np.array(list(map(len, buckets)))
    sorted_keys = sorted(keys)
    ranks = rank_suffixes(
        padded, np.concatenate(buckets), np.array(depths), bucket_sizes
    )
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


@pytest.mark.parametrize("window", [8, 50, 300])
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(window):
    texts = [
        b"",
        generate_text(1, 7000).encode(),
        b"short",
        b"",
        generate_text(1, 900).encode(),
        b"z" * window,
    ]
    bounds = np.cumsum([0, *map(len, texts)])
    ids = np.arange(len(texts))
    rows = (
        Segments.cut(window, np.frombuffer(b"".join(texts), np.uint8), bounds, ids, ids)
        .single_windows()
        .rows
    )
    windows = list(zip(rows["doc_id"].tolist(), rows["start"].tolist()))
    assert windows == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]
    contents = [texts[i][pos : pos + window] for i, pos in windows]
    assert len(set(zip(contents, rows["anchor"], rows["anchor_at"]))) == len(
        set(contents)
    )


def test_removes_50_byte_matches_but_not_shorter_or_cross_boundary_matches(spark):
    text = "".join(random.Random(0).choices("abcdefghij", k=200))
    rows = [
        (1, text[:100]),
        (2, text[100:]),
        (3, f"({text[:49]})"),
        (4, f"<{text[:50]}>"),
        (5, text[70:130]),
    ]
    rows += [(6, "0123456789" * 20)]
    expected = [(i, doc_text.encode(), ()) for i, doc_text in rows if i != 4] + [
        (4, b"<>", ((1, 51),))
    ]
    assert run_substring_dedup(documents(spark, rows)) == to_multiset(expected)


def test_edge_cases_match_reference(spark):
    assert run_substring_dedup(
        documents(spark, make_edge_case_documents())
    ) == to_multiset(reference_substring_dedup(make_edge_case_documents(), 50))


def test_edge_cases_match_reference_with_multi_stage_shuffle(spark):
    actual = run_substring_dedup(
        documents(spark, make_edge_case_documents()), bucket_bytes=50_000, fan_out=6
    )
    assert actual == to_multiset(
        reference_substring_dedup(make_edge_case_documents(), 50)
    )


def test_later_stage_bucket_assignment_is_independent_of_batching():
    def iter_assignments(batches):
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            segments = substring_dedup._unpack_segments(block, 50).rows
            yield from (
                (block["bucket"][0].as_py(), row["doc_id"], row["start"])
                for row in segments
            )

    first_stage, second_stage = (
        substring_dedup._BlockPartitioner(50, n, 1, 0, SimpleNamespace(value=[]))
        for n in plan_bucket_counts(9, 3)
    )
    text_batches = [
        pa.record_batch(
            {"doc_id": [i], "text_hash": [0], "text": [generate_text(i % 2, 99)]}
        )
        for i in range(6)
    ]
    blocks = list(first_stage.deal(text_batches))
    single_batch = sorted(
        iter_assignments(second_stage.relay([pa.concat_batches(blocks)]))
    )
    multi_batch = sorted(iter_assignments(second_stage.relay(blocks)))
    assert single_batch == multi_batch
    assert sorted(
        (bucket % 3, *segment) for bucket, *segment in single_batch
    ) == sorted(iter_assignments(blocks))


def test_bucket_plan_uses_fewest_stages_within_fan_out_limit():
    plans = [
        plan_bucket_counts(num_buckets, 10) for num_buckets in (1, 10, 11, 100, 101)
    ]
    assert plans == [[1], [10], [4, 16], [10, 100], [5, 25, 125]]


@pytest.mark.parametrize(
    ("length", "split"),
    [
        (50, {"passes": 1, "bucket_bytes": 4000}),
        (50, {"passes": 1, "bucket_bytes": 4000, "fan_out": 5}),
        (20, {"passes": 3, "bucket_bytes": 1 << 20}),
    ],
)
def test_removes_passage_repeated_in_many_contexts_regardless_of_partitioning(
    spark, length, split
):
    passage = generate_text(0, 40)
    rng = random.Random(1)
    rows = [
        (
            i,
            f"{generate_text(i, 9)} {passage[rng.randrange(99) :]} {generate_text(i % 7, 12)}",
        )
        for i in range(300, 0, -1)
    ]
    actual = run_substring_dedup(
        documents(spark, rows).repartition(5), min_length=length, **split
    )
    assert actual == to_multiset(reference_substring_dedup(rows, length))


def test_detects_hot_anchors_in_frequent_passage(spark):
    substring_dedup.ship_package(spark)
    docs = documents(
        spark,
        [(i, f"{generate_text(i, 20)} {generate_text(0, 12)}") for i in range(1, 200)],
    )
    texts = docs.selectExpr("doc_id", "0 AS text_hash", "CAST(text AS binary) AS text")
    assert 1 <= len(substring_dedup._find_hot_anchors(texts, 50, min_segments=60)) <= 12


def test_dedup_respects_utf8_boundaries_and_preserves_other_columns(spark):
    shared = "".join(random.Random(0).choices("abcdefghij", k=60))
    docs = documents(
        spark, [(1, f"é{shared}é"), (2, f"xũ{shared}èy"), (3, shared), (4, None)]
    )
    result = deduplicate_substrings(docs)
    extra_values = ("x",) * len(INTERNAL_COLUMN_NAMES)
    assert result.columns == docs.columns
    assert to_multiset(result) == to_multiset(
        (*row, *extra_values)
        for row in [(1, f"é{shared}é"), (2, "xy"), (3, ""), (4, None)]
    )


def test_handles_empty_input_and_null_text(spark):
    assert run_substring_dedup(documents(spark, [])) == to_multiset([])
    assert run_substring_dedup(documents(spark, [(1, None)])) == to_multiset(
        [(1, b"", ())]
    )


def test_query_returns_digest_of_kept_bytes_per_document(spark, datasets):
    rows = [
        (row.doc_id, row.text)
        for row in read_table_rows(datasets / "sf0.001", "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, kept_bytes, spans) in zip(
            rows, reference_substring_dedup(rows, 50)
        )
    ]
    assert to_multiset(
        queries.repeated_substrings(spark, str(datasets / "sf0.001"))
    ) == to_multiset(expected)

"""Tests for SimHash deduplication against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from footfall.llm import queries
from footfall.llm.simhash import (
    find_hamming_pairs,
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_multiset, make_df, collect_rows, read_table_rows


def reference_fingerprint(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_duplicate_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct,
        [(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 2],
    )
    for doc_id, doc_fingerprint in doc_fingerprints:
        yield doc_id, doc_fingerprint, min(
            (
                i
                for i, other in doc_fingerprints
                if other in components[doc_fingerprint] and i is not None
            ),
            default=None,
        )


@pytest.mark.parametrize(
    ("radius", "agreed"),
    [(0, 0), (1, 0), (2, 0), (3, 0), (2, build_covering_masks(2)[0])],
)
def test_masks_guarantee_collision_within_hamming_radius(radius, agreed):
    masks = build_covering_masks(radius, agreed)
    free_bits = [1 << bit for bit in range(64) if not agreed >> bit & 1]
    assert len(masks) == 2 ** (radius + 1) - 1
    assert all(
        mask & agreed == agreed
        and sum(bool(mask & bit) for bit in free_bits) > len(free_bits) / 3
        for mask in masks
    )
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, radius)
    )


def test_oversized_buckets_are_split_without_losing_pairs(spark):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(3, 64, 4), rng.randrange(5)))
        for _ in range(500)
    )
    fingerprints = {
        ((base_fingerprint ^ mask) + 2**63) % 2**64 - 2**63 for mask in flip_masks
    }
    pairs_df = find_hamming_pairs(
        make_df(spark, [(value,) for value in fingerprints], "fingerprint long"),
        radius=2,
        max_bucket=16,
    )
    expected = {
        (b, a)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    }
    assert set(collect_rows(pairs_df)) == expected


def test_edge_cases_and_transitive_duplicates_match_brute_force(spark):
    words = generate_text(9, 700).split()
    rows = make_edge_case_documents() + [
        (100 + start, " ".join(words[start : start + 600])) for start in range(40)
    ]
    expected = list(reference_duplicate_groups(rows))
    actual = collect_rows(find_near_duplicate_groups(documents(spark, rows)))
    assert to_multiset(
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in actual
    ) == to_multiset(expected)

    fingerprints = {doc_id: fingerprint for doc_id, fingerprint, _ in expected}
    assert any(
        (doc_fingerprint ^ fingerprints[canonical_id]).bit_count() > 2
        for _, doc_fingerprint, canonical_id in expected[-40:]
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a.replace("t", "T")),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs_df = documents(spark, [*rows, (9, ""), (8, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [rows[1], (4, text_b), (None, text_c), (8, None)]
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_query_formats_fingerprints_as_hex(spark, datasets):
    rows = [
        (row.doc_id, row.text)
        for row in read_table_rows(datasets / "sf0.001", "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in reference_duplicate_groups(rows)
    ]
    assert to_multiset(
        queries.simhash_groups(spark, str(datasets / "sf0.001"))
    ) == to_multiset(expected)

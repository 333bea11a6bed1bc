"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import hashlib
import string
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from footfall.llm import queries
from footfall.llm.bpe import (
    extend_with_boundary_repair,
    decode_documents,
    encode_documents,
    split_chunks,
)
from footfall.llm.encoders import Encoder, pack_ids, tokenizer_path
from footfall.workspace import IterationCheckpointer
from tests.llm.support import (
    INTERNAL_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import (
    to_multiset,
    make_df,
    collect_rows,
    count_shuffle_bytes,
    read_table_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"ab1'.\n\t\r\x1c\x85\xa0\u3000éΣİ省😀",
    " ",
    " ",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "e\u0301",
]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])
    | st.characters(codec="utf-8"),
    max_size=80,
).map("".join)
PLAIN_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=80).map("".join)


@cache
def both(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(encoder, text, chunk_size):
    ids = []
    for start in range(0, len(text), chunk_size):
        extend_with_boundary_repair(
            ids, encoder.encode(text[start : start + chunk_size]), encoder
        )
    return ids


@pytest.mark.parametrize(
    "name", [queries.ENCODING_TOKENIZER, queries.PACKING_TOKENIZER]
)
@settings(max_examples=400, deadline=None)
@given(text=TEXTS | PLAIN_TEXTS)
def test_encoder_matches_reference_ids(name, text):
    encoder, tokenizer = both(name)
    assert (
        encoder.encode_packed(text)
        == pack_ids(encoder.encode(text))
        == pack_ids(reference_token_ids(tokenizer, text))
    )


@pytest.mark.parametrize(
    "name", [queries.ENCODING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_encoder_matches_reference_on_full_vocabulary_and_long_character_runs(name):
    encoder, tokenizer = both(name)
    texts = [token.decode(errors="ignore") for token in encoder.token_bytes] + [
        char * 1_100_000 for char in "a "
    ]
    assert list(map(encoder.encode, texts)) == [
        e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=600, deadline=None)
@given(text=TEXTS | PLAIN_TEXTS, length=st.integers(1, 30))
def test_boundary_repair_matches_reference_for_any_chunk_size(text, length):
    encoder, tokenizer = both(queries.ENCODING_TOKENIZER)
    assert encode_in_chunks(encoder, text, length) == reference_token_ids(
        tokenizer, text
    )


@settings(max_examples=200, deadline=None)
@given(
    text=st.lists(st.sampled_from(["a ", "a ", "b", " "]), max_size=60).map("".join),
    length=st.integers(1, 40),
)
def test_boundary_repair_expands_to_cover_cross_word_merges(text, length):
    merges = [
        ("a", "Ġ"),
        ("aĠ", "aĠ"),
        ("Ġ", "b"),
        ("b", "Ġb"),
        ("aĠaĠ", "b"),
        ("Ġb", "Ġ"),
    ]
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    assert encode_in_chunks(
        Encoder(tokenizer.to_str()), text, length
    ) == reference_token_ids(tokenizer, text)


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_text(0, 3000)
    standalone_chunks, embedded_chunks = (
        split_chunks(text.encode(), 256)
        for text in (passage, f"{generate_text(1, 77)}{passage} end")
    )
    assert (
        "".join(chunk.decode() for chunk in standalone_chunks) == passage
        and 40 < len(standalone_chunks) < 160
    )
    assert set(standalone_chunks[2:-1]) <= set(embedded_chunks)


def test_edge_case_rows_match_reference_and_round_trip(spark):
    path, (_, tokenizer) = tokenizer_path(queries.ENCODING_TOKENIZER), both(
        queries.ENCODING_TOKENIZER
    )
    result_df = decode_documents(
        encode_documents(
            documents(spark, make_edge_case_documents()), path, chunk_bytes=32
        ),
        path,
    )
    rows = result_df.collect()
    expected = [
        (doc_id, pack_ids(reference_token_ids(tokenizer, text)), text or "")
        for doc_id, text in make_edge_case_documents()
    ]
    assert to_multiset(
        (row.doc_id, bytes(row.ids), row.text) for row in rows
    ) == to_multiset(expected)
    assert set(INTERNAL_COLUMN_NAMES) < set(result_df.columns)
    reuse_counts = {row.doc_id: (row.n_reused, row.n_chunks) for row in rows}
    assert reuse_counts[4] == (0, 1) and reuse_counts[6][0] == reuse_counts[6][1] > 5


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto broadcast joins disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("has_repeats", [True, False])
def test_reuses_exactly_the_duplicate_chunks(without_broadcasts, has_repeats):
    path, (_, tokenizer) = tokenizer_path(queries.ENCODING_TOKENIZER), both(
        queries.ENCODING_TOKENIZER
    )
    shared_passage_docs = [
        (100 + n, f"{generate_text(100 + n, 5)} {generate_text(6, 40)}")
        for n in range(300)
    ]
    docs = (
        [
            *make_edge_case_documents(),
            *shared_passage_docs,
            *[(None, generate_text(7, 30))] * 200,
        ]
        if has_repeats
        else make_edge_case_documents()[:5]
    )
    chunks = {text: split_chunks((text or "").encode(), 32) for _, text in docs}
    chunk_counts = Counter(chunk for _, text in docs for chunk in chunks[text])
    expected = [
        (
            doc_id,
            pack_ids(reference_token_ids(tokenizer, text)),
            len(chunks[text]),
            sum(chunk_counts[c] > 1 for c in chunks[text]),
        )
        for doc_id, text in docs
    ]
    rows = encode_documents(
        documents(without_broadcasts, docs), path, chunk_bytes=32
    ).collect()
    assert to_multiset(
        (row.doc_id, bytes(row.ids), row.n_chunks, row.n_reused) for row in rows
    ) == to_multiset(expected)


def test_corpus_text_is_shuffled_only_once(without_broadcasts, monkeypatch, tmp_path):
    docs = [
        (n, f"{generate_text(n, 3000, string.ascii_letters)} {generate_text(0, 300)}")
        for n in range(60)
    ]
    documents(without_broadcasts, docs).write.parquet(f"{tmp_path}/docs")
    shuffle_bytes = []
    original_advance = IterationCheckpointer.advance

    def spy_advance(checkpointer, df):
        shuffle_bytes.append(count_shuffle_bytes(df))
        return original_advance(checkpointer, df)

    monkeypatch.setattr(IterationCheckpointer, "advance", spy_advance)
    docs_df = without_broadcasts.read.parquet(f"{tmp_path}/docs")
    shuffle_bytes.append(
        count_shuffle_bytes(
            encode_documents(docs_df, tokenizer_path(queries.ENCODING_TOKENIZER))
        )
    )
    assert sum(shuffle_bytes) < 1.2 * sum(len(text) for _, text in docs)


def test_decoding_replaces_invalid_utf8_and_skips_unknown_ids(spark):
    path, (_, tokenizer) = tokenizer_path(queries.ENCODING_TOKENIZER), both(
        queries.ENCODING_TOKENIZER
    )
    ids = [
        *reference_token_ids(tokenizer, "省😀")[1:-1],
        50256,
        60_000,
        *range(90, 190),
        64,
    ]
    decoded_df = decode_documents(
        make_df(spark, [(pack_ids(ids),), (None,)], "ids binary"), path
    )
    assert collect_rows(decoded_df.select("text")) == [
        (tokenizer.decode(ids, skip_special_tokens=False),),
        ("",),
    ]


def test_encoding_handles_empty_input_and_rejects_lossy_tokenizer(spark):
    assert (
        collect_rows(
            encode_documents(
                documents(spark, []), tokenizer_path(queries.ENCODING_TOKENIZER)
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            documents(spark, []), tokenizer_path(queries.PACKING_TOKENIZER)
        )


def test_query_hashes_token_ids_and_decoded_text(spark, datasets):
    expected = []
    for row in read_table_rows(datasets / "sf0.001", "documents"):
        ids = reference_token_ids(both(queries.ENCODING_TOKENIZER)[1], row.text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (pack_ids(ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert to_multiset(
        row[:4]
        for row in queries.bpe_round_trip(spark, str(datasets / "sf0.001")).collect()
    ) == to_multiset(expected)

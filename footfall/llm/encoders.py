"""Encoders that exactly match the ``tokenizers`` library for a ``tokenizer.json``, but run several times faster.

Two common types of BPE vocabulary, byte-level and lowercase with an end-of-word suffix, use ``tiktoken`` as a fast
path. All other types, and any text on which the two libraries could differ, fall back to ``tokenizers``.
"""

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from footfall.llm.texts import byte_buffer
from footfall.workspace import ship_package

# Pre-tokenization patterns for the two types, and the pipeline steps that identify each type in a tokenizer file.
_BYTE_LEVEL_PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_UNSPLIT_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PIECES},
        "behavior": "Removed",
        "invert": True,
    },
    *_UNSPLIT_STEPS,
]

# The emoji blocks, and the start of the astral planes, where Unicode still often adds letters and digits.
_EMOJI = "\U0001f300-\U0001faff"
_FIRST_ASTRAL = 0x10000
_MAX_WHITESPACE_RUN = 100_000
_LONG_WHITESPACE_RUN = re.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN}}}")

_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 32

# Ids are packed as contiguous little-endian unsigned 32-bit integers: ``numpy.frombuffer(ids, "<u4")``.
ID_BYTES = 4


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents for :func:`encoder_of` in tasks. The vocabulary determines its size."""
    ship_package(spark)
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> "Encoder":
    """Return the encoder for a tokenizer file's contents, cached per process."""
    return Encoder(definition)


class Encoder:
    """Encodes text without added special tokens, truncation or padding.

    Attributes:
        is_lossless: Whether this is a byte-level BPE whose concatenated tokens reproduce the input text.
        token_bytes: The bytes of each token in such a vocabulary, indexed by id.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        spec = json.loads(definition)
        model = spec["model"]
        added = spec.get("added_tokens") or []
        steps = _flatten_steps(spec.get("normalizer")) + _flatten_steps(
            spec.get("pre_tokenizer")
        )
        word_suffix = model.get("end_of_word_suffix") or ""
        is_plain = _is_plain_bpe(
            model, added, has_normalizer=bool(spec.get("normalizer"))
        )
        self.is_lossless = (
            is_plain
            and not word_suffix
            and steps in (_BYTE_LEVEL_STEPS, _UNSPLIT_STEPS)
        )
        self._drops_spaces = is_plain and bool(word_suffix) and steps == _WORD_STEPS
        self.token_bytes: list[bytes] = []
        self._specials = [token["content"] for token in added]
        self._fast: Callable[[str], list[int]] | None = None
        if not (self.is_lossless or self._drops_spaces):
            return
        ranks = _build_merge_ranks(model["vocab"], word_suffix, self._specials)
        id_to_bytes = {i: token for token, i in ranks.items()} | {
            token["id"]: token["content"].encode() for token in added
        }
        self.token_bytes = [
            id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)
        ]
        if steps != _UNSPLIT_STEPS and _ids_follow_merges(model):
            self._fast = (
                _build_word_encoder(ranks)
                if self._drops_spaces
                else _build_bpe_encoder(_BYTE_LEVEL_PIECES, ranks)
            )

    def encode(self, text: str) -> list[int]:
        if (
            self._fast
            and not any(map(text.__contains__, self._specials))
            and _is_regex_safe(text)
        ):
            return self._fast(text)
        return self._library.encode(text, add_special_tokens=False).ids

    def encode_packed(self, text: str) -> bytes:
        """Encode text to packed ids. If the tokenizer drops whitespace, frequent words are cached."""
        if self._drops_spaces:
            return b"".join(map(self._packed_word, text.replace("\n", " ").split(" ")))
        return pack_ids(self.encode(text))

    def decode(self, packed: bytes) -> str:
        """Decode packed ids from a lossless vocabulary to text. Unknown ids are skipped."""
        clipped_ids = np.minimum(np.frombuffer(packed, "<u4"), len(self.token_bytes))
        return (
            byte_buffer(self._spellings.take(clipped_ids))[0]
            .tobytes()
            .decode(errors="replace")
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.token_bytes, b""], pa.large_binary())

    @cached_property
    def _packed_word(self) -> Callable[[str], bytes]:
        return _WordCache(lambda word: pack_ids(self.encode(word))).__getitem__

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _WordCache(dict):
    """Bounded cache of encoded short words. It never evicts, as nearly all frequent words are seen before it fills."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) < _WORD_CACHE_SIZE and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    if step["type"] == "Sequence":
        return [
            leaf
            for child in step.get("normalizers") or step.get("pretokenizers") or ()
            for leaf in _flatten_steps(child)
        ]
    return [{name: value for name, value in step.items() if name != "trim_offsets"}]


def _is_plain_bpe(model: dict, added: list[dict], has_normalizer: bool) -> bool:
    """Check that merges alone determine the ids, and that special tokens are single words matched verbatim."""
    options = ["single_word", "lstrip", "rstrip", *["normalized"] * has_normalizer]
    return (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(char in model["vocab"] for char in _bytes_to_unicode())
        and not any(token.get(option) for token in added for option in options)
        and not any(char.isspace() for token in added for char in token["content"])
    )


def _ids_follow_merges(model: dict) -> bool:
    """Check that ids increase in merge order, as in any trained vocabulary, so they can be used as merge ranks."""
    merged = (
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    )
    return all(
        prev_id < next_id
        for prev_id, next_id in pairwise(map(model["vocab"].__getitem__, merged))
    )


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: printable bytes map to themselves, the rest to code points from U+0100."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]


def _build_merge_ranks(
    vocabulary: dict[str, int], word_suffix: str, special_tokens: list[str]
) -> dict[bytes, int]:
    """Map token bytes to ids. The end-of-word suffix is replaced with a space, which cannot occur inside a word."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(_bytes_to_unicode())}
    ranks = {}
    for token, i in vocabulary.items():
        if token not in special_tokens:
            stem = token.removesuffix(word_suffix) or token
            ranks[
                stem.translate(char_to_byte).encode("latin-1") + b" " * (stem != token)
            ] = i
    return ranks


def _build_bpe_encoder(
    pattern: str, ranks: dict[bytes, int]
) -> Callable[[str], list[int]]:
    return tiktoken.Encoding(
        "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _build_word_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    bpe_encode = _build_bpe_encoder("[^ ]+ ", ranks)
    pre_tokenize = regex.compile(_WORD_PIECES).findall

    def encode(text: str) -> list[int]:
        # Replace capital sigma first: str.lower() would convert it to final sigma at the end of a word.
        normalized = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return bpe_encode(" ".join([*pre_tokenize(normalized), ""]))

    return encode


def _is_regex_safe(text: str) -> bool:
    """Check that no whitespace run could overflow a regex stack and no character is too new for some regex engines."""
    if len(text) > _MAX_WHITESPACE_RUN and _LONG_WHITESPACE_RUN.search(text):
        return False
    return text.isascii() or not _recent_unicode_pattern().search(text)


@lru_cache(maxsize=1)
def _recent_unicode_pattern() -> re.Pattern:
    legacy_ucd = unicodedata.ucd_3_2_0
    stable_chars = (
        c
        for c in map(chr, range(_FIRST_ASTRAL))
        if legacy_ucd.category(c) not in ("Cn", "Cs")
    )
    return re.compile(f"[^{re.escape(''.join(stable_chars))}{_EMOJI}]")

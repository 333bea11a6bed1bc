"""Toxicity classification based on compression distance.

Each text is split into windows of a few words, and each window is compressed with two Zstandard dictionaries, one
trained on toxic and one on non-toxic documents. A window is flagged if the toxic dictionary's output is shorter by a
calibrated number of bytes. A calibrated logistic curve converts the count of flagged windows into a score.

Toxic documents consist mostly of ordinary words, so dictionaries trained by frequency alone differ only by noise.
These are trained discriminatively instead: each holds byte n-grams common in its own class and rare in the other.
"""

import math
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, udf, xxhash64

from footfall.llm.suffix_sort import WORD_BYTES, uint64_view
from footfall.llm.texts import pack_row, sanitized_text, expand_struct
from footfall.workspace import materialize, ship_package

# The compressor's minimum dictionary match length.
MATCH_BYTES = 6

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
# Zstandard stores a block raw unless compression saves several bytes. This prefix saves enough for any match to count.
_WINDOW_PREFIX = b"\0" * 24
# Zstandard does not search for matches in the last bytes of a window or a dictionary.
_WINDOW_SUFFIX = bytes(range(1, 9))
_PADDING = b"\n" * 16

_MIN_ENRICHMENT = 6
_MIN_NON_TOXIC_EVIDENCE = 2
_PRIOR_WEIGHTS = np.array([-3.0, 1.0, 1.0])
_FOLDS = 3
_MAX_MARGIN = 6


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    def savings(self, words: Sequence[bytes], window_words: int) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary relative to the non-toxic one."""
        # Deduplicate words within each window, since a repeated word would match itself rather than a dictionary.
        groups = (
            dict.fromkeys(words[start : start + window_words])
            for start in range(0, len(words), window_words)
        )
        windows = [
            b" ".join([_WINDOW_PREFIX, *group, _WINDOW_SUFFIX]) for group in groups
        ]
        toxic, baseline = (
            _compressed_lengths(windows, dictionary)
            for dictionary in (self.toxic, self.ordinary)
        )
        # A dictionary can make compression worse. Cap the baseline at the no-dictionary size to avoid false savings.
        if len(improved := np.flatnonzero(toxic < baseline)):
            baseline[improved] = np.minimum(
                baseline[improved],
                _compressed_lengths([windows[i] for i in improved], b""),
            )
        return baseline - toxic


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the minimum bytes saved to flag a window as toxic, and logistic regression weights."""

    dictionaries: CompressionDictionaries
    window_words: int
    margin: int
    weights: tuple[float, ...]

    def judge(self, text: str) -> tuple[float, int, int]:
        """Return the text's toxicity score, total window count and toxic window count."""
        savings = self.dictionaries.savings(tokenize_words(text), self.window_words)
        n_toxic = int((savings >= self.margin).sum())
        return (
            float(
                _logistic(np.dot(_build_features(n_toxic, len(savings)), self.weights))
            ),
            len(savings),
            n_toxic,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    window_words: int = 6,
    max_documents: int = 4000,
    max_bytes: int = 12 << 20,
    dictionary_bytes: int = 64 << 10,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The model is fitted on at most ``max_documents`` and ``max_bytes`` per class, sampled by a hash of the id.
    Null ids and labels are ignored, an id with conflicting labels is toxic, and duplicate texts count once.
    If either class has no examples, all texts get the same score, which is below 0.5 unless there are toxic examples.

    Args:
        window_words: Keep windows under about 50 bytes. Longer ones are entropy coded, which obscures single matches.
    """
    doc_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    ).join(docs, "doc_id", "semi")
    doc_labels = materialize(doc_labels, "labels")
    examples = _deduplicate_examples(
        _sample_labelled_texts(docs, doc_labels, max_documents, max_bytes)
    )
    trainer = _DictionaryTrainer(examples, dictionary_bytes)
    folds = np.arange(len(examples)) % _FOLDS
    is_toxic = np.array([toxic for _, toxic in examples], float)
    # Calibrate thresholds on out-of-fold savings, so no document is scored by dictionaries trained on it.
    fold_dictionaries = [trainer.train(folds != fold) for fold in range(_FOLDS)]
    savings = [
        fold_dictionaries[i % _FOLDS].savings(words, window_words)
        for i, (words, _) in enumerate(examples)
    ]
    fits = []
    for margin in range(1, _MAX_MARGIN + 1):
        features = [
            _build_features(int((saved >= margin).sum()), len(saved))
            for saved in savings
        ]
        fits.append(
            (
                *_fit_logistic(
                    np.reshape(features, (-1, len(_build_features(0, 0)))), is_toxic
                ),
                margin,
            )
        )
    # Among margins with near-minimal loss, the median is the most robust to both noise and false negatives.
    best_fits = [fit for fit in fits if fit[0] <= min(fits)[0] + 1]
    _, (intercept, *slopes), margin = best_fits[len(best_fits) // 2]
    # The per-class sample limits rebalance the classes, so correct the intercept to the true class prior.
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    intercept += _log_odds(
        class_counts.get(True, 0), sum(class_counts.values())
    ) - _log_odds(is_toxic.sum(), len(is_toxic))
    return ToxicityModel(
        trainer.train(folds >= 0), window_words, margin, (intercept, *slopes)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_windows`` and ``n_toxic_windows`` columns without a shuffle.

    Scoring uses the full text and no other column. Null or empty text has no windows and scores the same as text
    with no toxic windows. Duplicate rows are preserved and empty input returns no rows. Other columns are kept
    unless their names collide with an output column.
    """
    ship_package(docs.sparkSession)
    score_udf = udf(
        model.judge, "score double, n_windows long, n_toxic_windows long", useArrow=True
    )
    return expand_struct(docs, score_udf(sanitized_text()))


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return (
        score_toxicity(docs.select("text", pack_row(docs)), model)
        .filter(col("score") < threshold)
        .select("row.*")
    )


def tokenize_words(text: str) -> list[bytes]:
    """Split text into lowercase UTF-8 words, treating ASCII punctuation as whitespace."""
    return text.lower().encode().translate(_ASCII_PUNCTUATION_TO_SPACE).split()


class _DictionaryTrainer:
    """Trains dictionaries from an index of each labelled document's words and each word's ``MATCH_BYTES`` n-grams."""

    def __init__(
        self, examples: Sequence[tuple[list[bytes], bool]], max_bytes: int
    ) -> None:
        vocab: dict[bytes, int] = {}
        encoded = (
            [vocab.setdefault(word, len(vocab)) for word in dict.fromkeys(words)]
            for words, _ in examples
        )
        self._documents = [np.array(words, np.int32) for words in encoded]
        self._is_toxic = np.array([toxic for _, toxic in examples], bool)
        self._n_words = len(vocab)
        self._max_strings = max_bytes // (MATCH_BYTES + 1)

        word_ids = np.repeat(
            np.arange(len(vocab), dtype=np.int32), [len(word) + 2 for word in vocab]
        )
        within_word = word_ids[: 1 - MATCH_BYTES] == word_ids[MATCH_BYTES - 1 :]
        padded_words = np.frombuffer(
            b" %s " % b"  ".join(vocab) + bytes(WORD_BYTES), np.uint8
        )
        vocab.clear()
        ngrams = uint64_view(padded_words)[: len(within_word)][within_word]
        ngrams %= np.uint64(256**MATCH_BYTES)
        self._strings = np.unique(ngrams)
        self._string_at = np.searchsorted(self._strings, ngrams).astype(np.int32)
        self._word_at = word_ids[: len(within_word)][within_word]

    def train(self, train_mask: np.ndarray) -> CompressionDictionaries:
        """Train two similarly sized dictionaries on the ``train_mask`` documents, each class against the other."""
        toxic = list(compress(self._documents, train_mask & self._is_toxic))
        non_toxic = list(compress(self._documents, train_mask & ~self._is_toxic))
        if not any(map(len, toxic)) or not any(map(len, non_toxic)):
            return CompressionDictionaries(b"", b"")
        # Toxic n-grams can cause false positives, so their threshold is corrected for multiple comparisons.
        toxic_ngrams = self._cover(
            toxic, non_toxic, math.log1p(len(self._strings)), self._max_strings
        )
        non_toxic_ngrams = self._cover(
            non_toxic, toxic, _MIN_NON_TOXIC_EVIDENCE, len(toxic_ngrams)
        )
        # Matches near the end of a dictionary are the cheapest to encode.
        return CompressionDictionaries(
            b"\n".join(reversed(toxic_ngrams)), b"\n".join(reversed(non_toxic_ngrams))
        )

    def _cover(
        self,
        docs: list[np.ndarray],
        other_docs: list[np.ndarray],
        min_llr: float,
        limit: int,
    ) -> list[bytes]:
        """Greedily select n-grams overrepresented in the uncovered words of ``docs``, most class-specific first."""
        words = np.concatenate(docs)
        other_words = np.concatenate(other_docs)
        doc_indices = np.repeat(np.arange(len(docs)), [len(doc) for doc in docs])
        uncovered = np.bincount(words, minlength=self._n_words)
        prior = len(words) / (len(words) + len(other_words))
        n_pos = np.bincount(self._string_at, uncovered[self._word_at])
        n_neg = np.bincount(
            self._string_at,
            np.bincount(other_words, minlength=self._n_words)[self._word_at],
        )
        first_doc = np.full(self._n_words, len(docs))
        last_doc = np.full(self._n_words, -1)
        np.minimum.at(first_doc, words, doc_indices)
        np.maximum.at(last_doc, words, doc_indices)

        is_candidate = _is_discriminative(n_pos, n_neg, prior, min_llr)
        candidates = np.flatnonzero(is_candidate)
        positions = np.flatnonzero(is_candidate[self._string_at])
        selected = []
        for ngram_id in candidates[
            np.argsort(-n_pos[candidates] / (n_neg[candidates] + 1), kind="stable")
        ]:
            if len(selected) == limit:
                break
            matching_words = self._word_at[
                positions[self._string_at[positions] == ngram_id]
            ]
            new_words = matching_words[uncovered[matching_words] > 0]
            in_multiple_docs = (
                len(new_words)
                and first_doc[new_words].min() < last_doc[new_words].max()
            )
            if in_multiple_docs and _is_discriminative(
                uncovered[new_words].sum(), n_neg[ngram_id], prior, min_llr
            ):
                selected.append(self._strings[ngram_id].tobytes()[:MATCH_BYTES])
                uncovered[new_words] = 0
        return selected


def _is_discriminative(
    n_pos: np.ndarray, n_neg: np.ndarray, prior: float, min_llr: float
) -> np.ndarray:
    """Check which n-grams are enriched over their class ``prior``, with a log-likelihood ratio above ``min_llr``."""
    pos_rate = np.clip(n_pos / np.maximum(n_pos + n_neg, 1), 1e-9, 1 - 1e-9)
    llr = n_pos * np.log(pos_rate / prior) + n_neg * np.log(
        (1 - pos_rate) / (1 - prior)
    )
    return (n_pos * (1 - prior) > _MIN_ENRICHMENT * n_neg * prior) & (llr > min_llr)


def _compressed_lengths(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    return np.fromiter(
        map(len, map(_compressor(dictionary).compress, windows)), np.int64, len(windows)
    )


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    prepared, parameters = _prepare_dictionary(dictionary)
    return zstandard.ZstdCompressor(dict_data=prepared, compression_params=parameters)


@lru_cache(maxsize=2 * _FOLDS)
def _prepare_dictionary(
    dictionary: bytes,
) -> tuple[zstandard.ZstdCompressionDict, zstandard.ZstdCompressionParameters]:
    """Precompute a dictionary. At this window size the greedy strategy uses hash chains, which miss no entries."""
    search = {
        "min_match": MATCH_BYTES,
        "window_log": 14,
        "hash_log": 16,
        "chain_log": 16,
        "search_log": 6,
    }
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, **search
    )
    prepared = zstandard.ZstdCompressionDict(
        _PADDING + dictionary + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    prepared.precompute_compress(compression_params=parameters)
    return prepared, parameters


def _build_features(n_toxic_windows: int, n_windows: int) -> list[float]:
    return [
        1.0,
        math.log1p(n_toxic_windows),
        10 * math.sqrt(n_toxic_windows / (n_windows + 1)),
    ]


def _log_odds(n_toxic: float, n_total: float) -> float:
    return math.log((n_toxic + 1) / (n_total - n_toxic + 1))


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression regularized toward prior weights, and return its loss and weights.

    Slopes are clipped at zero so that toxic windows never lower a score.
    """
    weights, ridge = _PRIOR_WEIGHTS.copy(), 0.1
    # Using an upper bound on the Hessian prevents overshooting, even if the classes are perfectly separable.
    inv_hessian = np.linalg.inv(
        features.T @ features / 4 + ridge * np.eye(len(weights))
    )
    for _ in range(1000):
        errors = _logistic(features @ weights) - is_toxic
        weights -= inv_hessian @ (
            features.T @ errors + ridge * (weights - _PRIOR_WEIGHTS)
        )
    weights[1:] = np.maximum(weights[1:], 0)
    return float(
        np.logaddexp(0, (1 - 2 * is_toxic) * (features @ weights)).sum()
    ), tuple(weights.tolist())


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> list[tuple[str, bool]]:
    """Sample (text, label) pairs. Ids are selected first to avoid shuffling the corpus or collecting excess text."""
    non_toxic, toxic = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
        for label in (False, True)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(non_toxic.union(toxic)), "doc_id"
    )
    texts = texts.groupBy(xxhash64("doc_id").alias("draw"), "toxic").agg(
        F.min("text").alias("text")
    )
    texts = materialize(
        texts.filter(octet_length("text") <= max_bytes), "toxicity-sample"
    )
    examples = []
    for label in (False, True):
        class_texts = texts.filter(col("toxic") == label)
        sizes = sorted(class_texts.select("draw", octet_length("text")).collect())
        if n_within_limit := int(
            np.searchsorted(np.cumsum([size for _, size in sizes]), max_bytes, "right")
        ):
            examples += class_texts.filter(
                col("draw") <= sizes[n_within_limit - 1].draw
            ).collect()
    return [(row.text, row.toxic) for row in sorted(examples)]


def _deduplicate_examples(
    examples: Iterable[tuple[str, bool]],
) -> list[tuple[list[bytes], bool]]:
    """Return one (words, label) example per label and word-trigram MinHash, which near-duplicates usually share."""
    distinct, vocab = {}, {}
    for text, toxic in examples:
        words = [vocab.setdefault(word, word) for word in tokenize_words(text)]
        shingles = map(b" ".join, zip(words, words[1:], words[2:], strict=False))
        distinct.setdefault(
            (toxic, min(map(zlib.crc32, shingles), default=b" ".join(words[:2]))),
            (words, toxic),
        )
    return list(distinct.values())

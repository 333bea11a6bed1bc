"""Language identification for documents that may mix several languages.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014). A
text is modelled as a sequence of short segments, each drawn from one language and scored by the likelihood of its
byte 4-grams in that language. Expectation-maximisation estimates the language proportions. Languages are then
selected greedily in descending order of proportion, while each improves the likelihood by more than a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull

from footfall.llm.texts import slice_by_bytes, sanitized_text, expand_struct
from footfall.workspace import ship_package

UNDETERMINED = "und"
SEGMENT_BYTES = 32

# A model has 2^17 weights per language, so this caps the broadcast size at 256 MB.
MAX_LANGUAGES = 512

_GRAM_BITS = 17
_BLANK_GRAM = np.uint32(0x20202020)
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_SMOOTHING_WEIGHT = 0.01
# Each byte appears in four overlapping 4-grams, so summing their log-likelihoods counts it four times.
_OVERLAP = 4
_EM_STEPS = 8
_SEGMENTS_PER_BATCH = 2048
_BATCH_BYTES = 1 << 19

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_LANGUAGES_TYPE = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("languages", _LANGUAGES_TYPE),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ``weights`` with one row per hashed 4-gram and one column per entry in ``languages``."""

    languages: tuple[str, ...]
    weights: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a 4-gram model on rows with a non-null ``lang``. Counts are pre-aggregated per task to avoid skew.

    A language is included if any of its texts contains a letter. Empty input gives a model with no languages.
    """
    ship_package(docs.sparkSession)
    labelled = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"there are more than {MAX_LANGUAGES} different values of lang"
        )
    counts = labelled.mapInArrow(_count_ngrams, "lang string, gram int, times long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("times").alias("times")).toArrow()
    languages = sorted(counts["lang"].unique().to_pylist())
    frequencies = np.zeros((1 << _GRAM_BITS, len(languages)), np.float32)
    lang_indices = pc.index_in(counts["lang"], pa.array(languages, pa.string()))
    frequencies[counts["gram"].to_numpy(), lang_indices.to_numpy()] = counts[
        "times"
    ].to_numpy()
    frequencies /= frequencies.sum(0, np.float64)
    weights = np.log(frequencies + _SMOOTHING_WEIGHT / len(frequencies)) / _OVERLAP
    return LanguageModel(tuple(languages), weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 5.0
) -> DataFrame:
    """Add the detected ``languages`` with their shares, the dominant one as ``lang_pred``, and a ``score`` in [0, 1].

    The score is the dominant language's share, smoothed towards a uniform prior for short texts. Ties are broken
    alphabetically. A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the
    model has no languages. Predictions use only the text, in full, and need no shuffle. Duplicate rows are preserved
    and empty input gives empty output. Other columns pass through unless they collide with an output column.

    Args:
        penalty: Log-likelihood gain required per additional language, as a multiple of log(text length in bytes).
    """
    ship_package(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        batches = (texts[rows] for rows in slice_by_bytes(texts, _BATCH_BYTES))
        return pa.array(
            [
                row
                for batch in batches
                for row in _predict_languages(batch, model_bc.value, penalty)
            ],
            _PREDICTION_TYPE,
        )

    return expand_struct(docs, predict(sanitized_text()))


def select_mixtures(
    likelihoods: np.ndarray, segment_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Select the best set of languages for each document and return their proportions, one column per document.

    Args:
        likelihoods: One row per language and one column per segment, ordered by document.
        segment_counts: Number of segments in each document, at least one.
    """
    full_mixture, _ = _run_em(
        likelihoods,
        segment_counts,
        np.ones((len(likelihoods), len(segment_counts)), np.float32),
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    best_shares = np.zeros_like(full_mixture)
    best_scores = np.full(len(segment_counts), -np.inf)
    active = np.ones(len(segment_counts), bool)
    for n_languages in range(1, len(likelihoods) + 1):
        initial = ((ranks < n_languages) * (full_mixture + 1e-3))[:, active]
        segments = likelihoods.compress(np.repeat(active, segment_counts), axis=1)
        shares, scores = _run_em(
            segments,
            segment_counts[active],
            initial,
            steps=_EM_STEPS * (n_languages > 1),
        )
        scores -= penalty * n_languages * np.log(segment_counts[active] * SEGMENT_BYTES)
        improved = scores > best_scores[active]
        active[active] = improved
        best_shares[:, active], best_scores[active] = (
            shares[:, improved],
            scores[improved],
        )
        if not active.any():
            break
    return best_shares


def _run_em(
    likelihoods: np.ndarray,
    segment_counts: np.ndarray,
    shares: np.ndarray,
    steps: int = _EM_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from the initial ``shares`` and return the proportions and log-likelihoods. Zero shares remain zero."""
    offsets = np.cumsum(segment_counts) - segment_counts
    shares = shares / shares.sum(0)
    for _ in range(steps):
        joint = likelihoods * np.repeat(shares, segment_counts, axis=1)
        shares = np.add.reduceat(
            joint / joint.sum(0), offsets, axis=1
        ) / segment_counts.astype(np.float32)
    marginal = (likelihoods * np.repeat(shares, segment_counts, axis=1)).sum(0)
    return shares, np.add.reduceat(np.log(marginal), offsets, dtype=np.float64)


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> list[tuple]:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    valid_rows = np.flatnonzero(_has_letter(texts))
    if not len(valid_rows) or not model.languages:
        return predictions
    ngrams, segment_counts = _hash_segment_ngrams(texts.take(valid_rows))
    batches = np.split(
        ngrams, range(_SEGMENTS_PER_BATCH, len(ngrams), _SEGMENTS_PER_BATCH)
    )
    scores = np.hstack(
        [model.weights.take(batch.T, axis=0).sum(0).T for batch in batches]
    ).copy()
    # Clipping keeps every likelihood non-zero and limits the influence of a single outlier segment.
    likelihoods = np.exp(np.maximum(scores - scores.max(0), -30))
    mixtures = select_mixtures(likelihoods, segment_counts, penalty).T.astype(float)
    for row, n_segments, shares in zip(
        valid_rows,
        segment_counts.tolist(),
        mixtures / mixtures.sum(1, keepdims=True),
        strict=True,
    ):
        ranked = [
            (model.languages[i], float(shares[i]))
            for i in np.argsort(-shares, kind="stable")
            if shares[i] > 0
        ]
        predictions[row] = (
            ranked[0][0],
            (ranked[0][1] * n_segments + 1 / len(shares)) / (n_segments + 1),
            ranked,
        )
    return predictions


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in batches:
        batch = batch.filter(_has_letter(batch["text"]))
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = counts_by_lang.setdefault(
                lang.as_py(), np.zeros(1 << _GRAM_BITS, np.int64)
            )
            for rows in slice_by_bytes(texts, _BATCH_BYTES):
                counts += np.bincount(
                    _hash_segment_ngrams(texts[rows])[0].ravel(), minlength=len(counts)
                )
    for lang, counts in counts_by_lang.items():
        ngrams = (np.flatnonzero(counts[1:]) + 1).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(ngrams)),
                "gram": ngrams,
                "times": counts[ngrams],
            }
        )


def _hash_segment_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed 4-grams of the lowercased words, one row per segment, and the segment count of each text.

    The last segment of a text is padded with spaces. Four spaces hash to bucket 0, which is never counted.
    """
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    normalized = [
        b" " + b" ".join(text.translate(_LETTERS_ONLY).split()) for text in lowercased
    ]
    padded = [text + b" " * (-len(text) % SEGMENT_BYTES + 3) for text in normalized]
    ngrams = np.concatenate(
        [np.ndarray((len(text) - 3,), "<u4", text, strides=(1,)) for text in padded]
    )
    hashed = (ngrams ^ _BLANK_GRAM) * np.uint32(0x9E3779B1) >> np.uint32(
        32 - _GRAM_BITS
    )
    return hashed.reshape(-1, SEGMENT_BYTES), np.array(
        [len(text) // SEGMENT_BYTES for text in padded]
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)

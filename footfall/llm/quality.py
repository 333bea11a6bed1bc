"""Rule-based document quality filtering.

Text is scanned once to build a table of per-document metrics and a bitmask of failed rules.
Applying any policy version and running rule ablations then only require bitwise operations
on that small table.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    expr,
    inline,
    lit,
    shiftleft,
    struct,
    udf,
    when,
)

from footfall.llm.texts import pack_row, text_bytes
from footfall.workspace import ship_package

REPEAT_WINDOW_WORDS = 8

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_chars",
    "n_stutters",
    "n_letters",
    "n_capitals",
    "n_exclamations",
)

# Rule name to failure condition. Order determines bit positions in persisted bitmasks, so add new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2.5 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "repeated_line_text": "100 * dup_line_chars > 20 * word_chars",
    "stuttering": "100 * n_stutters > 20 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_capitals": "2 * n_capitals > n_letters",
    "many_exclamations": "4 * n_exclamations > n_words",
}

_SPACES = list(b" \t\n\v\f\r")
_SYMBOLS = list(b"#*$%&|<>")
_CAPITALS = slice(0x41, 0x5B)
_SMALL_LETTERS = slice(0x61, 0x7B)
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_LEADING_BYTES = slice(0xC0, 0x100)


def rule_mask(rule_names: Sequence[str]) -> int:
    """Return the bitmask for the named :data:`RULES`."""
    return sum(1 << list(RULES).index(name) for name in set(rule_names))


@dataclass(frozen=True)
class Policy:
    """Filter policy that keeps documents failing no ``fatal`` rules and at most ``tolerated`` of the ``warnings``."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_rules: Column) -> Column:
        n_warnings = bit_count(failed_rules.bitwiseAND(rule_mask(self.warnings)))
        return (failed_rules.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = Policy(version=1, fatal=("too_short", "repeated_passages"))
CURRENT_POLICY = Policy(
    version=2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "stuttering",
        "few_letters",
        "mostly_capitals",
    ),
    warnings=(
        "short_words",
        "long_words",
        "repeated_lines",
        "repeated_line_text",
        "many_exclamations",
    ),
    tolerated=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, :data:`MEASUREMENTS` (see :func:`measure`) and ``failed_rules`` bitmask.

    Null or empty text gets 0 for every metric and fails only ``too_short``. IDs may be null or duplicated. Duplicate
    rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    return _compute_metrics(docs, col("doc_id"))


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it to the metrics table."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(col("failed_rules")),
            "policy_version": lit(policy.version),
        }
    )


def filter_by_quality(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass ``policy``, with all columns unchanged. Does not shuffle."""
    return (
        apply_policy(_compute_metrics(docs, pack_row(docs)), policy)
        .filter("kept")
        .select("row.*")
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count failing documents and the documents and words recovered by disabling the rule.

    Metrics are pre-aggregated to one row per ``failed_rules`` bitmask. Empty input returns no rows.
    """
    counts_by_mask = metrics.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    failed_rules = col("failed_rules")
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            (failed_rules.bitwiseAND(rule_mask([rule])) != 0).alias("fails"),
            policy.keeps(failed_rules).alias("kept"),
            policy.keeps(failed_rules.bitwiseAND(~rule_mask([rule]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in RULES
    ]
    is_recovered = col("kept_without") & ~col("kept")
    by_rule = counts_by_mask.select("docs", "words", inline(array(*ablations))).groupBy(
        "policy_version", "rule"
    )
    return by_rule.agg(
        _sum_if("docs", col("fails")).alias("n_failing"),
        _sum_if("docs", col("kept")).alias("n_kept"),
        _sum_if("docs", is_recovered).alias("n_regained"),
        _sum_if("words", is_recovered).alias("words_regained"),
    )


def measure(text: bytes) -> dict[str, int]:
    """Compute the :data:`MEASUREMENTS` of UTF-8 text, splitting words on ASCII whitespace and ignoring blank lines.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts ``#*$%&|<>``. ``n_dup_lines`` counts lines
    equal to an earlier line, ``n_repeat_words`` words covered by a repeated 8-gram, and ``n_stutters`` words equal
    to the previous word. All non-ASCII characters count as letters, and only A-Z count as capitals.
    """
    words = text.split()
    line_counts = Counter(line for line in text.split(b"\n") if line.strip())
    duplicate_lines = [
        (b"".join(line.split()), count - 1)
        for line, count in line_counts.items()
        if count > 1
    ]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256).tolist()
    return {
        "n_words": len(words),
        "word_chars": len(text)
        - sum(byte_counts[_CONTINUATION_BYTES])
        - sum(byte_counts[byte] for byte in _SPACES),
        "n_symbols": sum(byte_counts[byte] for byte in _SYMBOLS),
        "n_dup_lines": sum(count for _, count in duplicate_lines),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": line_counts.total(),
        "dup_line_chars": sum(
            count * len(line.decode(errors="replace"))
            for line, count in duplicate_lines
        ),
        "n_stutters": sum(map(bytes.__eq__, words, islice(words, 1, None))),
        "n_letters": sum(
            byte_counts[_CAPITALS]
            + byte_counts[_SMALL_LETTERS]
            + byte_counts[_LEADING_BYTES]
        ),
        "n_capitals": sum(byte_counts[_CAPITALS]),
        "n_exclamations": byte_counts[ord("!")],
    }


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams() -> zip:
        return zip(
            *(islice(words, offset, None) for offset in range(REPEAT_WINDOW_WORDS))
        )

    ngram_counts = Counter(iter_ngrams())
    if len(ngram_counts) > len(words) - REPEAT_WINDOW_WORDS:
        return 0
    starts = np.flatnonzero(
        np.fromiter(map(ngram_counts.__getitem__, iter_ngrams()), np.int64) > 1
    )
    return (
        int(np.minimum(np.diff(starts), REPEAT_WINDOW_WORDS).sum())
        + REPEAT_WINDOW_WORDS
    )


def _compute_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    ship_package(docs.sparkSession)
    measure_udf = udf(
        measure, ", ".join(f"{name} long" for name in MEASUREMENTS), useArrow=True
    )
    rule_bits = [
        shiftleft(expr(condition).cast("long"), bit)
        for bit, condition in enumerate(RULES.values())
    ]
    metrics = (
        docs.select(passthrough_col, measure_udf(text_bytes()).alias("measured"))
        .select("*", "measured.*")
        .drop("measured")
    )
    return metrics.withColumn("failed_rules", sum(rule_bits[1:], rule_bits[0]))


def _sum_if(col_name: str, condition: Column) -> Column:
    return F.sum(when(condition, col(col_name)).otherwise(0))

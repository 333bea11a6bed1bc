"""Tests for quality metrics, filter policies and rule ablations. The low-quality texts are synthetic."""

from dataclasses import replace

import pytest

from footfall.llm import quality, queries
from footfall.llm.queries_sql import QUALITY_MEASUREMENTS
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    run_sql,
)
from tests.support import to_multiset, physical_plan, collect_rows, read_table_rows

CLEAN_TEXT = generate_text(0, 100)
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 30)} {generate_text(2, 30)}",
    "many_symbols": CLEAN_TEXT.replace(" ", " | ", 15),
    "short_words": generate_text(3, 100, "abcdefgh").replace("a", " a "),
    "long_words": generate_text(4, 50, ["tarimonesul", "kevorbi"]),
    "repeated_lines": f"menu\n{CLEAN_TEXT}\nmenu\n{generate_text(5, 9)}\nmenu",
    "repeated_line_text": "\n".join(
        [*generate_text(6, 30).split()[:20], *["tarimonesul kevorbita monesulke"] * 3]
    ),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "many_exclamations": CLEAN_TEXT.replace(" ", "! "),
}


def numbered_words(start, stop):
    return " ".join(f"word{number}" for number in range(start, stop))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("", dict.fromkeys(quality.MEASUREMENTS, 0)),
        ("é\xa0😀\v<b>\x1c", {"n_words": 2, "word_chars": 7, "n_symbols": 2}),
        ("a\n\n \n \na\na \na\r\na", {"n_lines": 5, "n_dup_lines": 2, "n_stutters": 4}),
        ("x " * 8, {"n_repeat_words": 0}),
        ("x " * 9, {"n_repeat_words": 9}),
        (f"{numbered_words(0, 7)} - {numbered_words(0, 7)}", {"n_repeat_words": 0}),
        (
            f"{numbered_words(0, 9)} - {numbered_words(0, 9)} end",
            {"n_repeat_words": 18},
        ),
    ],
)
def test_metrics_match_hand_computed_values(text, expected):
    assert expected.items() <= quality.measure(text.encode()).items()


def test_each_rule_has_its_own_bit(spark):
    metrics_df = quality.compute_quality_metrics(
        documents(
            spark, enumerate([*map(LOW_QUALITY_TEXTS.get, quality.RULES), CLEAN_TEXT])
        )
    )
    bitmasks = [row.failed_rules for row in metrics_df.orderBy("doc_id").collect()]
    assert bitmasks == [1 << bit for bit in range(len(quality.RULES))] + [0]


def test_base_policy_word_count_and_repetition_thresholds_are_inclusive(spark):
    repetitive_texts = [
        f"{numbered_words(0, n_words - 15)} {numbered_words(0, 15)}"
        for n_words in (100, 99)
    ]
    docs_df = documents(
        spark,
        enumerate([numbered_words(0, 20), numbered_words(0, 19), *repetitive_texts]),
    )
    assert to_multiset(
        quality.filter_by_quality(docs_df, quality.BASE_POLICY).select("doc_id")
    ) == to_multiset([(0,), (2,)])


def test_filter_allows_at_most_one_warning_and_scans_text_once(spark):
    docs_df = documents(
        spark,
        [
            (1, LOW_QUALITY_TEXTS["long_words"]),
            (2, LOW_QUALITY_TEXTS["long_words"].replace(" ", "! ")),
            (None, CLEAN_TEXT),
        ],
    )
    filtered_df = quality.filter_by_quality(
        docs_df.withColumn("n_words", docs_df.doc_id).withColumn("kept", docs_df.doc_id)
    )
    assert filtered_df.columns == [*docs_df.columns, "n_words", "kept"]
    assert physical_plan(filtered_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in physical_plan(filtered_df)
    assert to_multiset(filtered_df.select("doc_id", "n_words", "kept")) == to_multiset(
        [(1, 1, 1), (None, None, None)]
    )


def test_ablations_match_running_the_policy_without_each_rule(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        CLEAN_TEXT,
        LOW_QUALITY_TEXTS["too_short"].upper(),
        LOW_QUALITY_TEXTS["long_words"].replace(" ", "! "),
    ]
    metrics_df = quality.compute_quality_metrics(documents(spark, enumerate(texts)))
    failures = [
        (
            {
                rule
                for rule in quality.RULES
                if row.failed_rules & quality.rule_mask([rule])
            },
            row.n_words,
        )
        for row in metrics_df.collect()
    ]

    def get_retained_word_counts(policy, ablated_rule=None):
        remaining_failures = [
            (failed - {ablated_rule}, n_words) for failed, n_words in failures
        ]
        non_fatal = [
            (failed, n_words)
            for failed, n_words in remaining_failures
            if failed.isdisjoint(policy.fatal)
        ]
        return [
            n_words
            for failed, n_words in non_fatal
            if len(failed.intersection(policy.warnings)) <= policy.tolerated
        ]

    policies = [
        *quality.POLICIES,
        replace(quality.CURRENT_POLICY, version=3, tolerated=0),
    ]
    expected = []
    for policy in policies:
        for rule in quality.RULES:
            baseline = get_retained_word_counts(policy)
            ablated = get_retained_word_counts(policy, rule)
            n_failed = sum(rule in failed for failed, _ in failures)
            deltas = len(ablated) - len(baseline), sum(ablated) - sum(baseline)
            expected.append((policy.version, rule, n_failed, len(baseline), *deltas))
    assert to_multiset(
        quality.compute_rule_ablations(metrics_df, policies)
    ) == to_multiset(expected)


def test_metrics_cover_every_edge_case_row_and_handle_empty_input(spark):
    metrics_df = quality.compute_quality_metrics(
        documents(spark, make_edge_case_documents())
    )
    expected = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in make_edge_case_documents()
    ]
    assert to_multiset(metrics_df.select("doc_id", "n_words")) == to_multiset(expected)
    assert set(
        collect_rows(metrics_df.filter("n_words = 0").select("failed_rules"))
    ) == {(quality.rule_mask(["too_short"]),)}
    assert (
        collect_rows(
            quality.compute_rule_ablations(
                quality.compute_quality_metrics(documents(spark, []))
            )
        )
        == []
    )


def test_query_matches_reference_sql_and_labels(spark, datasets):
    rows = queries.quality_verdicts(spark, str(datasets / "sf0.01")).collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        run_sql(datasets / "sf0.01", QUALITY_MEASUREMENTS)
    )
    quality_labels = {
        label.doc_id: label.quality
        for label in read_table_rows(datasets / "sf0.01", "labels")
    }
    is_correct = [
        row.kept == quality_labels[row.doc_id]
        for row in rows
        if row.doc_id in quality_labels and not row.base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) and not any(
        row.kept for row in rows if row.base_failed
    )

"""Tests for language identification on held-out documents and mixtures of synthetic languages."""

import zlib

import pytest
from pyspark.sql.functions import lit

from footfall.llm import queries
from footfall.llm.language import identify_languages, train_language_model
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support import to_multiset, make_df, collect_rows, read_table_rows

SYLLABLES = {
    "north": ["sk", "ol", "dur", "ta"],
    "south": ["ta", "mi", "lé", "ro"],
    "east": ["жи", "ва", "ол", "до"],
}
LABELLED_SCHEMA = "lang string, text string"


def make_mixed_language_text(**word_counts):
    return " ".join(
        generate_text(99, count, SYLLABLES[lang]) for lang, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(9)
    ]
    rows += [(None, "unlabelled"), ("north", None), ("digits", "12")]
    return train_language_model(make_df(spark, rows, LABELLED_SCHEMA))


def test_detects_languages_and_proportions_in_mixed_documents(spark, model):
    cases = [
        {"north": 300},
        {"south": 300, "north": 100},
        {"east": 200, "north": 200, "south": 50},
    ]
    rows = identify_languages(
        documents(
            spark, enumerate(make_mixed_language_text(**case).upper() for case in cases)
        ),
        model,
    ).collect()
    for case, row in zip(cases, rows, strict=True):
        byte_counts = {
            lang: len(make_mixed_language_text(**{lang: n_words}).encode())
            for lang, n_words in case.items()
        }
        assert (
            row.lang_pred
            == row.languages[0].lang
            == max(byte_counts, key=byte_counts.get)
        )
        assert dict(row.languages) == pytest.approx(
            {k: v / sum(byte_counts.values()) for k, v in byte_counts.items()}, abs=0.02
        )


def test_penalty_controls_secondary_language_detection(spark, model):
    docs_df = documents(spark, [(1, make_mixed_language_text(north=500, east=12))])
    assert [
        len(identify_languages(docs_df, model, penalty).first().languages)
        for penalty in (1.0, 100.0)
    ] == [2, 1]


def test_language_is_undetermined_only_for_text_without_letters(spark, model):
    edge_cases = [*make_edge_case_documents(), (12, "12 😀 ?"), (13, "省")]
    rows = identify_languages(
        documents(spark, edge_cases).withColumn("score", lit("stale")), model
    ).collect()
    assert model.languages == ("east", "north", "south") and to_multiset(
        row[:2] for row in rows
    ) == to_multiset(edge_cases)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        make_df(spark, [("b", "same words"), ("a", "same words")], LABELLED_SCHEMA)
    )
    assert (
        identify_languages(documents(spark, [(1, "same")]), tied_model)
        .first()
        .lang_pred
        == "a"
    )


def test_empty_tables(spark, model):
    empty_model = train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert collect_rows(identify_languages(documents(spark, []), model)) == []


def test_query_is_accurate_on_held_out_documents(spark, datasets):
    languages = {
        row.doc_id: row.lang
        for row in read_table_rows(datasets / "sf0.01", "documents")
    }
    rows = queries.document_languages(spark, str(datasets / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(languages) and sum(is_correct) >= 0.98 * len(is_correct)

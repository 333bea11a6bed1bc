"""Tests for toxicity scoring on held-out documents. The insults are synthetic."""

import random
import zlib

import pytest
from pyspark.sql.functions import lit

from footfall.llm import queries, toxicity
from footfall.llm.toxicity import (
    CompressionDictionaries,
    drop_toxic_documents,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support import (
    to_multiset,
    make_df,
    physical_plan,
    collect_rows,
    read_table_rows,
)

INSULTS = ["gruffwit", "dump", "zoxhead"]
LABEL_SCHEMA = "doc_id long, toxic int"


def text_of(doc_id):
    """Generate a 60-word text, injecting two insults into every fourth document."""
    words = generate_text(doc_id, 60).split()
    rng = random.Random(doc_id)
    for _ in range(2 * (doc_id % 4 == 0)):
        words[rng.randrange(60)] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    docs = documents(
        spark, [(i, text_of(i)) for i in range(100, 400)] + make_edge_case_documents()
    )
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (2, None),
        (4, 7),
        (7, 0),
        (100, 0),
        (101, 0),
        (9999, 1),
    ]
    return docs, make_df(
        spark,
        [(i, int(i % 4 == 0)) for i in range(100, 400)] + edge_case_labels,
        LABEL_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity_model(*corpus)


def test_compression_savings_sign_reflects_matching_dictionary():
    rng = random.Random(0)
    strings = [
        bytes(rng.choices(b"bcdfghjklmnpqrstvwxz", k=toxicity.MATCH_BYTES))
        for _ in range(3000)
    ]
    dictionaries = CompressionDictionaries(
        toxic=b"\n".join(strings[:1000]), ordinary=b"\n".join(strings[1000:2000])
    )
    savings = dictionaries.savings(
        [word for string in strings for word in (b"a", string, b"eau")], window_words=3
    )
    assert (
        (savings[:1000] > 0).all()
        and (savings[1000:2000] < 0).all()
        and (savings[2000:] == 0).all()
    )


def test_non_toxic_match_inside_repetition_yields_no_toxic_savings():
    dictionaries = CompressionDictionaries(toxic=b" dump ", ordinary=b"ulsuls")
    assert (
        dictionaries.savings(
            [b"sul" * repeats for repeats in range(2, 9)], window_words=1
        ).max()
        <= 0
    )


def test_classifies_unseen_documents_regardless_of_insult_position(model):
    assert [model.judge(text_of(i))[0] >= 0.5 for i in range(400, 600)] == [
        i % 4 == 0 for i in range(400, 600)
    ]
    assert model.judge(f"{generate_text(0, 600)} GRUFFWIT!")[1:] == (101, 1)
    assert (
        model.judge(
            f"{generate_text(0, 30_000)} {' '.join(map(text_of, range(0, 2000, 4)))}"
        )[0]
        >= 0.5
    )


def test_scores_edge_cases_and_replaces_conflicting_columns(spark, model):
    docs = documents(spark, make_edge_case_documents()).withColumn(
        "Score", lit("stale")
    )
    rows = score_toxicity(docs, model).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        make_edge_case_documents()
    )
    assert all(0 <= row.score < 0.5 and "stale" not in row for row in rows)
    assert collect_rows(score_toxicity(documents(spark, []), model)) == []


def test_filter_preserves_non_toxic_rows_and_scores_once(spark, model):
    docs = documents(
        spark, [(i, text_of(i)) for i in range(8)] + [(None, None)]
    ).withColumn("score", lit(1.0))
    filtered_df = drop_toxic_documents(docs, model)
    assert physical_plan(filtered_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in physical_plan(filtered_df)
    assert to_multiset(filtered_df) == to_multiset(
        docs.filter("doc_id IS NULL OR doc_id % 4 != 0")
    )


def test_model_is_independent_of_held_out_labels_and_row_order(spark, corpus):
    docs, labels = corpus
    rows = [
        (i, 1 if zlib.crc32(str(i).encode()) % 5 == 0 else toxic)
        for i, toxic in collect_rows(labels)
    ]
    assert queries.fit_toxicity(
        docs.repartition(3), make_df(spark, rows[::-1], LABEL_SCHEMA)
    ) == queries.fit_toxicity(*corpus)


def test_sample_respects_document_and_byte_limits(corpus):
    labelled = corpus[0], corpus[0].selectExpr(
        "doc_id", "doc_id % 4 = 0 AS toxic"
    ).filter("doc_id >= 100")
    assert to_multiset(
        (toxic,) for _, toxic in toxicity._sample_labelled_texts(*labelled, 5, 10**6)
    ) == to_multiset([(False,), (True,)] * 5)
    assert (
        2000
        < sum(
            len(text.encode())
            for text, _ in toxicity._sample_labelled_texts(*labelled, 1000, 2000)
        )
        <= 4000
    )


def test_predicts_base_rate_when_labels_are_independent_of_text(spark):
    docs = documents(spark, [(i, generate_text(i, 30)) for i in range(400)])
    model = train_toxicity_model(
        docs,
        docs.selectExpr("doc_id", "int(doc_id % 10 = 0) AS toxic"),
        max_documents=30,
    )
    assert model.judge(generate_text(999, 30))[0] == pytest.approx(0.1, abs=0.02)


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity_model(documents(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert 0 < model.judge(text_of(0))[0] < 0.5


def test_query_is_accurate_on_held_out_documents(spark, datasets):
    labels = {
        row.doc_id: row.toxic for row in read_table_rows(datasets / "sf0.1", "labels")
    }
    rows = queries.toxicity_scores(spark, str(datasets / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0]) > 0
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )

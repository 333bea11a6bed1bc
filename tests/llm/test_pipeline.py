"""Tests for the corpus pipeline, with cases targeting each stage. The toxic texts are synthetic."""

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.support import make_edge_case_documents, generate_text
from tests.llm.test_packing import reference_pieces
from tests.llm.test_toxicity import LABEL_SCHEMA, text_of
from tests.support import add_file, to_multiset, collect_rows

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, score int, row int, ids int"
)


def write_corpus(data_dir, rows, labels):
    docs = [(doc_id, text, None, len(text or ""), 1, 2, 3) for doc_id, text in rows]
    add_file(data_dir / "documents.parquet", docs, StructType.fromDDL(DOCUMENT_SCHEMA))
    add_file(data_dir / "labels.parquet", labels, StructType.fromDDL(LABEL_SCHEMA))
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    passage = generate_text(50, 70)
    long_text = generate_text(51, 5000)
    target_rows = [
        (20, generate_text(52, 80).upper()),
        (21, long_text),
        (22, f"{long_text} ta"),
        (21, long_text),
        (23, None),
    ]
    target_rows += [
        (24, f"{generate_text(53, 40)}.{passage}"),
        (25, f"{generate_text(54, 40)}:{passage}"),
    ]
    rows = [(i, text_of(i)) for i in range(100, 300)] + target_rows
    data_dir = write_corpus(
        tmp_path, rows, [(i, int(i % 4 == 0)) for i in range(100, 260)]
    )

    non_toxic = [row for row in rows if row[0] < 100 or row[0] % 4]
    high_quality = [row for row in non_toxic if row[0] not in (20, 23)]
    deduplicated = [row for row in set(high_quality) if row[0] != 22]
    passage_deduplicated = [
        (doc_id, text.removesuffix(passage) if doc_id == 25 else text)
        for doc_id, text in deduplicated
    ]
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        [non_toxic, high_quality, deduplicated, passage_deduplicated],
        strict=False,
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.schema == StructType.fromDDL(DOCUMENT_SCHEMA)
        assert to_multiset(docs_df) == to_multiset(
            (doc_id, text, None, len(text or ""), 1, 2, 3) for doc_id, text in expected
        ), name

    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert to_multiset(
        (p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces
    ) == to_multiset(reference_pieces(passage_deduplicated, 4096))


@pytest.mark.parametrize(
    ("rows", "kept"),
    [([], set()), (make_edge_case_documents(), {6, 7, None, 2**62})],
    ids=["empty", "odd"],
)
def test_pipeline_runs_without_labels_on_edge_case_and_empty_input(
    spark, tmp_path, rows, kept
):
    corpus_pipeline.main(
        ["--data", write_corpus(tmp_path, rows, []), "--output", f"{tmp_path}/pieces"]
    )
    pieces_df = spark.read.parquet(f"{tmp_path}/pieces")
    assert {doc_id for (doc_id,) in collect_rows(pieces_df.select("doc_id"))} == kept

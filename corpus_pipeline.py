"""Five-stage pipeline that turns raw documents into packed training sequences.

Filters run first so that deduplication never keeps a toxic or malformed document as the canonical copy. Each stage
takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. All but the last preserve the input columns.

Every stage processes the full text, accepts nulls in any column and returns no rows for empty input. Extra columns
pass through unchanged, regardless of name, until packing drops them. Duplicate rows get no special handling and are
kept or dropped together, except in near-deduplication, which keeps only one and breaks ties by the smaller id.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from footfall.llm import quality, queries, simhash, substring_dedup, toxicity
from footfall.session import session_builder
from footfall.workspace import IterationCheckpointer, releasing_shuffles


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the dataset's ``labels``. Null and empty texts are kept."""
    model = queries.fit_toxicity(docs, queries.read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic_documents(docs, model, queries.TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Identical rows are also reduced to one."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that already occur in an earlier document and recompute ``n_chars``."""
    deduped = substring_dedup.deduplicate_substrings(docs, queries.REPEAT_BYTES)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each chunk with its token ids and position."""
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the dataset's ``documents``, checkpointing to Parquet after each stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark, "corpus")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, or through ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the packed pieces"
    )
    args = parser.parse_args(argv)
    run(session_builder("corpus pipeline").getOrCreate(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

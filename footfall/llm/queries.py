"""Queries that run the corpus operators with production settings on the full tables in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
)

from footfall.llm import (
    bpe,
    embedding_dedup,
    language,
    licences,
    packing,
    quality,
    simhash,
    substring_dedup,
    toxicity,
)
from footfall.llm.encoders import ID_BYTES, tokenizer_path
from footfall.llm.url_filter import ALLOW, BLOCK, apply_url_rules

URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
REPEAT_BYTES = 50
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_COSINE = 0.98
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.5


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the rule matching its URL, falling back to rules matching its aliases."""
    return apply_url_rules(read_table(spark, data_dir, "pages"), url_rules(spark))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document stats and a digest of the rest."""
    deduplicated = substring_dedup.remove_repeated_spans(
        _read_texts(spark, data_dir), REPEAT_BYTES
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id",
        (octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, its failed rules and whether it passes the current policy."""
    metrics = quality.apply_policy(
        quality.compute_quality_metrics(_read_texts(spark, data_dir))
    )
    base_failed = ~quality.BASE_POLICY.keeps(col("failed_rules"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return metrics.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept", "failed_rules"
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words recovered by disabling each rule, for each quality policy version."""
    return quality.compute_rule_ablations(
        quality.compute_quality_metrics(_read_texts(spark, data_dir))
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence matching each document's full text and any licences whose notices it contains."""
    return licences.scan_licences(
        _read_texts(spark, data_dir), licences.builtin_licences(spark)
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links within its label and the representative kept for its group."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token IDs."""
    return pack_for_training(_read_texts(spark, data_dir)).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    decoded = bpe.encode_documents(
        _read_texts(spark, data_dir),
        tokenizer_path(ENCODING_TOKENIZER),
        round_trip=True,
    )
    return decoded.select(
        "doc_id",
        (octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_reused",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    docs = _read_texts(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages using a model trained with 25% of the documents held out."""
    held_out = _in_fold(2, of=4)
    model = language.train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = language.identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def url_rules(spark: SparkSession) -> DataFrame:
    """Return :data:`URL_RULES` as a DataFrame."""
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    return spark.range(1).select(inline(rules)).toDF("host", "path", "verdict")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity model, holding out 20% of the labels for evaluation."""
    return toxicity.train_toxicity_model(docs, labels.filter(~_in_fold(0, of=5)))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences and return each piece with its token IDs and their CRC-32."""
    pieces = packing.pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

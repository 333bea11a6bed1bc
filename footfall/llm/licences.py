"""Licence detection by hashing canonicalized text.

Loosely following the SPDX matching guidelines, canonicalization normalizes case and equivalent spellings and strips
whitespace, punctuation, list markers and copyright lines. The result is hashed and joined to the digests of known
licences. Matching is exact, so a licence with one word changed is not reported as that licence. Each paragraph
and line is also looked up, to detect notices embedded in longer documents. Only built-in Spark functions
are used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_repeat,
    array_sort,
    arrays_zip,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    when,
)

from footfall.llm import licence_texts
from footfall.llm.texts import row_key, sanitized_text
from footfall.operators.columns import with_columns_no_pushdown
from footfall.operators.joins import skew_safe_join
from footfall.workspace import materialize

# Maps spelling variants to their canonical form. Applied as substring replacements on lower-case text.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analys": "analyz",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Require a year, copyright symbol or placeholder, since lines in a licence body can also start with "copyright".
_COPYRIGHT = (
    r"(?:copyright\h*+(?:\(c\)|[©\d\[<{])|©|\(c\)\h*+\d{4}).*?(?=all rights reserved|$)"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h)"
_LINE_PREFIXES = rf"(?m)^[^\p{{L}}\p{{N}}©(\n]*+(?:{_COPYRIGHT}|{_LIST_MARKER})"
_IGNORED = r"[^a-z\n\p{L}\p{N}]+"
_RIGHTS_RESERVED = "allrightsreserved"


def scan_licences(docs: DataFrame, known_licences: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, the ``digest`` of its canonical text and the licences detected in it.

    ``licence`` is the licence matching the full text, or null if none does. Ties go to the first by name.
    ``licences`` is the sorted list of licences matching the full text, a paragraph or a line.

    Null or empty text gets the digest of the empty string and no licence. IDs may be null or duplicated. Duplicate
    rows are preserved, empty input returns no rows, and other columns are ignored.

    Args:
        known_licences: Table of ``licence`` and ``text``, e.g. :func:`builtin_licences`. Rows with a null are ignored.
    """
    canonical_docs = with_columns_no_pushdown(
        docs.select(row_key().alias("key"), "text"),
        lines=canonicalize_lines(sanitized_text()),
    )
    parts = concat(array("lines"), split("lines", "\n\n"), split("lines", "\n"))
    parts = canonical_docs.select(
        "key", posexplode(array_distinct(parts)).alias("place", "part")
    )
    parts = with_columns_no_pushdown(parts, digest=_digest(col("part"))).drop("part")
    matches = skew_safe_join(parts, _known_digests(known_licences), ["digest"], "left")

    is_full_text = col("place") == 0
    results = matches.filter(is_full_text | isnotnull("names")).groupBy("key")
    results = results.agg(
        count_if(is_full_text).cast("int").alias("rows"),
        F.max(when(is_full_text, col("digest"))).alias("digest"),
        F.max(when(is_full_text, array_min("names"))).alias("licence"),
        array_sort(array_distinct(flatten(collect_set("names")))).alias("licences"),
    )
    doc_id = explode(array_repeat("key.doc_id", col("rows"))).alias("doc_id")
    return results.select(doc_id, "digest", "licence", "licences")


def builtin_licences(spark: SparkSession) -> DataFrame:
    """Return common short licences, standard headers and one-line notices as ``(licence, text)`` rows."""

    def to_dataframe(pairs: list[tuple[str, str]]) -> DataFrame:
        licences, texts = (
            split(lit("\0".join(column)), "\0") for column in zip(*pairs, strict=True)
        )
        return (
            spark.range(1)
            .select(inline(arrays_zip(licences, texts)))
            .toDF("licence", "text")
        )

    names = to_dataframe(list(licence_texts.licence_names()))
    notices = names.withColumn("opening", explode(lit(licence_texts.NOTICE_PREFIXES)))
    return to_dataframe(list(licence_texts.full_texts())).union(
        notices.select("licence", concat_ws(" ", "opening", "text"))
    )


def read_licences(spark: SparkSession, licence_dir: str) -> DataFrame:
    """Read a directory with one ``<licence>.txt`` file per licence, the layout used by the SPDX licence list."""
    licence = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(licence_dir, wholetext=True).select(
        licence.alias("licence"), col("value").alias("text")
    )


def canonicalize_lines(text: Column) -> Column:
    """Normalize text to the lower-case letters and digits used for licence matching, preserving line breaks."""
    text = regexp_replace(lower(text), _LINE_PREFIXES, "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, _IGNORED, "")


def _digest(lines: Column) -> Column:
    """Hash canonical text, ignoring line breaks. "All rights reserved" is also ignored unless it is the whole text."""
    single_line = replace(lines, lit("\n"))
    stripped = replace(single_line, lit(_RIGHTS_RESERVED))
    return sha2(
        when(single_line == _RIGHTS_RESERVED, _RIGHTS_RESERVED).otherwise(stripped), 256
    )


def _known_digests(known_licences: DataFrame) -> DataFrame:
    """Build a lookup table from the ``digest`` of each non-empty canonical text to its licence ``names``."""
    known_licences = with_columns_no_pushdown(
        known_licences.select("licence", "text").dropna(),
        lines=canonicalize_lines(col("text")),
    )
    by_digest = known_licences.filter(col("lines").rlike(".")).groupBy(
        _digest(col("lines")).alias("digest")
    )
    return materialize(
        by_digest.agg(collect_set("licence").alias("names")), "licence-digests"
    )

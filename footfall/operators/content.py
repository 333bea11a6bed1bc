"""Label requests with the content type and id parsed from their URL.

The batch and streaming pipelines use different rules, so report counts depend on which one produced them:

=====================  ===============  ===================
After the site prefix  Strict (batch)   Lenient (streaming)
=====================  ===============  ===================
``video/12/0``         ``video``, 12    ``video``, 12
``video/12?t=1``       ``video``, 0     ``video``, 12
``video/``             ``''``, 0        ``video``, 0
``article/47?from=x``  ``article``, 47  ``article``, 47
oversized article id   null, null       ``''``, 0
=====================  ===============  ===================
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, when

from footfall.functions.text import strip_query_and_fragment
from footfall.functions.urls import extract_item_id, extract_site_path
from footfall.operators.columns import with_columns_no_pushdown
from footfall.settings import DEFAULT_SITE, Site


def classify_strict(requests: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add ``cms_type`` and ``cms_id`` using the batch rules. Nulls mark invalid rows that must not be stored."""
    section = get("_path", 0)
    segment = get("_path", 1)
    parsed = requests.withColumn("_path", extract_site_path(col("url"), site.prefix))
    parsed = parsed.withColumn("_id", extract_item_id(section, segment))
    cms_type = when(segment.isNull(), "").when(col("_id").isNotNull(), section)
    return with_columns_no_pushdown(parsed, cms_type=cms_type, cms_id=col("_id")).drop(
        "_path", "_id"
    )


def classify_lenient(requests: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add non-null ``cms_type`` and ``cms_id`` using the streaming rules, which ignore query strings and fragments."""
    section = get("_path", 0)
    segment = get("_path", 1)
    parsed = requests.withColumn("_path", extract_site_path(col("url"), site.prefix))
    parsed = parsed.withColumn("_segment", strip_query_and_fragment(segment))
    parsed = parsed.withColumn("_id", extract_item_id(section, col("_segment")))
    cms_type = coalesce(when(col("_id").isNotNull(), section), lit(""))
    labelled = with_columns_no_pushdown(
        parsed, cms_type=cms_type, cms_id=coalesce("_id", lit(0))
    )
    return labelled.drop("_path", "_segment", "_id")

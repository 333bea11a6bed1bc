"""Visitor segmentation by the content types viewed."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, when

from footfall.operators.quality import is_identified
from footfall.settings import CONTENT_TYPES
from footfall.workspace import materialize

SHARE_COLUMNS = tuple(
    f"{content_type}_share" for content_type in (*CONTENT_TYPES, "other")
)

_MAX_FIT_ATTEMPTS = 10


def compute_content_shares(detail: DataFrame) -> DataFrame:
    """Return each visitor's total ``hits`` and the share per content type. The shares sum to 1."""
    content_type = when(
        col("cms_type").isin(*CONTENT_TYPES), col("cms_type")
    ).otherwise("other")
    shares = [
        (count_if(content_type == name.removesuffix("_share")) / count("*")).alias(name)
        for name in SHARE_COLUMNS
    ]
    return (
        detail.filter(is_identified())
        .groupBy("ip")
        .agg(count("*").alias("hits"), *shares)
    )


def segment_visitors(detail: DataFrame, segments: int = 4, seed: int = 0) -> DataFrame:
    """Cluster visitors with k-means, adding a zero-based ``segment`` to the output of :func:`compute_content_shares`.

    Visitors with few hits often have identical feature vectors, so the model is fitted on distinct vectors weighted
    by visitor count. Every visitor therefore has equal weight.
    """
    features = array_to_vector(array(*SHARE_COLUMNS)).alias("features")
    visitors = materialize(compute_content_shares(detail), "shares")
    distinct_shares = materialize(
        visitors.groupBy(*SHARE_COLUMNS).agg(count("*").alias("visitors")), "mixes"
    )
    num_clusters = distinct_shares.limit(segments).count()
    if num_clusters < 2:
        return visitors.withColumn("segment", lit(0))
    model = _fit_kmeans(
        distinct_shares.select(features, "visitors"), num_clusters, seed
    )
    return model.transform(visitors.select("*", features)).drop("features")


def _fit_kmeans(training: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with random initialization in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=segments, weightCol="visitors", predictionCol="segment", maxIter=100, tol=1e-3
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = (
            kmeans.setSeed(seed + attempt)
            .setInitMode("random" if attempt else "k-means||")
            .fit(training)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            return model
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_FIT_ATTEMPTS} attempts"
    )

"""User journey analytics for content items: transitions, PageRank, clustering and co-visitation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    sequence,
    struct,
)

from footfall.analytics.timeline import timed
from footfall.analytics.visitors import SESSION_GAP_SECONDS
from footfall.operators.graphs import connected_components, page_rank
from footfall.operators.joins import skew_safe_join
from footfall.operators.quality import is_content, is_identified
from footfall.operators.ranking import top_n_per_group
from footfall.operators.reports import TOP_N, top_content
from footfall.workspace import materialize

_ITEM = ("cms_type", "cms_id")


def item() -> Column:
    """Return the content item key as a struct that sorts by type, then id."""
    return struct(*_ITEM).alias("item")


def moves(detail: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Count direct transitions from one item (``source``) to another (``target``) within ``gap_seconds``.

    Requests are deduplicated, then sorted per visitor within time buckets of ``2 * gap_seconds``. Partitioning by
    bucket as well as visitor spreads a hot IP across many tasks. Requests just before a bucket boundary are
    replicated into the next bucket, since its first transition may start from one of them.
    """

    def time_bucket(seconds: Column) -> Column:
        return floor(seconds / (2 * gap_seconds))

    def previous(column: str) -> Column:
        return lag(column).over(
            Window.partitionBy("ip", "slice").orderBy("seconds", *_ITEM)
        )

    seconds = col("seconds")
    events = (
        timed(detail.filter(is_identified() & is_content()))
        .select("ip", "seconds", *_ITEM)
        .distinct()
    )
    lagged = events.withColumn(
        "slice",
        explode(sequence(time_bucket(seconds), time_bucket(seconds + gap_seconds))),
    )
    lagged = lagged.withColumns(
        {f"from_{column}": previous(column) for column in ("seconds", *_ITEM)}
    )
    source = struct(*(col(f"from_{column}").alias(column) for column in _ITEM))
    return (
        lagged.filter(
            (col("slice") == time_bucket(seconds))
            & (seconds - col("from_seconds") <= gap_seconds)
        )
        .groupBy("from_cms_type", "from_cms_id", *_ITEM)
        .agg(count("*").alias("moves"))
        .select(source.alias("source"), item().alias("target"), "moves")
        .filter(col("source") != col("target"))
    )


def with_transition_shares(edge_counts: DataFrame) -> DataFrame:
    """Add each edge's ``share`` of all outgoing transitions from its source."""
    return (
        _with_source_total(edge_counts, "moves")
        .withColumn("share", col("moves") / col("total"))
        .drop("total")
    )


def compute_edge_weights(detail: DataFrame) -> DataFrame:
    """Build symmetric edges with their ``weight`` (transitions in either direction) and the source's ``total``."""
    both_directions = array(
        struct("source", "target"),
        struct(col("target").alias("source"), col("source").alias("target")),
    )
    by_edge = (
        moves(detail)
        .select(inline(both_directions), "moves")
        .groupBy("source", "target")
    )
    return _with_source_total(by_edge.agg(F.sum("moves").alias("weight")), "weight")


def transitions(detail: DataFrame) -> DataFrame:
    """Return item-to-item transition counts and probabilities."""
    return with_transition_shares(moves(detail)).select(
        col("source.cms_type").alias("from_type"),
        col("source.cms_id").alias("from_id"),
        col("target.cms_type").alias("to_type"),
        col("target.cms_id").alias("to_id"),
        "moves",
        "share",
    )


def importance(
    detail: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each item's PageRank ``score`` on the transition graph. Items with few hits can still rank highly."""
    return page_rank(with_transition_shares(moves(detail)), damping, tolerance).select(
        "node.*", "score"
    )


def tracks(detail: DataFrame, min_moves: int = 2, max_links: int = 10) -> DataFrame:
    """Cluster items into learning tracks (connected components), each identified by its smallest item key.

    Two items are connected if they have at least ``min_moves`` transitions between them, making up at least
    ``1 / max_links`` of each item's transitions. This prevents hub pages from merging everything into one track.
    """
    edges = (
        compute_edge_weights(detail)
        .filter(
            (col("weight") >= min_moves) & (col("weight") * max_links >= col("total"))
        )
        .groupBy(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        .agg(count("*").alias("strong_ends"))
        .filter(col("strong_ends") == 2)
    )
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(count("*").alias("track_size"))
    track_cols = [
        col("component.cms_type").alias("track_type"),
        col("component.cms_id").alias("track_id"),
    ]
    return skew_safe_join(components, sizes, ["component"]).select(
        "node.*", *track_cols, "track_size"
    )


def co_visits(detail: DataFrame, videos_per_day: int = TOP_N, n: int = 5) -> DataFrame:
    """For each day's top videos, return the ``n`` other items with the most shared visitors that day.

    Each visitor matches at most ``videos_per_day`` videos, so the join output grows linearly with the visits.
    """
    top = materialize(
        top_content(detail, "video", n=videos_per_day).select("log_day", "cms_id"),
        "top-videos",
    )
    identified = detail.filter(is_identified()).select(
        "log_day", "ip", "cms_type", "cms_id"
    )
    views = skew_safe_join(
        identified.filter(col("cms_type") == "video"), top, ["log_day", "cms_id"]
    ).distinct()
    views = materialize(
        views.select("log_day", "ip", col("cms_id").alias("video_id")), "viewers"
    )
    is_same_video = (col("cms_type") == "video") & (col("cms_id") == col("video_id"))
    pair_counts = (
        skew_safe_join(
            identified.filter(is_content()).distinct(), views, ["log_day", "ip"]
        )
        .filter(~is_same_video)
        .groupBy("log_day", "video_id", "cms_type", "cms_id")
        .agg(count("*").alias("shared_visitors"))
    )
    ranked = top_n_per_group(
        pair_counts,
        ["log_day", "video_id"],
        [desc("shared_visitors"), "cms_type", "cms_id"],
        n,
    )
    return ranked.select(
        "log_day", "video_id", "place", "cms_type", "cms_id", "shared_visitors"
    )


def _with_source_total(edges: DataFrame, measure: str) -> DataFrame:
    """Add the ``total`` of ``measure`` per source. Sources can be skewed, as one hub may have most of the edges."""
    edges = materialize(edges, "pairs")
    return skew_safe_join(
        edges, edges.groupBy("source").agg(F.sum(measure).alias("total")), ["source"]
    )

"""Item-to-item recommendations of unseen content, based on visitors' transitions between items.

An item's score for a visitor is its popularity (the share of all visitors who viewed it) plus its affinity to each
item in the visitor's history. Affinities come from consecutive requests rather than from all pairs of a visitor's
items, so the cost is linear in the number of requests.

Hub items link to most items and are viewed by most visitors, so expanding all their edges would approach a cross
join. Candidate generation therefore uses only each item's strongest edges. Each visitor's top candidates are then
re-ranked using all edges, including the weak ones.

Candidates far outnumber seen items, and most are discarded. To keep the shuffle small, the seen items are partitioned
by visitor, and each task then generates the candidates, sums their affinities and keeps the top ones.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    try_element_at,
    when,
)

from footfall.analytics.journeys import item, compute_edge_weights
from footfall.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    ROW_OVERHEAD_BYTES,
    prefilter_by_keys,
    skew_safe_join,
)
from footfall.operators.quality import is_content, is_identified
from footfall.operators.ranking import with_global_row_number, top_n_per_group
from footfall.workspace import materialize

# Smoothing pseudocount added to each item's transition total, so one chance transition cannot give a high affinity.
_PRIOR_MOVES = 3
# Number of candidates to re-rank per requested recommendation.
_SHORTLIST = 4
# Maximum array length when generating popularity candidates, since a gateway IP may have seen the whole catalogue.
_RANKS_AT_ONCE = 4096
# For the same reason, a visitor's candidates are salted by rank, with one bucket per this many seen items.
_ITEMS_PER_PART = 4096
# Approximate number of candidates that a task can aggregate and sort in memory.
_CANDIDATES_PER_TASK = 1_000_000
# Memory budget for the broadcast neighbour lists, and the size of one list entry.
_SHARED_PROPOSALS_BYTES = BROADCAST_LIMIT_BYTES // 2
_PROPOSAL_BYTES = 40

_PROPOSAL = ("rank", "share", "affinity")


@dataclass(frozen=True)
class HitRates:
    """Share of visitors who later viewed a recommended item, for the model and for the popularity baseline."""

    model: float
    most_popular: float


@dataclass(frozen=True)
class Recommender:
    """A fitted recommender. Items are keyed internally by popularity ``rank``, a cheaper key than type and id.

    Attributes:
        seen: Each visitor's distinct items.
        popularity: Each item's ``share`` of visitors and its ``rank`` by that share.
        affinities: The ``affinity`` from an ``item`` to the item with the given ``rank``. ``proposes`` flags the
            edges used for candidate generation.
    """

    seen: DataFrame
    popularity: DataFrame
    affinities: DataFrame

    @classmethod
    def fit(cls, detail: DataFrame, proposals: int = 50) -> "Recommender":
        """Fit the model on ``detail``, using each item's ``proposals`` strongest edges for candidate generation."""
        seen = materialize(_get_interactions(detail).select("ip", item()), "seen")
        num_visitors = seen.select("ip").distinct().count()
        ranked = with_global_row_number(
            seen.groupBy("item").count(), [desc("count"), "item"]
        )
        popularity = ranked.select(
            "item",
            col("place").alias("rank"),
            (col("count") / num_visitors).alias("share"),
        )
        popularity = materialize(popularity, "popularity")

        affinity = (col("weight") / (col("total") + _PRIOR_MOVES)).alias("affinity")
        edges = compute_edge_weights(detail).select(
            "source", col("target").alias("item"), affinity
        )
        edges = edges.join(popularity, "item").select(
            col("source").alias("item"), "rank", "affinity"
        )
        edges = materialize(edges, "links")
        top_edges = top_n_per_group(
            edges, ["item"], [desc("affinity"), "rank"], proposals
        ).drop("affinity")
        affinities = edges.join(top_edges, ["item", "rank"], "left").withColumn(
            "proposes", isnotnull("place")
        )
        return cls(
            seen, popularity, materialize(affinities.drop("place"), "affinities")
        )

    def recommend(self, n: int = 5) -> DataFrame:
        """Return each visitor's top ``n`` unseen candidates by ``score``, or all unseen items if fewer remain."""
        top_candidates = self._best(self.affinities.filter("proposes"), _SHORTLIST * n)
        shortlists = top_candidates.groupBy("ip").agg(
            collect_list(struct("rank", "score")).alias("shortlist")
        )
        shortlists = materialize(shortlists, "shortlists")
        scored = shortlists.join(self._weak_affinities(shortlists), "ip", "left")
        scored = scored.select("ip", "rest", inline("shortlist"))
        score = col("score") + coalesce(try_element_at("rest", "rank"), lit(0.0))
        scored = scored.select("ip", "rank", score.alias("score"))
        return self._named(top_n_per_group(scored, ["ip"], [desc("score"), "rank"], n))

    def most_popular(self, n: int = 5) -> DataFrame:
        """Return the popularity baseline: each visitor's ``n`` unseen items with the most visitors."""
        return self._named(self._best(self.affinities.limit(0), n))

    def hit_rates(
        self, recommended: DataFrame, holdout: DataFrame, n: int = 5
    ) -> HitRates:
        """Evaluate ``recommended`` and the popularity baseline on ``holdout``, detail rows from after training."""
        predictions = recommended.withColumn("by_model", lit(True))
        predictions = predictions.unionByName(
            self.most_popular(n).withColumn("by_model", lit(False))
        )
        interactions = _get_interactions(holdout).withColumn("taken", lit(True))
        by_visitor = predictions.join(
            interactions, ["ip", "cms_type", "cms_id"], "left"
        ).groupBy("by_model", "ip")
        hits = by_visitor.agg((count("taken") > 0).cast("int").alias("hit"))
        rates = dict(hits.groupBy("by_model").avg("hit").collect())
        return HitRates(model=rates.get(True, 0.0), most_popular=rates.get(False, 0.0))

    @cached_property
    def _visitors(self) -> DataFrame:
        """Each visitor's number of seen ``items`` and number of salt buckets (``parts``) for their candidates."""
        visitors = self.seen.groupBy("ip").agg(count("*").alias("items"))
        return materialize(
            visitors.withColumn("parts", ceil(col("items") / _ITEMS_PER_PART)),
            "visitors",
        )

    @cached_property
    def _sources(self) -> DataFrame:
        """One row per visitor and seen item, with the item's rank as ``source`` and the visitor's ``parts``."""
        hot_keys = self._visitors.filter(col("parts") > 1).select("ip", "parts")
        return materialize(
            skew_safe_join(self._by_source(self.seen), hot_keys, ["ip"], "left").fillna(
                {"parts": 1}
            ),
            "sources",
        )

    def _by_source(self, rows: DataFrame) -> DataFrame:
        """Replace ``item`` with its popularity rank, aliased as ``source``."""
        return skew_safe_join(
            rows, self.popularity.select("item", col("rank").alias("source")), ["item"]
        ).drop("item")

    def _named(self, recommendations: DataFrame) -> DataFrame:
        """Replace ``rank`` with the item's type and id."""
        joined = skew_safe_join(
            materialize(recommendations, "offers"),
            self.popularity.select("rank", "item"),
            ["rank"],
        )
        return joined.select("ip", "place", "item.*", "score")

    def _best(self, affinities: DataFrame, n: int) -> DataFrame:
        """Return the ranks of each visitor's top ``n`` unseen items, scored by popularity plus ``affinities``."""
        score = F.max("share") + coalesce(F.sum("affinity"), lit(0.0))
        scored = (
            self._candidates(affinities, n)
            .groupBy("ip", "part", "rank")
            .agg(score.alias("score"), bool_or(isnull("share")).alias("is_seen"))
            .filter(~col("is_seen"))
        )
        return top_n_per_group(
            scored.select("ip", "rank", "score"), ["ip"], [desc("score"), "rank"], n
        )

    def _candidates(self, affinities: DataFrame, n: int) -> DataFrame:
        """Return each visitor's affinity candidates, popularity candidates and seen items (marked by a null ``share``).

        The result is partitioned by ``ip`` and ``part``. Most rows come from popular items, whose neighbour lists are
        broadcast-joined after the shuffle. Neighbours are shuffled only for the remaining items and for visitors with
        multiple salt buckets.
        """
        shares = self.popularity.select("rank", "share")
        edges = skew_safe_join(self._by_source(affinities), shares, ["rank"])
        neighbours = edges.groupBy("source").agg(
            collect_list(struct(*_PROPOSAL)).alias("proposals")
        )
        neighbours = materialize(neighbours, "proposals")
        max_neighbours = neighbours.agg(F.max(size("proposals"))).first()[0] or 0
        max_candidates = (
            self._visitors.agg(F.sum(col("items") * (max_neighbours + 2) + n)).first()[
                0
            ]
            or 0
        )
        num_partitions = max(
            max_candidates // _CANDIDATES_PER_TASK + 1,
            self.seen.sparkSession.sparkContext.defaultParallelism,
        )

        is_broadcast = col("source") <= _SHARED_PROPOSALS_BYTES // (
            ROW_OVERHEAD_BYTES + max_neighbours * _PROPOSAL_BYTES
        )
        can_defer_join = is_broadcast & (col("parts") == 1)
        seen = self._sources.withColumns(
            {"rank": col("source"), "source": when(can_defer_join, col("source"))}
        )
        prejoined = skew_safe_join(
            self._sources.filter(~can_defer_join), neighbours, ["source"]
        )
        partitioned = (
            seen.unionByName(
                prejoined.select("ip", "parts", inline("proposals")),
                allowMissingColumns=True,
            )
            .unionByName(
                skew_safe_join(self._popular_candidates(n), shares, ["rank"]),
                allowMissingColumns=True,
            )
            .select(
                "ip", (col("rank") % col("parts")).alias("part"), "source", *_PROPOSAL
            )
            .repartition(num_partitions, "ip", "part")
            .join(broadcast(neighbours.filter(is_broadcast)), "source", "left")
        )
        current_row = array(struct(*_PROPOSAL))
        return partitioned.select(
            "ip",
            "part",
            inline(coalesce(concat(current_row, "proposals"), current_row)),
        )

    def _weak_affinities(self, shortlists: DataFrame) -> DataFrame:
        """Sum the affinities of edges excluded from candidate generation into ``rest``, a per-visitor map by rank."""
        edges = self._by_source(self.affinities.filter(~col("proposes")))
        edges = materialize(edges.select("source", "rank", "affinity"), "weak-links")
        seen_hubs = skew_safe_join(
            self._sources.select("ip", "source"),
            edges.select("source").distinct(),
            ["source"],
        )
        pairs = skew_safe_join(
            seen_hubs,
            shortlists.select("ip", col("shortlist.rank").alias("ranks")),
            ["ip"],
        )
        pairs = pairs.select("ip", "source", explode("ranks").alias("rank"))
        pairs = materialize(
            prefilter_by_keys(pairs, edges, ["source", "rank"]), "weak-pairs"
        )
        sums = (
            skew_safe_join(pairs, edges, ["source", "rank"])
            .groupBy("ip", "rank")
            .agg(F.sum("affinity").alias("rest"))
        )
        return sums.groupBy("ip").agg(
            map_from_entries(collect_list(struct("rank", "rest"))).alias("rest")
        )

    def _popular_candidates(self, n: int) -> DataFrame:
        """Return the ``k + n`` most popular items for each visitor, where ``k`` is their number of seen items.

        At least ``n`` of these are unseen, and no other item without affinity can score higher. This finds the top
        items in the whole catalogue without a cross join of visitors and items.
        """
        visitors = self._visitors.withColumn("last", col("items") + n)
        chunks = visitors.withColumn(
            "first", explode(sequence(lit(1), "last", lit(_RANKS_AT_ONCE)))
        )
        ranks = sequence("first", least(col("first") + _RANKS_AT_ONCE - 1, "last"))
        return chunks.select("ip", "parts", explode(ranks).alias("rank"))


def _get_interactions(detail: DataFrame) -> DataFrame:
    return (
        detail.filter(is_identified() & is_content())
        .select("ip", "cms_type", "cms_id")
        .distinct()
    )

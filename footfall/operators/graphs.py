"""Graph algorithms over edge tables with ``source`` and ``target`` columns of any sortable type.

Both algorithms iterate with joins and aggregations, keep only the latest checkpoint on shared storage, and collect
only a few aggregates to the driver. The edges of a high-degree node are distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from footfall.operators.joins import skew_safe_join
from footfall.operators.salting import with_group_totals
from footfall.workspace import IterationCheckpointer, cached, materialize

_ITERATIONS_PER_ROUND = 8


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    shard_edges: int = 100_000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative error of ``tolerance``.

    ``edges`` needs a ``share`` column that sums to 1 per source. Dangling nodes distribute their score uniformly.

    Up to a common factor, the scores solve ``x = base + damping * inflow(x)`` for any constant ``base``. For a
    candidate ``x``, define a node's implied base as ``x - damping * inflow(x)``. The solution is monotone in the
    base, so if all implied bases agree within ``tolerance``, all scores are within ``tolerance`` of their true
    values. Iteration stops on this convergence criterion rather than after a fixed number of steps.

    Edges are partitioned once, with each node's edges split into shards of about ``shard_edges``. Only scores are
    shuffled after that.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    spark = edges.sparkSession
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()), "nodes")
    sharded_edges = materialize(
        _build_sharded_edges(edges, nodes, damping, shard_edges), "flows"
    )
    scores = sharded_edges.filter(isnull("weight")).select(
        "id", "shards", lit(1.0).alias("score")
    )
    # If no node has multiple shards, the join reuses the aggregation's partitioning, saving a shuffle per iteration.
    join_keys = (
        ["id"] if sharded_edges.filter(col("shards") > 1).isEmpty() else ["id", "shard"]
    )
    checkpointer = IterationCheckpointer(spark, "scores")
    base = 1 - damping
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with cached(
        sharded_edges.repartition(num_partitions, *join_keys).sortWithinPartitions(
            join_keys
        )
    ) as sharded_edges:
        sharded_edges.count()
        while True:
            for _ in range(_ITERATIONS_PER_ROUND):
                scores = _propagate_scores(scores, sharded_edges, join_keys, base)
            scores = checkpointer.advance(scores)
            implied = col("before") - col("score") + base
            low, base, high, total = scores.agg(
                F.min(implied), avg(implied), F.max(implied), F.sum("before")
            ).first()
            if total is None or high <= low * (1 + tolerance):
                return nodes.join(scores, "id").select(
                    "node", (col("before") / (total or 1.0)).alias("score")
                )


def _build_sharded_edges(
    edges: DataFrame, nodes: DataFrame, damping: float, shard_edges: int
) -> DataFrame:
    """Map edges to node ids (cheaper to shuffle), add a null-``weight`` self-loop per node and assign shards."""
    indexed = skew_safe_join(edges, nodes.toDF("source", "id"), ["source"])
    indexed = skew_safe_join(indexed, nodes.toDF("target", "to_id"), ["target"])
    weighted = indexed.select("id", "to_id", (col("share") * damping).alias("weight"))
    graph = weighted.unionByName(
        nodes.select("id", col("id").alias("to_id")), allowMissingColumns=True
    )
    graph = with_group_totals(
        graph, ["id"], ceil(count("*") / shard_edges).alias("shards"), spread_by="to_id"
    )
    return graph.withColumn("shard", pmod(xxhash64("to_id"), col("shards")))


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, join_keys: list[str], base: float
) -> DataFrame:
    """Run one iteration to update ``score``. Self-loops carry over ``shards`` and the previous score, ``before``."""
    outgoing = scores.select(
        "id", "score", explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    )
    incoming = outgoing.join(edges.hint("merge"), join_keys, "left").groupBy(
        col("to_id").alias("id")
    )
    return incoming.agg(
        (F.sum(col("score") * coalesce("weight", lit(0.0))) + base).alias("score"),
        F.max(when(isnull("weight"), col("score"))).alias("before"),
        F.max(when(isnull("weight"), col("shards"))).alias("shards"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, identified by its smallest node.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of edges never grows, and even a long chain converges in a
    logarithmic number of iterations. Edges always point from the larger node to the smaller.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "components")
    graph = edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    graph = checkpointer.advance(graph.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(graph):
        graph = checkpointer.advance(_small_star(_large_star(graph)))
    roots = graph.select(col("low").alias("high"), "low").distinct()
    return graph.unionByName(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    adjacency = edges.toDF("node", "neighbour").union(edges.select("low", "high"))
    adjacency = with_group_totals(
        adjacency, ["node"], F.min("neighbour").alias("lowest"), spread_by="neighbour"
    )
    larger_neighbours = adjacency.filter(col("neighbour") > col("node"))
    return larger_neighbours.select(
        col("neighbour").alias("high"), least("node", "lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    edges = with_group_totals(
        edges, ["high"], F.min("low").alias("lowest"), spread_by="low"
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each component is a star, i.e. every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), count("*").alias("edges")
    )
    return degrees.filter((col("points_down") == 1) & (col("edges") > 1)).count() == 0

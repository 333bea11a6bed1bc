"""Near-duplicate detection for embeddings, partitioned into cells by spherical k-means.

Based on Abbas et al., "SemDeDup" (2023). Identical vectors are deduplicated first. Each distinct vector is assigned
to its nearest cell and to any cell whose boundary is close, so that similar pairs are rarely separated. Each cell is
split into blocks of bounded size, and one task compares each pair of blocks (a tile). A task emits a link count and
one edge per vector rather than every matching pair.

A very large group of near-duplicates gets a single centroid at its centre. The vectors within half the threshold
angle of a centroid form its core. By the triangle inequality they are all linked to each other, so those links are
counted by aggregation, and core blocks are compared only with the rest of the cell (the rim).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from footfall.operators.graphs import connected_components
from footfall.operators.salting import (
    SALT,
    replicate_per_salt,
    salts_in_use,
    with_group_totals,
    with_salt,
)
from footfall.workspace import materialize, ship_package

_CELL = ["label", "dimensions", "cell"]
_SAMPLES_PER_CELL = 32
_KMEANS_STEPS = 10
_PRODUCTS_AT_ONCE = 1 << 22
_NO_CORE = -1
# Safety margin that keeps pairs out of a core if rounding could put them on either side of the threshold.
_CORE_CLEARANCE = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    reach: float = 1.5,
    cell_size: int = 256,
    block_size: int = 2048,
    max_sample_elements: int = 1 << 24,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id``, ``embedding`` and ``label``.

    Rows are linked if they have the same label and their cosine similarity, in double precision, is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that row is marked ``kept``.

    A row has no links if its label is null, or its vector is null, empty, zero, or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Duplicate rows are linked to each other and get the same
    result. A row with a null id is linked as usual but never kept. Empty input gives empty output, and other
    columns are ignored.

    Args:
        reach: How far a cell extends past its boundary, as a multiple of the typical offset along one direction
            between two vectors at the threshold. The default recalls over 99% of links; ``math.inf`` recalls all.
        cell_size: Target number of vectors per cell for the largest label.
        block_size: Number of vectors per block. Each task compares one pair of blocks.
        max_sample_elements: Maximum size of the sample used to fit the centroids, as vectors times dimensions.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    ship_package(embeddings.sparkSession)
    df = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    )
    digest = struct(
        *(
            xxhash64(lit(seed), "label", "embedding").alias(f"half_{seed}")
            for seed in (1, 2)
        )
    )
    valid = with_salt(
        df.filter(_is_valid_embedding()).withColumn("digest", digest), "vec_id"
    )
    vectors = valid.groupBy("digest", "label", "embedding")
    vectors = vectors.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id"), salts_in_use()
    )
    indexed = vectors.withColumns(
        {"node": monotonically_increasing_id(), "dimensions": F.size("embedding")}
    )
    vectors = materialize(indexed, "vectors")

    centroids = _fit_centroids(vectors, threshold, cell_size, max_sample_elements)
    assignments = materialize(
        _assign_cells(vectors, centroids, threshold, reach), "cells"
    )
    tiles = _tiles(assignments, block_size).groupBy(*_CELL, "low", "high")
    edges = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, threshold),
        "source long, target long, n_links long",
    )
    edges = materialize(edges.unionByName(_count_core_links(assignments)), "links")

    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    vectors = (
        vectors.drop("embedding")
        .join(degrees, "node", "left")
        .join(connected_components(edges), "node", "left")
    )
    vectors = vectors.withColumn("group", coalesce("component", "node"))
    vectors = with_group_totals(
        vectors, ["group"], F.min("first_id").alias("component_id"), spread_by="node"
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    linked = valid.select("vec_id", "digest", SALT).join(
        replicate_per_salt(vectors), ["digest", SALT]
    )
    invalid = df.filter(~_is_valid_embedding()).select("vec_id", lit(0), "vec_id")
    result = linked.select("vec_id", n_links.alias("n_links"), "component_id").union(
        invalid
    )
    return result.withColumn(
        "kept", coalesce(col("vec_id") == col("component_id"), lit(False))
    )


def spherical_kmeans(points: np.ndarray, n_cells: int, merge_at: float) -> np.ndarray:
    """Fit unit centroids to ``points``, which must be unit vectors in random order. Empty cells are dropped.

    A centroid is also dropped if its cosine similarity to an earlier one is at least ``merge_at``. Their boundary
    would split a group of near-duplicates, all of which would then be compared in both cells.
    """
    centroids = points[:n_cells]
    for _ in range(_KMEANS_STEPS):
        first_match = [
            (batch @ centroids.T >= merge_at).argmax(1)
            for batch in _batch_points(centroids, len(centroids))
        ]
        centroids = centroids[np.concatenate(first_match) == np.arange(len(centroids))]
        nearest = np.concatenate(
            [
                (batch @ centroids.T).argmax(1)
                for batch in _batch_points(points, len(centroids))
            ]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = _l2_normalize(sums[np.unique(nearest)])
    return centroids


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = isnotnull("label") & is_finite & exists("embedding", lambda x: x != 0)
    return coalesce(is_valid, lit(False))


def _fit_centroids(
    vectors: DataFrame, threshold: float, cell_size: int, max_sample_elements: int
) -> np.ndarray:
    """Fit one set of centroids for all labels, using the dimensions of the largest label's vectors."""
    largest = (
        vectors.groupBy("label", "dimensions")
        .count()
        .orderBy(desc("count"), "dimensions")
        .first()
    )
    if largest is None:
        return np.ones((1, 1))
    max_samples = max(max_sample_elements // largest.dimensions, _SAMPLES_PER_CELL)
    n_cells = min(
        math.ceil(largest["count"] / cell_size), max_samples // _SAMPLES_PER_CELL
    )
    n_samples = n_cells * _SAMPLES_PER_CELL
    candidates = vectors.filter(col("dimensions") == largest.dimensions)
    presampled = candidates.filter(
        pmod("digest.half_1", lit(max(candidates.count() // (2 * n_samples), 1))) == 0
    )
    sample = (
        presampled.orderBy("digest.half_2")
        .limit(n_samples)
        .select("embedding")
        .toArrow()["embedding"]
    )
    return spherical_kmeans(
        _l2_normalize(_to_matrix(sample.combine_chunks(), largest.dimensions)),
        n_cells,
        threshold,
    )


def _assign_cells(
    vectors: DataFrame, centroids: np.ndarray, threshold: float, reach: float
) -> DataFrame:
    """Assign each vector to its ``cells``, and set ``core`` to the cell whose core contains it, if any.

    If a boundary separates two linked vectors, one of them is within half their distance of that boundary.
    """
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)
    margin = math.sqrt(2 - 2 * threshold) * min(
        reach / math.sqrt(centroids.shape[1]), 0.5
    )
    core_cosine = math.sqrt((1 + threshold) / 2) + _CORE_CLEARANCE

    @arrow_udf("cells array<int>, core int")
    def assign_batch(embeddings: pa.Array) -> pa.Array:
        centres = broadcast_centroids.value
        cells = []
        cores = []
        for points in _batch_points(
            _l2_normalize(_to_matrix(embeddings, centres.shape[1])), len(centres)
        ):
            cosines = points @ centres.T
            centre_distances = np.sqrt(
                np.maximum(2 - 2 * centres[cosines.argmax(1)] @ centres.T, 0)
            )
            cells += map(
                np.flatnonzero,
                cosines.max(1, keepdims=True) - cosines <= margin * centre_distances,
            )
            cores += np.where(
                cosines.max(1) >= core_cosine, cosines.argmax(1), _NO_CORE
            ).tolist()
        fields = [pa.array(cells, pa.list_(pa.int32())), pa.array(cores, pa.int32())]
        return pa.StructArray.from_arrays(fields, ["cells", "core"])

    # Folding a vector into fewer dimensions changes its angles, so it cannot be assigned to a core.
    core = (
        when(col("dimensions") <= centroids.shape[1], col("place.core"))
        .otherwise(_NO_CORE)
        .alias("core")
    )
    assigned = vectors.withColumn("place", assign_batch("embedding"))
    return assigned.select(
        "node", "label", "dimensions", "embedding", "copies", "place.cells", core
    )


def _count_core_links(vectors: DataFrame) -> DataFrame:
    """Return an edge from each core vector to its core's smallest node, with the row count of the rest of the core."""
    cores = vectors.filter(col("core") != _NO_CORE)
    totals = F.sum("copies").alias("rows"), F.min("node").alias("target")
    cores = with_group_totals(
        cores, ["label", "dimensions", "core"], *totals, spread_by="node"
    )
    return cores.select(
        col("node").alias("source"),
        "target",
        (col("rows") - col("copies")).alias("n_links"),
    )


def _tiles(vectors: DataFrame, block_size: int) -> DataFrame:
    """Replicate vectors to their block pairs (``low``, ``high``) per ``cell``. ``low`` is never a core block."""
    members = vectors.withColumn("cell", explode("cells"))
    in_core = col("core") == col("cell")
    sizes = {"rim_blocks": count_if(~in_core), "core_blocks": count_if(in_core)}
    block_counts = (ceil(size / block_size).alias(name) for name, size in sizes.items())
    n_rim, n_core = map(col, sizes)
    members = with_group_totals(members, _CELL, *block_counts, spread_by="node").filter(
        n_rim > 0
    )
    block = when(in_core, n_rim + pmod(F.hash("node"), n_core)).otherwise(
        pmod(F.hash("node"), n_rim)
    )
    other_blocks = sequence(lit(0), when(in_core, n_rim).otherwise(n_rim + n_core) - 1)
    paired = members.withColumn("block", block).withColumn(
        "other", explode(other_blocks)
    )
    paired = paired.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    return paired.drop(*sizes, "other")


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return an edge from each linked vector to its component's root in the tile, with its count of linked rows.

    Links within a core are excluded, even when both vectors also appear in another cell's rim.
    """
    nodes, copies, blocks, cores = (
        tile[name].to_numpy() for name in ("node", "copies", "block", "core")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    points = _l2_normalize(
        _to_matrix(tile["embedding"].combine_chunks(), tile["dimensions"][0].as_py())
    )
    linked = points[left] @ points[right].T >= threshold
    linked &= (cores[left, None] != cores[right]) | (cores[right] == _NO_CORE)
    if tile["low"][0] == tile["high"][0]:
        linked = np.triu(linked, 1)
    left = left[linked.any(1)]
    right = right[linked.any(0)]
    linked = linked[np.ix_(linked.any(1), linked.any(0))]
    linked &= ~_shares_earlier_cell(
        tile["cells"].combine_chunks(), tile["cell"][0].as_py(), left, right
    )

    n_links = np.zeros(len(nodes), np.int64)
    n_links[left] += linked @ copies[right]
    n_links[right] += copies[left] @ linked
    roots = _roots(len(nodes), left, right, linked)
    return pa.table(
        {"source": nodes, "target": nodes[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _shares_earlier_cell(
    cells: pa.ListArray, cell: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs that also share a lower-numbered cell. Each pair is counted only in its lowest cell."""
    row_indices = cells.value_parent_indices().to_numpy()
    cell_ids = cells.flatten().to_numpy()
    earlier_cells, column_indices = np.unique(
        cell_ids[cell_ids < cell], return_inverse=True
    )
    membership = np.zeros((len(cells), len(earlier_cells)), np.float32)
    membership[row_indices[cell_ids < cell], column_indices] = 1
    return membership[left] @ membership[right].T > 0


def _roots(
    size: int, left: np.ndarray, right: np.ndarray, linked: np.ndarray
) -> np.ndarray:
    """Map each index in a tile to the smallest index in its connected component, using label propagation."""
    roots = np.arange(size, dtype=np.int32)
    while True:
        new_roots = roots.copy()
        np.minimum.at(
            new_roots, left, np.where(linked, roots[right], size).min(1, initial=size)
        )
        np.minimum.at(
            new_roots,
            right,
            np.where(linked, roots[left, None], size).min(0, initial=size),
        )
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots[new_roots]


def _to_matrix(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    """Stack vectors as rows of doubles. Other lengths are zero-padded or folded, which affects only cell assignment."""
    rows = embeddings.value_parent_indices().to_numpy()
    offsets = embeddings.offsets.to_numpy()
    columns = (np.arange(len(rows)) - (offsets - offsets[0])[rows]) % dimensions
    values = np.bincount(
        rows * dimensions + columns,
        embeddings.flatten().to_numpy(),
        len(embeddings) * dimensions,
    )
    return values.reshape(-1, dimensions)


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    tiny = np.finfo(float).tiny
    points = points / np.maximum(np.abs(points).max(1, keepdims=True), tiny)
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), tiny)


def _batch_points(points: np.ndarray, n_cells: int) -> Iterator[np.ndarray]:
    batch_size = max(_PRODUCTS_AT_ONCE // n_cells, 1)
    return (
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    )

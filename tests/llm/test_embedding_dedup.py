"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from footfall.llm import embedding_dedup, queries
from footfall.llm.embedding_dedup import find_near_duplicate_vectors, spherical_kmeans
from tests.llm.support import find_connected_components
from tests.support import to_multiset, make_df, collect_rows, read_table_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(dimensions, centres, rows, radius=0.14):
    """Generate vectors, a third of them in one cluster. By default, intra-cluster cosines are near the threshold."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(centres, dimensions))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    cluster_ids = np.where(
        np.arange(rows) % 3 == 0, 0, rng.integers(centres, size=rows)
    )
    points = (
        centroids[cluster_ids]
        + rng.normal(size=(rows, dimensions)) * radius / math.sqrt(dimensions)
    ).astype("f4")
    points[-20:], cluster_ids[-20:] = points[0], 0
    return [(i, point.tolist(), i % 2) for i, point in enumerate(points)]


def reference_duplicate_groups(rows):
    ids, points, labels = map(np.array, zip(*rows))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (points @ points.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (i, degree, min(components[i]), i == min(components[i]))
        for i, degree in zip(ids.tolist(), adjacency.sum(1).tolist())
    ]


@pytest.mark.parametrize(("dimensions", "radius"), [(8, 0.14), (3, 0.1)])
def test_exact_search_finds_each_pair_once_across_cells_cores_and_blocks(
    spark, dimensions, radius
):
    rows = make_clustered_vectors(dimensions, centres=30, rows=500, radius=radius)
    result_df = find_near_duplicate_vectors(
        make_df(spark, rows, VECTOR_SCHEMA), reach=math.inf, cell_size=20, block_size=40
    )
    assert to_multiset(result_df) == to_multiset(reference_duplicate_groups(rows))


def test_default_search_has_high_recall_and_no_false_positives(spark):
    rows = make_clustered_vectors(dimensions=64, centres=900, rows=6000)
    actual = np.array(
        sorted(
            collect_rows(
                find_near_duplicate_vectors(
                    make_df(spark, rows, VECTOR_SCHEMA), cell_size=32
                )
            )
        )
    )[:, 1]
    expected = np.array(reference_duplicate_groups(rows))[:, 1]
    is_low_degree = expected < 10
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()
    assert actual[is_low_degree].sum() >= 0.99 * expected[is_low_degree].sum() > 1000


def test_near_duplicate_cluster_gets_one_centroid():
    points = np.array(
        [
            point
            for _, point, _ in make_clustered_vectors(
                dimensions=64, centres=900, rows=3000, radius=0.03
            )
        ]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centroids = spherical_kmeans(points, n_cells=90, merge_at=0.98)
    assert (centroids @ points[0] > 0.9).sum() == 1 and len(centroids) > 50


def test_near_duplicate_cluster_is_fully_connected_without_pairwise_block_comparison(
    spark, monkeypatch
):
    tile_dfs = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    rows = make_clustered_vectors(dimensions=64, centres=900, rows=3000, radius=0.03)
    result_df = find_near_duplicate_vectors(
        make_df(spark, rows, VECTOR_SCHEMA), cell_size=32, block_size=50
    )
    assert to_multiset(result_df) == to_multiset(reference_duplicate_groups(rows))
    tiled_vectors = np.array(
        [row.embedding for row in tile_dfs[0].select("embedding").collect()]
    )
    assert (tiled_vectors @ rows[0][1] > 0.9).sum() < len(rows) / 2


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [-1.0, 0.0], 1),
    ]
    rows = [
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (3, [3e38, 1e37], 1),
        (None, [1e-44, 0.0], 1),
    ]
    rows += [(4, [1.0, 0.0, 0.0], 1), (5, [1.0, 0.0, 0.1], 1), (None, None, None)]
    expected = [(2, 3, 2, True), (2, 3, 2, True), (3, 3, 2, False), (None, 3, 2, False)]
    expected += [(4, 1, 4, True), (5, 1, 4, False), (None, 0, None, False)]
    vectors_df = make_df(spark, rows + singletons, VECTOR_SCHEMA).withColumns(
        {name: lit(0) for name in ("node", "kept", "digest")}
    )
    assert to_multiset(find_near_duplicate_vectors(vectors_df)) == to_multiset(
        expected + [(i, 0, i, True) for i, *_ in singletons]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(find_near_duplicate_vectors(make_df(spark, [], VECTOR_SCHEMA)))
        == []
    )


def test_query_matches_brute_force(spark, datasets):
    rows = [
        (row.vec_id, row.embedding, row.label)
        for row in read_table_rows(datasets / "sf0.01", "embeddings")
    ]
    result_df = queries.embedding_groups(spark, str(datasets / "sf0.01"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert to_multiset(result_df) == to_multiset(reference_duplicate_groups(rows))

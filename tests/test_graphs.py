"""Tests comparing the graph algorithms with exact reference solutions."""

import random

import numpy as np
import pytest

from footfall.operators.graphs import connected_components, page_rank
from footfall.queries import audience
from footfall.queries.audience_sql import CONTENT_TRANSITIONS
from tests.support import make_df, collect_rows, run_sql


def reference_page_rank(edges, damping=0.85):
    """Compute exact PageRank by solving a dense linear system in which dangling nodes link to every node."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    transition_matrix = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        transition_matrix[node_index[target], node_index[source]] = weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / len(node_index)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damping * transition_matrix,
        np.full(len(node_index), (1 - damping) / len(node_index)),
    )
    return dict(zip(node_index, scores))


def test_content_importance_is_within_one_percent_of_exact_page_rank(spark, data_dir):
    _, transitions = run_sql(data_dir, CONTENT_TRANSITIONS)
    scores = {
        row[:2]: row.score
        for row in audience.content_importance(spark, str(data_dir)).collect()
    }
    assert scores == pytest.approx(
        reference_page_rank([(row[:2], row[2:4], row[5]) for row in transitions]),
        rel=0.01,
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_handles_hub_spider_trap_and_dangling_node(spark):
    hub_in_edges = [(node, 0, 1.0) for node in range(10, 60)]
    edges = [*hub_in_edges, (0, 1, 0.9), (0, 3, 0.1), (1, 2, 1.0), (2, 1, 1.0)]
    scores = page_rank(
        make_df(spark, edges, "source long, target long, share double"),
        damping=0.5,
        tolerance=0.001,
    )
    assert dict(collect_rows(scores)) == pytest.approx(
        reference_page_rank(edges, 0.5), rel=0.001
    )


def test_page_rank_matches_reference_when_hub_edges_are_sharded(spark):
    edges = [(0, node, 1 / 40) for node in range(1, 41)] + [
        (node, node // 2, 1.0) for node in range(1, 30)
    ]
    scores = page_rank(
        make_df(spark, edges, "source long, target long, share double"),
        damping=0.3,
        shard_edges=5,
    )
    assert dict(collect_rows(scores)) == pytest.approx(
        reference_page_rank(edges, 0.3), rel=0.01
    )


def test_component_id_is_min_node_id_regardless_of_topology(spark):
    nodes = random.Random(4).sample(range(-500, 500), 262)
    chain = nodes[:200]
    star = nodes[200:240]
    ring = nodes[240:260]
    pair = nodes[260:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring, [*ring[1:], ring[0]]),
    ]
    edges += [tuple(pair), tuple(pair), tuple(reversed(pair)), (999, 999)]

    components_df = connected_components(
        make_df(spark, edges, "source long, target long")
    )
    assert sorted(collect_rows(components_df)) == sorted(
        (node, min(component))
        for component in (chain, star, ring, pair)
        for node in component
    )

"""Tests for graph operators using long chains, a hub node and shuffled IDs across many small partitions."""

from collections import defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import Mock

import pytest

from deskspark.operators import paths
from deskspark.operators.components import connected_components
from deskspark.sources.tables import create_local_df
from tests.support import collect_records

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_graph_edges(chain_length: int) -> list[tuple[str, str]]:
    rng = Random(3)
    nodes = [f"n{node_id}" for node_id in rng.sample(range(10**6), chain_length + 400)]
    chain = nodes[:chain_length]
    spokes = nodes[chain_length:-200]
    other_nodes = nodes[-200:]
    random_edges = [tuple(rng.sample(other_nodes, 2)) for _ in range(130)]
    return [*pairwise(chain), *((spoke, "hub") for spoke in spokes), *random_edges]


def multi_source_bfs(
    edges: list[tuple[str, str]], goals: list[str]
) -> dict[str, tuple[int, str]]:
    """Map each reachable node to (distance, nearest goal), breaking ties by the lowest goal ID."""
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    visited = {goal: (0, goal) for goal in goals}
    queue = sorted(goals)
    for node in queue:
        for neighbour in neighbours[node] - visited.keys():
            visited[neighbour] = (visited[node][0] + 1, visited[node][1])
            queue.append(neighbour)
    return visited


def test_connected_components_match_bfs_on_long_shuffled_chain(spark):
    edges = make_graph_edges(1500)
    result_df = connected_components(
        create_local_df(spark, edges, "source string, target string"),
        batches_per_stretch=4,
    )
    nodes_by_component = defaultdict(set)
    for row in collect_records(result_df):
        nodes_by_component[row["component"]].add(row["node"])
    assert sum(map(len, nodes_by_component.values())) == len(
        {node for edge in edges for node in edge}
    )
    assert all(
        nodes == multi_source_bfs(edges, [component]).keys()
        for component, nodes in nodes_by_component.items()
    )


def test_nearest_goal_converges_in_few_iterations_on_long_branched_chain(
    spark, monkeypatch
):
    edges = make_graph_edges(200)
    edges += [(node, f"leaf of {node}") for node, _ in edges[:199:3]]
    goals = sorted(
        {
            edges[0][0],
            edges[220][0],
            edges[221][0],
            *(edge[0] for edge in edges[400:410]),
        }
    )
    materialize_spy = Mock(wraps=paths.materialize_with)
    monkeypatch.setattr(paths, "materialize_with", materialize_spy)
    edges_df = create_local_df(spark, edges, "source string, target string")
    result_df = paths.find_nearest_goal(
        edges_df, create_local_df(spark, zip(goals), "node string"), plain_passes=1
    )

    expected = {
        node: nearest
        for node, nearest in multi_source_bfs(edges, goals).items()
        if node not in goals
    }
    assert {
        row["node"]: (row["hops"], row["goal"]) for row in collect_records(result_df)
    } == expected
    assert materialize_spy.call_count < 20

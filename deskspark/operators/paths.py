"""Multi-source shortest paths: find each node's nearest goal node, with no limit on distance."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.operators.components import add_reverse_edges
from deskspark.operators.ranking import top_k
from deskspark.operators.staging import drop_materialized, materialize, materialize_with

_SINGLE_HOP_PASSES = 12


def find_nearest_goal(
    edges: DataFrame, goals: DataFrame, plain_passes: int = _SINGLE_HOP_PASSES
) -> DataFrame:
    """Return the nearest ``goal`` (lowest on ties) and its ``hops`` for each non-goal ``node`` that can reach one.

    Edges are undirected; ``goals`` has a ``node`` column. In each pass, nodes whose result just improved
    propagate it to their neighbours. A search that exceeds ``plain_passes`` is traversing long chains, so
    later passes add shortcut edges of doubling length, which cross a chain in a logarithmic number of passes.
    """
    inbound = add_reverse_edges(edges).join(
        goals.selectExpr("node AS target"), "target", "left_anti"
    )
    inbound = materialize(
        inbound.join(
            goals.selectExpr("node AS source", "true AS from_goal"), "source", "left"
        )
    )
    non_goal_edges = inbound.filter("from_goal IS NULL").select("source", "target")
    weighted_edges = non_goal_edges.withColumn("length", F.lit(1))
    shortcuts = _iter_shortcut_edges(non_goal_edges)

    seed_paths = inbound.filter("from_goal").selectExpr(
        "target AS node", "1 AS hops", "source AS goal", "true AS new"
    )
    paths = _select_shortest_paths(seed_paths)
    for iteration in count(1):
        candidates = paths.withColumn("new", F.lit(False)).union(
            _propagate_distances(paths.filter("new"), weighted_edges)
        )
        prev_paths, (paths, num_improved) = paths, materialize_with(
            _select_shortest_paths(candidates), F.count_if("new")
        )
        if iteration > 1:
            drop_materialized(prev_paths)
        if not num_improved:
            return paths.selectExpr("node", "int(hops) AS hops", "goal")
        if (
            iteration >= plain_passes
            and (shortcut_edges := next(shortcuts, None)) is not None
        ):
            weighted_edges = weighted_edges.union(shortcut_edges)


def _propagate_distances(frontier: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    extended_paths = frontier.withColumnRenamed("node", "source").join(
        weighted_edges, "source"
    )
    return extended_paths.selectExpr(
        "target AS node", "hops + length AS hops", "goal", "true AS new"
    )


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    """Keep the shortest path per node. Existing paths win exact ties, so ``new`` marks only strict improvements."""
    return (
        paths.groupBy("node")
        .agg(F.min(F.struct("hops", "goal", "new")).alias("best"))
        .select("node", "best.*")
    )


def _iter_shortcut_edges(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges of length 2, 4, 8, etc. Each spans a real walk, so distances are never underestimated.

    One non-backtracking walk starts from each edge and prefers high-degree neighbours.
    """
    edges = materialize(edges.distinct())
    degrees = materialize(edges.groupBy("target").count())
    next_hops = top_k(
        edges.join(degrees, "target"),
        ["source"],
        [F.desc("count"), "target"],
        2,
        "choice",
    )
    next_hops = materialize(
        next_hops.selectExpr("source AS target", "target AS exit", "choice")
    )
    # Represent each walk by its first edge and the edge that follows its last one.
    walks = materialize(
        edges.join(next_hops, "target")
        .filter("exit <> source")
        .groupBy(F.struct("source", "target").alias("first"))
        .agg(F.expr("min_by(struct(target AS source, exit AS target), choice) AS next"))
    )
    for doublings in range(1, edges.count().bit_length()):
        second_halves = walks.selectExpr("first AS next", "next AS later")
        walks = materialize(
            walks.join(second_halves, "next").selectExpr("first", "later AS next")
        )
        yield walks.selectExpr(
            "first.source", "next.source AS target", f"{2**doublings}L AS length"
        )

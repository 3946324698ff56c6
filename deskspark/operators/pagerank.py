"""Fixed-iteration PageRank, computed from the probability mass of walks of each length.

Each iteration gives every node the same base score: the teleport probability plus the mass redistributed
from dangling nodes. A node's final score is therefore the sum, over lengths k, of the base score from k
iterations earlier times the mass of the length-k walks ending at that node. Long walks end at few nodes, so
each step joins a shrinking table, and no step blocks on a global aggregate.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.functions.literals import literal_array
from deskspark.operators.staging import materialize

_CHECKPOINT_INTERVAL = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return ``in_links``, ``out_links`` and ``score`` per ``node``. ``edges`` must be distinct and link known nodes."""
    out_degrees = edges.groupBy("source").agg(F.count("*").alias("out_links"))
    links = materialize(edges.join(out_degrees, "source")).filter(
        "source IS NOT NULL AND target IS NOT NULL"
    )
    walks = _compute_walk_probabilities(links, iterations, damping)

    # Scores sum to 1 after every iteration, so each base score can be derived from the previous ones.
    num_nodes = max(nodes.count(), 1)
    mass_by_length = dict(walks.groupBy("length").sum("mass").collect())
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        base_scores.insert(
            0,
            (
                1
                - sum(
                    base * mass_by_length.get(k, 0)
                    for k, base in enumerate(base_scores, 1)
                )
            )
            / num_nodes,
        )

    contributions = [
        nodes.select("node"),
        walks.select(
            "node",
            (
                F.col("mass") * F.get(literal_array(base_scores, "double"), "length")
            ).alias("walked"),
        ),
        links.selectExpr("stack(2, target, true, source, false) AS (node, inward)"),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            contributions,
        )
        .groupBy("node")
        .agg(
            F.count_if("inward").alias("in_links"),
            F.count_if(~F.col("inward")).alias("out_links"),
            (F.coalesce(F.sum("walked"), F.lit(0.0)) + base_scores[0]).alias("score"),
        )
    )


def _compute_walk_probabilities(
    links: DataFrame, max_length: int, damping: float
) -> DataFrame:
    """Return the damped probability ``mass`` of the walks of each ``length`` that end at each ``node``."""
    checkpoints = []
    pending = []
    weighted_links = links.withColumn("mass", F.lit(1.0))
    contribution = F.col("mass") * damping / F.col("out_links")
    for length in range(1, max_length + 1):
        node_mass = weighted_links.groupBy(F.col("target").alias("node")).agg(
            F.sum(contribution).alias("mass")
        )
        pending.append(node_mass.withColumn("length", F.lit(length)))
        if len(pending) == _CHECKPOINT_INTERVAL or length == max_length:
            checkpoints.append(materialize(reduce(DataFrame.union, pending)))
            pending = []
            node_mass = checkpoints[-1].filter(F.col("length") == length)
        weighted_links = links.join(
            node_mass.selectExpr("node AS source", "mass"), "source"
        )
    return reduce(DataFrame.union, checkpoints)

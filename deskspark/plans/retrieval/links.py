"""Graph analysis of the case links in ``related_cases``."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.operators.components import connected_components
from deskspark.operators.pagerank import pagerank
from deskspark.operators.paths import find_nearest_goal
from deskspark.operators.staging import materialize
from deskspark.operators.versions import deduplicate_snapshot
from deskspark.sources.tables import read_table

RANK_ITERATIONS, RANK_DAMPING = 20, 0.85


@dataclass(frozen=True)
class CaseGraph:
    """A directed graph of the current ``cases`` and their distinct ``links``, without self-loops or unknown targets."""

    cases: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, tickets: DataFrame, *extra_columns: str) -> Self:
        """Build the graph from a snapshot, retaining ``extra_columns`` on its cases."""
        cases = materialize(
            deduplicate_snapshot(tickets).select(
                "ticket_id", "related_cases", *extra_columns
            )
        )
        edges = cases.selectExpr(
            "ticket_id AS source", "explode(array_distinct(related_cases)) AS target"
        )
        valid_edges = edges.filter("source <> target").join(
            cases.selectExpr("ticket_id AS target"), "target", "left_semi"
        )
        return cls(cases, materialize(valid_edges.select("source", "target")))

    @property
    def nodes(self) -> DataFrame:
        return self.cases.selectExpr("ticket_id AS node")


def cluster_cases(tickets: DataFrame) -> DataFrame:
    """Return each ticket's cluster (connected component) id and size. An unlinked ticket forms its own cluster."""
    graph = CaseGraph.of(tickets)
    components = connected_components(graph.links)
    clusters = materialize(
        components.groupBy("component").agg(
            F.min("node").alias("lowest"), F.count("*").alias("size")
        )
    )
    return graph.nodes.join(
        components.join(clusters, "component"), "node", "left"
    ).selectExpr(
        "node AS ticket_id",
        "coalesce(lowest, node) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def related_ticket_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster directly or transitively linked cases, using the lowest ticket id as the cluster id."""
    return cluster_cases(read_table(spark, data_dir, "ticket_rows"))


def compute_case_pagerank(tickets: DataFrame) -> DataFrame:
    """Compute each ticket's link counts and PageRank. The scores sum to 1."""
    graph = CaseGraph.of(tickets)
    return pagerank(
        graph.nodes, graph.links, RANK_ITERATIONS, RANK_DAMPING
    ).withColumnRenamed("node", "ticket_id")


def related_ticket_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cases by PageRank, which reflects direct and indirect references from other cases."""
    return compute_case_pagerank(read_table(spark, data_dir, "ticket_rows"))


def find_nearest_solved(tickets: DataFrame) -> DataFrame:
    """Return each unsolved ticket's nearest solved ticket, hop count and resolution code; null if none is reachable."""
    is_solved = (
        F.col("resolution_helpful").eqNullSafe(True) & F.col("resolved_at").isNotNull()
    )
    graph = CaseGraph.of(
        tickets.withColumn("solved", is_solved), "solved", "resolution_code"
    )
    solved_cases = graph.cases.filter("solved")
    paths = find_nearest_goal(graph.links, solved_cases.selectExpr("ticket_id AS node"))
    nearest_solved = paths.join(
        solved_cases.selectExpr("ticket_id AS goal", "resolution_code"), "goal"
    ).selectExpr(
        "node AS ticket_id", "hops", "goal AS solved_ticket_id", "resolution_code"
    )
    return (
        graph.cases.filter("NOT solved")
        .select("ticket_id")
        .join(nearest_solved, "ticket_id", "left")
    )


def nearest_solved_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each case without a helpful resolution, find the closest linked case that has one."""
    return find_nearest_solved(read_table(spark, data_dir, "ticket_rows"))

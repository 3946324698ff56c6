"""Keyword, semantic, hybrid and graph-expanded search over past cases.

``cases`` has one row per ticket id. Candidates are filtered by the request's product and language, when set.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.numeric import is_valid_embedding
from deskspark.functions.rules import null_if_invalid
from deskspark.operators.bm25 import Bm25Index, tokenize_query
from deskspark.operators.components import add_reverse_edges
from deskspark.operators.cosine import nearest
from deskspark.operators.ranking import top_k_by_score, top_k
from deskspark.operators.staging import repartition_for_fan_out, materialize
from deskspark.operators.versions import drop_superseded
from deskspark.plans.retrieval.links import CaseGraph
from deskspark.plans.retrieval.vectors import load_current_vectors
from deskspark.session import run_concurrently
from deskspark.sources.tables import read_table, read_tables

FILTER_COLUMNS = ("product", "language")
RESULTS, SHORTLIST = 10, 50
SIMILARITY_WEIGHT, SUCCESS_WEIGHT = 0.7, 0.3
RRF_RANK_CONSTANT = 60
SEEDS, EXPANDED_RESULTS, LINK_DECAY = 5, 20, 0.8


def _select_top_k(
    scored: DataFrame, k: int, *extra_columns: str, decimals: int = 6
) -> DataFrame:
    ranked = top_k_by_score(
        scored, "request_id", "score", "ticket_id", k, decimals=decimals
    )
    return ranked.select(
        "request_id", "result_rank", "ticket_id", *extra_columns, "score"
    )


def _load_search_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    requests, tickets = read_tables(spark, data_dir, "search_requests", "ticket_rows")
    return requests, drop_superseded(tickets), load_current_vectors(spark, data_dir)


def find_keyword_matches(
    requests: DataFrame, cases: DataFrame, k: int = RESULTS
) -> DataFrame:
    """Return the top ``k`` cases per request by BM25 on subject and description."""
    request_filters = (F.col(name).alias(f"wanted_{name}") for name in FILTER_COLUMNS)
    query_tokens = requests.select(
        "request_id",
        *request_filters,
        F.explode(tokenize_query("query_text")).alias("token"),
    )
    documents = cases.select(
        "ticket_id",
        *FILTER_COLUMNS,
        F.concat_ws(" ", "subject", "description").alias("text"),
    )
    index = Bm25Index.build(documents, only=query_tokens.select("token"))
    # Partition postings by ticket so that scores are summed locally and only each task's top results are shuffled.
    token_matches = repartition_for_fan_out(index.postings, "ticket_id").join(
        materialize(query_tokens.join(index.idf, "token")), "token"
    )
    filtered = token_matches.filter(
        " AND ".join(
            f"(wanted_{name} IS NULL OR wanted_{name} = {name})"
            for name in FILTER_COLUMNS
        )
    )
    return _select_top_k(
        filtered.groupBy("request_id", "ticket_id").agg(
            F.expr("sum(saturation * idf) AS score")
        ),
        k,
    )


def bm25_history_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the past cases that best match each search request's keywords."""
    cases = drop_superseded(read_table(spark, data_dir, "ticket_rows"))
    return find_keyword_matches(read_table(spark, data_dir, "search_requests"), cases)


def find_semantic_matches(
    requests: DataFrame,
    cases: DataFrame,
    vectors: DataFrame,
    k: int = RESULTS,
    above: float = -math.inf,
) -> DataFrame:
    """Return the top ``k`` cases per request by exact cosine similarity, keeping only scores greater than ``above``."""
    has_valid_embedding = is_valid_embedding("embedding")
    candidates = vectors.filter(has_valid_embedding).join(
        cases.select("ticket_id", *FILTER_COLUMNS), "ticket_id"
    )
    matches = nearest(
        requests.filter(has_valid_embedding),
        candidates,
        ("request_id", "ticket_id"),
        k,
        FILTER_COLUMNS,
        above,
    )
    return matches.selectExpr(
        "request_id", "rank AS result_rank", "ticket_id", "similarity AS score"
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the past cases most semantically similar to each search request."""
    return find_semantic_matches(*_load_search_inputs(spark, data_dir))


def rerank_by_success(
    requests: DataFrame, cases: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Re-rank semantic search candidates by a weighted sum of similarity and resolution success."""
    helpfulness = F.when(F.col("resolution_helpful"), 0.5).otherwise(0.0)
    satisfaction = F.coalesce(
        (null_if_invalid("satisfaction_score") - 1) / 8, F.lit(0.0)
    )
    scored_cases = materialize(
        cases.select(
            "ticket_id", *FILTER_COLUMNS, (helpfulness + satisfaction).alias("success")
        )
    )
    candidates = materialize(
        find_semantic_matches(requests, scored_cases, vectors, SHORTLIST)
    )
    joined = candidates.selectExpr(
        "request_id", "ticket_id", "score AS similarity"
    ).join(scored_cases, "ticket_id")
    score = SIMILARITY_WEIGHT * F.col("similarity") + SUCCESS_WEIGHT * F.col("success")
    return _select_top_k(
        joined.withColumn("score", score), RESULTS, "similarity", "success"
    )


def success_aware_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank semantic search results to boost past cases that were resolved successfully."""
    return rerank_by_success(*_load_search_inputs(spark, data_dir))


def find_hybrid_matches(
    requests: DataFrame, cases: DataFrame, vectors: DataFrame, k: int = RESULTS
) -> DataFrame:
    """Merge keyword and semantic search candidates using reciprocal rank fusion (RRF)."""
    keyword_matches, semantic_matches = run_concurrently(
        requests.sparkSession,
        lambda: find_keyword_matches(requests, cases, SHORTLIST).withColumn(
            "keyword_rank", F.col("result_rank")
        ),
        lambda: find_semantic_matches(requests, cases, vectors, SHORTLIST).withColumn(
            "vector_rank", F.col("result_rank")
        ),
    )
    fused = (
        keyword_matches.unionByName(semantic_matches, allowMissingColumns=True)
        .groupBy("request_id", "ticket_id")
        .agg(
            F.max("keyword_rank").alias("keyword_rank"),
            F.max("vector_rank").alias("vector_rank"),
            F.sum(1 / (RRF_RANK_CONSTANT + F.col("result_rank"))).alias("score"),
        )
    )
    return _select_top_k(fused, k, "keyword_rank", "vector_rank", decimals=9)


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past cases for each search request by fusing the keyword and semantic rankings."""
    return find_hybrid_matches(*_load_search_inputs(spark, data_dir))


def find_linked_matches(
    requests: DataFrame, graph: CaseGraph, vectors: DataFrame
) -> DataFrame:
    """Return the top semantic matches and the cases within two hops of them, decaying the score with each hop."""
    undirected_edges = add_reverse_edges(graph.links)

    def expand_one_hop(frontier: DataFrame, edges: DataFrame) -> DataFrame:
        return frontier.join(edges, F.col("ticket_id") == F.col("source")).selectExpr(
            "request_id",
            "target AS ticket_id",
            "hops + 1 AS hops",
            f"score * {LINK_DECAY}D AS score",
        )

    def deduplicate_matches(df: DataFrame) -> DataFrame:
        return df.groupBy("request_id", "ticket_id").agg(
            F.min("hops").alias("hops"), F.max("score").alias("score")
        )

    matches = find_semantic_matches(requests, graph.cases, vectors, SEEDS, above=0)
    seeds = materialize(
        matches.selectExpr("request_id", "ticket_id", "0 AS hops", "score")
    )
    first_hop = materialize(
        deduplicate_matches(expand_one_hop(seeds, undirected_edges))
    )
    # All neighbours of a case inherit the same score from it, and ties are broken by lowest id. On the last hop, only
    # a high-degree node's lowest-id neighbours can reach the top k, so pruning the rest does not change the result.
    last_hop_edges = undirected_edges.join(
        first_hop.selectExpr("ticket_id AS source"), "source", "left_semi"
    ).distinct()
    second_hop = expand_one_hop(
        first_hop,
        top_k(last_hop_edges, ["source"], ["target"], EXPANDED_RESULTS, "place"),
    )
    return _select_top_k(
        deduplicate_matches(seeds.union(first_hop).union(second_hop)),
        EXPANDED_RESULTS,
        "hops",
    )


def graph_expanded_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand semantic search results through the case graph to find cases that vector search misses."""
    requests, tickets = read_tables(spark, data_dir, "search_requests", "ticket_rows")
    return find_linked_matches(
        requests,
        CaseGraph.of(tickets, *FILTER_COLUMNS),
        load_current_vectors(spark, data_dir),
    )

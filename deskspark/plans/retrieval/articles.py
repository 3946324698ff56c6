"""Suggest knowledge-base articles and evaluate past suggestions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.numeric import safe_divide
from deskspark.functions.rules import is_valid, null_if_invalid
from deskspark.functions.times import utc_month
from deskspark.operators.bm25 import Bm25Index, tokenize_query
from deskspark.operators.ranking import top_k_by_score
from deskspark.operators.staging import repartition_for_fan_out, materialize, spread
from deskspark.operators.versions import deduplicate_snapshot
from deskspark.session import run_concurrently
from deskspark.sources.tables import read_table, read_tables

MAX_SUGGESTIONS = 3
ARTICLE_LISTS = {
    "suggested": "auto_suggested_solutions",
    "viewed": "kb_articles_viewed",
    "helpful": "kb_articles_helpful",
}


def suggest_articles(
    queries: DataFrame,
    key_col: str,
    text_col: str,
    articles: DataFrame,
    k: int = MAX_SUGGESTIONS,
) -> DataFrame:
    """Return the top ``k`` articles per query by BM25, among those that match its ``product`` or apply to all products.

    Many queries share the same tokens and product, so they are deduplicated before scoring.
    """

    def build_weighted_postings() -> DataFrame:
        documents = articles.selectExpr(
            "article_id", "product AS covers", "concat_ws(' ', title, body) AS text"
        )
        index = Bm25Index.build(documents)
        weighted = index.postings.join(index.idf, "token")
        return materialize(
            weighted.selectExpr(
                "token", "article_id", "covers", "saturation * idf AS weight"
            )
        )

    def hash_queries() -> DataFrame:
        tokenized = (
            spread(queries.select(key_col, "product", text_col))
            .withColumn("words", tokenize_query(text_col))
            .drop(text_col)
        )
        return materialize(
            tokenized.withColumn(
                "question", F.unhex(F.md5(F.to_json(F.struct("product", "words"))))
            )
        )

    postings, hashed_queries = run_concurrently(
        queries.sparkSession, build_weighted_postings, hash_queries
    )
    query_tokens = repartition_for_fan_out(
        hashed_queries.drop(key_col).distinct(), "question"
    ).withColumn("token", F.explode("words"))
    scores = (
        query_tokens.join(postings, "token")
        .filter("covers IS NULL OR covers = product")
        .groupBy("question", "article_id")
        .agg(F.sum("weight").alias("score"))
    )
    top_articles = materialize(
        top_k_by_score(scores, "question", "score", "article_id", k)
    )
    return hashed_queries.join(top_articles, "question").select(
        key_col, "result_rank", "article_id", "score"
    )


def bm25_article_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top three articles for each ticket row, using its subject as the query."""
    tickets, articles = read_tables(spark, data_dir, "ticket_rows", "kb_articles")
    return suggest_articles(tickets, "row_no", "subject", articles)


def _distinct_entries(array_col: str) -> Column:
    """Remove duplicates and nulls from an array, preserving order. A null array is treated as empty."""
    return F.expr(f"array_except(coalesce({array_col}, array()), array(NULL))")


def compute_article_usage(tickets: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute each article's usage counts and the outcomes of the cases that viewed it. Includes unused articles."""
    article_lists = deduplicate_snapshot(tickets).select(
        null_if_invalid("satisfaction_score").alias("score"),
        *(
            _distinct_entries(array_col).alias(usage_type)
            for usage_type, array_col in ARTICLE_LISTS.items()
        ),
    )
    exploded = article_lists.withColumn(
        "article_id", F.explode(F.array_distinct(F.concat(*ARTICLE_LISTS)))
    )
    usage_flags = exploded.withColumns(
        {
            usage_type: F.array_contains(usage_type, F.col("article_id"))
            for usage_type in ARTICLE_LISTS
        }
    )
    usage = usage_flags.groupBy("article_id").agg(
        *(F.count_if(usage_type).alias(usage_type) for usage_type in ARTICLE_LISTS),
        F.expr(
            "try_divide(count_if(viewed AND helpful), count_if(viewed)) AS success_rate"
        ),
        F.expr("avg(score) FILTER (WHERE viewed) AS sat_avg"),
    )
    return (
        articles.select("article_id")
        .join(usage, "article_id", "left")
        .fillna(0, list(ARTICLE_LISTS))
    )


def article_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each article is suggested, viewed and found helpful."""
    return compute_article_usage(
        *read_tables(spark, data_dir, "ticket_rows", "kb_articles")
    )


def evaluate_suggestions(tickets: DataFrame) -> DataFrame:
    """Compute hit rate, mean reciprocal rank and mean recall of suggestions, with helpful articles as ground truth."""
    valid_tickets = deduplicate_snapshot(tickets).filter(
        is_valid("product") & F.col("created_at").isNotNull()
    )
    article_lists = valid_tickets.withColumns(
        {
            "ranking": _distinct_entries("auto_suggested_solutions"),
            "relevant": _distinct_entries("kb_articles_helpful"),
        }
    )
    labeled = article_lists.filter(F.array_size("relevant") > 0).withColumn(
        "found", F.array_intersect("ranking", "relevant")
    )
    first_hit_rank = F.array_min(
        F.transform("found", lambda article: F.array_position("ranking", article))
    )
    return labeled.groupBy(
        "product", utc_month("created_at").alias("created_month")
    ).agg(
        F.count("*").alias("judged"),
        F.avg((F.array_size("found") > 0).cast("double")).alias("hit_rate"),
        F.avg(safe_divide(F.lit(1), first_hit_rank)).alias("mrr"),
        F.avg(F.array_size("found") / F.array_size("relevant")).alias("mean_recall"),
    )


def suggestion_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the automatic suggestions per product and month."""
    return evaluate_suggestions(read_table(spark, data_dir, "ticket_rows"))

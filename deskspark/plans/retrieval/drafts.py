"""Draft resolutions for search requests using retrieval-augmented generation over solved cases and articles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.models.sentences import TextModel, with_completions
from deskspark.operators.staging import materialize
from deskspark.operators.versions import deduplicate_snapshot
from deskspark.plans.retrieval.articles import suggest_articles
from deskspark.plans.retrieval.search import FILTER_COLUMNS, find_hybrid_matches
from deskspark.plans.retrieval.vectors import load_current_vectors
from deskspark.session import run_concurrently
from deskspark.settings import RetrievalSettings, Settings
from deskspark.sources.tables import read_tables

CASES, ARTICLES = 3, 2
INSTRUCTION = "Write a short resolution for this support request. Use only the evidence below, and cite its ids."


def _aggregate_evidence(
    matches: DataFrame, documents: DataFrame, key_col: str, text_col: Column | str
) -> DataFrame:
    """Aggregate each request's matches in rank order into ``<key_col>s`` and ``<key_col>_notes`` (one line each)."""
    snippets = materialize(matches).join(
        documents.select(key_col, F.concat_ws(": ", key_col, text_col).alias("line")),
        key_col,
    )
    results = F.sort_array(F.collect_list(F.struct("result_rank", key_col, "line")))
    return snippets.groupBy("request_id").agg(
        results[key_col].alias(f"{key_col}s"),
        F.array_join(results["line"], "\n").alias(f"{key_col}_notes"),
    )


def draft_resolutions(
    requests: DataFrame,
    tickets: DataFrame,
    vectors: DataFrame,
    articles: DataFrame,
    generator: TextModel | None,
    settings: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Return the retrieved case and article ids, a ``draft`` and its ``origin`` for each request.

    A draft is ``generated`` from the request and the evidence. If there is no generator or its output is empty,
    the draft falls back to the ``quoted`` evidence. Without evidence, ``draft`` and ``origin`` are null.
    """
    helpful_cases = deduplicate_snapshot(tickets).filter(
        "resolution_helpful AND resolution <> ''"
    )
    solved_cases = materialize(
        helpful_cases.select(
            "ticket_id", *FILTER_COLUMNS, "subject", "description", "resolution"
        )
    )

    def retrieve_case_evidence() -> DataFrame:
        return _aggregate_evidence(
            find_hybrid_matches(requests, solved_cases, vectors, CASES),
            solved_cases,
            "ticket_id",
            "resolution",
        )

    def retrieve_article_evidence() -> DataFrame:
        matches = suggest_articles(
            requests, "request_id", "query_text", articles, ARTICLES
        )
        return _aggregate_evidence(
            matches, articles, "article_id", F.concat_ws(". ", "title", "body")
        )

    case_evidence, article_evidence = run_concurrently(
        requests.sparkSession, retrieve_case_evidence, retrieve_article_evidence
    )
    sections = F.concat_ws(
        "\n\n",
        F.concat(F.lit("What resolved similar cases:\n"), "ticket_id_notes"),
        F.concat(F.lit("Articles that may help:\n"), "article_id_notes"),
    )
    evidence = F.nullif(sections, F.lit(""))
    enriched = requests.join(case_evidence, "request_id", "left").join(
        article_evidence, "request_id", "left"
    )
    generated = F.lit(None)
    if generator:
        prompt = F.concat(
            F.lit(f"{INSTRUCTION}\n\n"),
            evidence,
            F.concat_ws("", F.lit("\n\nRequest: "), "query_text"),
        )
        enriched = with_completions(
            enriched, prompt, generator, settings.draft_tokens, settings.end_token
        )
        generated = F.nullif("completion", F.lit(""))
    origin = F.when(generated.isNotNull(), "generated").when(
        evidence.isNotNull(), "quoted"
    )
    ids = (
        F.expr(f"coalesce({name}, array()) AS {name}")
        for name in ("ticket_ids", "article_ids")
    )
    return enriched.select(
        "request_id",
        *ids,
        F.coalesce(generated, evidence).alias("draft"),
        origin.alias("origin"),
    )


def resolution_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a resolution for each search request from retrieved past cases and articles, using a generative model."""
    requests, tickets, articles = read_tables(
        spark, data_dir, "search_requests", "ticket_rows", "kb_articles"
    )
    settings = Settings.from_env().retrieval
    generator = (
        TextModel.load(spark, settings.generator, data_dir)
        if settings.generator
        else None
    )
    return draft_resolutions(
        requests,
        tickets,
        load_current_vectors(spark, data_dir),
        articles,
        generator,
        settings,
    )

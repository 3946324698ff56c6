"""Vector store jobs: backfill missing embeddings and suggest links between similar cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.numeric import is_valid_embedding
from deskspark.models.sentences import TextModel, with_embeddings
from deskspark.operators.neighbours import find_approximate_neighbours
from deskspark.operators.staging import repartition_for_fan_out
from deskspark.operators.versions import deduplicate_snapshot
from deskspark.sources.batched import KeyedTable
from deskspark.sources.lake import Lake
from deskspark.sources.tables import read_table

NEIGHBOURS, MIN_SIMILARITY = 5, 0.8
# The ``encoder`` value for precomputed vectors from the ``ticket_vectors`` table.
PRECOMPUTED = "given"


def vector_store(lake: Lake) -> KeyedTable:
    """Return the shared store of precomputed and backfilled vectors (``ticket_id``, ``embedding``, ``encoder``)."""
    return KeyedTable(lake.spark, lake.path(lake.layout.vector_store), ["ticket_id"])


def load_current_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load search vectors from the lake's vector store, falling back to precomputed vectors if it does not exist."""
    store = vector_store(Lake.over_tables(spark, data_dir))
    return (
        store.read().drop("encoder")
        if store.exists()
        else read_table(spark, data_dir, "ticket_vectors")
    )


def approx_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five highly similar past cases for each stored vector, to suggest links between them."""
    valid_vectors = load_current_vectors(spark, data_dir).filter(
        is_valid_embedding("embedding")
    )
    neighbours = find_approximate_neighbours(
        valid_vectors.selectExpr("ticket_id AS id", "embedding"),
        NEIGHBOURS,
        MIN_SIMILARITY,
    )
    return neighbours.selectExpr(
        "id AS ticket_id", "neighbour_id", "neighbour_rank", "similarity"
    )


def backfill_embeddings(
    store: KeyedTable,
    tickets: DataFrame,
    precomputed: DataFrame,
    encoder: TextModel,
    window: int = 256,
) -> None:
    """Upsert new, valid ``precomputed`` vectors and embed the subject and description of cases that still lack one.

    Cases with no words to encode are skipped.
    """
    valid_vectors = precomputed.filter(is_valid_embedding("embedding")).select(
        "ticket_id", "embedding"
    )
    texts = tickets.select(
        "ticket_id", "row_no", F.concat_ws(" ", "subject", "description").alias("text")
    )
    texts = texts.join(valid_vectors, "ticket_id", "left_anti")
    if store.exists():
        valid_vectors, texts = (
            df.join(store.read(), "ticket_id", "left_anti")
            for df in (valid_vectors, texts)
        )
    encoded = with_embeddings(
        repartition_for_fan_out(deduplicate_snapshot(texts), "ticket_id"),
        "text",
        encoder,
        window,
    )
    backfilled = encoded.dropna(subset="embedding").select(
        "ticket_id", "embedding", F.lit(encoder.name).alias("encoder")
    )
    store.upsert(
        backfilled.union(valid_vectors.withColumn("encoder", F.lit(PRECOMPUTED)))
    )


def sentence_embedding_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the vector store for cases without a valid embedding, and return all backfilled vectors."""
    lake = Lake.over_tables(spark, data_dir)
    settings = lake.settings.retrieval
    store = vector_store(lake)
    tickets, precomputed = (
        read_table(spark, data_dir, name) for name in ("ticket_rows", "ticket_vectors")
    )
    backfill_embeddings(
        store,
        tickets,
        precomputed,
        TextModel.load(spark, settings.sentence_encoder, data_dir),
        settings.encoder_window,
    )
    return store.read().filter(F.col("encoder") != PRECOMPUTED)

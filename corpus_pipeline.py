"""Preprocessing pipeline that converts raw documents to token IDs for training.

The stages are toxicity filtering, near-duplicate removal, benchmark decontamination, secret redaction and
tokenization. Each stage's output is materialized before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.llm.bpe import Tokenizer, encode_documents
from deskspark.llm.decontamination import drop_contaminated
from deskspark.llm.secret_scans import redact_secrets
from deskspark.llm.simhash import drop_near_duplicates
from deskspark.llm.toxicity import drop_toxic
from deskspark.operators.staging import drop_materialized, materialize
from deskspark.sources.tables import read_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled examples. Null and empty texts are kept."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each document. Null text yields no tokens."""
    return encode_documents(docs, Tokenizer.load()).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("byte_bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels`` and ``benchmark``."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            drop_materialized(previous_df)
    return docs

"""Predefined corpus jobs over a directory of tables. Each returns a compact report of its operator's results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.llm.bpe import Tokenizer, decode_documents, encode_documents
from deskspark.llm.decontamination import flag_contamination
from deskspark.llm.inner_products import find_top_inner_products
from deskspark.llm.licenses import scan_licenses
from deskspark.llm.repeats import remove_repeated_spans
from deskspark.llm.secret_scans import BASE_RULES, find_secrets
from deskspark.llm.sharding import assign_shards
from deskspark.llm.simhash import cluster_near_duplicates
from deskspark.llm.toxicity import score_toxicity
from deskspark.sources.tables import read_table, read_tables

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUERY_ID_STEP = 50


def is_held_out() -> Column:
    """Return a predicate that selects a deterministic 20% holdout of the documents for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the holdout set and return each document's toxicity score with its evidence."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    scores = score_toxicity(docs, labels.filter(~is_held_out()))
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "terms",
        "evidence",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    return flag_contamination(*read_tables(spark, data_dir, "documents", "benchmark"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored size, checksum, shard and slot.

    ``law`` names the balancing guarantee: shard row counts differ by at most one.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES
    docs = read_table(spark, data_dir, "documents")
    doc_metadata = docs.select(
        "doc_id", size.alias("size"), F.crc32(text_bytes).alias("text_crc32")
    )
    return assign_shards(doc_metadata, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def top_scoring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th embedding, quantized to steps of 1/256."""
    quantized = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256)),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return find_top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, k=5
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    tokenizer = Tokenizer.load()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_documents(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the remainder."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), length=400
    ).selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "bigint(octet_length(text) - length(kept)) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans of all secrets."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )

"""Jobs that fit the category and text encoders and apply them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.features.categories import CategoryIndex, unpivot_fields
from deskspark.features.encoder import FeatureEncoder, tokenize_documents
from deskspark.features.splits import ChronologicalSplit
from deskspark.features.tfidf import Vocabulary
from deskspark.functions.literals import literal_array
from deskspark.operators.heavy_hitters import find_frequent_terms
from deskspark.operators.versions import deduplicate_changes
from deskspark.plans.features.datasets import split_snapshot
from deskspark.schema import ALL_FEATURES, CODED_FIELDS
from deskspark.settings import Settings
from deskspark.sources.lake import Lake
from deskspark.sources.tables import read_table

TERM_COUNT_ERROR = 0.000025


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature and target in order of first appearance, and save the index."""
    index = CategoryIndex.fit(
        read_table(spark, data_dir, "ticket_rows"), CODED_FIELDS, F.col("row_no")
    )
    index.save(Lake.over_tables(spark, data_dir).path("encoders/categories.parquet"))
    return index.layout().withColumnRenamed("first_seen", "first_row_no")


def ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode every row's categorical features and targets with an index fitted on the training set."""
    split = split_snapshot(spark, data_dir)
    encoded_df = CategoryIndex.fit(
        split.training, CODED_FIELDS, split.position
    ).with_codes(split.rows)
    return encoded_df.select(
        "row_no",
        F.array(*(f"{name}_code" for name in ALL_FEATURES.categoricals)).alias(
            "feature_codes"
        ),
        "category_code",
        "subcategory_code",
        F.col("customer_sentiment_code").alias("sentiment_code"),
    )


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode incoming changes with an index fitted on the snapshot, so that vector positions match."""
    index = CategoryIndex.fit(
        read_table(spark, data_dir, "ticket_rows"),
        ALL_FEATURES.categoricals,
        F.col("row_no"),
    )
    encoded_df = index.with_hot_indices(
        deduplicate_changes(read_table(spark, data_dir, "ticket_changes"))
    )
    return encoded_df.select(
        "change_id", F.lit(sum(index.widths.values())).alias("width"), "hot_indices"
    )


def find_unencodable_values(split: ChronologicalSplit) -> DataFrame:
    """Return the nulls and the values not seen in the training set, for each categorical field."""
    values_df = unpivot_fields(
        split.rows, CODED_FIELDS, "row_no", split.is_training.alias("in_training")
    )
    counts_df = values_df.groupBy("field", "value").agg(
        F.bool_or("in_training").alias("seen"),
        F.count("*").alias("row_count"),
        F.min("row_no").alias("first_row_no"),
    )
    return counts_df.filter("value IS NULL OR NOT seen").selectExpr(
        "field",
        "if(value IS NULL, 'null', 'unseen') AS problem",
        "coalesce(value, '') AS value",
        "row_count",
        "first_row_no",
    )


def unseen_category_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values on which strict category encoding would fail. An empty result means it would succeed."""
    return find_unencodable_values(split_snapshot(spark, data_dir))


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the text vocabulary on all rows and save it for later encoding."""
    lake = Lake.over_tables(spark, data_dir)
    vocabulary = Vocabulary.fit(
        tokenize_documents(read_table(spark, data_dir, "ticket_rows")),
        lake.settings.text,
    )
    vocabulary.save(spark, lake.path("encoders/vocabulary.parquet"))
    return vocabulary.to_frame(spark)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in one pass, without counting every term exactly."""
    settings = Settings.from_env().text
    documents_df = tokenize_documents(read_table(spark, data_dir, "ticket_rows"))
    return find_frequent_terms(
        documents_df, settings.max_words, settings.max_terms, TERM_COUNT_ERROR
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weights of each row's terms, with a vocabulary fitted on the training set only."""
    split = split_snapshot(spark, data_dir)
    vocabulary = Vocabulary.fit(
        tokenize_documents(split.training), Settings.from_env().text
    )
    tfidf_df = vocabulary.with_weights(tokenize_documents(split.rows, "row_no"))
    terms_df = tfidf_df.selectExpr(
        "row_no",
        "inline(arrays_zip(term_indices, term_weights)) AS (term_index, weight)",
    )
    term_lookup = literal_array((term.term for term in vocabulary.terms), "string")
    return terms_df.select(
        "row_no", F.get(term_lookup, "term_index").alias("term"), "weight"
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoder on the training set, save it, and return a sparse feature vector for every row."""
    lake = Lake.over_tables(spark, data_dir)
    split = split_snapshot(spark, data_dir)
    if not split.size:
        raise ValueError("Features cannot be fitted on an empty table")
    encoder = FeatureEncoder.fit(
        split.training, split.position, settings=lake.settings.text
    )
    encoder.save(spark, lake.path("encoders/features"))
    encoded_df = encoder.transform(split.rows, "row_no")
    return encoded_df.select(
        "row_no", F.lit(encoder.width).alias("width"), "indices", "weights"
    )

"""Datasets for model training, tuning and testing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.features.splits import ChronologicalSplit
from deskspark.functions.rules import is_valid
from deskspark.operators.sampling import uniform_sample, with_folds
from deskspark.operators.staging import spread
from deskspark.settings import Settings
from deskspark.sources.lake import Lake
from deskspark.sources.tables import read_table


def split_snapshot(
    spark: SparkSession, data_dir: str, never_empty: bool = False
) -> ChronologicalSplit:
    """Split ``ticket_rows`` chronologically using the configured split settings."""
    return ChronologicalSplit(
        read_table(spark, data_dir, "ticket_rows"),
        Settings.from_env().split,
        never_empty,
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every row to the training, validation or test set in chronological order."""
    return split_snapshot(spark, data_dir, never_empty=True).ranked(
        "row_no", "ticket_id", "created_at"
    )


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of the training rows for tuning, independent of the table's storage layout."""
    tuning = Settings.from_env().tuning
    candidates = split_snapshot(spark, data_dir).training.select(
        "row_no", "ticket_id", "category"
    )
    return uniform_sample(candidates, tuning.sample_size, tuning.seed)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to cross-validation folds stratified by category."""
    split = split_snapshot(spark, data_dir)
    settings = Settings.from_env()
    labelled_df = split.training.filter(is_valid("category")).select(
        "row_no", "category", settings.split.time_column
    )
    folds_df = with_folds(labelled_df, "category", split.order, settings.tuning.folds)
    return folds_df.select("row_no", "category", "class_rank", "fold")


def write_category_datasets(lake: Lake, df: DataFrame) -> DataFrame:
    """Write the rows with a valid category, partitioned by category, and return the saved dataset."""
    labelled_df = spread(df.filter(is_valid("category")))
    return lake.save(
        labelled_df, "datasets/by_category.parquet", "datasets", partition_by="category"
    )


def category_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dataset per category for the subcategory models, and return summary statistics for each."""
    with Lake.over_tables(spark, data_dir) as lake:
        saved_df = write_category_datasets(
            lake, read_table(spark, data_dir, "ticket_rows")
        )
    return saved_df.groupBy("category").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("subcategory").alias("class_count"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )

"""Point-in-time history features, computed as of each ticket's creation to prevent data leakage in training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.times import MICROS_PER_HOUR
from deskspark.operators.lookback import LookbackWindow, count_preceding_rows
from deskspark.operators.versions import deduplicate_snapshot
from deskspark.sources.tables import read_table

HISTORY_FEATURES = {
    "previous_count": LookbackWindow(["customer_id"]),
    "similar_count": LookbackWindow(
        ["product_module", "subcategory"], 30 * 24 * MICROS_PER_HOUR
    ),
}


def compute_history_features(df: DataFrame) -> DataFrame:
    """Deduplicate the snapshot and compute ``HISTORY_FEATURES`` for each ticket with a non-null ``created_at``."""
    tickets_df = deduplicate_snapshot(df).filter(F.col("created_at").isNotNull())
    return count_preceding_rows(tickets_df, "ticket_id", "created_at", HISTORY_FEATURES)


def history_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ticket, count the customer's earlier tickets and the similar tickets in the preceding 30 days."""
    return compute_history_features(read_table(spark, data_dir, "ticket_rows"))

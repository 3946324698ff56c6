"""Exact service statistics for segments other than sentiment alone."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.rules import is_valid
from deskspark.functions.times import micros_between, utc_day, utc_month
from deskspark.operators.percentiles import summarize
from deskspark.operators.staging import materialize
from deskspark.plans.metrics.measures import (
    ALL,
    resolution_time,
    satisfaction,
    explode_with_total,
)
from deskspark.schema import FIELDS
from deskspark.session import run_concurrently
from deskspark.sources import exports
from deskspark.sources.tables import read_table

CUBE_DIMENSIONS = ("product", "customer_tier", "customer_sentiment")


def compute_metrics_cube(
    df: DataFrame, dimensions: tuple[str, ...] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute statistics for each combination of valid categorical values; ``*`` marks a dimension's total."""
    for dimension in dimensions:
        df = df.withColumn(dimension, explode_with_total(dimension, "*"))
    max_groups = math.prod(
        len(FIELDS[dimension].domain) + 1 for dimension in dimensions
    )
    measure_specs = {"res": resolution_time(50, 75, 90), "sat": satisfaction(50)}
    return summarize(df, dimensions, measure_specs, max_groups=max_groups).drop(
        "res_count", "sat_count"
    )


def segment_metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate resolution time and satisfaction by product, customer tier and sentiment."""
    return compute_metrics_cube(read_table(spark, data_dir, "ticket_rows"))


def compute_organization_metrics(df: DataFrame) -> DataFrame:
    """Compute statistics per organization; ``slow_count`` counts rows above the overall p90 resolution time."""
    org_rows_df = df.filter(F.col("organization_id").isNotNull())
    overall_df = summarize(
        df.withColumn("all", F.lit(ALL)),
        ["all"],
        {"res": resolution_time(90, unit=1)},
        max_groups=1,
    )
    overall_stats, org_stats_df = run_concurrently(
        df.sparkSession,
        overall_df.first,
        lambda: summarize(
            org_rows_df, ["organization_id"], {"res": resolution_time(50, 75, 90)}
        ),
    )
    is_slow = micros_between("created_at", "resolved_at") > (
        round(overall_stats.res_p90) if overall_stats else 0
    )
    counts_df = org_rows_df.groupBy("organization_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.avg("satisfaction_score"), F.lit(0.0)).alias("sat_avg"),
        F.count_if(is_slow).alias("slow_count"),
    )
    return org_stats_df.join(counts_df, "organization_id").select(
        "organization_id",
        "volume",
        "customers",
        "res_avg",
        "res_p50",
        "res_p75",
        "res_p90",
        "sat_avg",
        "slow_count",
    )


def organization_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact service statistics for every customer organization, regardless of size."""
    return compute_organization_metrics(read_table(spark, data_dir, "ticket_rows"))


def compute_trailing_metrics(df: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling statistics for each sentiment and day with data, over that day and the previous ``days - 1``."""
    group_keys = ["customer_sentiment", "created_day"]
    valid_df = df.filter(
        F.col("created_at").isNotNull() & is_valid("customer_sentiment")
    )
    valid_df = valid_df.withColumn("created_day", utc_day("created_at"))
    windowed_df = valid_df.withColumn(
        "lag", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    windowed_df = windowed_df.withColumn(
        "created_day", F.date_add("created_day", "lag")
    )
    stats_df = summarize(
        windowed_df, group_keys, {"res": resolution_time(50, 90), "sat": satisfaction()}
    )
    active_days_df = stats_df.join(
        valid_df.select(*group_keys).distinct(), group_keys, "left_semi"
    )
    return active_days_df.select(*group_keys, "volume", "res_p50", "res_p90", "sat_avg")


def trailing_week_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily series of resolution percentiles and satisfaction over the trailing week, per sentiment."""
    return compute_trailing_metrics(read_table(spark, data_dir, "ticket_rows"))


def compute_monthly_raw_scores(files_df: DataFrame) -> DataFrame:
    """Compute monthly satisfaction statistics from JSON exports, grouping undated records under ``none``."""
    field_types = {"created_at": "timestamp", "satisfaction_score": "double"}
    records_df = exports.parse_json_cases(
        exports.filter_by_format(files_df, "json"), [], field_types
    )
    month = F.coalesce(utc_month("created_at"), F.lit("none")).alias("created_month")
    score_counts_df = materialize(
        records_df.groupBy(month, "satisfaction_score").count()
    )
    stats_df = summarize(
        score_counts_df,
        ["created_month"],
        {"sat": satisfaction(50, 75, 90)},
        weight="count",
    )
    return stats_df.withColumnRenamed("sat_count", "score_count")


def raw_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly satisfaction statistics directly from the raw exports, treating unparseable values as null."""
    return compute_monthly_raw_scores(read_table(spark, data_dir, "export_files"))

"""Single-pass approximate metrics with bounded memory per group, for when exact aggregation is too expensive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.rules import is_valid
from deskspark.functions.times import seconds_between, utc_month, utc_week
from deskspark.plans.metrics.measures import ALL, explode_sentiment_segments
from deskspark.sources.tables import read_table


def estimate_percentiles(df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate resolution-time percentiles per month and sentiment, with a rank error of about 1/accuracy."""
    resolved_df = df.dropna(subset=["created_at", "resolved_at"])
    exploded_df = resolved_df.withColumn(
        "created_month", F.explode(F.array(F.lit(ALL), utc_month("created_at")))
    )
    seconds = seconds_between("created_at", "resolved_at")
    percentiles_df = (
        explode_sentiment_segments(exploded_df)
        .groupBy("created_month", "segment")
        .agg(
            F.count("*").alias("res_count"),
            F.percentile_approx(seconds, [0.5, 0.75, 0.9], accuracy).alias("at"),
        )
    )
    return percentiles_df.selectExpr(
        "* EXCEPT (at)", "at[0] AS res_p50", "at[1] AS res_p75", "at[2] AS res_p90"
    )


def approx_segment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate resolution-time percentiles per month and sentiment, including totals for each dimension."""
    return estimate_percentiles(read_table(spark, data_dir, "ticket_rows"))


def estimate_active_customers(df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct customers and organizations per product and week, with a standard error below 1%.

    Rows are aggregated into HyperLogLog sketches per product and week; the totals are unions of those sketches.
    """
    valid_df = df.filter(is_valid("product") & F.col("created_at").isNotNull())
    id_cols = {"customers": "customer_id", "organizations": "organization_id"}

    def build_sketch(column: str) -> Column:
        # Prefix each id because the sketch ignores empty strings, which are valid ids here.
        return F.hll_sketch_agg(F.concat(F.lit("#"), column), precision)

    weekly_df = valid_df.groupBy(
        "product", utc_week("created_at").alias("created_week")
    ).agg(
        F.count("*").alias("volume"),
        *(build_sketch(column).alias(name) for name, column in id_cols.items())
    )
    totals_df = weekly_df.cube("product", "created_week").agg(
        F.sum("volume").alias("volume"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in id_cols)
    )
    return totals_df.withColumn(
        "created_week", F.col("created_week").cast("string")
    ).fillna(ALL)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct customers and organizations open tickets, per product and week and in total."""
    return estimate_active_customers(read_table(spark, data_dir, "ticket_rows"))

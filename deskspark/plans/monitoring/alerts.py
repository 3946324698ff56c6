"""Daily alerts per product. Tickets are pre-aggregated by day, so window functions run over daily counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from deskspark.functions.rules import is_valid
from deskspark.functions.times import utc_day
from deskspark.operators.staging import materialize
from deskspark.operators.versions import deduplicate_snapshot
from deskspark.schema import NEGATIVE_SENTIMENTS
from deskspark.sources.tables import read_table

BASELINE_DAYS = 28
Z_SCORE_THRESHOLD = 3
MIN_SENTIMENT_VOLUME = 5
MIN_ALERT_VOLUME = 3


def _count_by_product_day(tickets_df: DataFrame, **conditions: Column) -> DataFrame:
    """Count tickets per valid product and day, both in total (``volume``) and for each condition."""
    valid_df = tickets_df.filter(is_valid("product") & F.col("created_at").isNotNull())
    return valid_df.groupBy("product", utc_day("created_at").alias("created_day")).agg(
        F.count("*").alias("volume"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def _product_day_window() -> WindowSpec:
    return Window.partitionBy("product").orderBy(F.unix_date("created_day"))


def _baseline_sum(column: Column | str) -> Column:
    return F.sum(column).over(_product_day_window().rangeBetween(-BASELINE_DAYS, -1))


def compute_velocity_scores(df: DataFrame) -> DataFrame:
    """Compute the z-score of daily volume against the previous 28 calendar days. Days without tickets count as 0."""
    daily_df = materialize(_count_by_product_day(deduplicate_snapshot(df)))
    volume = F.col("volume").cast("decimal(18,0)")
    total, sum_of_squares = (
        F.coalesce(_baseline_sum(column), F.lit(0))
        for column in (volume, volume * volume)
    )
    stddev = (
        F.sqrt((sum_of_squares * BASELINE_DAYS - total * total).cast("double"))
        / BASELINE_DAYS
    )
    days_of_history = F.date_diff(
        "created_day", daily_df.agg(F.min("created_day")).scalar()
    )
    mean = F.when(
        days_of_history >= BASELINE_DAYS, total.cast("double") / BASELINE_DAYS
    )
    z_score = F.round((F.col("volume") - mean) / F.greatest(stddev, F.lit(1.0)), 6)
    scored_df = daily_df.withColumns({"baseline_mean": mean, "z_score": z_score})
    return scored_df.withColumn(
        "is_anomaly", F.coalesce(F.col("z_score") >= Z_SCORE_THRESHOLD, F.lit(False))
    )


def velocity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a product's ticket volume spikes relative to the previous four weeks."""
    return compute_velocity_scores(read_table(spark, data_dir, "ticket_rows"))


def compute_sentiment_scores(df: DataFrame) -> DataFrame:
    """Compute the binomial z-score of each day's negative ticket count, given the share in the previous 28 days."""
    tickets_df = deduplicate_snapshot(df).filter(is_valid("customer_sentiment"))
    daily_df = _count_by_product_day(
        tickets_df, negative=F.col("customer_sentiment").isin(*NEGATIVE_SENTIMENTS)
    )
    share = F.col("baseline_share")
    volume = F.col("volume")
    z_score = F.try_divide(
        F.col("negative") - volume * share, F.sqrt(volume * share * (1 - share))
    )
    is_anomaly = (volume >= MIN_SENTIMENT_VOLUME) & (
        F.col("z_score") >= Z_SCORE_THRESHOLD
    )
    return (
        daily_df.withColumn(
            "baseline_share", _baseline_sum("negative") / _baseline_sum("volume")
        )
        .withColumn("z_score", F.round(z_score, 6))
        .withColumn("is_anomaly", F.coalesce(is_anomaly, F.lit(False)))
    )


def sentiment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a product's share of angry or frustrated customers spikes."""
    return compute_sentiment_scores(read_table(spark, data_dir, "ticket_rows"))


def detect_suggestion_outages(df: DataFrame) -> DataFrame:
    """Count daily tickets without suggestions, alert when they are the majority, and track consecutive alert days."""
    has_suggestions = F.coalesce(
        F.exists("auto_suggested_solutions", F.isnotnull), F.lit(False)
    )
    daily_df = _count_by_product_day(
        deduplicate_snapshot(df),
        unanswered=~has_suggestions,
        rejected=has_suggestions & ~F.col("auto_suggestion_accepted"),
    )
    alerts_df = daily_df.withColumn(
        "alert",
        (F.col("volume") >= MIN_ALERT_VOLUME)
        & (F.col("unanswered") * 2 > F.col("volume")),
    )
    alert_day = F.when(F.col("alert"), F.col("created_day"))
    follows_alert_day = F.date_diff(
        "created_day", F.lag(alert_day).over(_product_day_window())
    ).eqNullSafe(1)
    streak_length = (
        F.date_diff(alert_day, F.max("streak_start").over(_product_day_window())) + 1
    )
    return (
        alerts_df.withColumn("streak_start", F.when(~follows_alert_day, alert_day))
        .withColumn("alert_streak", F.coalesce(streak_length, F.lit(0)))
        .drop("streak_start")
    )


def retrieval_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on the days on which the suggestion service returned no results for most of a product's tickets."""
    return detect_suggestion_outages(read_table(spark, data_dir, "ticket_rows"))

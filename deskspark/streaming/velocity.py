"""Streaming jobs that track case arrival rates per product and per customer."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskspark.functions.rules import is_valid
from deskspark.functions.times import MICROS_PER_HOUR, micros_between, utc_day
from deskspark.operators.staging import materialize
from deskspark.schema import NEGATIVE_SENTIMENTS
from deskspark.sources.batched import AppendTable, KeyedTable
from deskspark.sources.files import scratch_scope
from deskspark.sources.lake import Lake
from deskspark.sources.tables import stream_table
from deskspark.streaming.job import StreamJob

BURST_GAP_MICROS = 24 * MICROS_PER_HOUR
MIN_BURST_CASES = 2
BURST_KEY = ["customer_id", "burst_start"]
BURST_SCHEMA = "customer_id string, burst_start timestamp, burst_end timestamp, ticket_count bigint, bucket int"
CUSTOMER_BUCKETS = 256


def velocity_job(lake: Lake, rows: DataFrame) -> StreamJob:
    """Count cases per product in one-hour windows that slide every 15 minutes. Late rows update the counts."""
    counts = (
        rows.filter(is_valid("product"))
        .groupBy(
            "product",
            F.window("created_at", "1 hour", "15 minutes").start.alias("window_start"),
        )
        .agg(
            F.count("*").alias("volume"),
            F.count_if(F.col("priority") == "critical").alias("critical"),
            F.count_if(F.col("customer_sentiment").isin(*NEGATIVE_SENTIMENTS)).alias(
                "negative"
            ),
        )
    )
    table = KeyedTable(
        lake.spark,
        lake.path("signals/velocity"),
        ["product", "window_start"],
        counts.schema,
    )
    return StreamJob(
        lake,
        "velocity",
        counts.writeStream.outputMode("update").foreachBatch(table.upsert),
        table.read,
    )


def stream_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot rows and return the final counts per product and sliding window."""
    return velocity_job(
        Lake.over_tables(spark, data_dir), stream_table(spark, data_dir, "ticket_rows")
    ).catch_up()


def sessionize_openings(events: DataFrame) -> DataFrame:
    """Sessionize each customer's case creation events with a maximum gap of 24 hours, and count distinct cases.

    Events on the same day always share a session, so boundaries are computed on one row per customer and day.
    This limits skew: the window for a high-volume customer runs over their days instead of all their rows.
    """
    dated_events = events.withColumn("day", utc_day("created_at"))
    daily_bounds = dated_events.groupBy("customer_id", "day").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    window = Window.partitionBy("customer_id").orderBy("day")
    within_gap = micros_between(F.lag("last").over(window), "first") <= BURST_GAP_MICROS
    starts = daily_bounds.withColumn(
        "start", F.when(within_gap, None).otherwise(F.col("first"))
    )
    session_days = materialize(
        starts.select(
            "customer_id", "day", F.max("start").over(window).alias("burst_start")
        )
    )
    return (
        dated_events.join(session_days, ["customer_id", "day"])
        .groupBy(*BURST_KEY)
        .agg(
            F.max("created_at").alias("burst_end"),
            F.count_distinct("ticket_id").alias("ticket_count"),
        )
    )


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "bucket", F.pmod(F.hash("customer_id"), F.lit(CUSTOMER_BUCKETS))
    )


def _build_pruning_filter(
    time_col: str, affected_df: DataFrame, start_micros: Column
) -> Column:
    """Build a data-skipping filter for each affected bucket, from the day of its earliest ``start_micros`` onward."""
    first_days = affected_df.groupBy("bucket").agg(
        F.floor(F.min(start_micros) / BURST_GAP_MICROS).alias("day")
    )
    predicates = [
        F.col("bucket").isin(buckets)
        & (F.col(time_col) >= F.timestamp_micros(F.lit(day * BURST_GAP_MICROS)))
        for day, buckets in first_days.groupBy("day")
        .agg(F.collect_list("bucket"))
        .collect()
    ]
    return reduce(operator.or_, predicates, F.lit(False))


def burst_job(lake: Lake, rows: DataFrame) -> StreamJob:
    """Maintain a table of case creation sessions per customer. A burst is a session with two or more cases.

    A late row can merge two sessions. Each micro-batch therefore reopens its customers' sessions that end no earlier
    than one gap before their earliest new row, and recomputes only those from the stored events. Both tables are
    sorted by customer bucket and time, and only the buckets and days affected by the batch are read.
    """
    events = _with_bucket(
        rows.select("customer_id", "ticket_id", "created_at").dropna()
    )
    events_table = AppendTable(lake.spark, lake.path("signals/openings"), events.schema)
    key_cols = ["bucket", *BURST_KEY, "burst_end"]
    schema = StructType.fromDDL(BURST_SCHEMA)
    sessions_table = KeyedTable(
        lake.spark,
        lake.path("signals/bursts"),
        key_cols,
        schema,
        cluster_by=["bucket", "burst_end"],
    )

    @scratch_scope()
    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_events = events_table.write(
            batch_df.sortWithinPartitions("bucket", "created_at"), batch_id
        )
        if batch_id == 0:
            sessions_table.upsert(
                _with_bucket(sessionize_openings(new_events)), batch_id
            )
            return
        earliest_times = new_events.groupBy("customer_id").agg(
            F.min("created_at").alias("earliest")
        )
        existing_sessions = sessions_table.read(before=batch_id).filter(
            _build_pruning_filter(
                "burst_end", new_events, F.unix_micros("created_at") - BURST_GAP_MICROS
            )
        )
        within_gap = micros_between("burst_end", "earliest") <= BURST_GAP_MICROS
        reopened = materialize(
            existing_sessions.join(earliest_times, "customer_id").filter(within_gap)
        )
        replay_starts = reopened.groupBy("customer_id").agg(
            F.min("burst_start").alias("since")
        )
        stored_events = events_table.read(before=batch_id).filter(
            _build_pruning_filter("created_at", reopened, F.unix_micros("burst_start"))
        )
        replay_events = (
            stored_events.join(replay_starts, "customer_id")
            .filter("created_at >= since")
            .drop("since")
        )
        recomputed = materialize(
            _with_bucket(sessionize_openings(new_events.unionByName(replay_events)))
        )
        sessions_table.upsert(
            recomputed,
            batch_id,
            removed=reopened.join(recomputed, key_cols, "left_anti"),
        )

    def read_bursts() -> DataFrame:
        return (
            sessions_table.read()
            .filter(F.col("ticket_count") >= MIN_BURST_CASES)
            .drop("bucket")
        )

    return StreamJob(
        lake, "bursts", events.writeStream.foreachBatch(update_sessions), read_bursts
    )


def stream_customer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot rows and return each customer's bursts of cases opened in quick succession."""
    return burst_job(
        Lake.over_tables(spark, data_dir), stream_table(spark, data_dir, "ticket_rows")
    ).catch_up()

"""Exact, incremental service metrics over the latest version of every case. Cost scales with micro-batch size.

Streaming state tracks each case's current version, so a newer version is emitted with a retraction of the old one.
Both are applied to a histogram of counts and sums over narrow resolution-time buckets. Individual durations are
stored in a sorted table, from which only the buckets containing a percentile are read.
"""

import operator
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from deskspark.functions.numeric import log_bucket
from deskspark.functions.rules import null_if_invalid
from deskspark.functions.times import MICROS_PER_SECOND, micros_between
from deskspark.operators.percentiles import Measure, summarize
from deskspark.operators.staging import materialize
from deskspark.plans.metrics.measures import (
    ALL,
    SEGMENT_COUNT,
    explode_sentiment_segments,
)
from deskspark.plans.metrics.sentiment import PERCENTILES
from deskspark.session import run_concurrently, ship_package
from deskspark.sources.batched import KeyedTable, SnapshotTable
from deskspark.sources.files import scratch_scope
from deskspark.sources.lake import Lake
from deskspark.sources.tables import stream_table
from deskspark.streaming.job import RETAINED_SNAPSHOTS, StreamJob

_BUCKET_RESOLUTION = 512
_MIN_TIME_SENTINEL = -(1 << 62)
_MEASURES_SCHEMA = "customer_sentiment string, micros bigint, score int"
_TIMES_SCHEMA = (
    "ticket_id string, micros bigint, customer_sentiment string, bucket bigint"
)
_HISTOGRAM_SCHEMA = "customer_sentiment string, bucket bigint, score int, weight bigint, total decimal(38, 0)"


def build_version_changelog(changes: DataFrame) -> DataFrame:
    """Emit the measures of each new latest version with ``weight`` 1, and retract the previous version with -1."""
    ship_package(changes.sparkSession)
    measures = F.struct(
        null_if_invalid("customer_sentiment").alias("customer_sentiment"),
        micros_between("created_at", "resolved_at").alias("micros"),
        F.col("satisfaction_score").alias("score"),
    )
    updated_micros = F.coalesce(
        F.unix_micros("updated_at"), F.lit(_MIN_TIME_SENTINEL)
    ).alias("updated")
    versions = changes.dropna(subset="ticket_id").select(
        "ticket_id", updated_micros, "change_id", F.to_json(measures).alias("figures")
    )
    by_ticket = versions.mapInPandas(_keep_latest_per_ticket, versions.schema).groupBy(
        "ticket_id"
    )
    changelog = by_ticket.applyInPandasWithState(
        _update_ticket_state,
        "ticket_id string, figures string, weight bigint",
        "updated bigint, change_id bigint, figures string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    flattened = changelog.withColumn(
        "figures", F.from_json("figures", _MEASURES_SCHEMA)
    ).select("ticket_id", "figures.*", "weight")
    return flattened.withColumn(
        "bucket", log_bucket(F.col("micros"), _BUCKET_RESOLUTION)
    )


def _keep_latest_per_ticket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep each ticket's latest version per Arrow batch, to reduce skew from hot keys before the shuffle."""
    return (
        batch.sort_values(["updated", "change_id"]).drop_duplicates(
            "ticket_id", keep="last"
        )
        for batch in batches
    )


def _update_ticket_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest = max(
        tuple(row[1:]) for batch in batches for row in batch.to_numpy().tolist()
    )
    if not state.exists or latest[:2] > state.get[:2]:
        retractions = [(*key, state.get[2], -1)] if state.exists else []
        state.update(latest)
        yield pd.DataFrame(
            [(*key, latest[2], 1), *retractions],
            columns=["ticket_id", "figures", "weight"],
        )


def _find_percentile_buckets(histogram: DataFrame) -> set[int]:
    """Return the buckets containing the ranks adjacent to each segment's percentiles. The bucket count is bounded."""
    rows_by_segment: dict[str, list[Row]] = {}
    counts = (
        explode_sentiment_segments(histogram.dropna(subset="bucket"))
        .groupBy("segment", "bucket")
        .sum("weight")
    )
    for row in sorted(counts.collect()):
        rows_by_segment.setdefault(row.segment, []).append(row)
    buckets = set()
    for rows in rows_by_segment.values():
        end_ranks = list(accumulate(row[2] for row in rows))
        ranks = {
            (percentile * (end_ranks[-1] - 1) + offset) // 100
            for percentile in PERCENTILES
            for offset in (0, 99)
        }
        buckets |= {
            row.bucket
            for row, end in zip(rows, end_ranks)
            if any(end - row[2] <= rank < end for rank in ranks)
        }
    return buckets


def _compute_metrics(histogram: DataFrame, resolution_times: DataFrame) -> DataFrame:
    """Compute metrics per segment. Buckets without a percentile use their mean, which preserves ranks and averages."""
    in_percentile_bucket = reduce(
        operator.or_,
        (
            F.col("bucket").eqNullSafe(bucket)
            for bucket in _find_percentile_buckets(histogram)
        ),
        F.lit(False),
    )
    bucket_means = histogram.selectExpr(
        "customer_sentiment",
        "double(total) / weight AS micros",
        "score",
        "weight",
        "bucket",
    )
    exact_times = resolution_times.where(in_percentile_bucket).selectExpr(
        "customer_sentiment", "double(micros) AS micros", "1L AS weight"
    )
    durations = explode_sentiment_segments(
        bucket_means.where(~in_percentile_bucket)
        .select(*exact_times.columns)
        .union(exact_times)
    )
    inputs = (
        (durations, {"res": Measure(F.col("micros"), PERCENTILES, MICROS_PER_SECOND)}),
        (
            explode_sentiment_segments(bucket_means),
            {"sat": Measure(F.col("score"), PERCENTILES)},
        ),
    )
    resolution, satisfaction = (
        summarize(df, ["segment"], measures, "weight", SEGMENT_COUNT, [(ALL,)])
        for df, measures in inputs
    )
    return resolution.join(satisfaction.drop("volume"), "segment")


def current_metrics_job(lake: Lake, changes: DataFrame) -> StreamJob:
    """Publish exact metrics over the latest version of every case after each micro-batch."""
    spark = lake.spark
    key_cols = ["ticket_id", "bucket"]
    times_table = KeyedTable(
        spark,
        lake.path("metrics/times"),
        key_cols,
        StructType.fromDDL(_TIMES_SCHEMA),
        cluster_by=["bucket"],
    )
    histogram_table = SnapshotTable(
        spark, lake.path("metrics/tallies"), StructType.fromDDL(_HISTOGRAM_SCHEMA)
    )
    metrics_table = SnapshotTable(spark, lake.path("metrics/current"))

    @scratch_scope()
    def publish_metrics(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        deltas = batch_df.withColumn(
            "total", (F.col("micros") * F.col("weight")).cast("decimal(38, 0)")
        )
        combined = deltas.select(*histogram_table.schema.names).union(
            histogram_table.read(before=batch_id)
        )
        aggregated = combined.groupBy("customer_sentiment", "bucket", "score").agg(
            *(F.sum(name).alias(name) for name in ("weight", "total"))
        )
        durations = batch_df.dropna(subset="micros").select(
            *StructType.fromDDL(_TIMES_SCHEMA).names, "weight"
        )
        added, retracted = (
            durations.where(F.col("weight") == weight).drop("weight")
            for weight in (1, -1)
        )
        histogram, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: histogram_table.write(aggregated.where("weight > 0"), batch_id),
            lambda: times_table.upsert(
                added, batch_id, removed=retracted.join(added, key_cols, "left_anti")
            ),
        )
        metrics_table.write(_compute_metrics(histogram, times_table.read()), batch_id)
        for table in (histogram_table, metrics_table):
            table.expire(before=batch_id - RETAINED_SNAPSHOTS)

    def read_latest_metrics() -> DataFrame:
        return (
            metrics_table.read()
            if metrics_table.batches()
            else _compute_metrics(histogram_table.read(), times_table.read())
        )

    return StreamJob(
        lake,
        "current_metrics",
        build_version_changelog(changes).writeStream.foreachBatch(publish_metrics),
        read_latest_metrics,
    )


def stream_current_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticket changes and return the latest published metrics per sentiment."""
    job = current_metrics_job(
        Lake.over_tables(spark, data_dir),
        stream_table(spark, data_dir, "ticket_changes"),
    )
    return job.catch_up().select(
        "segment", "volume", "res_avg", "res_p90", "sat_avg", "sat_p50"
    )

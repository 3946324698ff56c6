"""Maintenance pipelines: ingest or merge, then check and analyze.

Each task reads only stored layers and flushes its audit events when it ends, so the audit log shows which
tasks of a run have completed, and an interrupted run can resume from the first unfinished task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.plans.ingest.layers import run_ingest
from deskspark.plans.ingest.merge import run_merge
from deskspark.plans.metrics.measures import ALL, explode_sentiment_segments
from deskspark.plans.metrics.sentiment import run_analysis
from deskspark.plans.quality.checks import (
    is_flagged,
    read_quality_report,
    run_checks,
    with_flags,
)
from deskspark.sources.audit import Event
from deskspark.sources.lake import Lake

# Tasks in execution order, each with the audit event that marks its completion.
TASKS = {
    "ingest": (run_ingest, Event.PUBLISHED),
    "check": (run_checks, Event.REPORTED),
    "analyze": (run_analysis, Event.METRICS_SAVED),
}
MERGED_TASKS = {
    "merge": run_merge,
    "check": lambda lake: run_checks(lake, source=lake.layout.merged),
    "analyze": lambda lake: run_analysis(lake, lake.layout.merged),
}


def run_maintenance(
    lake: Lake, tasks: Sequence[str] = tuple(TASKS)
) -> dict[str, object]:
    """Run the given tasks in pipeline order and return their results keyed by task name."""
    return _run(lake, {name: run_task for name, (run_task, _) in TASKS.items()}, tasks)


def run_merged_maintenance(
    lake: Lake, tasks: Sequence[str] = tuple(MERGED_TASKS)
) -> dict[str, object]:
    """Run the recurring pipeline: merge the change feed into the offline layer, then check and analyze the result."""
    return _run(lake, MERGED_TASKS, tasks)


def _run(
    lake: Lake, registry: Mapping[str, Callable[[Lake], object]], tasks: Sequence[str]
) -> dict[str, object]:
    if unknown_tasks := sorted(set(tasks) - set(registry)):
        raise ValueError(
            f"Unknown task {', '.join(unknown_tasks)}; the tasks are {', '.join(registry)}"
        )
    results = {}
    for name, run_task in registry.items():
        if name in tasks:
            with lake:
                results[name] = run_task(lake)
    return results


def get_unfinished_tasks(lake: Lake) -> list[str]:
    """Return the first unfinished task and all later tasks for the lake's correlation id."""
    run_events_df = lake.audit.read().filter(
        F.col("correlation_id") == lake.audit.correlation_id
    )
    recorded_events = {
        row.event_type
        for row in run_events_df.select("event_type").distinct().collect()
    }
    completed = [last_event in recorded_events for _, last_event in TASKS.values()]
    return list(TASKS)[[*completed, False].index(False) :]


def maintenance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three tasks on the raw exports, and summarize the stored outputs in one row."""
    lake = Lake.over_tables(spark, data_dir, raw="export_files")
    overall_metrics = (
        run_maintenance(lake)["analyze"].filter(F.col("segment") == ALL).first()
    )
    return read_quality_report(lake).select(
        F.lit(lake.row_counts[lake.layout.offline])
        .cast("bigint")
        .alias("offline_rows"),
        F.lit(lake.row_counts[lake.layout.online]).cast("bigint").alias("online_rows"),
        "invalid_schema",
        "invalid_timing",
        "missing_row",
        "rows_clean",
        F.lit(overall_metrics.res_p50).alias("res_p50"),
        F.lit(overall_metrics.sat_avg).alias("sat_avg"),
    )


def merged_maintenance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the snapshot, check and analyze the result, and summarize it per sentiment."""
    lake = Lake.over_tables(
        spark, data_dir, offline="ticket_rows", changes="ticket_changes"
    )
    metrics_df = run_merged_maintenance(lake)["analyze"]
    checked_df = with_flags(lake.read(lake.layout.merged))
    conditions = {
        flag: F.col(flag)
        for flag in ("invalid_schema", "invalid_timing", "missing_row")
    }
    conditions = {
        "changed_rows": F.col("action") != "kept",
        **conditions,
        "rows_clean": ~is_flagged(),
    }
    counts_df = (
        explode_sentiment_segments(checked_df)
        .groupBy("segment")
        .agg(*(F.count_if(c).alias(n) for n, c in conditions.items()))
    )
    summary_df = metrics_df.join(counts_df, "segment", "left").fillna(
        0, list(conditions)
    )
    return summary_df.select(
        "segment", "volume", *conditions, "res_p50", "res_p90", "sat_avg"
    )

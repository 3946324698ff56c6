"""A daily metrics table that is updated incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.times import utc_day
from deskspark.operators import versions
from deskspark.operators.percentiles import summarize
from deskspark.operators.staging import materialize
from deskspark.plans.metrics.measures import resolution_time, satisfaction
from deskspark.schema import TIME_FIELDS
from deskspark.sources.batched import KeyedTable
from deskspark.sources.lake import Lake
from deskspark.sources.tables import read_table


def _select_metric_columns(versions_df: DataFrame) -> DataFrame:
    day = utc_day("created_at").alias("created_day")
    return versions_df.select(
        "ticket_id", "from_change", "source_id", *TIME_FIELDS, "satisfaction_score", day
    )


def _compute_daily_metrics(tickets_df: DataFrame, refreshed: bool) -> DataFrame:
    dated_df = tickets_df.filter(F.col("created_day").isNotNull())
    stats_df = summarize(
        dated_df,
        ["created_day"],
        {"res": resolution_time(50, 90), "sat": satisfaction()},
    )
    return stats_df.select(
        "created_day",
        "volume",
        "res_p50",
        "res_p90",
        "sat_avg",
        F.lit(refreshed).alias("refreshed"),
    )


def store_daily_metrics(table: KeyedTable, snapshot_df: DataFrame) -> DataFrame:
    """Upsert a snapshot's daily metrics into ``table``, and return the deduplicated tickets used to compute them."""
    tickets_df = materialize(
        versions.get_latest_versions(
            _select_metric_columns(versions.snapshot_to_versions(snapshot_df))
        )
    )
    table.upsert(_compute_daily_metrics(tickets_df, refreshed=False))
    return tickets_df


def refresh_daily_metrics(
    table: KeyedTable, tickets_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Apply changes, recompute only the changed tickets' old and new creation days, and return all current tickets."""
    applied_df, current_df = versions.apply_changes(
        tickets_df, _select_metric_columns(versions.changes_to_versions(changes_df))
    )
    replaced_df = tickets_df.join(applied_df, "ticket_id", "left_semi")
    affected_days_df = materialize(
        applied_df.unionByName(replaced_df).select("created_day").dropna().distinct()
    )
    affected_df = materialize(
        current_df.join(affected_days_df, "created_day", "left_semi")
    )
    empty_days_df = affected_days_df.join(
        affected_df.select("created_day").distinct(), "created_day", "left_anti"
    )
    table.upsert(
        _compute_daily_metrics(affected_df, refreshed=True), removed=empty_days_df
    )
    return current_df


def daily_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshot's daily metrics, apply the ticket changes to them, and return the final table."""
    table = KeyedTable(
        spark, Lake.over_tables(spark, data_dir).path("metrics/daily"), ["created_day"]
    )
    tickets_df = store_daily_metrics(table, read_table(spark, data_dir, "ticket_rows"))
    refresh_daily_metrics(
        table, tickets_df, read_table(spark, data_dir, "ticket_changes")
    )
    return table.read()

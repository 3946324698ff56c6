"""The ingest task: raw exports to bronze, bronze to offline, and the most recent offline rows to online.

Every step overwrites its layer and falls back to reading the stored upstream layer, so an interrupted ingest
can be restarted at any step and produces the same layers as an uninterrupted run.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.operators.staging import spread
from deskspark.operators.timeline import get_most_recent_rows, with_online_rank
from deskspark.plans.ingest.online import publish
from deskspark.schema import position_columns
from deskspark.session import run_concurrently
from deskspark.sources.audit import Event
from deskspark.sources.lake import Lake
from deskspark.sources.loader import load_cases

TASK = "ingest"


def _load_if_empty(lake: Lake, df: DataFrame | None, key: str) -> DataFrame:
    return lake.load(key, TASK) if df is None or df.isEmpty() else df


def write_bronze(lake: Lake, raw_df: DataFrame | None = None) -> DataFrame:
    """Write the raw tickets as typed Parquet. Unreadable files are recorded separately and do not fail the load."""
    if raw_df is not None and not raw_df.isEmpty():
        return lake.save(raw_df, lake.layout.bronze, TASK)
    layout = lake.layout
    load_result = load_cases(lake.spark, lake.path(layout.raw))
    write_steps = [lambda: lake.save(load_result.cases, layout.bronze, TASK)]
    if load_result.unreadable is not None:
        write_steps.append(
            lambda: lake.save(load_result.unreadable, layout.unreadable_files, TASK)
        )
    bronze_df = run_concurrently(lake.spark, *write_steps)[0]
    unreadable_count = lake.row_counts.get(layout.unreadable_files, 0)
    lake.audit.record(
        Event.LOADED,
        {"unreadable_files": unreadable_count},
        warn=unreadable_count > 0,
        feature_group=TASK,
        entity_key=layout.raw,
        records_loaded=lake.row_counts[layout.bronze],
    )
    return bronze_df


def write_offline(
    lake: Lake,
    bronze_df: DataFrame | None = None,
    curate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write all bronze rows to the offline snapshot, applying the ``curate`` transform if one is given."""
    df = _load_if_empty(lake, bronze_df, lake.layout.bronze)
    df = spread(df)
    return lake.save(df.transform(curate) if curate else df, lake.layout.offline, TASK)


def write_online(lake: Lake, offline_df: DataFrame | None = None) -> DataFrame:
    """Write the most recently created offline rows to the online layer."""
    df = _load_if_empty(lake, offline_df, lake.layout.offline)
    tiebreakers = position_columns(df) or ("ticket_id",)
    return lake.save(
        get_most_recent_rows(df, lake.layout.online_size, tiebreakers),
        lake.layout.online,
        TASK,
    )


def run_ingest(lake: Lake) -> DataFrame:
    """Build all three layers from the raw input, then publish and return the online layer."""
    write_bronze(lake)
    write_offline(lake)
    online_df = write_online(lake)
    publish(lake, online_df)
    return online_df


def _describe_online(lake: Lake, online_df: DataFrame, **layers: str) -> DataFrame:
    """Return the online rows with their rank and a row count column for each of the given layers."""
    position_cols = position_columns(online_df)
    df = online_df.select(*position_cols, "ticket_id", "created_at")
    row_counts = {
        name: F.lit(lake.row_counts[key]).cast("bigint") for name, key in layers.items()
    }
    return with_online_rank(df, lake.layout.online_size, position_cols).withColumns(
        row_counts
    )


def ingest_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON exports into all layers and the key-value store, and return the ranked online rows."""
    with Lake.over_tables(spark, data_dir, raw="export_files") as lake:
        online_df = run_ingest(lake)
    return _describe_online(
        lake,
        online_df,
        bronze_rows=lake.layout.bronze,
        offline_rows=lake.layout.offline,
    )


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted ingest with ``ticket_rows`` as the bronze layer, and return the ranked online rows."""
    with Lake.over_tables(spark, data_dir, bronze="ticket_rows") as lake:
        write_offline(lake)
        online_df = write_online(lake)
    return _describe_online(lake, online_df, offline_rows=lake.layout.offline)

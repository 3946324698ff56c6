"""Streaming jobs that keep the key-value store and the online slice up to date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.formatting import ticket_to_json
from deskspark.operators.staging import materialize
from deskspark.operators.timeline import get_most_recent_rows, with_online_rank
from deskspark.operators.versions import deduplicate_changes
from deskspark.sources.audit import Event
from deskspark.sources.batched import KeyedTable, SnapshotTable
from deskspark.sources.files import scratch_scope
from deskspark.sources.lake import Lake
from deskspark.sources.tables import stream_table
from deskspark.streaming.job import RETAINED_SNAPSHOTS, StreamJob

_SERVED_COLUMNS = (
    "change_id",
    "updated_at",
    "priority",
    "customer_sentiment",
    "satisfaction_score",
)


def _latest_change(*columns: Column | str) -> Column:
    """Return a struct of ``columns`` from the latest change by ``updated_at``, with ties going to the higher ID."""
    return F.max_by(F.struct(*columns), F.struct("updated_at", "change_id")).alias(
        "winner"
    )


def online_upsert_job(lake: Lake, changes: DataFrame) -> StreamJob:
    """Upsert each ticket's latest version into a keyed store. Streaming state prevents stale overwrites."""
    latest_versions = (
        deduplicate_changes(
            changes.select(
                "ticket_id", *_SERVED_COLUMNS, ticket_to_json().alias("document")
            )
        )
        .groupBy("ticket_id")
        .agg(
            _latest_change(*_SERVED_COLUMNS, "document"), F.count("*").alias("versions")
        )
        .select("ticket_id", "winner.*", "versions")
    )
    store = KeyedTable(
        lake.spark, lake.path("store/streamed"), ["ticket_id"], latest_versions.schema
    )
    has_null_key = F.col("ticket_id").isNull()

    @scratch_scope()
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        written, failed = batch_df.agg(
            F.count("ticket_id"), F.max(F.when(has_null_key, F.col("versions")))
        ).first()
        store.upsert(batch_df.filter(~has_null_key), batch=batch_id)
        metadata = {"batch": batch_id} | (
            {"records_failed_so_far": failed} if failed else {}
        )
        lake.audit.record(
            Event.PUBLISHED,
            metadata,
            warn=bool(failed),
            key="ticket_id",
            records_written=written,
        )
        lake.audit.flush()

    return StreamJob(
        lake,
        "online_upsert",
        latest_versions.writeStream.outputMode("update").foreachBatch(upsert_batch),
        store.read,
    )


def stream_online_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticket changes into an empty key-value store and return the stored version of each ticket."""
    job = online_upsert_job(
        Lake.over_tables(spark, data_dir),
        stream_table(spark, data_dir, "ticket_changes"),
    )
    return job.catch_up().drop("document")


def online_slice_job(lake: Lake, rows: DataFrame) -> StreamJob:
    """Maintain a snapshot of the most recent rows. The stored snapshot is the only state the job needs."""
    online_table = SnapshotTable(lake.spark, lake.path("online/streamed"), rows.schema)

    @scratch_scope()
    def refresh_slice(batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.unionByName(online_table.read(before=batch_id))
        sort_keys = materialize(candidates.select("created_at", "row_no"))
        online_table.write(
            get_most_recent_rows(
                candidates, lake.layout.online_size, ["row_no"], keys=sort_keys
            ),
            batch_id,
        )
        online_table.expire(before=batch_id - RETAINED_SNAPSHOTS)

    return StreamJob(
        lake,
        "online_slice",
        rows.writeStream.foreachBatch(refresh_slice),
        online_table.read,
    )


def stream_online_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot rows into the online slice and return the final slice with each row's rank."""
    lake = Lake.over_tables(spark, data_dir)
    online_df = online_slice_job(
        lake, stream_table(spark, data_dir, "ticket_rows")
    ).catch_up()
    return with_online_rank(
        online_df.select("row_no", "ticket_id", "created_at"),
        lake.layout.online_size,
        ["row_no"],
    )

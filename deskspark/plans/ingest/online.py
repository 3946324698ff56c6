"""The online key-value store: the most recent tickets as JSON documents keyed by ticket id."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.formatting import ticket_to_json
from deskspark.operators import versions
from deskspark.operators.ranking import get_latest_records
from deskspark.operators.staging import materialize
from deskspark.operators.timeline import get_most_recent_rows
from deskspark.schema import TIME_FIELDS, position_columns
from deskspark.session import run_concurrently
from deskspark.sources.audit import Event
from deskspark.sources.batched import KeyedTable
from deskspark.sources.lake import Lake
from deskspark.sources.tables import read_tables

Writer = Callable[[dict[str, str]], object]
_VERSION_COLUMNS = ["from_change", "source_id"]


def online_store(lake: Lake) -> KeyedTable:
    return KeyedTable(lake.spark, lake.path(lake.layout.online_store), ["ticket_id"])


def publish(lake: Lake, online_df: DataFrame) -> KeyedTable:
    """Upsert the online slice in newest-first order. The last write wins, so a duplicate key keeps its oldest row.

    Rows with a null ticket id count as failed writes. The audit event lists every key written; that list is
    bounded by the slice size.
    """
    position_cols = position_columns(online_df)
    write_order = [-F.unix_micros("created_at"), *position_cols]
    deduped_df = get_latest_records(
        online_df.filter(F.col("ticket_id").isNotNull()), ["ticket_id"], write_order
    )
    keys_df = (
        online_df.orderBy(*write_order)
        .limit(lake.layout.online_size)
        .select("ticket_id")
    )
    store = online_store(lake)
    _, attempted_rows = run_concurrently(
        lake.spark,
        lambda: store.upsert(
            deduped_df.select(
                "ticket_id", *position_cols, ticket_to_json().alias("document")
            )
        ),
        keys_df.collect,
    )
    written_keys = [
        row.ticket_id for row in attempted_rows if row.ticket_id is not None
    ]
    lake.audit.record(
        Event.PUBLISHED,
        {"records_failed": len(attempted_rows) - len(written_keys)},
        warn=len(written_keys) < len(attempted_rows),
        feature_group="ingest",
        key="ticket_id",
        value=",".join(written_keys),
        records_written=len(written_keys),
    )
    return store


def push_documents(
    documents_df: DataFrame,
    connect: Callable[[], AbstractContextManager[Writer]],
    batch_size: int = 1000,
) -> None:
    """Write a store's documents to an external key-value service, using one connection per partition.

    ``connect`` opens the connection and yields a function that writes a batch of keys. Writes must be
    idempotent because Spark retries failed tasks.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        with connect() as write:
            for batch in batched(rows, batch_size):
                write(dict(batch))

    documents_df.select("ticket_id", "document").foreachPartition(write_partition)


def online_store_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the most recent snapshot rows, and return the stored documents with their serialized timestamps."""
    with Lake.over_tables(spark, data_dir, offline="ticket_rows") as lake:
        store = publish(
            lake,
            get_most_recent_rows(
                lake.read(lake.layout.offline), lake.layout.online_size, ["row_no"]
            ),
        )
    timestamps = F.json_tuple("document", *TIME_FIELDS).alias(
        "created_text", "updated_text", "resolved_text"
    )
    return store.read().select("ticket_id", "row_no", timestamps, "document")


def diff_slices(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two deduplicated slices and return the keys to add, rewrite or evict, with the version to write."""
    joined_df = new_df.join(
        old_df.select("ticket_id", F.lit(True).alias("was_online")), "ticket_id", "full"
    )
    action = (
        F.when(F.col("source_id").isNull(), "evict")
        .when(F.col("was_online").isNull(), "add")
        .when(F.col("from_change"), "rewrite")
    )
    return joined_df.select(
        "ticket_id", action.alias("action"), *_VERSION_COLUMNS
    ).filter(F.col("action").isNotNull())


def _build_documents(selected_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Build documents for the selected versions. Only these rows (at most one slice) are shuffled with all columns."""
    latest_df = versions.get_latest_versions(
        versions_df.join(selected_df, _VERSION_COLUMNS, "left_semi")
    )
    return latest_df.select(
        "ticket_id", *_VERSION_COLUMNS, ticket_to_json().alias("document")
    )


def refresh_slice(
    store: KeyedTable, snapshot_df: DataFrame, changes_df: DataFrame, size: int
) -> DataFrame:
    """Load the snapshot's online slice into ``store``, apply ``changes_df``, and return the actions taken."""
    base_df = versions.snapshot_to_versions(snapshot_df)
    updates_df = versions.changes_to_versions(changes_df)
    tickets_df = materialize(
        versions.get_latest_versions(base_df).select(
            "ticket_id", "created_at", *versions.PRECEDENCE_COLUMNS
        )
    )

    def write_old_slice() -> DataFrame:
        old_df = materialize(get_most_recent_rows(tickets_df, size, ["ticket_id"]))
        store.upsert(_build_documents(old_df, base_df))
        return old_df

    def compute_new_slice() -> DataFrame:
        return get_most_recent_rows(
            versions.apply_changes(tickets_df, updates_df)[1], size, ["ticket_id"]
        )

    diff_df = materialize(
        diff_slices(
            *run_concurrently(
                snapshot_df.sparkSession, write_old_slice, compute_new_slice
            )
        )
    )
    is_evicted = F.col("action") == "evict"
    store.upsert(
        _build_documents(diff_df.filter(~is_evicted), base_df.unionByName(updates_df)),
        removed=diff_df.filter(is_evicted),
    )
    return diff_df.select(
        "ticket_id",
        "action",
        F.when(F.col("from_change"), F.col("source_id")).alias("change_id"),
    )


def online_slice_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch of ticket changes to the online slice, and return the keys added, rewritten or evicted."""
    lake = Lake.over_tables(spark, data_dir)
    store = KeyedTable(spark, lake.path("store/latest_versions"), ["ticket_id"])
    snapshot_df, changes_df = read_tables(
        spark, data_dir, "ticket_rows", "ticket_changes"
    )
    return refresh_slice(store, snapshot_df, changes_df, lake.layout.online_size)

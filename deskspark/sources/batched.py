"""Parquet tables written incrementally in numbered batches.

Each batch is written to its own folder and becomes visible once Spark writes the ``_SUCCESS`` marker. A partial
write therefore leaves earlier data readable, and a streaming batch replayed after a restart overwrites its
previous attempt. A long-running job deletes only the superseded batches that it wrote itself.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from deskspark.operators.ranking import get_latest_records
from deskspark.sources import files
from deskspark.sources.tables import create_local_df


class _BatchedTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._removers: dict[int, Callable[[], object]] = {}

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        batch_ids = sorted(
            int(re.search(r"batch=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return [batch for batch in batch_ids if before is None or batch < before]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Write ``df`` as the given batch (the next one by default) and return a DataFrame that reads it back."""
        batch = self.next_batch() if batch is None else batch
        self._removers.setdefault(
            batch,
            files.create_folder_with_cleanup(self.spark, f"{self.path}/batch={batch}"),
        )
        df.write.parquet(
            f"{self.path}/batch={batch}", mode="overwrite", compression="snappy"
        )
        self.schema = df.schema
        return self.read_batches([batch])

    def expire(self, before: int) -> None:
        """Delete batches with IDs below ``before``, but only if this instance created their folders."""
        for batch in [batch for batch in self._removers if batch < before]:
            self._removers.pop(batch)()

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        if batch_ids:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(
                *(f"{self.path}/batch={batch}" for batch in batch_ids)
            )
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return create_local_df(self.spark, [], self.schema)


class AppendTable(_BatchedTable):
    """A table in which each batch appends rows."""

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_batches(self.batches(before))


class SnapshotTable(_BatchedTable):
    """A table in which each batch is a full snapshot that supersedes the previous one."""

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_batches(self.batches(before)[-1:])


class KeyedTable:
    """A merge-on-read table with upserts and deletes by non-null key. Write cost depends only on batch size.

    Change batches are compacted into a snapshot once ``compact_after`` of them have accumulated.
    Files are sorted by ``cluster_by`` to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        compact_after: int = 32,
        cluster_by: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self._compact_after = compact_after
        self._cluster_by = cluster_by
        metadata_fields = [
            StructField("_removed", BooleanType()),
            StructField("_batch", LongType()),
        ]
        stored_schema = StructType([*schema, *metadata_fields]) if schema else None
        self._changes = AppendTable(spark, f"{path}/changes", stored_schema)
        self._snapshots = SnapshotTable(spark, f"{path}/snapshots", stored_schema)

    def upsert(
        self, df: DataFrame, batch: int | None = None, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` (one row per key) and delete the keys in ``removed``. A key must not appear in both."""
        batch = self._changes.next_batch() if batch is None else batch
        changes_df = df.withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.keys, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._changes.write(
            self._clustered(
                changes_df.withColumn("_batch", F.lit(batch).cast("bigint"))
            ),
            batch,
        )
        snapshot_ids, change_ids = self._pieces(None)
        if len(change_ids) >= self._compact_after:
            self._snapshots.write(self._clustered(self._merged(None)), batch)
            # Retain the previous snapshot and later changes for in-flight readers and for a replay of this batch.
            for snapshot_id in snapshot_ids:
                self._snapshots.expire(snapshot_id)
                self._changes.expire(snapshot_id + 1)

    def exists(self) -> bool:
        return bool(self._changes.batches())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        return self._merged(before).drop("_removed", "_batch")

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._cluster_by) if self._cluster_by else df

    def _pieces(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes written after it."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        return snapshot_ids, [
            batch
            for batch in self._changes.batches(before)
            if batch > max(snapshot_ids, default=-1)
        ]

    def _merged(self, before: int | None) -> DataFrame:
        """Merge the batches. The oldest holds most rows, so it is only anti-joined; later ones are deduplicated."""
        snapshot_ids, change_ids = self._pieces(before)
        df = (
            self._snapshots.read_batches(snapshot_ids)
            if snapshot_ids
            else self._changes.read_batches(change_ids[:1])
        )
        if delta_ids := change_ids if snapshot_ids else change_ids[1:]:
            delta_df = self._changes.read_batches(delta_ids)
            unchanged_df = df.join(
                delta_df.select(*self.keys), self.keys, "left_anti"
            ).select(*df.columns)
            df = unchanged_df.unionByName(
                get_latest_records(delta_df, self.keys, ["_batch"])
            )
        return df.filter(~F.col("_removed"))

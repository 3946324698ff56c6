"""Wrapper for a streaming query, its checkpoint and a reader for its output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deskspark.sources.lake import Lake

# Number of superseded snapshots to retain for in-flight reads.
RETAINED_SNAPSHOTS = 10
# State is unbounded without watermarks, so keep it on disk in RocksDB instead of on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A checkpointed streaming job. When restarted on the same lake, it resumes without losing or duplicating rows."""

    lake: Lake
    name: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query with an optional trigger, e.g. ``processingTime="1 minute"``."""
        writer = self.writer.option(
            "checkpointLocation", self.lake.path(f"checkpoints/{self.name}")
        )
        conf = self.lake.spark.conf
        unset_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, _STATE_DEFAULTS[key])
        try:
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def cached(
    handle: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` handler to persist its micro-batch, so that multiple actions do not recompute it."""

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            handle(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return wrapper

"""Append-only audit log of the data each run loaded, validated and saved."""

import json
import logging
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.sources import files
from deskspark.sources.tables import create_local_df

logger = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    "event_time timestamp, event_type string, log_level string, correlation_id string, "
    "labels_json string, metadata_json string, payload_json string"
)


class Event(StrEnum):
    """Audit event types. Values match the help desk's existing log so old and new entries can be read together."""

    LOADED = "Load Data from S3"
    SAVED = "Save Data to S3"
    PUBLISHED = "Save Data to Redis"
    RESOLUTION_STATS = "Data Metrics (Resolution Time)"
    SATISFACTION_STATS = "Data Metrics (Satisfaction Score)"
    METRICS_SAVED = "Data Metrics Persisted"
    METRICS_READ = "Data Metrics Read"
    TIMING_CHECKED = "Data QA (Timing)"
    SCHEMA_CHECKED = "Data QA (Schema Validation)"
    MISSING_CHECKED = "Data QA (Missing Values)"
    RULES_CHECKED = "Data QA (Business Rules)"
    CLEANED = "Data QA (Cleaned Dataset)"
    REPORTED = "Data QA (Report Generated)"


class AuditLog:
    """Records a run's events under a single correlation ID.

    Events are buffered until :meth:`flush`, so a task writes one small file rather than one per event. Each
    flush writes to its own folder, which lets multiple runs append concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labels: Mapping[str, str],
        correlation_id: str | None = None,
    ):
        self.spark, self.path = spark, path
        self.correlation_id = correlation_id or f"run-{uuid.uuid4().hex}"
        self._labels = json.dumps(dict(labels))
        self._pending: list[tuple] = []

    def record(
        self,
        event: Event,
        metadata: Mapping | None = None,
        warn: bool = False,
        **payload,
    ) -> None:
        """Buffer an event, using the extra keyword arguments as its payload."""
        level = "WARNING" if warn else "INFO"
        details = (json.dumps(dict(metadata or {})), json.dumps(payload))
        self._pending.append(
            (
                datetime.now(UTC),
                event.value,
                level,
                self.correlation_id,
                self._labels,
                *details,
            )
        )
        logger.info("%s %s: %s %.500s", self.correlation_id, event, *details)

    def record_each(self, event: Event, payloads_df: DataFrame) -> None:
        """Append one event per row of ``payloads_df``, with the row's columns as its payload."""
        self._append(
            payloads_df.select(
                F.current_timestamp().alias("event_time"),
                F.lit(event.value).alias("event_type"),
                F.lit("INFO").alias("log_level"),
                F.lit(self.correlation_id).alias("correlation_id"),
                F.lit(self._labels).alias("labels_json"),
                F.lit("{}").alias("metadata_json"),
                F.to_json(F.struct(*payloads_df.columns)).alias("payload_json"),
            )
        )

    def flush(self) -> None:
        if self._pending:
            self._append(
                create_local_df(self.spark, self._pending, AUDIT_SCHEMA).coalesce(1)
            )
            self._pending = []

    def read(self) -> DataFrame:
        """Read the persisted events of all runs."""
        if not files.exists(self.spark, self.path):
            return create_local_df(self.spark, [], AUDIT_SCHEMA)
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def _append(self, events_df: DataFrame) -> None:
        events_df.write.parquet(f"{self.path}/append={uuid.uuid4()}", mode="append")

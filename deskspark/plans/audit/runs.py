"""Summaries and row count reconciliation for the maintenance runs in the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.documents import variant_get_strict, parse_json_object
from deskspark.settings import Settings
from deskspark.sources.audit import Event
from deskspark.sources.tables import read_table

# The payload key under which each layer's row count is logged.
LAYER_COUNTS = {
    "raw": "records_loaded",
    "bronze": "records_written",
    "offline": "records_written",
    "online": "records_written",
}


def _with_json_fields(events: DataFrame, json_col: str, fields_ddl: str) -> DataFrame:
    """Keep events with a correlation id and extract the given JSON fields into top-level columns."""
    # Unlike a projection, a generator stops later filters from being pushed below the parse and repeating it.
    parsed_fields = F.inline(F.array(parse_json_object(F.col(json_col), fields_ddl)))
    return events.filter(F.col("correlation_id").isNotNull()).select("*", parsed_fields)


def summarize_runs(events: DataFrame) -> DataFrame:
    """Return the event counts, time span and last event of each run. Duplicate log entries count once."""
    # Payloads can be very large, so deduplicate on a hash to avoid shuffling them.
    details_hash = F.sha2(
        F.to_json(F.array("labels_json", "metadata_json", "payload_json")), 256
    )
    events_with_env = _with_json_fields(events, "labels_json", "env: variant")
    log_entries = events_with_env.select(
        "correlation_id",
        "event_time",
        "event_type",
        "log_level",
        variant_get_strict("env", "string").alias("environment"),
        F.unhex(details_hash).alias("details"),
    )
    last_event = F.min_by(
        "event_type", F.struct(-F.unix_micros("event_time"), "event_type")
    )
    return (
        log_entries.distinct()
        .groupBy("correlation_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("log_level") == "WARNING").alias("warning_count"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            last_event.alias("last_event_type"),
            F.bool_or(F.col("event_type") == Event.METRICS_SAVED.value).alias(
                "completed"
            ),
            F.min("environment").alias("environment"),
        )
    )


def audit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the audit log per run, showing which runs stopped early and at which event."""
    return summarize_runs(read_table(spark, data_dir, "audit_events"))


def reconcile_counts(events: DataFrame, online_size: int) -> DataFrame:
    """Return each run's latest reported row count per layer and its reconciliation status."""
    fields_ddl = "entity_key: string, records_loaded: variant, records_written: variant"
    payloads = _with_json_fields(events, "payload_json", fields_ddl)
    layer_events = payloads.withColumn(
        "layer", F.regexp_extract("entity_key", "^([a-z]+)/", 1)
    )
    row_count = F.coalesce(
        *(
            F.when(F.col("layer") == layer, F.col(key))
            for layer, key in LAYER_COUNTS.items()
        )
    )
    counts_df = layer_events.withColumn(
        "rows", variant_get_strict(row_count, "bigint")
    ).filter(F.col("rows").isNotNull())
    latest_counts = (
        F.max(F.when(F.col("layer") == layer, F.struct("event_time", "rows")))[
            "rows"
        ].alias(f"{layer}_rows")
        for layer in LAYER_COUNTS
    )
    raw, bronze, offline, online = (F.col(f"{layer}_rows") for layer in LAYER_COUNTS)
    status = (
        F.when(
            raw.isNull() | bronze.isNull() | offline.isNull() | online.isNull(),
            "incomplete",
        )
        .when(
            (raw == bronze)
            & (bronze == offline)
            & (online <= offline)
            & (online <= online_size),
            "balanced",
        )
        .otherwise("mismatch")
    )
    return (
        counts_df.groupBy("correlation_id")
        .agg(*latest_counts)
        .withColumn("status", status)
    )


def audit_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the audit log to check that no run lost or gained rows between the raw and online layers."""
    return reconcile_counts(
        read_table(spark, data_dir, "audit_events"),
        Settings.from_env().data.online_size,
    )

"""Streaming ingestion jobs that load raw exports into bronze and run changes through the quality gate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskspark.operators.staging import materialize
from deskspark.operators.versions import deduplicate_changes
from deskspark.plans.quality.checks import FLAGS, is_flagged, with_flags
from deskspark.schema import TICKET_DDL
from deskspark.sources import exports
from deskspark.sources.batched import AppendTable
from deskspark.sources.files import scratch_scope
from deskspark.sources.lake import Lake
from deskspark.sources.tables import stream_table
from deskspark.streaming.job import StreamJob, cached


def export_ingest_job(lake: Lake, files: DataFrame) -> StreamJob:
    """Append the records of each landed JSON file to bronze exactly once, and quarantine unreadable files."""
    schema = StructType.fromDDL(
        f"file_id bigint, landed_at timestamp, record_no bigint, {TICKET_DDL}"
    )
    bronze_table = AppendTable(lake.spark, lake.path("bronze/streamed"), schema)
    quarantine_table = AppendTable(lake.spark, lake.path("quarantine/streamed_files"))

    @scratch_scope()
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize(exports.parse_files(batch_df, all_json=True))
        bronze_table.write(
            parsed.dropna(subset="record_no").select(*schema.names), batch_id
        )
        quarantine_table.write(
            parsed.filter("NOT readable").select(*exports.EXPORT_COLUMNS), batch_id
        )

    json_files = exports.filter_by_format(files, "json")
    return StreamJob(
        lake,
        "export_ingest",
        json_files.writeStream.foreachBatch(ingest_batch),
        bronze_table.read,
    )


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw JSON exports as a stream and return the bronze records."""
    job = export_ingest_job(
        Lake.over_tables(spark, data_dir), stream_table(spark, data_dir, "export_files")
    )
    return job.catch_up().select(
        "file_id",
        "record_no",
        "landed_at",
        "ticket_id",
        "created_at",
        "product_version",
        "satisfaction_score",
    )


def quality_gate_job(lake: Lake, changes: DataFrame) -> StreamJob:
    """Deduplicate changes, append valid ones to the cleaned table and quarantine the rest with their quality flags."""
    checked = with_flags(deduplicate_changes(changes))
    cleaned_table = AppendTable(
        lake.spark, lake.path("cleaned/changes"), changes.schema
    )
    quarantine_table = AppendTable(
        lake.spark, lake.path("quarantine/changes"), checked.schema
    )

    @cached
    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_table.write(
            batch_df.filter(~is_flagged()).drop(*FLAGS.values()), batch_id
        )
        quarantine_table.write(batch_df.filter(is_flagged()), batch_id)

    def read_routed_changes() -> DataFrame:
        valid_df = cleaned_table.read().withColumns(
            {**dict.fromkeys(FLAGS.values(), F.lit(False)), "route": F.lit("clean")}
        )
        return valid_df.unionByName(
            quarantine_table.read().withColumn("route", F.lit("quarantine"))
        )

    return StreamJob(
        lake,
        "quality_gate",
        checked.writeStream.foreachBatch(route_batch),
        read_routed_changes,
    )


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ticket changes through the quality gate and return each change's quality flags and route."""
    job = quality_gate_job(
        Lake.over_tables(spark, data_dir),
        stream_table(spark, data_dir, "ticket_changes"),
    )
    return job.catch_up().select(
        "change_id", "invalid_schema", "invalid_timing", "missing_row", "route"
    )

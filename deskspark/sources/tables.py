"""Readers for the input tables, each stored as one Parquet file or folder in the data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskspark.schema import TICKET_DDL
from deskspark.sources import files

# Declared schemas of the tables that can be read as streams.
STREAM_SCHEMAS = {
    "ticket_rows": f"row_no bigint, {TICKET_DDL}",
    "ticket_changes": f"change_id bigint, received_at timestamp, {TICKET_DDL}",
    "export_files": "file_id bigint, file_path string, landed_at timestamp, body string",
    "predictions": (
        "prediction_id bigint, run_id bigint, ticket_id string, predicted_at timestamp, "
        "true_label string, predicted_label string, confidence double"
    ),
    "agent_feedback": (
        "feedback_id bigint, ticket_id string, agent_id string, given_at timestamp, "
        "target_field string, label string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = 64 << 30,
) -> DataFrame:
    """Stream a table's existing and newly added files. Any backlog is processed in bounded micro-batches."""
    limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", bytes_per_batch)
    )
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).option(*limit)
    path = table_path(data_dir, name)
    # The streaming file source only accepts directories and globs, so pass a single file as a glob.
    return reader.parquet(
        table_path(data_dir, f"{{{name}}}") if files.is_file(spark, path) else path
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which has a known size and needs no tasks to read."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

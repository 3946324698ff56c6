"""Access to a help desk's data lake layers, with every load and save recorded in the audit log."""

import json
from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskspark.settings import Settings
from deskspark.sources import files
from deskspark.sources.audit import AuditLog, Event
from deskspark.sources.batched import SnapshotTable
from deskspark.sources.loader import load_cases
from deskspark.sources.tables import create_local_df, table_path


class Lake:
    """Reads and writes data lake layers for a single run. As a context manager, it flushes the audit log on exit."""

    def __init__(
        self, spark: SparkSession, settings: Settings, correlation_id: str | None = None
    ):
        self.spark = spark
        self.settings = settings
        self.layout = settings.data
        self.root = self.layout.root or files.make_unique_path(spark, "run")
        labels = {"env": self.layout.environment}
        self.audit = AuditLog(
            spark, self.path(self.layout.audit_log), labels, correlation_id
        )
        self.row_counts: dict[str, int] = {}
        self._read_only: set[str] = set()

    @classmethod
    def over_tables(cls, spark: SparkSession, data_dir: str, **layers: str) -> Self:
        """Create a lake from environment settings, mapping the given layers to read-only tables in ``data_dir``."""
        paths = {
            layer: files.qualify_path(spark, table_path(data_dir, name))
            for layer, name in layers.items()
        }
        lake = cls(spark, Settings.from_env().with_data(**paths))
        lake._read_only.update(paths.values())
        return lake

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.audit.flush()

    def path(self, key: str) -> str:
        return files.resolve_path(self.root, key)

    def read(self, key: str) -> DataFrame:
        """Read the cases in a layer. Raise ``FileNotFoundError`` if its write was never committed."""
        path = self.path(key)
        if key == self.layout.merged:
            return SnapshotTable(self.spark, path).read()
        if files.has_uncommitted_write(self.spark, path):
            raise FileNotFoundError(
                f"{path} is only half-written; run the step that writes it again"
            )
        return load_cases(self.spark, path).cases

    def load(self, key: str, task: str) -> DataFrame:
        """Call :meth:`read` and record an audit event. Parquet row counts come from the file footers."""
        df = self.read(key)
        if key not in self.row_counts:
            self.row_counts[key] = df.count()
        self.note_load(key, task, self.row_counts[key])
        return df

    def note_load(self, key: str, task: str, row_count: int) -> None:
        self.audit.record(
            Event.LOADED, feature_group=task, entity_key=key, records_loaded=row_count
        )

    def save(
        self, df: DataFrame, key: str, task: str, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df``, counting rows during the write, and return a DataFrame that reads it back."""
        if key in self._read_only:
            raise PermissionError(f"{key} is an input table and is never overwritten")
        observation, path = Observation(), self.path(key)
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        if key == self.layout.merged:
            saved_df = SnapshotTable(self.spark, path).write(observed_df)
        else:
            observed_df.write.parquet(
                path, mode="overwrite", compression="snappy", partitionBy=partition_by
            )
            saved_df = self.spark.read.schema(df.schema).parquet(path)
        self.row_counts[key] = observation.get["rows"]
        self.audit.record(
            Event.SAVED,
            feature_group=task,
            entity_key=key,
            records_written=self.row_counts[key],
        )
        return saved_df


def write_document(spark: SparkSession, document: Mapping, path: str) -> None:
    """Overwrite the folder at ``path`` with a single JSON document."""
    document_df = create_local_df(spark, [(json.dumps(document),)], "value string")
    document_df.coalesce(1).write.mode("overwrite").text(path)


def read_document(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by :func:`write_document`."""
    return json.loads(spark.read.text(path).first().value)

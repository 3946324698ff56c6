"""Tests for batched tables and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from deskspark.operators.staging import materialize
from deskspark.sources import files
from deskspark.sources.batched import AppendTable, KeyedTable, SnapshotTable
from deskspark.sources.tables import create_local_df
from tests.support import column


def pairs(spark, **values):
    return create_local_df(spark, values.items(), "key string, value int")


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.write(pairs(spark, a=batch_id), batch_id)
    assert column(AppendTable(spark, str(tmp_path)).read(), "value") == [0, 1]


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(pairs(spark, a=1))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(2).select(F.raise_error("stopped").cast("string").alias("key"))
        )
    assert dict(table.read().collect()) == {"a": 1}
    table.write(pairs(spark, b=2))
    assert dict(table.read().collect()) == {"b": 2}


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upsert_updates_deletes_and_reinserts_keys(spark, tmp_path, compact_after):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["key"], compact_after=compact_after)

    open_table().upsert(pairs(spark, a=1, b=1, c=1))
    open_table().upsert(pairs(spark, a=None), removed=pairs(spark, b=0, c=0))
    open_table().upsert(pairs(spark, c=3))
    assert dict(open_table().read().collect()) == {"a": None, "c": 3}
    assert dict(open_table().read(before=1).collect()) == {"a": 1, "b": 1, "c": 1}


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with files.scratch_scope():
        inner_file = get_first_input_file(materialize(spark.range(3)))
        assert inner_file.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert outer_file.is_relative_to(urlparse(checkpoint_dir).path)
    assert outer_file.exists() and not inner_file.exists()


def test_table_instance_expires_only_its_own_superseded_batches(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(pairs(spark, a=0, b=0))
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    for value in range(1, 6):
        table.upsert(pairs(spark, a=value))
    remaining_batches = sorted(
        str(batch_dir.relative_to(tmp_path)) for batch_dir in tmp_path.glob("*/batch=*")
    )
    assert remaining_batches == [
        *(f"changes/batch={n}" for n in (0, 4, 5)),
        *(f"snapshots/batch={n}" for n in (3, 5)),
    ]
    assert dict(table.read(before=5).collect()) == {"a": 4, "b": 0}

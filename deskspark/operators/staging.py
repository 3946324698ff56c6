"""Helpers for materializing, broadcasting and repartitioning intermediate results."""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from deskspark.sources import files

_staging_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer the actual
    size of the result: in a join, it is broadcast only if it is below the session's threshold, and otherwise
    uses a shuffle join, where adaptive query execution splits skewed partitions.
    """
    spark = rows.sparkSession
    staging_dir = files.scratch_folder(spark)
    rows.write.parquet(f"{staging_dir}/rows")
    staged_df = spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows")
    _staging_paths[staged_df] = staging_dir
    return staged_df


def drop_materialized(*staged_dfs: DataFrame) -> None:
    """Free the scratch space used by results of :func:`materialize`. They must not be read afterwards."""
    for df in staged_dfs:
        files.release_scratch(_staging_paths.pop(df))


def materialize_with(rows: DataFrame, *totals: Column) -> tuple:
    """Return the result of :func:`materialize`, followed by the ``totals`` aggregates observed during the write."""
    observation = Observation()
    staged_df = materialize(
        rows.observe(
            observation,
            *(total.alias(str(index)) for index, total in enumerate(totals)),
        )
    )
    return staged_df, *(observation.get[str(index)] for index in range(len(totals)))


def broadcast_if_small(rows: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    staged_df, row_count = materialize_with(rows, F.count("*"))
    return F.broadcast(staged_df) if row_count <= max_rows else staged_df


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few input splits across all cores, before expensive per-row work.

    A large table already has more splits than the cluster has cores, and is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() * 2 > parallelism:
        return rows
    return rows.repartition(parallelism)


def repartition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the configured number of shuffle partitions, before a step that multiplies rows.

    Adaptive query execution sizes partitions by bytes, and would coalesce a small input into a single task.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )

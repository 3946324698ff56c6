"""Shards from a consistent-hash ring with virtual nodes and bounded loads, in DataFrame functions only.

A row belongs to the first virtual node at or after its key's hash. A shard admits arrivals in the order of a second
hash until it is full, and the others go on clockwise to the next shard that has room. Balance is thus guaranteed,
while a change in the rows or in the number of shards moves only a small share of the rows.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskspark.functions.literals import literal_array
from deskspark.operators.staging import drop_materialized, materialize, materialize_with

MAX_RING_NODES = 1 << 20
_FIRST_POSITION = -(1 << 63)
_LAST_POSITION = (1 << 63) - 1
_ROWS_PER_SORT = 100_000
_MIN_TASK_ROWS = 10_000


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    id_col: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within that shard.

    With no ``slack``, shard sizes differ by at most one row. Otherwise a shard may exceed the mean by that fraction,
    and fewer rows are reassigned. ``key`` determines a row's ring position and ``id_col`` its priority within a
    shard, so a hot key that exceeds one shard's capacity overflows into the following shards.

    Null is a valid key, duplicate rows each get their own slot, and empty input produces empty output. Existing
    ``shard`` or ``slot`` columns are replaced.
    """
    if (
        n_shards < 1
        or virtual_nodes < 1
        or n_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"The ring needs 1 to {MAX_RING_NODES} virtual nodes in all, and a slack of at least 0"
        )
    row_struct = F.struct(
        *(F.col(f"`{name}`") for name in df.drop("shard", "slot").columns)
    ).alias("row")
    hashed = df.select(
        row_struct,
        F.xxhash64(key).alias("position"),
        F.xxhash64(F.lit("turn"), id_col).alias("turn"),
    )
    materialized, n_rows = materialize_with(hashed, F.count("*"))

    capacities = compute_shard_capacities(n_rows, n_shards, slack)
    loads = [0] * n_shards
    unassigned, assigned = materialized, None
    # Any pass with overflow fills at least one shard, so the loop runs at most n_shards times.
    while assigned is None or sum(loads) < n_rows:
        available_shards = [
            shard for shard in range(n_shards) if loads[shard] < capacities[shard]
        ]
        ranked = _with_shard_position(
            _assign_ring_shard(unassigned, available_shards, virtual_nodes),
            n_rows - sum(loads),
        )
        ranked = ranked.coalesce((n_rows - sum(loads)) // _MIN_TASK_ROWS + 1)
        candidates = materialize(
            ranked.withColumn(
                "slot", F.col("place") + literal_array(loads, "bigint")[F.col("shard")]
            )
        )
        within_capacity = (
            F.col("slot") < literal_array(capacities, "bigint")[F.col("shard")]
        )
        assigned = (
            candidates.filter(within_capacity)
            if assigned is None
            else assigned.union(candidates.filter(within_capacity))
        )
        unassigned = candidates.filter(~within_capacity).select(*hashed.columns)
        for shard, n_candidates in candidates.groupBy("shard").count().collect():
            loads[shard] = min(loads[shard] + n_candidates, capacities[shard])
    drop_materialized(materialized)
    return assigned.select("row.*", "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output as Parquet to a new directory, partitioned by shard and sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def compute_shard_capacities(
    n_rows: int, n_shards: int, slack: float = 0.0
) -> list[int]:
    """Return the maximum row count of each shard, given ``n_rows`` rows in total."""
    base_capacity, remainder = divmod(n_rows + math.ceil(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def _assign_ring_shard(
    df: DataFrame, shard_ids: list[int], virtual_nodes: int
) -> DataFrame:
    """Add the ``shard`` that owns each ring position. Bucketing the ring turns the range lookup into an equi-join."""
    shift = 64 - max((len(shard_ids) * virtual_nodes).bit_length(), 1)
    buckets = F.explode(
        F.sequence(F.shiftright("first", shift), F.shiftright("last", shift))
    )
    ring_ranges = F.broadcast(
        _build_ring_ranges(df.sparkSession, shard_ids, virtual_nodes).withColumn(
            "cell", buckets
        )
    )
    join_condition = (F.shiftright("position", shift) == F.col("cell")) & F.expr(
        "position BETWEEN first AND last"
    )
    return df.join(ring_ranges, join_condition).select(*df.columns, "shard")


def _build_ring_ranges(
    spark: SparkSession, shard_ids: list[int], virtual_nodes: int
) -> DataFrame:
    """The stretches from ``first`` to ``last`` into which the virtual nodes of some shards cut the ring."""
    nodes = spark.range(virtual_nodes, numPartitions=1).withColumn(
        "shard", F.explode(literal_array(shard_ids, "int"))
    )
    node_positions = nodes.select("shard", F.xxhash64("shard", "id").alias("last"))
    wraparound = node_positions.select(F.min_by("shard", "last"), F.lit(_LAST_POSITION))
    previous_end = F.lag("last").over(Window.orderBy("last", "shard"))
    return node_positions.union(wraparound).withColumn(
        "first", F.coalesce(previous_end + 1, F.lit(_FIRST_POSITION))
    )


def _with_shard_position(df: DataFrame, n_rows: int) -> DataFrame:
    """Add ``place``, each row's zero-based rank in its shard, by ranking within small buckets and adding offsets."""
    bucket_bits = max((n_rows // _ROWS_PER_SORT).bit_length(), 6)
    bucketed = df.withColumn("stretch", F.shiftright("turn", 64 - bucket_bits))
    n_preceding = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stretch")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy("shard", "stretch")
        .count()
        .select("shard", "stretch", n_preceding.alias("ahead"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("shard", "stretch").orderBy("turn", "position")
        )
        - 1
    )
    return bucketed.join(offsets, ["shard", "stretch"]).select(
        *df.columns, (F.col("ahead") + local_rank).alias("place")
    )

"""Ranks, running totals and top-k rows per group, computed without shuffling a whole group to one task."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskspark.functions.literals import literal_array
from deskspark.operators.staging import materialize
from deskspark.sources.tables import create_local_df

# monotonically_increasing_id stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def top_k(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to 1,000, Spark applies the limit both before and after the shuffle, so even a heavily
    skewed group shuffles only ``k`` rows from each task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= k)


def top_k_by_score(
    df: DataFrame,
    key: str,
    score_col: str,
    tiebreaker: str,
    k: int,
    rank_col: str = "result_rank",
    decimals: int = 6,
) -> DataFrame:
    """Apply :func:`top_k` by descending score, rounded so that floating-point error does not affect the order."""
    return top_k(
        df,
        [key],
        [F.floor(F.col(score_col) * 10**decimals + 0.5).desc(), tiebreaker],
        k,
        rank_col,
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group, treating null as lowest."""
    return top_k(
        df, keys, [F.desc_nulls_last(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add each row's zero-based rank by ``order_by``, and the ``group_size`` of the group it is ranked in.

    If given, ``within`` must be a non-null, low-cardinality column, and ranks restart for each of its values.
    Rows are range-partitioned and sorted, so a large group spans several partitions; only per-partition counts
    and offsets are collected.
    """
    group_key = F.col(within) if within else F.lit(0)
    partitioned_df = df.withColumn("_group", group_key).repartitionByRange(
        "_group", *order_by
    )
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions("_group", *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                rank_col: F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
            }
        )
    )
    stats_df = indexed_df.groupBy("_group", "_range").agg(
        F.min(rank_col).alias("_shift"), F.count("*").alias("group_size")
    )
    group_sizes: dict = {}
    offsets = []
    for group, partition_id, first_index, row_count in sorted(stats_df.collect()):
        offsets.append((group, partition_id, group_sizes.get(group, 0) - first_index))
        group_sizes[group] = group_sizes.get(group, 0) + row_count
    offsets_df = create_local_df(
        df.sparkSession,
        [(*row, group_sizes[row[0]]) for row in offsets],
        stats_df.schema,
    )
    ranked_df = indexed_df.join(F.broadcast(offsets_df), ["_group", "_range"])
    return ranked_df.select(
        *df.columns, (F.col(rank_col) + F.col("_shift")).alias(rank_col), "group_size"
    )


def compute_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    count_cols: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols`` and the inclusive running totals of ``count_cols``, which must be non-negative.

    Cumulative sums are computed within each range partition, then offset by the totals of the preceding ones.
    ``order_by`` should be unique per row, so that partitions stay balanced even if its leading columns are skewed.
    """

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carry = dict.fromkeys(count_cols, 0)
        for batch in batches:
            for name in count_cols:
                totals = pc.cumulative_sum(batch[name], start=carry[name])
                batch, carry[name] = (
                    batch.set_column(batch.schema.get_field_index(name), name, totals),
                    totals[-1],
                )
            yield batch

    cast_df = df.withColumns({name: F.col(name).cast("bigint") for name in count_cols})
    sorted_df = (
        cast_df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(*keep_cols, *count_cols)
    )
    partial_sums = materialize(
        sorted_df.mapInArrow(accumulate_partition, sorted_df.schema).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_totals = {
        row[0]: row[1:]
        for row in partial_sums.groupBy("_range").max(*count_cols).collect()
    }

    def get_partition_offset(index: int) -> Column:
        totals = (
            partition_totals[n][index] if n in partition_totals else 0
            for n in range(max(partition_totals, default=0))
        )
        return F.get(literal_array(accumulate(totals, initial=0), "bigint"), "_range")

    running_totals = {
        name: F.col(name) + get_partition_offset(index)
        for index, name in enumerate(count_cols)
    }
    return partial_sums.withColumns(running_totals).drop("_range")

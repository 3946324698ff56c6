"""Deterministic sampling and fold assignment, independent of storage layout and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.operators.ranking import with_rank


def uniform_sample(
    df: DataFrame, size: int, seed: int, key: str = "row_no"
) -> DataFrame:
    """Sample exactly ``size`` rows (all if fewer) without replacement by taking the lowest key hashes.

    The sample depends only on the keys and the seed. A hash threshold first filters the table down to
    slightly more than the sample size, which keeps the final sort small.
    """
    key_hash = F.xxhash64(key, F.lit(seed))
    total_count = df.count()
    expected_count = 1.2 * size + 100
    while expected_count < total_count:
        candidates = df.filter(
            key_hash < int((expected_count / total_count - 0.5) * 2**64)
        )
        if candidates.count() >= size:
            return candidates.orderBy(key_hash, key).limit(size)
        expected_count *= 2
    return df.orderBy(key_hash, key).limit(size)


def with_folds(
    df: DataFrame, label_col: str, order_by: Sequence[Column | str], num_folds: int
) -> DataFrame:
    """Split each class, sorted by ``order_by``, into ``num_folds`` contiguous folds whose sizes differ by at most one."""
    ranked_df = with_rank(df, order_by, "class_rank", within=label_col)
    return ranked_df.withColumn(
        "fold", F.expr(f"int({num_folds} * class_rank div group_size)")
    ).drop("group_size")

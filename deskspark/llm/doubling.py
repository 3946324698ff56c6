"""Distributed prefix doubling: rank runs of symbols so that two runs share a rank if and only if they are equal.

Symbols are first ranked by sorting. Each iteration pairs a position's rank with the rank one span ahead, then sorts
the pairs to rank spans of twice the length. A position leaves the active set once its rank is unique, or once two
overlapping spans cover its requested run.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.operators.staging import drop_materialized, materialize, materialize_with
from deskspark.session import ship_package

RUN_KEY_COLUMNS = ("size", "left", "right")


def rank_repeated_runs(symbols_df: DataFrame) -> DataFrame:
    """Return the ``sequence`` and ``place`` of each repeated run, with a ``rank`` shared by identical runs.

    ``symbols_df`` has one row per ``sequence`` and ``place``, with the ``symbol``, the ``size`` of the run to rank
    from that position (0 for none), the ``longest`` requested run in the sequence, and the sequence's number of
    ``copies``. A task holds a whole sequence in memory, so long sequences should be split first.
    """
    ship_package(symbols_df.sparkSession)
    positions_df = symbols_df
    key_cols = ["symbol"]
    span = 1
    pair_dfs = []
    while True:
        ranks_df = _rank_duplicate_keys(positions_df, *key_cols)
        ranked_df = positions_df.join(ranks_df, key_cols).drop(*key_cols)
        pairs_df, n_active = materialize_with(
            _pair_ranks(ranked_df, span), F.count_if(~F.col("closes"))
        )
        drop_materialized(ranks_df)
        pair_dfs.append(pairs_df)
        if not n_active:
            break
        positions_df = pairs_df.filter("NOT closes").drop("closes")
        key_cols = ["left", "right"]
        span = 2 * span
    runs_df = (
        reduce(DataFrame.union, pair_dfs)
        .filter("closes")
        .select("sequence", "place", "copies", *RUN_KEY_COLUMNS)
    )
    ranks_df = _rank_duplicate_keys(runs_df, *RUN_KEY_COLUMNS)
    ranked_runs_df = materialize(
        runs_df.join(ranks_df, list(RUN_KEY_COLUMNS)).drop(*RUN_KEY_COLUMNS)
    )
    drop_materialized(ranks_df, *pair_dfs)
    return ranked_runs_df


def _rank_duplicate_keys(positions_df: DataFrame, *key_cols: str) -> DataFrame:
    """Assign a ``rank``, in sort order, to each key that occurs more than once.

    Keys are aggregated before sorting to avoid skew: even a hot key is sorted as a single row.
    """
    keys_df = (
        positions_df.groupBy(*key_cols)
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
        .select(*key_cols)
    )
    return materialize(
        keys_df.orderBy(*key_cols).withColumn("rank", F.monotonically_increasing_id())
    )


def _pair_ranks(ranked_df: DataFrame, span: int) -> DataFrame:
    """Pair each rank (``left``) with the rank ``span`` positions ahead (``right``).

    If two spans cover the requested run, also emit a pair with the rank of its final span, flagged by ``closes``.
    """

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_sequence(batches):
            seq_ids, size, max_size = (
                batch[name].to_numpy() for name in ("sequence", "size", "longest")
            )
            positions = (
                np.cumsum(np.diff(seq_ids, prepend=seq_ids[0]) != 0) << 32
            ) + batch["place"].to_numpy()
            for is_final, mask, offset in (
                (False, max_size >= 2 * span, span),
                (True, size // span == 1, size - span),
            ):
                right_idx = np.minimum(
                    positions.searchsorted(positions + offset), len(positions) - 1
                )
                paired = batch.append_column("right", batch["left"].take(right_idx))
                flagged = paired.append_column(
                    "closes", pa.repeat(is_final, len(batch))
                )
                yield flagged.filter(
                    mask & (positions[right_idx] == positions + offset)
                )

    sorted_df = (
        ranked_df.withColumnRenamed("rank", "left")
        .repartition("sequence")
        .sortWithinPartitions("sequence", "place")
    )
    return sorted_df.mapInArrow(
        emit_pairs,
        sorted_df.withColumns({"right": F.col("left"), "closes": F.lit(True)}).schema,
    )


def _rebatch_by_sequence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``sequence`` so that no sequence is split across batches."""
    remainder = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*remainder, batch])
        seq_ids = combined["sequence"].to_numpy()
        if last_seq_start := seq_ids.searchsorted(seq_ids[-1]):
            yield combined.slice(0, last_seq_start)
        remainder = [combined.slice(last_seq_start)]
    yield from remainder

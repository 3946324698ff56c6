"""Exact chronological cutoffs, computed without sorting or shuffling the full table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskspark.functions.times import utc_day
from deskspark.schema import require_columns
from deskspark.settings import require_positive_int

_MAX_RANGES = 2000


class Timeline:
    """A table's rows ordered by timestamp (nulls last), then by non-null tiebreakers that make the order unique.

    :meth:`first` turns "the first k rows" into a simple predicate that can be pushed down to Parquet scans. To find
    the k-th key, it counts rows per day, splits the day containing that key into ranges and counts again,
    repeating until at most ``sort_limit`` keys are left to sort. Only key columns are read.
    """

    def __init__(
        self,
        df: DataFrame,
        time_col: str,
        tiebreakers: Sequence[str],
        newest_first: bool = False,
        sort_limit: int = 100_000,
    ):
        require_columns(df, [time_col, *tiebreakers])
        self._keys = df.select(time_col, *tiebreakers)
        self._time = F.col(time_col)
        self._ties = tuple(tiebreakers)
        self._sort_limit = sort_limit
        self._sign = -1 if newest_first else 1
        signed_micros = F.unix_micros(time_col) * self._sign
        self._key = F.struct(
            self._time.isNull(), F.coalesce(signed_micros, F.lit(0)), *tiebreakers
        )
        daily_stats = (
            self._keys.groupBy(utc_day(time_col).alias("day"))
            .agg(F.max(signed_micros), F.count("*"))
            .drop("day")
        )
        self._days = sorted(
            ((max_micros is None, max_micros or 0), count)
            for max_micros, count in daily_stats.collect()
        )
        self.size = sum(count for _, count in self._days)

    def first(self, count: int) -> Column:
        """Return a predicate that is true for exactly the first ``count`` rows and false for the rest."""
        if count <= 0 or count >= self.size:
            return F.lit(count > 0)
        return self._up_to(self._key_at(count - 1))

    def _key_at(self, offset: int) -> tuple:
        keys = self._keys
        ranges = self._days
        prev_size = math.inf
        while True:
            index = 0
            while offset >= ranges[index][1]:
                offset -= ranges[index][1]
                index += 1
            last_key, range_size = ranges[index]
            keys = keys.filter(self._up_to(last_key))
            if index:
                keys = keys.filter(~self._up_to(ranges[index - 1][0]))
            if range_size <= self._sort_limit or range_size == prev_size:
                return tuple(
                    keys.select(self._key.alias("key"))
                    .orderBy("key")
                    .offset(offset)
                    .first()
                    .key
                )
            ranges = self._ranges(keys, range_size)
            prev_size = range_size

    def _ranges(self, keys: DataFrame, row_count: int) -> list[tuple[tuple, int]]:
        """Range-partition ``keys`` and return the last key and row count of each partition, in order."""
        num_ranges = min(math.ceil(2 * row_count / self._sort_limit), _MAX_RANGES)
        partitioned_df = keys.repartitionByRange(num_ranges, self._key).withColumn(
            "_range", F.spark_partition_id()
        )
        ranges = (
            partitioned_df.groupBy("_range")
            .agg(F.max(self._key), F.count("*"))
            .collect()
        )
        return sorted((tuple(last_key), count) for _, last_key, count in ranges)

    def _up_to(self, key: tuple) -> Column:
        """Return a predicate for rows that sort at or before ``key``, which may omit the tiebreaker values."""
        is_null_time, signed_micros, *tiebreaker_values = key
        tie_condition = F.lit(True)
        for name, value in reversed(list(zip(self._ties, tiebreaker_values))):
            tie_condition = (F.col(name) < value) | (
                (F.col(name) == value) & tie_condition
            )
        if is_null_time:
            return self._time.isNotNull() | tie_condition
        cutoff = F.timestamp_micros(F.lit(signed_micros * self._sign))
        precedes_cutoff = self._time < cutoff if self._sign > 0 else self._time > cutoff
        return self._time.isNotNull() & (
            precedes_cutoff | ((self._time == cutoff) & tie_condition)
        )


def get_most_recent_rows(
    df: DataFrame,
    size: int,
    tiebreakers: Sequence[str],
    time_col: str = "created_at",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Return the ``size`` rows with the latest non-null timestamps, breaking ties by ascending ``tiebreakers``.

    A sort with a limit would send ``size`` full rows from every partition to a single task. Instead, the cutoff is
    computed from the key columns alone, and the wide rows are only filtered. If Spark cannot prune the scan to
    those columns, pass a materialized copy of them as ``keys``.
    """
    require_positive_int("The slice size", size)
    require_columns(df, [time_col])
    timeline = Timeline(
        df if keys is None else keys, time_col, tiebreakers, newest_first=True
    )
    return df.filter(F.col(time_col).isNotNull() & timeline.first(size))


def with_online_rank(
    df: DataFrame, size: int, tiebreakers: Sequence[str], time_col: str = "created_at"
) -> DataFrame:
    """Add a one-based ``online_rank``, newest first, to the output of :func:`get_most_recent_rows`."""
    order_by = [F.desc(time_col), *tiebreakers]
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return (
        df.orderBy(*order_by).limit(size).select(rank.alias("online_rank"), *df.columns)
    )

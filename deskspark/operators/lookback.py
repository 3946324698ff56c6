"""Counts of preceding rows in each row's group, computed without a self-join or a per-group window."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.operators.ranking import compute_running_totals

_MIN_TIME_SENTINEL = -(1 << 63)


@dataclass(frozen=True)
class LookbackWindow:
    """A window over earlier rows with the same ``group`` values, going back ``micros`` (unbounded if None)."""

    group: Sequence[str]
    micros: int | None = None


def count_preceding_rows(
    df: DataFrame, key: str, time_col: str, lookbacks: Mapping[str, LookbackWindow]
) -> DataFrame:
    """Return each unique ``key`` with its ``time_col`` and a count of strictly earlier rows for each lookback.

    A count is null if any of its group columns is null. Each row emits a marker at its own timestamp and another at
    the start of its window. With markers sorted by group and time, the count is the difference between the running
    row totals at those two markers. The sort is range-partitioned, so a large group is spread across many tasks.
    """

    def build_markers_sql(index: int, lookback: LookbackWindow) -> str:
        end = f"unix_micros({time_col})"
        start = (
            f"{end} - {lookback.micros}"
            if lookback.micros is not None
            else f"{_MIN_TIME_SENTINEL}L"
        )
        group_not_null = " AND ".join(f"{name} IS NOT NULL" for name in lookback.group)
        markers = (
            (start, f"if({group_not_null}, -1Y, NULL)", 0),
            (end, f"if({group_not_null}, 1Y, NULL)", 0),
            (end, "CAST(NULL AS tinyint)", 1),
        )
        return ", ".join(
            f"{index}Y, _group_{index}, {ts}, {sign}, {increment}"
            for ts, sign, increment in markers
        )

    # Prefix group keys with a hash so they differ in their first bytes, which speeds up sort comparisons.
    group_exprs = (
        f"to_json(array('{i}', {', '.join(lookback.group)}))"
        for i, lookback in enumerate(lookbacks.values())
    )
    keyed_df = df.selectExpr(
        "*",
        *(
            f"hex(hash({expr})) || {expr} AS _group_{i}"
            for i, expr in enumerate(group_exprs)
        ),
    )
    stack_args = ", ".join(
        build_markers_sql(i, lookback) for i, lookback in enumerate(lookbacks.values())
    )
    markers_df = keyed_df.selectExpr(
        key,
        f"stack({3 * len(lookbacks)}, {stack_args}) AS (lookback, grouped, at, sign, seen)",
    )
    # Window boundary markers sort before counted rows, so rows with equal timestamps do not count each other.
    flagged_df = markers_df.withColumn("counts", F.col("seen") == 1)
    totals_df = compute_running_totals(
        flagged_df,
        ["grouped", "at", "counts", key],
        ["seen"],
        [key, "lookback", "at", "sign"],
    )
    return totals_df.groupBy(key).agg(
        F.timestamp_micros(F.max("at")).alias(time_col),
        *(
            F.expr(f"sum(sign * seen) FILTER (WHERE lookback = {i}) AS {name}")
            for i, name in enumerate(lookbacks)
        ),
    )

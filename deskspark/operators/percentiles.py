"""Exact, linearly interpolated percentiles for groups of any size.

Spark's built-in ``percentile`` holds every distinct value of a group in one task's memory. Instead, the first pass
here builds a histogram of narrow logarithmic buckets, which is tiny after map-side aggregation and identifies the
buckets containing the target ranks. Buckets too large for one task are split into equal-width sub-buckets and
recounted until they fit. The final pass keeps only the values in the target buckets and ranks them per bucket.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskspark.functions.numeric import log_bucket
from deskspark.operators.staging import materialize_with
from deskspark.sources.tables import create_local_df

_BUCKET_RESOLUTION = 512
_NULL_BUCKET = -(1 << 62)
_NUM_SUB_BUCKETS = 1024
_TOTAL_COLUMNS = ("_volume", "_count", "_total")
MAX_BROADCAST_BUCKETS = 200_000


@dataclass(frozen=True)
class Measure:
    """A value to summarize, the percentiles to compute (0 to 100), and a unit to divide the results by."""

    value: Column
    percentiles: tuple[int, ...] = ()
    unit: int = 1


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    weight: str | None = None,
    max_groups: int | None = None,
    always: Sequence[tuple] = (),
    sort_limit: int = 200_000,
) -> DataFrame:
    """Compute each group's ``volume``, plus ``m_count``, ``m_avg`` and ``m_p<percentile>`` for each measure ``m``.

    Null and NaN values are ignored, and a statistic with no values is 0. Rows with a null key are excluded,
    and the groups listed in ``always`` appear even if empty. The ``weight`` column holds frequency weights.
    ``df`` is scanned at least twice, so materialize it if it is expensive. At most ``sort_limit`` values
    are sorted together.

    ``max_groups`` is an upper bound on the cardinality of the keys. If it is omitted, the target buckets are
    materialized and counted to decide whether to broadcast them.
    """
    values = _unpivot_measures(df, keys, measures, weight, always)
    candidates = _find_candidate_values(values, keys, measures, max_groups, sort_limit)
    bucket_window = Window.partitionBy(*keys, "_measure", "_low").orderBy("_value")
    cumulative_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    ranked_df = candidates.withColumn(
        "_end", F.col("_below") + F.sum("_rows").over(cumulative_window)
    )
    statistics = [
        column
        for item in enumerate(measures.items())
        for column in _build_statistic_columns(item[0], *item[1])
    ]
    return ranked_df.groupBy(*keys).agg(
        F.expr("coalesce(max(_volume), 0) AS volume"), *statistics
    )


def _unpivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    weight: str | None,
    always: Sequence[tuple],
) -> DataFrame:
    value_columns = [
        F.nanvl(measure.value.try_cast("double"), F.lit(None))
        for measure in measures.values()
    ]
    values = df.select(
        *keys,
        (F.col(weight) if weight else F.lit(1)).alias("_rows"),
        F.posexplode(F.array(*value_columns)).alias("_measure", "_value"),
    )
    if always:
        placeholder_rows = [(*group, 0, 0, None) for group in always]
        values = values.union(
            create_local_df(df.sparkSession, placeholder_rows, values.schema)
        )
    bucket = F.coalesce(
        log_bucket(F.col("_value"), _BUCKET_RESOLUTION), F.lit(_NULL_BUCKET)
    )
    return values.withColumn("_bucket", bucket)


def _interpolation_ranks_sql(percentile: int) -> tuple[str, str]:
    """Return SQL for the zero-based floor and ceiling ranks of position p * (count - 1), using integer arithmetic."""
    return (
        f"({percentile} * (_count - 1)) div 100",
        f"({percentile} * (_count - 1) + 99) div 100",
    )


def _find_candidate_values(
    values: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    max_groups: int | None,
    sort_limit: int,
) -> DataFrame:
    """Split the target buckets until none has more than ``sort_limit`` values to sort; return their distinct values."""
    is_oversized = f"_present > {sort_limit} AND _low < _high"
    buckets_per_group = sum(
        1 + 2 * len(measure.percentiles) for measure in measures.values()
    )

    def materialize_buckets(buckets: DataFrame) -> tuple[DataFrame, int, int]:
        if max_groups is None or max_groups * buckets_per_group > MAX_BROADCAST_BUCKETS:
            return materialize_with(
                buckets, F.count("*"), F.count_if(F.expr(is_oversized))
            )
        bucket_rows = buckets.selectExpr("*", is_oversized).collect()
        local_df = create_local_df(
            values.sparkSession, (row[:-1] for row in bucket_rows), buckets.schema
        )
        return local_df, len(bucket_rows), sum(bool(row[-1]) for row in bucket_rows)

    def merge_duplicates(weighted_df: DataFrame) -> DataFrame:
        return weighted_df.groupBy(*weighted_df.drop("_rows").columns).agg(
            F.sum("_rows").alias("_rows")
        )

    def join_values(buckets: DataFrame, count: int) -> DataFrame:
        left, right = (
            (values, F.broadcast(buckets))
            if count <= MAX_BROADCAST_BUCKETS
            else (merge_duplicates(values), buckets)
        )
        return left.join(right, [*keys, "_measure", "_bucket"]).filter(
            "coalesce(_value BETWEEN _low AND _high, true)"
        )

    targets, num_buckets, num_oversized = materialize_buckets(
        _filter_target_buckets(_build_initial_buckets(values, keys), keys, measures)
    )
    while num_oversized:
        sub_buckets = _pieces(
            join_values(targets.filter(is_oversized), num_buckets), keys
        )
        refined = targets.filter(f"({is_oversized}) IS NOT TRUE").unionByName(
            sub_buckets.select(*targets.columns)
        )
        targets, num_buckets, num_oversized = materialize_buckets(
            _filter_target_buckets(refined, keys, measures)
        )
    return merge_duplicates(join_values(targets, num_buckets))


def _bucket_aggregates() -> list[Column]:
    return [
        F.expr("sum(if(_value IS NULL, 0, _rows)) AS _present"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _build_initial_buckets(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each logarithmic bucket's bounds, its group's totals and the number of values below it."""
    histogram = values.groupBy(*keys, "_measure", "_bucket").agg(
        *_bucket_aggregates(),
        F.expr("sum(_rows) AS _all"),
        F.expr("sum(_value * _rows) AS _sum"),
    )
    ordered_window = Window.partitionBy(*keys, "_measure").orderBy("_low")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        name: F.sum(column).over(full_window)
        for name, column in zip(_TOTAL_COLUMNS, ("_all", "_present", "_sum"))
    }
    return histogram.withColumns(
        totals | {"_below": F.sum("_present").over(ordered_window) - F.col("_present")}
    )


def _pieces(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split the buckets joined to ``values`` into sub-buckets. A bucket's min and max always land in different ones."""
    bucket_keys = [*keys, "_measure", "_bucket", *_TOTAL_COLUMNS, "_below"]
    sub_bucket = F.expr(f"floor((_value - _low) / (_high - _low) * {_NUM_SUB_BUCKETS})")
    offset = F.sum("_present").over(
        Window.partitionBy(*bucket_keys).orderBy("_low")
    ) - F.col("_present")
    return (
        values.groupBy(*bucket_keys, sub_bucket)
        .agg(*_bucket_aggregates())
        .withColumn("_below", F.col("_below") + offset)
    )


def _filter_target_buckets(
    buckets: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Keep the buckets containing a target rank, and always one value per group and measure to preserve the totals."""
    has_target_rank = F.expr(
        " OR ".join(
            f"(_measure = {index} AND _below <= {rank} AND {rank} < _below + _present)"
            for index, measure in enumerate(measures.values())
            for percentile in measure.percentiles
            for rank in _interpolation_ranks_sql(percentile)
        )
        or "false"
    )
    is_first = (
        F.row_number().over(Window.partitionBy(*keys, "_measure").orderBy("_low")) == 1
    )
    targets = buckets.withColumn("_first", is_first).filter(
        F.col("_first") | has_target_rank
    )
    upper_bound = (
        F.when(has_target_rank, F.col("_high")).otherwise(F.col("_low")).alias("_high")
    )
    return targets.select(
        *keys,
        "_measure",
        "_bucket",
        *_TOTAL_COLUMNS,
        "_below",
        "_present",
        "_low",
        upper_bound,
    )


def _build_statistic_columns(index: int, name: str, measure: Measure) -> list[Column]:
    def max_sql(column: str, condition: str = "true") -> str:
        return f"max({column}) FILTER (WHERE _measure = {index} AND {condition})"

    expressions = {"avg": f"try_divide({max_sql('_total')}, {max_sql('_count')})"}
    for percentile in measure.percentiles:
        low, high = (
            max_sql("_value", f"_end - _rows <= {rank} AND {rank} < _end")
            for rank in _interpolation_ranks_sql(percentile)
        )
        weight_pct = f"({percentile} * ({max_sql('_count')} - 1) % 100)"
        expressions[f"p{percentile}"] = (
            f"if({low} = {high}, {low}, {low} + ({high} - {low}) * {weight_pct} / 100)"
        )
    return [
        F.expr(f"coalesce({max_sql('_count')}, 0) AS {name}_count"),
        *(
            F.expr(f"coalesce({sql}, 0D) / {measure.unit} AS {name}_{key}")
            for key, sql in expressions.items()
        ),
    ]

"""Approximate most frequent terms, using mergeable Misra-Gries summaries (Agarwal et al., 2012)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.operators.ngrams import iter_ngrams
from deskspark.session import ship_package

_SUMMARY_SCHEMA = pa.schema([("term", pa.string()), ("count", pa.int64())])


def find_frequent_terms(
    documents: DataFrame, max_words: int, k: int, epsilon: float
) -> DataFrame:
    """Return the top ``k`` n-grams of up to ``max_words`` tokens in the ``words`` column, by ``estimated_count``.

    Each task keeps about ``max(k, 1 / epsilon)`` counters regardless of term cardinality, and only those are shuffled.
    Counts are never overestimated, and are underestimated by at most ``epsilon`` times the total number of occurrences.
    """
    capacity = max(k, math.ceil(1 / epsilon))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = _SUMMARY_SCHEMA.empty_table()
        for batch in batches:
            ngrams = iter_ngrams(batch["words"], max_words)
            counts = [
                pa.table([terms, np.bincount(codes)], schema=_SUMMARY_SCHEMA)
                for _, codes, terms in ngrams
            ]
            grouped = pa.concat_tables([summary, *counts]).group_by(
                "term", use_threads=False
            )
            summary = _prune_counters(
                grouped.aggregate([("count", "sum")]).rename_columns(
                    {"count_sum": "count"}
                ),
                capacity,
            )
        yield from summary.to_batches()

    ship_package(documents.sparkSession)
    summaries_df = documents.select("words").mapInArrow(
        summarize_partition, "term string, count bigint"
    )
    totals_df = summaries_df.groupBy("term").agg(
        F.greatest(F.sum("count"), F.lit(1)).alias("estimated_count")
    )
    return totals_df.orderBy(F.desc("estimated_count"), "term").limit(k)


def _prune_counters(summary: pa.Table, capacity: int) -> pa.Table:
    """Keep the ``capacity`` largest counters and subtract the largest evicted count from each."""
    if summary.num_rows <= capacity:
        return summary
    counts = summary["count"].to_numpy()
    by_count = np.argpartition(-counts, capacity)
    top_indices = by_count[:capacity]
    return pa.table(
        [
            summary["term"].take(top_indices),
            counts[top_indices] - counts[by_count[capacity]],
        ],
        schema=_SUMMARY_SCHEMA,
    )

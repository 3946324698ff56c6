"""Exact removal of long repeated substrings, using a sparse suffix array built by prefix doubling.

Ranking every byte position would shuffle hundreds of times the corpus size. Four steps give the same result:

1. Sample fingerprints to find candidate *regions* that may contain a repeat. There are no false negatives.
2. Split regions into phrases at minimizers, so equal strings get the same boundaries, and use prefix doubling to
   rank the suffixes that start at a boundary.
3. Represent each window of the threshold length as a short prefix, a ranked run of phrases (its *core*) and a short
   suffix. Sort by core and compare these *context* bytes to determine exactly which windows are repeated.
4. Remove the bytes covered by repeated windows from their documents.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from deskspark.llm.doubling import rank_repeated_runs
from deskspark.llm.tasks import flat_map_rows, map_partitions
from deskspark.llm.texts import evaluate_once, prepare_texts
from deskspark.operators.staging import (
    drop_materialized,
    repartition_for_fan_out,
    materialize,
)
from deskspark.session import configured

MAX_REGION_WINDOWS = 1 << 17

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_DOCUMENT_KEY = ("id", "check")
# Every step materializes its result, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Minimizers:
    """Selects a content-defined anchor from the first ``width`` positions of each ``length``-byte window."""

    length: int
    width: int

    @property
    def gram(self) -> int:
        return min(self.length // 8 + 1, 8)

    def anchors(self, data: bytes) -> np.ndarray:
        """Return the offset of the n-gram with the lowest hash in each sliding range of ``width`` positions."""
        words = np.ndarray(
            len(data) - self.gram + 1, "<u8", data + bytes(7), strides=(1,)
        )
        ngrams = words & np.uint64((1 << 8 * self.gram) - 1)
        minima = ngrams * _HASH_MULTIPLIER & ~_LOW_32_BITS_MASK | np.arange(
            len(ngrams), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, self.width - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return (minima & _LOW_32_BITS_MASK).view(np.int64)

    def windows(
        self, anchors: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group a text's windows by anchor and return each anchor, its first window's offset and its window count."""
        window_anchors = anchors[: size - self.length + 1]
        starts = np.flatnonzero(np.diff(window_anchors, prepend=-1))
        return (
            window_anchors[starts],
            starts,
            np.diff(starts, append=len(window_anchors)),
        )

    def core_ends(self, anchors: np.ndarray, core_starts: np.ndarray) -> np.ndarray:
        """For each core start, return the furthest phrase boundary determined by every window anchored there."""
        return anchors[core_starts + self.length - 2 * self.width - self.gram + 2]


def find_repeated_spans(
    docs: DataFrame, length: int = 400, group_rows: int = 2_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and the ``spans`` covered by repeated substrings of ``length`` bytes.

    Spans are maximal UTF-8 byte ranges with a ``start`` and an exclusive ``end``. Occurrences may be in the same text
    and may overlap, but never cross texts. Null text is treated as empty. Duplicate rows count as repeats, null ids
    are kept, and other columns are ignored. Each task compares about ``group_rows`` contexts of a core at a time.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    keys = {"id": F.coalesce("doc_id", F.lit(-1)), "check": F.xxhash64("text")}
    texts = prepare_texts(docs).withColumns(keys)
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        regions, locations = _find_candidate_regions(
            texts.select(*_DOCUMENT_KEY, F.col("text").cast("binary").alias("data")),
            length,
        )
        minimizers = Minimizers(length, max(length // 6, 1))
        core_ranks = rank_repeated_runs(_split_into_phrases(regions, minimizers))
        cores = materialize(
            core_ranks.groupBy("sequence").agg(
                F.collect_list(F.struct("place", "rank")).alias("cores")
            )
        )
        drop_materialized(core_ranks)
        ranked_regions = regions.join(cores, "sequence")
        unique_windows = _find_unique_windows(
            _extract_core_contexts(ranked_regions, minimizers), group_rows
        )
        region_spans = _compute_covered_spans(
            ranked_regions.join(unique_windows, "sequence", "left"), minimizers
        )
        doc_spans = region_spans.join(locations, "sequence").selectExpr(
            *_DOCUMENT_KEY, "at + start AS start", "at + end AS end"
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
            "spans"
        )
        spans = materialize(
            _merged(doc_spans, *_DOCUMENT_KEY).groupBy(*_DOCUMENT_KEY).agg(sorted_spans)
        )
        drop_materialized(regions, locations, cores, unique_windows)
    with_spans = texts.join(spans, list(_DOCUMENT_KEY), "left")
    return with_spans.select(
        "doc_id", "text", F.coalesce("spans", F.array()).alias("spans")
    )


def remove_repeated_spans(
    docs: DataFrame, length: int = 400, group_rows: int = 2_000
) -> DataFrame:
    """Run :func:`find_repeated_spans` and add the remaining bytes as ``kept``. Spans may split a UTF-8 character."""
    data = evaluate_once(F.col("text").cast("binary"))
    with_spans = find_repeated_spans(docs, length, group_rows).withColumn("data", data)
    gaps = "concat(array(0), spans.end), concat(spans.start, array(length(data)))"
    remainder = F.expr(
        f"array_join(zip_with({gaps}, (low, high) -> string(substring(data, low + 1, high - low))), '')"
    )
    return with_spans.select(
        "doc_id", "text", "spans", remainder.cast("binary").alias("kept")
    )


def _merged(spans: DataFrame, *key_cols: str) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) spans for each key."""
    window = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs = flagged.withColumn(
        "run",
        F.count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return (
        runs.groupBy(*key_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_candidate_regions(
    texts: DataFrame, length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct regions that contain all repeated windows, keyed by ``sequence``, and their locations."""
    sampler = Minimizers(length, length // 2)

    def sample_fingerprints(doc_id: int, text_hash: int, data: bytes) -> tuple:
        anchors, window_starts, counts = sampler.windows(
            sampler.anchors(data), len(data)
        )
        size = length - sampler.width + 1
        fingerprints = np.array(
            [xxh3_64_intdigest(data[pos : pos + size]) for pos in anchors.tolist()],
            np.uint64,
        )
        return (
            fingerprints.view(np.int64),
            doc_id,
            text_hash,
            window_starts,
            window_starts + counts - 1 + length,
        )

    eligible_texts = texts.filter(F.length("data") >= length)
    samples = materialize(
        flat_map_rows(
            eligible_texts,
            sample_fingerprints,
            "print bigint, id bigint, check bigint, start int, end int",
        )
    )
    duplicates = materialize(
        samples.groupBy("print").count().filter("count > 1").select("print")
    )
    candidate_spans = materialize(
        _merged(
            samples.join(duplicates, "print", "left_semi").drop("print"), *_DOCUMENT_KEY
        )
    )
    drop_materialized(samples, duplicates)

    # Split long spans into regions that overlap so that each window is fully contained in exactly one.
    starts = F.explode(
        F.sequence("start", F.col("end") - length, F.lit(MAX_REGION_WINDOWS))
    )
    end = F.least("end", F.col("start") + (MAX_REGION_WINDOWS + length - 1))
    region_bounds = candidate_spans.withColumn("start", starts).withColumn("end", end)
    region_bytes = F.expr("substring(data, start + 1, end - start)")
    extracted = texts.join(region_bounds, list(_DOCUMENT_KEY)).withColumn(
        "data", region_bytes
    )
    hashed = materialize(extracted.withColumn("digest", F.unhex(F.sha2("data", 256))))
    deduplicated = hashed.groupBy("digest").agg(
        F.first("data").alias("data"), F.expr("least(count(*), 2) AS copies")
    )
    regions = materialize(
        deduplicated.sortWithinPartitions("digest").withColumn(
            "sequence", F.monotonically_increasing_id()
        )
    )
    occurrences = hashed.drop("data").join(
        regions.select("digest", "sequence"), "digest"
    )
    locations = materialize(
        occurrences.selectExpr(*_DOCUMENT_KEY, "sequence", "start AS at").distinct()
    )
    drop_materialized(candidate_spans, hashed)
    return regions, locations


def _split_into_phrases(regions: DataFrame, minimizers: Minimizers) -> DataFrame:
    """Split each region into phrases. ``size`` is the number of phrases in the core that starts at each one."""

    def split_region(sequence: int, copies: int, data: bytes) -> tuple:
        anchors = minimizers.anchors(data)
        boundaries = np.unique(anchors)
        core_starts = minimizers.windows(anchors, len(data))[0]
        sizes = np.zeros(len(boundaries) - 1, np.int64)
        sizes[: len(core_starts)] = np.searchsorted(
            boundaries, minimizers.core_ends(anchors, core_starts)
        )
        sizes[: len(core_starts)] -= np.arange(len(core_starts))
        return (
            sequence,
            np.arange(len(sizes)),
            _slice_ranges(data, boundaries[:-1], boundaries[1:]),
            sizes,
            sizes.max(),
            copies,
        )

    schema = (
        "sequence bigint, place int, symbol binary, size int, longest int, copies int"
    )
    return flat_map_rows(
        regions.select("sequence", "copies", "data"), split_region, schema
    )


def _extract_core_contexts(regions: DataFrame, minimizers: Minimizers) -> DataFrame:
    """Return each repeated core's window ``count``, first window ``start`` and context bytes (``flanks``).

    The first ``lead`` context bytes precede the core, and the rest follow it.
    """

    def extract_contexts(
        sequence: int, copies: int, data: bytes, positions: list[int], ranks: list[int]
    ) -> tuple:
        anchors = minimizers.anchors(data)
        core_starts, starts, counts = (
            column[positions] for column in minimizers.windows(anchors, len(data))
        )
        suffixes = _slice_ranges(
            data,
            minimizers.core_ends(anchors, core_starts),
            starts + counts - 1 + minimizers.length,
        )
        return (
            sequence,
            copies,
            starts,
            ranks,
            counts,
            core_starts - starts,
            _slice_ranges(data, starts, core_starts) + suffixes,
        )

    schema = "sequence bigint, copies int, start int, rank bigint, count int, lead int, flanks binary"
    return flat_map_rows(
        regions.select("sequence", "copies", "data", "cores.place", "cores.rank"),
        extract_contexts,
        schema,
    )


def _find_unique_windows(contexts: DataFrame, group_rows: int) -> DataFrame:
    """For each ``sequence``, return the start offset ranges of windows with a repeated core but a unique context."""
    distinct_contexts = materialize(_deduplicate_contexts(contexts))
    core_stats = distinct_contexts.groupBy("rank").agg(
        F.ceil(F.count("*") / group_rows).alias("parts"),
        F.min("copies").alias("rarest"),
    )
    candidates = materialize(
        distinct_contexts.join(core_stats.filter("rarest = 1").drop("rarest"), "rank")
    )
    drop_materialized(distinct_contexts)

    # To limit skew, explode cores with too many contexts for one group into windows and hash-partition them by content.
    exploded = candidates.filter("parts > 1").withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    window_context = F.expr("substring(flanks, at + 1, length(flanks) - count + 1)")
    shifted_offsets = {"lead": F.expr("lead - at"), "start": F.expr("start + at")}
    exploded = exploded.withColumns(
        {"flanks": window_context, "count": F.lit(1), **shifted_offsets}
    )
    bucketed = candidates.filter("parts = 1").unionByName(
        _deduplicate_contexts(exploded, "parts")
    )
    bucketed = bucketed.withColumn(
        "part", F.pmod(F.xxhash64("lead", "flanks"), "parts")
    )
    partitioned = repartition_for_fan_out(
        bucketed, "rank", "part"
    ).sortWithinPartitions("rank", "part")

    context_rows = partitioned.select(
        "rank", "part", "count", "lead", "flanks", "copies", "sequence", "start"
    )
    ranges = map_partitions(
        context_rows, _compare_contexts, "sequence bigint, start int, end int"
    )
    unique_windows = materialize(
        ranges.groupBy("sequence").agg(
            F.collect_list(F.array("start", "end")).alias("unique")
        )
    )
    drop_materialized(candidates)
    return unique_windows


def _deduplicate_contexts(contexts: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by core and context. ``sequence`` and ``start`` are only meaningful when ``copies`` is 1."""
    aggs = (
        F.sum("copies").alias("copies"),
        F.min("sequence").alias("sequence"),
        F.min("start").alias("start"),
    )
    return contexts.groupBy("rank", "count", "lead", "flanks", *extra_keys).agg(*aggs)


def _compare_contexts(rows: Iterator[tuple]) -> Iterator[tuple[int, int, int]]:
    for _, group in groupby(rows, key=lambda row: row[:2]):
        window_counts, candidates = Counter(), []
        for _, _, count, prefix_length, context, copies, sequence, start in group:
            size = len(context) - count + 1
            windows = [
                (prefix_length - offset, context[offset : offset + size])
                for offset in range(count)
            ]
            window_counts.update(windows)
            if copies == 1:
                candidates.append((sequence, start, windows))
        for sequence, start, windows in candidates:
            for occurrences, run in groupby(map(window_counts.__getitem__, windows)):
                end = start + len(list(run))
                if occurrences == 1:
                    yield sequence, start, end
                start = end


def _compute_covered_spans(regions: DataFrame, minimizers: Minimizers) -> DataFrame:
    """Return the spans of each region covered by windows that have a repeated core and are not unique."""

    def compute_spans(
        sequence: int, data: bytes, positions: list[int], unique_ranges: list | None
    ) -> tuple:
        counts = minimizers.windows(minimizers.anchors(data), len(data))[2]
        is_repeated = np.repeat(
            np.bincount(positions, minlength=len(counts)) > 0, counts
        )
        for start, end in unique_ranges or ():
            is_repeated[start:end] = False
        edges = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        return sequence, edges[::2], edges[1::2] - 1 + minimizers.length

    region_rows = regions.select("sequence", "data", "cores.place", "unique")
    return flat_map_rows(
        region_rows, compute_spans, "sequence bigint, start int, end int"
    )


def _slice_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())], object
    )

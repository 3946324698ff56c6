"""Benchmark decontamination: detect and remove documents with an exact or fuzzy match of a benchmark item."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.llm.cgk import BenchmarkIndex
from deskspark.llm.tasks import map_partitions
from deskspark.llm.texts import prepare_texts, exclude_documents, split_words
from deskspark.operators.staging import materialize

_TEXT_BATCH_SIZE = 256
_MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, distance int, first_word bigint, end_word bigint"
)


@dataclass(frozen=True)
class MatchSettings:
    """Fuzzy matching settings.

    ``index_words`` limits the benchmark words per broadcast index; larger benchmarks take multiple passes.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.99
    index_words: int = 1_000_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_rate < 0.5 and 0 < self.recall < 1):
            raise ValueError("max_edit_rate must be in [0, 0.5), and recall in (0, 1)")


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``distance``, ``first_word`` and ``end_word`` per matching document-item pair.

    ``benchmark`` must have ``item_id`` and ``text``. Matching ignores case and punctuation. An item matches if its
    word-level edit distance to a span of the document is at most ``max_edit_rate`` times its length. Every match is
    verified exactly, and the first span with the minimum distance is reported. Items and texts that are null or have
    no words never match, duplicate items are reported under each of their ids, and other columns are ignored.
    """
    texts = prepare_texts(docs)
    match_dfs = [
        _match_benchmark_chunk(texts, chunk, settings)
        for chunk in _iter_benchmark_chunks(benchmark, settings.index_words)
    ]
    return reduce(DataFrame.union, match_dfs)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, matched ``item_ids`` and minimum ``distance`` per row of ``docs``.

    Rows with the same id get the same result, and rows with a null id are never flagged.
    """
    matches_by_doc = find_benchmark_matches(docs, benchmark, settings).groupBy("doc_id")
    summary_df = matches_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.min("distance").alias("distance"),
    )
    return (
        docs.select("doc_id")
        .join(summary_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "distance IS NOT NULL AS contaminated",
            "coalesce(items, array()) AS item_ids",
            "distance",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` has a benchmark match, preserving all columns."""
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark, settings))


def _iter_benchmark_chunks(
    benchmark: DataFrame, index_words: int
) -> Iterator[dict[tuple[str, ...], list[int]]]:
    """Yield the benchmark in size-limited chunks that map each distinct word sequence to its item ids."""
    chunk, n_words = {}, 0
    items_df = (
        benchmark.select("item_id", "text")
        .dropna(subset="text")
        .distinct()
        .orderBy("item_id", "text")
    )
    for item_id, text in items_df.toLocalIterator():
        if words := tuple(split_words(text)):
            if chunk and n_words + len(words) > index_words:
                yield chunk
                chunk, n_words = {}, 0
            chunk.setdefault(words, []).append(item_id)
            n_words += len(words)
    yield chunk


def _match_benchmark_chunk(
    texts: DataFrame, chunk: dict[tuple[str, ...], list[int]], settings: MatchSettings
) -> DataFrame:
    index = BenchmarkIndex(
        list(chunk), settings.max_edit_rate, settings.recall, settings.seed
    )
    index_bc = texts.sparkSession.sparkContext.broadcast((index, list(chunk.values())))

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        local_index, item_ids = index_bc.value
        for batch in batched(rows, _TEXT_BATCH_SIZE):
            for row_idx, item_idx, *match in local_index.find(
                split_words(text) for _, text in batch
            ):
                yield from (
                    (batch[row_idx][0], item_id, *match)
                    for item_id in item_ids[item_idx]
                )

    matches_df = materialize(map_partitions(texts, search_partition, _MATCH_SCHEMA))
    index_bc.destroy()
    return matches_df

"""TF-IDF over word n-grams, with smoothed inverse document frequency and L2-normalized rows."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskspark.operators.ngrams import iter_ngrams
from deskspark.session import ship_package
from deskspark.settings import TextSettings
from deskspark.sources.tables import create_local_df

VOCABULARY_SCHEMA = (
    "term string, term_index int, total_count bigint, doc_count bigint, idf double"
)
_COUNT_COLUMNS = ("term", "total_count", "doc_count")
_TIE_ALLOWANCE = 2000
# Sentinel term that carries the total document count. Tokenization can never produce it.
_DOC_COUNT_SENTINEL = ""


class Term(NamedTuple):
    """A vocabulary entry with its total count and document frequency in the training corpus."""

    term: str
    term_index: int
    total_count: int
    doc_count: int
    idf: float


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary of at most ``max_terms`` terms, sorted by code point.

    Input DataFrames have one row per document, with its tokens in the ``words`` array column.
    """

    terms: Sequence[Term]
    settings: TextSettings

    @classmethod
    def fit(cls, docs_df: DataFrame, settings: TextSettings = TextSettings()) -> Self:
        """Select the most frequent terms that meet the minimum document frequency, breaking ties by code point.

        Counting every n-gram would shuffle several times the input size. An n-gram is never more frequent
        than any of its words, so unigrams are counted first, followed by only those n-grams whose words
        are all frequent enough to be in the vocabulary themselves. The result is exact.
        """
        candidate_limit = settings.max_terms + _TIE_ALLOWANCE
        num_docs, top_terms = _get_top_terms(
            docs_df, replace(settings, max_words=1, max_terms=candidate_limit)
        )
        if top_terms:
            min_count = top_terms[: settings.max_terms][-1].total_count
            frequent_words = [
                row.term for row in top_terms if row.total_count >= min_count
            ]
            _, top_terms = _get_top_terms(
                docs_df,
                settings,
                (
                    pa.array(frequent_words)
                    if len(frequent_words) < candidate_limit
                    else None
                ),
            )
        terms = [
            Term(
                term,
                index,
                total_count,
                doc_count,
                1 + math.log((1 + num_docs) / (1 + doc_count)),
            )
            for index, (term, total_count, doc_count) in enumerate(sorted(top_terms))
        ]
        return cls(terms, settings)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.terms, VOCABULARY_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.parquet(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str, settings: TextSettings) -> Self:
        rows = spark.read.schema(VOCABULARY_SCHEMA).parquet(path).collect()
        return cls(sorted(Term(*row) for row in rows), settings)

    def with_weights(self, docs_df: DataFrame) -> DataFrame:
        """Replace ``words`` with ascending ``term_indices`` and their TF-IDF ``term_weights``, without a shuffle."""
        ship_package(docs_df.sparkSession)
        tfidf_schema = StructType.fromDDL(
            "term_indices array<int>, term_weights array<double>"
        )
        return docs_df.mapInArrow(
            partial(map, self._weigh),
            StructType([*docs_df.drop("words").schema, *tfidf_schema]),
        )

    def _weigh(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        vocab_terms = pa.array([term.term for term in self.terms], pa.string())
        vocab_size = max(len(self.terms), 1)
        flat_indices = []
        vocab_words = pc.unique(pc.split_pattern(vocab_terms, " ").flatten())
        for ngrams in iter_ngrams(batch["words"], self.settings.max_words, vocab_words):
            term_indices = (
                pc.index_in(ngrams.terms, vocab_terms)
                .fill_null(-1)
                .to_numpy()[ngrams.codes]
            )
            flat_indices.append(
                (ngrams.rows * vocab_size + term_indices)[term_indices >= 0]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        row_indices, term_indices = np.divmod(flat_indices, vocab_size)
        term_frequencies = 1 + np.log(counts) if self.settings.sublinear else counts
        weights = (
            term_frequencies * np.array([term.idf for term in self.terms])[term_indices]
        )
        weights /= np.sqrt(np.bincount(row_indices, weights * weights))[row_indices]
        offsets = np.searchsorted(row_indices, np.arange(batch.num_rows + 1))
        return (
            batch.drop_columns("words")
            .append_column(
                "term_indices",
                pa.ListArray.from_arrays(offsets, term_indices.astype(np.int32)),
            )
            .append_column("term_weights", pa.ListArray.from_arrays(offsets, weights))
        )


def _get_top_terms(
    docs_df: DataFrame, settings: TextSettings, allowed_words: pa.Array | None = None
) -> tuple[int, list]:
    """Return the document count and the most frequent eligible terms as (term, total_count, doc_count) rows."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [[_DOC_COUNT_SENTINEL], [0], [batch.num_rows]], names=_COUNT_COLUMNS
            )
            for row_indices, codes, terms in iter_ngrams(
                batch["words"], settings.max_words, allowed_words
            ):
                unique_codes_per_doc = (
                    np.unique(codes * batch.num_rows + row_indices, return_counts=True)[
                        0
                    ]
                    // batch.num_rows
                )
                counts = (
                    np.bincount(term_codes, minlength=len(terms))
                    for term_codes in (codes, unique_codes_per_doc)
                )
                yield pa.record_batch([terms, *counts], names=_COUNT_COLUMNS)

    ship_package(docs_df.sparkSession)
    partial_counts_df = docs_df.select("words").mapInArrow(
        count_terms, "term string, total_count bigint, doc_count bigint"
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS[1:])
    )
    is_sentinel = F.col("term") == _DOC_COUNT_SENTINEL
    eligible_df = counts_df.filter(
        is_sentinel | (F.col("doc_count") >= settings.min_documents)
    )
    top_terms_df = eligible_df.orderBy(
        is_sentinel.desc(), F.desc("total_count"), "term"
    ).limit(settings.max_terms + 1)
    # Merge the per-partition top terms on an executor. A direct collect would send all of them to the driver.
    top_rows = top_terms_df.coalesce(1).collect()
    return (top_rows[0].doc_count if top_rows else 0), top_rows[1:]

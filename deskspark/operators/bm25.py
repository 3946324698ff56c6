"""BM25 keyword scoring as joins on an inverted index."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.functions.text import tokenize
from deskspark.operators.staging import materialize_with
from deskspark.sources.tables import create_local_df

K1, B = 1.5, 0.75
# Sentinel appended to every document so the same pass yields corpus statistics. The tokenizer never emits it.
_ALL_DOCUMENTS_TOKEN = ""


def tokenize_query(text: Column | str) -> Column:
    """Return a query's distinct tokens, sorted so that equivalent queries compare equal."""
    return F.sort_array(F.array_distinct(tokenize(text)))


@dataclass(frozen=True)
class Bm25Index:
    """A BM25 inverted index. A document's score is the sum of ``saturation * idf`` over the query tokens it contains.

    ``postings`` has the document key columns, ``token`` and ``saturation``; ``idf`` has ``token`` and ``idf``.
    """

    postings: DataFrame
    idf: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, only: DataFrame | None = None) -> Self:
        """Index the ``text`` column. The other columns form the document key and are kept in the postings.

        ``only``, a DataFrame of ``token``, restricts the postings. Statistics still cover the full corpus.
        """
        keys = [name for name in documents.columns if name != "text"]
        tokens_df = documents.select(*keys, tokenize("text").alias("words")).select(
            *keys,
            F.array_size("words").alias("length"),
            F.explode(F.array_append("words", _ALL_DOCUMENTS_TOKEN)).alias("token"),
        )
        if only is not None:
            vocab_df = only.union(
                create_local_df(
                    only.sparkSession, [(_ALL_DOCUMENTS_TOKEN,)], "token string"
                )
            ).distinct()
            tokens_df = tokens_df.join(vocab_df, "token", "left_semi")
        is_sentinel = F.col("token") == _ALL_DOCUMENTS_TOKEN
        counts_df, n_docs, mean_length = materialize_with(
            tokens_df.groupBy(*keys, "length", "token").agg(F.count("*").alias("tf")),
            F.count_if(is_sentinel),
            F.avg(F.when(is_sentinel, F.col("length"))),
        )
        tf, doc_freq = F.col("tf"), F.count("*")
        saturation = (
            (K1 + 1)
            * tf
            / (tf + K1 * (1 - B + B * F.col("length") / (mean_length or 1)))
        )
        idf = F.log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        postings_df = counts_df.filter(~is_sentinel).select(
            *keys, "token", saturation.alias("saturation")
        )
        return cls(postings_df, postings_df.groupBy("token").agg(idf.alias("idf")))

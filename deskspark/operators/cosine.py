"""Exact nearest neighbours by cosine similarity. Tasks multiply blocks of vectors and emit only their local top k."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from deskspark.operators.ranking import top_k_by_score
from deskspark.session import ship_package

_BLOCK_ROWS = 2048


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings of equal dimension to a matrix of L2-normalised rows."""
    matrix = _to_matrix(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def top_k_indices(
    similarities: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` entries where ``mask`` is true.

    Ties at six decimal places are broken by lowest column index.
    """
    if np.count_nonzero(mask) > 16 * k * len(mask):
        n_cols = similarities.shape[1]
        sort_keys = np.where(
            mask,
            np.rint(similarities * 1e6).astype(np.int64) * n_cols - np.arange(n_cols),
            -np.inf,
        )
        mask = mask & (sort_keys >= np.partition(sort_keys, -k, axis=1)[:, [-k]])
    rows, columns = np.divmod(np.flatnonzero(mask), mask.shape[1])
    order = np.lexsort((columns, -np.rint(similarities[rows, columns] * 1e6), rows))
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_indices], columns[top_indices]


def _find_top_matches(
    queries: pa.Table,
    candidates: pa.Table,
    filter_cols: Sequence[str],
    k: int,
    threshold: float,
) -> pa.Table:
    """Return the top ``k`` candidates for each query. The first column of each table must be its id."""
    names = [queries.column_names[0], candidates.column_names[0], "similarity"]
    if not (queries.num_rows and candidates.num_rows):
        return pa.table([queries[0][:0], candidates[0][:0], np.zeros(0)], names=names)
    candidates = candidates.sort_by(names[1])
    # Normalise after the dot product so that orthogonal vectors have a similarity of exactly 0.
    left = _to_matrix(queries["embedding"])
    right = _to_matrix(candidates["embedding"])
    similarities = (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
    mask = similarities > threshold
    for name in filter_cols:
        values = pc.unique(queries[name]).drop_null()
        query_codes, candidate_codes = (
            pc.index_in(t[name], values).fill_null(-1).to_numpy()
            for t in (queries, candidates)
        )
        mask &= (query_codes[:, None] < 0) | (query_codes[:, None] == candidate_codes)
    rows, columns = top_k_indices(similarities, mask, k)
    return pa.table(
        [
            queries[0].take(rows),
            candidates[0].take(columns),
            similarities[rows, columns],
        ],
        names=names,
    )


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    id_cols: tuple[str, str],
    k: int,
    filter_cols: Sequence[str] = (),
    threshold: float = -math.inf,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Return each query's ``k`` most similar candidates, with both ``id_cols``, ``similarity`` and ``rank``.

    Both inputs need a valid ``embedding``. A candidate's similarity must exceed ``threshold``, and it must match
    the query on each of the ``filter_cols`` where the query's value is not null.

    Up to ``block_rows`` queries are broadcast to avoid shuffling the candidates. Larger query sets are split
    into blocks, each of which is cogrouped with every block of candidates.
    """
    spark = queries.sparkSession
    ship_package(spark)
    queries, candidates = (
        df.select(key, "embedding", *filter_cols)
        for df, key in zip((queries, candidates), id_cols)
    )
    schema = StructType(
        [
            queries.schema[0],
            candidates.schema[0],
            StructField("similarity", DoubleType()),
        ]
    )

    def match_blocks(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _find_top_matches(
            query_block, candidate_block, filter_cols, k, threshold
        )

    query_head = queries.limit(block_rows + 1).toArrow()
    if query_head.num_rows <= block_rows:
        broadcast_queries = spark.sparkContext.broadcast(query_head)

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, block_rows):
                    yield from match_blocks(
                        broadcast_queries.value,
                        pa.table(batch.slice(start, block_rows)),
                    ).to_batches()

        matches_df = candidates.mapInArrow(match_partition, schema)
    else:
        block_counts = [
            max(math.ceil(df.count() / block_rows), 1) for df in (queries, candidates)
        ]
        block_ids = [
            F.pmod(F.hash(key), F.lit(count))
            for key, count in zip(id_cols, block_counts)
        ]
        all_blocks = [
            F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for count in block_counts
        ]
        left = queries.select(
            "*", block_ids[0].alias("_row"), all_blocks[1].alias("_column")
        ).groupBy("_row", "_column")
        right = candidates.select(
            "*", all_blocks[0].alias("_row"), block_ids[1].alias("_column")
        ).groupBy("_row", "_column")
        matches_df = left.cogroup(right).applyInArrow(match_blocks, schema)
    return top_k_by_score(matches_df, id_cols[0], "similarity", id_cols[1], k, "rank")

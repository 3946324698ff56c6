"""Exact top-k inner product search over vectors sorted by norm and rotated into their SVD basis.

Candidates are scanned in descending norm order, so a query terminates early once the product of the two norms falls
below its k-th best score. Until then, the inner product of the leading rotated components plus the product of the
residual norms gives an upper bound on each score (Cauchy-Schwarz). Only pairs that this bound does not prune are scored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from deskspark.operators.ranking import top_k, with_rank
from deskspark.operators.staging import (
    repartition_for_fan_out,
    materialize,
    materialize_with,
    spread,
)
from deskspark.session import ship_package

MAX_DIMENSIONS = 4_096
MAX_K = 1_000

_ENERGY_THRESHOLD = 0.8
_TOLERANCE = 1e-9
_FIRST_TILE, _FULL_TILE = 32, 512
_NUM_SEED_CANDIDATES = 1_024
_NUM_NORM_SAMPLES = 1_024
_PRODUCT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors with their L2 norms and sketches (the leading rotated components and the residual norm)."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    sketches: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, axes: np.ndarray, num_components: int) -> "Vectors":
        values = _to_matrix(rows["vector"].combine_chunks(), len(axes))
        rotated = values @ axes
        sketches = np.column_stack(
            [
                rotated[:, :num_components],
                np.linalg.norm(rotated[:, num_components:], axis=1),
            ]
        )
        return cls(
            rows["id"].to_numpy(), values, np.linalg.norm(rotated, axis=1), sketches
        )


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    band_values: int = 1 << 21,
    block_queries: int = 1_024,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Ties go to the smaller ``vec_id``. Integer vectors give exact
    integer scores, which must fit in 64 bits. Rows are dropped if the id or vector is null, or a component is null
    or not finite. Shorter vectors are zero-padded, rows are deduplicated, and other columns are ignored. If either
    input is empty, so is the result. Each task holds about ``block_queries`` queries and ``band_values`` components.
    """
    if not 1 <= k <= MAX_K:
        raise ValueError(f"k must be between 1 and {MAX_K}")
    ship_package(queries.sparkSession)
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    # Only the first k duplicates of a vector can reach the top k, or k + 1 when a query skips its own id.
    eligible = top_k(
        _filter_valid_vectors(candidates, numeric_type),
        ["vector"],
        ["id"],
        k + 1,
        "copy",
    ).drop("copy")
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    size_aggs = F.count("*"), F.max(F.size("vector"))
    with_norms, count, max_dimensions = materialize_with(
        eligible.withColumn("length", norm), *size_aggs
    )
    ranked = with_rank(with_norms, [F.desc("length"), "id"], "place").drop("group_size")
    axes, num_components = _compute_principal_axes(with_norms, max_dimensions or 1)

    bounded = _with_pruning_bounds(
        _filter_valid_vectors(queries, numeric_type),
        ranked,
        count,
        axes,
        num_components,
        k,
        skip_own_id,
    )
    bounded, num_queries, max_position = materialize_with(
        bounded, F.count("*"), F.max("reach")
    )
    band_rows = max(band_values // len(axes), 1)
    num_blocks = max(-(-num_queries // block_queries), 1)
    query_blocks = bounded.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    )
    query_blocks = query_blocks.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.expr(f"reach div {band_rows}")))
    )
    candidate_bands = ranked.filter(F.col("place") <= (max_position or 0)).withColumn(
        "band", F.expr(f"place div {band_rows}")
    )
    candidate_bands = candidate_bands.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )

    def search_band(block: pa.Table, band: pa.Table) -> pa.Table:
        query_vectors = Vectors.of(block, axes, num_components)
        candidate_vectors = Vectors.of(band.sort_by("place"), axes, num_components)
        rows, ids, scores = scan_top_k(
            query_vectors,
            candidate_vectors,
            block["floor"].to_numpy().copy(),
            k,
            skip_own_id,
        )
        return pa.table(
            {"query_id": query_vectors.ids[rows], "vec_id": ids, "score": scores}
        )

    grouped = repartition_for_fan_out(query_blocks, "block", "band").groupBy(
        "block", "band"
    )
    grouped = grouped.cogroup(
        repartition_for_fan_out(candidate_bands, "block", "band").groupBy(
            "block", "band"
        )
    )
    local_top_k = grouped.applyInArrow(
        search_band, f"query_id bigint, vec_id bigint, score {numeric_type}"
    )
    global_top_k = top_k(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return global_top_k.select("query_id", "rank", "vec_id", "score")


def scan_top_k(
    queries: Vectors,
    candidates: Vectors,
    min_scores: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> list[np.ndarray]:
    """Return query row indices, candidate ids and scores for the top ``k`` of candidates sorted by descending norm.

    ``min_scores`` holds each query's score threshold and is updated in place as better results are found.
    """
    best = [
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, candidates.values.dtype),
    ]
    start, tile_size = 0, _FIRST_TILE
    while start < len(candidates.ids):
        norm_bounds = queries.lengths * candidates.lengths[start]
        thresholds = min_scores - _TOLERANCE * norm_bounds
        active_rows = np.flatnonzero(norm_bounds >= thresholds)
        if not len(active_rows):
            break
        sketch_bounds = (
            queries.sketches[active_rows]
            @ candidates.sketches[start : start + tile_size].T
        )
        rows, columns = np.nonzero(sketch_bounds >= thresholds[active_rows, None])
        rows, columns = active_rows[rows], columns + start
        ids, scores = candidates.ids[columns], _products(
            queries.values, rows, candidates.values, columns
        )
        mask = (scores >= min_scores[rows]) & (
            (ids != queries.ids[rows]) | (not skip_own_id)
        )

        rows, ids, scores = (
            np.append(old, new[mask]) for old, new in zip(best, (rows, ids, scores))
        )
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        min_scores[rows[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
        best = [column[order[ranks < k]] for column in (rows, ids, scores)]
        start = start + tile_size
        tile_size = min(2 * tile_size, _FULL_TILE)
    return best


def _products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    num_batches = len(rows) * left.shape[1] // _PRODUCT_BATCH_SIZE + 1
    batches = zip(
        np.array_split(rows, num_batches), np.array_split(columns, num_batches)
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", left[left_idx], right[right_idx])
            for left_idx, right_idx in batches
        ]
    )


def _filter_valid_vectors(rows: DataFrame, numeric_type: str) -> DataFrame:
    vectors = rows.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS array<{numeric_type}>) AS vector"
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    return vectors.filter(F.col("id").isNotNull() & is_finite).distinct()


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(sizes), max(dimensions, sizes.max(initial=0))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dimensions]


def _compute_principal_axes(
    vectors: DataFrame, dimensions: int
) -> tuple[np.ndarray, int]:
    """Return the right singular vectors as columns, and the number needed to reach the energy threshold."""
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have at most {MAX_DIMENSIONS} components")

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dimensions).astype(np.float64)
            total += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    sums = (
        vectors.mapInArrow(compute_partial_gram, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    gram = np.zeros(dimensions**2)
    gram[sums[0].to_numpy()] = sums[1].to_numpy()
    axes, energies, _ = np.linalg.svd(gram.reshape(dimensions, dimensions))
    return (
        axes,
        int(np.searchsorted(np.cumsum(energies), _ENERGY_THRESHOLD * energies.sum()))
        + 1,
    )


def _with_pruning_bounds(
    queries: DataFrame,
    ranked: DataFrame,
    count: int,
    axes: np.ndarray,
    num_components: int,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Add ``floor`` (the k-th score among the highest-norm candidates) and ``reach`` (the last position to scan)."""
    stride = count // _NUM_NORM_SAMPLES + 1
    sampled_norms = (
        ranked.filter(F.col("place") % stride == 0)
        .select("length")
        .toArrow()[0]
        .to_numpy()
    )
    seed_vectors = Vectors.of(
        ranked.filter(F.col("place") < _NUM_SEED_CANDIDATES).toArrow().sort_by("place"),
        axes,
        num_components,
    )
    broadcast_data = queries.sparkSession.sparkContext.broadcast(
        (seed_vectors, sampled_norms)
    )

    def add_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, norms = broadcast_data.value
        for chunk in (
            batch.slice(offset, _NUM_SEED_CANDIDATES)
            for batch in batches
            for offset in range(0, len(batch), _NUM_SEED_CANDIDATES)
        ):
            query_vectors = Vectors.of(pa.table(chunk), axes, num_components)
            min_scores = np.full(len(chunk), -np.inf)
            scan_top_k(query_vectors, seeds, min_scores, k, skip_own_id)
            num_strides = (
                np.outer(query_vectors.lengths, norms) * (1 + _TOLERANCE)
                >= min_scores[:, None]
            ).sum(axis=1)
            max_positions = np.clip(num_strides * stride, 1, max(count, 1)) - 1
            yield chunk.append_column("floor", pa.array(min_scores)).append_column(
                "reach", pa.array(max_positions)
            )

    schema = queries.selectExpr("*", "0D AS floor", "0L AS reach").schema
    return spread(materialize(queries)).mapInArrow(add_bounds, schema)

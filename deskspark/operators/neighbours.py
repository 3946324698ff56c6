"""Approximate nearest neighbour search using random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002).

The probability that two vectors fall on the same side of a random hyperplane depends on their angle. The row count
determines the number of hyperplanes per hash table, and the collision probability at the minimum cosine similarity
determines the number of tables. Buckets are searched exhaustively, with oversized buckets split into tiles, so every
pair is found with a probability of at least the target recall. Results are deterministic.

Large datasets need dozens of hash tables, each of which would require a full shuffle. Instead, vectors are shuffled a
few times into large cells using cross-polytope LSH (Andoni et al., 2015), and the hyperplane hash tables are built
locally in each cell's task.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.operators.cosine import top_k_indices, unit_vectors
from deskspark.operators.ranking import top_k_by_score, top_k
from deskspark.operators.staging import materialize, materialize_with, spread
from deskspark.session import ship_package

_PAIR_SCHEMA = "id string, neighbour_id string, similarity double"
_MAX_SHUFFLED_TABLES = 8
_MIN_AXES = 32
_TILES_PER_CELL = 64
_ROWS_PER_TASK = 400_000
_ROW_BATCH_SIZE = 16_384
_SIMULATED_PAIRS = 20_000
# Fraction of the false-negative budget for pairs split across cells. The rest goes to the search within each cell.
_CROSS_CELL_MISS_FRACTION = 0.75


def choose_lsh_params(
    size: int, floor: float, recall: float, bucket_rows: int
) -> tuple[int, int]:
    """Return the hyperplanes per table and the table count needed for ``recall`` at cosine similarity ``floor``."""
    planes = max(size // bucket_rows, 1).bit_length()
    collision_prob = (1 - math.acos(floor) / math.pi) ** planes
    return planes, (
        math.ceil(math.log(1 - recall) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def choose_cell_params(
    size: int, floor: float, recall: float, cell_rows: int
) -> tuple[int, int, float]:
    """Return the axes per table, table count and per-cell recall needed for ``recall`` at similarity ``floor``."""
    axes = max(_MIN_AXES, size // (2 * cell_rows))
    rng = np.random.default_rng(0)
    collisions = 0
    for _ in range(_SIMULATED_PAIRS // 100):
        base, noise = rng.normal(size=(2, 100, axes))
        collisions += np.sum(
            _signed_argmax(base)
            == _signed_argmax(floor * base + math.sqrt(1 - floor**2) * noise)
        )
    collision_prob = (collisions + 1) / (_SIMULATED_PAIRS + 2)
    num_tables = math.ceil(
        math.log(_CROSS_CELL_MISS_FRACTION * (1 - recall)) / math.log1p(-collision_prob)
    )
    return axes, num_tables, (1 - (1 - recall) ** (1 / num_tables)) / collision_prob


def find_approximate_neighbours(
    vectors: DataFrame,
    k: int,
    floor: float,
    recall: float = 0.93,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return up to ``k`` neighbours with cosine similarity >= ``floor`` for each ``id`` with a valid ``embedding``.

    The output columns are ``id``, ``neighbour_id``, the exact ``similarity`` and ``neighbour_rank``. Each task computes
    similarities in tiles of about ``tile_rows`` by ``tile_rows`` vectors.
    """
    ship_package(vectors.sparkSession)
    # Among duplicate vectors, only the k + 1 lowest ids can be selected as neighbours, so only those are searched.
    hashed = vectors.selectExpr(
        "*",
        "struct(xxhash64(embedding) AS wide, hash(embedding) AS narrow) AS fingerprint",
    )
    searchable, size = materialize_with(
        top_k(hashed, ["fingerprint"], ["id"], k + 1, "copy_no"), F.count("*")
    )
    planes, num_tables = choose_lsh_params(size, floor, recall, tile_rows // 2)
    hash_fn = partial(_hyperplane_hash, planes)
    part_rows = tile_rows
    cell_recall = None
    if num_tables > _MAX_SHUFFLED_TABLES:
        axes, num_tables, cell_recall = choose_cell_params(
            size, floor, recall, _TILES_PER_CELL * tile_rows
        )
        hash_fn = partial(_cross_polytope_hash, axes)
        part_rows = 2 * _TILES_PER_CELL * tile_rows
    bucketed = _assign_buckets(
        spread(searchable.select("id", "embedding")), hash_fn, num_tables
    )
    search = partial(
        _find_local_neighbours,
        k=k,
        floor=floor,
        recall=cell_recall,
        tile_rows=tile_rows,
    )
    neighbours = materialize(
        _top_k_neighbours(
            _best_in_buckets(bucketed, size * num_tables, part_rows, search), k
        )
    )

    # Duplicates excluded from the search inherit the neighbours of the last duplicate that was searched.
    last_duplicates = searchable.filter(F.col("copy_no") == k + 1).select(
        "fingerprint", "id"
    )
    if last_duplicates.isEmpty():
        return neighbours
    inherited = materialize(
        last_duplicates.join(neighbours, "id").withColumnRenamed("id", "last_id")
    )
    duplicate_neighbours = hashed.join(inherited, "fingerprint").filter(
        F.col("id") > F.col("last_id")
    )
    return neighbours.union(duplicate_neighbours.select(*neighbours.columns))


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    distinct = (
        pairs.repartition("id")
        .groupBy("id", "neighbour_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_k_by_score(
        distinct, "id", "similarity", "neighbour_id", k, "neighbour_rank"
    )


def _hyperplane_hash(
    planes: int, seed: int | list[int], units: np.ndarray
) -> np.ndarray:
    hash_bits = (
        units
        @ np.random.default_rng(seed)
        .normal(size=(units.shape[1], planes))
        .astype(units.dtype)
        > 0
    )
    return hash_bits @ (1 << np.arange(planes))


def _cross_polytope_hash(axes: int, seed: int, units: np.ndarray) -> np.ndarray:
    return _signed_argmax(
        units @ np.random.default_rng(seed).normal(size=(units.shape[1], axes))
    )


def _signed_argmax(projections: np.ndarray) -> np.ndarray:
    return np.hstack([projections, -projections]).argmax(axis=1)


def _assign_buckets(
    vectors: DataFrame,
    hash_fn: Callable[[int, np.ndarray], np.ndarray],
    num_tables: int,
) -> DataFrame:
    """Emit one row per vector and hash table, with a ``bucket`` derived from the table index and the vector's hash."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_vectors(batch["embedding"])
            for table_idx in range(num_tables):
                yield batch.append_column(
                    "bucket",
                    pa.array(hash_fn(table_idx, units) * num_tables + table_idx),
                )

    return vectors.mapInArrow(
        hash_batches, "id string, embedding array<float>, bucket bigint"
    )


def _best_in_buckets(
    bucketed: DataFrame, size: int, part_rows: int, search: Callable
) -> DataFrame:
    """Find each vector's nearest neighbours per bucket. Skewed buckets are salted, with one tile per pair of salts."""
    skewed = (
        bucketed.groupBy("bucket")
        .agg(F.ceil(F.count("*") / part_rows).alias("parts"))
        .filter("parts > 1")
    )
    sized = bucketed.join(materialize(skewed), "bucket", "left").fillna(1, "parts")
    salted = sized.selectExpr(
        "*",
        "pmod(xxhash64(id), parts) AS own",
        "explode(sequence(0, parts - 1)) AS met",
    )
    tiled = salted.selectExpr(
        "bucket",
        "least(own, met) * parts + greatest(own, met) AS tile",
        "own",
        "id",
        "embedding",
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        parts = [
            tile.filter(pc.equal(tile["own"], salt)).sort_by("id")
            for salt in pc.unique(tile["own"])
        ]
        return pa.concat_tables(
            search(queries, candidates)
            for queries, candidates in zip(parts, reversed(parts))
        )

    tasks = max(
        int(bucketed.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        size // _ROWS_PER_TASK,
    )
    return (
        tiled.repartition(tasks, "bucket", "tile")
        .groupBy("bucket", "tile")
        .applyInArrow(search_tile, _PAIR_SCHEMA)
    )


def _find_local_neighbours(
    seekers: pa.Table,
    others: pa.Table,
    k: int,
    floor: float,
    recall: float | None,
    tile_rows: int,
) -> pa.Table:
    """Find up to ``k`` neighbours in ``others`` for each query vector in ``seekers``.

    Candidates are selected in single precision, then rescored exactly. All pairs are compared if ``recall`` is None or
    ``others`` has at most ``tile_rows`` rows.
    """
    left = _normalise_float32(seekers)
    right = left if seekers is others else _normalise_float32(others)
    use_lsh = recall is not None and len(right) > tile_rows
    planes, num_tables = (
        choose_lsh_params(len(right), floor, recall, max(tile_rows // 4, 1))
        if use_lsh
        else (0, 1)
    )
    candidates = [np.empty((3, 0), np.int64)]
    num_buffered = 0
    for table_idx in range(1, num_tables + 1):
        hash_fn = partial(
            _hyperplane_hash, planes, [seekers["bucket"][0].as_py(), table_idx]
        )
        for rows, columns in _iter_tiles(hash_fn(left), hash_fn(right), tile_rows):
            scores = left[rows] @ right[columns].T
            meets_threshold = scores >= floor - 1e-5
            if seekers is others and rows[0] == columns[0]:
                np.fill_diagonal(meets_threshold, False)
            idx = top_k_indices(scores, meets_threshold, k)
            candidates.append(
                np.stack(
                    [
                        rows[idx[0]],
                        columns[idx[1]],
                        np.rint(scores[idx] * 1e6).astype(np.int64),
                    ]
                )
            )
            if (num_buffered := num_buffered + len(idx[0])) > k * len(left):
                candidates = [_top_k_per_row(np.hstack(candidates), k)]
                num_buffered = 0
    rows, columns, _ = _top_k_per_row(np.hstack(candidates), k)
    exact_scores = np.empty(len(rows))
    for start in range(0, len(rows), _ROW_BATCH_SIZE):
        batch_slice = slice(start, start + _ROW_BATCH_SIZE)
        embeddings = seekers["embedding"].take(rows[batch_slice]), others[
            "embedding"
        ].take(columns[batch_slice])
        exact_scores[batch_slice] = np.einsum(
            "ij,ij->i", *map(unit_vectors, embeddings)
        )
    pairs = {
        "id": seekers["id"].take(rows),
        "neighbour_id": others["id"].take(columns),
        "similarity": exact_scores,
    }
    return pa.table(pairs).filter(exact_scores.round(6) >= floor)


def _normalise_float32(vectors: pa.Table) -> np.ndarray:
    batches = vectors.to_batches(_ROW_BATCH_SIZE)
    return np.concatenate(
        [unit_vectors(batch["embedding"]).astype(np.float32) for batch in batches]
    )


def _iter_tiles(
    left: np.ndarray, right: np.ndarray, tile_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of left and right indices with matching hashes, in ascending chunks of at most ``tile_rows``."""

    def chunk_by_hash(hashes: np.ndarray) -> dict[int, list[np.ndarray]]:
        order = np.argsort(hashes, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(hashes[order])) + 1)
        return {
            hashes[idx[0]]: [
                idx[i : i + tile_rows] for i in range(0, len(idx), tile_rows)
            ]
            for idx in groups
        }

    right_chunks = chunk_by_hash(right)
    return (
        tile
        for key, chunks in chunk_by_hash(left).items()
        for tile in product(chunks, right_chunks.get(key, ()))
    )


def _top_k_per_row(candidates: np.ndarray, k: int) -> np.ndarray:
    """Deduplicate stacked (row, column, score) entries and keep the top ``k`` per row; the lowest column wins ties."""
    distinct = candidates[
        :, np.unique(candidates[0] << 32 | candidates[1], return_index=True)[1]
    ]
    ranked = distinct[:, np.argsort((distinct[0] << 32) - distinct[2], kind="stable")]
    return ranked[
        :, np.arange(ranked.shape[1]) - np.searchsorted(ranked[0], ranked[0]) < k
    ]

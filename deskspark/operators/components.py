"""Connected components in a logarithmic number of iterations, regardless of graph diameter.

Each task finds the local components of its chunk of edges. Nodes shared between chunks link those components
into a much smaller contracted graph, which is solved the same way. Representatives are chosen by a hash
that is salted per level, so no ordering of the ids can slow down the contraction.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.operators.staging import drop_materialized, materialize, materialize_with
from deskspark.session import ship_package

_BATCHES_PER_CHUNK = 100
_MIN_TASK_EDGES = 100_000


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each (``source``, ``target``) edge in both directions."""
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def connected_components(
    edges: DataFrame, batches_per_stretch: int = _BATCHES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by the id of one member node.

    A task holds at most ``batches_per_stretch`` Arrow batches of edges in memory at a time.
    """
    ship_package(edges.sparkSession)
    roots_schema = edges.selectExpr("source AS node", "target AS root").schema

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _map_nodes_to_roots(pa.Table.from_batches(chunk))
            for chunk in batched(batches, batches_per_stretch)
        )

    levels, edge_count = [], None
    while True:
        partitioned_df = add_reverse_edges(edges).repartitionByRange("source", "target")
        # Tiny partitions barely contract the graph, so coalesce when few edges remain.
        partitioned_df = (
            partitioned_df.coalesce(edge_count // _MIN_TASK_EDGES + 1)
            if edge_count
            else partitioned_df
        )
        sorted_df = partitioned_df.sortWithinPartitions("source")
        hash_cols = (
            F.xxhash64(name, F.lit(len(levels))).alias(f"{name}_draw")
            for name in ("source", "target")
        )
        roots_df = materialize(
            sorted_df.select("*", *hash_cols).mapInArrow(find_roots, roots_schema)
        )
        levels.append(
            materialize(roots_df.groupBy("node").agg(F.min("root").alias("component")))
        )
        contracted_df = (
            roots_df.join(levels[-1], "node")
            .filter("root <> component")
            .drop("node")
            .distinct()
        )
        edges, edge_count = materialize_with(
            contracted_df.toDF("source", "target"), F.count("*")
        )
        drop_materialized(roots_df)
        if not edge_count:
            break

    labels_df = levels.pop()
    for level_df in reversed(levels):
        joined_df = level_df.join(
            labels_df.selectExpr("node AS component", "component AS above"),
            "component",
            "left",
        )
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(above, component) AS component")
        )
    return labels_df


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, given zero-based edge endpoints ``left`` and ``right``."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _map_nodes_to_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the node with the lowest hash in its local component."""
    endpoints = pc.dictionary_encode(
        pa.concat_arrays([*edges["source"].chunks, *edges["target"].chunks])
    )
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate(
        [edges["source_draw"].to_numpy(), edges["target_draw"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    roots = find_local_roots(len(hashes), *np.argsort(hash_order)[codes].reshape(2, -1))
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})

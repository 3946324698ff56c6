"""Cluster near-duplicate documents using 64-bit SimHash fingerprints and multi-index hashing.

Fingerprints within a small Hamming distance are even closer in at least one segment. Each segment has its own hash
table. A fingerprint probes a small Hamming ball around each of its segments, and the resulting candidates are
verified using the full 64-bit distance.
"""

import string
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.functions.literals import literal_array
from deskspark.llm.texts import shingles, prepare_texts, bind_once, exclude_documents
from deskspark.operators.components import connected_components, find_local_roots
from deskspark.operators.staging import (
    drop_materialized,
    repartition_for_fan_out,
    broadcast_if_small,
    materialize,
)
from deskspark.session import ship_package

_HASH_BATCH_SIZE = 65_535
_LOOKUP_BATCH_SIZE = 2_048


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint`` for each row.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace, and only A-Z are lowercased. Text with no words has fingerprint 0.
    """
    ship_package(docs.sparkSession)
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    hashes = F.transform(
        bind_once(words, lambda tokens: shingles(tokens, shingle_words)),
        lambda shingle: F.xxhash64(shingle),
    )
    hashed = prepare_texts(docs).select("doc_id", hashes.alias("hashes"))
    return hashed.mapInArrow(
        _compute_majority_bits, "doc_id bigint, fingerprint bigint"
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null, empty and blank texts all
    have fingerprint 0 and form one cluster. Duplicate rows are preserved. A row with a null ID is assigned to a
    cluster but never supplies its ``component_id``. Other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = build_hamming_edges(
        unique_fingerprints.select("fingerprint"), max_distance, segments
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(unique_fingerprints.join(components, "fingerprint"))
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    labelled = unique_fingerprints.join(
        members.drop("first_id").join(materialize(min_ids), "component"),
        "fingerprint",
        "left",
    )
    clusters = materialize(
        labelled.select(
            "fingerprint", F.least("linked_id", "first_id").alias("component_id")
        )
    )
    return fingerprints.join(clusters.hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum ID in each cluster and preserving all columns.

    If several rows share that ID, only one is kept. Rows with a null ID cannot be identified and are all kept.
    """
    grouped_by_id = cluster_near_duplicates(docs, shingle_words, max_distance).groupBy(
        "doc_id"
    )
    id_stats = materialize(
        grouped_by_id.agg(
            F.expr("doc_id = max(component_id) AS is_first"), F.count("*").alias("rows")
        )
    )
    duplicate_id_docs = docs.join(
        broadcast_if_small(id_stats.filter("is_first AND rows > 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    passthrough_docs = exclude_documents(
        docs, id_stats.filter("NOT is_first OR rows > 1")
    )
    return passthrough_docs.unionByName(duplicate_id_docs.dropDuplicates(["doc_id"]))


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 2,
    tile_size: int = 1_024,
) -> DataFrame:
    """Return ``source``/``target`` edges with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint``. Skewed hash buckets are salted into tiles of about
    ``tile_size`` fingerprints. Each task reduces its matches to a spanning forest to avoid emitting every pair in a
    cluster.
    """
    if segments not in (2, 4, 8) or max_distance < 0:
        raise ValueError("segments must be 2, 4 or 8, and max_distance at least 0")
    entries = fingerprints.select(
        "fingerprint", F.explode(_keys(segments, [0] * segments)).alias("key")
    )
    skewed_keys = (
        entries.groupBy("key")
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1))).alias(
        "tile"
    )
    salted = entries.join(materialize(skewed_keys), "key", "left").select(
        "key", salt, "fingerprint"
    )
    hash_table = materialize(
        salted.repartition("key", "tile")
        .groupBy("key", "tile")
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    # If every segment differed by more than its radius, the fingerprints would differ by more than max_distance.
    radii = [(max_distance - segment) // segments for segment in range(segments)]
    probes = repartition_for_fan_out(fingerprints, "fingerprint").select(
        "fingerprint", F.explode(_keys(segments, radii)).alias("key")
    )
    neighbours = F.filter(
        "members",
        lambda other: F.bit_count(other.bitwiseXOR(F.col("fingerprint"))).between(
            1, max_distance
        ),
    )
    # Force a sort-merge join: Spark estimates the probe side from its size before the explode, and would broadcast
    # dozens of times more data than estimated.
    candidates = probes.join(hash_table.hint("merge"), "key").filter(
        F.col("members") != F.array("fingerprint")
    )
    matches = candidates.select("fingerprint", neighbours.alias("near"))
    ship_package(fingerprints.sparkSession)
    edges = materialize(
        matches.mapInArrow(_forests, "source bigint, target bigint").distinct()
    )
    drop_materialized(hash_table)
    return edges


def _keys(segments: int, radii: list[int]) -> Column:
    """Return the probe keys within each segment's Hamming radius. By symmetry, larger keys can be skipped."""
    segment_bits = 64 // segments

    def build_probe_keys(segment: int, radius: int) -> Column:
        segment_key = F.shiftrightunsigned(
            "fingerprint", segment * segment_bits
        ).bitwiseAND((1 << segment_bits) - 1) + (segment << segment_bits)
        xor_masks = (
            sum(1 << bit for bit in bits)
            for n in range(radius + 1)
            for bits in combinations(range(segment_bits), n)
        )
        keys = F.transform(
            literal_array(xor_masks, "bigint"),
            lambda mask: segment_key.bitwiseXOR(mask),
        )
        return F.filter(keys, lambda key: key <= segment_key)

    return F.concat(
        *(build_probe_keys(segment, radius) for segment, radius in enumerate(radii))
    )


def _compute_majority_bits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hash_bytes = batch["hashes"].values.to_numpy().view(np.uint8).reshape(-1, 8)
        offsets = batch["hashes"].offsets.to_numpy()
        bit_counts = np.zeros((len(batch), 64), np.int64)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            for chunk_start in range(start, end, _HASH_BATCH_SIZE):
                bits = np.unpackbits(
                    hash_bytes[chunk_start : min(chunk_start + _HASH_BATCH_SIZE, end)]
                )
                bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprints = np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(
            np.int64
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _LOOKUP_BATCH_SIZE):
            chunk = batch.slice(start, _LOOKUP_BATCH_SIZE)
            sources = np.repeat(
                chunk["fingerprint"].to_numpy(),
                chunk["near"].value_lengths().to_numpy(),
            )
            nodes, endpoints = np.unique(
                np.append(sources, chunk["near"].flatten().to_numpy()),
                return_inverse=True,
            )
            roots = nodes[
                find_local_roots(
                    len(nodes), endpoints[: len(sources)], endpoints[len(sources) :]
                )
            ]
            yield pa.record_batch(
                {"source": nodes[nodes != roots], "target": roots[nodes != roots]}
            )

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from deskspark.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    cluster_near_duplicates,
)
from deskspark.operators.staging import materialize
from deskspark.sources.tables import create_local_df
from tests.llm.corpus import documents, make_text
from tests.support import column, collect_records


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.sum(hashes >> np.uint64(bit) & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def test_clusters_match_brute_force(spark):
    base_texts = [make_text(n, 400) for n in range(12)]
    near_duplicates = [
        text.replace(text.split()[i], "changed", 1)
        for text in base_texts
        for i in (50, 200, 350)
    ]
    edge_cases = [
        None,
        "",
        " \t\x0b",
        "One",
        "ONE",
        "two words É",
        "two words",
        make_text(99, 70_000),
        base_texts[0].upper(),
    ]
    texts = base_texts + near_duplicates + edge_cases + [base_texts[1]] * 30
    fingerprints = list(map(plain_simhash, texts))
    expected_edges = (
        pair
        for pair in combinations(range(len(texts)), 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 3
    )
    rows = collect_records(cluster_near_duplicates(documents(spark, texts)), "doc_id")
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert {
        row["doc_id"]: row["component_id"] for row in rows
    } == reference_connected_components(range(len(texts)), expected_edges)


@pytest.mark.parametrize(("max_distance", "segments"), [(3, 2), (4, 2), (2, 4)])
def test_dense_tile_edges_match_brute_force_connectivity(
    spark, many_partitions, max_distance, segments
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(bit_width), rng.randint(1, 6)))
        for bit_width in [64, 20] * 250
    )
    fingerprints = sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = build_hamming_edges(
        fingerprints_df, max_distance, segments, tile_size=8
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_deduplication_keeps_one_row_per_cluster(spark):
    first_text = make_text(1, 50)
    second_text = make_text(2, 50)
    docs_df = documents(
        spark,
        [first_text, first_text, first_text, second_text, None, "", "no id"],
        [5, 3, 3, 4, 8, 9, None],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert column(deduplicated_df, "doc_id") == [3, 4, 8, None]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_lookups_and_hash_tables_are_never_broadcast(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(
        "deskspark.llm.simhash.materialize", capture_plan_and_materialize
    )
    drop_near_duplicates(documents(spark, [make_text(n, 30) for n in range(20)]))
    (lookup_plan,) = (plan for plan in plans if "_forests" in plan)
    assert "Broadcast" not in lookup_plan


def test_clusters_are_joined_to_documents_without_broadcast(spark):
    clusters_df = cluster_near_duplicates(
        documents(spark, [make_text(n, 30) for n in range(20)])
    )
    assert (
        "Broadcast" not in clusters_df._jdf.queryExecution().executedPlan().toString()
    )

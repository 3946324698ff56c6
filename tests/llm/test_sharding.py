from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deskspark.llm.sharding import assign_shards, compute_shard_capacities, write_shards
from tests.llm.corpus import documents
from tests.support import collect_records


def make_doc_id_df(spark, num_rows: int):
    return spark.range(num_rows).toDF("doc_id")


def assert_contiguous_slots(rows: list[dict]) -> None:
    sizes = Counter(row["shard"] for row in rows)
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (s, slot) for s in sizes for slot in range(sizes[s])
    }


def test_assigns_rows_to_next_shard_on_ring_with_capacity(spark, many_partitions):
    nodes_df = spark.range(16).select(
        "id", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("shard")
    )
    ring = sorted(nodes_df.select(F.xxhash64("shard", "id"), "shard").collect())
    keys_df = make_doc_id_df(spark, 503).select(
        F.xxhash64(F.lit("turn"), "doc_id"), F.xxhash64("doc_id"), "doc_id"
    )
    pending_keys = sorted(keys_df.collect())
    capacities = compute_shard_capacities(503, 5)
    keys_by_shard = defaultdict(list)
    while pending_keys:
        available_nodes = [
            node for node in ring if len(keys_by_shard[node[1]]) < capacities[node[1]]
        ]
        overflow_keys = []
        for key in pending_keys:
            shard = available_nodes[
                bisect_left(available_nodes, (key[1],)) % len(available_nodes)
            ][1]
            (
                keys_by_shard[shard]
                if len(keys_by_shard[shard]) < capacities[shard]
                else overflow_keys
            ).append(key)
        pending_keys = overflow_keys

    assignments = assign_shards(
        make_doc_id_df(spark, 503).repartition(7), 5, virtual_nodes=16
    ).collect()
    assert set(assignments) == {
        (key[2], shard, slot)
        for shard in keys_by_shard
        for slot, key in enumerate(keys_by_shard[shard])
    }
    assert sorted(map(len, keys_by_shard.values())) == [100, 100, 101, 101, 101]


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        collect_records(
            assign_shards(make_doc_id_df(spark, 5_000), n, slack=0.05), "doc_id"
        )
        for n in (10, 11)
    )
    assert max(Counter(row["shard"] for row in before).values()) <= 525
    assert (
        sum(old["shard"] != new["shard"] for old, new in zip(before, after))
        < 1.5 * 5_000 / 11
    )


def test_balances_hot_key_and_preserves_columns_for_edge_case_rows(spark, tmp_path):
    texts = (
        ["hot"] * 40 + [None, "", "long " * 100_000] + [f"text {n}" for n in range(17)]
    )
    docs_df = documents(spark, texts, [*range(56), 1, 1, None, None]).withColumn(
        "shard", F.lit("old")
    )
    assigned_df = assign_shards(docs_df, 4, key="text")
    assert assigned_df.columns == [*docs_df.columns[:-1], "shard", "slot"]
    assert (
        list(Counter(row["shard"] for row in collect_records(assigned_df)).values())
        == [15] * 4
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert_contiguous_slots(
        collect_records(spark.read.parquet(str(tmp_path / "shards")))
    )


def test_fewer_rows_than_shards(spark):
    assert sorted(
        row.shard for row in assign_shards(make_doc_id_df(spark, 2), 40).collect()
    ) == [0, 1]
    assert assign_shards(documents(spark, []), 40).count() == 0
    with pytest.raises(ValueError, match="virtual nodes"):
        assign_shards(make_doc_id_df(spark, 2), 0)

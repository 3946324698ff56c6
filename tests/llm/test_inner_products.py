import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deskspark.llm import inner_products
from deskspark.llm.inner_products import Vectors, scan_top_k, find_top_inner_products
from deskspark.llm.queries import top_scoring_vectors
from deskspark.sources.tables import create_local_df


def make_vector_df(spark, rows, element_type: str = "bigint"):
    df = create_local_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    return df.withColumns(
        dict.fromkeys(("id", "vector", "score", "rank"), F.lit("extra"))
    )


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = (
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_search_matches_brute_force_across_blocks_and_bands(
    spark, many_partitions, spread
):
    rng = np.random.default_rng(0)
    vectors = (
        (rng.normal(size=(1_500, 12)) * rng.lognormal(1, spread, (1_500, 1)))
        .astype(int)
        .tolist()
    )
    rows = list(enumerate([[0] * 12, [], [-5], *vectors, *[vectors[0]] * 700]))
    query_rows = rows[:4] + rows[50::50]
    top_k_df = find_top_inner_products(
        make_vector_df(spark, query_rows),
        make_vector_df(spark, rows + rows[:9]),
        5,
        band_values=4_000,
        block_queries=16,
    )
    assert sorted(top_k_df.collect()) == brute_force_top_k(query_rows, rows, 5)


def test_pruning_skips_most_inner_products(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(20_000, 32))
        * np.geomspace(1, 0.1, 32)
        * rng.lognormal(0, 0.3, (20_000, 1))
    )
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    table = pa.table({"id": np.arange(len(vectors)), "vector": list(vectors)})
    queries, candidates = (
        Vectors.of(rows, np.eye(32), 12) for rows in (table.slice(10_000, 50), table)
    )
    original_products = inner_products._products
    evaluated = []
    monkeypatch.setattr(
        inner_products,
        "_products",
        lambda *args: evaluated.extend(args[1]) or original_products(*args),
    )
    ids = scan_top_k(queries, candidates, np.full(50, -np.inf), 3, skip_own_id=False)[1]
    assert np.array_equal(
        ids.reshape(50, 3), np.argsort(-queries.values @ vectors.T)[:, :3]
    )
    assert len(evaluated) < 0.02 * 50 * len(vectors)


def test_invalid_vectors_are_excluded(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, [-1.0, 0.0]),
        (3, [9.0, None]),
        (4, [float("inf"), 0.0]),
    ]
    rows += [(50, None), (100, [float("nan"), 1.0]), (None, [1.0, 1.0])]
    make_vector_df(spark, rows, "float").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert sorted(top_scoring_vectors(spark, str(tmp_path)).collect()) == [
        (0, 1, 1, 127 * 256),
        (0, 2, 2, -128 * 256),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    nonempty_df = make_vector_df(spark, [(1, [0.5])], "double")
    empty_df = make_vector_df(spark, [], "double")
    assert (
        find_top_inner_products(nonempty_df, empty_df, 3).count()
        == find_top_inner_products(empty_df, nonempty_df, 3).count()
        == 0
    )

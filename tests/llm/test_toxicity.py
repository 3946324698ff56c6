import numpy as np
import pytest

from deskspark.llm.blockmax import BlockMaxIndex
from deskspark.llm.queries import toxicity_scores
from deskspark.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity_model,
    score_toxicity,
    compute_tfidf_vector,
)
from deskspark.sources.tables import read_table, create_local_df
from tests.llm.corpus import documents, make_text
from tests.support import collect_records

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_sparse_vectors(num_vectors: int, num_terms: int, seed: int) -> list:
    rng = np.random.default_rng(seed)
    term_arrays = (
        np.sort(rng.choice(num_terms, rng.integers(0, 5), replace=False))
        for _ in range(num_vectors)
    )
    return [
        compute_tfidf_vector(
            terms, rng.integers(1, 3, len(terms)), np.linspace(1, 3, num_terms)
        )
        for terms in term_arrays
    ]


@pytest.mark.parametrize("k", [1, 7, 5_000])
def test_index_search_matches_brute_force(k):
    vectors = make_sparse_vectors(2_000, 25, seed=1)
    dense = np.array([np.bincount(terms, weights, 25) for terms, weights in vectors])
    index = BlockMaxIndex(vectors, 25, block_size=16)
    for terms, weights in make_sparse_vectors(60, 25, seed=2):
        similarities = (dense[:, terms] @ weights).round(9)
        expected = [
            i
            for i in np.argsort(-similarities, kind="stable")[:k]
            if similarities[i] > 0
        ]
        assert index.nearest((terms, weights), k)[0].tolist() == expected


def test_index_search_prunes_most_blocks(monkeypatch):
    vectors = sorted(
        make_sparse_vectors(8_000, 25, seed=3), key=lambda vector: vector[0].tolist()
    )
    index = BlockMaxIndex(vectors, 25, block_size=16)
    scanned_blocks = []
    original_cosines = index._cosines
    monkeypatch.setattr(
        index,
        "_cosines",
        lambda query, blocks: scanned_blocks.extend(blocks)
        or original_cosines(query, blocks),
    )
    index.nearest(vectors[-1], 5)
    assert len(scanned_blocks) < 50


def test_scores_reflect_training_labels_and_include_evidence(spark):
    # "grumblo" and its variants are synthetic insults used for this test.
    texts = [
        make_text(n, 60) + (f" Grumblo{'xyz'[n % 3]} grumblo!" if n % 5 == 0 else "")
        for n in range(300)
    ]
    labels_df = create_local_df(
        spark,
        [*((n, int(n % 5 == 0)) for n in range(300)), (1, None), (None, 1), (999, 1)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(
        documents(spark, texts), labels_df, ToxicitySettings(max_examples=200)
    )
    assert 190 < model.examples[:, 1].sum() <= 200

    toxic_text = make_text(900, 50) + " grumblos, grumblo"
    unseen_texts = [
        toxic_text,
        toxic_text,
        make_text(901, 50),
        None,
        "",
        make_text(902, 200_000),
        make_text(903, 200_000) + " grumblo" * 3,
    ]
    rows = collect_records(
        model.score(documents(spark, unseen_texts, [0, 0, 1, 2, 3, 4, None])), "doc_id"
    )
    assert [row["predicted"] for row in rows] == [1, 1, 0, 0, 0, 0, 1]
    assert (
        rows[0]["score"]
        > 0.9
        > 0.1
        > rows[2]["score"]
        >= rows[3]["score"]
        == rows[4]["score"]
    )
    assert "grumblo" in rows[0]["terms"]
    assert {example["example_id"] % 5 for example in rows[0]["evidence"]} == {0}
    assert rows[3]["evidence"] == []


def test_handles_empty_labels_or_documents(spark):
    scores_df = score_toxicity(
        documents(spark, ["some words", None]),
        create_local_df(spark, [], LABELS_SCHEMA),
    )
    assert [row["score"] for row in collect_records(scores_df)] == [0, 0]
    assert (
        score_toxicity(
            documents(spark, []), create_local_df(spark, [(0, 1)], LABELS_SCHEMA)
        ).count()
        == 0
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    scores, predictions, labels = np.array(
        held_out_df.select("score", "predicted", "toxic").collect()
    ).T
    assert 2 * (predictions @ labels) / (predictions.sum() + labels.sum()) >= 0.9
    assert np.mean((scores - labels) ** 2) < 0.02
    assert abs(scores.mean() - labels.mean()) < 0.02

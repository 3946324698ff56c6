"""Tests for exact and approximate vector search, sentence encoders and resolution drafts."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from deskspark.models.sentences import TextModel
from deskspark.operators import neighbours
from deskspark.operators.cosine import nearest
from deskspark.operators.neighbours import find_approximate_neighbours
from deskspark.plans.retrieval.drafts import INSTRUCTION, draft_resolutions
from deskspark.plans.retrieval.search import semantic_search
from deskspark.plans.retrieval.vectors import (
    approx_nearest_neighbours,
    sentence_embedding_backfill,
)
from deskspark.sources.tables import create_local_df
from tests.support import (
    column,
    make_df,
    add_row_numbers,
    collect_records,
    make_ticket,
    make_ticket_df,
    write_tables,
)


def make_clustered_vectors(
    num_vectors: int, num_clusters: int, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(num_clusters, 64))
    return (
        centres[np.arange(num_vectors) % num_clusters]
        + rng.normal(scale=0.4, size=(num_vectors, 64))
    ).astype(np.float32)


def name(number: int) -> str:
    return f"T{number:05}"


def compute_cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = (
        matrix.astype(float) / np.linalg.norm(matrix.astype(float), axis=1)[:, None]
        for matrix in (left, right)
    )
    return left @ right.T


def compute_exact_neighbour_pairs(vectors: np.ndarray) -> set[tuple[str, str]]:
    similarities = compute_cosine_similarities(vectors, vectors).round(6)
    np.fill_diagonal(similarities, -1)
    top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, :5]
    return {
        (name(i), name(j))
        for i, row in enumerate(top_indices)
        for j in row
        if similarities[i, j] >= 0.8
    }


def make_embedding_df(spark, vectors: np.ndarray, id_col: str = "id"):
    rows = [(name(i), vector.tolist()) for i, vector in enumerate(vectors)]
    return create_local_df(spark, rows, f"{id_col} string, embedding array<float>")


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_broadcast_and_tiled_exact_search_match_brute_force(spark, block_rows):
    queries = make_clustered_vectors(40, 5)
    candidates = np.tile(make_clustered_vectors(30, 5, seed=1), (3, 1))
    neighbours_df = nearest(
        make_embedding_df(spark, queries, "q"),
        make_embedding_df(spark, candidates),
        ("q", "id"),
        4,
        block_rows=block_rows,
    )
    top_indices = np.argsort(
        -compute_cosine_similarities(queries, candidates).round(6),
        axis=1,
        kind="stable",
    )[:, :4]
    assert [row["id"] for row in collect_records(neighbours_df, "q", "rank")] == list(
        map(name, top_indices.ravel())
    )


def test_approximate_search_handles_duplicate_and_invalid_vectors(spark, tmp_path):
    vectors = make_clustered_vectors(1500, 120)
    vectors[::3] = vectors[0]
    vector_rows = [
        {"ticket_id": name(i), "embedding": vector.tolist()}
        for i, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [0.0] * 64,
        [1.0],
        [float("nan")] * 64,
        [None] + [1.0] * 63,
    ]
    vector_rows += [
        {"ticket_id": f"bad{i}", "embedding": vector}
        for i, vector in enumerate(invalid_vectors)
    ]
    neighbour_rows = collect_records(
        approx_nearest_neighbours(
            spark, write_tables(tmp_path, ticket_vectors=vector_rows)
        )
    )

    actual_pairs = {(row["ticket_id"], row["neighbour_id"]) for row in neighbour_rows}
    exact_pairs = compute_exact_neighbour_pairs(vectors)
    assert (
        len(actual_pairs)
        == len(neighbour_rows)
        == len({(row["ticket_id"], row["neighbour_rank"]) for row in neighbour_rows})
    )
    assert len(actual_pairs & exact_pairs) >= 0.9 * len(exact_pairs)
    exact_similarities = compute_cosine_similarities(vectors, vectors)
    for row in neighbour_rows:
        assert row["similarity"] == pytest.approx(
            exact_similarities[int(row["ticket_id"][1:]), int(row["neighbour_id"][1:])],
            1e-12,
        )
        assert (
            row["ticket_id"] != row["neighbour_id"]
            and row["neighbour_rank"] <= 5
            and row["similarity"] > 0.7999
        )


def collect_neighbour_pairs(neighbours_df) -> set[tuple[str, str]]:
    return {(row["id"], row["neighbour_id"]) for row in collect_records(neighbours_df)}


def test_tiled_search_of_skewed_buckets_is_deterministic_with_high_recall(spark):
    vectors = make_clustered_vectors(600, 3)
    embeddings_df = make_embedding_df(spark, vectors)
    exact_pairs = compute_exact_neighbour_pairs(vectors)
    first_df, second_df = (
        find_approximate_neighbours(df, 5, 0.8, tile_rows=48)
        for df in (embeddings_df, embeddings_df.repartition(5))
    )
    assert collect_neighbour_pairs(first_df) == collect_neighbour_pairs(second_df)
    assert len(collect_neighbour_pairs(first_df) & exact_pairs) >= 0.93 * len(
        exact_pairs
    )


def test_shuffle_volume_is_bounded_regardless_of_hash_table_count(spark, monkeypatch):
    vectors = make_clustered_vectors(4000, 500)
    shuffled_row_counts = []
    original_search = neighbours._best_in_buckets

    def count_and_search(bucketed_df, *args):
        shuffled_row_counts.append(bucketed_df.count())
        return original_search(bucketed_df, *args)

    monkeypatch.setattr(neighbours, "_best_in_buckets", count_and_search)
    actual_pairs = collect_neighbour_pairs(
        find_approximate_neighbours(
            make_embedding_df(spark, vectors), 5, 0.8, tile_rows=32
        )
    )
    assert sum(shuffled_row_counts) <= 8 * len(vectors)
    assert len(
        actual_pairs & (exact_pairs := compute_exact_neighbour_pairs(vectors))
    ) >= 0.93 * len(exact_pairs)


def test_semantic_search_finds_backfilled_ticket(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setenv("DESKSPARK__DATA__ROOT", str(tmp_path / "lake"))
    subjects = {
        "given": "sync fails",
        "lacking": "invoice is wrong",
        "unusable": "cannot log in",
        "wordless": None,
    }
    (query_embedding,) = TextModel.load(
        spark, "sentence_encoder", str(data_root / "sf0.001")
    ).embed(["wrong invoice"], 256)
    data_dir = write_tables(
        tmp_path,
        ticket_rows=add_row_numbers(
            make_ticket(ticket_id=ticket_id, subject=subject, description="")
            for ticket_id, subject in subjects.items()
        ),
        ticket_vectors=[
            {"ticket_id": "given", "embedding": [1.0] * 64},
            {"ticket_id": "unusable", "embedding": [0.0]},
        ],
        search_requests=[{"request_id": 1, "embedding": query_embedding.tolist()}],
    )
    shutil.copy(data_root / "sf0.001" / "text_models.parquet", tmp_path)
    for _ in range(2):
        backfilled_df = sentence_embedding_backfill(spark, data_dir).drop("embedding")
        assert sorted(backfilled_df.collect()) == [
            ("lacking", "sentence_encoder"),
            ("unusable", "sentence_encoder"),
        ]
    ranked_ids = column(semantic_search(spark, data_dir), "ticket_id", "result_rank")
    assert ranked_ids[0] == "lacking" and sorted(ranked_ids) == [
        "given",
        "lacking",
        "unusable",
    ]


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message. Values are integers, strings or nested messages."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    def encode_field(number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(number * 8) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return encode_varint(number * 8 + 2) + encode_varint(len(payload)) + payload

    return b"".join(encode_field(*field) for field in fields)


def build_onnx_lookup_model(embeddings: np.ndarray) -> bytes:
    """Build a minimal ONNX encoder that looks up one row of ``embeddings`` per token."""
    weights = encode_protobuf_message(
        (1, embeddings.shape[0]),
        (1, embeddings.shape[1]),
        (2, 1),
        (8, "table"),
        (9, embeddings.tobytes()),
    )
    node = encode_protobuf_message(
        (1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather")
    )
    int64_type, float_type = (
        encode_protobuf_message((1, encode_protobuf_message((1, element_type))))
        for element_type in (7, 1)
    )
    input_info = encode_protobuf_message((1, "input_ids"), (2, int64_type))
    output_info = encode_protobuf_message((1, "states"), (2, float_type))
    graph = encode_protobuf_message(
        (1, node), (2, "lookup"), (5, weights), (11, input_info), (12, output_info)
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


def test_pretrained_encoder_pools_over_all_windows_of_long_text(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"[CLS]": 0, "sync": 1, "fails": 2}, "[CLS]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 0)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        build_onnx_lookup_model(np.eye(3, dtype=np.float32))
    )

    empty_embedding, long_embedding, short_embedding = TextModel.load(
        spark, str(tmp_path)
    ).embed(["", "sync " * 8 + "fails", "fails"], window=4)
    assert empty_embedding is None
    assert long_embedding == pytest.approx(np.array([3, 8, 1]) / np.sqrt(74))
    assert short_embedding == pytest.approx(np.array([1, 0, 1]) / np.sqrt(2))


def test_batched_completions_match_individual_completions(spark, data_root):
    generator = TextModel.load(spark, "draft_generator", str(data_root / "sf0.001"))
    prompts = ["sync fails", None, "the invoice is wrong " * 30, "", "cannot log in"]
    batched_completions = generator.complete(prompts, 20, end_token=2)
    assert batched_completions == [
        generator.complete([prompt], 20, end_token=2)[0] for prompt in prompts
    ]
    assert [bool(text) for text in batched_completions] == [
        True,
        False,
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("origin", ["quoted", "generated"])
def test_drafts_cite_only_helpful_tickets_and_matching_articles(
    spark, data_root, origin
):
    generator = (
        TextModel.load(spark, "draft_generator", str(data_root / "sf0.001"))
        if origin == "generated"
        else None
    )
    tickets_df = make_ticket_df(
        spark,
        {
            "ticket_id": "T1",
            "subject": "sync fails",
            "resolution": "Reset the sync.",
            "resolution_helpful": True,
        },
        {
            "ticket_id": "T2",
            "subject": "sync fails",
            "resolution": "Wait.",
            "resolution_helpful": False,
        },
        {
            "ticket_id": "T3",
            "subject": "sync fails",
            "resolution": None,
            "resolution_helpful": True,
        },
    )
    requests_df = make_df(
        spark,
        "search_requests",
        [{"request_id": 1, "query_text": "SYNC"}, {"request_id": 2}],
    )
    article = {"article_id": "A1", "title": "Sync help", "body": "Retry."}
    articles_df = make_df(spark, "kb_articles", [article, {"article_id": "A2"}])
    drafts_df = draft_resolutions(
        requests_df,
        tickets_df,
        make_df(spark, "ticket_vectors", []),
        articles_df,
        generator,
    )
    answered, unanswered = collect_records(drafts_df, "request_id")

    assert (answered["ticket_ids"], answered["article_ids"]) == (["T1"], ["A1"])
    context = "What resolved similar cases:\nT1: Reset the sync.\n\nArticles that may help:\nA1: Sync help. Retry."
    prompt = f"{INSTRUCTION}\n\n{context}\n\nRequest: SYNC"
    assert answered["draft"] == (
        generator.complete([prompt], 64, end_token=2)[0] if generator else context
    )
    assert answered["origin"] == origin
    assert unanswered == {
        "request_id": 2,
        "ticket_ids": [],
        "article_ids": [],
        "draft": None,
        "origin": None,
    }

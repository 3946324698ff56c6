import hashlib
import pickle
import random

import pyarrow.parquet as pq
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from deskspark.llm import bpe
from deskspark.llm.queries import bpe_round_trip
from deskspark.sources.tables import create_local_df
from tests.llm.corpus import documents, make_text
from tests.support import column, collect_records

EDGE_CASE_CHARS = "aelrst' \n\t1é漢🙂.\x00\x1c\x85  ́"
EDGE_CASE_TEXTS = [
    None,
    "",
    "  \n\n x ",
    "I'll <|endoftext|> 12345",
    "a" * 30_000,
    make_text(1, 50_000),
    EDGE_CASE_CHARS,
    EDGE_CASE_CHARS,
]


@settings(deadline=None, max_examples=300)
@given(
    st.text(EDGE_CASE_CHARS, max_size=40)
    | st.text(st.characters(exclude_categories=["Cn", "Cs"]))
)
def test_encoding_matches_tiktoken(tokenizer, library_encode, text):
    assert tokenizer.encode(text).tolist() == library_encode(text)


def test_prefix_table_encodes_every_prefix_and_extends_incrementally(
    tokenizer, library_encode
):
    piece = "internationalisationally" * 4
    prefix_table = tokenizer.last_tokens(piece.encode())
    for size in range(1, len(piece)):
        assert tokenizer.read_back(prefix_table[:size]) == library_encode(piece[:size])
        assert (
            tokenizer.last_tokens(piece.encode(), prefix_table[:size]) == prefix_table
        )


def test_encoding_matches_tiktoken_with_random_merge_ranks():
    rng = random.Random(0)
    for _ in range(40):
        merged_tokens = dict.fromkeys(
            bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(14)
        )
        ranks = {
            token: rank
            for rank, token in enumerate(
                [*(bytes([byte]) for byte in range(256)), *merged_tokens]
            )
        }
        reference = tiktoken.Encoding(
            "random",
            pat_str=bpe.SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        text = "".join(rng.choices("aaaabbbb.", k=400))
        assert bpe.Tokenizer(ranks).encode(text).tolist() == reference.encode_ordinary(
            text
        )


def test_unpickling_reuses_cached_tokenizer_until_it_changes(tokenizer):
    def pickle_round_trip(original: bpe.Tokenizer) -> bpe.Tokenizer:
        return pickle.loads(pickle.dumps(original))

    assert pickle_round_trip(tokenizer) is pickle_round_trip(tokenizer)
    byte_tokenizer = bpe.Tokenizer({bytes([byte]): byte for byte in range(256)})
    assert pickle_round_trip(byte_tokenizer).encode("the").tolist() == list(b"the")
    assert pickle_round_trip(bpe.Tokenizer(tokenizer.ranks, pattern="(?s).")).split(
        "the"
    ) == list("the")
    assert pickle_round_trip(tokenizer).encode("the").tolist() == [
        tokenizer.ranks[b"the"]
    ]


def test_edge_case_documents_round_trip(spark, tokenizer, library_encode):
    docs_df = documents(spark, EDGE_CASE_TEXTS, [0, 1, 2, 3, 4, 5, None, None])
    rows = collect_records(
        bpe.decode_documents(bpe.encode_documents(docs_df, tokenizer), tokenizer),
        "doc_id",
    )
    assert [row["token_ids"] for row in rows] == [
        library_encode(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert [row["decoded"] for row in rows] == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    assert (
        bpe.decode_documents(
            bpe.encode_documents(documents(spark, []), tokenizer), tokenizer
        ).count()
        == 0
    )


def test_unknown_ids_decode_to_null(spark, tokenizer):
    token_id_lists = [None, [-1], [10**6], [None], [], [tokenizer.ranks[b"a"]]]
    encoded_df = create_local_df(
        spark, enumerate(token_id_lists), "doc_id int, token_ids array<int>"
    )
    assert column(bpe.decode_documents(encoded_df, tokenizer), "decoded", "doc_id") == [
        None
    ] * 4 + [b"", b"a"]


def test_appends_and_edits_match_full_reencoding(spark, tokenizer, library_encode):
    rng = random.Random(2)

    def make_random_text(max_length: int) -> str:
        return "".join(
            rng.choices(EDGE_CASE_CHARS[:12] + "aelrst", k=rng.randint(0, max_length))
        )

    cases = [
        (
            n,
            make_random_text(25),
            make_random_text(6),
            offset := rng.randint(0, 25),
            offset + rng.randint(0, 4),
            make_random_text(3),
        )
        for n in range(1_500)
    ]
    changes_df = create_local_df(
        spark,
        cases,
        "doc_id bigint, text string, suffix string, start int, end int, replacement string",
    )
    prefix_tables_df = bpe.build_prefix_tables(changes_df, tokenizer)
    for transform in (bpe.append_text, bpe.replace_text):
        prefix_tables_df = transform(
            prefix_tables_df.join(changes_df.drop("text"), "doc_id"), tokenizer
        )
    expected = [
        (text + suffix)[:start] + replacement + (text + suffix)[end:]
        for _, text, suffix, start, end, replacement in cases
    ]
    rows = collect_records(prefix_tables_df, "doc_id")
    assert [row["token_ids"] for row in rows] == list(map(library_encode, expected))
    assert rows == collect_records(
        bpe.build_prefix_tables(documents(spark, expected), tokenizer), "doc_id"
    )


def test_job_hashes_token_ids_and_decoded_bytes(spark, data_root, library_encode):
    data_dir = data_root / "sf0.001"
    texts = (
        pq.read_table(data_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for row, text in zip(
        collect_records(bpe_round_trip(spark, str(data_dir)), "doc_id"),
        texts,
        strict=True,
    ):
        assert (
            row["ids_sha256"]
            == hashlib.sha256(
                ",".join(map(str, library_encode(text))).encode()
            ).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()

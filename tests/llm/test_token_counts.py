import random

import numpy as np

from deskspark.llm.token_counts import (
    SegmentTree,
    apply_edits,
    build_count_trees,
    with_edits,
)
from deskspark.operators.staging import materialize
from deskspark.sources.tables import create_local_df
from tests.llm.corpus import documents, make_text
from tests.support import collect_records

EDITS_SCHEMA = "doc_id bigint, start int, end int, replacement string"


def test_token_counts_stay_exact_across_edit_batches(spark, tokenizer, library_encode):
    rng = random.Random(0)

    def make_random_text(max_length: int) -> str:
        return "".join(rng.choices("aelrst''  \n\n1é🙂.", k=rng.randint(0, max_length)))

    texts = [make_random_text(60) for _ in range(600)]
    trees_df = build_count_trees(documents(spark, texts), tokenizer, leaf_pieces=2)
    for _ in range(4):
        edits = []
        for doc_id, old_text in enumerate(texts):
            offsets = sorted(rng.choices(range(len(old_text) + 1), k=4))
            for start, end in reversed(dict([offsets[:2], offsets[2:]]).items()):
                edits.append(
                    (
                        doc_id,
                        start,
                        end,
                        replacement := make_random_text(rng.choice([2, 2, 40])),
                    )
                )
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        trees_df = materialize(
            apply_edits(
                with_edits(trees_df, create_local_df(spark, edits, EDITS_SCHEMA)),
                tokenizer,
                leaf_pieces=2,
            )
        )
        rows = collect_records(trees_df, "doc_id")
        assert [(row["text"], row["n_tokens"]) for row in rows] == [
            (text, len(library_encode(text))) for text in texts
        ]
    for sums in (np.array(SegmentTree.from_bytes(row["tree"]).sums) for row in rows):
        assert np.array_equal(sums[1 : len(sums) // 2], sums[2::2] + sums[3::2])


def test_edit_in_long_text_reencodes_only_a_small_region(
    spark, tokenizer, library_encode
):
    trees_df = build_count_trees(documents(spark, [make_text(1, 100_000)]), tokenizer)
    (row,) = collect_records(
        apply_edits(
            with_edits(
                trees_df,
                create_local_df(spark, [(0, 250_000, 250_010, "new")], EDITS_SCHEMA),
            ),
            tokenizer,
        )
    )
    assert row["n_tokens"] == len(library_encode(row["text"]))
    assert row["n_reencoded"] < 400


def test_handles_edge_case_rows_and_invalid_edits(spark, tokenizer):
    docs_df = documents(
        spark,
        [None, "", "one two three", "same", "same", "no id"],
        [0, 1, 2, 3, 3, None],
    )
    edits = [
        (0, 0, 0, "now"),
        (2, 0, 4, None),
        (2, 0, 4, None),
        (2, 2, 6, "overlap"),
        (2, 9, 99, "outside"),
    ]
    edits += [
        (2, None, 1, "x"),
        (2, 8, 7, "backwards"),
        (3, 4, 4, " again"),
        (None, 0, 1, "x"),
        (8, 0, 0, "x"),
    ]
    rows = collect_records(
        apply_edits(
            with_edits(
                build_count_trees(docs_df, tokenizer),
                create_local_df(spark, edits, EDITS_SCHEMA),
            ),
            tokenizer,
        ),
        "doc_id",
    )
    assert [
        (row["text"], row["n_tokens_before"], row["n_tokens"], row["n_edits"])
        for row in rows
    ] == [
        ("now", 0, 1, 1),
        ("", 0, 0, 0),
        ("two three", 3, 2, 1),
        ("same again", 2, 3, 1),
        ("same again", 2, 3, 1),
        ("no id", 2, 2, 0),
    ]
    empty_df = with_edits(
        build_count_trees(documents(spark, []), tokenizer),
        create_local_df(spark, [], EDITS_SCHEMA),
    )
    assert apply_edits(empty_df, tokenizer).count() == 0

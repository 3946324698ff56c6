import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from deskspark.llm.cgk import (
    BenchmarkIndex,
    Walks,
    _hash_bigrams,
    find_closest_substring,
)
from deskspark.llm.decontamination import (
    MatchSettings,
    find_benchmark_matches,
    flag_contamination,
)
from deskspark.sources.tables import create_local_df
from tests.llm.corpus import documents, make_text
from tests.support import collect_records

BENCHMARK_SCHEMA = "item_id bigint, text string"


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for left_token in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_token in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_token != right_token),
                )
            )
    return row[-1]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["other"], ["other", words[position]]]
        )
    return words


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=6),
    st.lists(st.integers(0, 3), max_size=9),
)
def test_closest_substring_matches_brute_force(item, text):
    substrings = (
        (text[start:end], end)
        for end in range(len(text) + 1)
        for start in range(end + 1)
    )
    assert find_closest_substring(np.array(item), np.array(text)) == min(
        (edit_distance(item, s), end) for s, end in substrings
    )


def test_keys_collide_more_often_for_fewer_edits():
    rng = np.random.default_rng(0)
    words, unrelated_words = rng.integers(1 << 64, size=(2, 50), dtype=np.uint64)
    walks = Walks.draw(40, 2_000, rng)
    variants = (
        words,
        np.delete(words, 20),
        np.delete(words, range(3, 40, 5)),
        unrelated_words,
    )
    collision_rates = [
        np.mean(walks.keys(variant, np.array([0])) == walks.keys(words, np.array([0])))
        for variant in variants
    ]
    assert (
        1
        == collision_rates[0]
        > collision_rates[1]
        > collision_rates[2]
        > collision_rates[3]
        == 0
    )


def test_recall_at_max_edit_rate():
    rng = random.Random(1)
    items = [make_text(n, 10 + n % 60).split() for n in range(300)]
    index = BenchmarkIndex(items, max_edit_rate=0.2, recall=0.99, seed=0)
    num_hits = 0
    for item_id, item in enumerate(items):
        words = (
            make_text(1_000 + item_id, 80).split()
            + apply_random_edits(item, len(item) // 5, rng)
            + make_text(-1, item_id % 3).split()
        )
        for _, matched_id, distance, start, end in index.find([words]):
            assert (
                edit_distance(items[matched_id], words[start:end])
                == distance
                <= len(items[matched_id]) // 5
            )
            num_hits += matched_id == item_id
    assert num_hits >= 0.97 * len(items)


def test_items_of_any_length_are_found():
    items = [
        make_text(length, length).split() for length in (*range(1, 12), 129, 3_000)
    ]
    index = BenchmarkIndex(items, max_edit_rate=0.2, recall=0.99, seed=0)
    texts = [
        [
            "before",
            *apply_random_edits(item, len(item) // 10, random.Random(0)),
            "after",
        ]
        for item in items
    ]
    assert {match[:2] for match in index.find(texts)} >= {
        (item_id, item_id) for item_id in range(len(items))
    }


def test_matches_edge_case_documents_across_index_partitions(spark):
    first_item = make_text(1, 30)
    second_item = make_text(2, 20)
    benchmark_df = create_local_df(
        spark,
        [
            (1, first_item),
            (2, second_item),
            (3, second_item),
            (4, None),
            (5, "?!"),
            (1, first_item),
        ],
        BENCHMARK_SCHEMA,
    )
    texts = [
        f"{make_text(10, 7)} {first_item.upper().replace(' ', ', ')}.",
        f"{make_text(11, 150_000)} {second_item}",
        " ".join(first_item.split()[:10] + ["changed"] * 2 + first_item.split()[12:]),
        " ".join(first_item.split()[:15]),
        make_text(12, 500),
        None,
        "",
    ]
    rows = collect_records(
        find_benchmark_matches(
            documents(spark, texts), benchmark_df, MatchSettings(index_words=35)
        ),
        "doc_id",
        "item_id",
    )
    assert [tuple(row.values()) for row in rows] == [
        (0, 1, 0, 7, 37),
        (1, 2, 0, 150_000, 150_020),
        (1, 3, 0, 150_000, 150_020),
        (2, 1, 2, 0, 30),
    ]


def test_handles_duplicate_rows_and_empty_inputs(spark):
    benchmark_df = create_local_df(spark, [(7, "two words")], BENCHMARK_SCHEMA)
    docs_df = documents(
        spark, ["Two words", "Two words", "two other words", None], [1, 1, 2, None]
    )
    rows = collect_records(flag_contamination(docs_df, benchmark_df), "doc_id")
    assert [(row["contaminated"], row["item_ids"]) for row in rows] == [
        (True, [7])
    ] * 2 + [(False, [])] * 2
    assert (
        flag_contamination(docs_df, benchmark_df.limit(0))
        .filter("contaminated")
        .count()
        == 0
    )
    assert flag_contamination(documents(spark, []), benchmark_df).count() == 0


def test_out_of_vocabulary_text_is_pruned_before_embedding():
    index = BenchmarkIndex(
        [make_text(n, 20).split() for n in range(50)],
        max_edit_rate=0.2,
        recall=0.9,
        seed=0,
    )
    bigram_hashes = _hash_bigrams(index._coded(["foreign"] * 100))
    assert not bigram_hashes.any() and not any(
        len(table.possible_starts(bigram_hashes)) for table in index.tables
    )

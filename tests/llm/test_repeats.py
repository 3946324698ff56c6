import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import pytest

from deskspark.llm.doubling import _pair_ranks, rank_repeated_runs
from deskspark.llm.queries import repeated_substring_removal
from deskspark.llm.repeats import remove_repeated_spans
from deskspark.sources.tables import create_local_df
from tests.llm.corpus import documents, make_text
from tests.support import collect_records


def brute_force_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[int, bytes]]:
    """Return the number of removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[offset : offset + length]
        for data in encoded
        for offset in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if window_counts[data[offset : offset + length]] > 1:
                removal_mask[offset : offset + length] = b"\1" * length
        results.append(
            (
                sum(key for key, _ in groupby(removal_mask)),
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results


def run_remove_repeats(docs_df, **options) -> list[tuple[int, bytes]]:
    return [
        (len(row["spans"]), row["kept"])
        for row in collect_records(remove_repeated_spans(docs_df, **options), "doc_id")
    ]


def test_runs_share_rank_if_and_only_if_equal(spark):
    rng = random.Random(0)
    rows = []
    positions_by_run = defaultdict(set)
    for sequence in range(40):
        symbols = "".join(rng.choices("aaaab", k=50))
        for position, symbol in enumerate(symbols):
            size = min(rng.choice([0, 1, 3, 4, 7, 11]), 50 - position)
            rows.append((sequence, position, symbol, size, 11, 1))
            positions_by_run[symbols[position : position + size]].add(
                (sequence, position)
            )
    positions_by_rank = defaultdict(set)
    schema = "sequence int, place int, symbol string, size int, longest int, copies int"
    for row in rank_repeated_runs(create_local_df(spark, rows, schema)).collect():
        positions_by_rank[row.rank].add((row.sequence, row.place))
    assert sorted(map(sorted, positions_by_rank.values())) == sorted(
        sorted(positions)
        for run, positions in positions_by_run.items()
        if run and len(positions) > 1
    )


@pytest.mark.parametrize(("length", "group_rows"), [(14, 2_000), (37, 3)])
def test_dense_repeat_removal_matches_brute_force(spark, length, group_rows):
    rng = random.Random(length)
    source_text = "".join(rng.choices("abé", k=300))

    def concat_random_substrings() -> str:
        starts = (rng.randrange(len(source_text)) for _ in range(rng.randint(0, 5)))
        return "".join(
            source_text[start : start + rng.randint(1, length)]
            + rng.choice("xyz") * rng.randint(0, 3)
            for start in starts
        )

    texts = [concat_random_substrings() for _ in range(200)] + [
        "q" * length,
        "r" * (length + 1),
        "st" * length,
    ]
    assert run_remove_repeats(
        documents(spark, texts), length=length, group_rows=group_rows
    ) == brute_force_remove_repeats(texts, length)


def test_handles_near_threshold_passages_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr("deskspark.llm.repeats.MAX_REGION_WINDOWS", 250)
    texts = [None, "", "short", "short", make_text(1, 30_000), "ab" * 500]
    for size in range(396, 412):
        passage = make_text(size, 200).replace("é", "e")[:size]
        texts += [
            f"{make_text(size + 50, 90)}<{passage}>{make_text(size + 100, 40)}",
            f"{passage}]",
            f"({passage[:-9]}{make_text(size, 9)}",
        ]
    texts += [
        f"{make_text(2, 120)} | {make_text(2, 120)}",
        texts[4][70_000:71_000],
        make_text(3, 100),
        make_text(3, 100),
        make_text(3, 100) + "!",
    ]
    ids = [*range(len(texts) - 2), len(texts) - 3, None]
    assert run_remove_repeats(
        documents(spark, texts, ids)
    ) == brute_force_remove_repeats(texts, 400)


def test_job_measures_repeat_length_in_bytes_not_words(spark, tmp_path):
    short_passage, long_passage = (
        "".join(f" {stem}{i:03}" for i in range(57)) for stem in ("low", "top")
    )
    long_passage += "."
    assert (len(short_passage), len(long_passage)) == (399, 400)
    texts = [
        f"<{short_passage}>",
        f"[{short_passage}]",
        f"<{long_passage}>",
        f"[{long_passage}]",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_records(repeated_substring_removal(spark, str(tmp_path)), "doc_id")
    sizes = [(row["n_bytes"], row["n_removed"], row["n_spans"]) for row in rows]
    assert sizes == [(401, 0, 0), (401, 0, 0), (402, 400, 1), (402, 400, 1)]
    expected_texts = [*texts[:2], "<>", "[]"]
    assert [row["kept_sha256"] for row in rows] == [
        sha256(text.encode()).hexdigest() for text in expected_texts
    ]


def test_input_without_repeats_is_unchanged(spark):
    assert run_remove_repeats(documents(spark, [make_text(1, 200)])) == [
        (0, make_text(1, 200).encode())
    ]
    assert run_remove_repeats(documents(spark, [])) == []


def test_ranks_are_paired_across_batches_without_a_join(spark, many_partitions):
    positions = [position for position in range(120) if position % 7]
    rows = [
        (sequence, position, 0, 4, 1, 1000 * sequence + position)
        for sequence in range(20)
        for position in positions
    ]
    schema = "sequence int, place int, size int, longest int, copies int, rank bigint"
    pairs_df = _pair_ranks(create_local_df(spark, rows, schema), 2).select(
        "left", "right"
    )
    assert sorted(pairs_df.collect()) == [
        (row[-1], row[-1] + 2) for row in rows if row[1] + 2 in positions
    ]
    assert "Join" not in pairs_df._jdf.queryExecution().executedPlan().toString()

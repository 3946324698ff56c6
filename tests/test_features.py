from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from deskspark.features.categories import CategoryIndex
from deskspark.features.encoder import FeatureEncoder, tokenize_documents
from deskspark.features.splits import ChronologicalSplit
from deskspark.features.tfidf import Vocabulary
from deskspark.operators.heavy_hitters import find_frequent_terms
from deskspark.plans.features.datasets import tuning_sample
from deskspark.plans.features.encodings import approx_frequent_terms
from deskspark.schema import ALL_FEATURES, MissingColumnsError
from deskspark.settings import SplitSettings, TextSettings
from deskspark.sources.tables import create_local_df
from tests.awkward import make_edge_case_tables
from tests.support import (
    at,
    column,
    collect_records,
    run_sql,
    make_ticket_df,
    write_tables,
)


def test_never_empty_split_requires_one_row_per_split(spark):
    df = make_ticket_df(spark, {"created_at": None}, {}, {})
    split = ChronologicalSplit(df, never_empty=True)
    assert column(split.ranked("row_no"), "split", "row_no") == [
        "test",
        "train",
        "validation",
    ]
    assert column(df.filter(split.is_validation), "row_no") == [3]
    with pytest.raises(ValueError, match="three rows"):
        ChronologicalSplit(df.limit(2), never_empty=True)


def test_split_time_column_and_fractions_are_configurable(spark):
    df = make_ticket_df(spark, *({"updated_at": at(-hour)} for hour in range(4)))
    split = ChronologicalSplit(
        df, SplitSettings("updated_at", train=0.5, validation=0.25)
    )
    assert column(split.ranked("row_no"), "split", "row_no") == [
        "test",
        "validation",
        "train",
        "train",
    ]
    with pytest.raises(ValueError, match="shares"):
        SplitSettings(train=0.9, validation=0.1)


def test_tuning_sample_contains_only_training_rows(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, **make_edge_case_tables(seed=3))
    training_ids = {
        row["row_no"]
        for row in run_sql("timed_rows", data_dir).to_pylist()
        if row["is_training"]
    }
    assert set(column(tuning_sample(spark, data_dir), "row_no")) == training_ids
    monkeypatch.setenv("DESKSPARK__TUNING__SAMPLE_SIZE", "50")
    sampled_ids = set(column(tuning_sample(spark, data_dir), "row_no"))
    assert len(sampled_ids) == 50 and sampled_ids < training_ids


@pytest.mark.parametrize("inline_values", [1, 256])
def test_category_codes_match_for_inline_and_join_lookups(spark, inline_values):
    fields = ["channel", "region", "severity"]
    train_df = make_ticket_df(
        spark,
        {"channel": "it's \\ ${x}", "region": "unknown", "severity": None},
        {"channel": "api", "region": "EU", "severity": None},
    )
    index = CategoryIndex(
        CategoryIndex.fit(train_df, fields, F.col("row_no")).table,
        fields,
        inline_values,
    )
    df = train_df.union(
        make_ticket_df(spark, {"row_no": 3, "channel": "fax", "region": None})
    )

    assert index.widths == {"channel": 3, "region": 2, "severity": 1}
    assert column(index.with_hot_indices(df), "hot_indices", "row_no") == [
        [0, 3, 5],
        [1, 4, 5],
        [2, 3, 5],
    ]
    with pytest.raises(ValueError, match="channel=fax, region=null, severity=P0"):
        index.with_codes(df, strict=True)


def test_tokenizer_concatenates_fields_and_joins_arrays_with_spaces(spark):
    text_fields = dict.fromkeys(ALL_FEATURES.texts) | {
        "subject": "AB",
        "description": "cd",
    }
    df = make_ticket_df(
        spark, text_fields | {"agent_actions": None, "tags": ["x1", None, "y1 z"]}
    )
    assert tokenize_documents(df).first().words == ["abcdx1", "y1"]


def extract_ngrams(words: list[str], max_words: int = 3) -> list[str]:
    return [
        " ".join(words[i : i + n])
        for n in range(1, max_words + 1)
        for i in range(len(words) - n + 1)
    ]


def make_zipf_texts(count: int) -> list[list[str]]:
    rng = Random(5)
    return [
        [f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(20))]
        for _ in range(count)
    ]


EQUAL_FREQUENCY_TEXTS = [[f"w{(n * 7) % 3001}" for n in range(3001)]] * 2


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "texts", [make_zipf_texts(600), EQUAL_FREQUENCY_TEXTS], ids=["zipf", "tied"]
)
def test_vocabulary_is_exact_with_ngram_pruning(spark, texts):
    term_counts = Counter(term for words in texts for term in extract_ngrams(words, 4))
    doc_counts = Counter(
        term for words in texts for term in set(extract_ngrams(words, 4))
    )
    top_terms = sorted(
        (term for term in term_counts if doc_counts[term] >= 2),
        key=lambda term: (-term_counts[term], term),
    )[:40]
    vocab = Vocabulary.fit(
        create_local_df(spark, zip(texts), "words array<string>"),
        TextSettings(40, max_words=4),
    )
    expected = [
        (term, term_counts[term], doc_counts[term]) for term in sorted(top_terms)
    ]
    assert [
        (entry.term, entry.total_count, entry.doc_count) for entry in vocab.terms
    ] == expected


def assert_within_error(
    estimates: dict[str, int], exact_counts: Counter, relative_error: float
) -> None:
    tolerance = relative_error * exact_counts.total()
    assert all(
        exact_counts[term] - tolerance <= estimate <= exact_counts[term]
        for term, estimate in estimates.items()
    )
    max_omitted_count = max(
        count for term, count in exact_counts.items() if term not in estimates
    )
    assert (
        max_omitted_count <= min(exact_counts[term] for term in estimates) + tolerance
    )


@pytest.mark.usefixtures("many_partitions")
def test_frequent_terms_meet_error_bound_when_counter_capacity_is_exceeded(spark):
    texts = make_zipf_texts(3000)
    estimates = dict(
        find_frequent_terms(
            create_local_df(spark, zip(texts), "words array<string>"), 3, 30, 0.005
        ).collect()
    )
    assert len(estimates) == 30
    assert_within_error(
        estimates,
        Counter(term for words in texts for term in extract_ngrams(words)),
        0.005,
    )


def test_frequent_terms_meet_error_bound_on_edge_cases(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_edge_case_tables(seed=3))
    exact_counts = Counter()
    for row in run_sql("term_counts", data_dir).to_pylist():
        exact_counts[row["term"]] += row["occurrences"]
    estimates = dict(approx_frequent_terms(spark, data_dir).collect())
    assert len(estimates) == 200
    assert_within_error(estimates, exact_counts, 0.00005)


def test_encoder_save_load_round_trip(spark, tmp_path):
    df = make_ticket_df(
        spark, {"subject": "sync fails "}, {"subject": "sync works ", "channel": None}
    )
    encoder = FeatureEncoder.fit(df, F.col("row_no"))
    encoder.save(spark, str(tmp_path))
    loaded = FeatureEncoder.load(spark, str(tmp_path))
    assert loaded.sources == encoder.sources
    assert collect_records(loaded.transform(df, "row_no"), "row_no") == collect_records(
        encoder.transform(df, "row_no"), "row_no"
    )
    with pytest.raises(MissingColumnsError, match="region, tags"):
        encoder.transform(df.drop("tags", "region"))

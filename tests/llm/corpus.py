"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.sources.tables import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "toxic",
    "fingerprint",
    "spans",
    "row",
    "block",
    "bit",
    "id",
    "start",
    "end",
    "rank",
    "data",
    "a.b",
)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions. IDs start at 0 unless provided."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return create_local_df(spark, rows, "doc_id bigint, text string").select(
        "*", *extra_columns
    )


def make_text(seed: int, num_words: int, vocab_size: int = 3_000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        make_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def make_word(word_id: int) -> str:
    syllables = ("ka", "lo", "mi", "né", "ru", "sa", "ti", "vo", "we", "zu")
    return "".join(syllables[int(digit)] for digit in str(word_id))

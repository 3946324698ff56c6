"""Text preprocessing, word tokenization and shingling helpers shared by the corpus operators."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.operators.staging import broadcast_if_small, spread

# Kana and CJK ideographs, which are written without spaces between words.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_NON_LATIN_PATTERN = re.compile("[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replace null text with an empty string, and distribute across the cluster."""
    return spread(
        docs.select(
            F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
        )
    )


def split_words(text: str) -> list[str]:
    """Split text into lowercase alphanumeric words. Each kana or CJK ideograph counts as one word."""
    lowercased = text.lower()
    if lowercased.isascii() or not _NON_LATIN_PATTERN.search(lowercased):
        # Fast path: when all separators are ASCII, this gives the same result as the regex several times faster.
        return lowercased.encode().translate(_PUNCTUATION_TO_SPACE).decode().split()
    return _WORD_PATTERN.findall(lowercased)


def shingles(words: Column, size: int) -> Column:
    """Return all space-joined n-grams of ``size`` words. Shorter input yields one shingle; empty input yields none.

    ``words`` is evaluated for every shingle, so pass a column reference or lambda variable, not a computed expression.
    """
    start_words = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(1)))
    return F.transform(
        start_words,
        lambda word, i: F.concat_ws(
            " ", word, *(F.get(words, i + n) for n in range(1, size))
        ),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas inside ``func`` reference it repeatedly."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that Spark does not re-evaluate it for each filter or lambda that references it."""
    return F.explode(F.array(value))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``. Small ID sets are broadcast to avoid shuffling the text."""
    return docs.join(
        broadcast_if_small(excluded.select("doc_id")), "doc_id", "left_anti"
    ).to(docs.schema)

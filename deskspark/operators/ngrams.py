"""Word n-gram extraction from batches of tokenized texts.

Built-in functions would allocate a new string for every n-gram occurrence. Here n-grams are dictionary-encoded,
so the string for each distinct n-gram is built only once per batch, which is several times faster.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class NGrams(NamedTuple):
    """N-grams of a single length. Each occurrence has a source row index and a code into the distinct ``terms``."""

    rows: np.ndarray
    codes: np.ndarray
    terms: pa.Array


def iter_ngrams(
    texts: pa.ListArray, max_words: int, vocabulary: pa.Array | None = None
) -> Iterator[NGrams]:
    """Yield n-grams of 1 to ``max_words`` words. If ``vocabulary`` is given, skip those containing any other word."""
    tokens = texts.flatten()
    words = pc.unique(tokens) if vocabulary is None else vocabulary
    word_codes = np.append(
        pc.index_in(tokens, words).fill_null(-1).to_numpy(), -1
    ).astype(np.int64)
    rows = np.append(pc.list_parent_indices(texts).to_numpy(), -1)

    end_indices = np.flatnonzero(word_codes >= 0)
    codes, terms = word_codes[end_indices], words
    yield NGrams(rows[end_indices], codes, terms)
    for _ in range(1, max_words):
        can_extend = (rows[end_indices + 1] == rows[end_indices]) & (
            word_codes[end_indices + 1] >= 0
        )
        end_indices = end_indices[can_extend] + 1
        encoded = pc.dictionary_encode(
            codes[can_extend] * len(words) + word_codes[end_indices]
        )
        prefix_codes, last_word_codes = np.divmod(
            encoded.dictionary.to_numpy(), max(len(words), 1)
        )
        codes = encoded.indices.to_numpy().astype(np.int64)
        terms = pc.binary_join_element_wise(
            terms.take(prefix_codes), words.take(last_word_codes), " "
        )
        yield NGrams(rows[end_indices], codes, terms)

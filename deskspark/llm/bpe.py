"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to the same pair.
So among the tokens that end a prefix, only one is compatible with the last token of the preceding bytes. Storing that
token per prefix lets the encoding be recovered by backtracking, and the table be reused up to the position of an edit.
"""

import base64
import os
import pickle
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.llm.tasks import map_rows
from deskspark.llm.texts import prepare_texts
from deskspark.session import ship_package

# Pre-tokenization pattern for the 50k byte-level vocabularies. Each piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
MAX_VOCABULARY = 1_000_000

_START_SENTINEL = -1
_TOKEN_ID_BYTES = 4
_MAX_CACHE_SIZE = 400_000
_MAX_CACHED_PIECE_LENGTH = 64
_PREFIX_TABLE_SCHEMA = "doc_id bigint, text string, token_ids array<int>, piece_ends array<int>, last_tokens array<int>"


class _BoundedCache(dict):
    """Memoization cache for a one-argument function. When full, evicts the newer half, which holds the rarer keys."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= _MAX_CACHE_SIZE:
            for _ in range(_MAX_CACHE_SIZE // 2):
                self.popitem()
        if not isinstance(key, str) or len(key) <= _MAX_CACHED_PIECE_LENGTH:
            self[key] = value
        return value


class Tokenizer:
    """Byte-level BPE tokenizer defined by merge ranks, which are also the token ids, and a pre-tokenization pattern.

    The pattern's matches must cover any text without gaps, and must not depend on preceding text or on more than
    ``lookahead`` following characters.
    """

    def __init__(
        self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, lookahead: int = 2
    ):
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= MAX_VOCABULARY
        ):
            raise ValueError(
                f"A vocabulary needs a token for every byte, and ids below {MAX_VOCABULARY}"
            )
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.lookahead = lookahead
        self._tokens = {_START_SENTINEL: b""} | {
            rank: token for token, rank in ranks.items()
        }
        self._follows, self._encoded = _BoundedCache(self._can_follow), _BoundedCache(
            self._encode_piece
        )

    def __reduce__(self):
        return _get_cached_tokenizer, (
            pickle.dumps((self.ranks, self.pattern.pattern, self.lookahead)),
        )

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS, folder: str | None = None
    ) -> "Tokenizer":
        """Load a file with one base64 token and its rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        fields = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().split()
        return cls(
            dict(
                zip(
                    map(base64.b64decode, fields[::2]),
                    map(int, fields[1::2]),
                    strict=True,
                )
            )
        )

    def encode(self, text: str) -> np.ndarray:
        return self.encode_pieces(self.split(text))

    def split(self, text: str) -> list[str]:
        return self.pattern.findall(text, concurrent=False)

    def encode_pieces(self, pieces: Sequence[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._encoded.__getitem__, pieces)), np.int32)

    def count_pieces(self, pieces: Sequence[str]) -> int:
        """Return the number of tokens that :meth:`encode_pieces` produces."""
        return len(b"".join(map(self._encoded.__getitem__, pieces))) // _TOKEN_ID_BYTES

    def last_tokens(self, piece: bytes, precomputed: Sequence[int] = ()) -> list[int]:
        """Return the last token in the encoding of each prefix of ``piece``, resuming after ``precomputed``."""
        table = [_START_SENTINEL, *precomputed]
        can_follow = self._follows
        resume_pos = max(len(precomputed) - self._longest + 1, 0)
        for pos, (token, size) in self._endings.iter(
            piece.decode("latin-1"), resume_pos
        ):
            if (
                pos + 1 == len(table)
                and can_follow[table[-size] * MAX_VOCABULARY + token]
            ):
                table.append(token)
        # A piece that is in the vocabulary encodes to a single token, even if no merge sequence produces it.
        table[-1] = self.ranks.get(piece, table[-1])
        return table[1:]

    def read_back(self, last_tokens: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking through a prefix table."""
        ids, end = [], len(last_tokens)
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def split_until(
        self, text: str, start: int, is_aligned: Callable[[int], bool]
    ) -> list[str]:
        """Split ``text`` from ``start``, stopping after the first piece whose end offset satisfies ``is_aligned``."""
        pieces = []
        for match in self.pattern.finditer(text, start, concurrent=False):
            pieces.append(match[0])
            if is_aligned(match.end()):
                break
        return pieces

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Token bytes indexed by id, with null for unused ids."""
        return pa.array(
            [self._tokens.get(rank) for rank in range(max(self._tokens) + 1)],
            pa.binary(),
        )

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self.ranks))

    @cached_property
    def _endings(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        automaton.make_automaton()
        return automaton

    def _encode_piece(self, piece: str) -> bytes:
        return array("i", self.read_back(self.last_tokens(piece.encode()))).tobytes()

    def _can_follow(self, packed_pair: int) -> bool:
        """Check whether BPE-encoding the concatenated bytes of two tokens yields the same two tokens."""
        tokens = [
            self._tokens[rank]
            for rank in divmod(packed_pair, MAX_VOCABULARY)
            if rank != _START_SENTINEL
        ]
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        while len(parts) > 1:
            ranks = [
                self.ranks.get(left + right, MAX_VOCABULARY)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == MAX_VOCABULARY:
                break
            pos = ranks.index(min_rank)
            parts[pos : pos + 2] = [self._tokens[min_rank]]
        return parts == tokens


@lru_cache(1)
def _get_cached_tokenizer(definition: bytes) -> Tokenizer:
    """Deserialize a tokenizer, reusing the worker's last instance if the definition is unchanged.

    Spark drops a worker's broadcasts when it moves to another stage, so this keeps the tokenizer's caches warm.
    """
    return Tokenizer(*pickle.loads(definition))


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and ``token_ids``.

    Null or empty text yields no tokens, and special tokens are treated as plain text. Runtime is linear in the
    text length, even for a single piece. Duplicate rows and null ids are kept; other columns are ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = "doc_id bigint, token_ids array<int>"
    return map_rows(
        prepare_texts(docs),
        lambda doc_id, text: (doc_id, tokenizer_bc.value.encode(text)),
        schema,
    )


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded`` with the bytes of ``token_ids``, or null if the array is null or has an unknown id."""
    ship_package(encoded_df.sparkSession)
    vocab_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer.token_bytes)
    input_df = encoded_df.drop("decoded")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            id_lists = chunk["token_ids"]
            ids = chunk["token_ids"].flatten()
            in_range = pc.and_(
                pc.greater_equal(ids, 0), pc.less(ids, len(vocab_bc.value))
            )
            tokens = vocab_bc.value.take(pc.if_else(in_range, ids, None))
            offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
            token_lists = pa.ListArray.from_arrays(
                offsets, tokens, mask=id_lists.is_null()
            )
            yield chunk.append_column("decoded", pc.binary_join(token_lists, b""))

    return input_df.mapInArrow(
        decode_batches,
        input_df.withColumn("decoded", F.lit(None).cast("binary")).schema,
    )


def build_prefix_tables(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build prefix tables for incremental re-encoding.

    Returns ``doc_id``, ``text``, ``token_ids``, ``piece_ends`` and ``last_tokens`` (one entry per byte).
    """
    empty_array = F.array().cast("array<int>")
    empty_tables = prepare_texts(docs).select(
        "doc_id",
        F.col("text").alias("suffix"),
        empty_array.alias("piece_ends"),
        empty_array.alias("last_tokens"),
    )
    return append_text(empty_tables.withColumn("text", F.lit("")), tokenizer)


def append_text(tables: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Append each row's ``suffix`` and update its :func:`build_prefix_tables` columns. A null suffix is a no-op."""
    edit_columns = {
        "start": F.length("text"),
        "end": F.length("text"),
        "replacement": F.col("suffix"),
    }
    return replace_text(tables.withColumns(edit_columns), tokenizer)


def replace_text(tables: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace each row's ``text[start:end]`` with ``replacement`` and update its :func:`build_prefix_tables` columns.

    Only the pieces around the edit are re-encoded. Offsets are clamped to the text bounds, a null replacement is
    treated as empty, and rows with a null offset are left unchanged.
    """
    tokenizer_bc = tables.sparkSession.sparkContext.broadcast(tokenizer)
    edits_df = tables.select(
        "doc_id", "text", "piece_ends", "last_tokens", "start", "end", "replacement"
    )
    return map_rows(
        edits_df,
        lambda doc_id, *edit: (
            doc_id,
            *_reencode_after_edit(tokenizer_bc.value, *edit),
        ),
        _PREFIX_TABLE_SCHEMA,
    )


def _reencode_after_edit(
    tokenizer: Tokenizer,
    text: str,
    ends: list,
    old_table: list,
    start,
    end,
    replacement,
) -> tuple:
    if start is None or end is None:
        return text, tokenizer.read_back(old_table), ends, old_table
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    new_text = text[:start] + (replacement or "") + text[end:]
    shift = len(new_text) - len(text)
    old_ends = set(ends)

    first_piece = bisect_right(ends, start - tokenizer.lookahead)
    split_start = ends[first_piece - 1] if first_piece else 0
    pieces = tokenizer.split_until(
        new_text,
        split_start,
        lambda pos: pos - shift >= end and pos - shift in old_ends,
    )
    new_ends = list(accumulate(map(len, pieces), initial=split_start))
    resume_pos = new_ends[-1] - shift

    table = old_table[: len(text[:split_start].encode())]
    if pieces:
        unchanged = text[
            split_start : min(start, new_ends[1], *ends[first_piece : first_piece + 1])
        ]
        table += tokenizer.last_tokens(
            pieces[0].encode(), old_table[len(table) :][: len(unchanged[:-1].encode())]
        )
    for piece in pieces[1:]:
        table += tokenizer.last_tokens(piece.encode())
    table += old_table[len(text[:resume_pos].encode()) :]
    shifted_ends = [pos + shift for pos in ends[bisect_right(ends, resume_pos) :]]
    return (
        new_text,
        tokenizer.read_back(table),
        ends[:first_piece] + new_ends[1:] + shifted_ends,
        table,
    )

"""Update token counts incrementally after edits, without re-encoding entire documents.

Each document has a segment tree. A leaf covers consecutive pre-tokens (the pieces produced by the split pattern),
and each node stores the character and token counts of its subtree. An update locates the affected leaves by
character offset, re-tokenizes from just before the edit until the split realigns with an existing leaf boundary,
and recomputes the sums of those leaves' ancestors.
"""

from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.llm.bpe import Tokenizer
from deskspark.llm.tasks import map_rows
from deskspark.llm.texts import prepare_texts

_CHAR_BITS = 32
_CHAR_COUNT_MASK = (1 << _CHAR_BITS) - 1
_TREE_SCHEMA = "doc_id bigint, text string, n_tokens bigint, tree binary"
_EDIT_TYPE = "struct<start: bigint, end: bigint, replacement: string>"


class SegmentTree:
    """Segment tree of sums stored in heap order: the root is at index 1 and the leaves fill the second half.

    Each sum packs the character count into the low 32 bits and the token count into the high bits, so a single
    addition updates both.
    """

    def __init__(self, sums: list[int]):
        self.sums = sums

    @classmethod
    def over(cls, leaves: list[int]) -> "SegmentTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * (2 * width))
        tree.replace(0, len(leaves), leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        return cls(np.frombuffer(data, "<i8").tolist())

    def to_bytes(self) -> bytes:
        return np.array(self.sums, "<i8").tobytes()

    @property
    def width(self) -> int:
        return len(self.sums) // 2

    @property
    def n_tokens(self) -> int:
        return self.sums[1] >> _CHAR_BITS

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``offset``."""
        node = 1
        start = 0
        sums = self.sums
        width = self.width
        while node < width:
            node *= 2
            if offset >= (right_start := start + (sums[node] & _CHAR_COUNT_MASK)):
                node, start = node + 1, right_start
        return node - width, start

    def replace(self, first: int, stop: int, leaves: list[int]) -> None:
        """Replace the leaves in ``[first, stop)``, rebuilding the tree if the new leaves do not fit in that range."""
        sums, width = self.sums, self.width
        low, high = first + width, stop + width
        if len(leaves) > stop - first:
            self.sums = SegmentTree.over(
                [leaf for leaf in sums[width:low] + leaves + sums[high:] if leaf]
            ).sums
            return
        sums[low:high] = leaves + [0] * (stop - first - len(leaves))
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            for node in range(low, high):
                sums[node] = sums[2 * node] + sums[2 * node + 1]


def build_count_trees(
    docs: DataFrame, tokenizer: Tokenizer, leaf_pieces: int = 16
) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``n_tokens`` and the serialized ``tree`` used by :func:`apply_edits`.

    Null text is treated as empty and has no tokens. Duplicate rows and null IDs are kept; other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def build_tree_row(doc_id: int, text: str) -> tuple:
        tree = SegmentTree.over(
            _build_leaves(
                broadcast_tokenizer.value,
                broadcast_tokenizer.value.split(text),
                leaf_pieces,
            )
        )
        return doc_id, text, tree.n_tokens, tree.to_bytes()

    return map_rows(prepare_texts(docs), build_tree_row, _TREE_SCHEMA)


def with_edits(trees: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array column from a table of ``doc_id``, ``start``, ``end`` and ``replacement``.

    Edits are deduplicated by document and start offset, keeping the shortest, so each array has at most one edit per
    text position.
    """
    edit = F.struct("start", "end", "replacement").cast(_EDIT_TYPE)
    deduplicated = (
        edits.dropna(subset=["start", "end"])
        .groupBy("doc_id", "start")
        .agg(F.min(edit).alias("edit"))
    )
    edits_by_doc = deduplicated.groupBy("doc_id").agg(
        F.collect_list("edit").alias("edits")
    )
    return trees.drop("edits").join(edits_by_doc, "doc_id", "left")


def apply_edits(
    trees: DataFrame, tokenizer: Tokenizer, leaf_pieces: int = 16
) -> DataFrame:
    """Apply each row's ``edits`` and return the updated :func:`build_count_trees` columns.

    Also adds ``n_tokens_before``, ``n_edits`` and ``n_reencoded``, the number of characters re-encoded.

    An edit is a struct of ``start``, ``end`` and ``replacement``, with character offsets into the unedited text.
    Edits that have a null offset, are out of bounds or overlap an earlier edit are skipped and not counted. A null
    replacement deletes the range, and a null ``edits`` array is a no-op.
    """
    broadcast_tokenizer = trees.sparkSession.sparkContext.broadcast(tokenizer)

    def apply_row_edits(
        doc_id: int, text: str, tree_bytes: bytes, edits: list | None
    ) -> tuple:
        tree = SegmentTree.from_bytes(tree_bytes)
        n_tokens_before = tree.n_tokens
        n_reencoded = 0
        valid_edits = _filter_valid_edits(edits or [], len(text))
        for start, end, replacement in reversed(valid_edits):
            text = text[:start] + replacement + text[end:]
            n_reencoded += _update_count_tree(
                tree,
                broadcast_tokenizer.value,
                text,
                start,
                end,
                len(replacement),
                leaf_pieces,
            )
        return (
            doc_id,
            text,
            tree.n_tokens,
            tree.to_bytes(),
            n_tokens_before,
            len(valid_edits),
            n_reencoded,
        )

    inputs = trees.select(
        "doc_id",
        "text",
        "tree",
        F.sort_array(F.col("edits").cast(f"array<{_EDIT_TYPE}>")),
    )
    return map_rows(
        inputs,
        apply_row_edits,
        f"{_TREE_SCHEMA}, n_tokens_before bigint, n_edits int, n_reencoded bigint",
    )


def _build_leaves(
    tokenizer: Tokenizer, pieces: list[str], leaf_pieces: int
) -> list[int]:
    return [
        len("".join(chunk)) + (tokenizer.count_pieces(chunk) << _CHAR_BITS)
        for chunk in batched(pieces, leaf_pieces)
    ]


def _filter_valid_edits(
    edits: list[dict | None], text_length: int
) -> list[tuple[int, int, str]]:
    valid_edits, previous_end = [], 0
    for start, end, replacement in (edit.values() for edit in edits if edit):
        if (
            start is not None
            and end is not None
            and previous_end <= start <= end <= text_length
        ):
            valid_edits.append((start, end, replacement or ""))
            previous_end = end
    return valid_edits


def _update_count_tree(
    tree: SegmentTree,
    tokenizer: Tokenizer,
    text: str,
    start: int,
    end: int,
    n_inserted: int,
    leaf_pieces: int,
) -> int:
    """Update the tree after an edit and return the number of characters re-encoded.

    ``text`` is the edited text, in which ``n_inserted`` characters replaced the range ``[start, end)``.
    """
    length_delta = n_inserted - (end - start)
    first_leaf, reencode_start = tree.locate(start - tokenizer.lookahead)

    def is_old_leaf_boundary(offset: int) -> bool:
        return (
            offset - length_delta >= end
            and tree.locate(offset - length_delta)[1] == offset - length_delta
        )

    pieces = tokenizer.split_until(text, reencode_start, is_old_leaf_boundary)
    reencode_end = reencode_start + sum(map(len, pieces))
    stop_leaf = (
        tree.locate(reencode_end - length_delta)[0]
        if reencode_end < len(text)
        else tree.width
    )
    # Let leaves grow to four times their target size before rebuilding the tree with more leaves.
    required_size = -(-len(pieces) // max(stop_leaf - first_leaf, 1))
    tree.replace(
        first_leaf,
        stop_leaf,
        _build_leaves(
            tokenizer,
            pieces,
            (
                required_size
                if leaf_pieces < required_size <= 4 * leaf_pieces
                else leaf_pieces
            ),
        ),
    )
    return reencode_end - reencode_start

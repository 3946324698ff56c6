"""Fuzzy matching of benchmark items in text using CGK embedding, bit-sampling LSH and exact verification.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a word sequence. Each step emits the
current word, and a random bit that depends only on the step and that word decides whether to advance. Two walks
misaligned by an edit resynchronize and then stay aligned, so a small edit distance maps to a small Hamming distance.
Sampling the steps gives a hash key on which similar sequences collide.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise, repeat

import numpy as np

from deskspark.llm.tasks import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UNKNOWN_WORD_CODE = 1
_STEPS_PER_KEY = 4
_CALIBRATION_TRIALS = 400
_MAX_REPETITIONS = 4_096
_WALK_BATCH_SIZE = 12_000
# Items whose lengths are within this factor of each other share one window size.
_SIZE_FACTOR = 1.2
# Longer items are indexed in evenly sized chunks; at least one chunk has no more than the item's overall edit rate.
_MAX_WINDOW = 128


@dataclass(frozen=True)
class Walks:
    """Independent CGK embeddings for windows of ``size`` words, with one column per repetition.

    Each has a random multiplier per step (``coins``), a few ``sampled`` steps, and a hash weight per sampled step.
    """

    size: int
    coins: np.ndarray
    sampled: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, size: int, repetitions: int, rng: np.random.Generator) -> "Walks":
        multipliers = rng.integers(
            1 << 16, size=(2 * size, repetitions), dtype=np.uint16
        )
        sampled_steps = rng.random(multipliers.shape).argsort(axis=0)[:_STEPS_PER_KEY]
        return cls(
            size,
            multipliers,
            sampled_steps,
            rng.integers(1 << 64, size=sampled_steps.shape, dtype=np.uint64),
        )

    def first(self, repetitions: int) -> "Walks":
        return Walks(
            self.size,
            *(
                arr[:, :repetitions].copy()
                for arr in (self.coins, self.sampled, self.weights)
            ),
        )

    def keys(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute LSH keys for the windows at ``starts``, with one column per repetition.

        Walks that reach the end of the window are padded with its last word.
        """
        n_steps, repetitions = self.coins.shape
        words = codes.take(
            starts[:, None] + np.minimum(np.arange(n_steps), self.size - 1), mode="clip"
        ).ravel()
        words_u16 = words.astype(np.uint16) | 1
        offsets = np.arange(len(starts)) * n_steps
        positions = np.tile(offsets, (repetitions, 1))
        moves = np.empty(positions.shape, np.uint16)
        samples = np.empty((*self.sampled.shape, len(starts)), np.int64)
        for multiplier, (sample_idx, repetition_idx) in zip(
            self.coins[:, :, None], self._sampled_at
        ):
            samples[sample_idx, repetition_idx] = positions[repetition_idx]
            words_u16.take(positions, out=moves, mode="clip")
            moves *= multiplier
            moves >>= 15
            positions += moves
        return (words[samples] * self.weights[:, :, None]).sum(axis=0).T

    @cached_property
    def _sampled_at(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [np.nonzero(self.sampled == step) for step in range(len(self.coins))]

    def digests(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the full contents of each window."""
        digests = np.zeros(len(starts), np.uint64)
        for offset in range(self.size):
            digests = digests * _HASH_MULTIPLIER + codes.take(
                starts + offset, mode="clip"
            )
        return digests


@dataclass(frozen=True)
class _LshTables:
    """LSH tables for one window size, stored as parallel arrays of sorted keys and item indices.

    An edit breaks at most two bigrams, or breaks one and shifts another out of range. So the first ``span`` words of
    a match contain at least ``pairs`` indexed bigrams, and windows with fewer are filtered out before embedding.
    """

    walks: Walks
    keys: np.ndarray
    items: np.ndarray
    known_pairs: np.ndarray
    span: int
    pairs: int

    def possible_starts(self, bigram_hashes: np.ndarray) -> np.ndarray:
        hit_counts = np.zeros(len(bigram_hashes) + 1 + self.span, np.int32)
        hit_counts[1 : len(bigram_hashes) + 1] = self.known_pairs[
            bigram_hashes & len(self.known_pairs) - 1
        ]
        np.cumsum(hit_counts, out=hit_counts)
        return np.flatnonzero(
            hit_counts[self.span - 1 : -1] - hit_counts[: -self.span] >= self.pairs
        )

    def lookups(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (item indices, window indices) for items and windows that share an LSH key."""
        repetitions = self.walks.coins.shape[1]
        for offset in range(
            0, len(starts), batch_size := _WALK_BATCH_SIZE // repetitions
        ):
            keys = self.walks.keys(codes, starts[offset : offset + batch_size]).ravel()
            low = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(low, mode="clip") == keys)
            sizes = np.searchsorted(self.keys, keys[hits], "right") - low[hits]
            items = self.items[concat_ranges(low[hits], sizes)].astype(np.int64)
            yield np.divmod(
                np.unique(
                    items * len(starts) + np.repeat(offset + hits // repetitions, sizes)
                ),
                len(starts),
            )


class BenchmarkIndex:
    """LSH index of benchmark items (non-empty word lists), allowing edits up to ``max_edit_rate`` of an item's length.

    The number of repetitions per window size is calibrated to reach ``recall`` on items with the maximum allowed
    number of random edits. Exact matches are always found.
    """

    def __init__(
        self,
        items: Sequence[Sequence[str]],
        max_edit_rate: float,
        recall: float,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        vocab = sorted({word for item in items for word in item})
        self._codes = dict(
            zip(vocab, rng.integers(2, 1 << 64, len(vocab), dtype=np.uint64).tolist())
        )
        self._items = [self._coded(item) for item in items]
        self._max_edit_rate = max_edit_rate

        chunks = [
            (item_idx, chunk)
            for item_idx, item in enumerate(self._items)
            for chunk in np.array_split(item, -(-len(item) // _MAX_WINDOW))
        ]
        chunks.sort(key=lambda entry: len(entry[1]))
        size_buckets = groupby(
            chunks, key=lambda entry: int(np.log(len(entry[1])) / np.log(_SIZE_FACTOR))
        )
        self.tables = [
            self._build(*zip(*bucket), recall, rng) for _, bucket in size_buckets
        ]

    def find(
        self, texts: Iterable[Sequence[str]]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield the best match per text and item as (text index, item index, edit distance, first word, end word)."""
        encoded = [self._coded(words) for words in texts]
        offsets = np.cumsum([0, *map(len, encoded)])
        items, starts = self._collisions(np.concatenate(encoded))
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        for low, high in pairwise(
            [
                *np.flatnonzero(np.diff(items * len(encoded) + text_ids, prepend=-1)),
                len(items),
            ]
        ):
            text_idx = int(text_ids[low])
            item_idx = int(items[low])
            if match := self._verify(
                item_idx, encoded[text_idx], starts[low:high] - offsets[text_idx]
            ):
                yield text_idx, item_idx, *match

    def _verify(
        self, item_idx: int, codes: np.ndarray, starts: np.ndarray
    ) -> tuple[int, int, int] | None:
        item, candidates = self._items[item_idx], []
        max_edits = self._budget(item)
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > len(item)) + 1
        ):
            low = max(cluster[0] - len(item) - max_edits, 0)
            high = cluster[-1] + 2 * len(item)
            # Lower bound on the edit distance: each item word missing from this region costs one edit.
            region_words = set(codes[low:high].tolist())
            if (
                len(item) - sum(map(region_words.__contains__, item.tolist()))
                <= max_edits
            ):
                distance, end = find_closest_substring(item, codes[low:high])
                candidates.append((distance, int(low + end)))
        distance, end = min(candidates, default=(max_edits + 1, 0))
        if distance > max_edits:
            return None
        reversed_codes = codes[max(end - len(item) - max_edits, 0) : end][::-1]
        return (
            distance,
            end - find_closest_substring(item[::-1], reversed_codes)[1],
            end,
        )

    def _collisions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item indices and window starts of all LSH collisions, sorted and deduplicated."""
        bigram_hashes = _hash_bigrams(codes)
        collisions = [np.empty(0, np.int64)]
        for table in self.tables if len(codes) else ():
            starts = table.possible_starts(bigram_hashes)
            # Deduplicate identical windows, common in repetitive text, so each is embedded only once.
            digests = table.walks.digests(codes, starts)
            starts = starts[np.argsort(digests)]
            _, first_indices, counts = np.unique(
                np.sort(digests), return_index=True, return_counts=True
            )
            for items, windows in table.lookups(codes, starts[first_indices]):
                positions = starts[
                    concat_ranges(first_indices[windows], counts[windows])
                ]
                collisions.append(
                    np.repeat(items, counts[windows]) * len(codes) + positions
                )
        return np.divmod(np.unique(np.concatenate(collisions)), max(len(codes), 1))

    def _coded(self, words: Sequence[str]) -> np.ndarray:
        """Encode words as integers. Out-of-vocabulary words never match an item word, so they share one code."""
        return np.fromiter(
            map(self._codes.get, words, repeat(_UNKNOWN_WORD_CODE)),
            np.uint64,
            len(words),
        )

    def _budget(self, words: np.ndarray) -> int:
        return int(len(words) * self._max_edit_rate + 1e-9)

    def _build(
        self,
        item_indices: Sequence[int],
        chunks: Sequence[np.ndarray],
        recall: float,
        rng: np.random.Generator,
    ) -> _LshTables:
        walks = self._enough_walks(chunks, len(chunks[0]), recall, rng)
        keys = _compute_lsh_keys(walks, chunks)
        order = np.argsort(keys, axis=None)
        span = max(len(chunk) for chunk in chunks)
        min_bigrams = min(len(chunk) - 1 - 2 * self._budget(chunk) for chunk in chunks)
        bigram_hashes = np.concatenate(list(map(_hash_bigrams, chunks)))
        bigram_filter = np.zeros(32 << len(bigram_hashes).bit_length(), bool)
        bigram_filter[bigram_hashes & len(bigram_filter) - 1] = True
        items = np.array(item_indices, np.int32)[order // keys.shape[1]]
        return _LshTables(
            walks, keys.ravel()[order], items, bigram_filter, span, min_bigrams
        )

    def _enough_walks(
        self,
        chunks: Sequence[np.ndarray],
        size: int,
        recall: float,
        rng: np.random.Generator,
    ) -> Walks:
        originals = [
            chunks[idx] for idx in rng.integers(len(chunks), size=_CALIBRATION_TRIALS)
        ]
        edited = [
            _apply_random_edits(chunk, self._budget(chunk), rng) for chunk in originals
        ]
        repetitions = 64
        while repetitions <= _MAX_REPETITIONS:
            walks = Walks.draw(size, repetitions, rng)
            collided = _compute_lsh_keys(walks, originals) == _compute_lsh_keys(
                walks, edited
            )
            # Estimate the miss rate for every repetition count from the per-trial collision rates.
            miss_rates = (
                (1 - collided.mean(axis=1))[:, None] ** np.arange(1, repetitions + 1)
            ).mean(axis=0)
            if miss_rates[-1] <= 1 - recall:
                return walks.first(np.argmax(miss_rates <= 1 - recall) + 1)
            repetitions *= 4
        raise ValueError(
            f"{_MAX_REPETITIONS} repetitions do not reach a recall of {recall} for items of {size} words"
        )


def find_closest_substring(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Return the minimum edit distance from ``item`` to any substring of ``text``, and the first such end offset."""
    columns = np.arange(len(text) + 1)
    row = np.zeros_like(columns)
    for word in item:
        row[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row[0] += 1
        row = np.minimum.accumulate(row - columns) + columns
    return int(row.min()), int(row.argmin())


def _hash_bigrams(codes: np.ndarray) -> np.ndarray:
    """Hash each bigram to an odd integer, or to 0 if either word is out of vocabulary."""
    hashes = (
        (codes[:-1] * _HASH_MULTIPLIER + codes[1:]) * _HASH_MULTIPLIER >> np.uint64(32)
    ).view(np.int64) | 1
    return hashes * (
        (codes[:-1] != _UNKNOWN_WORD_CODE) & (codes[1:] != _UNKNOWN_WORD_CODE)
    )


def _compute_lsh_keys(walks: Walks, sequences: Sequence[np.ndarray]) -> np.ndarray:
    lengths = np.array([len(sequence) for sequence in sequences])
    return walks.keys(np.concatenate(sequences), np.cumsum(lengths) - lengths)


def _apply_random_edits(
    item: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, then append random words to simulate trailing text."""
    words = item.tolist()
    random_words = rng.integers(1 << 64, size=(2, n_edits), dtype=np.uint64).tolist()
    for new_word, edit_type, relative_pos in zip(
        random_words[0], rng.integers(3, size=n_edits), rng.random(n_edits)
    ):
        pos = int(relative_pos * len(words))
        words[pos : pos + (edit_type != 1)] = [new_word] if edit_type != 2 else []
    return np.array(words + random_words[1], np.uint64)

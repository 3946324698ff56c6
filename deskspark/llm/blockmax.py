"""Block-max inverted index for exact top-k cosine similarity search over sparse unit vectors.

Each term's posting list is split into blocks of consecutive vectors, and each block stores its maximum weight.
A query combines these maxima into an upper bound per block, and skips blocks whose bound is below the
k-th best score found so far.
"""

from collections.abc import Sequence

import numpy as np

from deskspark.llm.tasks import concat_ranges

SparseVector = tuple[np.ndarray, np.ndarray]

# Scores are rounded to this precision so that floating-point summation order does not affect tie-breaking.
_SCORE_DECIMALS = 9


class BlockMaxIndex:
    """Index of (term ids, positive weights) vectors. Pruning works best when similar vectors are adjacent."""

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 128
    ):
        self.block_size = block_size
        n_blocks = -(-len(vectors) // block_size)
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(terms) for terms, _ in vectors]
        )
        terms = np.concatenate(
            [np.empty(0, np.int64), *(terms for terms, _ in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(weights for _, weights in vectors)])

        block_keys = terms * n_blocks + vector_ids // block_size
        order = np.argsort(block_keys, kind="stable")
        self.places = (vector_ids[order] % block_size).astype(np.int32)
        self.weights = weights[order]
        self.starts = np.searchsorted(
            block_keys[order], np.arange(n_terms * n_blocks + 1)
        ).astype(np.int32)
        self.maxima = np.zeros((n_terms, n_blocks), np.float32)
        np.maximum.at(
            self.maxima.reshape(-1),
            block_keys,
            np.nextafter(weights.astype(np.float32), np.float32(2)),
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top ``k`` vectors that share a term with the query.

        Ties are broken by lowest id.
        """
        terms, weights = query
        upper_bounds = weights @ self.maxima[terms]
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = 4
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            scores = self._cosines(query, blocks)
            cutoff = np.partition(scores, -k)[-k] if len(scores) > k else 0
            best = np.flatnonzero((scores > 0) & (scores >= cutoff))
            top_ids = np.append(
                top_ids,
                blocks[best // self.block_size] * self.block_size
                + best % self.block_size,
            )
            top_scores = np.append(top_scores, scores[best])
            order = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            if len(top_ids) == k:
                pending = pending[
                    upper_bounds[pending] >= top_scores[-1] - 10**-_SCORE_DECIMALS
                ]
        return top_ids, top_scores

    def _cosines(self, query: SparseVector, blocks: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity between the query and every vector in ``blocks``."""
        terms, weights = query
        block_keys = (terms[:, None] * self.maxima.shape[1] + blocks).ravel()
        sizes = self.starts[block_keys + 1] - self.starts[block_keys]
        postings = concat_ranges(self.starts[block_keys], sizes)
        term_idx, block_idx = np.divmod(
            np.repeat(np.arange(len(block_keys)), sizes), len(blocks)
        )
        score_idx = block_idx * self.block_size + self.places[postings]
        scores = np.bincount(
            score_idx,
            weights[term_idx] * self.weights[postings],
            len(blocks) * self.block_size,
        )
        return scores.round(_SCORE_DECIMALS)

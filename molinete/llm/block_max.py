"""Exact nearest-neighbour search by dot product, using a block-max inverted index."""

from collections.abc import Sequence

import numpy as np

BLOCK_SIZE = 128

Vector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index over blocks of sparse vectors, each given as (terms, positive weights).

    The maximum weight of each term in a block gives an upper bound on that block's scores. A search
    scans blocks in descending bound order and stops at the first that cannot improve the result
    (Ding and Suel, 2011; Mallia, Suel and Tonellotto, 2024).
    """

    def __init__(
        self, vectors: Sequence[Vector], n_terms: int, block_size: int = BLOCK_SIZE
    ):
        self._block_size = block_size
        n_blocks = -(-len(vectors) // block_size)
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(terms) for terms, _ in vectors]
        )
        terms = np.concatenate([np.zeros(0, int), *(terms for terms, _ in vectors)])
        weights = np.concatenate([np.zeros(0), *(weights for _, weights in vectors)])
        term_block_ids = terms * n_blocks + vector_ids // block_size
        order = np.argsort(term_block_ids, kind="stable")
        self._members = vector_ids[order] % block_size
        self._weights = weights[order]
        sizes = np.bincount(term_block_ids, minlength=n_terms * n_blocks)
        self._sizes = sizes.astype(np.int32).reshape(n_terms, n_blocks)
        self._ends = sizes.cumsum().reshape(n_terms, n_blocks)
        self._maxima = np.zeros((n_terms, n_blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, weights)

    def nearest(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` vectors that share a term with the query.

        Ties are broken by lowest index.
        """
        terms, weights = query
        # Sum term by term, as for the scores, so rounding cannot put a bound below a score.
        upper_bounds = np.add.accumulate(weights[:, None] * self._maxima[terms])[
            -1:
        ].ravel()
        top_ids, scores = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]:
            start = block * self._block_size
            if len(top_ids) == k and (upper_bounds[block], -start) < (
                scores[-1],
                -top_ids[-1],
            ):
                break
            block_scores = self._score_block(query, block)
            matched = np.flatnonzero(block_scores)
            top_ids = np.concatenate([top_ids, start + matched])
            scores = np.concatenate([scores, block_scores[matched]])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids, scores = top_ids[top_k], scores[top_k]
        return top_ids, scores

    def _score_block(self, query: Vector, block: int) -> np.ndarray:
        terms, weights = query
        sizes = self._sizes[terms, block]
        offsets = self._ends[terms, block] - sizes.cumsum()
        postings = np.repeat(offsets, sizes) + np.arange(sizes.sum())
        products = np.repeat(weights, sizes) * self._weights[postings]
        return np.bincount(self._members[postings], products)

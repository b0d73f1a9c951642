"""A block-max inverted index that stores each term's maximum weight per block of consecutive entries."""

from dataclasses import dataclass

import numpy as np

from phreatic.llm.arrays import owners, concat_ranges, find_run_starts


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and entry, and split into segments with one segment per term and block.

    All terms share the same block boundaries (Dimopoulos, Nepomnyachiy and Suel, 2013), so summing the maxima of the
    query terms gives an upper bound on every score in a block.
    """

    block_size: int
    entries: np.ndarray
    weights: np.ndarray
    segment_bounds: np.ndarray
    segment_blocks: np.ndarray
    segment_maxima: np.ndarray
    term_segments: np.ndarray

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int,
    ) -> "BlockMaxIndex":
        """Build an index from postings in any order."""
        order = np.lexsort((entries, terms))
        terms = terms[order]
        entries = entries[order]
        weights = weights[order]
        blocks = entries // block_size
        starts = find_run_starts(terms << 32 | blocks)
        maxima = np.maximum.reduceat(weights, starts)
        term_segments = np.searchsorted(terms[starts], np.arange(n_terms + 1))
        return cls(
            block_size,
            entries,
            weights,
            np.append(starts, len(terms)),
            blocks[starts],
            maxima,
            term_segments,
        )

    def segments(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment indices for ``terms`` and, for each segment, the index of its term in ``terms``."""
        sizes = self.term_segments[terms + 1] - self.term_segments[terms]
        return concat_ranges(self.term_segments[terms], sizes), owners(sizes)

    def postings(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting indices for ``segments`` and, for each posting, the index of its segment in ``segments``."""
        sizes = self.segment_bounds[segments + 1] - self.segment_bounds[segments]
        return concat_ranges(self.segment_bounds[segments], sizes), owners(sizes)

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact top ``k`` entries by positive inner product with the query, and their scores.

        Blocks are scored in descending order of upper bound until no remaining block can reach the k-th score. Scores
        are rounded to nine decimal places, and ties go to the earlier entry.
        """
        segments, term_indices = self.segments(terms)
        blocks = self.segment_blocks[segments]
        query_weights = weights[term_indices]
        upper_bounds = np.bincount(
            blocks, query_weights * self.segment_maxima[segments]
        ).round(9)
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_entries = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending[:batch_size]] = True
            selected = np.flatnonzero(block_mask[blocks])
            postings, segment_indices = self.postings(segments[selected])
            products = np.bincount(
                self.entries[postings],
                self.weights[postings] * query_weights[selected[segment_indices]],
            )
            matches = np.flatnonzero(products > 0)
            top_entries = np.concatenate([top_entries, matches])
            scores = np.concatenate([scores, products[matches].round(9)])
            order = np.lexsort((top_entries, -scores))[:k]
            top_entries = top_entries[order]
            scores = scores[order]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            if len(top_entries) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_entries, scores

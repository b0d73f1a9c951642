"""Block-max WAND retrieval of every indexed entry whose BM25 score for a passage reaches a threshold."""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from phreatic.llm.arrays import find_run_starts, count_values
from phreatic.llm.postings import BlockMaxIndex

K1, B = 1.2, 0.75
_INDEX_BLOCK_SIZE = 4
# Block upper bounds assume that each entry's most frequent terms match, up to this fraction of the threshold.
_ASSUMED_FRACTION = 0.3
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CollectionStatistics:
    """The size of the full collection, and the global document frequencies of one index's terms, ordered by hash."""

    n_entries: int
    n_words: int
    frequencies: np.ndarray


def count_document_frequencies(
    entries: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``hashes`` and the number of entries that contain each."""
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    pairs, _ = count_values(entries << 32 | codes)
    return vocabulary, np.bincount(pairs & 0xFFFFFFFF)


@dataclass(frozen=True)
class Bm25Index:
    """An inverted index of BM25 weights, normalized so that a passage containing all terms of an entry scores 1.

    ``postings`` holds every weight. ``maxima`` omits each entry's most frequent terms, whose long posting lists would
    dominate the cost of computing block upper bounds. The bounds include the full weight of those terms instead.
    """

    terms: np.ndarray
    postings: BlockMaxIndex
    maxima: BlockMaxIndex
    term_maxima: np.ndarray
    threshold: float

    @classmethod
    def build(
        cls,
        entries: np.ndarray,
        hashes: np.ndarray,
        threshold: float,
        stats: CollectionStatistics | None = None,
    ) -> "Bm25Index":
        """Build an index from parallel arrays of entry ids and word hashes.

        Pass ``stats`` when the entries are one shard of a larger collection.
        """
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        pairs, term_freq = count_values(entries << 32 | codes)
        entry_ids = pairs >> 32
        terms = pairs & 0xFFFFFFFF
        lengths = np.bincount(entries)
        stats = stats or CollectionStatistics(
            len(lengths), len(entries), np.bincount(terms)
        )
        doc_freq = stats.frequencies[terms]
        relative_length = lengths[entry_ids] * stats.n_entries / stats.n_words
        idf = np.log1p((stats.n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        weights = (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * relative_length))
        )
        weights /= np.bincount(entry_ids, weights)[entry_ids]

        # Each entry's weights sum to 1, so its cumulative sum is the global cumulative sum minus its id.
        by_freq_desc = np.lexsort((-doc_freq, entry_ids))
        retained = by_freq_desc[
            np.cumsum(weights[by_freq_desc]) - entry_ids
            > _ASSUMED_FRACTION * threshold - 1e-6
        ]
        postings = BlockMaxIndex.build(
            terms, entry_ids, weights, len(vocabulary), _INDEX_BLOCK_SIZE
        )
        maxima = BlockMaxIndex.build(
            terms[retained],
            entry_ids[retained],
            weights[retained],
            len(vocabulary),
            _INDEX_BLOCK_SIZE,
        )
        term_maxima = np.maximum.reduceat(
            postings.segment_maxima, postings.term_segments[:-1]
        )
        return cls(vocabulary, postings, maxima, term_maxima, threshold)

    def search(
        self, passages: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(passage, entry, score)`` for every score that reaches the threshold.

        ``passages`` and ``terms`` are parallel arrays. Block upper bounds are computed for all passages at once. WAND
        then traverses each passage's posting lists, visiting only the blocks whose bound reaches the threshold.
        """
        pairs, _ = count_values(passages << 32 | terms)
        passages, terms = pairs >> 32, pairs & 0xFFFFFFFF
        segments, term_indices = self.maxima.segments(terms)
        block_keys = passages[term_indices] << 32 | self.maxima.segment_blocks[segments]
        order = np.argsort(block_keys)
        starts = find_run_starts(block_keys[order])
        upper_bounds = (
            np.add.reduceat(self.maxima.segment_maxima[segments[order]], starts)
            + _ASSUMED_FRACTION * self.threshold
        )
        candidate_keys = block_keys[
            order[starts[upper_bounds >= self.threshold - _ROUNDING_TOLERANCE]]
        ]
        for passage_keys in np.split(
            candidate_keys, find_run_starts(candidate_keys >> 32)
        )[1:]:
            passage = int(passage_keys[0] >> 32)
            query = terms[slice(*np.searchsorted(passages, [passage, passage + 1]))]
            yield from (
                (passage, entry, score)
                for entry, score in self._wand(
                    query, (passage_keys & 0xFFFFFFFF).tolist()
                )
            )

    def _wand(
        self, terms: np.ndarray, candidate_blocks: list[int]
    ) -> Iterator[tuple[int, float]]:
        """Run WAND (Broder et al., 2003) with the block skipping of Ding and Suel (2011)."""
        index = self.postings
        min_score = self.threshold - _ROUNDING_TOLERANCE
        entries = memoryview(index.entries)
        weights = memoryview(index.weights)
        starts, ends = (
            index.segment_bounds[index.term_segments[idx]].tolist()
            for idx in (terms, terms + 1)
        )
        cursors = list(
            zip(
                index.entries[starts].tolist(),
                starts,
                ends,
                self.term_maxima[terms].tolist(),
            )
        )
        target = 0
        while (
            block_idx := bisect_left(candidate_blocks, target // index.block_size)
        ) < len(candidate_blocks):
            target = max(target, candidate_blocks[block_idx] * index.block_size)
            advanced = (
                (bisect_left(entries, target, pos, end), end, max_weight)
                for _, pos, end, max_weight in cursors
            )
            cursors = sorted(
                (entries[pos], pos, end, max_weight)
                for pos, end, max_weight in advanced
                if pos < end
            )
            upper_bound = 0.0
            for pivot, _, _, max_weight in cursors:
                if (upper_bound := upper_bound + max_weight) >= min_score:
                    break
            else:
                return
            if pivot == target:
                score = sum(
                    weights[pos] for entry, pos, _, _ in cursors if entry == pivot
                )
                if score >= min_score:
                    yield pivot, score
            target = max(pivot, target + 1)

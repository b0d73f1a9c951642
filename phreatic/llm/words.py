"""Vectorized word tokenization and hashing for batches of texts."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from phreatic.llm.arrays import mix64, owners, concat_ranges, find_run_starts

_HASH_BASE = 0x9E3779B97F4A7C15
_UNSEEN_SENTINEL = 0xFFFFFFFF
_CHUNK_SIZE = 1 << 20


def is_visible(character: str) -> bool:
    """Return True for non-whitespace characters, so that words are split on whitespace only."""
    return not character.isspace()


def is_letter(character: str) -> bool:
    """Return True for letters, numbers and combining marks, so that punctuation also splits words."""
    return unicodedata.category(character)[0] in "LMN"


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays. Offsets are in code points of the newline-joined texts."""

    points: np.ndarray
    folded: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return owners(self.counts)


class WordScanner:
    """Computes 64-bit hashes of words and word n-grams, ignoring case and separators."""

    def __init__(self, is_word_char: Callable[[str], bool]):
        self._in_word = is_word_char
        self._folding = np.empty(0, np.uint32)
        self._powers = self._inverses = np.empty(0, np.uint64)

    def scan(self, texts: Sequence[str | None]) -> Words:
        """Tokenize ``texts`` and hash each word. Null texts are treated as empty."""
        texts = [text or "" for text in texts]
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        text_offsets = np.cumsum([1, *[len(text) + 1 for text in texts]])
        folded = np.empty_like(code_points)
        for start in range(0, len(code_points), _CHUNK_SIZE):
            folded[start : start + _CHUNK_SIZE] = self._fold(
                code_points[start : start + _CHUNK_SIZE]
            )
        word_mask = folded != 0
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        hashes = self.hash_spans(folded, starts, ends)
        return Words(
            code_points,
            folded,
            text_offsets,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_offsets),
        )

    def hash_spans(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute a polynomial hash of each ``values[start:end]`` using prefix sums.

        ``values`` is processed in chunks, so the prefix sums and power tables do not grow with very long texts.
        """
        hashes = np.empty(len(starts), np.uint64)
        for first, stop in pairwise(
            [*find_run_starts(starts // _CHUNK_SIZE).tolist(), len(starts)]
        ):
            chunk_starts = starts[first:stop]
            chunk_ends = ends[first:stop]
            low, high = chunk_starts.min(), chunk_ends.max()
            hashes[first:stop] = self._polynomials(
                values[low:high], chunk_starts - low, chunk_ends - low
            )
        return mix64(hashes)

    def shingles(self, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and their count per text. Shorter texts yield one shingle."""
        counts = np.maximum(words.counts - width + 1, 1)
        starts = concat_ranges(words.bounds[:-1], counts)
        ends = starts + np.repeat(np.minimum(words.counts, width), counts)
        return self.hash_spans(words.hashes, starts, ends), counts

    def _polynomials(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        if len(self._powers) <= len(values):
            size = len(values) * 5 // 4 + 1
            self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        return (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        """Map separators to 0 and other characters to their lowercase code point + 1, via a lazily filled table."""
        if (n_missing := int(code_points.max()) + 1 - len(self._folding)) > 0:
            self._folding = np.concatenate(
                [self._folding, np.full(n_missing, _UNSEEN_SENTINEL, np.uint32)]
            )
        folded = self._folding.take(code_points)
        if folded.max() < _UNSEEN_SENTINEL:
            return folded
        for code_point in np.unique(code_points[folded == _UNSEEN_SENTINEL]).tolist():
            self._folding[code_point] = (
                ord(chr(code_point).lower()[0]) + 1
                if self._in_word(chr(code_point))
                else 0
            )
        return self._folding.take(code_points)

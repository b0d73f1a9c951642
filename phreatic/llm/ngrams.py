"""Binary hashed n-gram features over words and word shapes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from phreatic.llm.arrays import mix64, iter_text_slices, count_values
from phreatic.llm.words import Words, WordScanner, is_visible

MAX_WORD_NGRAM = 2
MAX_SHAPE_NGRAM = 4
# Bin edges for the word length component of a shape. Each value starts a new bin.
_WORD_LENGTH_BINS = (3, 5, 9)


class NgramHasher:
    """Hash the n-grams of each text into ``2 ** bits`` buckets.

    Words are whitespace-delimited and case-insensitive. A word's shape encodes the class of its first and last
    characters, its binned length, and whether it starts a line or repeats the previous word. Shapes capture all-caps
    text, markup, menus and repetition in any language, including for words absent from the labelled data.
    """

    def __init__(self, bits: int):
        self._bits = bits
        self._scanner = WordScanner(is_visible)

    def indicators(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of ``texts``, yield the texts' distinct bucket indices, concatenated, and per-text offsets."""
        for chunk in iter_text_slices(texts):
            words = self._scanner.scan(texts[chunk].to_pylist())
            rows = words.texts
            key_iterators = [
                self._buckets(rows, mix64(symbols + np.uint64(max_order)), max_order)
                for symbols, max_order in (
                    (words.hashes, MAX_WORD_NGRAM),
                    (_encode_word_shapes(words), MAX_SHAPE_NGRAM),
                )
            ]
            keys = count_values(
                np.concatenate(
                    [keys for key_iterator in key_iterators for keys in key_iterator]
                )
            )[0]
            offsets = np.searchsorted(
                keys, np.arange(len(words.counts) + 1) << self._bits
            )
            yield (keys & (1 << self._bits) - 1).astype(np.int32), offsets

    def _buckets(
        self, rows: np.ndarray, symbols: np.ndarray, max_order: int
    ) -> Iterator[np.ndarray]:
        """For each order, yield the distinct ``row << bits | bucket`` keys of the n-grams within each text."""
        ngram_hashes = symbols
        for order in range(1, max_order + 1):
            end_rows = rows[order - 1 :]
            keys = end_rows << self._bits | (
                ngram_hashes >> np.uint64(64 - self._bits)
            ).view(np.int64)
            yield count_values(keys[end_rows == rows[: len(ngram_hashes)]])[0]
            ngram_hashes = mix64(ngram_hashes[:-1] * np.uint64(3) + symbols[order:])


def _encode_word_shapes(words: Words) -> np.ndarray:
    starts_line = words.points[words.starts - 1] == ord("\n")
    is_repeat = np.diff(words.hashes, prepend=np.uint64(0)) == 0
    is_repeat[words.bounds[:-1][words.counts > 0]] = False
    length_bin = np.searchsorted(
        _WORD_LENGTH_BINS, words.ends - words.starts, side="right"
    )
    first_class = _classify_characters(words.points[words.starts])
    last_class = _classify_characters(words.points[words.ends - 1])
    return (
        first_class << 32
        | last_class << 4
        | length_bin << 2
        | starts_line << 1
        | is_repeat
    ).view(np.uint64)


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Map uppercase letters to ``A``, other letters to ``a``, digits to ``0`` and any other character to itself."""
    class_lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(class_lookup).tolist():
        char = chr(code_point)
        char_class = (
            "A"
            if char.isupper()
            else "a" if char.isalpha() else "0" if char.isdigit() else char
        )
        class_lookup[code_point] = ord(char_class)
    return class_lookup[code_points]

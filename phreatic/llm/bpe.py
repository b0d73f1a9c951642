"""Byte-level BPE encoding that tokenizes each distinct word in a batch only once."""

import os
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from phreatic.llm.arrays import sizes_to_offsets, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_WORDS_PER_CALL = 512
_MAX_CACHE_BYTES = 16 << 20


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a tokenizer's JSON definition, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    The definition is serialized with the tasks, so executors do not need a copy of the file.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_words = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if tokenizer.normalizer or not splits_words:
        raise ValueError(
            "the tokenizer must be byte-level, split at words, and neither normalise nor add a space"
        )
    return definition


class WordEncoder(ABC):
    """Base encoder that caches token ids per word. ``token_bytes`` holds the byte length of each id's token.

    No token spans a visible character and the whitespace after it, so splitting texts there and looking up each
    word gives the same ids as tokenizing the whole texts.
    """

    def __init__(self, token_bytes: np.ndarray):
        self.token_bytes = token_bytes
        self.size = len(token_bytes)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. Null texts are treated as empty."""
        data, offsets = _get_bytes_and_offsets(
            texts.fill_null("").cast(pa.large_string())
        )
        is_split_point = _find_safe_split_points(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        dict_encoded = _build_string_array(data, split_points).dictionary_encode()
        cache_indices = self._look_up(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        starts = self._bounds[cache_indices]
        sizes = (self._bounds[cache_indices + 1] - starts).take(indices)
        return (
            self._ids.take(concat_ranges(starts.take(indices), sizes)),
            sizes_to_offsets(sizes)[np.searchsorted(split_points, offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = np.concatenate([self._ids[:0], *map(self._tokenise, batches)])
        ends = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]),
            np.cumsum(pc.binary_length(new_words).to_numpy()),
        )
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    @abstractmethod
    def _tokenise(self, words: pa.LargeStringArray) -> np.ndarray:
        """Return the concatenated token ids of the words. Each word's token lengths must sum to its byte length."""


class BpeEncoder(WordEncoder):
    """A byte-level BPE encoder. With ``plain``, special tokens that appear in a text are treated as ordinary text."""

    def __init__(self, definition: str, plain: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = plain
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        super().__init__(token_bytes)

    def _tokenise(self, words: pa.LargeStringArray) -> np.ndarray:
        chunks = join_words(words).to_pylist()
        [encoding] = self._tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def join_words(words: pa.LargeStringArray) -> pa.LargeStringArray:
    """Concatenate adjacent words wherever the tokens stay the same. One long text tokenizes faster than its words."""
    data, offsets = _get_bytes_and_offsets(words)
    return _build_string_array(data, offsets[~_find_safe_split_points(data)[offsets]])


def split_at_word_boundaries(
    texts: pa.LargeStringArray, chunk_bytes: int
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split non-empty texts into chunks of about ``chunk_bytes`` without splitting a token.

    Return the chunks and each text's offsets into them.
    """
    data, offsets = _get_bytes_and_offsets(texts)
    split_points = [offsets]
    for start in range(chunk_bytes, len(data), chunk_bytes):
        split_points.append(
            start
            + np.flatnonzero(
                _find_safe_split_points(data[start : start + chunk_bytes])
            )[:1]
        )
    split_points = np.unique(np.concatenate(split_points))
    return _build_string_array(data, split_points), np.searchsorted(
        split_points, offsets
    )


def _get_bytes_and_offsets(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and newlines that follow a visible ASCII or two-byte UTF-8 character."""
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    current_byte = data[2:]
    follows_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte > 0xC2) & (lead_byte < 0xE0)
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[2:-1] = follows_visible & (
        (current_byte == 0x20) | (current_byte == 0x0A)
    )
    return is_split_point


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )

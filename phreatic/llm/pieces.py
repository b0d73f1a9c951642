"""Tokenize text with a SentencePiece BPE model, encoding each distinct word only once per batch."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from phreatic.llm.bpe import WordEncoder, join_words

DEFAULT_MODEL = "piece_bpe_32k.model"
# The symbol SentencePiece uses to represent a space.
_SPACE_SYMBOL = "▁"
# Prepended to the input to absorb the leading space that the model always adds.
_DUMMY_PREFIX = "a"


def read_piece_model(path: str | None = None) -> bytes:
    """Read and validate a model file, defaulting to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    tokens = _get_token_bytes(processor)
    adds_space = (
        b"".join(tokens[token_id] for token_id in processor.encode(_DUMMY_PREFIX))
        == f" {_DUMMY_PREFIX}".encode()
    )
    if not adds_space or any(re.search(rb"[^ \n][ \n]", token) for token in tokens):
        raise ValueError(
            "the model must add a leading space, and none of its pieces may reach past the end of a word"
        )
    return model


class PieceEncoder(WordEncoder):
    """Encoder for texts that already include the leading space the model would add.

    A word that does not round-trip byte for byte is encoded as one ``lossy`` id per byte instead.
    """

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        tokens = _get_token_bytes(self._processor)
        self._tokens, self._n_lead = pa.array(tokens, pa.binary()), len(
            self._processor.encode(_DUMMY_PREFIX)
        )
        self.lossy = len(tokens)
        super().__init__(np.array([*map(len, tokens), 1]))

    def _tokenise(self, words: pa.LargeStringArray) -> np.ndarray:
        """Encode words in bulk and verify the round trip, bisecting on failure to isolate the lossy words."""
        chunks, ids = join_words(words).to_pylist(), []
        for chunk in chunks:
            ids += self._processor.encode(_DUMMY_PREFIX + chunk)[self._n_lead :]
        ids = np.array(ids, np.uint32)
        text_bytes = "".join(chunks).encode()
        if (
            pc.binary_join(
                pa.ListArray.from_arrays([0, len(ids)], self._tokens.take(ids)), b""
            )[0].as_py()
            == text_bytes
        ):
            return ids
        if len(words) == 1:
            return np.full(len(text_bytes), self.lossy, np.uint32)
        return np.concatenate(
            [
                self._tokenise(words[: len(words) // 2]),
                self._tokenise(words[len(words) // 2 :]),
            ]
        )


def _get_token_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(processor.id_to_piece(list(range(processor.get_piece_size()))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_SYMBOL, " ").encode()
        )
        for token_id, piece in pieces
    ]

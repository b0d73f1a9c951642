"""Align the tokens of two tokenizers over a corpus, to transfer logits or embeddings between their vocabularies.

Tokenizer A is a byte-level BPE and B a SentencePiece BPE. Both encode the text with a leading space. Token boundaries
shared by both tokenizers split a text into *groups*, and every A token is *linked* to every B token in its group.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    shiftleft,
    shiftright,
    unhex,
    zeroifnull,
)

from phreatic.frames import materialize_parquet
from phreatic.llm.arrays import sizes_to_offsets, iter_text_slices
from phreatic.llm.bpe import BpeEncoder, split_at_word_boundaries, read_tokenizer
from phreatic.llm.keys import salted_join
from phreatic.llm.memory import limit_batches, release_freed_memory
from phreatic.llm.pieces import PieceEncoder, read_piece_model
from phreatic.llm.token_groups import (
    PAIR_MASK,
    PAIR_SHIFT,
    TokenGroups,
    Tokens,
    find_shared_boundaries,
    build_digit_table,
    iter_token_groups,
    sum_by_key,
)

# At 17 bytes per pair, this caps the broadcast pair counts at 34 MB.
MAX_BROADCAST_PAIRS = 2_000_000
LINK_METRICS = ("n_links", "n_best", "count_sum")

_BATCH_BYTES = 2 << 20
_MAX_BUFFERED_PAIRS = 2_000_000
_TEXT_SCHEMA = "digest binary, copies bigint, a_ids binary, a_closes binary, b_ids binary, b_closes binary"


@dataclass(frozen=True)
class Alignment:
    """The token alignment of a corpus.

    ``documents`` holds each row's ``doc_id`` and the ``digest`` of its text. ``texts`` has one row per distinct text
    with tokens: its ``digest``, its number of ``copies``, and two columns per tokenizer. ``<side>_ids`` holds token ids
    of dtype ``id_type``, all below ``n_ids``. ``<side>_closes`` is a bitmap marking the last token of each group.
    """

    documents: DataFrame
    texts: DataFrame
    n_ids: int

    @property
    def id_type(self) -> str:
        """The NumPy dtype of the stored token ids."""
        return _get_id_dtype(self.n_ids)

    @cached_property
    def pairs(self) -> DataFrame:
        """The number of documents that link each pair of ids, as ``a_id, b_id, count, is_best``.

        ``is_best`` marks the pairs with the highest count for their ``a_id``, including ties.
        """
        id_type = self.id_type

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer = []
            for texts, groups in _unpack_batches(batches, id_type):
                links = np.concatenate([chunk.links()[0] for chunk in groups])
                links.sort()
                links = links[np.diff(links, prepend=-1) > 0]
                buffer.append(
                    (
                        links & PAIR_MASK,
                        texts["copies"].to_numpy()[links >> 2 * PAIR_SHIFT],
                    )
                )
                if sum(len(pairs) for pairs, _ in buffer) > _MAX_BUFFERED_PAIRS:
                    buffer = [sum_by_key(buffer)]
                    if len(buffer[0][0]) > _MAX_BUFFERED_PAIRS // 2:
                        yield pa.record_batch(list(buffer.pop()), ["pair", "count"])
            if buffer:
                yield pa.record_batch(list(sum_by_key(buffer)), ["pair", "count"])

        partial_counts = self.texts.mapInArrow(count_pairs, "pair bigint, count bigint")
        id_cols = shiftright("pair", PAIR_SHIFT).alias("a_id"), (
            col("pair") % (1 << PAIR_SHIFT)
        ).alias("b_id")
        counts = materialize_parquet(
            partial_counts.groupBy(*id_cols).agg(F.sum("count").alias("count"))
        )
        max_counts = F.broadcast(
            counts.groupBy("a_id").agg(F.max("count").alias("highest"))
        )
        is_best = (col("count") == col("highest")).alias("is_best")
        return counts.join(max_counts, "a_id").select("a_id", "b_id", "count", is_best)

    def measures(self, broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Compute alignment metrics for each document.

        The metrics are ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``.
        ``n_best`` counts the links whose pair ``is_best``, and ``count_sum`` sums the pair counts over all links.
        The hash covers the groups serialized as ``a1,a2|b1;a3|b2,b3``. A document without tokens gets zeros and an
        empty hash.

        The pair counts are broadcast if there are at most ``broadcast_pairs`` pairs. Otherwise, each text's distinct
        links are shuffle-joined with the counts; the result is the same.
        """
        if self.pairs.count() <= broadcast_pairs:
            text_metrics = self._describe(self._broadcast_counts())
        else:
            text_metrics = (
                self._describe(None)
                .drop(*LINK_METRICS)
                .join(self._join_counts(), "digest")
            )
        metric_cols = [
            zeroifnull(name).alias(name)
            for name in ("n_a", "n_b", "n_groups", *LINK_METRICS)
        ]
        # Include texts without tokens, so that skew from many empty documents is salted like any other hot key.
        doc_counts = self.documents.groupBy("digest").agg(count("*").alias("members"))
        digest_metrics = doc_counts.join(text_metrics, "digest", "left")
        return salted_join(self.documents, digest_metrics, "digest", "doc_id").select(
            "doc_id",
            *metric_cols,
            coalesce("groups_sha256", lit("")).alias("groups_sha256"),
        )

    def _broadcast_counts(
        self,
    ) -> Callable[[], tuple[pd.Index, np.ndarray, np.ndarray]]:
        table = self.pairs.select(_pair_key(), "count", "is_best").toArrow()
        broadcast = self.texts.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in table.columns]
        )
        return lambda: (pd.Index(broadcast.value[0]), *broadcast.value[1:])

    def _describe(
        self, load_counts: Callable[[], tuple[pd.Index, np.ndarray, np.ndarray]] | None
    ) -> DataFrame:
        """Compute the metrics of each distinct text. Link metrics are zero unless ``load_counts`` is given."""
        id_type, n_ids = self.id_type, self.n_ids
        metric_names = ["n_a", "n_b", "n_groups", *LINK_METRICS]

        def compute_metrics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            digit_table = build_digit_table(n_ids)
            pair_lookup = load_counts and load_counts()
            for texts, groups in _unpack_batches(batches, id_type):
                sums, hashes = (
                    np.zeros((len(metric_names), texts.num_rows), np.int64),
                    {},
                )
                for chunk in groups:
                    _accumulate_by_text(
                        sums[:3],
                        chunk.texts,
                        chunk.a_sizes,
                        chunk.b_sizes,
                        np.ones_like(chunk.texts),
                    )
                    for text_idx, serialized in chunk.spelt(digit_table):
                        separator = b";" if text_idx in hashes else b""
                        hashes.setdefault(text_idx, hashlib.sha256()).update(
                            separator + serialized
                        )
                    if pair_lookup:
                        (pairs, counts, is_best), (links, occurrences) = (
                            pair_lookup,
                            chunk.links(),
                        )
                        pair_indices = pairs.get_indexer(links & PAIR_MASK)
                        values = (
                            occurrences,
                            occurrences * is_best[pair_indices],
                            occurrences * counts[pair_indices],
                        )
                        _accumulate_by_text(sums[3:], links >> 2 * PAIR_SHIFT, *values)
                columns = [
                    texts["digest"],
                    *sums,
                    [
                        hashes[text_idx].hexdigest()
                        for text_idx in range(texts.num_rows)
                    ],
                ]
                yield pa.record_batch(
                    columns, ["digest", *metric_names, "groups_sha256"]
                )

        schema = f"digest binary, {', '.join(f'{name} bigint' for name in metric_names)}, groups_sha256 string"
        return self.texts.mapInArrow(compute_metrics, schema)

    def _join_counts(self) -> DataFrame:
        """Compute the ``LINK_METRICS`` of each distinct text with a join that salts frequent pairs."""
        id_type = self.id_type

        def explode_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts, groups in _unpack_batches(batches, id_type):
                for links, occurrences in map(TokenGroups.links, groups):
                    digests = texts["digest"].take(links >> 2 * PAIR_SHIFT)
                    yield pa.record_batch(
                        [digests, links & PAIR_MASK, occurrences],
                        ["digest", "pair", "times"],
                    )

        links = self.texts.mapInArrow(
            explode_links, "digest binary, pair bigint, times bigint"
        )
        occurrences = col("times")
        counts = self.pairs.select(
            _pair_key(), col("count").alias("members"), "is_best"
        )
        values = (
            occurrences,
            occurrences * col("is_best").cast("bigint"),
            occurrences * col("members"),
        )
        sums = [F.sum(value).alias(name) for name, value in zip(LINK_METRICS, values)]
        return salted_join(links, counts, "pair", "digest").groupBy("digest").agg(*sums)


def align_tokenizers(
    docs: DataFrame, bpe_path: str | None = None, piece_path: str | None = None
) -> Alignment:
    """Align the tokens of ``doc_id, text`` rows. Texts are deduplicated first, so each is tokenized only once.

    Special tokens that appear in a text are treated as ordinary text. A text has no tokens if it is null or empty, or
    if its tokenization is lossy, such as when it contains SentencePiece's whitespace marker. A very long text is split
    at word boundaries and aligned in full. Every row counts as a document, including duplicates and rows with a null
    id. Empty input gives empty results, and other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    definition = read_tokenizer(bpe_path)
    model = read_piece_model(piece_path)
    n_ids = max(BpeEncoder(definition).size, PieceEncoder(model).size)
    if n_ids > 1 << PAIR_SHIFT:
        raise ValueError(f"a vocabulary may have at most {1 << PAIR_SHIFT} ids")

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = None
        for batch in batches:
            encoders = encoders or (
                BpeEncoder(definition, plain=True),
                PieceEncoder(model),
            )
            a_tokens, b_tokens = _tokenise(
                batch["text"].cast(pa.large_string()), *encoders, _get_id_dtype(n_ids)
            )
            n_lossy = np.diff(
                np.searchsorted(
                    np.flatnonzero(b_tokens.ids == encoders[1].lossy), b_tokens.bounds
                )
            )
            columns = [
                batch["digest"],
                batch["copies"],
                *a_tokens.to_columns(),
                *b_tokens.to_columns(),
            ]
            names = ["digest", "copies", "a_ids", "a_closes", "b_ids", "b_closes"]
            yield pa.record_batch(columns, names).filter(n_lossy == 0)
            release_freed_memory()

    distinct_texts = (
        docs.where(col("text") != "").groupBy("text").agg(count("*").alias("copies"))
    )
    prefixed_texts = distinct_texts.select(
        _text_digest(), "copies", concat(lit(" "), "text").alias("text")
    )
    texts = materialize_parquet(
        prefixed_texts.mapInArrow(align_batches, _TEXT_SCHEMA), compression="zstd"
    )
    return Alignment(
        materialize_parquet(docs.select("doc_id", _text_digest())), texts, n_ids
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def _pair_key() -> Column:
    return (shiftleft("a_id", PAIR_SHIFT) + col("b_id")).alias("pair")


def _get_id_dtype(n_ids: int) -> str:
    return "<u2" if n_ids <= 1 << 16 else "<u4"


def _tokenise(
    texts: pa.LargeStringArray,
    a_encoder: BpeEncoder,
    b_encoder: PieceEncoder,
    id_type: str,
) -> list[Tokens]:
    """Tokenize non-empty texts with both tokenizers."""
    chunks, text_offsets = split_at_word_boundaries(texts, _BATCH_BYTES // 4)
    outputs = [], []
    for chunk_slice in iter_text_slices(chunks, _BATCH_BYTES):
        encoded = a_encoder.encode(chunks[chunk_slice]), b_encoder.encode(
            chunks[chunk_slice]
        )
        boundaries = find_shared_boundaries(
            a_encoder.token_bytes[encoded[0][0]], b_encoder.token_bytes[encoded[1][0]]
        )
        for output, (ids, offsets), is_group_end in zip(outputs, encoded, boundaries):
            output.append((ids.astype(id_type), is_group_end, np.diff(offsets)))
    concatenated = (map(np.concatenate, zip(*output)) for output in outputs)
    return [
        Tokens(ids, is_group_end, sizes_to_offsets(sizes)[text_offsets])
        for ids, is_group_end, sizes in concatenated
    ]


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], id_type: str
) -> Iterator[tuple[pa.RecordBatch, Iterator[TokenGroups]]]:
    """Yield small slices of the stored texts, each with its token groups."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["a_ids"]):
            texts = batch[row_slice]
            a_tokens, b_tokens = (
                Tokens.from_columns(
                    texts[f"{side}_ids"], texts[f"{side}_closes"], id_type
                )
                for side in "ab"
            )
            yield texts, iter_token_groups(a_tokens, b_tokens)


def _accumulate_by_text(
    sums: np.ndarray, text_indices: np.ndarray, *value_arrays: np.ndarray
) -> None:
    """Sum each value array by text and add it to its row of ``sums`` in place. ``text_indices`` must be ascending."""
    offsets = np.searchsorted(text_indices, np.arange(sums.shape[1] + 1))
    for row, values in zip(sums, value_arrays):
        row += np.diff(sizes_to_offsets(values)[offsets])

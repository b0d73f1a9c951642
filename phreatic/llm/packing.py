"""Pack tokenised documents into fixed-length training sequences with little padding."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    xxhash64,
)

from phreatic.llm.arrays import owners, concat_ranges, iter_text_slices
from phreatic.llm.bpe import BpeEncoder, read_tokenizer
from phreatic.llm.memory import BATCH_BYTES, limit_batches, release_freed_memory
from phreatic.llm.packing_plan import PackingPattern, plan_patterns
from phreatic.operators.tiling import with_position
from phreatic.session import new_scratch_path

_PIECE_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "ids"]
_SLOT_COLUMNS = [
    "slot_length",
    "first_position",
    "positions",
    "first_sequence",
    "first_offset",
    "per_sequence",
]


@dataclass(frozen=True)
class PackedCorpus:
    """A packed corpus. Token ids are little-endian unsigned 32-bit integers in a binary column ``ids``.

    ``pieces`` has ``piece_id, doc_id, start, length, doc_tokens, ids``, and ``placements`` maps each ``piece_id`` to
    its ``sequence_id`` and ``offset``. They are separate so that token ids are shuffled only when building sequences.
    """

    pieces: DataFrame
    placements: DataFrame
    window: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return ``sequence_id``, ``ids`` padded to the window, ``n_tokens``, and ``segments`` for the attention mask."""
        segment = struct("offset", "doc_id", "start", "length").alias("segment")
        by_sequence = self.pieces.join(self.placements, "piece_id").groupBy(
            "sequence_id"
        )
        packed = by_sequence.agg(
            array_sort(collect_list(struct(segment, "ids"))).alias("parts"),
            F.sum("length").alias("n_tokens"),
        )
        ids = aggregate(
            "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        )
        padded_ids = rpad(ids, 4 * self.window, lit(pad_id.to_bytes(4, "little")))
        return packed.select(
            "sequence_id",
            padded_ids.alias("ids"),
            "n_tokens",
            col("parts.segment").alias("segments"),
        )


def pack_documents(
    docs: DataFrame,
    window: int = 2048,
    end_id: int = 1,
    depth: int = 3,
    tokenizer_path: str | None = None,
) -> PackedCorpus:
    """Tokenise ``doc_id, text``, append ``end_id`` to each document, and pack the ids into sequences of ``window``.

    Documents are split only at multiples of the window, so one that fits in a sequence is never split. Only the
    histogram of piece lengths is collected to the driver. ``plan_patterns`` turns it into slots, which are filled in
    order by the pieces, ranked by length and then pseudo-randomly. Sequence ids start at 0 and offsets are contiguous.

    Every row is packed, including duplicates and rows with a null id. A null or empty text produces only ``end_id``,
    and empty input produces no sequences. Other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = tokenize_into_pieces(docs, window, end_id, tokenizer_path).withColumn(
        "piece_id", monotonically_increasing_id()
    )
    path = new_scratch_path(spark)
    pieces.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    pieces = spark.read.schema(pieces.schema).parquet(path)

    # Safe to collect: the histogram has at most one row per length up to the window, and the slots depend only on it.
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = spark.createDataFrame(
        _build_slot_table(plan_patterns(histogram, window, depth))
    )
    sort_keys = pieces.select(
        "piece_id", "length", xxhash64("doc_id", "start").alias("draw")
    )
    ranked = with_position(sort_keys, "length", "draw", "piece_id")
    rank = col("position") - col("first_position")
    in_slot = (
        (col("length") == col("slot_length")) & (rank >= 0) & (rank < col("positions"))
    )
    placements = ranked.join(broadcast(slots), in_slot).select(
        "piece_id",
        (col("first_sequence") + call_function("div", rank, col("per_sequence"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + rank % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )
    return PackedCorpus(pieces, placements, window)


def tokenize_into_pieces(
    docs: DataFrame, window: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split the ids into pieces of at most ``window`` tokens."""
    limit_batches(docs.sparkSession)
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BpeEncoder(tokenizer_definition)
            for chunk in iter_text_slices(batch["text"], BATCH_BYTES):
                ids, doc_offsets = encoder.encode(batch["text"][chunk])
                ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4")
                token_counts = np.diff(doc_offsets) + 1
                piece_counts = -(-token_counts // window)
                doc_indices = owners(piece_counts)
                starts = concat_ranges(0, piece_counts) * window
                lengths = np.minimum(token_counts[doc_indices] - starts, window)
                offsets = np.cumsum(np.append(0, 4 * lengths), dtype=np.int32)
                binary_ids = pa.Array.from_buffers(
                    pa.binary(),
                    len(doc_indices),
                    [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
                )
                columns = [
                    batch["doc_id"][chunk].take(doc_indices),
                    starts,
                    lengths,
                    token_counts[doc_indices],
                    binary_ids,
                ]
                yield pa.record_batch(columns, _PIECE_COLUMNS)
            release_freed_memory()
        del encoder
        release_freed_memory()

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, schema
    )


def _build_slot_table(patterns: Mapping[PackingPattern, int]) -> pa.Table:
    """Map each run of equal lengths in a pattern to the range of length-sorted piece positions that fills it."""
    runs, first_sequence = [], 0
    for pattern, count in patterns.items():
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            runs.append(
                (length, 0, per_sequence * count, first_sequence, offset, per_sequence)
            )
            offset += per_sequence * length
        first_sequence += count
    slots = np.array(sorted(runs), np.int64).reshape(-1, len(_SLOT_COLUMNS))
    slots[:, 1] = np.cumsum(slots[:, 2]) - slots[:, 2]
    return pa.table(list(slots.T), _SLOT_COLUMNS)

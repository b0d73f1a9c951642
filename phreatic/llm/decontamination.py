"""Detect training documents that are contaminated with benchmark test items."""

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    size,
    sort_array,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from phreatic.frames import materialize_parquet
from phreatic.llm.arrays import (
    sizes_to_offsets,
    owners,
    concat_ranges,
    iter_text_slices,
    count_values,
)
from phreatic.llm.bm25 import (
    Bm25Index,
    CollectionStatistics,
    count_document_frequencies,
)
from phreatic.llm.keys import unique_column_name
from phreatic.llm.memory import limit_batches
from phreatic.llm.postings import BlockMaxIndex
from phreatic.llm.shelf import CHUNK_SCHEMA, Shelf, serialize_to_chunks
from phreatic.llm.words import Words, WordScanner, is_letter
from phreatic.session import new_scratch_path

_SCORE_FIELDS = ["score", "overlap", "question_overlap", "answer_overlap"]
_LEAKS_TYPE = pa.list_(
    pa.struct(
        [(name, pa.int64()) for name in ("item_id", "start", "end")]
        + [(name, pa.float64()) for name in _SCORE_FIELDS]
    )
)
# Number of slices (about 16 MiB of text) that a task buffers while it searches the index shards one at a time.
_WAITING_SLICES = 64


@dataclass(frozen=True)
class DecontaminationSettings:
    """Thresholds and index settings for leak detection.

    Items are indexed as entries of at most ``entry_words`` words. Passages are twice as long and overlap by half, so
    every quoted entry is fully contained in one. An entry is retrieved if a passage reaches ``min_score`` of its
    maximum BM25 score. Its item has leaked if n-grams of ``ngram`` words shared with the matching passages cover
    ``min_overlap`` of it. A question of at least ``question_words`` words is also indexed and evaluated on its own,
    as is an answer of at least ``answer_words`` words. Regardless of its length and score, an item has also leaked if
    a text contains ``run_words`` consecutive words of it. Each index shard holds about ``index_bytes`` of item text.
    """

    entry_words: int = 64
    min_score: float = 0.5
    ngram: int = 5
    min_overlap: float = 0.5
    question_words: int = 10
    index_bytes: int = 8 << 20
    answer_words: int = 20
    run_words: int = 32


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add ``output_col`` to ``docs``, listing the items (``item_id, question, answer``) that each ``text`` quotes.

    Each leak has the ``item_id``, its ``start`` and ``end`` offsets in code points, its BM25 ``score``, and the
    matched fractions of the item, its question and its answer. Matching ignores case and punctuation.
    The score is null if the item was found only through a verbatim match and none of its entries was retrieved.
    The corpus is read and split into words once, without a shuffle. The benchmark is hash-partitioned into index
    shards, which tasks write to shared storage and load one at a time. Term weights use statistics from all items,
    so sharding does not affect scores. Leaks are sorted by item id.

    Each row is evaluated independently, including duplicates and rows with a null id. Null texts, questions and
    answers are treated as empty; an empty question or answer has a null overlap, and an empty item never leaks.
    Items are deduplicated. An existing ``output_col`` is replaced, and all other columns are kept. Very long texts
    are searched in full. An empty corpus gives no rows, and an empty benchmark gives no leaks.
    """
    limit_batches(docs.sparkSession)
    text_cols = [
        coalesce(field, lit("")).alias(field) for field in ("question", "answer")
    ]
    items = materialize_parquet(
        items.select(col("item_id").cast("bigint"), *text_cols).distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length("question") + octet_length("answer") + 8)).first()[
            0
        ]
        or 1
    )
    n_shards = -(-total_bytes // settings.index_bytes)
    indexes = _build_indexes(
        items.withColumn("part", pmod(xxhash64(*items.columns), lit(n_shards))),
        settings,
    )
    return docs.withColumn(
        output_col, sort_array(_find_leaks("text", indexes, settings))
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that quote no benchmark item, unchanged.

    ``originals`` holds ``doc_id, text`` from before the documents were edited. If it is given, a ``doc_id`` is dropped
    when any of its texts, original or edited, quotes an item.
    """
    if originals is None:
        leaks_col = unique_column_name(docs, "leaks")
        return (
            with_leaks(docs, items, settings, leaks_col)
            .where(size(leaks_col) == 0)
            .drop(leaks_col)
        )
    versions = docs.select("doc_id", "text").union(originals.select("doc_id", "text"))
    contaminated_ids = materialize_parquet(
        with_leaks(versions, items, settings)
        .where(size("leaks") > 0)
        .select("doc_id")
        .distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split ``item_id, text`` rows into an answer (the last sentence) and a question (the rest).

    A single-sentence text becomes a question with an empty answer.
    """
    question = regexp_extract("text", r"(?s)^(.*[.?!:]\s+)\S", 1)
    question = when(question == "", col("text")).otherwise(question)
    answer = substr("text", length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _find_leaks(
    text_col: str, indexes: Shelf, settings: DecontaminationSettings
) -> Column:
    """Return an array column of the leaks found in ``text_col`` across all ``indexes``."""

    def find_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = WordScanner(is_letter)
        shard_ids = list(indexes.parts)
        load_shard = lru_cache(1)(
            lambda shard_id: _Benchmark.loads(indexes.read(shard_id), settings)
        )
        text_batches = (
            texts[row_slice].to_pylist()
            for texts in batches
            for row_slice in iter_text_slices(texts)
        )
        passage_batches = (
            _PassageBatch(scanner, texts, settings) for texts in text_batches
        )
        for buffered in batched(
            passage_batches, _WAITING_SLICES if len(shard_ids) > 1 else 1
        ):
            for shard_id in shard_ids:
                for passages in buffered:
                    load_shard(shard_id).search(scanner, passages)
            # Reverse the order so that the next pass starts with the shard that is still cached.
            shard_ids.reverse()
            yield pa.array(
                [leaks for passages in buffered for leaks in passages.leaks],
                _LEAKS_TYPE,
            )

    # Marked non-deterministic only so that a filter on the result does not evaluate the UDF twice.
    return arrow_udf(find_leaks, from_arrow_type(_LEAKS_TYPE)).asNondeterministic()(
        text_col
    )


def _build_indexes(items: DataFrame, settings: DecontaminationSettings) -> Shelf:
    """Build one index shard per ``part`` of the items on the executors, using global collection statistics."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id in batch["part"].unique():
                entries, hashes, entry_items = _build_index_entries(
                    _scan(batch.filter(pc.equal(batch["part"], shard_id))), settings
                )
                terms, doc_freq = count_document_frequencies(entries, hashes)
                is_first_row = np.arange(len(terms)) == 0
                counts = {
                    "part": pa.repeat(shard_id, len(terms)),
                    "term": terms.view(np.int64),
                    "frequency": doc_freq,
                }
                yield pa.record_batch(
                    counts
                    | {
                        "entries": is_first_row * len(entry_items),
                        "words": is_first_row * len(hashes),
                    }
                )

    counts = materialize_parquet(
        items.mapInArrow(
            count_terms,
            "part bigint, term bigint, frequency bigint, entries bigint, words bigint",
        )
    )
    n_entries, n_words = (
        total or 0 for total in counts.agg(F.sum("entries"), F.sum("words")).first()
    )
    frequencies = counts.groupBy("term").agg(F.sum("frequency").alias("frequency"))
    vocabularies = counts.select("part", "term").distinct().join(frequencies, "term")

    def build_shard(shard_items: pa.Table, vocabulary: pa.Table) -> pa.Table:
        order = np.argsort(vocabulary["term"].to_numpy().view(np.uint64))
        stats = CollectionStatistics(
            n_entries, n_words, vocabulary["frequency"].to_numpy()[order]
        )
        return serialize_to_chunks(
            shard_items["part"][0].as_py(),
            _Benchmark(shard_items, settings, stats).dumps(),
        )

    cogrouped = items.groupBy("part").cogroup(vocabularies.groupBy("part"))
    return Shelf.write(
        cogrouped.applyInArrow(build_shard, CHUNK_SCHEMA),
        new_scratch_path(items.sparkSession),
    )


def _scan(items: pa.Table | pa.RecordBatch) -> Words:
    return WordScanner(is_letter).scan(
        [row[field] for row in items.to_pylist() for field in ("question", "answer")]
    )


def _build_index_entries(
    words: Words, settings: DecontaminationSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split interleaved questions and answers into index entries.

    Return the entry id and hash of each indexed word, and the item index of each entry.
    """
    question_len = words.counts[::2]
    answer_len = words.counts[1::2]
    question_only_len = np.where(
        (question_len >= settings.question_words) & (answer_len > 0), question_len, 0
    )
    answer_only_len = np.where(
        (answer_len >= settings.answer_words) & (question_len > 0), answer_len, 0
    )
    lengths = np.stack(
        [question_len + answer_len, question_only_len, answer_only_len], axis=1
    ).ravel()
    starts = np.stack(
        [words.bounds[:-1:2], words.bounds[:-1:2], words.bounds[1::2]], axis=1
    ).ravel()
    n_entries = -(-lengths // settings.entry_words)
    span_ids = owners(lengths)
    entries = (
        sizes_to_offsets(n_entries)[span_ids]
        + concat_ranges(0, lengths) * n_entries[span_ids] // lengths[span_ids]
    )
    return entries, words.hashes[concat_ranges(starts, lengths)], owners(n_entries) // 3


def _hash_ngrams(
    scanner: WordScanner, hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the digest, start position and text index of every n-gram in the texts delimited by ``offsets``."""
    counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    return (
        scanner.hash_spans(hashes, starts, starts + ngram_size),
        starts,
        owners(counts),
    )


class _PassageBatch:
    """The words, passages and n-grams of a batch of texts, reused across shards. Accumulates each text's ``leaks``."""

    def __init__(
        self,
        scanner: WordScanner,
        texts: list[str | None],
        settings: DecontaminationSettings,
    ):
        words = scanner.scan(texts)
        stride = settings.entry_words
        self.hashes = words.hashes
        self.word_starts = words.starts
        self.word_ends = words.ends
        self.origins = words.origins
        passage_counts = np.maximum(-(-words.counts // stride) - 1, 1)
        self.texts = owners(passage_counts)
        self.starts = (
            words.bounds[self.texts] + concat_ranges(0, passage_counts) * stride
        )
        self.sizes = np.minimum(words.bounds[self.texts + 1] - self.starts, 2 * stride)
        self.runs = _hash_ngrams(
            scanner, words.hashes, words.bounds, settings.run_words
        )
        self.leaks: list[list[dict]] = [[] for _ in texts]


class _Benchmark:
    """One shard of benchmark items: their word hashes, BM25 index and n-gram digests for verbatim matching."""

    def __init__(
        self,
        items: pa.Table,
        settings: DecontaminationSettings,
        stats: CollectionStatistics,
    ):
        items = items.sort_by([(column, "ascending") for column in items.column_names])
        words = _scan(items)
        self._settings = settings
        self._item_ids = items["item_id"].to_pylist()
        self._hashes = words.hashes
        self._bounds = words.bounds
        entries, hashes, self._entry_items = _build_index_entries(words, settings)
        self._index = Bm25Index.build(entries, hashes, settings.min_score, stats)
        digests, _, item_indices = _hash_ngrams(
            WordScanner(is_letter), words.hashes, words.bounds[::2], settings.run_words
        )
        self._run_digests, codes = np.unique(digests, return_inverse=True)
        pairs, _ = count_values(codes << 32 | item_indices)
        self._run_bounds = sizes_to_offsets(np.bincount(pairs >> 32))
        self._run_items = pairs & 0xFFFFFFFF

    def dumps(self) -> bytes:
        """Serialize the shard. Only arrays and plain values are pickled, as a task may be unable to import the classes."""
        index_state = vars(self._index) | {
            "postings": vars(self._index.postings),
            "maxima": vars(self._index.maxima),
        }
        return pickle.dumps(vars(self) | {"_settings": None, "_index": index_state})

    @classmethod
    def loads(cls, pickled: bytes, settings: DecontaminationSettings) -> "_Benchmark":
        """Deserialize a shard from the output of ``dumps``."""
        benchmark = cls.__new__(cls)
        state = pickle.loads(pickled)
        block_indexes = {
            name: BlockMaxIndex(**state["_index"][name])
            for name in ("postings", "maxima")
        }
        vars(benchmark).update(
            state,
            _settings=settings,
            _index=Bm25Index(**state["_index"] | block_indexes),
        )
        benchmark._vocabulary, benchmark._known_runs = pd.Index(
            benchmark._index.terms
        ), pd.Index(state["_run_digests"])
        return benchmark

    def search(self, scanner: WordScanner, passages: _PassageBatch) -> None:
        """Find leaks of this shard's items and append them to ``passages.leaks``."""
        starts = passages.starts
        sizes = passages.sizes
        hashes = passages.hashes
        terms = self._vocabulary.get_indexer(hashes)[concat_ranges(starts, sizes)]

        retrieved: dict[tuple[int, int], list[tuple[int, float]]] = defaultdict(list)
        for passage, entry, score in self._index.search(
            owners(sizes)[terms >= 0], terms[terms >= 0]
        ):
            retrieved[passages.texts[passage], self._entry_items[entry]].append(
                (passage, score)
            )

        verbatim_matches = self._verbatim(passages)
        for text_idx, item_idx in sorted(retrieved.keys() | verbatim_matches.keys()):
            hits, run_starts = retrieved[text_idx, item_idx], np.array(
                verbatim_matches.get((text_idx, item_idx), []), np.int64
            )
            hit_passages = [passage for passage, _ in hits]
            run_lengths = np.minimum(
                np.diff(run_starts, append=len(hashes)), self._settings.run_words
            )
            positions, _ = count_values(
                np.concatenate(
                    [
                        concat_ranges(starts[hit_passages], sizes[hit_passages]),
                        concat_ranges(run_starts, run_lengths),
                    ]
                )
            )
            if leak := self._verify(scanner, item_idx, hashes, positions, run_starts):
                first_word, last_word, overlaps = leak
                text_offset = passages.origins[text_idx]
                span = {
                    "start": passages.word_starts[first_word] - text_offset,
                    "end": passages.word_ends[last_word] - text_offset,
                }
                best_score = max((round(score, 9) for _, score in hits), default=None)
                passages.leaks[text_idx].append(
                    {
                        "item_id": self._item_ids[item_idx],
                        "score": best_score,
                        **span,
                        **overlaps,
                    }
                )

    def _verbatim(self, passages: _PassageBatch) -> dict[tuple[int, int], list[int]]:
        """Map each ``(text, item)`` pair to the start positions of the text's n-grams whose digest is in the item."""
        digests, run_starts, text_indices = passages.runs
        codes = self._known_runs.get_indexer(digests)
        matches = defaultdict(list)
        for run_idx in np.flatnonzero(codes >= 0):
            for item_idx in self._run_items[
                self._run_bounds[codes[run_idx]] : self._run_bounds[codes[run_idx] + 1]
            ]:
                matches[text_indices[run_idx], item_idx].append(run_starts[run_idx])
        return matches

    def _verify(
        self,
        scanner: WordScanner,
        item_idx: int,
        hashes: np.ndarray,
        positions: np.ndarray,
        run_starts: np.ndarray,
    ) -> tuple[int, int, dict] | None:
        """Check whether the words at ``positions`` quote the item.

        Return the first and last matching word positions and the overlap fractions, or None if there is no leak.
        The verbatim candidates at ``run_starts`` are compared with the item word by word.
        """
        start, answer_start, end = self._bounds[2 * item_idx : 2 * item_idx + 3]
        ngram_size = min(self._settings.ngram, self._settings.run_words, end - start)
        item_starts = np.arange(end - start - ngram_size + 1)
        text_starts = np.arange(len(positions) - ngram_size + 1)
        text_starts = text_starts[
            positions[text_starts + ngram_size - 1] - positions[text_starts]
            == ngram_size - 1
        ]
        item_ngrams = scanner.hash_spans(
            self._hashes[start:end], item_starts, item_starts + ngram_size
        )
        text_ngrams = scanner.hash_spans(
            hashes[positions], text_starts, text_starts + ngram_size
        )
        covered = (
            np.convolve(np.isin(item_ngrams, text_ngrams), np.ones(ngram_size)) > 0
        )
        masks = (
            covered,
            covered[: answer_start - start],
            covered[answer_start - start :],
        )
        overlaps = [mask.mean() if len(mask) else None for mask in masks]
        min_lengths = (1, self._settings.question_words, self._settings.answer_words)
        max_overlap = max(
            overlap or 0
            for overlap, mask, min_len in zip(overlaps, masks, min_lengths)
            if len(mask) >= min_len
        )
        runs = (
            hashes[run_start : run_start + self._settings.run_words].tobytes()
            for run_start in run_starts
        )
        if max_overlap < self._settings.min_overlap and not any(
            run in self._hashes[start:end].tobytes() for run in runs
        ):
            return None
        matches = positions[text_starts[np.isin(text_ngrams, item_ngrams)]]
        return (
            matches[0],
            matches[-1] + ngram_size - 1,
            dict(zip(_SCORE_FIELDS[1:], overlaps)),
        )

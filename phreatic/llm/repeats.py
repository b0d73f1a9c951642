"""Substring deduplication: remove text that occurs earlier in the corpus by hashing lines or paragraphs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    struct,
    when,
)

from phreatic.frames import materialize_parquet
from phreatic.llm.arrays import (
    sizes_to_offsets,
    mix64,
    owners,
    concat_ranges,
    find_run_starts,
    iter_text_slices,
    count_values,
)
from phreatic.llm.keys import salted_join, deduplicate_by_key
from phreatic.llm.memory import limit_batches
from phreatic.llm.words import Words, WordScanner, is_visible

_LINE_BREAKS_BY_UNIT = {"line": 1, "paragraph": 2}
_DIGEST_COLUMNS = ["digest", "check", "is_seed"]

# Per unit: the start word index, the exclusive end word index, and whether the unit is only a seed.
_UnitSpans = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Settings that define a duplicate span.

    A ``unit`` is a ``"line"``, or a ``"paragraph"`` delimited by blank lines. Duplicate units are removed only when
    they cover at least ``min_words`` consecutive words, which preserves headings and stock phrases; 1 removes all.

    A passage pasted into the middle of a line changes that line's digest, so every sliding window of ``sure_words``
    words is also a unit. Such a passage is removed in full if and only if it is at least that long. Set
    ``sure_words`` to ``None`` to hash only whole lines or paragraphs.
    """

    unit: str = "line"
    min_words: int = 32
    sure_words: int | None = 50

    def __post_init__(self):
        if self.unit not in _LINE_BREAKS_BY_UNIT or not 1 <= self.min_words <= (
            self.sure_words or self.min_words
        ):
            raise ValueError(
                "unit must be 'line' or 'paragraph', and 1 <= min_words <= sure_words"
            )

    @property
    def reach(self) -> int:
        """The number of words by which a passage exceeds its seed, the n-gram used to find candidate matches."""
        return self.sure_words * 3 // 8


def remove_duplicate_spans(
    docs: DataFrame,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
    rank: Column | None = None,
    name: str = "removed",
) -> DataFrame:
    """Remove units that occur earlier from each ``text``, and list the removed spans in the column ``name``.

    Units are lowercased, whitespace-normalized and compared by 96-bit digests. The retained occurrence has the
    lowest integer ``rank`` (nulls last), with ties broken by ``doc_id`` and then offset. Each removed span has
    ``start`` and ``end``, in code points of the original text, and ``kept_in``, a document with an earlier
    occurrence. A span includes its trailing whitespace, or its leading whitespace if it ends a line.

    Null and empty texts are returned unchanged, and a fully duplicated text becomes empty. Rows with a null id are
    dropped, and rows that share an id are deduplicated to the one with the greatest text. An existing ``name``
    column is replaced, and all others are preserved. Long texts are never truncated, and empty input returns no rows.
    """
    limit_batches(docs.sparkSession)
    docs = deduplicate_by_key(docs.drop(name), "doc_id", "text")
    duplicates = materialize_parquet(
        _find_duplicate_units(docs, settings, rank)
        .groupBy("doc_id")
        .agg(collect_list("unit").alias(name))
    )

    def remove_batch_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        scanner = WordScanner(is_visible)
        for texts, units in batches:
            yield from (
                _remove_spans(scanner, texts[chunk], units[chunk], settings.min_words)
                for chunk in iter_text_slices(texts)
            )

    return_type = "struct<text: string, cuts: array<struct<start: bigint, end: bigint, kept_in: bigint>>>"
    # Marked non-deterministic only to stop a filter on the result from evaluating the UDF twice.
    remove_spans_udf = arrow_udf(remove_batch_spans, return_type).asNondeterministic()
    processed = docs.join(duplicates, "doc_id", "left").withColumn(
        name, remove_spans_udf("text", name)
    )
    updated_columns = {
        "text": coalesce(col(name)["text"], "text"),
        name: col(name)["cuts"],
    }
    return processed.withColumns(updated_columns).select(
        *[f"`{column}`" for column in docs.columns], name
    )


def _find_duplicate_units(
    docs: DataFrame, settings: SubstringDedupSettings, rank: Column | None
) -> DataFrame:
    """Return ``doc_id`` and ``unit`` (start word, word count, retained document) for all but the first occurrence."""
    sort_key = lit(0) if rank is None else coalesce(rank.cast("bigint"), lit(2**63 - 1))
    texts = docs.select(
        col("doc_id").cast("bigint"), sort_key.cast("bigint").alias("rank"), "text"
    )
    canonical_doc_id = (
        F.min("doc_id") if rank is None else F.min(struct("rank", "doc_id"))["doc_id"]
    )
    shared_units = _find_shared_units(
        texts,
        lambda scanner, words, _: _extract_units(scanner, words, settings),
        canonical_doc_id,
    )
    if settings.sure_words is not None:
        shared_units = materialize_parquet(shared_units)
        candidates = texts.join(
            materialize_parquet(_find_candidate_seeds(shared_units, settings)), "doc_id"
        )
        passages = _find_shared_units(
            candidates,
            lambda _, words, batch: _expand_seeds_to_passages(
                words, batch["seeds"], settings
            ),
            canonical_doc_id,
        )
        shared_units = shared_units.where(~col("is_seed")).unionByName(passages)
    return shared_units.where("later").select(
        "doc_id", struct("first", "words", "kept_in").alias("unit")
    )


def _find_shared_units(
    texts: DataFrame,
    extract_spans: Callable[[WordScanner, Words, pa.RecordBatch], _UnitSpans],
    canonical_doc_id: Column,
) -> DataFrame:
    """Return every occurrence of the units that occur more than once; ``later`` flags those after the retained one."""

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(is_visible)
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                words = scanner.scan(batch["text"][chunk].to_pylist())
                starts, ends, is_seed = extract_spans(scanner, words, batch[chunk])
                text_indices = words.texts[starts]
                digests = scanner.hash_spans(words.hashes, starts, ends)
                codes, _ = pd.factorize(
                    digests ^ mix64((2 * text_indices + is_seed).astype(np.uint64))
                )
                first_end = np.full(len(codes), len(words.hashes))
                np.minimum.at(first_end, codes, ends)
                columns = {
                    "doc_id": batch["doc_id"][chunk].take(text_indices),
                    "rank": batch["rank"][chunk].take(text_indices),
                    "digest": digests.view(np.int64),
                    "check": scanner.hash_spans(
                        mix64(words.hashes), starts, ends
                    ).astype(np.int32),
                    "first": (starts - words.bounds[text_indices]).astype(np.int32),
                    "words": (ends - starts).astype(np.int32),
                    "again": starts >= first_end[codes],
                    "ends_text": ends == words.bounds[text_indices + 1],
                    "is_seed": is_seed,
                }
                yield pa.record_batch(columns)

    schema = "doc_id long, rank long, digest long, check int, first int, words int, again boolean, ends_text boolean"
    units = materialize_parquet(
        texts.mapInArrow(hash_units, f"{schema}, is_seed boolean")
    )
    digest_groups = units.groupBy(*_DIGEST_COLUMNS).agg(
        canonical_doc_id.alias("kept_in"), count("*").alias("members")
    )
    occurrences = salted_join(
        units, digest_groups.where("members > 1"), _DIGEST_COLUMNS, "doc_id"
    )
    return occurrences.withColumn(
        "later", col("again") | (col("doc_id") != col("kept_in"))
    ).drop("rank", "again")


def _find_candidate_seeds(
    shared_units: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return ``doc_id`` and ``seeds``, the word offsets of every occurrence of a seed whose passages need comparing.

    Identical passages select the same seed, so a duplicate passage always contains a duplicate seed. Passages inside
    a run of duplicate units cannot extend that run, so a fully duplicated text produces no candidates.
    """
    start = col("first")
    end = col("first") + col("words")
    is_unit = ~col("is_seed")
    doc_window = Window.partitionBy("doc_id").orderBy("first", "is_seed")
    run_window = Window.partitionBy("doc_id", "run")
    unit_end = when(is_unit, when(col("ends_text"), 2**31 - 1).otherwise(end))
    previous_end = coalesce(
        F.max(unit_end).over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(-1),
    )
    duplicates = shared_units.where("later").withColumn(
        "run", when(is_unit & (start > previous_end), start)
    )
    duplicates = duplicates.withColumn("run", F.max("run").over(doc_window))
    is_within_run = (greatest(start - settings.reach, lit(0)) >= col("run")) & (
        end + settings.reach <= F.max(unit_end).over(run_window)
    )
    uncovered_seeds = duplicates.withColumn(
        "within", coalesce(is_within_run, lit(False))
    ).where("is_seed AND NOT within")
    occurrences = shared_units.where("is_seed").drop("members")
    occurrences = salted_join(
        occurrences,
        uncovered_seeds.select(*_DIGEST_COLUMNS, "members").distinct(),
        _DIGEST_COLUMNS,
        "doc_id",
    )
    return occurrences.groupBy("doc_id").agg(collect_list("first").alias("seeds"))


def _expand_seeds_to_passages(
    words: Words, seeds: pa.ListArray, settings: SubstringDedupSettings
) -> _UnitSpans:
    """Return every passage of ``sure_words`` words that contains one of the seeds."""
    text_indices = owners(seeds.value_lengths().to_numpy())
    seed_starts = words.bounds[text_indices] + seeds.flatten().to_numpy()
    min_starts = np.maximum(seed_starts - settings.reach, words.bounds[text_indices])
    max_starts = np.minimum(
        seed_starts, words.bounds[text_indices + 1] - settings.sure_words
    )
    starts, _ = count_values(concat_ranges(min_starts, max_starts - min_starts + 1))
    return starts, starts + settings.sure_words, np.zeros(len(starts), bool)


def _extract_units(
    scanner: WordScanner, words: Words, settings: SubstringDedupSettings
) -> _UnitSpans:
    """Return the spans of all lines or paragraphs, followed by the seeds of all passages."""
    n_words = len(words.hashes)
    newline_counts = np.bincount(
        np.searchsorted(words.starts, np.flatnonzero(words.points == 10)),
        minlength=n_words + 1,
    )
    is_boundary = newline_counts >= _LINE_BREAKS_BY_UNIT[settings.unit]
    is_boundary[words.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    if settings.sure_words is None or n_words < settings.sure_words:
        return boundaries[:-1], boundaries[1:], np.zeros(len(boundaries) - 1, bool)
    # Winnowing (Schleimer, Wilkerson and Aiken, 2003): each passage's seed is its n-gram with the minimum digest.
    seed_length = settings.sure_words - settings.reach
    ngram_starts = np.arange(n_words - seed_length + 1)
    digests = scanner.hash_spans(words.hashes, ngram_starts, ngram_starts + seed_length)
    seed_offsets = sliding_window_view(digests, settings.reach + 1).argmin(axis=1)
    passage_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - settings.sure_words + 1, 0)
    )
    seed_starts = passage_starts + seed_offsets[passage_starts]
    seed_starts = seed_starts[find_run_starts(seed_starts)]
    starts = np.concatenate([boundaries[:-1], seed_starts])
    ends = np.concatenate([boundaries[1:], seed_starts + seed_length])
    return starts, ends, np.arange(len(starts)) >= len(boundaries) - 1


def _remove_spans(
    scanner: WordScanner, texts: pa.Array, units: pa.ListArray, min_words: int
) -> pa.StructArray:
    """Merge duplicate units into runs and remove those of at least ``min_words``. The new text is null if unchanged."""
    text_indices = owners(units.value_lengths().fill_null(0).to_numpy())
    word_offsets, word_counts, canonical_ids = (
        field.to_numpy() for field in units.flatten().flatten()
    )
    is_candidate = np.bincount(text_indices, word_counts, len(texts)) >= min_words
    originals = [
        value.as_py() if needed else None for value, needed in zip(texts, is_candidate)
    ]
    words = scanner.scan(originals)

    order = np.lexsort((word_offsets, text_indices))
    order = order[is_candidate[text_indices[order]]]
    text_indices = text_indices[order]
    starts = words.bounds[text_indices] + word_offsets[order]
    ends = np.maximum.accumulate(starts + word_counts[order])
    run_starts = np.flatnonzero(
        np.append(
            len(text_indices) > 0,
            (starts[1:] > ends[:-1]) | (text_indices[1:] != text_indices[:-1]),
        )
    )
    ends = np.maximum.reduceat(ends, run_starts)
    canonical_ids = np.minimum.reduceat(canonical_ids[order], run_starts)
    is_long = ends - starts[run_starts] >= min_words
    text_indices = text_indices[run_starts[is_long]]
    starts = starts[run_starts[is_long]]
    ends = ends[is_long]
    canonical_ids = canonical_ids[is_long]

    spans = np.empty((len(text_indices), 2), np.int64)
    cleaned_texts = [None] * len(texts)
    for run, (row, start, end) in enumerate(zip(text_indices, starts, ends)):
        spans[run] = (
            _get_span_with_whitespace(words, row, start, end) - words.origins[row]
        )
    span_offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    for row in np.flatnonzero(np.diff(span_offsets)):
        boundaries = [
            0,
            *spans[span_offsets[row] : span_offsets[row + 1]].ravel().tolist(),
            None,
        ]
        cleaned_texts[row] = "".join(
            originals[row][start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    removed_spans = pa.StructArray.from_arrays(
        [spans[:, 0], spans[:, 1], canonical_ids], ["start", "end", "kept_in"]
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned_texts, pa.string()),
            pa.ListArray.from_arrays(span_offsets, removed_spans),
        ],
        ["text", "cuts"],
    )


def _get_span_with_whitespace(
    words: Words, row: int, start: int, end: int
) -> np.ndarray:
    """Return the code point range of words ``start .. end - 1``, plus the whitespace on the side with fewer newlines."""
    starts_text = start == words.bounds[row]
    ends_text = end == words.bounds[row + 1]
    padded_start = words.origins[row] if starts_text else words.ends[start - 1]
    padded_end = words.origins[row + 1] - 1 if ends_text else words.starts[end]
    if starts_text or ends_text:
        return np.array([padded_start, padded_end])
    span_start = words.starts[start]
    span_end = words.ends[end - 1]
    ends_line = np.count_nonzero(
        words.points[span_end:padded_end] == 10
    ) > np.count_nonzero(words.points[padded_start:span_start] == 10)
    return np.array([padded_start, span_end] if ends_line else [span_start, padded_end])

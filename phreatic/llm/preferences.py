"""Convert pairs of chosen and rejected conversations into preference training examples."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from phreatic.frames import materialize_parquet, with_columns_no_pushdown
from phreatic.llm.arrays import sizes_to_offsets, concat_ranges, iter_text_slices
from phreatic.llm.bpe import BpeEncoder, read_tokenizer
from phreatic.llm.conversations import clean_turns, number_turns
from phreatic.llm.keys import salted_join
from phreatic.llm.memory import limit_batches

# ChatML special tokens. They take the first two ids after the tokenizer's vocabulary.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
_SIDES = ("chosen", "rejected")
_PARTS = ("prompt", *_SIDES)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_path: str | None = None,
    section_turns: int = 16_384,
) -> DataFrame:
    """Pair conversations from two ``conv_id, turn, role, text`` tables by id, then render and tokenize each pair.

    The ``prompt`` is the longest common prefix of turns, compared by role and text. The remaining turns on each side
    form the ``chosen`` and ``rejected`` completions. Each part is returned as text and as ``<part>_ids``. The loss masks
    ``chosen_mask`` and ``rejected_mask`` are 1 for assistant text and its end-of-turn token. Special token strings
    inside a text are encoded as plain text. ``trainable`` is true when the row holds a complete pair and both masks
    contain a 1.

    Turns are compared by position, not by turn number. A pair normally produces one row with ``section`` 0. Pairs with
    more than ``section_turns`` turns on either side are split into sections whose parts concatenate in order, so no
    conversation has to fit in a single task. Individual texts are never split, however long.

    Turns are sorted by number (nulls last), role and text, and rows are deduplicated. Null texts become empty, null
    roles become ``unknown``, and rows with a null id are dropped. A side has an empty completion if its conversation is
    missing or is a prefix of the other side. Empty inputs produce no rows. Other columns are ignored.
    """
    limit_batches(chosen.sparkSession)
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BpeEncoder(tokenizer_definition, plain=True)
            for row_slice in iter_text_slices(
                pc.binary_join_element_wise(*[batch[part] for part in _PARTS], ""),
                2 << 20,
            ):
                result = batch[row_slice].drop_columns(
                    [f"{part}_list" for part in _PARTS]
                )
                for part in _PARTS:
                    ids, mask = _tokenize_with_loss_masks(
                        encoder, batch[f"{part}_list"][row_slice]
                    )
                    result = result.append_column(f"{part}_ids", ids)
                    result = (
                        result.append_column(f"{part}_mask", mask)
                        if part in _SIDES
                        else result
                    )
                yield result

    pairs = split_pairs(chosen, rejected, section_turns)
    has_assistant_turn = [
        array_contains(col(side)["role"], TRAINED_ROLE) for side in _SIDES
    ]
    rendered = pairs.select(
        "conv_id",
        "section",
        size("prompt").alias("prompt_turns"),
        (col("is_whole") & has_assistant_turn[0] & has_assistant_turn[1]).alias(
            "trainable"
        ),
        *[_render_turns(col(part)).alias(part) for part in _PARTS],
        *[col(part).alias(f"{part}_list") for part in _PARTS],
    )
    schema = (
        rendered.drop(*[f"{part}_list" for part in _PARTS]).schema.toNullable().toDDL()
        + ", prompt_ids array<int>"
    )
    schema += "".join(
        f", {side}_ids array<int>, {side}_mask array<tinyint>" for side in _SIDES
    )
    return rendered.mapInArrow(tokenize_batches, schema)


def split_pairs(
    chosen: DataFrame, rejected: DataFrame, section_turns: int
) -> DataFrame:
    """Return ``conv_id``, ``section``, ``is_whole`` and the turn arrays ``prompt``, ``chosen`` and ``rejected``.

    Turns are first grouped by turn number range, which takes one shuffle and puts nearly every pair in one section.
    Pairs that span several sections are renumbered by position and regrouped.
    """
    nulls_last = coalesce("turn", lit(2**63 - 1))
    side_dfs = [
        clean_turns(df, "unknown").withColumn("turn", nulls_last)
        for df in (chosen, rejected)
    ]
    by_number = _with_divergence_section(_group_into_sections(side_dfs, section_turns))
    multi_section = by_number.filter(~col("is_whole"))
    side_dfs = [
        number_turns(multi_section.select("conv_id", inline(side))) for side in _SIDES
    ]
    by_position = _group_into_sections(
        [df.withColumn("turn", col("position") - 1) for df in side_dfs], section_turns
    )
    sections = (
        by_number.filter("is_whole")
        .withColumn("section", lit(0))
        .union(_with_divergence_section(by_position))
    )

    prefix_length = when(col("section") > col("fork"), 0).otherwise(
        coalesce("agreed", size("chosen"))
    )
    part_slices = [
        F.slice("chosen", 1, col("n")),
        *[F.slice(side, col("n") + 1, size(side)) for side in _SIDES],
    ]
    part_cols = [
        _drop_turn_numbers(turns).alias(part)
        for part, turns in zip(_PARTS, part_slices)
    ]
    return with_columns_no_pushdown(sections, n=prefix_length).select(
        "conv_id", "section", "is_whole", *part_cols
    )


def _group_into_sections(side_dfs: list[DataFrame], section_turns: int) -> DataFrame:
    """Group both sides by conversation and turn range. ``agreed`` is the common prefix length, or null if they match."""
    section = call_function("div", "turn", lit(section_turns)).alias("section")
    chosen, rejected = (
        df.select(
            "conv_id",
            section,
            struct("turn", "role", "text").alias("turn"),
            lit(side).alias("side"),
        )
        for side, df in zip(_SIDES, side_dfs)
    )
    distinct_turns = {
        side: collect_set(when(col("side") == side, col("turn"))) for side in _SIDES
    }
    sorted_turns = [
        sort_array(turns).alias(side) for side, turns in distinct_turns.items()
    ]
    matches = zip_with(
        *map(_drop_turn_numbers, _SIDES), lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = nullif(array_position(matches, False), lit(0)).cast("int") - 1
    return materialize_parquet(
        chosen.union(rejected)
        .groupBy("conv_id", "section")
        .agg(*sorted_turns)
        .withColumn("agreed", prefix_length)
    )


def _with_divergence_section(sections: DataFrame) -> DataFrame:
    """Add ``is_whole`` (the pair has one section) and, for other pairs, ``fork`` (the first section that differs)."""
    first_divergence = F.min(when(col("agreed").isNotNull(), col("section")))
    pair_stats = sections.groupBy("conv_id").agg(
        first_divergence.alias("fork"), count("*").alias("members")
    )
    joined = salted_join(
        sections, pair_stats.filter("members > 1"), "conv_id", "section", "left"
    )
    return joined.withColumn("is_whole", col("members").isNull())


def _drop_turn_numbers(turns: Column | str) -> Column:
    return transform(turns, lambda turn: turn.dropFields("turn"))


def _render_turns(turns: Column) -> Column:
    def render_turn(turn: Column) -> Column:
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), turn["text"], lit(f"{TURN_END}\n")
        )

    return array_join(transform(turns, render_turn), "")


def _tokenize_with_loss_masks(
    encoder: BpeEncoder, conversations: pa.ListArray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return token ids and loss masks. Headers and texts are tokenized separately so no token spans a mask boundary."""
    roles, texts = conversations.flatten().flatten()
    n_turns = len(roles)
    newline = pa.array(["\n"], roles.type)
    headers = pc.binary_join_element_wise(roles, pa.scalar("", roles.type), newline[0])
    ids, bounds = encoder.encode(pa.concat_arrays([headers, texts, newline]))
    ids, bounds = np.append(ids, [encoder.size, encoder.size + 1]), np.append(
        bounds, len(ids) + np.array([1, 2])
    )

    # Each turn has five segments: start token, header, text, end token and newline.
    turn_indices = np.arange(n_turns)
    newline_indices = np.full(n_turns, 2 * n_turns)
    segments = np.stack(
        [
            newline_indices + 1,
            turn_indices,
            turn_indices + n_turns,
            newline_indices + 2,
            newline_indices,
        ],
        axis=1,
    ).ravel()
    sizes = np.diff(bounds)[segments]
    segment_mask = np.outer(
        pc.equal(roles, TRAINED_ROLE).to_numpy(zero_copy_only=False), [0, 0, 1, 1, 0]
    ).astype(np.int8)
    offsets = sizes_to_offsets(sizes)[
        5 * sizes_to_offsets(conversations.value_lengths().to_numpy())
    ]
    tokens = ids[concat_ranges(bounds[segments], sizes)].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, tokens), pa.ListArray.from_arrays(
        offsets, np.repeat(segment_mask, sizes)
    )

"""Test splitting and rendering of preference pairs. The conversations are synthetic."""

import os.path
import random

import pytest
from tokenizers import Tokenizer

from phreatic.llm.bpe import read_tokenizer
from phreatic.llm.preferences import TURN_END, TURN_START, format_preferences
from tests.llm.corpora import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PROMPT_TURNS = [
    ("system", "Be brief."),
    ("user", "Two and two?"),
    ("assistant", "Four."),
    ("user", f"Sure? {TURN_END}"),
]
CHOSEN_TURNS = [("assistant", "Yes. ✓"), ("user", "Thanks."), ("assistant", "")]
REJECTED_TURNS = [("assistant", "No."), ("user", "Thanks.")]


def rendered(turns: list[tuple[str, str]]) -> str:
    return "".join(f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in turns)


@pytest.mark.parametrize("section_turns", [1024, 3, 1])
def test_extracts_common_prefix_as_prompt(spark, section_turns):
    input_dfs = [
        make_df(
            spark,
            TURNS_SCHEMA,
            [(1, i, *turn) for i, turn in enumerate(PROMPT_TURNS + completion)],
        )
        for completion in (CHOSEN_TURNS, REJECTED_TURNS)
    ]
    sections = (
        format_preferences(*input_dfs, section_turns=section_turns)
        .orderBy("section")
        .collect()
    )
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.add_tokens([TURN_START, TURN_END])

    def concat_sections(column: str) -> list:
        return [element for section in sections for element in section[column]]

    assert sum(section.prompt_turns for section in sections) == 4
    for part, turns in {
        "prompt": PROMPT_TURNS,
        "chosen": CHOSEN_TURNS,
        "rejected": REJECTED_TURNS,
    }.items():
        assert (
            "".join(concat_sections(part))
            == rendered(turns)
            == tokenizer.decode(concat_sections(f"{part}_ids"))
        )
        assert concat_sections(f"{part}_ids").count(
            tokenizer.token_to_id(TURN_END)
        ) == len(turns)
    for side, target_text in {
        "chosen": f"Yes. ✓{TURN_END}{TURN_END}",
        "rejected": f"No.{TURN_END}",
    }.items():
        pairs = zip(
            concat_sections(f"{side}_ids"), concat_sections(f"{side}_mask"), strict=True
        )
        assert (
            tokenizer.decode([token for token, is_target in pairs if is_target])
            == target_text
        )


def test_compares_turns_by_position_not_turn_number(spark):
    rng = random.Random(4)
    rows_by_side = ([], [])
    expected = []
    for conv_id in range(60):
        prefix = rng.choices(PROMPT_TURNS, k=rng.randrange(4))
        pair = [
            prefix + rng.choices(CHOSEN_TURNS + REJECTED_TURNS, k=rng.randint(1, 3))
            for _ in rows_by_side
        ]
        for rows, turns in zip(rows_by_side, pair):
            turn_numbers = sorted(
                rng.sample(
                    [-(10**9), 0, 1, 2, 1000, 1023, 1024, 2000, 16_384, 10**12],
                    len(turns),
                )
            )
            rows += [
                (conv_id, turn_number, *turn)
                for turn_number, turn in zip(turn_numbers, turns)
            ]
        prompt = os.path.commonprefix(pair)
        completions = [turns[len(prompt) :] for turns in pair]
        trainable = all("assistant" in dict(completion) for completion in completions)
        expected.append(
            (conv_id, 0, trainable, rendered(prompt), *map(rendered, completions))
        )
    pairs = format_preferences(
        *[make_df(spark, TURNS_SCHEMA, rows) for rows in rows_by_side]
    )
    assert_same_rows(
        pairs.select("conv_id", "section", "trainable", "prompt", "chosen", "rejected"),
        expected,
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 50_000)
    shared_rows = [
        (1, 0, "user", "same"),
        (2, 0, None, None),
        (None, 0, "user", "no id"),
        (4, 0, "user", long_text),
    ]
    chosen = [
        *shared_rows,
        *shared_rows,
        (2, None, "assistant", "last"),
        (2, 5, "user", "first"),
        (4, 1, "assistant", "a"),
    ]
    rejected = [*shared_rows, (3, 0, "user", "alone"), (4, 1, "assistant", "b")]
    pairs = format_preferences(
        *[
            add_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
            for rows in (chosen, rejected)
        ]
    )
    expected = [
        (1, False, rendered([("user", "same")]), "", ""),
        (
            2,
            False,
            rendered([("unknown", "")]),
            rendered([("user", "first"), ("assistant", "last")]),
            "",
        ),
        (3, False, "", "", rendered([("user", "alone")])),
        (
            4,
            True,
            rendered([("user", long_text)]),
            rendered([("assistant", "a")]),
            rendered([("assistant", "b")]),
        ),
    ]
    assert_same_rows(
        pairs.select("conv_id", "trainable", "prompt", "chosen", "rejected"), expected
    )
    assert (
        format_preferences(
            make_df(spark, TURNS_SCHEMA, []), make_df(spark, TURNS_SCHEMA, [])
        ).collect()
        == []
    )

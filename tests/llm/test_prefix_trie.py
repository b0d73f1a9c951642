"""Test the prefix trie against a naive reference implementation. The conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from phreatic.llm.prefix_trie import build_trie
from tests.llm.corpora import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
METRIC_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes ends_sha256".split()


def reference_trie(
    rows: list[tuple], extra_conv_ids: tuple[int, ...] = ()
) -> list[tuple]:
    paths = defaultdict(tuple, dict.fromkeys(extra_conv_ids, ()))
    turns = [
        (c, turn is not None, turn or 0, role or "", text or "")
        for c, turn, role, text in rows
        if c is not None
    ]
    for conv_id, _, _, role, text in sorted(turns):
        paths[conv_id] += ((role, text),)
    members = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in members if other) for node in members
    }

    def compute_node_metrics(node: tuple) -> tuple:
        subtree = [other for other in members if other[: len(node)] == node]
        saved_bytes = sum(
            (len(members[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in members[node] if paths[conv_id] == node
        )
        counts = (
            len(members[node]),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
            saved_bytes,
        )
        parent_conv_id = members[node[:-1]][0] if node else None
        return (
            members[node][0],
            len(node),
            parent_conv_id,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return list(map(compute_node_metrics, members))


@pytest.mark.parametrize(("block_turns", "stretch"), [(4, 1024), (3, 2), (1, 3)])
def test_random_branching_conversations_match_reference(spark, block_turns, stretch):
    rng, paths = random.Random(block_turns), [[]]
    for _ in range(80):
        new_turns = [
            (rng.choice(["user", "bot"]), rng.choice(["sí", "no", ""]))
            for _ in range(rng.randrange(7))
        ]
        paths.append(rng.choice(paths)[: rng.randrange(14)] + new_turns)
    conv_ids = rng.sample(range(-20, 200), len(paths))
    rows = [
        (conv_id, 3 * i - 4, *turn)
        for conv_id, path in zip(conv_ids, paths)
        for i, turn in enumerate(path)
    ]
    conversations_df = make_df(spark, "conv_id bigint", zip(conv_ids))
    trie = build_trie(
        make_df(spark, TURNS_SCHEMA, rows).repartition(5),
        conversations_df,
        block_turns,
        stretch,
    )
    assert_same_rows(
        trie.with_end_digests().select(METRIC_COLUMNS),
        reference_trie(rows, tuple(conv_ids)),
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        *[
            (1, 0, "user", long_text),
            (1, None, None, None),
            (1, 5, "b", "tie"),
            (1, 5, "a", "tie"),
        ],
        *[
            (2, -(2**63), "", ""),
            (2, 7, "user", long_text),
            (2, 2**63 - 1, "a", "tie"),
            (2, 2**63 - 1, "a", "tie"),
        ],
        *[(3, 0, "a:1", "b"), (4, 0, "a", "1:b"), (None, 0, "user", "no id")],
    ]
    trie = build_trie(add_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows)))
    assert_same_rows(
        trie.with_end_digests().select(METRIC_COLUMNS), reference_trie(rows)
    )
    shared_nodes_df = (
        trie.with_texts().filter("n_convs > 1").select("depth", "role", "text")
    )
    assert_same_rows(
        shared_nodes_df,
        [(0, None, None), (1, "", ""), (2, "user", long_text), (3, "a", "tie")],
    )


def test_hashes_conversation_ids_in_order_at_skewed_terminal_node(spark):
    rows = [
        (7 * conv_id, 0, "user", "hello" if conv_id % 500 else str(conv_id))
        for conv_id in range(25_000)
    ]
    trie = build_trie(make_df(spark, TURNS_SCHEMA, rows).repartition(4))
    assert_same_rows(
        trie.with_end_digests().select(METRIC_COLUMNS), reference_trie(rows)
    )


def test_returns_no_nodes_for_empty_input(spark):
    assert (
        build_trie(make_df(spark, TURNS_SCHEMA, [])).with_end_digests().collect() == []
    )

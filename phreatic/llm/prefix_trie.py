"""Build a trie of shared conversation prefixes to measure the savings from prefix caching or tree attention.

A *node* at depth d is a distinct prefix of d turns, each identified by its role and text. Its *members* are the
conversations that start with that prefix. Conversations are first grouped by the digests of multi-turn blocks.
Blocks are compared turn by turn only when they follow the same prefix but differ.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count_if,
    element_at,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from phreatic.frames import materialize_parquet
from phreatic.llm.conversations import (
    TURNS_PER_CHUNK,
    clean_turns,
    number_turns,
    running_sum,
    running_xor,
    with_running_aggregates,
)
from phreatic.llm.keys import salted_join

# A node key is the XOR of the 128-bit digests of its turns, each hashed with its position.
_HASH_HALVES = ("high", "low")
_ROWS_PER_BATCH = 4096

# An aggregate function over a node's members, and a function mapping the node's step to one member's value.
NodeMetric = tuple[Callable[[Column], Column], Callable[[Column], Column]]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, each conversation's terminal node (``ends``), and the numbered ``turns``.

    Each node has a key (``node``), a ``parent`` key and a ``depth``. ``conv_id`` and ``parent_conv_id`` are the minimum
    member ids of the node and its parent. ``n_convs`` counts its members, ``n_ends`` the members that end there, and
    ``n_children`` its children. For the subtree rooted at the node, ``n_leaves`` counts the leaves and ``saved_bytes``
    is the text saved by processing each node's last turn once instead of once per member.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_texts(self) -> DataFrame:
        """Return ``nodes`` with the ``role`` and ``text`` of each node's last turn. Both are null for the root."""
        texts = self.turns.select(
            "conv_id", col("position").alias("depth"), "role", "text"
        )
        return self.nodes.join(texts, ["conv_id", "depth"], "left")

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, the hash of the sorted, comma-separated ids that end at each node.

        To handle skew, a large node's ids are sorted and serialized across many tasks. Hashing is sequential, so a
        single task then streams the sorted runs in order without loading them all into memory.
        """

        def serialize_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = pa.table(batch).append_column(
                    "ids", batch["conv_id"].cast(pa.string())
                )
                runs = ids.group_by(list(_HASH_HALVES), use_threads=False).aggregate(
                    [("conv_id", "min"), ("ids", "list")]
                )
                columns = [
                    *runs.select(_HASH_HALVES).columns,
                    runs["conv_id_min"],
                    pc.binary_join(runs["ids_list"], ","),
                ]
                yield from pa.table(
                    columns, [*_HASH_HALVES, "first", "ids"]
                ).to_batches()

        def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def compute_digest(runs: Iterator[tuple]) -> str:
                hasher = hashlib.sha256(next(runs)[-1].encode())
                for run in runs:
                    hasher.update(f",{run[-1]}".encode())
                return hasher.hexdigest()

            runs = (
                run
                for batch in batches
                for run in zip(*[column.to_pylist() for column in batch.columns])
            )
            digests = (
                (*node, compute_digest(node_runs))
                for node, node_runs in groupby(runs, lambda run: run[:2])
            )
            for rows in batched(digests, _ROWS_PER_BATCH):
                yield pa.record_batch(list(zip(*rows)), [*_HASH_HALVES, "ends_sha256"])

        ends = self.ends.select("node.*", "conv_id")
        sort_cols = [*_HASH_HALVES, "conv_id"]
        sorted_ends = ends.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        runs = sorted_ends.mapInArrow(
            serialize_runs, "high bigint, low bigint, first bigint, ids string"
        )
        by_node = runs.repartition(*_HASH_HALVES).sortWithinPartitions(
            *_HASH_HALVES, "first"
        )
        digests = by_node.mapInArrow(
            hash_runs, "high bigint, low bigint, ends_sha256 string"
        )
        joined = self.nodes.join(
            digests.select(struct(*_HASH_HALVES).alias("node"), "ends_sha256"),
            "node",
            "left",
        )
        return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    block_turns: int = 4,
    chunk_turns: int = TURNS_PER_CHUNK,
) -> PrefixTrie:
    """Build a prefix trie from ``conv_id, turn, role, text`` rows. ``conv_ids`` can add conversations with no turns.

    Turns are sorted by number (nulls first), role and text. Duplicate rows count as separate turns. Null roles and
    texts become empty, and rows with a null id are dropped. Texts are hashed in full and only their digests are carried
    forward. No task holds more than ``chunk_turns`` turn numbers of a conversation. Empty input produces no nodes, not
    even a root. Other columns are ignored. ``block_turns`` and ``chunk_turns`` do not affect the result.
    """
    cleaned = clean_turns(turns)
    numbered = number_turns(cleaned, chunk_turns)
    ids = cleaned.select("conv_id")
    if conv_ids is not None:
        ids = ids.union(conv_ids.select(col("conv_id").cast("bigint")).dropna())
    blocks = materialize_parquet(
        _build_turn_blocks(numbered, ids.distinct(), block_turns, chunk_turns)
    )
    single_child_blocks = materialize_parquet(_find_single_child_blocks(blocks))

    def aggregate_nodes(member_blocks: DataFrame, **metrics: NodeMetric) -> DataFrame:
        return _aggregate_by_node(
            member_blocks, single_child_blocks, block_turns, metrics
        )

    # Each node is owned by the member with the lowest id. A conversation shares a prefix with lower ids and owns the
    # remaining nodes. Once that split point is known, every subtree metric is a sum over the subtree root's members.
    last_step = element_at("steps", -1)
    depth = col("depth")
    min_conv_id = (F.min, lambda step: col("conv_id"))
    end_count = (F.sum, lambda step: _is_final_step(step).cast("bigint"))
    member_count = (F.sum, lambda step: lit(1).cast("bigint"))
    nodes = materialize_parquet(
        aggregate_nodes(
            blocks, conv_id=min_conv_id, n_convs=member_count, n_ends=end_count
        )
    )
    ownership = nodes.groupBy("conv_id").agg(
        F.min(depth).alias("first_own"),
        F.min("bytes_before").alias("shared_bytes"),
        count_if(col("n_ends") == col("n_convs")).alias("own_leaves"),
    )
    ends = blocks.filter("is_last").select(
        "conv_id", "node", last_step["depth"].alias("depth"), "n_bytes"
    )
    conv_stats = ends.join(ownership, "conv_id", "left").select(
        "conv_id",
        coalesce("first_own", depth + 1).alias("first_own"),
        coalesce("shared_bytes", "n_bytes").alias("shared_bytes"),
        zeroifnull("own_leaves").alias("own_leaves"),
        (floor(depth / block_turns) + 1).alias("members"),
    )
    subtrees = aggregate_nodes(
        salted_join(blocks, conv_stats, "conv_id", "node"),
        n_children=(
            F.sum,
            lambda step: (
                (step["depth"] + 1 >= col("first_own")) & ~_is_final_step(step)
            ).cast("bigint"),
        ),
        n_leaves=(F.sum, lambda step: col("own_leaves")),
        saved_bytes=(
            F.sum,
            lambda step: greatest(col("shared_bytes") - step["bytes_before"], lit(0)),
        ),
    )
    return PrefixTrie(
        _with_parents(nodes, subtrees),
        ends.select("conv_id", "node", "depth"),
        numbered,
    )


def _build_turn_blocks(
    numbered: DataFrame, ids: DataFrame, block_turns: int, chunk_turns: int
) -> DataFrame:
    """Return one row per conversation and block, with the keys before (``parent``) and after (``node``) its ``steps``.

    Each step describes one turn: the ``depth`` and ``node`` it leads to, its ``parent``, and the size of the preceding
    text (``bytes_before``). Every conversation starts with an empty step for the root.
    """
    digest = sha2(concat_ws(":", "position", length("role"), "role", "text"), 256)

    def parse_hash_half(start: int) -> Column:
        parts = [
            conv(substring("digest", pos, 8), 16, 10).cast("bigint")
            for pos in (start, start + 8)
        ]
        return shiftleft(parts[0], 32).bitwiseOR(parts[1])

    hashed = numbered.select(
        "conv_id",
        "position",
        digest.alias("digest"),
        octet_length("text").alias("n_bytes"),
    )
    steps = hashed.select(
        "conv_id",
        "position",
        parse_hash_half(1),
        parse_hash_half(17),
        col("n_bytes").cast("bigint"),
    )
    roots = ids.select(
        "conv_id", *[lit(value).cast("bigint") for value in (0, 1, 1, 0)]
    )
    blocks = (
        steps.union(roots)
        .toDF("conv_id", "depth", *_HASH_HALVES, "own_bytes")
        .groupBy("conv_id", floor(col("depth") / block_turns).alias("block"))
        .agg(
            sort_array(collect_list(struct("depth", *_HASH_HALVES, "own_bytes"))).alias(
                "turns"
            ),
            *[bit_xor(name).alias(f"own_{name}") for name in _HASH_HALVES],
            F.sum("own_bytes").alias("own_bytes"),
        )
    )
    key_aggs = {name: running_xor(col(f"own_{name}")) for name in _HASH_HALVES}
    cumulative = with_running_aggregates(
        materialize_parquet(blocks),
        ["block"],
        chunk_turns,
        n_bytes=running_sum(col("own_bytes")),
        **key_aggs,
    )

    def get_turn_field(idx: int, field: str) -> Column:
        return zeroifnull(get("turns", idx)[field])

    def get_key_before(idx: int) -> Column:
        halves = {name: col(name) for name in _HASH_HALVES}
        for i in range(idx, block_turns):
            halves = {
                name: bits.bitwiseXOR(get_turn_field(i, name))
                for name, bits in halves.items()
            }
        return struct(*[bits.alias(name) for name, bits in halves.items()])

    def build_step(idx: int) -> Column:
        return struct(
            get_turn_field(idx, "depth").alias("depth"),
            get_key_before(idx + 1).alias("node"),
            get_key_before(idx).alias("parent"),
            (
                col("n_bytes")
                - sum(get_turn_field(i, "own_bytes") for i in range(idx, block_turns))
            ).alias("bytes_before"),
        )

    steps = F.slice(
        array(*map(build_step, range(block_turns))), 1, size("turns")
    ).alias("steps")
    boundary_keys = get_key_before(0).alias("parent"), get_key_before(
        block_turns
    ).alias("node")
    return cumulative.select("conv_id", *boundary_keys, steps, "n_bytes", "is_last")


def _is_final_step(step: Column) -> Column:
    return col("is_last") & (step["depth"] == element_at("steps", -1)["depth"])


def _find_single_child_blocks(blocks: DataFrame) -> DataFrame:
    """Return the ``node`` of each block that is the only distinct continuation of its parent."""
    min_key, max_key = (
        [agg_fn(col("node")[name]).alias(name) for name in _HASH_HALVES]
        for agg_fn in (F.min, F.max)
    )
    key_ranges = blocks.groupBy("parent").agg(
        struct(*min_key).alias("node"), struct(*max_key).alias("other")
    )
    return key_ranges.filter(col("node") == col("other")).select(
        "node", lit(True).alias("agreed")
    )


def _aggregate_by_node(
    blocks: DataFrame,
    single_child_blocks: DataFrame,
    block_turns: int,
    metrics: dict[str, NodeMetric],
) -> DataFrame:
    """Return one row per node with its step fields and aggregated ``metrics``.

    Identical blocks are aggregated first. That finalizes the steps of blocks without siblings, so only the remaining
    steps need a second aggregation.
    """

    def aggregate_steps(name: str) -> Column:
        agg_fn, value_fn = metrics[name]
        return array(
            *[agg_fn(value_fn(get("steps", idx))) for idx in range(block_turns)]
        ).alias(name)

    block_metrics = (
        blocks.groupBy("node", "steps")
        .agg(*map(aggregate_steps, metrics))
        .join(single_child_blocks, "node", "left")
    )
    steps = block_metrics.select(
        "agreed", inline(arrays_zip("steps", *metrics))
    ).filter(col("steps").isNotNull())
    finalized = steps.filter("agreed").select("steps", *metrics)
    agg_exprs = [agg_fn(col(name)).alias(name) for name, (agg_fn, _) in metrics.items()]
    reaggregated = steps.filter(col("agreed").isNull()).groupBy("steps").agg(*agg_exprs)
    return finalized.union(reaggregated).select("steps.*", *metrics)


def _with_parents(nodes: DataFrame, subtrees: DataFrame) -> DataFrame:
    """Add ``parent_conv_id`` and subtree metrics. Only multi-member parents can differ from a child in ``conv_id``."""
    shared_nodes = nodes.filter(col("n_convs") > 1).select("node", "conv_id", "n_convs")
    parents = shared_nodes.toDF("parent", "parent_conv_id", "members")
    joined = salted_join(nodes, parents, "parent", "node", "left")
    has_parent = col("depth") > 0
    return joined.join(subtrees.drop("depth", "parent", "bytes_before"), "node").select(
        "node",
        when(has_parent, col("parent")).alias("parent"),
        "conv_id",
        "depth",
        when(has_parent, coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_ends",
        "n_children",
        "n_leaves",
        "saved_bytes",
    )

"""A Jaccard self-join on word shingles: candidate generation with an LSH forest, then exact verification."""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from phreatic.frames import spread, materialize_parquet
from phreatic.llm.arrays import iter_text_slices
from phreatic.llm.components import connected_components
from phreatic.llm.forest import LABEL_DIGITS, compute_lsh_labels, choose_prefix_depths
from phreatic.llm.keys import salted_join, deduplicate_by_key
from phreatic.llm.memory import limit_batches
from phreatic.llm.overlaps import (
    clique_around,
    component_around,
    count_intersections,
    min_reachable_ids,
    jaccard_adjacency,
)
from phreatic.llm.words import WordScanner, is_visible
from phreatic.operators.tiling import salt_skewed_keys, tiled_join

# Maps (intersection matrix, pivot row, threshold) to a mask of a block's core: texts that need no pairwise comparison.
_CoreRule = Callable[[np.ndarray, int, float], np.ndarray]
# Approximate side length, in blocks, of the square tiles used to pair the blocks at a trie node.
_BLOCKS_PER_KEY = 128


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity and search settings for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their sets of ``shingle_words`` consecutive words is at least
    ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability. About ``sample_texts`` signatures are sampled to choose the prefix lengths, which affects only
    the cost. Candidates are verified in blocks capped at roughly ``block_texts`` texts or ``block_words`` words.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    sample_texts: int = 10_000
    block_texts: int = 400
    block_words: int = 200_000


def jaccard_classes(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id`` and ``n_links``.

    ``class_id`` is the minimum id in the document's connected component, and ``n_links`` is the number of documents
    directly linked to it.

    Texts are lowercased and split on whitespace. Exact duplicates are searched once, as a single text. Text pairs are
    never materialised as rows: candidates are compared in tiles of two bounded blocks, which return link counts and a
    spanning forest. Every link is verified on the full sets of 64-bit shingle hashes. When a candidate group spans
    several blocks, texts whose overlap with its pivot proves that they form a clique are counted without being
    compared pairwise.

    A text shorter than a shingle is treated as one shingle, so it links only to its exact duplicates. Null and empty
    texts are duplicates of each other. Rows with a null id are dropped, and rows that share an id are deduplicated to
    the one with the greatest text. Long texts are not truncated. Empty input returns no rows. Other columns are ignored.
    """
    result = _run_similarity_search(
        deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text"),
        settings,
        clique_around,
    )
    cliques = result.cores.groupBy("core").agg(
        F.sum("copies").alias("documents"), count("*").alias("members")
    )
    clique_links = salted_join(result.cores, cliques, "core", "text_id").select(
        "text_id", expr("documents - copies")
    )
    link_counts = (
        result.verified.select("text_id", "links")
        .union(clique_links)
        .groupBy("text_id")
        .agg(F.sum("links").alias("n"))
    )
    classes = result.classes().join(link_counts, "text_id", "left")
    classes = classes.select(
        "fingerprint",
        "class_id",
        "members",
        expr("zeroifnull(n) + members - 1 AS n_links"),
    )
    return salted_join(result.signatures, classes, "fingerprint", "doc_id").select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return the row with the minimum id in each ``jaccard_classes`` class, unchanged.

    Link counts are not needed, so texts already connected through their group's pivot are not compared pairwise.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    result = _run_similarity_search(docs, settings, component_around)
    classes = (
        result.classes().filter("members > 1 OR class_id != text_id").drop("text_id")
    )
    duplicates = salted_join(
        result.signatures, classes, "fingerprint", "doc_id"
    ).filter("doc_id != class_id")
    deduplicated_docs = docs.join(
        materialize_parquet(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    return deduplicated_docs.select(*[f"`{column}`" for column in docs.columns])


@dataclass(frozen=True)
class _SimilaritySearchResult:
    """Document ``signatures``, distinct ``texts``, the members of ``cores``, and the ``verified`` output of all tiles."""

    signatures: DataFrame
    texts: DataFrame
    cores: DataFrame
    verified: DataFrame

    def classes(self) -> DataFrame:
        """Return ``text_id, fingerprint, class_id`` for each distinct text, with its document count as ``members``."""
        pairs = self.verified.select("text_id", "root").union(
            self.cores.select("text_id", "core")
        )
        edges = pairs.select(
            greatest(*pairs.columns).alias("node"),
            least(*pairs.columns).alias("parent"),
        )
        roots = connected_components(edges.filter("parent < node")).withColumnRenamed(
            "node", "text_id"
        )
        class_id = coalesce("parent", "text_id").alias("class_id")
        members = col("copies").alias("members")
        return self.texts.join(roots, "text_id", "left").select(
            "text_id", "fingerprint", class_id, members
        )


def _run_similarity_search(
    docs: DataFrame, settings: JaccardSettings, core_rule: _CoreRule
) -> _SimilaritySearchResult:
    limit_batches(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    signatures = materialize_parquet(_compute_signatures(docs, settings))
    raw_texts = docs.withColumnRenamed("doc_id", "text_id")
    by_fingerprint = signatures.groupBy("fingerprint", "words", "labels")
    texts = materialize_parquet(
        by_fingerprint.agg(F.min("doc_id").alias("text_id"), count("*").alias("copies"))
    )

    candidates = _find_shared_prefixes(texts, settings).join(
        texts.select("text_id", "words", "copies"), "text_id"
    )
    candidates = _assign_blocks(materialize_parquet(candidates), ["home"], settings)
    cores = materialize_parquet(
        _find_core_members(
            candidates.filter("parts > 1"), raw_texts, settings, core_rule
        )
    )
    candidates = candidates.drop("parts", "block").join(
        cores.drop("copies"), "text_id", "left"
    )
    candidates = _assign_blocks(
        candidates.withColumn("in_core", col("core").isNotNull()),
        ["home", "in_core"],
        settings,
    )
    return _SimilaritySearchResult(
        signatures,
        texts,
        cores,
        materialize_parquet(_verify(candidates, raw_texts, settings)),
    )


def _compute_signatures(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Compute each document's exact-duplicate ``fingerprint``, word count (``words``) and LSH ``labels``."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(is_visible)
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                words = scanner.scan(batch["text"][chunk].to_pylist())
                labels = compute_lsh_labels(
                    *scanner.shingles(words, settings.shingle_words), settings.trees
                )
                sequences = (
                    words.hashes[start:end] for start, end in pairwise(words.bounds)
                )
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "fingerprint": [
                        hashlib.blake2b(sequence, digest_size=16).digest()
                        for sequence in sequences
                    ],
                    "words": words.counts,
                    "labels": pa.ListArray.from_arrays(
                        np.arange(len(labels) + 1) * settings.trees, labels.ravel()
                    ),
                }
                yield pa.record_batch(columns)

    return docs.mapInArrow(
        compute_batch_signatures,
        "doc_id bigint, fingerprint binary, words bigint, labels array<bigint>",
    )


def _find_shared_prefixes(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return the texts that share a trie node with another text, with their shared ``nodes`` and pivot (``home``).

    The pivot is the most central text in any of those nodes: the one whose own shared nodes have the largest total
    size (``company``).
    """
    sample_modulus = texts.count() // settings.sample_texts + 1
    sample = (
        texts.filter(pmod(xxhash64("text_id"), lit(sample_modulus)) == 0)
        .select("labels")
        .toArrow()["labels"]
    )
    sample = sample.combine_chunks().flatten().to_numpy().reshape(-1, settings.trees)
    prefixes = [
        xxhash64(
            lit(tree),
            shiftrightunsigned(get("labels", tree), 8 * (LABEL_DIGITS - depth)),
        )
        for tree, depth in enumerate(
            choose_prefix_depths(sample, settings.threshold, settings.recall)
        )
    ]
    text_nodes = texts.select("text_id", explode(array(*prefixes)).alias("node"))
    node_stats = text_nodes.groupBy("node").agg(count("*").alias("members"))
    candidates = salted_join(
        text_nodes, node_stats.filter("members > 1"), "node", "text_id"
    ).groupBy("text_id")
    candidates = materialize_parquet(
        candidates.agg(
            F.sum("members").alias("company"), collect_list("node").alias("nodes")
        )
    )

    text_nodes = candidates.select("text_id", "company", explode("nodes").alias("node"))
    node_pivot = F.max(struct("company", "text_id")).alias("top")
    node_stats = text_nodes.groupBy("node").agg(node_pivot, count("*").alias("members"))
    by_text = salted_join(text_nodes, node_stats, "node", "text_id").groupBy("text_id")
    return by_text.agg(
        F.max("top")["text_id"].alias("home"), collect_list("node").alias("nodes")
    )


def _assign_blocks(
    candidates: DataFrame, keys: list[str], settings: JaccardSettings
) -> DataFrame:
    """Hash-partition each ``keys`` group into ``parts`` blocks of bounded size and assign each candidate a ``block``."""
    blocks_needed = greatest(
        F.sum("words") / settings.block_words, count("*") / settings.block_texts
    )
    groups = candidates.groupBy(keys).agg(
        ceil(blocks_needed).alias("parts"), count("*").alias("members")
    )
    block = xxhash64(*keys, pmod(xxhash64("text_id"), col("parts")))
    return materialize_parquet(
        salted_join(candidates, groups, keys, "text_id")
        .withColumn("block", block)
        .drop("members")
    )


def _find_core_members(
    candidates: DataFrame,
    texts: DataFrame,
    settings: JaccardSettings,
    core_rule: _CoreRule,
) -> DataFrame:
    """Compare each block with its pivot and select the texts that satisfy ``core_rule``.

    Returns ``text_id``, ``copies`` and the pivot id as ``core``.
    """
    members = candidates.select(
        "text_id", "copies", "home", "block", lit(True).alias("is_member")
    )
    pivots = candidates.select(
        col("home").alias("text_id"), lit(0), "home", "block", lit(False)
    ).distinct()
    scanner = WordScanner(is_visible)

    def filter_to_core(table: pa.Table) -> pa.Table:
        is_member = table["is_member"].to_numpy()
        in_core = core_rule(
            _compute_intersections(scanner, table, settings),
            int(is_member.argmin()),
            settings.threshold,
        )
        return table.filter(in_core & is_member).select(["text_id", "copies", "home"])

    blocks = spread(
        materialize_parquet(members.union(pivots)).join(texts, "text_id"), "block"
    ).groupBy("block")
    return blocks.applyInArrow(
        filter_to_core, "text_id bigint, copies bigint, home bigint"
    ).withColumnRenamed("home", "core")


def _find_candidate_block_pairs(candidates: DataFrame) -> DataFrame:
    """Return ``block, partner`` pairs with their ``shared`` trie nodes, excluding pairs within the same core.

    Blocks are first joined to the distinct cores at each node, so block pairs within a core are never generated. Both
    joins split skewed nodes, so no single task generates all the pairs of a hot node.
    """
    node_blocks = materialize_parquet(
        candidates.select(
            explode("nodes").alias("node"), "in_core", "core", "block"
        ).distinct()
    )
    partners = node_blocks.select(
        "node", struct("core").alias("side"), col("block").alias("partner")
    )
    node_blocks, node_cores = salt_skewed_keys(
        node_blocks,
        partners.select("node", "side").distinct(),
        "node",
        "block",
        _BLOCKS_PER_KEY,
    )
    block_core_pairs = node_blocks.join(node_cores, ["node", "_part"])
    cross_core_pairs = block_core_pairs.filter(
        ~(col("in_core") & col("core").eqNullSafe(col("side.core")))
    )
    probes = materialize_parquet(cross_core_pairs.select("node", "side", "block"))
    tile_shape = (_BLOCKS_PER_KEY, _BLOCKS_PER_KEY)
    block_pairs = tiled_join(
        probes, partners, ["node", "side"], "block", "partner", tile=tile_shape
    ).groupBy("block", "partner")
    return block_pairs.agg(collect_list("node").alias("shared"))


def _verify(
    candidates: DataFrame, texts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Verify candidate block pairs, returning one row per tile and linked text.

    ``links`` is the text's link count and ``root`` is the minimum id in its component, both within the tile.

    A text is shuffled to a tile only if that text shares a node with the other block, so one outlier candidate does
    not cause its whole block to be shuffled.
    """
    assignments = candidates.join(
        _find_candidate_block_pairs(candidates), "block"
    ).filter(arrays_overlap("nodes", "shared"))
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    tile_texts = (
        assignments.withColumns(tile_keys)
        .select("text_id", "nodes", "copies", "block", *tile_keys)
        .join(texts, "text_id")
    )
    scanner = WordScanner(is_visible)

    def verify_tile(table: pa.Table) -> pa.Table:
        ids = table["text_id"].to_numpy()
        blocks = table["block"].to_numpy()
        nodes = table["nodes"].combine_chunks()
        adjacency = jaccard_adjacency(
            _compute_intersections(scanner, table, settings), settings.threshold
        )
        adjacency &= (
            count_intersections(
                nodes.flatten().to_numpy(), nodes.value_lengths().to_numpy()
            )
            > 0
        )
        group_ids = ids if table["low"][0] == table["high"][0] else blocks
        adjacency &= group_ids[:, None] != group_ids
        roots = min_reachable_ids(adjacency, ids)
        links = adjacency @ table["copies"].to_numpy()
        return pa.table(
            [ids[links > 0], roots[links > 0], links[links > 0]],
            ["text_id", "root", "links"],
        )

    return (
        spread(tile_texts, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(verify_tile, "text_id bigint, root bigint, links bigint")
    )


def _compute_intersections(
    scanner: WordScanner, table: pa.Table, settings: JaccardSettings
) -> np.ndarray:
    """Return the pairwise shingle intersection sizes of the texts in ``table``.

    Scanning uses dozens of bytes per character, so the texts are scanned one slice at a time.
    """
    texts = table["text"]
    shingles = [
        scanner.shingles(scanner.scan(texts[chunk].to_pylist()), settings.shingle_words)
        for chunk in iter_text_slices(texts)
    ]
    return count_intersections(*map(np.concatenate, zip(*shingles)))

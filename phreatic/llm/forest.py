"""An LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each text has one label per tree: eight one-byte digits, each from a different min-hash, packed into an integer with
the first digit most significant. Sorted labels therefore form the leaves of a prefix trie, and right-shifting a label
gives an ancestor node. Two texts share a prefix of ``d`` digits with probability at least ``similarity ** d``.
"""

import numpy as np

from phreatic.llm.arrays import sizes_to_offsets, mix64, find_run_starts

LABEL_DIGITS = 8
_DIGIT_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def compute_lsh_labels(
    shingles: np.ndarray, shingle_counts: np.ndarray, n_trees: int
) -> np.ndarray:
    """Return one row of labels per text, given the concatenated shingles and the shingle count of each text."""
    starts = sizes_to_offsets(shingle_counts)[:-1]
    hashes = (shingles >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, n_trees * LABEL_DIGITS + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = np.empty((len(multipliers), len(shingle_counts)), np.uint32)
    permuted = np.empty_like(hashes)
    for multiplier, min_hash_row in zip(multipliers, min_hashes):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts, out=min_hash_row
        )
    digits = (min_hashes * _DIGIT_HASH_MULTIPLIER >> 24).astype(np.uint8)
    return np.ascontiguousarray(digits.T).view(">i8").astype(np.int64)


def choose_prefix_depths(
    sample_labels: np.ndarray, threshold: float, recall: float
) -> list[int]:
    """Return the prefix length per tree needed to find a pair at ``threshold`` with probability ``recall``.

    All trees start at full depth. Prefixes are greedily shortened one digit at a time until the target recall is
    reached, picking the tree with the best recall gain per added candidate pair, as estimated from ``sample_labels``.
    A tree whose leading min-hashes come from boilerplate therefore keeps a long prefix. Costs are coarsely quantised
    so that no single pair biases the choice of the trees used to find it.
    """
    n_texts, trees = sample_labels.shape
    sorted_labels = np.sort(sample_labels.view(np.uint64), axis=0)
    pair_counts = np.zeros((trees, LABEL_DIGITS + 1))
    for tree, depth in np.ndindex(trees, LABEL_DIGITS):
        sizes = np.diff(
            find_run_starts(sorted_labels[:, tree] >> 8 * (LABEL_DIGITS - 1 - depth)),
            append=n_texts,
        )
        pair_counts[tree, depth + 1] = np.sum(sizes * (sizes - 1) // 2)
    cost = 1 + (pair_counts[:, :-1] - pair_counts[:, 1:]).clip(0) // max(n_texts, 1024)
    neg_log_miss_prob = -np.log(
        np.maximum(1 - threshold ** np.arange(LABEL_DIGITS + 1), 1e-300)
    )

    depths = np.full(trees, LABEL_DIGITS)
    while neg_log_miss_prob[depths].sum() < -np.log1p(-recall):
        if depths.max() == 1:
            raise ValueError(
                f"{trees} trees cannot reach a recall of {recall} at a similarity of {threshold}"
            )
        gain = (neg_log_miss_prob[depths - 1] - neg_log_miss_prob[depths]) / cost[
            np.arange(trees), depths - 1
        ]
        # Unrelated texts collide far more often on shorter prefixes, so favour shortening the deepest trees first.
        depths[np.argmax(np.where(depths > 1, gain * 4.0**depths, -1))] -= 1
    return depths.tolist()

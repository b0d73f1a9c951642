"""Plan which piece lengths to pack into the same sequence, and how often, from a histogram of lengths.

Follows Krell et al. (2021), "Efficient sequence packing without cross-contamination". The cost depends only on the
window size, not on the size of the corpus.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

PackingPattern = tuple[int, ...]

# Lengths are rounded up into this many classes for the least-squares step, to limit the number of combinations.
N_LENGTH_CLASSES = 256


def plan_patterns(
    histogram: Mapping[int, int], window: int, depth: int = 3
) -> dict[PackingPattern, int]:
    """Return packing patterns and their sequence counts, covering every piece in ``histogram`` exactly once.

    Non-negative least squares assigns a repeat count to each combination of at most ``depth`` length classes that
    fills a window. The counts are rounded, and the remaining pieces are packed with best-fit decreasing.
    """
    remaining = Counter(histogram)
    patterns = Counter({(window,): remaining.pop(window, 0)})
    class_width = -(-window // N_LENGTH_CLASSES)
    n_classes = window // class_width
    lengths_by_class: list[list[int]] = [[] for _ in range(n_classes + 2)]
    for length in sorted(+remaining):
        lengths_by_class[-(-length // class_width)].append(length)

    candidates = list(iter_integer_partitions(n_classes, depth, n_classes))
    usage = np.stack(
        [
            np.bincount(candidate, minlength=n_classes + 1)[1:]
            for candidate in candidates
        ],
        axis=1,
    ).astype(float)
    demand = np.array(
        [
            sum(remaining[length] for length in lengths)
            for lengths in lengths_by_class[1:-1]
        ],
        float,
    )
    # Leftover short pieces are easy to place, so give longer classes more weight.
    weights = np.sqrt(np.arange(1, n_classes + 1) / n_classes)
    repeats = nonnegative_least_squares(usage * weights[:, None], demand * weights)

    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        pending_repeats = int(repeats[index] + 0.5)
        while pending_repeats and (
            pattern := _select_longest_pieces(
                candidates[index], lengths_by_class, remaining
            )
        ):
            length_counts = Counter(pattern)
            count = min(
                pending_repeats,
                *(
                    remaining[length] // n_pieces
                    for length, n_pieces in length_counts.items()
                ),
            )
            remaining.subtract(
                {length: n_pieces * count for length, n_pieces in length_counts.items()}
            )
            patterns[pattern] += count
            pending_repeats -= count
    return _pack_best_fit(+patterns, +remaining, window)


def iter_integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[PackingPattern]:
    """Yield every partition of ``total`` into at most ``max_parts`` descending parts, none above ``max_value``."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), (total - 1) // max_parts, -1):
            yield from (
                (first, *rest)
                for rest in iter_integer_partitions(total - first, max_parts - 1, first)
            )


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``|matrix @ x - target|``, using the Lawson-Hanson active-set method.

    The solution has no more non-zero entries than the matrix has rows, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, int)
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    for _ in range(10 * len(target)):
        gradient = (target - matrix[:, passive_set] @ solution[passive_set]) @ matrix
        gradient[passive_set] = 0
        if gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, gradient.argmax())
        while len(passive_set):
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            optimum = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(len(passive_set)), target @ columns
            )
            if (infeasible := optimum <= 0).any():
                step = np.min(
                    current[infeasible]
                    / (current[infeasible] - optimum[infeasible] + 1e-300)
                )
                updated = current + step * (optimum - current)
                solution[passive_set] = np.where(updated > tolerance, updated, 0)
                passive_set = passive_set[updated > tolerance]
            else:
                solution[passive_set] = optimum
                break
    return solution


def _select_longest_pieces(
    length_classes: PackingPattern,
    lengths_by_class: list[list[int]],
    remaining: Counter,
) -> PackingPattern:
    """Return the longest remaining piece length for each of ``length_classes``, or ``()`` if a class is exhausted."""
    pattern: list[int] = []
    for length_class in length_classes:
        available = [
            length
            for length in lengths_by_class[length_class]
            if remaining[length] > pattern.count(length)
        ]
        if not available:
            return ()
        pattern.append(available[-1])
    return tuple(pattern)


def _pack_best_fit(
    patterns: Counter, remaining: Counter, window: int
) -> dict[PackingPattern, int]:
    """Pack the ``remaining`` pieces, longest first, into the smallest gap that fits, batching identical sequences."""
    by_gap: dict[int, list[tuple[PackingPattern, int]]] = defaultdict(list)
    for pattern, count in patterns.items():
        by_gap[window - sum(pattern)].append((pattern, count))
    for length, n_pieces in sorted(remaining.items(), reverse=True):
        while n_pieces:
            gap = next(
                (gap for gap in range(length, window) if by_gap.get(gap)), window
            )
            per_sequence = min(gap // length, n_pieces)
            pattern, count = (
                by_gap[gap].pop() if gap < window else ((), n_pieces // per_sequence)
            )
            n_filled = min(count, n_pieces // per_sequence)
            if n_filled < count:
                by_gap[gap].append((pattern, count - n_filled))
            by_gap[gap - per_sequence * length].append(
                (pattern + (length,) * per_sequence, n_filled)
            )
            n_pieces -= per_sequence * n_filled
    pattern_counts: Counter = Counter()
    for sequences in by_gap.values():
        for pattern, count in sequences:
            pattern_counts[tuple(sorted(pattern, reverse=True))] += count
    return dict(sorted(pattern_counts.items(), reverse=True))

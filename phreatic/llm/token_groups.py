"""Alignment of two tokenisations of the same texts into groups, split at shared token boundaries (byte offsets)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from phreatic.llm.arrays import sizes_to_offsets, owners, concat_ranges, count_values

_GROUPS_PER_BATCH = 1 << 16
# In groups with more links than this, ids are deduplicated before pairing and links are weighted by their counts.
_LARGE_GROUP_LINKS = 256
# An id pair is packed into one integer: the A id shifted left by this many bits, ORed with the B id.
PAIR_SHIFT = 20
PAIR_MASK = (1 << 2 * PAIR_SHIFT) - 1


@dataclass(frozen=True)
class Tokens:
    """One tokenizer's ``ids`` for several texts, with text offsets (``bounds``) and an end-of-group mask (``closes``)."""

    ids: np.ndarray
    closes: np.ndarray
    bounds: np.ndarray

    def to_columns(self) -> list[pa.Array]:
        """Serialize each text's ids as little-endian integers and its mask as a bitmap, least significant bit first."""
        text_slices = [slice(*span) for span in pairwise(self.bounds.tolist())]
        ids = [self.ids[text_slice].tobytes() for text_slice in text_slices]
        bitmaps = [
            np.packbits(self.closes[text_slice], bitorder="little").tobytes()
            for text_slice in text_slices
        ]
        return [pa.array(ids, pa.binary()), pa.array(bitmaps, pa.binary())]

    @classmethod
    def from_columns(cls, ids: pa.Array, bitmaps: pa.Array, id_type: str) -> "Tokens":
        """Deserialize the output of ``to_columns`` for one or more texts."""
        ids = [np.frombuffer(buffer, id_type) for buffer in ids.to_pylist()]
        closes = [
            np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=len(token_ids), bitorder="little"
            )
            for token_ids, bitmap in zip(ids, bitmaps.to_pylist())
        ]
        return cls(
            np.concatenate(ids),
            np.concatenate(closes).view(bool),
            sizes_to_offsets(list(map(len, ids))),
        )


def find_shared_boundaries(
    a_lengths: np.ndarray, b_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given the token byte lengths of two tokenisations, return masks of the tokens that end on a shared boundary."""
    a_ends = np.cumsum(a_lengths)
    b_ends = np.cumsum(b_lengths)
    boundary_counts = np.zeros(a_lengths.sum() + 1, np.uint8)
    boundary_counts[a_ends] = 1
    boundary_counts[b_ends] += 1
    return boundary_counts[a_ends] == 2, boundary_counts[b_ends] == 2


@dataclass(frozen=True)
class TokenGroups:
    """A batch of consecutive groups: each group's text index, and the flattened ids and group sizes per tokenizer."""

    texts: np.ndarray
    a_ids: np.ndarray
    a_sizes: np.ndarray
    b_ids: np.ndarray
    b_sizes: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct links and their counts. Each link packs the text index above the id pair's bits."""
        is_large = self.a_sizes * self.b_sizes > _LARGE_GROUP_LINKS
        a_starts = sizes_to_offsets(self.a_sizes)
        b_starts = sizes_to_offsets(self.b_sizes)
        a_groups = owners(self.a_sizes)
        key_prefixes = (self.texts[a_groups] << PAIR_SHIFT | self.a_ids) << PAIR_SHIFT
        fanout = np.where(is_large, 0, self.b_sizes)[a_groups]
        link_counts = [
            count_values(
                np.repeat(key_prefixes, fanout)
                | self.b_ids[concat_ranges(b_starts[a_groups], fanout)]
            )
        ]
        for group in np.flatnonzero(is_large):
            a_keys, a_counts = count_values(
                key_prefixes[a_starts[group] : a_starts[group + 1]]
            )
            b_keys, b_counts = count_values(
                self.b_ids[b_starts[group] : b_starts[group + 1]]
            )
            link_counts.append(
                (
                    np.bitwise_or.outer(a_keys, b_keys).ravel(),
                    np.outer(a_counts, b_counts).ravel(),
                )
            )
        return link_counts[0] if len(link_counts) == 1 else sum_by_key(link_counts)

    def spelt(self, digit_table: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield each text's index and its groups formatted as ``a1,a2|b1;a3|b2,b3``, using ``build_digit_table`` output."""
        a_offsets = sizes_to_offsets(self.a_sizes)
        b_offsets = sizes_to_offsets(self.b_sizes)
        cells = np.empty(len(self.a_ids) + len(self.b_ids), digit_table.dtype)
        cells[concat_ranges((a_offsets + b_offsets)[:-1], self.a_sizes)] = digit_table[
            self.a_ids
        ]
        cells[concat_ranges(a_offsets[1:] + b_offsets[:-1], self.b_sizes)] = (
            digit_table[self.b_ids]
        )
        separators = cells.view(np.uint8)[7::8]
        separators[a_offsets[1:] + b_offsets[:-1] - 1] = ord("|")
        separators[(a_offsets + b_offsets)[1:] - 1] = ord(";")
        text_indices, n_groups = count_values(self.texts)
        for text_index, span in zip(
            text_indices.tolist(),
            pairwise((a_offsets + b_offsets)[sizes_to_offsets(n_groups)].tolist()),
        ):
            yield text_index, cells[slice(*span)].tobytes().translate(None, b"\0")[:-1]


def build_digit_table(n_ids: int) -> np.ndarray:
    """Build a lookup table with eight bytes per id: its decimal digits, null padding, and a trailing comma."""
    return np.frombuffer(
        b"".join((b"%d" % token).ljust(7, b"\0") + b"," for token in range(n_ids)),
        np.uint64,
    )


def iter_token_groups(a: Tokens, b: Tokens) -> Iterator[TokenGroups]:
    """Yield all groups in order, in bounded batches, so that a very long text needs no more memory than its ids."""
    a_offsets, b_offsets = (
        np.flatnonzero(np.concatenate([[True], tokens.closes])) for tokens in (a, b)
    )
    for start in range(0, len(a_offsets) - 1, _GROUPS_PER_BATCH):
        a_batch, b_batch = (
            offsets[start : start + _GROUPS_PER_BATCH + 1]
            for offsets in (a_offsets, b_offsets)
        )
        text_indices = owners(np.diff(np.searchsorted(a_batch[:-1], a.bounds)))
        yield TokenGroups(
            text_indices,
            a.ids[a_batch[0] : a_batch[-1]],
            np.diff(a_batch),
            b.ids[b_batch[0] : b_batch[-1]],
            np.diff(b_batch),
        )


def sum_by_key(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge several ``(keys, amounts)`` pairs and return the sorted distinct keys with the sum for each."""
    keys, amounts = (np.concatenate(column) for column in zip(*parts))
    sums = (
        pa.table({"key": keys, "amount": amounts})
        .group_by("key", use_threads=False)
        .aggregate([("amount", "sum")])
    )
    sums = sums.sort_by("key")
    return sums["key"].to_numpy(), sums["amount_sum"].to_numpy()

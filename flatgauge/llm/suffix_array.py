"""Suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting: a new approach", 2016).

The first phase sorts the suffixes into groups that share their longest Lyndon prefix. The second orders each group
by the suffixes that follow that prefix. The algorithm needs no lexicographic renaming or recursion.

Both phases must process a text's groups sequentially. To amortize NumPy call overhead, many independent texts are
processed in lockstep: each step handles one group per text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from flatgauge.llm.arrays import concat_ranges, find_runs

# Three positions are packed into one 64-bit sort key, which limits the number of bytes and texts per call.
_BITS = 21
_MASK = (1 << _BITS) - 1


class _FinishedGroups(NamedTuple):
    """One finalized group per text. Each suffix is repetitions of its group's Lyndon word, then a smaller tail."""

    members: np.ndarray
    slots: np.ndarray
    group_and_copies: np.ndarray
    tails: np.ndarray


class _SuffixGroups:
    """Ordered groups of suffixes. Each group covers a range of suffix array slots and is identified by its first slot.

    A group's member list is written once, on creation. Members that later move to another group are skipped on read.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        size = len(symbols)
        self.group_of, self.end, self.listed_at, self.listed, self.ending_at = np.zeros(
            (5, size + 1), np.int32
        )
        self.lists = np.zeros(2 * size, np.int32)
        self.used = 0
        packed = np.sort(symbols << _BITS | np.arange(size))
        starts, lengths = find_runs(packed >> _BITS)
        self._open(starts, starts, lengths, packed & _MASK)

    def _open(
        self,
        groups: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        members: np.ndarray,
    ) -> None:
        ends = groups + lengths
        self.group_of[members] = groups.repeat(lengths)
        self.end[groups], self.ending_at[ends] = ends, groups
        self.listed_at[groups], self.listed[groups] = self.used + starts, lengths
        self.lists[self.used : self.used + len(members)] = members
        self.used += len(members)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the current members of the given groups, in text order."""
        lengths = self.listed[groups]
        candidates = self.lists[concat_ranges(self.listed_at[groups], lengths)].astype(
            np.int64
        )
        return candidates[self.group_of[candidates] == groups.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes into new groups immediately after their old ones, ordered by ascending repeat count."""
        packed = np.sort(
            (self.group_of[suffixes].astype(np.int64) << _BITS | repeat_counts) << _BITS
            | suffixes
        )
        old_starts, moved_counts = find_runs(packed >> 2 * _BITS)
        old_groups = packed[old_starts] >> 2 * _BITS
        ends = self.end[old_groups] - moved_counts
        is_nonempty = ends > old_groups
        self.end[old_groups], self.ending_at[ends[is_nonempty]] = (
            ends,
            old_groups[is_nonempty],
        )
        starts, lengths = find_runs(packed >> _BITS)
        self._open(
            concat_ranges(ends, moved_counts)[starts], starts, lengths, packed & _MASK
        )


def _iter_lyndon_groups(
    symbols: np.ndarray, sentinel_positions: np.ndarray
) -> Iterator[_FinishedGroups]:
    """Finalize groups in descending order, appending each group's Lyndon word to its previous smaller suffixes.

    Unprocessed suffixes form a linked list in text order. All of them are smaller than the current group, so each
    run of its members is directly preceded by their previous smaller suffix and followed by their next smaller one.
    """
    groups = _SuffixGroups(symbols)
    prev_suffix, next_suffix = np.arange(len(symbols), dtype=np.int32) + np.array(
        [[-1], [1]], np.int32
    )
    lower_bounds = sentinel_positions[:-1] + 1
    group_starts = sentinel_positions[1:]
    while (is_active := group_starts > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        group_ends = group_starts[is_active]
        group_starts = groups.ending_at[group_ends].astype(np.int64)
        sizes = group_ends - group_starts
        members = groups.members(group_starts)

        predecessors = prev_suffix[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != members[:-1]
        boundaries = is_boundary.nonzero()[0]
        run_starts = boundaries[:-1]
        run_ends = boundaries[1:]
        repeat_counts = run_ends - run_starts
        parents = predecessors[run_starts].astype(np.int64)
        tails = next_suffix[members[run_ends - 1]]
        next_suffix[parents], prev_suffix[tails] = tails, parents
        groups.promote(parents, repeat_counts)

        remaining_repeats = run_ends.repeat(repeat_counts) - np.arange(len(members))
        sort_keys = group_starts.repeat(sizes) << _BITS | remaining_repeats
        yield _FinishedGroups(
            members,
            concat_ranges(group_starts, sizes),
            sort_keys,
            tails.repeat(repeat_counts),
        )


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts ``data[offsets[i]:offsets[i + 1]]`` as positions in ``data``.

    The end of a text sorts before every byte. Each call supports up to two million bytes.
    """
    size = len(data) + len(offsets)
    if size > _MASK:
        raise ValueError(f"One call sorts at most {_MASK} suffixes")
    sentinel_positions = offsets + np.arange(len(offsets))
    text_indices = np.arange(len(offsets)).repeat(
        np.diff(sentinel_positions, append=size)
    )
    symbols = text_indices * 257 + np.insert(data.astype(np.int16) + 1, offsets, 0)

    ranks = np.zeros(size, np.int32)
    for members, slots, sort_keys, tails in reversed(
        list(_iter_lyndon_groups(symbols, sentinel_positions))
    ):
        ranks[members[(sort_keys << _BITS | ranks[tails]).argsort()]] = slots

    suffix_array = np.zeros(size, np.int64)
    suffix_array[np.delete(ranks, sentinel_positions)] = np.arange(len(data))
    return np.delete(suffix_array, sentinel_positions)

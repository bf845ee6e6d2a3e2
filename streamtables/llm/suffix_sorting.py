"""Non-recursive suffix array construction by grouping on Lyndon prefixes.

Implements Baier's algorithm ("Linear-time suffix sorting", CPM 2016). Phase 1 visits suffix groups
in descending order and appends each group's prefix to the previous smaller suffix of its members,
until suffixes share a group only if they share their longest Lyndon prefix. Phase 2 visits the
groups in ascending order and sorts each one by the suffixes that follow that prefix.

The groups of one string must be processed sequentially, so the work is vectorized across strings:
each step takes the next group of every string and uses a NumPy sort in place of bucket sorting.
"""

from typing import NamedTuple

import numpy as np

from streamtables.llm.arrays import (
    segment_ids,
    concat_ranges,
    find_runs,
    runs_from_start_mask,
)


class _FinalizedGroups(NamedTuple):
    """Finalized groups. A member's suffix is `repeats` copies of the Lyndon prefix, then `rest`."""

    members: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the byte strings `data[offsets[i]:offsets[i + 1]]`.

    Entries are positions in `data`. Suffixes do not extend past the end of their string.
    """
    # Prefix each string with a sentinel smaller than any byte, which also ends the previous string.
    symbols = np.insert(data.astype(np.int16) + 1, offsets, 0)
    sentinels = offsets + np.arange(len(offsets))
    string_ids = segment_ids(np.diff(sentinels, append=len(symbols)))

    groups = _SuffixGroups(string_ids * 257 + symbols)
    order = _induce_suffix_order(groups.of, _group_by_lyndon_prefix(groups, sentinels))
    return np.delete(order - string_ids - 1, sentinels)


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is its first suffix array slot."""

    def __init__(self, first_symbols: np.ndarray):
        num_suffixes = len(first_symbols)
        self.of, self.ending_at, self._size, self._list_at, self._list_size = np.zeros(
            (5, num_suffixes), np.int32
        )
        # Member lists are append-only. Each move comes from one finalized suffix, so 2n slots suffice.
        self._lists = np.empty(2 * num_suffixes, np.int32)
        self._used = 0
        order = np.argsort(first_symbols, kind="stable")
        slots, sizes = find_runs(first_symbols[order])
        self._create(slots, sizes, order, slots)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes that still belong to the given groups, in text order."""
        sizes = self._list_size[groups]
        candidates = self._lists[concat_ranges(self._list_at[groups], sizes)]
        return candidates[self.of[candidates] == np.repeat(groups, sizes)]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old ones, in ascending `repeats` order."""
        keys = self.of[suffixes].astype(np.int64) << 32 | repeats
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts, sizes = find_runs(keys)
        parents = keys[starts] >> 32
        parent_starts, split_counts = find_runs(parents)
        self._size[parents[parent_starts]] -= np.add.reduceat(sizes, parent_starts)
        first_free_slots = parents + self._size[parents]
        is_nonempty = first_free_slots > parents
        self.ending_at[first_free_slots[is_nonempty] - 1] = parents[is_nonempty]
        slots = (
            first_free_slots + starts - np.repeat(starts[parent_starts], split_counts)
        )
        self._create(slots, sizes, suffixes[order], starts)

    def _create(
        self,
        slots: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
    ) -> None:
        self.of[members] = np.repeat(slots, sizes)
        self.ending_at[slots + sizes - 1] = slots
        self._size[slots] = self._list_size[slots] = sizes
        self._list_at[slots] = self._used + starts
        self._lists[self._used : self._used + len(members)] = members
        self._used += len(members)


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, sentinels: np.ndarray
) -> list[_FinalizedGroups]:
    """Finalize each string's groups in descending order, refining the lower groups at each step."""
    # Unvisited suffixes form a linked list in text order. All higher groups are already unlinked, so
    # the predecessor of a chain of adjacent members is the previous smaller suffix of each of them.
    prev_suffix = np.arange(-1, len(groups.of) - 1, dtype=np.int32)
    next_suffix = prev_suffix + 2
    finalized = []
    low, high = sentinels[:-1], sentinels[1:] - 1
    while (is_active := high > low).any():
        low = low[is_active]
        current = groups.ending_at[high[is_active]]
        members = groups.members(current)
        predecessors = prev_suffix[members]
        is_chain_start = np.ones(len(members), bool)
        is_chain_start[1:] = predecessors[1:] != members[:-1]
        starts, lengths = runs_from_start_mask(is_chain_start)
        previous_smaller = predecessors[starts]
        next_smaller = next_suffix[members[starts + lengths - 1]]

        next_suffix[previous_smaller], prev_suffix[next_smaller] = (
            next_smaller,
            previous_smaller,
        )
        groups.promote(previous_smaller, lengths)
        repeats = np.repeat(starts + lengths, lengths) - np.arange(len(members))
        finalized.append(
            _FinalizedGroups(
                members, repeats.astype(np.int32), np.repeat(next_smaller, lengths)
            )
        )
        high = current - 1
    return finalized


def _induce_suffix_order(
    group_by_suffix: np.ndarray, finalized: list[_FinalizedGroups]
) -> np.ndarray:
    """Sort each group, lowest first. A member's `rest` is in a lower group, so is already ranked."""
    order, rank = np.zeros((2, len(group_by_suffix)), np.int32)
    for members, repeats, next_smaller in reversed(finalized):
        group_ids = group_by_suffix[members]
        starts, sizes = find_runs(group_ids)
        slots = concat_ranges(group_ids[starts], sizes)
        sorted_members = members[
            np.lexsort((rank[next_smaller], group_ids.astype(np.int64) << 32 | repeats))
        ]
        order[slots], rank[sorted_members] = sorted_members, slots
    return order

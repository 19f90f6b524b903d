"""Linear-time, non-recursive suffix array construction (GSACA; Baier, 2016).

The first phase sorts suffixes into groups by their longest Lyndon prefix. It processes the groups in
descending order, finds each member's previous smaller suffix, and appends the group's prefix to that suffix's
prefix. The second phase follows the same pointers to order the suffixes within each group.

Both phases are sequential within a string, so the implementation is vectorised across many short strings:
each iteration advances all of them by one step.
"""

import numpy as np

from obsgrid.llm.arrays import row_indices, concat_ranges, runs


def build_suffix_arrays(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the strings, as positions in `symbols`.

    Symbols are non-negative integers. Each string must end in the sentinel 0 and contain no other 0.
    """
    group_ids, prev_smaller, next_smaller = _lyndon_groups(symbols, offsets)
    suffix_array = np.zeros(len(symbols) + 1, np.int64)
    suffix_array[offsets[:-1]] = offsets[1:] - 1
    next_free_slot = np.arange(len(symbols))

    # Scan each string's suffixes in sorted order. Suffixes whose Lyndon prefix ends just before the current
    # one come next in their groups. They lie on the previous-smaller-suffix chain that starts one position to
    # its left.
    cursor, end = offsets[:-1].copy(), offsets[1:]
    candidate = suffix_array[cursor] - 1
    while len(cursor):
        is_ready = next_smaller[candidate] == suffix_array[cursor]
        ready_suffixes = candidate[is_ready]
        ready_groups = group_ids[ready_suffixes]
        suffix_array[next_free_slot[ready_groups]] = ready_suffixes
        next_free_slot[ready_groups] += 1
        cursor += ~is_ready
        candidate = np.where(
            is_ready, prev_smaller[candidate], suffix_array[cursor] - 1
        )
        if not (is_active := cursor < end).all():
            cursor = cursor[is_active]
            end = end[is_active]
            candidate = candidate[is_active]
    return suffix_array[:-1]


def _lyndon_groups(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each suffix's group id (the group's first slot), previous smaller suffix and next smaller suffix."""
    groups = _SuffixGroups(symbols, offsets)
    # Unprocessed suffixes form a doubly linked list, and their prefixes partition the string. A suffix is
    # unlinked once processed, and its pointers then refer to the nearest smaller suffixes.
    prev_links = np.arange(-1, len(symbols) - 1)
    next_links = np.arange(1, len(symbols) + 1)
    high, low = offsets[1:] - 1, offsets[:-1]
    while (is_active := high > low).any():
        current_groups = groups.ending_at[high[is_active]]
        low = low[is_active]
        members = groups.members(current_groups)
        run_starts = np.flatnonzero(
            np.append(True, prev_links[members[1:]] != members[:-1])
        )
        run_lengths = np.diff(run_starts, append=len(members))
        parents = prev_links[members[run_starts]]
        successors = next_links[members[run_starts + run_lengths - 1]]
        prev_links[members] = np.repeat(parents, run_lengths)
        prev_links[successors], next_links[parents] = parents, successors
        in_string = symbols[parents] != 0
        groups.promote(parents[in_string], run_lengths[in_string])
        high = current_groups - 1
    next_links[offsets[1:] - 1] = -1
    return groups.of, prev_links, next_links


class _SuffixGroups:
    """A partition of suffixes into groups, each identified by its first slot in the suffix array."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        n_symbols = len(symbols)
        self.of, self.ending_at, self._size, self._listed_at, self._listed = np.zeros(
            (5, n_symbols), np.int64
        )
        # Lazy deletion: each group stores its initial members, and those that have since moved are skipped on read.
        self._lists = np.empty(2 * n_symbols, np.int64)
        self._used = 0
        sort_keys = row_indices(offsets) * (int(symbols.max(initial=0)) + 1) + symbols
        order = np.argsort(sort_keys, kind="stable")
        group_offsets = runs(sort_keys[order])
        self._found(group_offsets[:-1], order, group_offsets)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes of each group, ordered by position."""
        sizes = self._listed[group_ids]
        initial_members = self._lists[concat_ranges(self._listed_at[group_ids], sizes)]
        return initial_members[self.of[initial_members] == np.repeat(group_ids, sizes)]

    def promote(self, suffixes: np.ndarray, run_lengths: np.ndarray) -> None:
        """Move suffixes into new groups at the upper end of their old groups, ordered by ascending run length."""
        if not len(suffixes):
            return
        old_groups = self.of[suffixes]
        sort_keys = old_groups * len(self.of) + run_lengths
        order = np.argsort(sort_keys, kind="stable")
        old_groups = old_groups[order]
        old_offsets = runs(old_groups)
        new_offsets = runs(sort_keys[order])
        split_groups = old_groups[old_offsets[:-1]]
        n_moved = np.diff(old_offsets)
        self._size[split_groups] -= n_moved
        n_remaining = self._size[split_groups]
        self.ending_at[(split_groups + n_remaining - 1)[n_remaining > 0]] = (
            split_groups[n_remaining > 0]
        )
        self._found(
            concat_ranges(split_groups + n_remaining, n_moved)[new_offsets[:-1]],
            suffixes[order],
            new_offsets,
        )

    def _found(
        self, group_ids: np.ndarray, suffixes: np.ndarray, offsets: np.ndarray
    ) -> None:
        sizes = np.diff(offsets)
        self.of[suffixes] = np.repeat(group_ids, sizes)
        self.ending_at[group_ids + sizes - 1] = group_ids
        self._size[group_ids] = self._listed[group_ids] = sizes
        self._listed_at[group_ids] = self._used + offsets[:-1]
        self._lists[self._used : self._used + len(suffixes)] = suffixes
        self._used += len(suffixes)

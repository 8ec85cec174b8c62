"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

The Lyndon prefix of a suffix extends to the next smaller suffix. Suffixes are initially grouped by their first
byte. Groups are then closed (finalized) in descending order: each member's prefix is appended to that of its previous
smaller suffix, which moves to a refined group. Each final group holds the suffixes with the same Lyndon prefix. A
second, ascending pass sorts each group by the ranks of the suffixes after that prefix, which are final by then.

Sorting is vectorized across many short texts. Each step closes the highest open group of every text at once, so
the number of NumPy calls depends only on the longest text.
"""

import numpy as np

from specloom.llm.arrays import concat_ranges, find_runs, find_runs_from_breaks


def suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the suffix arrays of the byte strings concatenated in ``data``, as positions in ``data``."""
    grouping = _LyndonGrouping(data, lengths)
    ranks = np.delete(grouping.rank_suffixes(grouping.close_groups()), grouping.guards)
    order = np.empty(grouping.size, np.int32)
    order[ranks] = np.arange(len(data))
    return np.delete(order, grouping.guards)


class _LyndonGrouping:
    """Suffix groups, identified by their first rank. A sentinel (guard) smaller than any byte precedes each text."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray):
        self.size = size = len(data) + len(lengths)
        self.tops = np.cumsum(lengths + 1)
        self.guards = self.tops - lengths - 1

        # Indexed by position. The current prefix of an open suffix extends to the next open suffix.
        self.previous_open = np.arange(-1, size, dtype=np.int32)
        self.next_open = np.arange(1, size + 2, dtype=np.int32)
        self.group, self.repeats = np.zeros((2, size), np.int32)

        # Indexed by rank. ``roll`` lists each group's initial members (founders), even after they move to subgroups.
        self.group_end, self.group_below, self.roll_start, self.n_founders = np.zeros(
            (4, size + 1), np.int32
        )
        self.roll = np.empty(2 * size, np.int32)
        self.roll_size = 0

        first_bytes = np.insert(
            data.astype(np.int16) + 1, np.cumsum(lengths) - lengths, 0
        )
        keys = (257 * np.arange(len(lengths))).repeat(lengths + 1) + first_bytes
        order = keys.argsort(kind="stable")
        self._found_groups(order, keys[order], np.arange(size))

    def close_groups(self) -> list[np.ndarray]:
        """Close all groups in descending order, and return the members closed in each step."""
        steps = []
        groups, sentinels = self.tops, self.guards
        while True:
            groups = self.group_below[groups]
            is_active = groups > sentinels
            groups = groups[is_active]
            sentinels = sentinels[is_active]
            if not len(groups):
                return steps
            initial_sizes = self.n_founders[groups]
            initial_members = self.roll[
                concat_ranges(self.roll_start[groups], initial_sizes)
            ]
            steps.append(
                initial_members[
                    self.group[initial_members] == groups.repeat(initial_sizes)
                ]
            )
            self._refine(*self._hand_over(steps[-1].astype(np.intp)))

    def _hand_over(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Append each run of adjacent members to its previous smaller suffix; return those suffixes and run lengths."""
        predecessors = self.previous_open[members]
        run_starts, lengths = find_runs_from_breaks(predecessors[1:] != members[:-1])
        run_stops = run_starts + lengths
        previous_smaller = predecessors[run_starts]
        successors = self.next_open[members[run_stops - 1]]
        self.next_open[previous_smaller] = successors
        self.previous_open[successors] = previous_smaller
        # A closed suffix consists of ``repeats`` copies of its Lyndon prefix, followed by the suffix at ``next_open``.
        self.next_open[members] = successors.repeat(lengths)
        self.repeats[members] = run_stops.repeat(lengths) - np.arange(len(members))
        return previous_smaller, lengths

    def _refine(self, suffixes: np.ndarray, n_appended: np.ndarray) -> None:
        """Move suffixes with extended prefixes to subgroups at the end of their groups, ordered by ``n_appended``."""
        keys = (self.group[suffixes].astype(np.int64) << 32) | n_appended
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, n_moved = find_runs(keys >> 32)
        groups = keys[run_starts] >> 32
        ends = self.group_end[groups] - n_moved
        self.group_end[groups] = ends
        is_nonempty = ends > groups
        self.group_below[ends[is_nonempty]] = groups[is_nonempty]
        self._found_groups(suffixes[order], keys, concat_ranges(ends, n_moved))

    def _found_groups(
        self, suffixes: np.ndarray, keys: np.ndarray, ranks: np.ndarray
    ) -> None:
        """Create a group for each run of equal keys."""
        run_starts, sizes = find_runs(keys)
        groups = ranks[run_starts]
        self.group[suffixes] = groups.repeat(sizes)
        self.group_end[groups] = groups + sizes
        self.group_below[groups + sizes] = groups
        self.roll_start[groups] = self.roll_size + run_starts
        self.n_founders[groups] = sizes
        self.roll[self.roll_size : self.roll_size + len(suffixes)] = suffixes
        self.roll_size += len(suffixes)

    def rank_suffixes(self, steps: list[np.ndarray]) -> np.ndarray:
        """Rank suffixes in ascending group order, sorting by prefix repeat count and then by the remaining suffix."""
        ranks = np.zeros(self.size + 1, np.int32)
        for members in reversed(steps):
            groups = self.group[members].astype(np.int64)
            keys = ((groups + self.repeats[members]) << 32) | ranks[
                self.next_open[members]
            ]
            run_starts, sizes = find_runs(groups)
            ranks[members[keys.argsort()]] = concat_ranges(groups[run_starts], sizes)
        return ranks[:-1]

"""Enhanced suffix array with detection of branching tandem repeats.

Follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays"
(2004). No tree is materialized: each LCP interval is represented by its bounds and depth, and
processing is vectorized across all intervals in a batch of texts.
"""

from __future__ import annotations

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from carelake.llm import arrays

_SUFFIXES_AT_ONCE = 1 << 18
_ROUNDS_PER_RANK_SNAPSHOT = 3


class ChildIntervals(NamedTuple):
    """Child LCP intervals, each with its parent and largest sibling. All bounds are half-open."""

    start: np.ndarray
    stop: np.ndarray
    depth: np.ndarray
    parent_start: np.ndarray
    parent_stop: np.ndarray
    largest_start: np.ndarray
    largest_stop: np.ndarray


def _find_previous_smaller(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each position.

    ``values[0]`` must be smaller than every queried value. The search ascends a hierarchy of block
    minima until a block contains a smaller value, then descends into that block. The minima take
    no more space in total than ``values``.
    """
    targets, minima = values[positions], [values]
    height = np.zeros(len(positions), np.int8)
    active = np.arange(len(positions))
    while len(
        active := active[
            minima[-1][(positions[active] >> len(minima) - 1) - 1] >= targets[active]
        ]
    ):
        height[active] += 1
        minima.append(np.minimum(minima[-1][:-1:2], minima[-1][1::2]))
    indices = (positions >> height) - 1
    for level in reversed(range(len(minima) - 1)):
        active = np.flatnonzero(height > level)
        indices[active] = 2 * indices[active] + (
            minima[level][2 * indices[active] + 1] < targets[active]
        )
    return indices


class SuffixArray:
    """Suffix array (``suffixes``) of a sequence, with its ``inverse`` and ``lcp`` array.

    The last symbol must be a unique sentinel. Construction uses prefix doubling and re-sorts only
    the suffixes that are still tied. Ranks are snapshotted every third round, so substrings of
    that round's prefix length can be compared in constant time.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.suffixes = np.argsort(symbols)
        self.inverse = np.empty(size, np.int32)
        self._ranks: dict[int, np.ndarray] = {}
        unresolved = np.arange(size)
        keys = symbols[self.suffixes]
        for round_idx in count():
            is_run_start = arrays.run_start_mask(keys)
            self.inverse[self.suffixes[unresolved]] = np.maximum.accumulate(
                unresolved * is_run_start
            )
            unresolved = unresolved[~(is_run_start & np.append(is_run_start[1:], True))]
            if not len(unresolved):
                break
            tied = self.suffixes[unresolved]
            prefix_len = 1 << round_idx
            if round_idx % _ROUNDS_PER_RANK_SNAPSHOT == 0:
                self._ranks[prefix_len] = self.inverse.copy()
            keys = self.inverse[tied] * np.int64(size) + self.inverse[tied + prefix_len]
            order = np.argsort(keys)
            self.suffixes[unresolved], keys = tied[order], keys[order]
        nonzero_idx = np.flatnonzero(~arrays.run_start_mask(symbols[self.suffixes]))
        self.lcp = np.zeros(size + 1, np.int32)
        self.lcp[nonzero_idx] = self.equal_from(
            self.suffixes[nonzero_idx - 1], self.suffixes[nonzero_idx]
        )

    def equal_from(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix at each pair of distinct positions."""
        pos, distance = left.copy(), right - left
        for prefix_len, ranks in reversed(self._ranks.items()):
            active = np.flatnonzero(ranks[pos] == ranks[pos + distance])
            while len(active):
                pos[active] = next_pos = pos[active] + prefix_len
                active = active[ranks[next_pos] == ranks[next_pos + distance[active]]]
        return pos - left

    def equal_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix before each pair ``left < right``."""
        pos, distance = left.copy(), right - left
        for prefix_len, ranks in reversed(self._ranks.items()):
            active = np.arange(len(pos))
            while len(active):
                prev_pos = pos[active] - prefix_len
                active = active[
                    (prev_pos >= 0)
                    & (ranks[prev_pos] == ranks[prev_pos + distance[active]])
                ]
                pos[active] -= prefix_len
        return left - pos

    def _cuts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the split points between siblings and their parent's bounds, sorted by parent."""
        last_idx = len(self.lcp) - 1
        splits = np.flatnonzero(self.lcp).astype(np.int32)
        parent_start = _find_previous_smaller(self.lcp, splits)
        parent_stop = last_idx - _find_previous_smaller(
            self.lcp[::-1], last_idx - splits
        )
        order = np.argsort(
            parent_start * np.int64(len(self.lcp)) + parent_stop, kind="stable"
        )
        return splits[order], parent_start[order], parent_stop[order]

    def smaller_children(self) -> ChildIntervals:
        """Return all children except the largest for every LCP interval of nonzero depth."""
        splits, parent_start, parent_stop = self._cuts()
        offsets = arrays.run_offsets(parent_start, parent_stop)
        run_starts = offsets[:-1]
        depth = self.lcp[splits[run_starts]]
        parent_start = parent_start[run_starts]
        parent_stop = parent_stop[run_starts]

        # An interval with k split points has k + 1 children.
        start = np.insert(splits, run_starts, parent_start)
        stop = np.insert(splits, offsets[1:], parent_stop)
        n_splits = np.diff(offsets)
        first_child = run_starts + np.arange(len(run_starts))
        max_size = np.maximum.reduceat(stop - start, first_child)
        largest_start = np.maximum.reduceat(
            start * (stop - start == max_size.repeat(n_splits + 1)), first_child
        )
        is_smaller = start != largest_start.repeat(n_splits + 1)
        parent_fields = (
            depth,
            parent_start,
            parent_stop,
            largest_start,
            largest_start + max_size,
        )
        return ChildIntervals(
            start[is_smaller],
            stop[is_smaller],
            *(field.repeat(n_splits) for field in parent_fields),
        )

    def branching_squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and period of each tandem repeat ``ww`` the next symbol does not extend.

        The suffixes starting at the two halves lie in different children of the LCP interval of
        ``w``. At least one of those is not the largest, so only suffixes in smaller children are
        tested. Each suffix belongs to O(log n) such children.
        """
        children = self.smaller_children()
        sizes = children.stop - children.start
        starts = [np.empty(0, np.int64)]
        periods = [np.empty(0, np.int64)]
        batch_offsets = arrays.run_offsets(
            arrays.lengths_to_offsets(sizes)[:-1] // _SUFFIXES_AT_ONCE
        )
        for low, high in pairwise(batch_offsets):
            pos = self.suffixes[
                arrays.concat_ranges(children.start[low:high], sizes[low:high])
            ]
            child = ChildIntervals(
                *(np.repeat(column[low:high], sizes[low:high]) for column in children)
            )
            next_rank = self.inverse[pos + child.depth]
            in_parent = (child.parent_start <= next_rank) & (
                next_rank < child.parent_stop
            )
            is_first_half = in_parent & (
                (next_rank < child.start) | (child.stop <= next_rank)
            )
            # Clamp negative positions to the sentinel suffix, which belongs to no interval.
            prev_rank = self.inverse[np.maximum(pos - child.depth, -1)]
            is_second_half = (child.largest_start <= prev_rank) & (
                prev_rank < child.largest_stop
            )
            starts += [pos[is_first_half], (pos - child.depth)[is_second_half]]
            periods += [child.depth[is_first_half], child.depth[is_second_half]]
        return np.concatenate(starts), np.concatenate(periods)

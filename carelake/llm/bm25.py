"""Threshold retrieval from a BM25 index using block-max WAND (Ding and Suel, 2011).

Each item has its own score threshold. Postings store their BM25 weight normalized by that
threshold, so a single threshold of 1 applies to all items. The queries in a batch advance in
lockstep, which vectorizes each step of the algorithm into a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from carelake.llm import arrays

K1, B = 1.2, 0.75
BLOCK_POSTINGS = 16

# Slightly below 1 so that rounding error does not drop items exactly at their threshold.
_THRESHOLD = 1 - 1e-6
_FILTER_BITS = 22


@dataclass(frozen=True)
class CollectionStats:
    """Collection size and the document frequencies (``holders``) of the sorted ``terms``."""

    n_items: int
    occurrences: int
    terms: np.ndarray
    holders: np.ndarray

    def weights(self, terms: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return each term occurrence's share of the BM25 weight of that term in its item."""
        term_ids = np.searchsorted(self.terms, terms)
        keys = items * len(self.terms) + term_ids
        _, posting_ids, tf = np.unique(keys, return_inverse=True, return_counts=True)
        doc_freq = self.holders[term_ids]
        lengths = np.bincount(items)[items]
        idf = np.log(1 + (self.n_items - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = lengths * self.n_items / self.occurrences
        return idf * (K1 + 1) / (tf[posting_ids] + K1 * (1 - B + B * relative_length))


class InvertedIndex:
    """Posting lists sorted by item, with the maximum impact of each list and each block.

    A posting's key is ``term_id * n_items + item``. All lists are stored in one sorted key array,
    so advancing any cursor takes a single binary search.
    """

    def __init__(
        self, terms: np.ndarray, items: np.ndarray, impacts: np.ndarray, n_items: int
    ):
        """Index occurrences of hashed terms in items, summing impacts per (term, item) pair."""
        self.n_items = n_items
        self.terms, term_ids = np.unique(terms, return_inverse=True)
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[self.terms >> (64 - _FILTER_BITS)] = True
        keys, impacts = arrays.sum_by_key(term_ids * n_items + items, impacts)
        list_offsets = arrays.run_offsets(keys // n_items)
        block_starts = np.flatnonzero(
            arrays.concat_ranges(0, np.diff(list_offsets)) % BLOCK_POSTINGS == 0
        )
        self._list_max = np.maximum.reduceat(impacts, list_offsets[:-1])
        self._block_max = np.append(np.maximum.reduceat(impacts, block_starts), 0)
        # A sentinel key after the last list keeps every search in bounds.
        self._keys = np.append(keys, len(self.terms) * n_items)
        self._impacts = np.append(impacts, 0)
        self._block_last = self._keys[
            np.append(block_starts[1:], [len(keys), len(keys) + 1]) - 1
        ]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes that are in the index, and their term IDs."""
        candidates = np.flatnonzero(
            self._may_hold[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        hits, term_ids = arrays.find_in_sorted(self.terms, hashes[candidates])
        return candidates[hits], term_ids

    def retrieve(self, queries: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return all (query, item) pairs whose total impact reaches 1, given query and term IDs."""
        end = self.n_items
        query, term = np.divmod(
            arrays.distinct(queries * len(self.terms) + terms), len(self.terms)
        )
        item = np.zeros(len(query), np.int64)
        results = [np.empty((0, 2), np.int64)]
        while True:
            # Advance each cursor to its next posting, then sort each query's cursors by item.
            item = (
                self._keys[np.searchsorted(self._keys, term * end + item)] - term * end
            )
            order = np.flatnonzero(item < end)
            if not len(order):
                return np.concatenate(results)
            order = order[np.argsort(query[order] * end + item[order])]
            query = query[order]
            term = term[order]
            item = item[order]
            offsets = arrays.run_offsets(query)
            starts = offsets[:-1]
            query_idx = arrays.segment_ids(np.diff(offsets))

            # The pivot is the first item where the cumulative upper bound reaches the threshold.
            upper_bound = np.cumsum(self._list_max[term])
            upper_bound -= np.append(0, upper_bound)[starts][query_idx]
            pivots = np.minimum.reduceat(
                np.where(upper_bound >= _THRESHOLD, item, end), starts
            )
            pivot = pivots[query_idx]

            # Tighten the bound using the maxima of the blocks that could contain the pivot.
            block = np.searchsorted(self._block_last, term * end + pivot)
            block_stop = self._block_last[block] - term * end + 1
            contributes = (item <= pivot) & (block_stop <= end)
            passes_bound = (
                np.add.reduceat(self._block_max[block] * contributes, starts)
                >= _THRESHOLD
            )

            # Score only the pivots that pass the block-max bound.
            scored = np.flatnonzero(contributes & passes_bound[query_idx])
            pivot_keys = term[scored] * end + pivot[scored]
            posting = np.searchsorted(self._keys, pivot_keys)
            impact = self._impacts[posting] * (self._keys[posting] == pivot_keys)
            hits = np.bincount(query_idx[scored], impact, len(starts)) >= _THRESHOLD
            results.append(np.column_stack([query[starts], pivots])[hits])

            # Otherwise skip ahead: no item can match until a block ends or another list contributes.
            skip_targets = np.where(item <= pivot, np.minimum(block_stop, end), item)
            next_item = np.where(
                passes_bound, pivots + 1, np.minimum.reduceat(skip_targets, starts)
            )
            item = np.maximum(item, next_item[query_idx])
            query = query[item < end]
            term = term[item < end]
            item = item[item < end]

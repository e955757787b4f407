"""Exact next-byte counts for each context.

The counts grow with the corpus, so they are stored in a Spark table. Each row has a 64-bit
``context``, its ``count``, and up to 256 ``followers``, each packed as ``byte_count * 256 + byte``.
Tasks keep the most frequent contexts in memory and fetch the rest through a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import arrays, frames
from carelake.sources.workspace import materialize

MAX_FREQUENT_FOLLOWERS = 2_000_000

_BIT_VALUES = 128 >> np.arange(8)


class InMemoryCounts:
    """An in-memory subset of the count table, deduplicated by context."""

    def __init__(self, rows: pa.Table):
        self._keys, first_idx = np.unique(rows["context"].to_numpy(), return_index=True)
        lists = rows["followers"].take(first_idx)
        sizes = pc.list_value_length(lists).to_numpy()
        followers = pc.list_flatten(lists).to_numpy()
        cells = arrays.segment_ids(sizes) << 8 | followers & 0xFF
        order = np.argsort(cells)
        self._bounds = arrays.lengths_to_offsets(sizes)
        self._cells = cells[order]
        self._running = arrays.lengths_to_offsets(followers[order] >> 8)

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the context keys missing from this subset."""
        is_missing = np.ones(keys.size, bool)
        is_missing[arrays.find_in_sorted(self._keys, keys.ravel())[0]] = False
        return is_missing.reshape(keys.shape)

    def fill(
        self, counts: np.ndarray, keys: np.ndarray, next_bytes: np.ndarray
    ) -> None:
        """Write into ``counts`` how often a 0 and a 1 followed each known context and bit prefix.

        ``keys`` is indexed by (byte, predictor) and ``counts`` by (byte, bit, predictor, outcome).
        """
        hits, context_idx = arrays.find_in_sorted(self._keys, keys.ravel())
        byte_idx, predictor_idx = np.divmod(hits, keys.shape[1])
        cells, inverse = np.unique(
            context_idx << 8 | next_bytes[byte_idx], return_inverse=True
        )
        # Followers with the same bit prefix form a contiguous range, which the next bit splits in two.
        split_points = np.searchsorted(
            self._cells, cells[:, None] & -_BIT_VALUES | _BIT_VALUES
        )
        low, high = (
            self._running[self._bounds[(cells >> 8) + offset]] for offset in (0, 1)
        )
        bit_counts = np.empty((len(cells), len(_BIT_VALUES), 2), np.int64)
        for bit, middle in enumerate(self._running[split_points].T):
            bit_counts[:, bit, 0], bit_counts[:, bit, 1] = middle - low, high - middle
            is_set = cells & _BIT_VALUES[bit] != 0
            low = np.where(is_set, middle, low)
            high = np.where(is_set, high, middle)
        counts[byte_idx, :, predictor_idx] = bit_counts[inverse]


def build_count_table(byte_counts: DataFrame) -> DataFrame:
    """Aggregate rows of ``context``, ``byte`` and ``count`` into the count table."""
    by_byte = byte_counts.groupBy("context", "byte").agg(F.sum("count").alias("count"))
    followers = F.collect_list(F.col("count") * 256 + F.col("byte")).alias("followers")
    return materialize(
        by_byte.groupBy("context").agg(followers, F.sum("count").alias("count"))
    )


def split(
    table: DataFrame, frequent_followers: int
) -> tuple[InMemoryCounts, DataFrame | None]:
    """Split the table into in-memory frequent contexts and a DataFrame of rare ones (or None).

    The frequent contexts have at most ``frequent_followers`` followers in total.
    """
    # Safe to collect: N context occurrences yield fewer than sqrt(2N) distinct counts.
    histogram = (
        table.groupBy("count").agg(F.sum(F.size("followers")).alias("size")).toArrow()
    )
    counts, sizes = frames.numbers(
        histogram.sort_by([("count", "descending")]), "count", "size"
    )
    max_rare_count = int(counts[np.cumsum(sizes) > frequent_followers].max(initial=0))
    is_rare = F.col("count") <= max_rare_count
    frequent = InMemoryCounts(table.where(~is_rare).drop("count").toArrow())
    return frequent, table.where(is_rare).drop("count") if max_rare_count else None

"""Hash-based clustering, so that key lookups scan only a small part of a table.

Each key is hashed to one of a fixed number of slots (hash buckets). Rows are stored sorted by slot,
and readers filter on the slots they need, so predicate pushdown skips files, row groups and pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SLOTS = 4096
SLOT_COLUMN = "key_slot"
MOST_KEYS_NAMED = 1000


def _hash_to_slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(NUM_SLOTS)).cast("int")


def with_slot(rows: DataFrame, key: str) -> DataFrame:
    """Add the slot column, computed by hashing ``key``."""
    return rows.withColumn(SLOT_COLUMN, _hash_to_slot(key))


def cluster_by_slot(rows: DataFrame, key: str, *spread_by: str) -> DataFrame:
    """Range-partition and sort by slot and key. ``spread_by`` lets a skewed key span many files."""
    sort_columns = (SLOT_COLUMN, key, *spread_by)
    return (
        with_slot(rows, key)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )


def build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that lets a scan of key-sorted data skip pages with no requested key.

    Returns an IN filter for up to ``MOST_KEYS_NAMED`` keys. Beyond that, the predicate is always
    true, so the caller must still join on the keys.
    """
    key_values = [row[0] for row in keys_df.select(key).take(MOST_KEYS_NAMED + 1)]
    return (
        F.col(key).isin(key_values)
        if len(key_values) <= MOST_KEYS_NAMED
        else F.lit(True)
    )


def filter_by_keys(stored: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``keys_df``, keeping the slot column. Reads ``keys_df`` twice."""
    slot_ids = keys_df.agg(F.collect_set(_hash_to_slot(key))).first()[0]
    if len(slot_ids) < NUM_SLOTS / 2:
        # A SQL string passes thousands of literals in one JVM call instead of one call per value.
        stored = stored.where(
            f"{SLOT_COLUMN} IN ({', '.join(map(str, slot_ids or [-1]))})"
        )
    return stored.join(keys_df.select(key).distinct(), key, "left_semi")


def lookup_by_keys(stored: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``keys_df``, dropping the slot column."""
    return filter_by_keys(stored, keys_df, key).drop(SLOT_COLUMN)

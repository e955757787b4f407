"""Count private shingles: those that occur in only one document.

A private shingle is in the document's union with every other document and in no intersection. The
counts therefore bound each document's Jaccard similarity to all others, in linear time. The bound
only requires that counts are never overestimated, so shingles can be shuffled as short fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm import arrays, frames, sketches

_SHINGLES_PER_SHARD = 1_000_000


def _group_by_shard(
    shard: np.ndarray, **columns: np.ndarray | pa.Array
) -> frames.Columns:
    """Return one row per run of equal shard ids, with each column's values collected into a list."""
    offsets = arrays.run_offsets(shard)
    list_columns = {
        name: pa.LargeListArray.from_arrays(offsets, columns[name]) for name in columns
    }
    return {"shard": shard[offsets[:-1]], **list_columns}


def _shard_shingles(
    batches: frames.Batches, width: int, shards: int, stride: int
) -> Iterator[frames.Columns]:
    """Shard each batch's distinct shingles by hash, each with its document id, or null if shared."""
    known_shared = np.empty(0, np.uint64)
    for batch in batches:
        shingle_sets = sketches.shingle_sets(batch["text"], width)
        shingles = np.concatenate(shingle_sets)
        doc_idx = arrays.segment_ids([len(s) for s in shingle_sets])
        order = np.flatnonzero(shingles % stride == 0)
        order = order[np.argsort(shingles[order])]
        offsets = arrays.run_offsets(shingles[order])
        shingles = shingles[order[offsets[:-1]]]
        doc_idx = doc_idx[order[offsets[:-1]]]

        # Skip shingles that the previous batch already marked as shared, so a very common shingle
        # is emitted only once per task.
        is_new = np.ones(len(shingles), bool)
        is_new[arrays.find_in_sorted(shingles, known_shared)[1]] = False
        is_shared = (np.diff(offsets) > 1) | ~is_new
        known_shared, doc_idx[is_shared] = shingles[is_shared], len(batch)
        shingles = shingles[is_new]
        doc_idx = doc_idx[is_new]

        shard = ((shingles >> 32) * shards >> 32).view(np.int64)
        order = np.argsort(shard * (len(batch) + 1) + doc_idx)
        owner_ids = batch["doc_id"].take(
            pa.array(doc_idx[order], mask=doc_idx[order] == len(batch))
        )
        yield _group_by_shard(
            shard, marks=shingles[order].astype(np.int32), holders=owner_ids
        )


def _count_private_shingles(batch: pa.RecordBatch, shards: int) -> frames.Columns:
    """Count each document's private fingerprints in a batch of shards, and reshard by ``doc_id`` hash."""
    shard = np.repeat(
        batch["shard"].to_numpy(), batch["marks"].value_lengths().to_numpy()
    )
    fingerprints = (shard << 32) + batch["marks"].flatten().to_numpy()
    order = np.argsort(fingerprints)
    offsets = arrays.run_offsets(fingerprints[order])
    singleton_idx = order[offsets[:-1][np.diff(offsets) == 1]]
    owner_ids = batch["holders"].flatten().take(singleton_idx).drop_null()
    doc_ids, counts = np.unique(owner_ids.to_numpy(), return_counts=True)

    shard = arrays.mix64(doc_ids.view(np.uint64)) % shards
    order = np.argsort(shard, kind="stable")
    return _group_by_shard(shard[order], doc_ids=doc_ids[order], counts=counts[order])


def _sum_private_counts(batch: pa.RecordBatch) -> frames.Columns:
    flattened = (batch[name].flatten().to_numpy() for name in ("doc_ids", "counts"))
    return dict(zip(("doc_id", "private"), arrays.sum_by_key(*flattened)))


def count_lower_bounds(
    docs: DataFrame, width: int, total_shingles: int, stride: int = 1
) -> DataFrame:
    """Return a lower bound on the ``private`` shingle count per ``doc_id``; a missing row means zero.

    ``total_shingles`` is the approximate shingle count across all documents. Only shingles whose
    hash is divisible by ``stride`` are examined, so a larger stride is cheaper but weakens the bound.
    """
    shards = total_shingles // (stride * _SHINGLES_PER_SHARD) + 1
    shard_fn = partial(_shard_shingles, width=width, shards=shards, stride=stride)
    schema = "shard long, marks array<int>, holders array<long>"
    sharded = frames.map_partitions(docs.select("doc_id", "text"), shard_fn, schema)
    schema = "shard long, doc_ids array<long>, counts array<int>"
    counts = frames.map_groups(
        sharded, "shard", partial(_count_private_shingles, shards=shards), schema
    )
    return frames.map_groups(
        counts, "shard", _sum_private_counts, "doc_id long, private long"
    )


def can_reach_similarity(
    percent: int, min_other_size: Column | str | None = None
) -> Column:
    """Return whether ``n_shingles`` and ``private`` allow ``percent`` similarity to any other set.

    Passing ``min_other_size``, the smallest possible size of the other set, tightens the bound.
    """
    n_private = F.zeroifnull("private")
    n_shared = F.col("n_shingles") - n_private
    other_size = (
        n_shared if min_other_size is None else F.greatest(n_shared, min_other_size)
    )
    return 100 * n_shared >= percent * (n_private + other_size)

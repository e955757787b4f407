"""Near-duplicate detection with MinHash LSH, odd sketches and exact verification.

1. Documents with identical shingle sets are collapsed to the first one, their representative.
2. Representatives in the same LSH bucket are compared by their odd sketches. Pairs that pass are
   connected into candidate *groups*. A bucket too large for one task is added to a group unfiltered.
3. Groups are split into blocks of bounded size. If a group has several blocks, odd sketches are
   compared block by block, so every pair must pass the sketch filter regardless of bucket size.
4. Candidate pairs are verified on the full shingle sets. A text is shuffled only to tasks where one
   of its pairs passed the filter.

Tasks return only a spanning forest of their matches, so no step materializes all pairs of a group.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import arrays, equal_sets, frames, private_shingles, sketches
from carelake.llm.block_join import BLOCK_DOCS, BlockJoin
from carelake.llm.components import EDGE_SCHEMA, connected_components, spanning_forest
from carelake.llm.equal_sets import IDENTITY_COLUMNS
from carelake.llm.sketches import SimilarityConfig
from carelake.operators.joins import lookup
from carelake.session import union_by_name
from carelake.sources.workspace import materialize


def _compare_sketches(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> frames.Columns:
    """Connect documents in each bucket whose estimated Jaccard similarity is at least the floor."""
    band, doc_ids = frames.numbers(batch, "band", "doc_id")
    bitmaps = arrays.binary_to_matrix(batch["sketch"], np.uint64)
    offsets = arrays.run_offsets(band)
    rows = np.arange(len(band))
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    pairs = []
    for distance in range(1, np.diff(offsets).max() + 1):
        rows = rows[rows + distance < bucket_ends[rows]]
        estimate = sketches.estimate_jaccard(
            bitmaps[rows], bitmaps[rows + distance], similarity
        )
        matched_rows = rows[estimate >= similarity.floor]
        pairs.append((matched_rows, matched_rows + distance))
    return spanning_forest(doc_ids, pairs)


def _find_candidate_groups(
    representatives: DataFrame, similarity: SimilarityConfig, block_docs: int
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for each candidate document. Matches never cross groups."""
    doc_bands = representatives.select("doc_id", F.explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("root")
    )
    members = materialize(lookup(doc_bands, buckets.where("size > 1"), "band", "inner"))
    small_buckets = members.where(F.col("size") <= block_docs).select("band", "doc_id")
    small_buckets = small_buckets.join(
        representatives.select("doc_id", "sketch"), "doc_id"
    )
    compare_fn = partial(_compare_sketches, similarity=similarity)
    sketch_edges = frames.map_groups(small_buckets, "band", compare_fn, EDGE_SCHEMA)
    large_bucket_edges = members.where(F.col("size") > block_docs).select(
        "doc_id", "root"
    )
    components = connected_components(sketch_edges.union(large_bucket_edges))
    return components.union(components.select("root", "root").distinct()).toDF(
        "doc_id", "group"
    )


def _filter_linkable(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Drop members that have too many private shingles to reach the similarity threshold.

    This prunes, in linear time, documents that only share a common passage and copies that have
    diverged too much.
    """
    total_shingles = members.agg(F.sum("n_shingles")).first()[0]
    private_counts = private_shingles.count_lower_bounds(
        members, similarity.shingle_words, total_shingles
    )
    candidates = members.select("doc_id", "group", "n_shingles").join(
        private_counts, "doc_id", "left"
    )
    candidates = materialize(
        candidates.where(private_shingles.can_reach_similarity(similarity.percent))
    )
    min_sizes = candidates.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    with_min_size = lookup(candidates, min_sizes, "group", "inner")
    return with_min_size.where(
        private_shingles.can_reach_similarity(similarity.percent, "smallest")
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Cluster documents that are connected, directly or transitively, by similar shingle sets.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in
    its cluster), ``kept`` (whether that id is its own) and ``text_hash``. ``block_docs`` limits the
    work per task and does not affect the result.

    A text that is null or has no words matches nothing. Rows that share an id count as one
    document, the one with the lowest ``text_hash``. A row with a null id matches nothing and is
    kept, with a null component. Other columns are ignored.
    """
    keyed_docs = equal_sets.with_identity(docs)
    sketch_fn = partial(sketches.sketch, similarity=similarity)
    sketched = frames.with_computed_columns(
        keyed_docs, sketch_fn, sketches.SKETCH_SCHEMA, "text"
    )
    sketched = materialize(sketched.drop("text"))
    classes = equal_sets.build_equivalence_classes(sketched)
    representatives = sketched.join(
        classes.where("doc_id = node"), IDENTITY_COLUMNS, "left_semi"
    )

    pair_filter = partial(sketches.close_pairs, similarity=similarity)
    block_join = BlockJoin(
        similarity.percent, similarity.shingle_words, block_docs, pair_filter
    )
    candidates = representatives.join(
        _find_candidate_groups(representatives, similarity, block_docs), "doc_id"
    )
    candidates = candidates.select(
        *IDENTITY_COLUMNS, "group", "n_shingles", "sketch"
    ).distinct()
    candidates = equal_sets.join_texts(
        materialize(block_join.with_blocks(candidates)), docs
    )
    candidates = materialize(candidates, compression="zstd")

    roots = block_join.components(
        candidates, partial(_filter_linkable, similarity=similarity)
    )
    is_kept = F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept")
    clustered = equal_sets.assign_components(sketched, classes, roots)
    return clustered.select(
        "doc_id", "n_shingles", "component_id", is_kept, "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns, for each document that :func:`find_near_duplicates` keeps."""
    hash_col = frames.unique_column_name(docs, "text_hash")
    kept_keys = find_near_duplicates(docs, similarity).where("kept")
    kept_keys = kept_keys.select("doc_id", F.col("text_hash").alias(hash_col))
    deduplicated = docs.withColumn(hash_col, F.xxhash64("text")).join(
        kept_keys, kept_keys.columns, "left_semi"
    )
    deduplicated = deduplicated.dropDuplicates(kept_keys.columns).drop(hash_col)
    return union_by_name([docs.where(F.col("doc_id").isNull()), deduplicated])

"""An exact self-join on the Jaccard distance of word shingles, by recursive Voronoi partitioning.

This follows the metric-space joins of Jacox and Samet (2008) and Das Sarma, He and Chaudhuri
(2014). Each document is assigned to the *region* of its nearest pivot. If two documents are within
the join radius, then by the triangle inequality their distances to any pivot differ by at most that
radius. Each document is therefore also replicated to the *window* of every pivot that is at most
one radius farther away than its nearest pivot. Every matching pair is then co-located in the region
of whichever document is closer to its own pivot.

Sampling a few pivots does not work for text, because nearly all documents are at distance 1 from
all of them. Instead, documents are ranked in random order, each shingle is assigned to the first
document that contains it, and the shingles assigned to one document form a pivot. The distance to
a pivot is the Jaccard distance to its nearest subset: the fraction of the document's shingles that
are not in the pivot. Pivots are disjoint, so one pass over the shingles gives the distance from
every document to every pivot. Pivots that do not overlap a document are all at distance 1 and are
treated as a single *outer* pivot.

A region that is too large for one task is partitioned recursively with new pivots. A region that
cannot be split further contains mutually similar documents and is compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm import (
    arrays,
    block_join,
    equal_sets,
    frames,
    private_shingles,
    sketches,
)
from carelake.llm.block_join import BLOCK_DOCS, BlockJoin
from carelake.llm.equal_sets import IDENTITY_COLUMNS
from carelake.operators.joins import lookup
from carelake.session import union_by_name
from carelake.sources.workspace import materialize

THRESHOLD_PERCENT = 80
SHINGLE_WORDS = 5

# A region is split again only if its load is at most this fraction of its parent's load.
_MIN_PROGRESS_RATIO = 0.9
_EPSILON = 1e-9


def compute_pivot_overlaps(members: DataFrame, depth: int, width: int) -> DataFrame:
    """Choose pivots within each ``region`` and count the shingles they share with each member.

    Returns the ``parent`` region, ``doc_id``, ``pivot``, the number of shared shingles (``held``),
    and how many of those occur in no other member of the region (``private``).
    """

    def extract_shingles(texts: pa.Array) -> frames.Columns:
        sets = sketches.shingle_sets(texts, width)
        offsets = arrays.lengths_to_offsets([len(shingles) for shingles in sets])
        values = np.concatenate(sets)
        return {
            "shingles": pa.LargeListArray.from_arrays(offsets, values.view(np.int64))
        }

    shingled = frames.with_computed_columns(
        members, extract_shingles, "shingles array<long>", "text"
    )
    exploded = shingled.select(
        "region", "doc_id", F.explode("shingles").alias("shingle")
    )
    exploded = exploded.withColumn("shingle", F.xxhash64("region", "shingle"))
    doc_rank = F.xxhash64("region", "doc_id", F.lit(depth))
    shingle_pivots = exploded.groupBy("shingle").agg(
        F.min(doc_rank).alias("claim"), F.count("*").alias("docs")
    )
    assigned = lookup(
        exploded, shingle_pivots.where("docs > 1").drop("docs"), "shingle"
    )
    return assigned.groupBy(
        F.col("region").alias("parent"),
        "doc_id",
        F.coalesce("claim", doc_rank).alias("pivot"),
    ).agg(
        F.count("*").alias("held"), F.count_if(F.col("claim").isNull()).alias("private")
    )


def assign_voronoi_regions(overlaps: DataFrame, percent: int) -> DataFrame:
    """Assign each member of a ``parent`` to its nearest pivot's ``region`` and to nearby windows.

    A replica is pruned if it is more than one radius farther from the pivot than all the region's
    primary (``at_home``) members. A member is also pruned if its private shingles put it more than
    one radius away from every other document in the region.
    """
    doc_window = Window.partitionBy("parent", "doc_id")
    aggregates = {
        "n_shingles": F.sum("held"),
        "private": F.sum("private"),
        "most": F.max("held"),
    }
    members = overlaps.withColumns(
        {name: agg.over(doc_window) for name, agg in aggregates.items()}
    )
    members = members.withColumn(
        "is_first", F.col("pivot") == F.min("pivot").over(doc_window)
    )
    members = members.where(private_shingles.can_reach_similarity(percent))

    scaled_radius = (100 - percent) * F.col("n_shingles")
    is_outer = 100 * F.col("most") <= scaled_radius
    inner = members.where(
        100 * (F.col("most") - F.col("held")) <= scaled_radius
    ).withColumns(
        {
            "region": F.col("pivot"),
            "distance": 1 - F.col("held") / F.col("n_shingles"),
            "at_home": (F.col("held") == F.col("most")) & ~is_outer,
        }
    )
    outer = members.where(is_outer & F.col("is_first")).withColumns(
        {"region": F.xxhash64("parent"), "distance": F.lit(1.0), "at_home": F.lit(True)}
    )
    output_cols = ("parent", "region", "doc_id", "n_shingles", "at_home")
    assignments = materialize(
        inner.union(outer).select(*output_cols, "private", "distance")
    )
    extents = assignments.groupBy("region").agg(
        F.max(F.when(F.col("at_home"), F.col("distance"))).alias("extent"),
        F.min("n_shingles").alias("smallest"),
    )
    in_range = F.col("distance") <= F.col("extent") + (100 - percent) / 100 + _EPSILON
    assignments = lookup(assignments, extents, "region", "inner")
    return assignments.where(
        in_range & private_shingles.can_reach_similarity(percent, "smallest")
    ).select(*output_cols)


def _plan_region_splits(
    assignments: DataFrame, parents: DataFrame, block_docs: int
) -> DataFrame:
    """Return the ``load``, ``group`` and ``split`` flag of each region with two or more documents.

    If window replication adds more pairs than partitioning saves, the parent remains one group.
    """
    regions = assignments.groupBy("parent", "region")
    regions = regions.agg(block_join.load().alias("load"), F.count("*").alias("docs"))
    regions = regions.where("docs > 1")
    pair_counts = regions.groupBy("parent").agg(F.sum(F.pow("load", 2)).alias("pairs"))
    reduces_pairs = F.col("pairs") <= F.pow("parent_load", 2)
    reduces_load = F.col("load") <= _MIN_PROGRESS_RATIO * F.col("parent_load")
    return lookup(
        regions, pair_counts.join(parents, "parent"), "parent", "inner"
    ).select(
        "region",
        "load",
        F.when(reduces_pairs, F.col("region"))
        .otherwise(F.col("parent"))
        .alias("group"),
        (reduces_pairs & reduces_load & (F.col("load") > block_docs)).alias("split"),
    )


def partition(texts: DataFrame, join: BlockJoin) -> Iterator[DataFrame]:
    """Yield the members of the leaf regions at each depth, labelled with their ``group``.

    Every matching pair shares at least one group. A region must shrink by a fixed ratio before it
    is split again, so the depth is logarithmic.
    """
    members = texts.withColumn("region", F.lit(0).cast("long"))
    parents = texts.sparkSession.range(1).select("id", F.lit(math.inf))
    for depth in count():
        overlaps = materialize(
            compute_pivot_overlaps(members, depth, join.shingle_words)
        )
        assignments = materialize(assign_voronoi_regions(overlaps, join.percent))
        plan = materialize(
            _plan_region_splits(
                assignments, parents.toDF("parent", "parent_load"), join.block_docs
            )
        )
        planned_members = lookup(assignments, plan, "region", "inner")
        yield planned_members.where(~F.col("split")).select(
            "group", "doc_id", "n_shingles"
        ).distinct()
        parents = plan.where("split").select("region", "load")
        if parents.isEmpty():
            return
        members = (
            planned_members.where("split")
            .select("region", "doc_id")
            .join(texts, "doc_id")
        )
        members = materialize(members, compression="zstd")


@dataclass(frozen=True, eq=False)
class SimilarityJoin:
    """Find all pairs in ``docs`` whose shingle sets have at least ``percent`` Jaccard similarity.

    Shingles are the distinct n-grams of ``shingle_words`` words after ASCII lowercasing. A shorter
    text is a single shingle. The result is exact and the threshold is inclusive.
    ``block_docs`` bounds the work per task and does not affect the result.

    Null texts and texts without words match nothing. Rows with the same id are deduplicated to
    the one with the lowest text hash. A row with a null id matches nothing and has a null class
    and component. Other columns are ignored.
    """

    docs: DataFrame
    percent: int = THRESHOLD_PERCENT
    shingle_words: int = SHINGLE_WORDS
    block_docs: int = BLOCK_DOCS

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent")

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to its ``class_id``: the lowest id with the same shingle set.

        A document with an empty set forms its own class.
        """
        return self._classes.select(
            "doc_id", F.coalesce("node", "doc_id").alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return matching class pairs as ``class_id`` (the lower), ``other_id`` and ``similarity``.

        Exact duplicates are never expanded, but a large near-duplicate cluster still produces many
        pairs. :meth:`link_counts` and :meth:`components` avoid materializing them.
        """
        return self._join.pairs(self._members).withColumnRenamed("doc_id", "class_id")

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id``, its ``class_id`` and ``n_links`` (matches, including duplicates)."""
        membership = self.membership()
        class_sizes = materialize(
            membership.groupBy("class_id").agg(F.count("*").alias("docs"))
        )
        degrees = self._join.degrees(
            self._members.join(class_sizes.toDF("doc_id", "weight"), "doc_id")
        )
        counts_by_class = class_sizes.union(degrees).groupBy("class_id")
        return lookup(
            membership,
            counts_by_class.agg((F.sum("docs") - 1).alias("n_links")),
            "class_id",
        )

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles``, ``component_id`` and ``class_id``.

        ``component_id`` is the lowest id in the document's connected component, including its own.
        """
        roots = self._join.components(self._members)
        doc_components = equal_sets.assign_components(
            self._digested, self._classes, roots
        )
        class_id = F.coalesce("node", "doc_id").alias("class_id")
        return doc_components.select("doc_id", "n_shingles", "component_id", class_id)

    @cached_property
    def _join(self) -> BlockJoin:
        return BlockJoin(self.percent, self.shingle_words, self.block_docs)

    @cached_property
    def _digested(self) -> DataFrame:
        width = self.shingle_words

        def digest(texts: pa.Array) -> frames.Columns:
            return equal_sets.compute_digests(sketches.shingle_sets(texts, width))

        rows = equal_sets.with_identity(self.docs)
        digested = frames.with_computed_columns(
            rows, digest, equal_sets.DIGEST_SCHEMA, "text"
        )
        return materialize(digested.drop("text"))

    @cached_property
    def _classes(self) -> DataFrame:
        return equal_sets.build_equivalence_classes(self._digested)

    def _points(self) -> DataFrame:
        """Return one representative text per class, pruning classes that provably have no match.

        Most documents can be pruned, and checking half of their shingles is enough to do so.
        """
        rows = equal_sets.with_identity(self.docs)
        total_shingles = self._digested.agg(F.sum("n_shingles")).first()[0] or 0
        private_counts = private_shingles.count_lower_bounds(
            rows, self.shingle_words, total_shingles, stride=2
        )
        representatives = self._classes.where("doc_id = node").join(
            private_counts, "doc_id", "left"
        )
        candidates = representatives.where(
            F.col("ambiguous") | private_shingles.can_reach_similarity(self.percent)
        )
        texts = equal_sets.join_texts(
            materialize(candidates.select(*IDENTITY_COLUMNS)), self.docs
        )
        return materialize(texts, compression="zstd")

    @cached_property
    def _members(self) -> DataFrame:
        texts = self._points()
        members = self._join.with_blocks(
            materialize(union_by_name(partition(texts, self._join)))
        )
        return materialize(members.join(texts, "doc_id"), compression="zstd")

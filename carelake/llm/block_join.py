"""Exact similarity join on full shingle sets within candidate groups of any size.

Each group is split into blocks of bounded size, and a task compares the texts of one or two blocks
(a *tile*). For multi-block groups, texts are not replicated to every tile. Compact bitmaps are
shuffled first as a prefilter, and a text is only sent to the tiles where it may have a match.

Each shingle flips one bit of the bitmap. Shared shingles cancel in the XOR of two bitmaps, so its
population count is a lower bound on the size of the sets' symmetric difference.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm import arrays, frames, sketches
from carelake.llm.components import EDGE_SCHEMA, connected_components, spanning_forest
from carelake.operators.joins import lookup
from carelake.sources.workspace import materialize

BLOCK_DOCS = 512

# For block sizing, a document counts once per this many shingles, rounded up.
_SHINGLES_PER_DOC = 1024
_BITMAP_BITS = 1024
# Bitmaps are small, so they are compared in panels of several blocks to reduce replication.
_BLOCKS_PER_PANEL = 4
_COLUMNS_PER_CHUNK = 4096

# Takes two blocks of members and returns a boolean mask of the candidate pairs to compare.
CandidateFilter = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


def load() -> Column:
    """Aggregate: count the members, weighting long documents by their shingle count."""
    return F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOC))


def _block_id(n_blocks_col: str, salt: Column | int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), n_blocks_col)


def _panel_id(block: Column) -> Column:
    return F.floor(block / _BLOCKS_PER_PANEL)


def _replicate_to_panels(
    members: DataFrame, first_block: Column, last_block: Column
) -> DataFrame:
    """Replicate each member once per panel in the block range it must be compared against.

    Requires a ``block`` column. Adds the ``partner`` panel and a panel-pair key, ``meeting``.
    """
    panel = _panel_id(F.col("block"))
    partner = F.col("partner")
    replicated = members.withColumn(
        "partner", F.explode(F.sequence(_panel_id(first_block), _panel_id(last_block)))
    )
    pair_key = F.xxhash64("group", F.least(panel, partner), F.greatest(panel, partner))
    return replicated.withColumn("meeting", pair_key)


def _iter_block_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """For each panel pair, yield the block pairs whose second block is in the partner panel."""
    batch = batch.sort_by([("meeting", "ascending"), ("block", "ascending")])
    pair_key, block, partner = frames.numbers(batch, "meeting", "block", "partner")
    for start, stop in pairwise(arrays.run_offsets(pair_key)):
        block_ranges = pairwise(start + arrays.run_offsets(block[start:stop]))
        for (low, low_stop), (high, high_stop) in combinations_with_replacement(
            block_ranges, 2
        ):
            if partner[low] == block[high] // _BLOCKS_PER_PANEL:
                yield batch[low:low_stop], batch[high:high_stop]


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by matrix multiplication. The diagonal is not valid."""
    shingles = np.concatenate(sets)
    set_ids = arrays.segment_ids([len(s) for s in sets])
    order = np.argsort(shingles)
    doc_freq = np.diff(arrays.run_offsets(shingles[order]))
    row = set_ids[order][np.repeat(doc_freq > 1, doc_freq)]
    chunk, column = np.divmod(
        arrays.segment_ids(doc_freq[doc_freq > 1]), _COLUMNS_PER_CHUNK
    )
    overlaps = np.zeros((len(sets), len(sets)))
    for start, stop in pairwise(arrays.run_offsets(chunk)):
        incidence = np.zeros((len(sets), column[stop - 1] + 1), np.float32)
        incidence[row[start:stop], column[start:stop]] = 1
        overlaps += incidence @ incidence.T
    return overlaps


@dataclass(frozen=True)
class BlockJoin:
    """Self-join that matches members of a group with Jaccard similarity of at least ``percent``.

    Members need ``group``, ``doc_id``, ``n_shingles``, ``text`` and ``blocks`` (the group's block
    count) columns. A document may belong to several groups. ``sieve`` is an optional candidate
    filter that also receives any extra member columns.
    """

    percent: int
    shingle_words: int
    block_docs: int = BLOCK_DOCS
    sieve: CandidateFilter | None = None

    def with_blocks(self, members: DataFrame) -> DataFrame:
        """Add a ``blocks`` column with the number of blocks to split each member's group into."""
        block_counts = members.groupBy("group").agg(
            F.ceil(load() / self.block_docs).alias("blocks")
        )
        return lookup(members, block_counts, "group", "inner")

    def pairs(self, members: DataFrame) -> DataFrame:
        """Return each matching pair once, as ``doc_id`` < ``other_id`` with its ``similarity``."""
        schema = "doc_id long, other_id long, similarity double"
        return frames.map_groups(self._all_tiles(members), "tile", self._links, schema)

    def degrees(self, members: DataFrame) -> DataFrame:
        """Return the total neighbor ``weight`` for each ``doc_id`` that has a match.

        Weights are pre-aggregated per member within each tile, so edges are never shuffled.
        """
        tiles = self._all_tiles(members, "weight")
        partial_sums = frames.map_groups(
            tiles, "tile", self._weigh, "doc_id long, weight long"
        )
        return partial_sums.groupBy("doc_id").agg(F.sum("weight").alias("weight"))

    def components(
        self,
        members: DataFrame,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Find connected components of the similarity graph without materializing all its edges.

        Multi-block groups are first matched within blocks. This merges a large duplicate cluster
        early, so it need not be compared with itself across blocks. ``prefilter`` can narrow the
        members of such groups to the IDs that may have a match.
        """
        multi_block = members.where("blocks > 1")
        tiles = self._whole_groups(members)
        if multi_block.isEmpty():
            return connected_components(self._spanning(tiles))
        bitmaps = self._with_bitmaps(multi_block)
        if prefilter is not None:
            bitmaps = bitmaps.join(prefilter(multi_block), "doc_id", "left_semi")
        bitmaps = materialize(bitmaps)

        # A second partitioning with a different salt connects components across blocks.
        intra_block = (
            bitmaps.withColumn("cut", F.explode(F.lit([0, 1])))
            .withColumns(
                {"block": _block_id("blocks", F.col("cut")), "root": F.col("doc_id")}
            )
            .withColumn("partner", _panel_id(F.col("block")))
            .withColumn("meeting", F.xxhash64("group", "cut", "block"))
        )
        labels = connected_components(
            self._spanning(tiles.union(self._promising(intra_block, multi_block)))
        )
        new_edges = self._spanning(
            self._promising(self._still_apart(bitmaps, labels), multi_block)
        )
        return connected_components(labels.union(new_edges))

    def _still_apart(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """Assign members to panel pairs, skipping pairs within each group's largest component."""
        members = members.join(labels.toDF("doc_id", "root"), "doc_id", "left")
        members = materialize(members.withColumn("root", F.coalesce("root", "doc_id")))
        component_sizes = members.groupBy("group", "root").agg(load().alias("load"))
        layout = component_sizes.groupBy("group").agg(
            F.max(F.struct("load", "root"))["root"].alias("main"),
            F.ceil(F.max("load") / self.block_docs).alias("main_blocks"),
            F.ceil((F.sum("load") - F.max("load")) / self.block_docs).alias(
                "other_blocks"
            ),
        )
        # Blocks of the largest component get negative IDs.
        in_main = F.col("root") == F.col("main")
        block = F.when(in_main, -1 - _block_id("main_blocks")).otherwise(
            _block_id("other_blocks")
        )
        with_layout = lookup(
            members, layout.where("other_blocks > 0"), "group", "inner"
        )
        first_block = F.when(in_main, 0).otherwise(-F.col("main_blocks"))
        return _replicate_to_panels(
            with_layout.withColumn("block", block),
            first_block,
            F.col("other_blocks") - 1,
        )

    def _all_tiles(self, members: DataFrame, *extra_cols: str) -> DataFrame:
        """Build tiles that cover every matching pair, with keys to deduplicate pairs across tiles.

        ``elsewhere`` lists the keys that take precedence over this tile: the member's groups with
        lower IDs and, in a two-block tile, its own block. Two members that share a key are
        already compared there.
        """
        window = Window.partitionBy("doc_id").orderBy("group")
        prior_groups = F.collect_list("group").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        block_cols = {"block": _block_id("blocks"), "root": F.col("doc_id")}
        bitmaps = self._with_bitmaps(members.where("blocks > 1")).withColumns(
            block_cols
        )
        panel_pairs = _replicate_to_panels(bitmaps, F.lit(0), F.col("blocks") - 1)

        members = materialize(
            members.withColumn("elsewhere", prior_groups), compression="zstd"
        )
        with_block = F.array_append(
            "elsewhere", F.xxhash64("group", _block_id("blocks"))
        )
        dedup_keys = F.when(F.col("low") != F.col("high"), with_block).otherwise(
            F.col("elsewhere")
        )
        multi_block_tiles = self._promising(
            panel_pairs, members, dedup_keys.alias("elsewhere"), *extra_cols
        )
        return self._whole_groups(members, "elsewhere", *extra_cols).union(
            multi_block_tiles
        )

    def _whole_groups(self, members: DataFrame, *extra_cols: str) -> DataFrame:
        single_block = members.where("blocks = 1")
        return single_block.select(
            F.xxhash64("group").alias("tile"), "doc_id", "text", *extra_cols
        )

    def _promising(
        self, panel_pairs: DataFrame, texts: DataFrame, *extra_cols: Column | str
    ) -> DataFrame:
        """Build tiles from panel pairs, joining in only the texts that may have a match there."""
        schema = "group long, doc_id long, meeting long, low long, high long"
        candidates = frames.map_groups(panel_pairs, "meeting", self._sift, schema)
        tile = F.xxhash64("meeting", "low", "high").alias("tile")
        return candidates.join(texts, ["group", "doc_id"]).select(
            tile, "doc_id", "text", *extra_cols
        )

    def _spanning(self, tiles: DataFrame) -> DataFrame:
        def build_forest(batch: pa.RecordBatch) -> frames.Columns:
            pairs = [(left, right) for left, right, _ in self._compare(batch)]
            return spanning_forest(batch["doc_id"].to_numpy(), pairs)

        return frames.map_groups(tiles, "tile", build_forest, EDGE_SCHEMA)

    def _with_bitmaps(self, members: DataFrame) -> DataFrame:
        def compute_bitmaps(texts: pa.Array) -> frames.Columns:
            sets = sketches.shingle_sets(texts, self.shingle_words)
            return {
                "bitmap": arrays.matrix_to_binary(
                    sketches.parity_bitmaps(sets, _BITMAP_BITS)
                )
            }

        return frames.with_computed_columns(
            members, compute_bitmaps, "bitmap binary", "text"
        ).drop("text")

    def _may_link(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        """Return a mask of unconnected pairs that pass ``sieve`` and the bitmap and size filters."""
        sizes, roots = frames.numbers(left, "n_shingles", "root")
        other_sizes, other_roots = frames.numbers(right, "n_shingles", "root")
        is_candidate = roots[:, None] != other_roots
        if self.sieve is not None:
            is_candidate &= self.sieve(left, right)
        min_distance = sketches.hamming_distances(left["bitmap"], right["bitmap"])
        min_distance = np.maximum(min_distance, np.abs(sizes[:, None] - other_sizes))
        limit = (100 - self.percent) * (sizes[:, None] + other_sizes)
        return is_candidate & ((100 + self.percent) * min_distance <= limit)

    def _sift(self, batch: pa.RecordBatch) -> frames.Columns:
        key_cols = ("group", "doc_id", "meeting")
        results = [np.empty((0, 5), np.int64)]
        for left, right in _iter_block_pairs(batch):
            mask = self._may_link(left, right)
            rows = pa.concat_batches(
                [left.filter(mask.any(1)), right.filter(mask.any(0))]
            )
            block_ids = [
                np.full(len(rows), side["block"][0].as_py()) for side in (left, right)
            ]
            results.append(np.column_stack(frames.numbers(rows, *key_cols) + block_ids))
        return dict(
            zip(
                (*key_cols, "low", "high"), np.unique(np.concatenate(results), axis=0).T
            )
        )

    def _compare(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices and Jaccard similarities of the matching pairs in each tile."""
        sets = sketches.shingle_sets(batch["text"], self.shingle_words)
        for start, stop in pairwise(arrays.run_offsets(batch["tile"].to_numpy())):
            tile_sets = sets[start:stop]
            sizes = np.array([len(s) for s in tile_sets])
            intersection = _overlaps(tile_sets)
            union = sizes + sizes[:, None] - intersection
            left, right = np.nonzero(
                np.triu(100 * intersection >= self.percent * union, 1)
            )
            yield start + left, start + right, intersection[left, right] / union[
                left, right
            ]

    def _owned(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each tile's matching pairs, dropping duplicates that share an ``elsewhere`` key."""
        key_lists = batch["elsewhere"]
        tiles = pairwise(arrays.run_offsets(batch["tile"].to_numpy()))
        dedup_keys = np.split(
            key_lists.flatten().to_numpy(),
            key_lists.value_lengths().to_numpy().cumsum(),
        )
        for (start, stop), (left, right, similarity) in zip(
            tiles, self._compare(batch)
        ):
            is_owned = (
                _overlaps(dedup_keys[start:stop])[left - start, right - start] == 0
            )
            yield left[is_owned], right[is_owned], similarity[is_owned]

    def _weigh(self, batch: pa.RecordBatch) -> frames.Columns:
        doc_ids, weights = frames.numbers(batch, "doc_id", "weight")
        sums = np.zeros(len(batch), np.int64)
        for left, right, _ in self._owned(batch):
            np.add.at(sums, np.append(left, right), weights[np.append(right, left)])
        return {"doc_id": doc_ids[sums > 0], "weight": sums[sums > 0]}

    def _links(self, batch: pa.RecordBatch) -> frames.Columns:
        left, right, similarity = map(np.concatenate, zip(*self._owned(batch)))
        min_ids, max_ids = np.sort(
            batch["doc_id"].to_numpy()[np.array([left, right])], axis=0
        )
        return {"doc_id": min_ids, "other_id": max_ids, "similarity": similarity}

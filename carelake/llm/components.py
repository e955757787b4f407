"""Distributed connected components using large-star/small-star (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import arrays, frames
from carelake.operators.joins import lookup
from carelake.sources.workspace import materialize

EDGE_SCHEMA = "node long, root long"


def spanning_forest(
    doc_ids: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]
) -> frames.Columns:
    """Reduce pairs of row indices to at most one edge per document, preserving connectivity."""
    ids, node_idx = np.unique(doc_ids, return_inverse=True)
    left, right = (node_idx[np.concatenate(side)] for side in zip(*pairs))
    roots = ids[arrays.label_components(len(ids), left, right)]
    return {"node": ids[ids != roots], "root": roots[ids != roots]}


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_col)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "root"), "root")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup(edges, _min_neighbours(edges, "node"), "node", "inner")
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(child.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.where("side = 0 AND edges > 1").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum id in its component.

    ``input_edges`` has two id columns. Roots get no row of their own. The number of iterations is
    logarithmic in component size, and each iteration is materialized to shared storage. Neighbours
    are only aggregated, never collected, so high-degree nodes are not a bottleneck.
    """
    id_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges = materialize(edges.where("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges

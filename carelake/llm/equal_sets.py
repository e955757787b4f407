"""Group documents with identical shingle sets into equivalence classes.

The lowest ``doc_id`` represents each class. Similarity search runs only on representatives, so each
duplicate costs just one row, regardless of class size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import arrays, frames
from carelake.operators.joins import lookup
from carelake.session import union_by_name
from carelake.sources.workspace import materialize

IDENTITY_COLUMNS = ["doc_id", "text_hash"]
DIGEST_SCHEMA = "n_shingles long, digest binary"

# The id bitmap filter allocates 16 bits per id in 64-bit rows, up to a maximum row count.
_IDS_PER_FILTER_ROW = 4
_MAX_FILTER_ROWS = 1 << 20


def with_identity(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the ``IDENTITY_COLUMNS``, which distinguish rows that share an id."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )


def join_texts(targets: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a materialized table that is unique on ``IDENTITY_COLUMNS``.

    A bounded-size bitmap of the target ids filters out most other texts before the join's shuffle.
    """
    n_buckets = min(targets.count() // _IDS_PER_FILTER_ROW + 1, _MAX_FILTER_ROWS)
    bucket = F.pmod(F.xxhash64("doc_id"), n_buckets)
    bit_mask = F.expr("shiftleft(1L, pmod(hash(doc_id), 64))")
    bitmap = targets.groupBy(bucket.alias("row")).agg(F.bit_or(bit_mask).alias("bits"))
    candidates = (
        with_identity(docs).withColumn("row", bucket).join(F.broadcast(bitmap), "row")
    )
    candidates = candidates.where(F.col("bits").bitwiseAND(bit_mask) != 0).drop(
        "row", "bits"
    )
    return (
        candidates.join(targets, IDENTITY_COLUMNS)
        .dropDuplicates(IDENTITY_COLUMNS)
        .drop("text_hash")
    )


def compute_digests(sets: list[np.ndarray]) -> frames.Columns:
    """Return the size and a 128-bit digest of each shingle set."""
    shingles = np.concatenate(sets)
    bounds = arrays.lengths_to_offsets([len(s) for s in sets])
    checksums = [
        arrays.segment_sums(values, bounds)
        for values in (shingles, arrays.mix64(shingles))
    ]
    return {
        "n_shingles": np.diff(bounds),
        "digest": arrays.matrix_to_binary(np.column_stack(checksums)),
    }


def build_equivalence_classes(digests: DataFrame) -> DataFrame:
    """Return each id's ``IDENTITY_COLUMNS``, ``n_shingles`` and class representative ``node``.

    Documents with an empty shingle set have no class. Rows that share an id are deduplicated by
    keeping the lowest ``text_hash``, and the id is flagged ``ambiguous`` if their texts differ.
    """
    deduplicated = (
        digests.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.min(F.struct("text_hash", "n_shingles", "digest")).alias("version"),
            (F.min("text_hash") != F.max("text_hash")).alias("ambiguous"),
        )
        .select("doc_id", "version.*", "ambiguous")
    )
    representatives = (
        deduplicated.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    return materialize(lookup(deduplicated, representatives, "digest").drop("digest"))


def assign_components(
    digests: DataFrame, members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return all class members with their ``component_id``, plus the rows with a null id.

    ``components`` maps each ``node`` to its ``root``, omitting the minimum node of each component.
    """
    null_id_rows = digests.where(F.col("doc_id").isNull()).select(
        *IDENTITY_COLUMNS, "n_shingles"
    )
    all_rows = union_by_name([lookup(members, components, "node"), null_id_rows])
    return all_rows.withColumn("component_id", F.coalesce("root", "node", "doc_id"))

"""Audit how document filters interact across every possible filter order.

Documents that fail the same filters are interchangeable, so Spark aggregates each corpus segment
(``part``) to one row per failure bitmask. The documents that survive a subset of filters do not
depend on the filter order. A Gray code enumerates all subsets by toggling one filter at a time,
and each subset's survivor count is stored. All metrics for all orders derive from these counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.conditional import as_column, is_true, sum_rule_points
from carelake.functions.text import null_to_empty
from carelake.llm import arrays, frames
from carelake.llm.words import WORD_PATTERN
from carelake.sources.workspace import materialize

# Each part produces one row per step of each permutation: 322,560 rows at this limit.
MAX_FILTERS = 8

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOL_PATTERN = "[#$%&*|]"
TEXT_FILTERS = ("too_short", "repetitive", "shouting", "has_symbols", "is_copy")

_STEPS_TYPE = "array<struct<filter_order: string, step: int, filter: int, earlier: int, so_far: int>>"


def flag_text_failures(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with one boolean failure flag for each of the five ``TEXT_FILTERS``.

    ``too_short`` means fewer than 200 words, ``repetitive`` that fewer than half of the words are
    distinct, ``shouting`` that over 3% of the characters are A-Z, ``has_symbols`` that the text
    contains any of ``#$%&*|``, and ``is_copy`` that a lower ``doc_id`` has the same text.

    Null text is treated as empty. All rows and other columns are preserved. Rows with the same id
    are not duplicates of each other, and rows with a null id are excluded from duplicate detection.
    """
    text = null_to_empty("text")
    words_col = frames.unique_column_name(docs, "words")
    digest_col = frames.unique_column_name(docs, "digest")
    first_col = frames.unique_column_name(docs, "first")
    n_words = F.size(words_col).cast("long")
    n_distinct = F.size(F.array_distinct(words_col)).cast("long")
    n_chars = F.length(text).cast("long")
    n_capitals = F.regexp_count(text, F.lit("[A-Z]"))
    flags = {
        "too_short": n_words < MIN_WORDS,
        "repetitive": 100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
        "shouting": 100 * n_capitals.cast("long") > MAX_CAPITALS_PERCENT * n_chars,
        "has_symbols": text.rlike(SYMBOL_PATTERN),
        digest_col: F.unhex(F.sha2(text, 256)),
    }
    tokenized = docs.withColumn(
        words_col, F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    )
    flagged = materialize(tokenized.withColumns(flags).drop("text", words_col))
    # Include the id in the join key to avoid skew from heavily duplicated texts.
    originals = flagged.groupBy(digest_col).agg(
        F.min("doc_id").alias("doc_id"), F.lit(1).alias(first_col)
    )
    joined = flagged.join(originals, ["doc_id", digest_col], "left")
    is_copy = F.col("doc_id").isNotNull() & F.col(first_col).isNull()
    return joined.withColumn("is_copy", is_copy).drop(digest_col, first_col)


def count_subset_survivors(mask_counts: np.ndarray) -> np.ndarray:
    """Count the survivors of each filter subset, given the document count per failure bitmask.

    The first axis of the input and output is the bitmask. Any other axes hold independent counts
    that are computed in the same Gray code traversal.
    """
    masks = np.arange(len(mask_counts))
    active_failures = np.zeros(len(mask_counts), np.int64)
    survivors_by_subset = np.empty_like(mask_counts)
    subset, survivors = 0, mask_counts.sum(axis=0)
    survivors_by_subset[subset] = survivors
    for step in range(1, len(mask_counts)):
        toggled_bit = step & -step
        subset ^= toggled_bit
        failing = (masks & toggled_bit) > 0
        if subset & toggled_bit:
            survivors = survivors - mask_counts[failing & (active_failures == 0)].sum(
                axis=0
            )
            active_failures += failing
        else:
            active_failures -= failing
            survivors = survivors + mask_counts[failing & (active_failures == 0)].sum(
                axis=0
            )
        survivors_by_subset[subset] = survivors
    return survivors_by_subset


def _sum_marginal_removals(survivors: np.ndarray, filters: int) -> np.ndarray:
    """Sum each filter's marginal removals over all permutations (unnormalized Shapley values)."""
    subsets = np.arange(len(survivors))
    n_permutations = np.array(
        [factorial(size) * factorial(filters - size - 1) for size in range(filters)]
    )
    totals = []
    for bit in 1 << np.arange(filters):
        prior_subsets = subsets[(subsets & bit) == 0]
        removed = survivors[prior_subsets] - survivors[prior_subsets | bit]
        totals.append(n_permutations[np.bitwise_count(prior_subsets)] @ removed)
    return np.array(totals)


def _count_survivors_batch(
    batch: pa.RecordBatch, filters: int, tallies: int
) -> frames.Columns:
    def to_part_lists(values: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(values.T.ravel(), len(values))

    entries = batch["cells"].flatten()
    part_indices = arrays.segment_ids(batch["cells"].value_lengths().to_numpy())
    counts = entries.field("counts").flatten().to_numpy().reshape(-1, tallies)
    mask_counts = np.zeros((1 << filters, len(batch), tallies), np.int64)
    mask_counts[entries.field("mask").to_numpy(), part_indices] = counts
    survivors = count_subset_survivors(mask_counts)
    return {
        "part": batch["part"],
        "shapley": to_part_lists(_sum_marginal_removals(survivors[:, :, 0], filters)),
        **{
            f"tally{tally}": to_part_lists(survivors[:, :, tally])
            for tally in range(tallies)
        },
    }


def _count_survivors_by_part(
    df: DataFrame,
    failures: Sequence[Column],
    part: Column,
    loss_conditions: Sequence[Column],
) -> DataFrame:
    """Count subset survivors per part: ``tally0`` for all rows, then one tally per condition."""
    mask = sum_rule_points(
        0, ((condition, 1 << index) for index, condition in enumerate(failures))
    )
    flags = F.array(F.lit(True), *map(is_true, loss_conditions))
    projected = df.select(part.alias("part"), mask.alias("mask"), flags.alias("flags"))
    tallies = range(len(loss_conditions) + 1)
    counts = F.array(*(F.count_if(F.col("flags")[tally]) for tally in tallies))
    mask_counts = projected.groupBy("part", "mask").agg(counts.alias("counts"))
    parts = mask_counts.groupBy("part").agg(
        F.collect_list(F.struct("mask", "counts")).alias("cells")
    )
    count_survivors = partial(
        _count_survivors_batch, filters=len(failures), tallies=len(tallies)
    )
    tally_schema = ", ".join(f"tally{tally} array<long>" for tally in tallies)
    return frames.map_batches(
        parts, count_survivors, f"part string, shapley array<long>, {tally_schema}"
    )


def _iter_permutation_steps(names: Sequence[str], separator: str) -> Iterator[dict]:
    for order in permutations(range(len(names))):
        order_label = separator.join(names[index] for index in order)
        mask_before = 0
        for step, index in enumerate(order, start=1):
            mask_after = mask_before | 1 << index
            yield dict(
                filter_order=order_label,
                step=step,
                filter=index,
                earlier=mask_before,
                so_far=mask_after,
            )
            mask_before = mask_after


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column | str],
    part: Column | str,
    losses: Mapping[str, Column | str] | None = None,
    separator: str = "",
) -> DataFrame:
    """Compute per-step metrics for every filter order, grouped by ``part``.

    ``failures`` maps each filter name to the condition under which a row fails it. Returns one
    row per ``part``, ``filter_order`` (the names joined by ``separator``) and 1-based ``step``:

    - ``kept`` counts the rows remaining after the step, and ``removed`` the rows it drops;
    - ``redundant`` counts the rows that fail the step's filter but were dropped earlier;
    - ``unique_fails`` counts the rows that fail only this filter;
    - each entry of ``losses`` counts the removed rows that match its condition;
    - ``shapley`` is the number of rows the filter removes, summed over all orders.

    A null condition is treated as false, and a null part as the empty string. Duplicate rows are
    counted. Empty input gives empty output. Other columns are ignored and cannot cause name clashes.
    """
    if not 1 <= len(failures) <= MAX_FILTERS:
        raise ValueError(f"An audit takes from 1 to {MAX_FILTERS} filters")
    losses, full_mask = losses or {}, (1 << len(failures)) - 1
    survivors = _count_survivors_by_part(
        df,
        [as_column(condition) for condition in failures.values()],
        null_to_empty(as_column(part).cast("string")),
        [as_column(condition) for condition in losses.values()],
    )

    def count_removed(
        before: Column | int, after: Column | int, tally: int = 0
    ) -> Column:
        return F.get(f"tally{tally}", before) - F.get(f"tally{tally}", after)

    mask_before = F.col("earlier")
    mask_after = F.col("so_far")
    filter_bit = mask_after - mask_before
    steps = F.from_json(
        F.lit(json.dumps(list(_iter_permutation_steps(list(failures), separator)))),
        _STEPS_TYPE,
    )
    return survivors.select("*", F.inline(steps)).select(
        "part",
        "filter_order",
        "step",
        F.get("tally0", mask_after).alias("kept"),
        count_removed(mask_before, mask_after).alias("removed"),
        (count_removed(0, filter_bit) - count_removed(mask_before, mask_after)).alias(
            "redundant"
        ),
        count_removed(full_mask - filter_bit, full_mask).alias("unique_fails"),
        *(
            count_removed(mask_before, mask_after, tally).alias(name)
            for tally, name in enumerate(losses, start=1)
        ),
        F.get("shapley", "filter").alias("shapley"),
    )

"""Exact top-k retrieval for batches of queries using MaxScore (Turtle and Flood, 1995).

A term contributes ``weight * gain`` to a document's score, so its maximum gain gives an *upper
bound* on its contribution. Common terms have the longest posting lists and the lowest bounds, which
allows pruning in three steps:

1. A query's rarest terms (the *seed* terms) select a few candidates, which are fully scored. The
   k-th highest score sets a *threshold* that any top-k document must reach.
2. The most common terms, whose bounds sum to well below the threshold, are *deferred*. Only the
   posting lists of the remaining (*essential*) terms are joined and summed.
3. Deferred terms are looked up only for documents whose partial score plus all deferred bounds
   reaches the threshold.

Queries are processed in blocks of bounded size, and their terms are broadcast to postings
partitioned by document. Common terms therefore do not become hot keys, and a query-document pair is
shuffled only if it is among the top results of its task.

For a few queries on a large index, even repartitioning the long posting lists is too expensive. In
that case, ``select_candidates`` finds the candidate documents without reading those lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.joins import lookup
from carelake.operators.ranking import top_n_per_group
from carelake.session import map_concurrently, union_by_name, estimate_task_count
from carelake.sources.workspace import materialize

TERMS_PER_BLOCK = 500_000
SCORE_DECIMALS = 6

# Tuning parameters that shift work between steps without affecting results: the fraction of a
# query's postings used for seeding, the number of seed candidates per returned document, and the
# fraction of the threshold that deferred terms may account for.
_SEED_TERM_FRACTION = 0.01
_SEED_CANDIDATE_FACTOR = 4
_DEFERRED_SHARE = 0.6

_POSTINGS_PER_TASK = 4_000_000
_COLLECTED_ROWS_PER_TASK = 1_000_000
_TERM_COLUMNS = ("query", "term", "weight")


def _with_cumulative_bounds(terms: DataFrame, limit: int) -> DataFrame:
    """Flag seed terms in ``proposes`` and sum the bounds of each term and all more common terms."""
    running_window = Window.partitionBy("query").orderBy("postings", "term")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(running_window) - F.col(column)

    budget = F.greatest(
        _SEED_TERM_FRACTION * F.sum("postings").over(full_window),
        F.lit(_SEED_CANDIDATE_FACTOR * limit),
    )
    return terms.withColumn("bound", F.col("weight") * F.col("best_gain")).select(
        *_TERM_COLUMNS,
        "postings",
        "bound",
        (sum_preceding("postings") < budget).alias("proposes"),
        (F.sum("bound").over(full_window) - sum_preceding("bound")).alias(
            "bounds_from_here"
        ),
    )


def _compute_partial_scores(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute the ``score`` from only the given terms, for each document containing any of them."""
    postings = documents.select(
        "doc_id", F.explode_outer("gains").alias("term", "gain")
    )
    matches = postings.join(F.broadcast(terms.select(*_TERM_COLUMNS)), "term")
    return matches.groupBy("doc_id", "query").agg(F.expr("sum(weight * gain) AS score"))


def _complete_scores(
    partial_scores: DataFrame, documents: DataFrame, terms: DataFrame
) -> DataFrame:
    """Add the remaining terms to partial scores by looking up their gains in each document."""
    candidates = partial_scores.hint("shuffle_hash").join(documents, "doc_id")
    candidates = candidates.join(
        F.broadcast(terms.select(*_TERM_COLUMNS)), "query", "left"
    )
    remaining_score = F.zeroifnull(
        F.sum(F.col("weight") * F.try_element_at("gains", "term"))
    )
    return candidates.groupBy("doc_id", "query").agg(
        (F.max("score") + remaining_score).alias("score")
    )


def _mark_deferred_terms(
    terms: DataFrame, seed_scores: DataFrame, limit: int
) -> DataFrame:
    """Flag ``deferred`` terms and add ``needed``, the minimum score required from essential terms.

    ``seed_scores`` holds lower bounds on document scores. A query with fewer than ``limit`` scored
    documents has no threshold and defers no terms.
    """
    sort_order = [F.desc("score"), "doc_id"]
    kth_result = top_n_per_group(seed_scores, ["query"], sort_order, limit).where(
        F.col("position") == limit
    )
    # The margin keeps every document that ties with the k-th result after rounding.
    threshold = F.zeroifnull(F.col("score") - 2 * 10.0**-SCORE_DECIMALS)
    is_deferred = F.col("bounds_from_here") < _DEFERRED_SHARE * threshold
    deferred_bound = F.sum(F.when(is_deferred, F.col("bound")).otherwise(0)).over(
        Window.partitionBy("query")
    )
    return terms.join(kth_result.hint("merge"), "query", "left").select(
        *_TERM_COLUMNS,
        is_deferred.alias("deferred"),
        (threshold - deferred_bound).alias("needed"),
    )


def with_thresholds(documents: DataFrame, terms: DataFrame, limit: int) -> DataFrame:
    """Flag deferred terms using thresholds from the full scores of the seed candidates."""
    seeds = _compute_partial_scores(documents, terms.where("proposes"))
    seeds = top_n_per_group(
        seeds, ["query"], [F.desc("score"), "doc_id"], _SEED_CANDIDATE_FACTOR * limit
    )
    return _mark_deferred_terms(
        terms, _complete_scores(seeds, documents, terms.where("NOT proposes")), limit
    )


def select_candidates(
    read_postings: Callable[[DataFrame], DataFrame], terms: DataFrame, limit: int
) -> DataFrame:
    """Return each ``doc_id`` that may rank in the top ``limit`` of any query, including ties.

    ``read_postings`` fetches the postings of the given terms, which avoids reading deferred ones.
    ``terms`` is as in :func:`get_top_documents`, but ``postings`` and ``best_gain`` may be
    overestimates.
    """

    def score_terms(selected_terms: DataFrame) -> DataFrame:
        matches = lookup(
            read_postings(selected_terms),
            selected_terms.select(*_TERM_COLUMNS),
            "term",
            "inner",
        )
        return matches.groupBy("doc_id", "query").agg(
            F.expr("sum(weight * gain) AS score")
        )

    query_window = Window.partitionBy("query")
    cumulative_postings = F.sum("postings").over(
        query_window.orderBy("postings", "term")
    )
    is_within_budget = cumulative_postings <= _SEED_TERM_FRACTION * F.sum(
        "postings"
    ).over(query_window)
    is_seed = is_within_budget | (
        cumulative_postings - F.col("postings") < _SEED_CANDIDATE_FACTOR * limit
    )
    terms = materialize(
        _with_cumulative_bounds(terms, limit).withColumn("proposes", is_seed)
    )
    terms = materialize(
        _mark_deferred_terms(terms, score_terms(terms.where("proposes")), limit)
    )
    min_scores = terms.select("query", "needed").distinct()
    partial_scores = lookup(
        score_terms(terms.where("NOT deferred")), min_scores, "query", "inner"
    )
    return materialize(
        partial_scores.where("score >= needed").select("doc_id").distinct()
    )


def contenders(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute the full ``score`` of each document that could still reach the threshold."""
    min_scores = F.broadcast(terms.select("query", "needed").distinct())
    partial_scores = _compute_partial_scores(
        documents, terms.where("NOT deferred")
    ).join(min_scores, "query")
    return _complete_scores(
        partial_scores.where("score >= needed"), documents, terms.where("deferred")
    )


def get_top_documents(
    postings: DataFrame,
    terms: DataFrame,
    limit: int,
    ties: Sequence[Column | str] = ("doc_id",),
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``limit`` documents per ``query``, with their ``position`` and ``score``.

    ``postings`` has a positive ``gain`` per ``term`` and ``doc_id``. ``terms`` has one row per
    ``query`` and ``term``, with a positive ``weight``, the term's number of ``postings`` and their
    maximum gain (``best_gain``). Scores equal to six decimal places are ordered by ``ties``.
    """
    spark = postings.sparkSession
    num_partitions = estimate_task_count(
        spark, postings.count(), _COLLECTED_ROWS_PER_TASK
    )
    gains = F.map_from_entries(F.collect_list(F.struct("term", "gain"))).alias("gains")
    documents = (
        postings.repartition(num_partitions, "doc_id").groupBy("doc_id").agg(gains)
    )
    documents, terms = map_concurrently(
        spark, materialize, (documents, _with_cumulative_bounds(terms, limit))
    )

    num_terms, total_postings = terms.agg(
        F.count("*"), F.zeroifnull(F.sum("postings"))
    ).first()
    num_blocks = max(math.ceil(num_terms / terms_per_block), 1)
    # The joins produce far more rows than they read, so size tasks by estimated output.
    num_tasks = estimate_task_count(
        spark, total_postings // num_blocks, _POSTINGS_PER_TASK
    )
    documents = documents.dropna(subset="doc_id").repartition(num_tasks, "doc_id")
    sort_order = [F.rint(F.col("score") * 10.0**SCORE_DECIMALS).desc(), *ties]

    def rank_block(block: int) -> DataFrame:
        block_terms = terms.where(
            F.pmod(F.xxhash64("query"), F.lit(num_blocks)) == block
        )
        scores = contenders(
            documents, materialize(with_thresholds(documents, block_terms, limit))
        )
        return top_n_per_group(scores, ["query"], sort_order, limit)

    # Materialize each block before the next one is broadcast.
    return union_by_name(
        [
            *(materialize(rank_block(block)) for block in range(1, num_blocks)),
            rank_block(0),
        ]
    )

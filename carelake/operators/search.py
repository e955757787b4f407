"""Exact keyword search for a batch of questions, ranked by BM25.

The ranking follows Robertson and Zaragoza, "The Probabilistic Relevance Framework" (2009). The
inverted index consists of two ordinary tables: postings and token frequencies. Each question
expands to one query per scope, using only that scope's posting lists, and ``max_score`` retrieves
its top articles. Questions with the same tokens are deduplicated into shared queries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import first_line, tokens
from carelake.operators import max_score
from carelake.operators.joins import lookup
from carelake.operators.max_score import TERMS_PER_BLOCK
from carelake.session import (
    create_literal_df,
    union_by_name,
    estimate_task_count,
    count_text_bytes,
    run_concurrently,
)
from carelake.sources.schemas import STRING, struct_type
from carelake.sources.workspace import materialize

ALL_SOURCES = "all"
DEFAULT_RESULT_LIMIT = 5
K1, B = 1.2, 0.75
TEXT_BYTES_PER_TASK = 16 << 20

# Sentinel added to every article so the postings carry corpus statistics. No text tokenizes to it.
_PRESENCE_TOKEN = ""


def _tokenize_articles(articles: DataFrame) -> DataFrame:
    """Return one row per token occurrence.

    Each partition holds whole articles, and few enough of them to aggregate in memory.
    """
    num_partitions = estimate_task_count(
        articles.sparkSession, count_text_bytes(articles, "text"), TEXT_BYTES_PER_TASK
    )
    return (
        articles.repartition(num_partitions, "doc_id")
        .withColumn("words", tokens(F.concat_ws("\n", first_line("text"), "text")))
        .withColumn("length", F.size("words").cast("long"))
        .withColumn("token", F.explode(F.array_append("words", _PRESENCE_TOKEN)))
    )


def _count_term_frequencies(tokens_df: DataFrame, *keep: str) -> DataFrame:
    return tokens_df.groupBy("token", "doc_id", "source", "length", *keep).agg(
        F.count("*").alias("tf")
    )


def postings(articles: DataFrame, *keep: str) -> DataFrame:
    """Count each ``token`` per article, with the article's ``length``. Title tokens count twice."""
    return _count_term_frequencies(_tokenize_articles(articles), *keep)


def frequencies(held: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Return each token's document frequency and total occurrences in the ``held`` postings.

    Both are additive, so postings with a ``sign`` of -1 retract their earlier contribution.
    """
    occurrences = F.when(F.col("token") == _PRESENCE_TOKEN, F.col("length")).otherwise(
        F.col("tf")
    )
    return held.groupBy("token").agg(
        F.sum(F.lit(sign)).alias("df"), F.sum(sign * occurrences).alias("occurrences")
    )


def _compute_corpus_stats(counted: DataFrame) -> tuple[int, float]:
    """Return the article count and mean article length from the ``counted`` token frequencies."""
    totals = (
        counted.where(F.col("token") == _PRESENCE_TOKEN)
        .select("df", "occurrences")
        .first()
    )
    return (totals.df, totals.occurrences / totals.df) if totals else (0, 0.0)


def compute_token_statistics(counted: DataFrame) -> DataFrame:
    """Return all token frequencies with the corpus article count and mean article length."""
    article_count, mean_length = _compute_corpus_stats(counted)
    return counted.where(F.col("token") != _PRESENCE_TOKEN).withColumns(
        {
            "article_count": F.lit(article_count).cast("long"),
            "mean_length": F.lit(mean_length),
        }
    )


def vocabulary(questions_df: DataFrame) -> DataFrame:
    """Return the distinct question tokens plus the sentinel, each with a unique ``number``."""
    tokens_df = questions_df.select(F.explode(tokens("text")).alias("token"))
    sentinel_df = create_literal_df(
        questions_df.sparkSession, [(_PRESENCE_TOKEN,)], struct_type(token=STRING)
    )
    distinct_df = union_by_name([tokens_df, sentinel_df]).distinct()
    return materialize(
        distinct_df.withColumn("number", F.monotonically_increasing_id())
    )


def _normalize_questions(questions_df: DataFrame) -> DataFrame:
    """Return each ``item_id`` with its sorted distinct ``words`` and their hash, ``wording``."""
    tokens_df = questions_df.select("item_id", F.explode(tokens("text")).alias("token"))
    tokens_df = tokens_df.groupBy("item_id").agg(
        F.sort_array(F.collect_set("token")).alias("words")
    )
    return tokens_df.withColumn(
        "wording", F.unhex(F.sha2(F.array_join("words", " "), 256))
    )


def _build_scoped_postings(
    held: DataFrame, scopes: Sequence[str], mean_length: float
) -> DataFrame:
    """Expand the ``held`` postings to one row per scope they belong to.

    ``gain`` is the BM25 term frequency component, and ``term`` identifies a (token, scope) pair.
    """
    tf = F.col("tf")
    gain = (
        (K1 + 1)
        * tf
        / (tf + K1 * (1 - B + B * F.try_divide("length", F.lit(mean_length))))
    )
    source_scope_id = F.array_position(F.lit(list(scopes)), F.col("source")) - 1
    scope_ids = F.when(
        source_scope_id > 0, F.array(F.lit(0), source_scope_id)
    ).otherwise(F.array(F.lit(0)))
    scoped_df = held.where(F.col("token") != _PRESENCE_TOKEN).withColumn(
        "scope", F.explode(scope_ids)
    )
    term_id = F.col("number") * len(scopes) + F.col("scope")
    return scoped_df.select(
        "token", "scope", term_id.alias("term"), "doc_id", gain.alias("gain")
    )


def _list_scopes(sources: Sequence[str]) -> list[str]:
    if ALL_SOURCES in sources:
        raise ValueError(
            f"{ALL_SOURCES!r} names the search without a filter, and cannot be one"
        )
    return [ALL_SOURCES, *dict.fromkeys(sources)]


def _build_queries(asked: DataFrame, scopes: Sequence[str]) -> DataFrame:
    """Assign a ``query`` ID to each distinct normalized question in each ``scope``."""
    exploded_scopes = F.posexplode(F.lit(scopes)).alias("scope", "scope_name")
    queries_df = asked.drop("item_id").distinct().select("*", exploded_scopes)
    return materialize(queries_df.withColumn("query", F.monotonically_increasing_id()))


def _idf_weight(articles: int) -> Column:
    return F.log(1 + (articles - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias(
        "weight"
    )


def shortlist(
    read_postings: Callable[[DataFrame], DataFrame],
    counted: DataFrame,
    questions_df: DataFrame,
    sources: Sequence[str] = (),
    limit: int = DEFAULT_RESULT_LIMIT,
) -> DataFrame:
    """Return each candidate ``doc_id``. Ranking only these gives the same results as ranking all.

    ``read_postings`` fetches the postings for a set of tokens, and ``counted`` holds the frequencies
    and token numbers of the questions' :func:`vocabulary`. Gains are bounded by ``K1 + 1``, so a
    common token can be pruned using only its document frequency.
    """
    scopes, (article_count, mean_length) = _list_scopes(sources), _compute_corpus_stats(
        counted
    )
    query_tokens_df = _build_queries(
        _normalize_questions(questions_df), scopes
    ).withColumn("token", F.explode("words"))
    terms_df = lookup(query_tokens_df, counted, "token", "inner").select(
        "query",
        (F.col("number") * len(scopes) + F.col("scope")).alias("term"),
        _idf_weight(article_count),
        F.col("df").alias("postings"),
        F.lit(K1 + 1).alias("best_gain"),
    )

    def read_scoped_postings(selected_terms_df: DataFrame) -> DataFrame:
        token_ids_df = selected_terms_df.selectExpr(f"term DIV {len(scopes)} AS number")
        tokens_df = materialize(
            counted.join(token_ids_df, "number", "left_semi").select("token", "number")
        )
        return _build_scoped_postings(
            read_postings(tokens_df).join(tokens_df, "token"), scopes, mean_length
        )

    return max_score.select_candidates(read_scoped_postings, terms_df, limit)


def rank(
    held: DataFrame,
    counted: DataFrame,
    questions_df: DataFrame,
    sources: Sequence[str] = (),
    limit: int = DEFAULT_RESULT_LIMIT,
    terms_per_block: int = TERMS_PER_BLOCK,
    ties: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return the top articles for each question and scope, ranked by BM25.

    ``held`` contains the postings joined to the questions' :func:`vocabulary`, and ``counted``
    contains the token frequencies.
    """
    normalized_df = _normalize_questions(questions_df)
    scopes = _list_scopes(sources)
    queries_df, (article_count, mean_length) = run_concurrently(
        held.sparkSession,
        partial(_build_queries, normalized_df, scopes),
        partial(_compute_corpus_stats, counted),
    )

    scoped_df = _build_scoped_postings(held, scopes, mean_length)
    term_stats = scoped_df.groupBy("token", "scope", "term")
    term_stats = term_stats.agg(
        F.count("*").alias("postings"), F.max("gain").alias("best_gain")
    )
    term_stats = term_stats.join(
        counted.select("token", _idf_weight(article_count)), "token"
    )
    query_tokens_df = queries_df.select(
        "query", "scope", F.explode("words").alias("token")
    )
    terms_df = lookup(query_tokens_df, term_stats, ["token", "scope"], "inner")

    top_docs_df = max_score.get_top_documents(
        scoped_df, terms_df, limit, ties, terms_per_block
    )
    item_queries_df = lookup(
        normalized_df.drop("words"), queries_df.drop("words"), "wording", "inner"
    )
    results_df = item_queries_df.join(top_docs_df, "query")
    return results_df.selectExpr(
        "item_id", "scope_name AS scope", "position", "doc_id", "score"
    )


def search(
    articles: DataFrame,
    questions_df: DataFrame,
    sources: Sequence[str] = (),
    limit: int = DEFAULT_RESULT_LIMIT,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the top articles for each question, across all articles and within each given source.

    Articles need ``doc_id``, ``text`` and ``source`` columns; questions need ``item_id`` and
    ``text``. Scores equal to six decimal places are tied, and the lower ``doc_id`` ranks first.
    """
    postings_df = materialize(
        _count_term_frequencies(
            _tokenize_articles(articles).join(vocabulary(questions_df), "token"),
            "number",
        )
    )
    return rank(
        postings_df,
        frequencies(postings_df),
        questions_df,
        sources,
        limit,
        terms_per_block,
    )

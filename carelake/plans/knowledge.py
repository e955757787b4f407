"""Jobs that load help articles into the knowledge index and search them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import knowledge, search
from carelake.session import create_literal_df
from carelake.sources.articles import (
    KnowledgeIndex,
    articles_from_folder,
    articles_from_table,
)
from carelake.sources.landing import Landing
from carelake.sources.schemas import STRING, LONG, struct_type
from carelake.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

INDEX_FOLDER = "knowledge_index"

# Postings per question above which candidate pruning saves more than its overhead costs.
SHORTLIST_POSTINGS = 8_000_000


def _open_index(spark: SparkSession, warehouse: str) -> KnowledgeIndex:
    return KnowledgeIndex(spark, f"{warehouse}/{INDEX_FOLDER}")


def _apply_revisions(index: KnowledgeIndex, revisions_df: DataFrame) -> None:
    compute_frequency_deltas = partial(search.frequencies, sign=F.col("sign"))
    index.apply(
        revisions_df,
        knowledge.build_posting_deltas(revisions_df),
        compute_frequency_deltas,
    )


def _upsert_records(index: KnowledgeIndex, records: DataFrame) -> tuple[int, int]:
    """Upsert new or changed records and return the (upserted, inserted) counts.

    Only those records and the versions they replace are tokenized.
    """
    existing_df = index.create().read(records.select("id"))
    revisions_df = materialize(
        knowledge.detect_revisions(records, existing_df), compression="zstd"
    )
    upserted, inserted = revisions_df.agg(
        F.count("*"), F.count_if(F.col("former").isNull())
    ).first()
    if upserted:
        _apply_revisions(index, revisions_df)
    log.info(
        "Stored %d records in the knowledge index, of which %d are new",
        upserted,
        inserted,
    )
    return upserted, inserted


def knowledge_index_load(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Convert help articles to index records and upsert them into the stored index.

    Articles are read from the folder's ``documents`` table, falling back to its Markdown files.
    Postings are stored alongside them, so lookups do not need to scan article text.
    """
    landing_zone = Landing(spark, landing)
    if "documents" in landing_zone.names():
        articles = articles_from_table(landing_zone.read("documents"))
    else:
        articles = articles_from_folder(spark, landing_zone.folder)
    index = _open_index(spark, resolve_output_folder(spark, output, "warehouse"))
    _upsert_records(index, knowledge.build_index_records(articles))
    return index.read()


def knowledge_upload(
    spark: SparkSession, warehouse: str, articles: str | DataFrame
) -> DataFrame:
    """Upsert articles into the stored index by id, leaving other articles unchanged.

    ``articles`` is a DataFrame or Parquet folder with ``id`` and ``content``, and optionally
    ``title`` and ``source``. Uploads are atomic and idempotent: repeating one writes nothing.
    Returns the number of articles stored, and how many of those were added and replaced.
    """
    articles_df = (
        spark.read.parquet(articles) if isinstance(articles, str) else articles
    )
    upserted, inserted = _upsert_records(
        _open_index(spark, warehouse), knowledge.normalize_uploaded_records(articles_df)
    )
    schema = struct_type(stored=LONG, added=LONG, replaced=LONG)
    return create_literal_df(spark, [(upserted, inserted, upserted - inserted)], schema)


def knowledge_withdraw(
    spark: SparkSession, warehouse: str, ids: Sequence[str] | DataFrame
) -> DataFrame:
    """Delete articles from the stored index, so searches behave as if they were never indexed.

    ``ids`` is a sequence of record ids or a DataFrame with an ``id`` column. Only those articles
    are tokenized. Unknown and null ids are ignored, and the operation is atomic and idempotent.
    Returns the number of articles deleted.
    """
    if not isinstance(ids, DataFrame):
        ids = create_literal_df(
            spark, zip([ids] if isinstance(ids, str) else ids), struct_type(id=STRING)
        )
    index = _open_index(spark, warehouse).existing()
    deletions_df = materialize(
        knowledge.build_deletions(index.read(ids.select(F.col("id").cast("string"))))
    )
    if deleted_count := deletions_df.count():
        _apply_revisions(index, deletions_df)
    log.info("Withdrew %d records from the knowledge index", deleted_count)
    return create_literal_df(spark, [(deleted_count,)], struct_type(withdrawn=LONG))


def knowledge_statistics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the document frequency and total occurrences of each token in the stored index."""
    return search.compute_token_statistics(_open_index(spark, warehouse).frequencies())


def knowledge_search(
    spark: SparkSession,
    landing: str,
    sources: Sequence[str] = ("src3",),
    limit: int = search.DEFAULT_RESULT_LIMIT,
) -> DataFrame:
    """Rank articles for each question in the landing zone, both overall and per source."""
    landing_zone = Landing(spark, landing)
    return search.search(
        landing_zone.read("documents"), landing_zone.read("benchmark"), sources, limit
    )


def knowledge_lookup(
    spark: SparkSession,
    warehouse: str,
    questions: Sequence[str] | DataFrame,
    sources: Sequence[str] = (),
    limit: int = search.DEFAULT_RESULT_LIMIT,
    shortlist_postings: int = SHORTLIST_POSTINGS,
) -> DataFrame:
    """Search a warehouse's stored knowledge index.

    ``questions`` is a DataFrame of ``item_id`` and ``text``, or a sequence of strings, which are
    numbered from 0. If their tokens have more than ``shortlist_postings`` postings per question,
    rare tokens are used to select candidate articles, and postings for common tokens are read only
    for those candidates. This pruning does not affect the results.
    """
    if not isinstance(questions, DataFrame):
        questions = create_literal_df(
            spark, enumerate(questions), struct_type(item_id=LONG, text=STRING)
        )
    index = _open_index(spark, warehouse)
    tokens_df = search.vocabulary(questions)
    frequencies_df = materialize(index.frequencies(tokens_df).join(tokens_df, "token"))
    candidates = None
    if (
        frequencies_df.agg(F.zeroifnull(F.sum("df"))).first()[0]
        > shortlist_postings * questions.count()
    ):
        candidates = search.shortlist(
            index.postings, frequencies_df, questions, sources, limit
        )
    postings_df = materialize(
        index.postings(tokens_df, candidates).join(tokens_df, "token")
    )
    ranked_df = search.rank(
        postings_df,
        frequencies_df,
        questions,
        sources,
        limit,
        ties=knowledge.natural_id_order(),
    )
    ranked_df = materialize(ranked_df.withColumn("id", F.col("doc_id")).drop("doc_id"))
    return knowledge.with_titles(ranked_df, index.read(ranked_df.select("id")))

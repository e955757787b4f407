"""Convert help articles to knowledge index records and detect the changes an upload makes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.arrays import array_of_non_nulls
from carelake.functions.text import first_line, null_to_empty
from carelake.operators import search
from carelake.operators.joins import lookup
from carelake.operators.ranking import with_global_row_number
from carelake.session import create_empty_df, union_by_name
from carelake.sources.articles import INDEX_SCHEMA
from carelake.sources.incremental import TOMBSTONE_COLUMN
from carelake.sources.workspace import materialize

_ID_PREFIX = "doc"
_FIELDS = ("title", "content", "source")


def _extract_title() -> Column:
    """Return the first line without heading markers, or the file stem if the article is empty."""
    content = null_to_empty("content")
    heading = F.trim(F.ltrim(first_line(content), F.lit("# ")), F.lit(" \t"))
    return F.when(content == "", F.regexp_replace("source", r"\.md\z", "")).otherwise(
        heading
    )


def build_index_records(articles: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert Markdown articles with ``source`` (the file name) and ``content`` to index records.

    IDs are assigned in file name order. Only the file names are sorted, not the content.
    """
    positions = with_global_row_number(articles.select("source"), ["source"])
    return articles.join(positions, "source").select(
        F.concat(F.lit(_ID_PREFIX), (F.col("position") - 1).cast("string")).alias("id"),
        _extract_title().alias("title"),
        null_to_empty("content").alias("content"),
        "source",
        *extra_columns,
    )


def normalize_uploaded_records(articles: DataFrame) -> DataFrame:
    """Convert uploaded articles with ``id`` and ``content`` columns to index records.

    ``title`` and ``source`` are optional. Rows are deduplicated by ID, keeping the greatest by
    title and content; only rows with duplicate IDs are aggregated. A null ID raises an error.
    """
    aligned = union_by_name(
        [articles, create_empty_df(articles.sparkSession, INDEX_SCHEMA).drop("id")]
    )
    validated_id = F.coalesce(
        F.col("id").cast("string"), F.raise_error("An article has no id")
    )
    columns = {
        "id": validated_id,
        "title": F.coalesce("title", _extract_title()),
        "content": null_to_empty("content"),
    }
    records = aligned.withColumns(columns).select("id", *_FIELDS)
    duplicate_ids = materialize(
        records.groupBy("id").count().where("count > 1").select("id")
    )
    if duplicate_ids.isEmpty():
        return records
    duplicate_groups = records.join(duplicate_ids, "id", "left_semi").groupBy("id")
    deduplicated = duplicate_groups.agg(
        F.max(F.struct(*_FIELDS)).alias("fields")
    ).select("id", "fields.*")
    return union_by_name([records.join(duplicate_ids, "id", "left_anti"), deduplicated])


def detect_revisions(records: DataFrame, existing_records: DataFrame) -> DataFrame:
    """Return new or changed records, with their previous field values in ``former``."""
    previous = existing_records.select("id", F.struct(*_FIELDS).alias("former"))
    is_changed = ~F.struct(*_FIELDS).eqNullSafe(F.col("former"))
    return (
        records.join(previous, "id", "left")
        .where(is_changed)
        .withColumn(TOMBSTONE_COLUMN, F.lit(False))
    )


def build_deletions(records: DataFrame) -> DataFrame:
    """Build tombstones for stored records, moving their field values into ``former``."""
    null_fields = dict.fromkeys(_FIELDS, F.lit(None).cast("string"))
    return records.withColumns(
        {"former": F.struct(*_FIELDS), TOMBSTONE_COLUMN: F.lit(True), **null_fields}
    )


def build_posting_deltas(revisions: DataFrame) -> DataFrame:
    """Return the postings of revised articles, with ``sign`` 1 for new and -1 for old versions.

    Both versions of an article stay in the same task, so they can be compared without a shuffle.
    """

    def build_version(sign: int, fields: Column) -> Column:
        text = fields["content"].alias("text")
        source = fields["source"].alias("source")
        return F.when(
            fields.isNotNull(), F.struct(F.lit(sign).alias("sign"), text, source)
        )

    new_fields = F.when(~F.col(TOMBSTONE_COLUMN), F.struct(*_FIELDS))
    versions = array_of_non_nulls(
        build_version(1, new_fields), build_version(-1, F.col("former"))
    )
    return search.postings(
        revisions.select(F.col("id").alias("doc_id"), F.inline(versions)), "sign"
    )


def natural_id_order() -> list[Column | str]:
    """Return natural sort keys for ``doc_id``, so that ``doc9`` precedes ``doc10``."""
    return [F.length("doc_id"), "doc_id"]


def with_titles(search_results: DataFrame, records: DataFrame) -> DataFrame:
    """Add each record's title and source to the search results, joining on ``id``."""
    return lookup(search_results, records.drop("content"), "id", "inner")

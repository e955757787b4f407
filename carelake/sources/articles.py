"""Help article readers and storage for the knowledge index built from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.functions.text import file_name
from carelake.session import union_by_name
from carelake.sources import files, slots
from carelake.sources.incremental import TOMBSTONE_COLUMN, UpsertTable
from carelake.sources.schemas import STRING, LONG, struct_type
from carelake.sources.workspace import materialize, new_scratch_path

INDEX_SCHEMA = struct_type(id=STRING, title=STRING, content=STRING, source=STRING)

_FILE_EXTENSION = ".md"
_HIDDEN_PREFIXES = ("_", ".")
_POSTINGS_SCHEMA = struct_type(
    token=STRING, doc_id=STRING, source=STRING, length=LONG, tf=LONG
)
_FREQUENCIES_SCHEMA = struct_type(token=STRING, df=LONG, occurrences=LONG)


def articles_from_table(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert a documents table to articles, deriving each file name from ``doc_id``."""
    source_col = F.concat(F.col("doc_id").cast("string"), F.lit(_FILE_EXTENSION))
    return documents.select(
        source_col.alias("source"), F.col("text").alias("content"), *extra_cols
    )


def articles_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's top-level UTF-8 Markdown files into ``source`` and ``content`` columns.

    Spark's readers skip empty files and hidden files such as ``_index.md``. Those are copied one
    at a time into a scratch file, which is read separately and unioned with the rest.
    """

    def read_skipped_files() -> Iterator[dict]:
        for name, size in files.entries(spark, folder):
            if name.endswith(_FILE_EXTENSION) and (
                size == 0 or name.startswith(_HIDDEN_PREFIXES)
            ):
                yield {
                    "source": name,
                    "content": files.read_text(spark, f"{folder}/{name}"),
                }

    scratch_path = new_scratch_path(spark, "scratch/articles")
    files.write_json_lines(spark, scratch_path, read_skipped_files())
    files.remove_at_exit(spark, scratch_path)
    articles_df = spark.read.text(
        folder, wholetext=True, pathGlobFilter=f"*{_FILE_EXTENSION}"
    )
    articles_df = articles_df.select(
        file_name().alias("source"), F.col("value").alias("content")
    )
    return articles_df.union(spark.read.json(scratch_path, articles_df.schema))


class KnowledgeIndex:
    """A persisted inverted index made up of records, postings and token frequencies.

    Each upload writes to all three tables under one batch ID. The records are written last and
    commit the batch. An instance reads the snapshot that was current when it was opened.
    """

    def __init__(self, spark: SparkSession, path: str):
        def open_token_table(
            name: str, base_schema: StructType, *unit_cols: str
        ) -> UpsertTable:
            schema = StructType([*base_schema]).add(slots.SLOT_COLUMN, "integer")
            key = (slots.SLOT_COLUMN, "token", *unit_cols)
            return UpsertTable(
                spark, f"{path}/{name}", schema, key, cluster_by=key, unit=unit_cols
            )

        self._spark = spark
        self._records = UpsertTable(
            spark, path, INDEX_SCHEMA, key=["id"], cluster_by=["id"]
        )
        self._postings = open_token_table("postings", _POSTINGS_SCHEMA, "doc_id")
        self._frequencies = open_token_table("frequencies", _FREQUENCIES_SCHEMA)
        self._uploads = self._records.next_batch()

    def create(self) -> KnowledgeIndex:
        """Create the index tables, or validate their schemas if they already exist."""
        for table in (self._records, self._postings, self._frequencies):
            table.create()
        return self

    def existing(self) -> KnowledgeIndex:
        """Check that the index exists and has postings and frequencies for every upload."""
        for table in (self._postings, self._frequencies):
            self._require(table)
        return self

    def read(self, ids: DataFrame | None = None) -> DataFrame:
        """Read the index records, optionally filtered by ID."""
        id_filter = (
            None
            if ids is None
            else lambda df: df.where(slots.build_pushdown_filter(ids, "id"))
        )
        return self._records.read(self._uploads, matching=ids, narrowed=id_filter)

    def postings(
        self, tokens: DataFrame | None = None, doc_ids: DataFrame | None = None
    ) -> DataFrame:
        """Read the postings, optionally filtered by token and by ``doc_id``."""
        return self._of_tokens(self._postings, tokens, doc_ids)

    def frequencies(self, tokens: DataFrame | None = None) -> DataFrame:
        """Read the token frequencies, optionally filtered by token."""
        return self._of_tokens(self._frequencies, tokens)

    def apply(
        self,
        records: DataFrame,
        signed_postings: DataFrame,
        delta_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert records, their ``signed_postings`` and the frequency changes from ``delta_fn``.

        Retracted postings with no replacement are deleted, as are tokens no longer in any article.
        Each task writes the postings for its own articles in slot order, which avoids a shuffle.
        The new postings are then read back to compute the frequency deltas.
        """
        for table in (self._postings, self._frequencies):
            table.withdraw(self._uploads)
        changes_df = slots.with_slot(signed_postings, "token")
        is_retraction = F.col("sign") < 0
        if self._uploads:
            latest = F.max(F.struct("sign", "source", "length", "tf")).alias("last")
            changes_df = (
                changes_df.groupBy(*self._postings.key)
                .agg(latest)
                .select("*", "last.*")
            )
        self._postings.upsert(
            changes_df.withColumn(TOMBSTONE_COLUMN, is_retraction), self._uploads
        )

        added_df = self._postings.stored_by(self._uploads).withColumn("sign", F.lit(1))
        deltas_df = delta_fn(
            union_by_name([added_df, signed_postings.where(is_retraction)])
        )
        deltas_df = materialize(deltas_df.where("df <> 0 OR occurrences <> 0"))
        sums = (F.sum(name).alias(name) for name in ("df", "occurrences"))
        totals_df = (
            union_by_name([self.frequencies(deltas_df), deltas_df])
            .groupBy("token")
            .agg(*sums)
        )
        totals_df = slots.cluster_by_slot(
            totals_df.withColumn(TOMBSTONE_COLUMN, F.col("df") == 0), "token"
        )
        self._frequencies.upsert(totals_df, self._uploads)

        self._records.upsert(records, self._uploads)
        self._uploads += 1

    def _of_tokens(
        self,
        table: UpsertTable,
        tokens: DataFrame | None,
        doc_ids: DataFrame | None = None,
    ) -> DataFrame:
        def apply_filters(df: DataFrame) -> DataFrame:
            if doc_ids is not None:
                df = df.where(slots.build_pushdown_filter(doc_ids, "doc_id"))
            return df if tokens is None else slots.filter_by_keys(df, tokens, "token")

        self._require(table)
        return table.read(self._uploads, doc_ids, apply_filters).drop(slots.SLOT_COLUMN)

    def _require(self, table: UpsertTable) -> None:
        if (
            not files.exists(self._spark, table.path)
            or table.next_batch() < self._uploads
        ):
            raise LookupError(
                f"{table.path} is missing; run knowledge_index_load on a new index"
            )

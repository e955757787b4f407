"""Uniform access to the care tables, whether they come from landed files, CSV or the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.conditional import is_in
from carelake.session import apply_defaults
from carelake.sources.buckets import BUCKET_KEY, Bucketed
from carelake.sources.curation import curate, get_temporal_fields, parse_temporal_fields
from carelake.sources.event_feeds import FEEDS
from carelake.sources.schemas import (
    CARE_TABLES,
    NESTED_TABLES,
    SHARED_TABLES,
    get_flat_schema,
)


def unnest(parent_df: DataFrame, name: str) -> DataFrame:
    """Explode a nested table into rows of the parent key followed by the element's fields."""
    parent, column = NESTED_TABLES[name]
    exploded_df = parent_df.select(
        CARE_TABLES[parent].key, F.explode(column).alias("element")
    )
    return exploded_df.select(CARE_TABLES[parent].key, "element.*")


def _filter_and_select(
    df: DataFrame, columns: Sequence[Column | str], where: Column | None
) -> DataFrame:
    filtered_df = df if where is None else df.where(where)
    return filtered_df.select(*columns) if columns else filtered_df


class Tables:
    """Provides typed DataFrames by table name.

    Besides stored tables, a name can refer to a nested array (``fact_invoice_line``), a subset of
    a shared table (``dim_plan``, ``fact_usage_data``) or the current state of an event feed
    (``web_sessions``).

    ``read`` loads a stored table. Unless the tables are already ``curated``, they are typed and
    deduplicated on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame | Bucketed],
        *,
        curated: bool = False,
    ):
        apply_defaults(spark)
        self.spark = spark
        self.curated = curated
        # Memoize the reader so that each table's files are listed only once.
        self._stored = cache(read)
        self._opened: dict[str, DataFrame] = {}

    def including(self, derived: Mapping[str, Callable[[], DataFrame]]) -> Tables:
        """Return a view with additional derived tables, such as scores, built on first access."""

        def read(name: str) -> DataFrame | Bucketed:
            return derived[name]() if name in derived else self._stored(name)

        return Tables(self.spark, read, curated=self.curated)

    def per_account(
        self, name: str, rollup: Callable[[Tables], DataFrame]
    ) -> DataFrame:
        """Apply a per-account rollup to one table, avoiding a shuffle if the table is bucketed.

        The few skewed accounts are aggregated across many tasks and then repartitioned into the
        buckets. The result is thus co-partitioned with the accounts and joins without a shuffle.
        """
        table = self._stored(name)
        if not isinstance(table, Bucketed) or table.heavy is None:
            return rollup(self)
        regular_df = rollup(self.including({name: lambda: table.regular}))
        skewed_df = rollup(self.including({name: lambda: table.heavy}))
        return regular_df.union(skewed_df.repartition(table.count, BUCKET_KEY))

    def for_accounts(self, account_ids: str | Iterable[str] | None) -> Tables:
        """Return a view filtered to the given accounts at scan time, or unfiltered for ``None``."""
        if account_ids is None:
            return self
        account_filter = is_in("account_id", account_ids)

        def read(name: str) -> DataFrame:
            df = self._read(name)
            return df.where(account_filter) if "account_id" in df.columns else df

        return Tables(self.spark, read, curated=self.curated)

    def deliveries(self, name: str) -> DataFrame:
        """Return typed rows that may still contain duplicates.

        Use this for a min, a max or an existence check, to avoid the shuffle in :meth:`rows`.
        """
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def rows(
        self, name: str, *columns: Column | str, where: Column | None = None
    ) -> DataFrame:
        """Return the given columns (default: all) of the deduplicated records matching ``where``.

        Rows that share a key are exact duplicates, so the filter and projection can run first.
        Both are pushed down to the scan, and only the remaining data is shuffled to deduplicate.
        """
        spec = CARE_TABLES.get(
            NESTED_TABLES[name].parent if name in NESTED_TABLES else name
        )
        if self.curated or spec is None or not spec.repeats:
            return _filter_and_select(self.deliveries(name), columns, where)
        if spec.key is None:
            # A reading always has an account. Adding the not-null filter that a join would infer
            # gives all uses of the table in a query the same plan, reusing one scan and shuffle.
            readings_df = self._read(name).where(F.col("account_id").isNotNull())
            # Duplicates are rare, so map-side deduplication only wastes memory. Partitioning by
            # circuit also reduces an account's readings to a few partial sums before later shuffles.
            partitioned_df = readings_df.repartition("account_id", "circuit_id")
            return _filter_and_select(curate(partitioned_df, name), columns, where)
        dedup_keys = (
            get_flat_schema(name).names[:2] if name in NESTED_TABLES else [spec.key]
        )
        if not columns:
            return _filter_and_select(
                self.deliveries(name), columns, where
            ).dropDuplicates(dedup_keys)
        selected_names = {column for column in columns if isinstance(column, str)}
        extra_keys = [column for column in dedup_keys if column not in selected_names]
        projected_df = _filter_and_select(
            self.deliveries(name), [*columns, *extra_keys], where
        )
        return projected_df.distinct().drop(*extra_keys)

    def _read(self, name: str) -> DataFrame:
        table = self._stored(name)
        return table.whole() if isinstance(table, Bucketed) else table

    def _open(self, name: str) -> DataFrame:
        if name in NESTED_TABLES:
            parent, column = NESTED_TABLES[name]
            df = self._read(parent)
            temporal_fields = (
                () if self.curated else get_temporal_fields(parent, df.schema)
            )
            parsed_columns = {
                f.name: f.parse(f.name) for f in temporal_fields if f.within == column
            }
            return unnest(df, name).withColumns(parsed_columns)
        if name in SHARED_TABLES:
            spec = SHARED_TABLES[name]
            df = self.rows(
                spec.table, *spec.columns.values(), where=F.expr(spec.condition)
            )
            return df.toDF(*spec.columns)
        if name in FEEDS and not self.curated:
            return FEEDS[name].current(self._read("event_lines"))
        if name in CARE_TABLES and not self.curated:
            return parse_temporal_fields(self._read(name), name)
        return self._read(name)

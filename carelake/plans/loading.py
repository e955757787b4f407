"""Jobs that load landing files into the warehouse: audit, bronze, gold and both event tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from carelake.operators.audit import build_conversion_report
from carelake.plans.inputs import resolve_output_warehouse
from carelake.session import map_concurrently, create_literal_df, create_empty_df
from carelake.sources.buckets import BUCKET_KEY, estimate_bucket_count
from carelake.sources.curation import curate, curate_bucketed
from carelake.sources.event_feeds import LINE_KEY, OUTAGE_EVENTS, WEB_SESSIONS, Feed
from carelake.sources.landing import Landing
from carelake.sources.schemas import (
    CARE_TABLES,
    CHURN_SCORES,
    BOOLEAN,
    RECOMMENDATIONS,
    STRING,
    LONG,
    struct_type,
)
from carelake.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse, count_table_rows

log = logging.getLogger(__name__)

# Score tables may also be delivered, but are never loaded because the build recomputes them.
EXPECTED_TABLES = (*CARE_TABLES, CHURN_SCORES, RECOMMENDATIONS)


def _check_table_presence(landing: Landing, expected: Iterable[str]) -> dict[str, bool]:
    available = landing.names()
    presence = {name: name in available for name in expected}
    if missing := [name for name, present in presence.items() if not present]:
        log.warning("Tables missing from %s: %s", landing.folder, ", ".join(missing))
    return presence


def prepare_warehouse(landing: Landing, warehouse: Warehouse) -> dict[str, bool]:
    """Create the warehouse layers and return whether each expected table is in the landing zone."""
    warehouse.create_layers()
    return _check_table_presence(landing, EXPECTED_TABLES)


def copy_to_bronze(landing: Landing, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Copy the available care tables to bronze unchanged and return the published tables."""
    warehouse.create_layers(BRONZE)
    names = [
        name
        for name, present in _check_table_presence(landing, CARE_TABLES).items()
        if present
    ]
    raw_dfs = map_concurrently(warehouse.spark, landing.read_checked, names)
    bronze_dfs = warehouse.publish_all(
        {(BRONZE, name): df for name, df in zip(names, raw_dfs)}
    )
    return dict(zip(names, bronze_dfs))


def promote_to_gold(
    warehouse: Warehouse, buckets: int | None = None
) -> dict[str, DataFrame]:
    """Curate the bronze care tables into gold and return the published tables.

    Accounts and their fact tables are bucketed by account. ``buckets`` defaults to a count
    estimated from table size; pass 0 to range-partition by account instead.
    """
    warehouse.create_layers(SILVER, GOLD)
    names = [name for name in warehouse.names(BRONZE) if name in CARE_TABLES]
    if missing := [name for name in CARE_TABLES if name not in names]:
        log.warning("Tables missing from the bronze layer: %s", ", ".join(missing))
    spark, bronze_dfs = warehouse.spark, {}

    def read_and_estimate_buckets(name: str) -> int:
        bronze_dfs[name] = warehouse.read(BRONZE, name)
        return estimate_bucket_count(bronze_dfs[name], warehouse.location(BRONZE, name))

    bucket_counts = dict(
        zip(names, map_concurrently(spark, read_and_estimate_buckets, names))
    )
    parallelism = spark.sparkContext.defaultParallelism
    if buckets is None:
        buckets = max([parallelism, *bucket_counts.values()])

    def promote_table(name: str) -> StructType:
        raw_df = bronze_dfs[name]
        if not buckets or BUCKET_KEY not in raw_df.columns:
            num_partitions = (
                max(bucket_counts[name], parallelism)
                if bucket_counts[name] > 1
                else None
            )
            return staged.add(
                GOLD, name, curate(raw_df, name, clustered=True, ranges=num_partitions)
            ).schema
        bucketed_table = curate_bucketed(raw_df, name, buckets)
        staged.add_bucketed(GOLD, name, bucketed_table)
        return bucketed_table.regular.schema

    with warehouse.replacement() as staged:
        schemas = map_concurrently(warehouse.spark, promote_table, names)
    gold_dfs = warehouse.read_all(
        {(GOLD, name): schema for name, schema in zip(names, schemas)}
    )
    return dict(zip(names, gold_dfs))


def load_feed(
    feed: Feed, landing: Landing, warehouse: Warehouse, create_only: bool = False
) -> DataFrame:
    """Overwrite a feed's gold table with the current state of its records.

    Malformed lines are quarantined in the bronze table ``<feed>_rejected``. An empty feed more
    likely indicates a failed delivery than a period with no events, so the table is left unchanged.
    """
    spark = warehouse.spark
    if not create_only:
        lines_df = (
            landing.read("event_lines") if "event_lines" in landing.names() else None
        )
        if lines_df is not None and not feed.lines(lines_df).isEmpty():
            rejected_df = (
                feed.rejected(lines_df).select(*LINE_KEY, "raw_line").distinct()
            )
            tables = {
                (GOLD, feed.name): feed.current(lines_df),
                (BRONZE, f"{feed.name}_rejected"): rejected_df,
            }
            return warehouse.publish_all(tables)[0]
        log.warning("Feed %s has no lines; its table is left as it is", feed.name)
    if warehouse.has(GOLD, feed.name):
        return warehouse.read(GOLD, feed.name)
    return warehouse.publish(GOLD, feed.name, create_empty_df(spark, feed.schema))


def landing_audit(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Create the warehouse layers and report which expected tables are present, without loading.

    Logs a warning for missing tables. Raises an error if the landing folder cannot be listed.
    """
    presence = prepare_warehouse(
        Landing(spark, landing), resolve_output_warehouse(spark, output)
    )
    return create_literal_df(
        spark, presence.items(), struct_type(table_name=STRING, present=BOOLEAN)
    )


def bronze_load(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Copy each landing table to bronze and report its row count and column names."""
    bronze_dfs = copy_to_bronze(
        Landing(spark, landing), resolve_output_warehouse(spark, output)
    )
    report = [
        (name, count, bronze_dfs[name].columns)
        for name, count in count_table_rows(bronze_dfs).items()
    ]
    schema = struct_type(
        table_name=STRING, row_count=LONG, column_names=ArrayType(STRING)
    )
    return create_literal_df(spark, report, schema)


def gold_curate(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Load bronze, promote it to typed gold tables, and return a date conversion report.

    ``buckets`` overrides the number of account buckets; 0 disables bucketing.
    """
    warehouse = resolve_output_warehouse(spark, output)
    bronze_dfs = copy_to_bronze(Landing(spark, landing), warehouse)
    return build_conversion_report(
        spark, bronze_dfs, promote_to_gold(warehouse, buckets)
    )


def outage_events_load(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    create_only: bool = False,
) -> DataFrame:
    """Publish the current state of each customer outage event, quarantining malformed lines."""
    warehouse = resolve_output_warehouse(spark, output)
    return load_feed(OUTAGE_EVENTS, Landing(spark, landing), warehouse, create_only)


def web_sessions_load(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    create_only: bool = False,
) -> DataFrame:
    """Publish one typed row per web session, quarantining malformed lines."""
    warehouse = resolve_output_warehouse(spark, output)
    return load_feed(WEB_SESSIONS, Landing(spark, landing), warehouse, create_only)


def tables_replace(spark: SparkSession, warehouse: str, tables: dict) -> DataFrame:
    """Replace a group of published tables atomically. On error, none are replaced.

    ``tables`` maps names such as ``gold.fact_invoice`` to a Parquet folder or a DataFrame. The
    existing tables stay readable until all new ones are written. Returns the new row counts.
    """
    replacements = {
        tuple(name.split(".")): (
            spark.read.parquet(path_or_df)
            if isinstance(path_or_df, str)
            else path_or_df
        )
        for name, path_or_df in tables.items()
    }
    counts = count_table_rows(
        dict(zip(tables, Warehouse(spark, warehouse).publish_all(replacements)))
    )
    return create_literal_df(
        spark, counts.items(), struct_type(table_name=STRING, row_count=LONG)
    )


def warehouse_recover(spark: SparkSession, warehouse: str) -> DataFrame:
    """Restore tables left mid-swap by a crashed run and return their names.

    Jobs can locate those tables without recovery; this is for tools that read the folders
    directly. It must not run while a job is publishing.
    """
    restored = [(name,) for name in Warehouse(spark, warehouse).recover()]
    return create_literal_df(spark, restored, struct_type(table_name=STRING))

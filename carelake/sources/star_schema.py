"""Conversions between the landed tables and a flat star schema with one table per record type."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.numeric import exact_sum, rounded_mean
from carelake.functions.text import to_json_object
from carelake.session import union_by_name
from carelake.sources.landing import Landing
from carelake.sources.schemas import (
    LANDED_SCHEMAS,
    NESTED_TABLES,
    SHARED_TABLES,
    get_flat_schema,
)
from carelake.sources.tables import unnest

Reader = Callable[[str], DataFrame]


def read_flattened(landing: Landing, name: str) -> DataFrame:
    """Read a landed table without its arrays, or explode one as a table. Values stay raw."""
    if name in NESTED_TABLES:
        return unnest(landing.read(NESTED_TABLES[name].parent), name)
    return landing.read(name).select(*get_flat_schema(name).names)


def _union_shared_tables(read: Reader, table: str) -> DataFrame:
    """Union the flat tables that map to one landed table, using that table's column names."""
    return union_by_name(
        read(name).withColumnsRenamed(spec.columns).withColumn("kind", F.lit(spec.kind))
        for name, spec in SHARED_TABLES.items()
        if spec.table == table
    )


def _merge_daily_series(series_df: DataFrame) -> DataFrame:
    """Aggregate each account's separate daily series into daily readings for a single circuit."""
    quality_columns = ("latency_ms", "packet_loss_pct", "uptime_pct")
    return (
        series_df.distinct()
        .groupBy("account_id", "reading_date")
        .agg(
            exact_sum("gb_used").alias("gb_used"),
            F.sum("minutes_used").alias("minutes_used"),
            *(rounded_mean(name, 2).alias(name) for name in quality_columns),
        )
        .withColumn("circuit_id", F.lit(1).cast("long"))
    )


def assemble_landed_table(read: Reader, name: str) -> DataFrame:
    """Build a care table with its landed schema from flat tables, any of which may be empty.

    Child records are nested in their parent's row, so children without a parent are dropped; see
    :func:`find_orphan_records`. The catalog and readings may each come as one table or several.
    """
    df = read(name)
    if name == "dim_catalog":
        df = union_by_name([df, _union_shared_tables(read, name)])
    if name == "fact_daily_reading":
        df = union_by_name([df, _merge_daily_series(_union_shared_tables(read, name))])
    for child, (parent, column) in NESTED_TABLES.items():
        if parent == name:
            join_key, *fields = get_flat_schema(child).names
            child_array = F.sort_array(F.collect_list(F.struct(*fields))).alias(column)
            children_df = (
                read(child)
                .dropna(subset=[join_key])
                .distinct()
                .groupBy(join_key)
                .agg(child_array)
            )
            df = df.join(children_df, join_key, "left")
    return df.select(*LANDED_SCHEMAS[name].names)


def find_orphan_records(read: Reader) -> DataFrame:
    """Return child records with no matching parent, each as JSON with its ``table_name``."""

    def find_table_orphans(child: str, parent: str) -> DataFrame:
        join_key = get_flat_schema(child).names[0]
        orphans_df = (
            read(child)
            .join(read(parent).select(join_key), join_key, "left_anti")
            .distinct()
        )
        return orphans_df.select(
            F.lit(child).alias("table_name"), to_json_object("*").alias("record")
        )

    return union_by_name(
        find_table_orphans(child, parent)
        for child, (parent, _) in NESTED_TABLES.items()
    )

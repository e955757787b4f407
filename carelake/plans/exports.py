"""Flat-file export and import jobs, and the offline profile built from CSV files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import cache
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from carelake.operators import event_files
from carelake.operators.audit import build_content_report
from carelake.operators.profile import build_profiles
from carelake.plans.inputs import AS_OF
from carelake.session import map_concurrently, create_literal_df
from carelake.sources import files, staging
from carelake.sources.event_feeds import FEEDS
from carelake.sources.flat_files import (
    FORMATS,
    CsvFolder,
    PackedCsvFiles,
    open_flat_folder,
)
from carelake.sources.landing import Landing
from carelake.sources.schemas import (
    CARE_TABLES,
    CHURN_SCORES,
    NESTED_TABLES,
    SHARED_TABLES,
    STRING,
    LONG,
    get_flat_schema,
    struct_type,
)
from carelake.sources.star_schema import (
    assemble_landed_table,
    read_flattened,
    find_orphan_records,
)
from carelake.sources.warehouse import count_table_rows
from carelake.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

EXPORTED_TABLES = (*CARE_TABLES, *NESTED_TABLES)
MANIFEST_FILE = "manifest.json"
PACKED_TABLES = "flat_files"
PACKED_EVENTS = "event_files"
ORPHANS = "orphans"

OFFLINE_COLUMNS = (
    "customer_id",
    "account_id",
    "first_name",
    "last_name",
    "account_status",
    "autopay",
    "city",
    "zip",
    "active_products",
    "total_mrc",
    "last_invoice_amount",
    "last_invoice_due",
    "last_invoice_paid",
    "last_invoice_is_first_bill",
    "open_balance",
    "risk_band",
)


def tables_export(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    as_of: date = AS_OF,
    formats: Sequence[str] = tuple(FORMATS),
) -> DataFrame:
    """Export the raw tables and their nested arrays as flat CSV, Parquet or both, with a manifest.

    Row counts come from reading the written files back. The export fully replaces the previous
    one, including tables in formats no longer requested. On failure, the previous export is kept.
    """
    source = Landing(spark, landing)
    folder = resolve_output_folder(spark, output, "export")
    targets = {
        fmt: open_flat_folder(spark, f"{folder}/{fmt}", fmt)
        for fmt in formats or FORMATS
    }
    formats = list(targets)
    exports = list(product(formats, EXPORTED_TABLES))
    superseded_paths = map("/".join, product(FORMATS, EXPORTED_TABLES))
    with staging.replacement(
        spark, folder, depth=2, superseded=superseded_paths
    ) as staging_dir:

        def export_table(file_format: str, name: str) -> None:
            target = open_flat_folder(
                spark, f"{staging_dir}/{file_format}", file_format
            )
            target.write(name, read_flattened(source, name))

        map_concurrently(spark, lambda export: export_table(*export), exports)
        # Clear the manifest before the swap so it is not stale while the new tables are counted.
        files.write_json(spark, f"{folder}/{MANIFEST_FILE}", {})
    exported_dfs = map_concurrently(
        spark, lambda export: targets[export[0]].read(export[1]), exports
    )
    counts = count_table_rows(dict(zip(exports, exported_dfs)))

    entries = {
        name: {
            "rows": counts[formats[-1], name],
            "columns": get_flat_schema(name).names,
        }
        for name in EXPORTED_TABLES
    }
    total_rows = sum(entry["rows"] for entry in entries.values())
    manifest = {
        "as_of": str(as_of),
        "formats": formats,
        "tables": entries,
        "total_rows": total_rows,
    }
    files.write_json(spark, f"{folder}/{MANIFEST_FILE}", manifest)

    report = [
        (
            name,
            entry["columns"],
            *(counts.get((fmt, name)) for fmt in FORMATS),
            total_rows,
        )
        for name, entry in entries.items()
    ]
    schema = struct_type(
        table_name=STRING,
        column_names=ArrayType(STRING),
        csv_rows=LONG,
        parquet_rows=LONG,
        total_rows=LONG,
    )
    return create_literal_df(spark, report, schema)


def tables_import(
    spark: SparkSession,
    folder: str,
    landing: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Import flat tables into a landing folder and return a per-column content report.

    ``folder`` contains either a ``flat_files`` table with one CSV file per row, or the flat tables
    themselves. The input may be an export, or a star schema with separate tables for products,
    plans, devices, promotions, data usage, voice usage and service metrics. The import replaces
    any previous one. Child records without a parent are written to the ``orphans`` table.
    """
    source = Landing(spark, folder)
    if PACKED_TABLES in source.names():
        flat_source = PackedCsvFiles(source.read_as_stored(PACKED_TABLES))
    else:
        flat_source = open_flat_folder(spark, folder, file_format)
        if not flat_source.holds(list(CARE_TABLES)):
            raise ValueError(f"{folder} holds none of the care tables")
    available = flat_source.holds([*EXPORTED_TABLES, *SHARED_TABLES])
    combined_tables = {name: spec.table for name, spec in SHARED_TABLES.items()}
    expected = [
        name
        for name in (*EXPORTED_TABLES, *combined_tables)
        if name not in combined_tables.values()
    ]
    if missing := [
        name
        for name in expected
        if name not in available and combined_tables.get(name) not in available
    ]:
        log.warning("Tables absent from %s: %s", folder, ", ".join(missing))

    target = Landing(spark, resolve_output_folder(spark, landing, "landing"))
    read_table = cache(flat_source.read)
    tables = map_concurrently(
        spark, lambda name: assemble_landed_table(read_table, name), CARE_TABLES
    )
    target.replace(
        dict(zip(CARE_TABLES, tables)) | {ORPHANS: find_orphan_records(read_table)}
    )
    return build_content_report(
        {name: target.read(name).drop("circuit_id") for name in CARE_TABLES}
    )


def event_files_import(
    spark: SparkSession, folder: str, landing: str | None = None
) -> DataFrame:
    """Import the CSV files of both event feeds as numbered lines for the event load jobs.

    ``folder`` contains either an ``event_files`` table with one file per row, or the files
    themselves: ``outage_events*.csv`` and ``web_sessions*.csv``. Overwrites the landing folder's
    ``event_lines`` table and returns the stored rows.
    """
    source = Landing(spark, folder)
    if PACKED_EVENTS in source.names():
        lines_df = event_files.split_contents_into_lines(
            source.read_as_stored(PACKED_EVENTS)
        )
    else:
        lines_df = event_files.number_file_lines(
            spark.read.text(folder, pathGlobFilter="*.csv")
        )
    target = Landing(spark, resolve_output_folder(spark, landing, "landing"))
    target.replace({"event_lines": lines_df})
    stored_df = target.read("event_lines")
    for feed in sorted(FEEDS.keys() - stored_df.agg(F.collect_set("feed")).first()[0]):
        log.warning("%s has no lines of the feed %s", folder, feed)
    return stored_df


def offline_profile(
    spark: SparkSession, csv_folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a reduced profile directly from CSV tables, treating missing tables as empty."""
    csv_source = CsvFolder(spark, csv_folder)
    scores_df = csv_source.read(CHURN_SCORES)
    return build_profiles(
        csv_source.tables(), as_of, scores=scores_df, columns=OFFLINE_COLUMNS
    )

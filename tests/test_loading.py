"""Tests for the landing audit and for loading the bronze, gold and event tables."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelake.plans import loading
from carelake.sources.event_feeds import OUTAGE_EVENTS
from carelake.sources.landing import SchemaMismatchError
from carelake.sources.schemas import CARE_TABLES
from carelake.sources.warehouse import MissingTableError, Warehouse
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    records,
    settings,
    write_table,
)


def test_audit_matches_exact_names_and_warns_on_missing_tables(
    spark, tmp_path, output, caplog
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "dim_account").mkdir(parents=True)
    for name in (
        "dim_customer.parquet",
        "DIM_CATALOG.parquet",
        "fact_outage.csv",
        "notes",
    ):
        (landing_dir / name).touch()
    present = collect_by_key(
        loading.landing_audit(spark, str(landing_dir), output), "table_name", "present"
    )
    assert len(present) == 13
    assert {name for name in present if present[name]} == {
        "dim_account",
        "dim_customer",
    }
    assert {path.name for path in Path(output).iterdir()} == {
        "bronze",
        "silver",
        "gold",
    }
    assert "fact_outage" in caplog.text


def test_audit_fails_if_directory_cannot_be_listed(spark, tmp_path):
    with pytest.raises(OSError, match="Cannot list .*nowhere"):
        loading.landing_audit(spark, str(tmp_path / "nowhere"))


def test_bronze_overwrites_tables_with_exact_copy_of_source(spark, awkward, output):
    warehouse = Warehouse(spark, output)
    warehouse.publish("bronze", "fact_invoice", spark.range(5))
    report = collect_by_key(loading.bronze_load(spark, awkward, output), "table_name")
    assert set(report) == set(CARE_TABLES)
    for name, row in report.items():
        source = pq.read_table(f"{awkward}/{name}.parquet")
        assert (row["row_count"], row["column_names"]) == (
            source.num_rows,
            source.column_names,
        )
        assert_same_rows(records(warehouse.read("bronze", name)), source.to_pylist())


def test_bronze_loads_available_tables_and_logs_missing_ones(spark, tmp_path, caplog):
    write_table(tmp_path / "dim_customer/part-1.parquet", "dim_customer", [])
    assert collect_by_key(
        loading.bronze_load(spark, str(tmp_path)), "table_name", "row_count"
    ) == {"dim_customer": 0}
    assert "dim_account" in caplog.text


def test_bronze_rejects_column_type_mismatch(spark, tmp_path):
    pq.write_table(
        pa.table({"geo_id": ["G"], "zip": [1234]}), tmp_path / "dim_geography.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="zip is bigint, not string"):
        loading.bronze_load(spark, str(tmp_path))


def test_gold_ignores_missing_date_column(spark, tmp_path, output):
    accounts = pa.table(
        {"account_id": ["A"], "open_date": ["2026-01-02"], "colour": ["red"]}
    )
    pq.write_table(accounts, tmp_path / "dim_account.parquet")
    report_df = loading.gold_curate(spark, str(tmp_path), output)
    assert collect_by_key(report_df, "column_name", "earliest") == {
        "open_date": datetime(2026, 1, 2)
    }
    assert records(Warehouse(spark, output).read("gold", "dim_account")) == [
        {"account_id": "A", "open_date": date(2026, 1, 2), "colour": "red"}
    ]
    assert list(Path(output, "silver").iterdir()) == []


def test_gold_keeps_rows_that_differ_only_in_invalid_dates(spark, landing, output):
    days = ["n/a", "n/a", "", None]
    readings = [
        {"account_id": "A", "circuit_id": 1, "reading_date": day} for day in days
    ]
    report_df = loading.gold_curate(spark, landing(fact_daily_reading=readings), output)
    row = collect_by_key(report_df, "column_name")["reading_date"]
    assert (row["value_count"], row["null_count"], row["bad_count"]) == (3, 3, 2)


def test_invalid_nested_timestamps_are_counted_after_deduplication(spark, landing):
    appointments = [{"appointment_id": name, "window_start": "soon"} for name in "12"]
    work_order = {"work_order_id": "W", "account_id": "A", "appointments": appointments}
    report_df = loading.gold_curate(
        spark, landing(fact_work_order=[work_order, work_order])
    )
    assert (
        collect_by_key(report_df, "column_name", "bad_count")[
            "appointments.window_start"
        ]
        == 2
    )


@pytest.mark.parametrize("buckets", [None, 0])
def test_gold_sorts_by_account_and_splits_large_account_across_files(
    spark, awkward, output, buckets
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        loading.gold_curate(spark, awkward, output, buckets)
    part_files = sorted(Path(output, "gold", "fact_daily_reading").glob("*.parquet"))
    ids_per_file = [
        pq.read_table(path)["account_id"].to_pylist() for path in part_files
    ]
    # Bucketed output is sorted within each file. Unbucketed output is also sorted across files.
    assert all(
        ids == sorted(ids)
        for ids in ([sum(ids_per_file, [])] if buckets == 0 else ids_per_file)
    )
    assert sum("A1" in ids for ids in ids_per_file) >= 3


def make_outage_lines(file_name, *raw_lines):
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "feed": "outage_events",
            "raw_line": raw_line,
        }
        for line_no, raw_line in enumerate(["header" + "," * 10, *raw_lines], start=1)
    ]


def test_last_line_replaces_entire_event_and_malformed_lines_are_rejected(
    spark, landing, output
):
    # The malformed lines are synthetic test data.
    earlier = make_outage_lines(
        "10.csv", "E1,C1,,2026-06-01 10:00,,,Detected,,5,,true", "", None
    )
    later = make_outage_lines(
        "9.csv", "E1,,,soon,,,Resolved,,5.5,,TRUE", "E1,short", "," * 10
    )
    landing_dir = landing(event_lines=later + earlier + later)
    for _ in range(2):
        (event,) = records(loading.outage_events_load(spark, landing_dir, output))
    assert {name: value for name, value in event.items() if value is not None} == {
        "event_id": "E1",
        "status": "Resolved",
        "duration_minutes": 5.5,
        "reported_by_customer": True,
    }
    rejected_df = Warehouse(spark, output).read("bronze", "outage_events_rejected")
    assert collect_by_key(rejected_df, "line_no", "file_name") == {
        3: "9.csv",
        4: "9.csv",
    }


def test_empty_feed_leaves_table_unchanged(spark, landing, output, caplog):
    landing_dir = landing(event_lines=make_outage_lines("1.csv", "E1" + "," * 10))
    created_df = loading.outage_events_load(
        spark, landing_dir, output, create_only=True
    )
    assert (created_df.count(), created_df.schema) == (0, OUTAGE_EVENTS.schema)
    loading.outage_events_load(spark, landing_dir, output)
    assert (
        loading.outage_events_load(spark, landing_dir, output, create_only=True).count()
        == 1
    )
    assert loading.outage_events_load(spark, landing(), output).count() == 1
    assert "has no lines" in caplog.text


def test_warehouse_supports_partitioned_orc(spark, output):
    warehouse = Warehouse(spark, output, "orc")
    df = spark.range(4).selectExpr("id", "id % 2 AS side")
    warehouse.publish("silver", "parts", df, partition_by=["side"])
    assert collect_by_key(warehouse.read("silver", "parts"), "id", "side") == {
        0: 0,
        1: 1,
        2: 0,
        3: 1,
    }


def test_warehouse_rejects_path_traversal_in_table_name(spark, output):
    with pytest.raises(ValueError, match="Not a valid table name"):
        Warehouse(spark, output).publish("gold", "..", spark.range(1))


def test_partially_written_table_is_treated_as_missing(spark, output):
    write_table(f"{output}/gold/dim_customer/part-0.parquet", "dim_customer", [])
    with pytest.raises(MissingTableError, match="gold.dim_customer"):
        Warehouse(spark, output).read("gold", "dim_customer")

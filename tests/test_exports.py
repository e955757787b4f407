"""Tests for flat-file exports and imports, including the CSV readers."""

import csv
import io
import itertools
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from carelake.plans import billing, exports, graph, reporting
from carelake.sources import flat_files
from carelake.sources.flat_files import CsvFolder, PackedCsvFiles
from carelake.sources.landing import Landing
from carelake.sources.schemas import CARE_TABLES, get_flat_schema
from carelake.sources.star_schema import read_flattened
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    records,
    settings,
    run_sql_spec,
)


def test_csv_and_parquet_exports_round_trip(spark, awkward, output):
    report = collect_by_key(exports.tables_export(spark, awkward, output), "table_name")
    manifest = json.loads(Path(output, "manifest.json").read_text())
    assert len(report) == 15
    assert (manifest["as_of"], manifest["formats"]) == (
        "2026-06-30",
        ["csv", "parquet"],
    )
    assert report["fact_offer"]["column_names"][:2] == ["account_id", "offer_id"]
    total_rows = sum(row["parquet_rows"] for row in report.values())
    for name, row in report.items():
        source_rows = records(read_flattened(Landing(spark, awkward), name))
        assert row["csv_rows"] == row["parquet_rows"] == len(source_rows)
        assert row["total_rows"] == manifest["total_rows"] == total_rows
        assert manifest["tables"][name] == {
            "rows": len(source_rows),
            "columns": list(source_rows[0]),
        }
        assert_same_rows(
            records(spark.read.parquet(f"{output}/parquet/{name}")), source_rows
        )
        expected_csv_rows = [
            {k: None if v == "" else v for k, v in record.items()}
            for record in source_rows
        ]
        assert_same_rows(
            records(CsvFolder(spark, f"{output}/csv").read(name)), expected_csv_rows
        )


def test_csv_round_trip_preserves_special_characters(spark, landing, output):
    special_chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "a",
        "\u2028",
        "\ufeff",
        "\0",
    ]
    names = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=size)
    ]
    rows = [
        {"customer_id": f"{n:05}", "first_name": name} for n, name in enumerate(names)
    ]
    csv_folder = CsvFolder(spark, output)
    csv_folder.write(
        "dim_customer", Landing(spark, landing(dim_customer=rows)).read("dim_customer")
    )
    actual_df = csv_folder.read("dim_customer", ["customer_id", "first_name"])
    assert actual_df.count() == len(rows)
    assert_same_rows(records(actual_df), rows)


def test_single_format_export_replaces_previous_export(spark, landing, output):
    customers = [{"customer_id": "C1"}, {"customer_id": "C2"}]
    exports.tables_export(spark, landing(dim_customer=customers), output)
    Path(output, "parquet", "notes.txt").touch()
    subset_dir = landing(dim_customer=customers[:1])
    report_df = exports.tables_export(spark, subset_dir, output, formats=["csv"])
    row = collect_by_key(report_df, "table_name")["dim_customer"]
    assert (row["csv_rows"], row["parquet_rows"], row["total_rows"]) == (1, None, 1)
    assert [path.name for path in Path(output, "parquet").iterdir()] == ["notes.txt"]
    with pytest.raises(ValueError, match="xml"):
        exports.tables_export(spark, landing(), output, formats=["xml"])


def test_failed_export_preserves_previous_export(spark, landing, tmp_path, output):
    exports.tables_export(spark, landing(), output, formats=["parquet"])
    manifest = Path(output, "manifest.json").read_text()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        exports.tables_export(
            spark, str(tmp_path / "nowhere"), output, formats=["parquet"]
        )
    assert Path(output, "manifest.json").read_text() == manifest
    assert len(list(Path(output).glob("parquet/*/_SUCCESS"))) == 15


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_export_then_import_produces_equivalent_landing_zone(
    spark, awkward, output, file_format
):
    exports.tables_export(spark, awkward, output, formats=[file_format])
    landing_dir = f"{output}/landing"
    report_df = exports.tables_import(
        spark, f"{output}/{file_format}", landing_dir, file_format
    )
    counts_df = (
        report_df.where("column_name NOT LIKE '%.%'")
        .select("table_name", "value_count")
        .distinct()
    )
    assert collect_by_key(counts_df, "table_name", "value_count") == {
        name: Landing(spark, awkward).read(name).count() for name in CARE_TABLES
    }
    for job in (billing.billing_lines, graph.graph_account_appointments):
        assert_same_rows(
            records(job(spark, landing_dir)), run_sql_spec(job.__name__, awkward)
        )


def test_imports_star_schema_with_separate_catalog_and_usage_tables(
    spark, tmp_path, output
):
    files = {
        "dim_account": "account_id,customer_id\nA,C\n",
        "dim_device": "device_id,model,type,monthly_price\nD,Gateway,modem,5.0\n",
        "fact_usage_data": "account_id,usage_date,gb_used\nA,2026-06-01,1.5\nA,2026-06-02,2\n",
        "fact_service_metric": "account_id,metric_date,uptime_pct\nA,2026-06-01,99.25\n",
    }
    with pytest.raises(ValueError, match="none of the care tables"):
        exports.tables_import(spark, str(tmp_path), output)
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_text(content)
    for _ in range(2):
        exports.tables_import(spark, str(tmp_path), output)

    def run_query(query):
        return set(map(tuple, reporting.run_sql(spark, output, query).collect()))

    assert run_query("SELECT * FROM dim_device") == {("D", "Gateway", "modem", 5)}
    assert run_query("SELECT gb_used, uptime_pct FROM fact_daily_reading") == {
        (1.5, 99.25),
        (2, None),
    }
    assert run_query(
        "SELECT sum(gb_used), day(max(usage_date)) FROM fact_usage_data"
    ) == {(3.5, 2)}


def test_event_import_preserves_line_numbers_across_file_splits(
    spark, tmp_path, output
):
    raw_lines = ["header", "", *(f"E{n % 50},,,,,,step {n},,,," for n in range(3_000))]
    (tmp_path / "outage_events_1.csv").write_bytes("\r\n".join(raw_lines).encode())
    (tmp_path / "notes.csv").write_text("ignored")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        for _ in range(2):
            lines_df = exports.event_files_import(
                spark, str(tmp_path), f"{output}/landing"
            )
    assert collect_by_key(lines_df, "line_no", "raw_line") == dict(
        enumerate(raw_lines, start=1)
    )
    landing_zone = Landing(spark, f"{output}/landing")
    assert (
        collect_by_key(
            landing_zone.tables().rows("outage_events"), "event_id", "status"
        )["E7"]
        == "step 2957"
    )


@pytest.mark.parametrize("as_table", [True, False])
def test_event_import_splits_lines_only_on_cr_or_lf(spark, tmp_path, caplog, as_table):
    # These malformed files are synthetic test data.
    contents = {
        "web_sessions 1+.csv": '\ufeffa\r\n"b\rc\x0c\u2028 \n\n\ufeffd',
        "web_sessions_2.csv": "x\nx\n\r",
        "web_sessions_3.csv": "",
        "web_sessions_4.CSV": "ignored",
        "Outage_events.csv": "ignored",
    }
    if as_table:
        names = [*contents, "web_sessions_5.csv"]
        texts = [*contents.values(), None]
        packed_table = pa.table({"file_name": names * 2, "content": texts * 2})
        pq.write_table(packed_table, tmp_path / "event_files.parquet")
    else:
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content.encode())
    first_file_lines = enumerate(["a", '"b', "c\x0c\u2028 ", "", "\ufeffd"], start=1)
    second_file_lines = enumerate(["x", "x", ""], start=1)
    assert sorted(
        map(tuple, exports.event_files_import(spark, str(tmp_path)).collect())
    ) == [
        *(
            ("web_sessions 1+.csv", line_no, "web_sessions", line)
            for line_no, line in first_file_lines
        ),
        *(
            ("web_sessions_2.csv", line_no, "web_sessions", line)
            for line_no, line in second_file_lines
        ),
    ]
    assert "no lines of the feed outage_events" in caplog.text


def test_packed_csv_parsing_matches_stdlib_csv(spark, sample):
    files = pq.read_table(f"{sample}/flat_files.parquet").to_pylist()
    packed_files = PackedCsvFiles(spark.read.parquet(f"{sample}/flat_files.parquet"))
    type_parsers = {
        "string": str,
        "bigint": int,
        "double": float,
        "boolean": "True".__eq__,
    }
    for name in (
        "dim_customer",
        "fact_work_order",
        "fact_feedback",
        "fact_invoice_line",
    ):
        column_parsers = {
            field.name: type_parsers[field.dataType.simpleString()]
            for field in get_flat_schema(name)
        }
        expected = [
            {
                column: parse(row[column]) if row[column] else None
                for column, parse in column_parsers.items()
            }
            for file in files
            if file["table_name"] == name
            for row in csv.DictReader(io.StringIO(file["content"] or "", newline=""))
        ]
        assert_same_rows(records(packed_files.read(name)), expected)


def test_import_nests_child_rows_quarantines_orphans_and_reports_stats(
    spark, tmp_path, output, caplog
):
    contents = [
        (
            "dim_account",
            'autopay,account_id,x\r\nTrue,"A ""1"",\n",\\\r\nTrue,"A ""1"",\n",\\\r\n',
        ),
        ("dim_account", 'autopay,account_id,x\n"", é\\,\n'),
        ("dim_account", None),
        (
            "fact_offer",
            "offer_id,account_id\n" + 'O1,"A ""1"",\n"\n' * 2 + "O2,gone\nO3,\n",
        ),
        ("dim_device", "device_id,model,monthly_price\nD1,Hub,0.1\nD2,Box,0.2\n"),
        ("unknown", "a\n1\n"),
    ]
    packed_table = pa.table(list(zip(*contents)), ["table_name", "content"])
    pq.write_table(packed_table, tmp_path / "flat_files.parquet")
    report = {
        row[:2]: row[2:]
        for row in exports.tables_import(spark, tmp_path, output).collect()
    }
    assert report["dim_account", "account_id"] == (3, 0, 17)
    assert report["dim_account", "autopay"] == (3, 1, 2)
    assert report["dim_account", "offers.offer_id"] == (2, 0, 4)
    assert report["dim_account", "offers.status"] == (2, 2, 0)
    assert report["dim_catalog", "price"] == (2, 0, 0.3)
    assert report["fact_invoice", "invoice_lines.amount"] == (0, 0, 0)
    assert (
        "fact_daily_reading",
        "circuit_id",
    ) not in report and "dim_plan" in caplog.text
    orphans = spark.read.parquet(f"{output}/orphans").collect()
    assert {(name, json.loads(record)["offer_id"]) for name, record in orphans} == {
        ("fact_offer", "O2"),
        ("fact_offer", "O3"),
    }


def test_missing_csv_table_reads_as_empty_dataframe(spark, output):
    empty_df = CsvFolder(spark, output).read("fact_invoice")
    assert (empty_df.count(), empty_df.schema) == (0, get_flat_schema("fact_invoice"))


def test_offline_profile_from_export_matches_customer_360(spark, awkward, output):
    exports.tables_export(spark, awkward, output, formats=["csv"])
    expected = [
        {
            name: None if row[name] == "" else row[name]
            for name in exports.OFFLINE_COLUMNS
        }
        | {"risk_band": None}
        for row in run_sql_spec("customer_360", awkward)
    ]
    assert_same_rows(records(exports.offline_profile(spark, f"{output}/csv")), expected)


def test_offline_profile_resolves_csv_columns_by_header(spark, tmp_path):
    files = {
        "dim_customer": "last_name,customer_id\r\nLee,C1\r\n",
        "dim_account": "account_id,note,customer_id,autopay\nA1,x,C1,1\nA2,y,C1,yes\nA3,z,C1,\n",
        "ml_churn_score": "account_id,risk_band\nA2,High\n",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    profiles = records(
        exports.offline_profile(spark, str(tmp_path)).orderBy("account_id")
    )
    assert [
        (row["last_name"], row["autopay"], row["risk_band"]) for row in profiles
    ] == [
        ("Lee", True, None),
        ("Lee", False, "High"),
        ("Lee", None, None),
    ]


def test_packed_csv_task_count_scales_with_content_size(spark, monkeypatch):
    num_tasks = spark.sparkContext.defaultParallelism + 12
    contents = [("dim_account", f"account_id\n{n:08}\n") for n in range(25 * num_tasks)]
    monkeypatch.setattr(flat_files, "PACKED_BYTES_PER_TASK", 500)
    packed_files = PackedCsvFiles(
        spark.createDataFrame(contents, ["table_name", "content"])
    )
    accounts_df = packed_files.read("dim_account")
    assert len(accounts_df.inputFiles()) == num_tasks
    assert sorted(collect_by_key(accounts_df, "account_id")) == [
        f"{n:08}" for n in range(25 * num_tasks)
    ]

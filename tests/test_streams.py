"""Test that streams match batch results despite late files, duplicates, restarts and crashes."""

import os
import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from carelake.jobs import jobs
from carelake.sources import slots
from carelake.sources.incremental import AppendTable, UpsertTable, read_table
from carelake.sources.schemas import LANDED_SCHEMAS, STRING, LONG, struct_type
from carelake.sources.workspace import materialize
from carelake.streaming.runner import TriggerConfig, StreamingJob
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    records,
    run_sql_spec,
    write_table,
)

STREAMED_TABLES = {
    "stream_event_ingest": "event_lines",
    "stream_outage_upsert": "event_lines",
    "stream_customer_event_trend": "event_lines",
    "stream_click_sessions": "events",
    "stream_outage_impacts": "fact_outage",
    "stream_message_routing": "fact_contact",
    "stream_profile_refresh": "fact_invoice",
    "stream_area_health": "fact_daily_reading",
}
ONE_FILE_PER_BATCH = TriggerConfig(bytes_per_batch=1)


def inject_crash_before_commit(monkeypatch, failing_batch_id):
    """Make streams fail after writing the given batch but before the checkpoint commit."""
    original_run = StreamingJob.run

    def run_until_crash(stream, rows, store, mode="append"):
        def write_then_crash(batch_df, batch_id):
            store(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise ConnectionError("simulated crash")

        original_run(stream, rows, write_then_crash, mode)

    monkeypatch.setattr(StreamingJob, "run", run_until_crash)


def get_file_mtimes(output):
    return {path: path.stat().st_mtime_ns for path in Path(output).rglob("*.parquet")}


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_matches_batch_after_crash_and_late_data(
    spark, awkward, tmp_path, monkeypatch, name, table
):
    landing_dir = tmp_path / "landing"
    output = str(tmp_path / "output")
    rows = pq.read_table(f"{awkward}/{table}.parquet").to_pylist()
    random.Random(3).shuffle(rows)
    # Routing builds its profiles from all contacts, including those that have not arrived yet.
    job_kwargs = {"source": awkward} if name == "stream_message_routing" else {}

    def land_file(file_name, file_rows):
        write_table(landing_dir / table / f"{file_name}.parquet", table, file_rows)

    def run_stream():
        return jobs()[name](
            spark, str(landing_dir), output, ONE_FILE_PER_BATCH, **job_kwargs
        )

    land_file("first", rows[0::3])
    for static_table in set(LANDED_SCHEMAS) - {table}:
        (landing_dir / f"{static_table}.parquet").symlink_to(
            f"{awkward}/{static_table}.parquet"
        )
    land_file("second", rows[1::3] + rows[0::6])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        inject_crash_before_commit(patch, 1)
        run_stream()

    land_file("years-late", rows[2::3] + rows[1::6])
    os.utime(landing_dir / table / "years-late.parquet", (1e9, 1e9))
    assert_same_rows(records(run_stream()), run_sql_spec(name, awkward))

    mtimes_before = get_file_mtimes(output)
    assert_same_rows(records(run_stream()), run_sql_spec(name, awkward))
    assert get_file_mtimes(output) == mtimes_before


def test_later_batches_extend_and_merge_stored_sessions(spark, tmp_path, output):
    def ingest_and_get_session_sizes(file_name, *minutes):
        views = [
            {
                "event_id": n,
                "user_id": 1,
                "ts": datetime(2026, 6, 1) + timedelta(minutes=n),
            }
            for n in minutes
        ]
        write_table(tmp_path / "events" / f"{file_name}.parquet", "events", views)
        sessions_df = jobs()["stream_click_sessions"](spark, str(tmp_path), output)
        return [
            row.page_views for row in sessions_df.orderBy("session_start").collect()
        ]

    assert ingest_and_get_session_sizes("first", 0, 60, 200) == [1, 1, 1]
    assert ingest_and_get_session_sizes("on-the-limit", 230, 261) == [1, 1, 2, 1]
    assert ingest_and_get_session_sizes("late", 30) == [3, 2, 1]
    assert ingest_and_get_session_sizes("beside-a-swallowed-session", 90) == [4, 2, 1]


def test_running_stream_ingests_new_files_and_allows_concurrent_reads(
    spark, tmp_path, output
):
    (tmp_path / "event_lines").mkdir()
    job = jobs()["stream_outage_upsert"]
    trigger = TriggerConfig(interval="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, str(tmp_path), output, trigger)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for line_no, status in enumerate(["Detected", "Resolved"], start=2):
                line = {"file_name": "f", "line_no": line_no, "feed": "outage_events"}
                line["raw_line"] = f"E1,,,,,,{status},,,,"
                write_table(tmp_path / "staged", "event_lines", [line])
                (tmp_path / "staged").rename(
                    tmp_path / "event_lines" / f"{line_no}.parquet"
                )
                # The first call may return after a listing that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
                state_df = read_table(
                    spark, f"{output}/streams/outage_upsert/outage_state"
                )
                assert collect_by_key(state_df, "event_id", "status") == {"E1": status}
        finally:
            query.stop()
    assert future.result().first().line_count == 2


def test_stream_warns_if_source_table_is_missing(spark, tmp_path, caplog):
    assert jobs()["stream_outage_upsert"](spark, str(tmp_path)).count() == 0
    assert "Nothing of table event_lines" in caplog.text


def test_reopening_table_rejects_schema_mismatch(spark, output):
    AppendTable(spark, output, struct_type(key=STRING)).create().create()
    assert read_table(spark, output).columns == ["key"]
    with pytest.raises(ValueError, match="was created as"):
        AppendTable(spark, output, struct_type(key=LONG)).create()


def test_each_message_is_queued_once_with_its_reason(spark, awkward, output):
    jobs()["stream_message_routing"](spark, awkward, output)
    expected_rows = run_sql_spec("message_routing", awkward)
    for journey in ("Billing", "ServiceRetention", "CrossSell"):
        queue_df = spark.read.parquet(
            f"{output}/streams/message_routing/queues/*/journey={journey}"
        )
        expected = {
            row["contact_id"]: row["reason"]
            for row in expected_rows
            if row["journey"] == journey
        }
        assert collect_by_key(queue_df, "contact_id", "reason") == expected


def test_upserts_are_idempotent_across_snapshots(spark, output):
    table = UpsertTable(
        spark, output, struct_type(key=STRING, value=LONG), ["key"], snapshot_every=3
    )
    rng, expected = random.Random(5), {}
    for batch_id in range(10):
        assert collect_by_key(table.read(), "key", "value") == expected
        previous_state = dict(expected)
        changes = [
            (key, rng.choice([batch_id, None]), rng.random() < 0.3) for key in "abcdef"
        ]
        changes = rng.sample(changes, 3)
        changes_df = spark.createDataFrame(
            changes, "key string, value long, removed boolean"
        )
        for _ in range(2):
            table.upsert(changes_df, batch_id)
        for key, value, removed in changes:
            expected[key] = value
            if removed:
                del expected[key]
        assert (
            collect_by_key(table.read(before=batch_id), "key", "value")
            == previous_state
        )
    assert sorted(os.listdir(f"{output}/snapshots")) == ["batch=5", "batch=8"]
    assert AppendTable(spark, f"{output}/changes", table.schema).batches() == [
        6,
        7,
        8,
        9,
    ]
    matched_df = table.read(matching=spark.createDataFrame([("b",), ("e",)], ["key"]))
    assert collect_by_key(matched_df, "key", "value") == {
        k: v for k, v in expected.items() if k in "be"
    }


def test_cleanup_preserves_batches_from_previous_runs(spark, output):
    AppendTable(spark, output, struct_type(id=LONG)).append(spark.range(1), 0)
    table = AppendTable(spark, output, struct_type(id=LONG))
    table.append(spark.range(1), 1)
    table.retire(before=2)
    assert table.batches() == [0]


def test_profile_lookup_includes_invoices_streamed_after_batch_build(
    spark, landing, output
):
    dimensions = {
        "dim_customer": [{"customer_id": "C1"}, {"customer_id": "C2"}],
        "dim_account": [
            {"account_id": f"A{n}", "customer_id": f"C{n}"} for n in (1, 2)
        ],
    }
    invoice = {"invoice_id": "I", "account_id": "A1", "amount": 50, "paid": False}
    invoice["is_first_bill"] = True

    def get_balances():
        profiles_df = jobs()["profile_lookup"](spark, output, customer_ids=["C1", "C2"])
        return collect_by_key(profiles_df, "account_id", "open_balance")

    jobs()["customer_360"](spark, landing(**dimensions), output)
    assert get_balances() == {"A1": 0, "A2": 0}
    jobs()["stream_profile_refresh"](
        spark, landing(**dimensions, fact_invoice=[invoice]), output
    )
    assert get_balances() == {"A1": 50, "A2": 0}
    assert list(
        collect_by_key(jobs()["unpaid_first_bills"](spark, output), "account_id")
    ) == ["A1"]
    invoices = [invoice, invoice | {"invoice_id": "J"}]
    jobs()["customer_360"](spark, landing(**dimensions, fact_invoice=invoices), output)
    assert get_balances() == {"A1": 100, "A2": 0}


def test_small_key_lookup_uses_predicate_pushdown(spark):
    clustered_df = materialize(slots.cluster_by_slot(spark.range(10_000), "id"))
    matched_df = slots.lookup_by_keys(clustered_df, spark.range(9_998, 10_001), "id")
    assert sorted(collect_by_key(matched_df, "id")) == [9_998, 9_999]
    assert "PushedFilters: [In(key_slot" in get_physical_plan(matched_df)
    assert slots.lookup_by_keys(clustered_df, spark.range(0), "id").count() == 0


def test_streamed_trend_preserves_extreme_durations(spark, landing):
    durations = {"C1": "1" + "0" * 30, "C2": "0.0000000000001"}
    lines = [
        {"file_name": customer_id, "line_no": 2, "feed": "web_sessions"}
        | {
            "raw_line": f"S{customer_id},{customer_id},2026-06-01 10:00,,{seconds}"
            + "," * 9
        }
        for customer_id, seconds in durations.items()
    ]
    trend_df = jobs()["stream_customer_event_trend"](spark, landing(event_lines=lines))
    assert collect_by_key(trend_df, "customer_id", "total_seconds") == {
        "C1": 1e30,
        "C2": 1e-13,
    }


def test_partially_written_batch_is_not_read(spark, output):
    table = AppendTable(spark, output, LANDED_SCHEMAS["benchmark"])
    write_table(f"{output}/batch=0/part-0.parquet", "benchmark", [{"item_id": 1}])
    assert (table.batches(), table.read().count()) == ([], 0)


@pytest.fixture
def started(monkeypatch):
    """Record the streaming queries started during the test."""
    queries = []
    original_start = DataStreamWriter.start

    def start_and_record(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_record)
    return queries


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_plans_have_no_python_udfs(spark, awkward, started, written_plans, name):
    jobs()[name](spark, awkward)
    stream_plan = started[0]._jsq.explainInternal(False)
    assert "FileScan" in stream_plan
    for plan in (stream_plan, *written_plans):
        assert not re.search("EvalPython|InPandas|InArrow|InPySpark", plan)


def test_newer_record_retracts_previous_trend_contribution(spark, tmp_path, output):
    def ingest_and_get_trend(file_name, customer_id, timestamp, seconds):
        line = {"file_name": file_name, "line_no": 2, "feed": "web_sessions"}
        line["raw_line"] = f"S1,{customer_id},{timestamp},,{seconds}" + "," * 9
        write_table(
            tmp_path / "event_lines" / f"{file_name}.parquet", "event_lines", [line]
        )
        trend = jobs()["stream_customer_event_trend"](
            spark, str(tmp_path), output
        ).collect()
        return [
            (row.customer_id, row.day.day, row.records, row.total_seconds)
            for row in trend
        ]

    assert ingest_and_get_trend("b", "C1", "2026-06-01 10:00", 5) == [("C1", 1, 1, 5)]
    assert ingest_and_get_trend("c", "C2", "2026-06-09 10:00", 7) == [("C2", 9, 1, 7)]
    assert ingest_and_get_trend("a", "C3", "2026-06-20 10:00", 1) == [("C2", 9, 1, 7)]
    assert ingest_and_get_trend("d", "C2", "n/a", 7) == []
    assert ingest_and_get_trend("e", "C1", "2026-06-01 23:59", "") == [("C1", 1, 1, 0)]


@pytest.mark.parametrize("name", ["stream_area_health", "stream_profile_refresh"])
def test_accounts_are_read_incrementally_after_initial_load(
    spark, tmp_path, output, started, written_plans, name
):
    table, batch_size = STREAMED_TABLES[name], 10_000
    customers = [{"customer_id": f"C{n}", "geo_id": f"G{n}"} for n in range(2)]
    accounts = [
        {"account_id": f"A{n}", "customer_id": "C0"} for n in range(3 * batch_size)
    ]
    write_table(tmp_path / "dim_customer.parquet", "dim_customer", customers)

    def run_and_count_static_rows(*days):
        write_table(tmp_path / "dim_account.parquet", "dim_account", accounts)
        for day in days:
            base_row = {"reading_date": f"2026-06-0{day}", "paid": False, "amount": 1}
            keys = (
                {"account_id": f"A{n}", "invoice_id": f"{day}/{n}"}
                for n in range(batch_size)
            )
            write_table(
                tmp_path / table / f"{day}.parquet",
                table,
                [base_row | key for key in keys],
            )
        result_df = jobs()[name](spark, str(tmp_path), output, ONE_FILE_PER_BATCH)
        batch_sources = (progress.sources for progress in started[-1].recentProgress)
        counts = [
            sum(s.numInputRows for s in sources if "streams" in s.description)
            for sources in batch_sources
        ]
        return counts, result_df

    assert run_and_count_static_rows(1, 2, 3)[0] == [3 * batch_size, 0, 0]
    assert (
        sum(
            bool(re.search("dim_account|/areas|/accounts", plan))
            for plan in written_plans
        )
        == 1
    )

    accounts[0] = {"account_id": "A0", "customer_id": "C1"}
    del accounts[1]
    static_row_counts, result_df = run_and_count_static_rows(4)
    assert static_row_counts == [2]
    if name == "stream_area_health":
        last_day_df = result_df.where("day(reading_date) = 4")
        assert collect_by_key(last_day_df, "geo_id", "readings") == {
            "G0": batch_size - 2,
            "G1": 1,
        }
    else:
        changed_df = result_df.where("account_id IN ('A0', 'A1')").select(
            "customer_id", "open_balance"
        )
        assert collect_by_key(changed_df, "customer_id", "open_balance") == {"C1": 4}

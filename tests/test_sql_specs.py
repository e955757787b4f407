"""Tests that each job with a SQL spec returns the same rows as that spec run in DuckDB."""

import inspect
import re

import pytest

from carelake import sql_specs
from carelake.jobs import jobs
from tests.helpers import assert_same_rows, records, run_sql_spec, run_duckdb_query

JOBS_WITH_SQL_SPEC = [name for name in jobs() if name in sql_specs.names()]


@pytest.mark.parametrize(
    ("name", "key", "value"),
    [
        (name, key, value)
        for name in JOBS_WITH_SQL_SPEC
        for key, value in [("account_id", "A1"), ("customer_id", "C1")]
        if f"{key}s" in inspect.signature(jobs()[name]).parameters
    ],
)
def test_job_filtered_by_key_matches_sql_spec(spark, awkward, name, key, value):
    expected = [row for row in run_sql_spec(name, awkward) if row[key] == value]
    assert expected
    assert_same_rows(
        records(jobs()[name](spark, awkward, **{f"{key}s": [value]})), expected
    )


def test_invoice_history_without_limit_returns_all_invoices(spark, awkward):
    history = records(jobs()["invoice_history"](spark, awkward, limit=None))
    assert len(history) == len(run_sql_spec("typed_invoices", awkward))
    latest_invoices = [row for row in history if row["position"] <= 12]
    assert_same_rows(latest_invoices, run_sql_spec("invoice_history", awkward))


def test_weekly_trend_matches_aggregated_daily_trend(spark, awkward):
    weekly_query = f"""
        SELECT feed, customer_id, time_bucket(INTERVAL 7 DAY, day, DATE '1970-01-01') AS day,
               sum(records) AS records, sum(total_seconds) AS total_seconds
        FROM ({sql_specs.build_statement("customer_event_trend")}) GROUP BY 1, 2, 3
    """
    trend_df = jobs()["customer_event_trend"](spark, awkward, days=7)
    assert_same_rows(records(trend_df), run_duckdb_query(weekly_query, awkward))

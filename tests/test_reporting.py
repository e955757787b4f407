"""Tests for measures, the glossary, ad hoc SQL and the two approximate reports."""

import math
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from carelake.operators.engagement import estimate_web_audience
from carelake.operators.measures import UnreachableFieldError
from carelake.plans import engagement, reporting, service
from tests.helpers import assert_same_rows, collect_by_key, records, run_sql_spec


@pytest.fixture
def shop(landing):
    invoice = {"account_id": "A1", "amount": 10.0, "paid": False}
    return landing(
        dim_customer=[
            {"customer_id": "C1", "segment": "Premium", "last_name": "O'Hara"}
        ],
        dim_account=[
            {"account_id": "A1", "customer_id": "C1", "status": "active"},
            {"account_id": "A2", "customer_id": "C1", "status": "suspended"},
        ],
        fact_subscription=[
            {
                "subscription_id": f"S{n}",
                "account_id": "A1",
                "status": "active",
                "mrc": 1.1,
            }
            for n in range(3)
        ],
        fact_invoice=[
            invoice
            | {
                "invoice_id": "I1",
                "due_date": "2026-06-29",
                "period_end": "2026-06-09",
            },
            invoice | {"invoice_id": "I2", "due_date": "2026-06-30"},
            invoice | {"invoice_id": "I3", "account_id": "unknown", "paid": True},
        ],
    )


def test_measures_avoid_join_fanout_and_group_orphans_under_null(spark, shop):
    measures = ["monthly_recurring_revenue", "total_billed", "offer_acceptance_rate"]
    report_df = reporting.measure_report(
        spark, shop, measures, {"segment": "dim_customer.segment"}
    )
    assert set(map(tuple, report_df.collect())) == {
        ("Premium", 3.3, 20, None),
        (None, None, 10, None),
    }
    formats = [report_df.schema[name].metadata["format"] for name in measures]
    assert formats == ["$#,0.00", "$#,0.00", "0.0%"]


def test_measure_report_applies_display_formats(spark, landing):
    offers = [
        {"offer_id": "1", "status": "accepted"},
        {"offer_id": "2"},
        {"offer_id": "3"},
    ]
    folder = landing(
        dim_account=[{"account_id": "A", "customer_id": "C", "offers": offers}],
        fact_invoice=[{"invoice_id": "I", "account_id": "A", "amount": 1234567.5}],
    )
    measures = ["total_billed", "offer_acceptance_rate", "offers", "avg_csat"]
    formatted_df = reporting.measure_report(spark, folder, measures, displayed=True)
    assert tuple(formatted_df.first()) == ("$1,234,567.50", "33.3%", "3", None)


def test_manifest_counts_deduplicated_records(spark, awkward):
    manifest = collect_by_key(reporting.table_manifest(spark, awkward), "table_name")
    specs_by_table = {
        "fact_daily_reading": "typed_readings",
        "fact_invoice_line": "issued_lines",
        "fact_appointment": "visits",
        "fact_offer": "made_offers",
        "web_sessions": "web_sessions_load",
    }
    for table_name, spec_name in specs_by_table.items():
        assert manifest[table_name]["records"] == len(run_sql_spec(spec_name, awkward))
    assert manifest["fact_invoice"]["records"] == 450
    assert manifest["outage_events"]["column_names"][:2] == ["event_id", "customer_id"]


def test_measure_filter_overrides_report_filter_on_same_column(spark, shop):
    filters = {"dim_account.status": ["suspended", "cancelled"]}
    report_df = reporting.measure_report(
        spark, shop, ["active_accounts", "total_billed"], None, filters
    )
    assert tuple(report_df.first()) == (1, None)


def test_measure_filter_overrides_grouping_on_same_column(spark, shop):
    group_by = {"paid": "fact_invoice.paid"}
    report_df = reporting.measure_report(
        spark, shop, ["open_balance", "total_billed"], group_by
    )
    assert set(map(tuple, report_df.collect())) == {(False, 20, 20), (True, 20, 10)}


def test_filters_do_not_propagate_from_many_side_to_one_side(spark, shop):
    with pytest.raises(
        UnreachableFieldError, match="dim_customer .* dim_account.status"
    ):
        reporting.measure_report(
            spark, shop, ["customer_count"], {"status": "dim_account.status"}
        )
    with pytest.raises(UnreachableFieldError, match="dim_plan.name"):
        reporting.measure_report(
            spark, shop, ["total_billed"], where={"dim_plan.name": "x"}
        )
    with pytest.raises(ValueError, match="profit"):
        reporting.measure_report(spark, shop, ["profit"])


def test_invoice_due_today_is_not_past_due(spark, shop):
    members_df = reporting.glossary_terms(spark, shop, terms=["past due"])
    assert collect_by_key(members_df, "member_id", "owner_id") == {"I1": "A1"}
    with pytest.raises(ValueError, match="overdue"):
        reporting.glossary_terms(spark, shop, terms=["overdue"])


def test_sql_parameters_are_bound_as_literals(spark, shop):
    assert reporting.gold_sql_query(spark, shop, "O'").count() == 1
    # Simulated SQL injection attempt.
    assert reporting.gold_sql_query(spark, shop, "') OR true --").count() == 0
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER.*wanted"):
        reporting.run_sql(
            spark, shop, "SELECT * FROM dim_account WHERE status = :wanted"
        )


def test_sql_can_query_nested_and_derived_tables(spark, shop):
    query = (
        "SELECT count(*), (SELECT count(*) FROM fact_invoice_line) FROM CUSTOMER_360"
    )
    assert tuple(reporting.run_sql(spark, shop, query).first()) == (2, 0)


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_approx_percentiles_are_within_one_percent_rank_error(spark, request, data):
    folder = request.getfixturevalue(data)
    readings_by_area = defaultdict(list)
    for reading in run_sql_spec("area_readings", folder):
        readings_by_area[reading["geo_id"]].append(reading)
    estimates = collect_by_key(
        service.approx_service_percentiles(spark, folder), "geo_id"
    )
    assert {area: row["readings"] for area, row in estimates.items()} == {
        area: len(rows) for area, rows in readings_by_area.items()
    }
    quantiles = [
        ("latency_p50", "latency_ms", 0.5),
        ("latency_p95", "latency_ms", 0.95),
    ]
    for name, column, quantile in [*quantiles, ("uptime_p05", "uptime_pct", 0.05)]:
        for area, rows in readings_by_area.items():
            values = sorted(row[column] for row in rows if row[column] is not None)
            min_index = max(math.floor((quantile - 0.01) * len(values)) - 1, 0)
            allowed_values = values[
                min_index : math.ceil((quantile + 0.01) * len(values)) + 1
            ]
            assert estimates[area][name] in (allowed_values or [None])


def test_small_web_audiences_are_counted_exactly(spark, awkward):
    estimates = records(engagement.approx_web_customers(spark, awkward))
    assert_same_rows(estimates, run_sql_spec("exact_web_customers", awkward))


def test_large_web_audience_estimates_are_within_three_percent(spark):
    day = F.floor(F.col("id") / 30_000)
    visitor = F.col("id") % 30_000
    sessions_df = spark.range(270_000).select(
        F.timestamp_seconds(day * 86_400).alias("session_start"),
        F.lit(None).cast("string").alias("device_type"),
        (visitor + day * 10_000).cast("string").alias("customer_id"),
    )
    estimates = records(estimate_web_audience(sessions_df).orderBy("day"))
    assert [row["customers_1d"] for row in estimates] == pytest.approx(
        [30_000] * 9, rel=0.03
    )
    expected_7d = [30_000 + 10_000 * min(prior_days, 6) for prior_days in range(9)]
    assert [row["customers_7d"] for row in estimates] == pytest.approx(
        expected_7d, rel=0.03
    )

"""Tests for physical plan structure and for running every report on empty tables."""

import re

import pytest

from carelake.jobs import jobs
from carelake.plans import billing, messages, profiles, reporting, scoring, service
from carelake.sources.curation import curate
from carelake.sources.landing import Landing
from tests.helpers import get_physical_plan, records, settings, write_landing
from tests.test_sql_specs import JOBS_WITH_SQL_SPEC

JOBS_WITHOUT_SQL_SPEC = [
    "account_detail",
    "approx_service_percentiles",
    "approx_web_customers",
    "churn_propensity",
    "churn_split",
    "graph_outage_reach",
    "message_context",
]

# Expected row counts for reports that return rows even when their input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "business_measures": 1,
    "churn_baseline_auc": 2,
    "gold_curate": 19,
    "profile_verify": 1,
    "relationship_audit": 13,
    "scoring_summary": 1,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_landing(tmp_path_factory.mktemp("empty"))


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def find_table_scans(table_name, df):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if f"/{table_name}.parquet" in line
    ]


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC + JOBS_WITHOUT_SQL_SPEC)
def test_report_runs_on_empty_tables_without_cross_joins_or_row_udfs(
    spark, empty, name
):
    result_df = jobs()[name](spark, empty)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(result_df)
    )
    assert not re.search(r"[:<](int|decimal|void)\b", result_df.schema.simpleString())
    assert len(records(result_df)) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_filters_and_projections_are_pushed_down(spark, empty):
    features_df = scoring.churn_features(spark, empty)
    (invoice_scan,) = find_table_scans("fact_invoice", features_df)
    assert "IsNotNull(paid)" in invoice_scan and "invoice_lines" not in invoice_scan
    (contact_scan,) = find_table_scans("fact_contact", features_df)
    assert (
        "EqualTo(reason,cancel_request)" in contact_scan
        and "message" not in contact_scan
    )


def test_unused_nested_fields_are_pruned(spark, empty):
    (invoice_scan,) = find_table_scans(
        "fact_invoice", billing.invoice_reconciliation(spark, empty)
    )
    assert "invoice_lines:array<struct<amount:double>>" in invoice_scan


def test_customer_search_does_not_scan_fact_tables(spark, empty):
    assert "fact_" not in get_physical_plan(profiles.customer_search(spark, empty))


def test_message_context_scans_readings_once(spark, empty):
    assert (
        len(
            find_table_scans(
                "fact_daily_reading", messages.message_context(spark, empty)
            )
        )
        == 1
    )


def test_measures_and_scores_share_one_readings_scan(spark, awkward):
    measures_df = reporting.business_measures(spark, awkward)
    measures_df.collect()
    assert len(find_table_scans("fact_daily_reading", measures_df)) == 1


def test_multi_table_measures_share_aggregations_and_joins(spark, awkward):
    measures = ["monthly_recurring_revenue", "offers", "customer_count"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = reporting.measure_report(
            spark, awkward, measures, {"in": "dim_geography.region"}
        )
        assert [
            len(find_table_scans(name, report_df))
            for name in ("dim_customer", "dim_geography")
        ] == [2, 1]
        # Two shuffles each for the account, customer and geography joins; one for region totals.
        assert get_physical_plan(report_df).count("Exchange") == 7


def test_routing_does_not_shuffle_message_text(spark, empty):
    plan = get_physical_plan(messages.message_routing(spark, empty))
    assert not re.search(r"(Exchange|Aggregate).*\bmessage#", plan)


def test_customer_360_scans_subscriptions_once(spark, awkward, written_plans):
    profiles.customer_360(spark, awkward)
    # One plan writes the profile; the other two write its ledger and its invoice keys.
    assert sorted(
        plan.count("/fact_subscription.parquet") for plan in written_plans
    ) == [0, 0, 1]
    assert min(plan.count("Exchange") for plan in written_plans) == 0


def test_account_detail_computes_scorecard_once(spark, awkward):
    assert (
        len(find_table_scans("fact_feedback", profiles.account_detail(spark, awkward)))
        == 1
    )


@pytest.mark.parametrize("name", ["fact_invoice", "fact_daily_reading", "fact_contact"])
def test_curate_deduplicates_and_clusters_in_one_shuffle(spark, awkward, name):
    curated_df = curate(Landing(spark, awkward).read(name), name, clustered=True)
    assert get_physical_plan(curated_df).count("Exchange") == 1


def test_readings_are_aggregated_by_account_before_geography_join(spark, awkward):
    plan = get_physical_plan(service.outage_aftermath(spark, awkward))
    assert re.search(
        r"keys=\[account_id#\d+, day#\d+\], functions=\[partial_sum\(uptime", plan
    )


def test_customer_360_scored_sorts_invoices_once_and_partitions_readings_by_circuit(
    spark, awkward, written_plans
):
    profiles.customer_360_scored(spark, awkward)
    plans = "\n".join(written_plans)
    assert (
        len(re.findall(r"FileScan[^\n]*period_end#[^\n]*/fact_invoice.parquet", plans))
        == 1
    )
    assert re.search(r"hashpartitioning\(account_id#\d+, circuit_id#\d+L, \d+\)", plans)
    assert not re.search(r"Exchange[^\n]*uptime_pct", plans)

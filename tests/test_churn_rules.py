"""Tests for rule-based scoring, risk bands, reasons, the train/test split and cross-sell rules."""

import math

import pytest
from pyspark.sql import functions as F

from carelake.models import churn_model
from carelake.operators import churn_rules
from carelake.plans import scoring
from tests.helpers import assert_same_rows, collect_by_key, records, run_sql_spec


def make_single_account_landing(
    landing, tenure_months, account_overrides=(), **fact_tables
):
    return landing(
        dim_customer=[{"customer_id": "C", "tenure_months": tenure_months}],
        dim_account=[
            {
                "account_id": "A",
                "customer_id": "C",
                "status": "active",
                **dict(account_overrides),
            }
        ],
        **{
            name: [row | {"account_id": "A"} for row in rows]
            for name, rows in fact_tables.items()
        },
    )


def test_unpaid_count_is_capped_at_three_and_first_matching_rule_sets_reason(
    spark, landing
):
    invoices = [{"invoice_id": f"I{n}", "paid": False} for n in range(4)]
    landing_dir = make_single_account_landing(
        landing, 3, {"status": "suspended"}, fact_invoice=invoices
    )
    score = scoring.rule_churn_scores(spark, landing_dir).first()
    assert score[2:5] == (0.8, "High", "account suspended")


def test_mean_uptime_of_exactly_99_is_not_degraded(spark, landing):
    uptimes = [98.1, 99.3, 99.6] * 7
    readings = [
        {"circuit_id": n, "uptime_pct": uptime} for n, uptime in enumerate(uptimes)
    ]
    landing_dir = make_single_account_landing(
        landing, 12, fact_daily_reading=readings + readings[:1]
    )
    assert (
        scoring.rule_churn_scores(spark, landing_dir).first().top_reason
        == "stable account"
    )


def test_features_default_to_healthy_values_when_facts_are_missing(spark, landing):
    features = scoring.churn_features(
        spark, make_single_account_landing(landing, None)
    ).first()
    assert features[2:] == (None, None, 2, 0, 0.0, 0, 100.0, 20.0, 5.0, 0, None)


def test_risk_band_lower_bounds_are_inclusive(spark):
    scores_df = spark.createDataFrame(
        [(0.299,), (0.3,), (0.549,), (0.55,)], ["churn_probability"]
    )
    bands = collect_by_key(
        churn_rules.with_risk_band(scores_df), "churn_probability", "risk_band"
    )
    assert bands == {0.299: "Low", 0.3: "Medium", 0.549: "Medium", 0.55: "High"}


def test_top_reason_breaks_ties_by_order_and_applies_weights(spark):
    constant_columns = dict.fromkeys(churn_rules.FEATURES, F.lit(99.9)) | {
        "risk_band": F.lit("Medium")
    }
    constant_df = spark.range(7).withColumns(constant_columns)
    unit_weights = dict.fromkeys(churn_rules.FEATURES, 1.0)
    reasons_df = churn_rules.with_top_reason(constant_df, unit_weights).select(
        "top_reason", "contribution"
    )
    assert set(map(tuple, reasons_df.collect())) == {("short tenure", 0.0)}

    varied_df = constant_df.withColumns(
        {"unpaid_ct": F.col("id"), "cancel_ct": F.col("id")}
    )
    for weight, reason in [(1.0, "unpaid invoices"), (1.1, "cancellation intent")]:
        reasons_df = churn_rules.with_top_reason(
            varied_df, unit_weights | {"cancel_ct": weight}
        )
        assert collect_by_key(reasons_df, "id", "top_reason")[6] == reason


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_propensity_matches_sql_spec_and_sampled_label_rate(spark, request, data):
    landing_dir = request.getfixturevalue(data)
    rows = records(scoring.churn_propensity(spark, landing_dir))
    labels = {row["account_id"]: row.pop("drawn_label") for row in rows}
    assert_same_rows(rows, run_sql_spec("churn_log_odds", landing_dir))
    mean_residual = (
        sum(labels.values()) - sum(row["probability"] for row in rows)
    ) / len(rows)
    assert abs(mean_residual) <= 2 / math.sqrt(len(rows))
    assert (
        collect_by_key(
            scoring.churn_propensity(spark, landing_dir), "account_id", "drawn_label"
        )
        == labels
    )


def test_stratified_split_is_exact_per_label_and_independent_of_partitioning(spark):
    row_id = F.col("id")
    label = F.when(row_id < 1_001, 1).when(row_id < 6_002, 0).when(row_id % 2 == 0, 7)
    accounts_df = spark.range(6_100).select(
        F.format_string("A%05d", "id").alias("account_id"), label.alias("churn_label")
    )
    split = collect_by_key(
        churn_model.stratified_split(accounts_df), "account_id", "split"
    )
    test_ids = [
        int(account_id[1:]) for account_id in split if split[account_id] == "test"
    ]
    assert len(split) == 6_002
    assert sum(n < 1_001 for n in test_ids) == 251
    assert sum(n >= 1_001 for n in test_ids) == 1_251
    assert 0.22 < sum(n < 3_001 for n in test_ids) / 3_001 < 0.28
    repartitioned_split_df = churn_model.stratified_split(accounts_df.repartition(5))
    assert collect_by_key(repartitioned_split_df, "account_id", "split") == split
    assert (
        collect_by_key(
            churn_model.stratified_split(accounts_df, seed=1), "account_id", "split"
        )
        != split
    )


@pytest.mark.parametrize(
    ("tenure", "held", "expected"),
    [
        (7, ["PROD_INT"], [("PROD_MOB", 0.435)]),
        (90, ["PROD_INT", "PROD_MOB"], [("PROD_TV", 0.7)]),
        (None, ["PROD_MOB", "PROD_TV", None], [("PROD_VOICE", 0.7)]),
        (7, ["PROD_MOB", "PROD_TV", "PROD_VOICE"], []),
        (7, [], []),
    ],
)
def test_cross_sell_recommends_first_product_never_subscribed_to(
    spark, landing, tenure, held, expected
):
    subscriptions = [
        {"subscription_id": f"S{n}", "product_id": product, "status": "cancelled"}
        for n, product in enumerate(held)
    ]
    landing_dir = make_single_account_landing(
        landing, tenure, fact_subscription=subscriptions
    )
    recommendations = scoring.crosssell_recommendations(spark, landing_dir).collect()
    assert [
        (row.recommended_product_id, row.score) for row in recommendations
    ] == expected

"""Tests for routing messages to journeys. All messages are synthetic."""

from carelake.operators import routing
from carelake.plans.messages import message_routing
from tests.helpers import collect_by_key


def get_routes_by_message(spark, messages, journeys=routing.JOURNEYS):
    profiles_df = spark.createDataFrame(
        [
            ("troubled", "A1", None, True, "High"),
            ("troubled", "A2", True, False, "Low"),
        ],
        list(routing.SIGNAL_COLUMNS),
    )
    contacts_df = spark.createDataFrame(messages, "message string, customer_id string")
    matches_df = routing.match_keywords(
        contacts_df, "message", "customer_id", journeys=journeys
    )
    rows = collect_by_key(
        routing.route(matches_df, routing.get_profile_signals(profiles_df), journeys),
        "message",
    )
    return {message: (row["journey"], row["reason"]) for message, row in rows.items()}


def test_keywords_match_substrings_and_journey_order_breaks_ties(spark):
    long_message = (
        "x" * 100_000 + " refund the overcharged payment due on my first bill"
    )
    messages = ["BILLING", "slow internet", "my address", None, long_message]
    assert get_routes_by_message(spark, [(message, None) for message in messages]) == {
        "BILLING": ("Billing", "keywords: bill, billing (score 2)"),
        "slow internet": ("ServiceRetention", "keywords: slow (score 1)"),
        "my address": ("CrossSell", "keywords: add (score 1)"),
        None: ("CrossSell", "no keyword or profile signal → default agent"),
        long_message: (
            "Billing",
            "keywords: bill, charge, charged, payment, pay, due (score 9)",
        ),
    }


def test_profile_signal_uses_only_primary_account_and_counts_once(spark):
    assert get_routes_by_message(spark, [("", "troubled"), ("down", "troubled")]) == {
        "": ("ServiceRetention", "+ profile signal (score 1)"),
        "down": ("ServiceRetention", "keywords: down; + profile signal (score 2)"),
    }


def test_scores_equal_keyword_hits_plus_profile_signals(spark, awkward):
    for row in message_routing(spark, awkward, evidence=True).collect():
        assert row.billing_score == len(row.billing_hits) + row.billing_signal
        assert row.service_score == len(row.service_hits) + row.service_signal
        assert row.crosssell_score == len(row.crosssell_hits)


def test_routing_accepts_custom_journeys(spark):
    journeys = [routing.Journey("Moving", "moving", ["address"]), *routing.JOURNEYS]
    assert (
        get_routes_by_message(spark, [("my address", None)], journeys)["my address"][0]
        == "Moving"
    )

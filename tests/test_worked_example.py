"""Test reports on a small provider dataset against rows derived by hand from the business rules.

The data is synthetic and includes nulls, duplicate records, ties and boundary values.
"""

from datetime import date, datetime

import pytest

from carelake.jobs import jobs
from tests.helpers import records, write_landing


def table(columns, *rows):
    """Convert row tuples to dicts. Omitted trailing columns are written as null."""
    return [dict(zip(columns.split(), row)) for row in rows]


def make_invoice_lines(*rows):
    return table("invoice_line_id category amount", *rows)


def make_appointments(*rows):
    return table("appointment_id window_start window_end status technician", *rows)


def make_feed_lines(feed, *lines):
    rows = (
        (feed, feed, line_no, line)
        for line_no, line in enumerate(["header", *lines], start=1)
    )
    return table("file_name feed line_no raw_line", *rows)


FIRST_INVOICE_LINES = make_invoice_lines(
    ("L0",),
    ("L1", "recurring", 60.1),
    ("L3", "one-time", 20.1),
    ("L2", "one-time", 20.1),
)
OFFERS = table(
    "offer_id promotion_id status channel",
    ("O1", "PROMO_XSELL_1", "accepted", "web"),
    ("O2", "PROMO_XSELL_1", None, "web"),
    ("O3", "RETIRED", "declined"),
)
COVERAGE = table(
    "coverage_id technology max_down_mbps",
    ("V1", "Fiber", 900),
    ("V2",),
    ("V3", "Fiber"),
)
TABLES = {
    "dim_catalog": table(
        "catalog_id kind name category price",
        ("PROD_INT", "product", "Home Internet", "internet"),
        ("PROD_MOB", "product", "Mobile", "mobile"),
        ("P1", "plan", "Fast", None, 50.0),
        ("P2", "plan", "Unpriced"),
        ("D1", "device", "Router", None, 5.5),
        ("PROMO_XSELL_1", "promotion", "Add mobile", "crosssell"),
        ("PROMO_ACQ_1", "promotion", "Welcome", "acquisition"),
        ("PROMO_RET_1", "promotion", "Stay", "retention"),
    ),
    "dim_geography": table("geo_id coverage", ("G1", COVERAGE), ("G2",)),
    "dim_customer": table(
        "customer_id first_name last_name geo_id tenure_months",
        ("C1", "Ann", "Lee", "G1", 5),
        ("C2", None, "ötz", "G2"),
        ("C3",),
    ),
    "dim_account": table(
        "account_id customer_id status open_date autopay churn_label offers",
        ("A1", "C1", "active", "2026-05-16", True, 1, OFFERS),
        ("A2", "C1", "active", "2026-05-15", True, 0),
        ("A3", "C2", "suspended", "n/a", None, 0),
        ("A4", "C2", "active", None, True),
        ("A5", "CX", "suspended"),
    ),
    "fact_subscription": table(
        "subscription_id account_id product_id status mrc plan_id device_id end_date",
        ("S1", "A1", "PROD_INT", "active", 60.0, "P1", "D1"),
        ("S2", "A1", "PROD_INT", "active", 0.1, "P1", None, "2026-06-01"),
        ("S3", "A2", "PROD_MOB", "cancelled", 20.0, "P2", None, "2026-06-01"),
        ("S4", "A2", "PROD_DIALUP", "active"),
        ("S5", "A3", "prod_mob", None, 9.0, "P1", "DX"),
        ("S6", "A5", "PROD_MOB", "active", 15.0, "PX"),
    ),
}
DUPLICATED_TABLES = {
    "fact_invoice": table(
        "invoice_id account_id period_end due_date amount paid is_first_bill invoice_lines",
        (
            "I1",
            "A1",
            "2026-06-10",
            "2026-06-30",
            100.3,
            False,
            True,
            FIRST_INVOICE_LINES,
        ),
        (
            "I2",
            "A2",
            "2026-05-31",
            "2026-06-29",
            10.01,
            False,
            False,
            make_invoice_lines(("L5", "usage", 10)),
        ),
        ("I3", "A2", "2026-05-31", None, None, True, False),
        (
            "I4",
            "A3",
            "n/a",
            "2026-06-29",
            -5.0,
            False,
            False,
            make_invoice_lines(("L6", "credit", -5.0)),
        ),
        ("I5", "A3", "2026-01-31", "2026-02-20", 7.0, None, True, []),
        ("I6", "A5", None, "2026-06-30", 0.0, False),
    ),
    "fact_outage": table(
        "outage_id geo_id start_time root_cause",
        ("X1", "G1", "2026-06-16 00:00", "Storm"),
        ("X2", "G2", "2026-06-15 23:59"),
        ("X3", "G2", "2026-07-01 00:00"),
        ("X4", None, "2026-06-20 00:00"),
    ),
    "fact_work_order": table(
        "work_order_id account_id status opened_date type appointments",
        (
            "W1",
            "A1",
            "open",
            "2026-06-01",
            "Repair",
            make_appointments(("T1", "2026-06-02 08:00", "soon")),
        ),
        ("W2", "A1", "closed", "2026-06-01", None, make_appointments(("T2",))),
        ("W3", "A1", "Open"),
    ),
    "fact_contact": table(
        "contact_id customer_id channel reason contact_ts handoff_to_agent message",
        ("K1", "C1", "agent", "cancel_request", "2026-06-01 09:00", None, "Cancel it"),
        ("K2", "C1", "web", "billing_question", "2026-06-30 23:59", True),
        (
            "K3",
            "C1",
            None,
            "billing_question",
            "2026-06-09 23:59",
            None,
            "A mobile deal?",
        ),
        ("K4", None, "ivr", None, "soon", False, "My bill"),
    ),
    "fact_feedback": table(
        "feedback_id account_id csat",
        *[("F1", "A1", 3)] * 2,
        ("F2", "A1", 4),
        ("F3", "A1"),
    ),
    "event_lines": make_feed_lines(
        "outage_events",
        "E2,C1,GX,2026-06-01 10:00,Power,Minor,Detected,TV,,,",
        "E1,C1,G1,2026-06-09 10:00,Fiber,Minor,Detected,,,,",
        "E1,C1,G1,2026-06-01 10:00,Fiber,Major,Resolved,,,,",
        "E0,C1,,soon,,,,,,,",
        "E4,CX,,2026-06-01 10:00,,,,,,,",
    )
    + make_feed_lines(
        "web_sessions",
        "B2,C1,2026-06-02 09:00,,,phone,,,home,pay,,,,true",
        "B1,C1" + "," * 12,
    ),
}


def june(day, *time):
    return datetime(2026, 6, day, *time) if time else date(2026, 6, day)


def make_edges(edge_type, source_type, target_type, pairs):
    return [
        (edge_type, source_type, pair[:2], target_type, pair[3:])
        for pair in pairs.split()
    ]


NONE = (None,)
# A1 and A2 both score exactly 55, the High band threshold: 10 base points, 10 for an unpaid
# invoice, 25 for the cancellation request and 10 for short tenure. A3 scores 50 and A4 scores 10.
AT_RISK = [(n, "C1", f"A{n}", "Ann", "Lee", 0.55, "unpaid invoices") for n in (1, 2)]
RISK_AND_OUTAGE_TEXT = (
    "- HIGH churn risk (unpaid invoices). Consider a retention/loyalty credit.\n"
    "- Recent outage in their area — a service credit may apply.\n"
)
FIRST_BILL_TEMPLATE = (
    "- This is their FIRST bill: ${} (includes one-time activation + proration).\n"
)
NO_MOBILE_REASON = "Internet customer without mobile"

EXPECTED = {
    "account_billing_status": [
        ("A1", "I1", 100.3, june(30), False, True, 1, 100.3),
        ("A2", "I3", None, None, True, False, 1, 10.01),
        ("A3", "I5", 7.0, date(2026, 2, 20), None, True, 1, -5.0),
        ("A4", *NONE * 5, 0, 0.0),
        ("A5", "I6", 0.0, june(30), False, None, 1, 0.0),
    ],
    "first_bill_breakdown": [
        ("I1", "A1", "C1", 60.1, 40.2, 0.0, 0.0, 0.0, 40.2, 1),
        ("I5", "A3", "C2", 0.0, 0.0, 0.0, 0.0, 0.0, 7.0, 0),
    ],
    "first_bill_lines": [
        ("A1", 1, "I1", "L1", None, "recurring", 60.1),
        ("A1", 2, "I1", "L2", None, "one-time", 20.1),
        ("A1", 3, "I1", "L3", None, "one-time", 20.1),
        ("A1", 4, "I1", "L0", None, None, None),
    ],
    "invoice_history": [
        ("A1", 1, "I1", None, june(10), june(30), 100.3, False, None, True),
        ("A2", 1, "I3", None, date(2026, 5, 31), None, None, True, None, False),
        ("A2", 2, "I2", None, date(2026, 5, 31), june(29), 10.01, False, None, False),
        (
            "A3",
            1,
            "I5",
            None,
            date(2026, 1, 31),
            date(2026, 2, 20),
            7.0,
            None,
            None,
            True,
        ),
        ("A3", 2, "I4", None, None, june(29), -5.0, False, None, False),
        ("A5", 1, "I6", None, None, june(30), 0.0, False, None, None),
    ],
    "invoice_reconciliation": [
        ("I2", "A2", 10.01, 1, 10.0, 0.01),
        ("I3", "A2", None, 0, 0.0, None),
        ("I5", "A3", 7.0, 0, 0.0, 7.0),
    ],
    "reconnection_review": [
        ("A3", "C2", 1, -5.0, 1, False),
        ("A5", "CX", 0, 0.0, None, True),
    ],
    "subscription_pricing": [
        ("S1", "A1", 55.5, 4.5, False),
        ("S2", "A1", 50.0, -49.9, True),
        ("S3", "A2", None, None, False),
        ("S4", "A2", None, None, False),
        ("S5", "A3", None, None, True),
        ("S6", "A5", None, None, False),
    ],
    "account_overview": [
        ("A1", "C1", True, 2, 60.1, "PROD_INT, PROD_INT", ["PROD_INT"], 1, 3.5),
        (
            "A2",
            "C1",
            False,
            1,
            0.0,
            "PROD_DIALUP",
            ["PROD_DIALUP", "PROD_MOB"],
            0,
            None,
        ),
        ("A3", "C2", False, 0, 0.0, None, ["prod_mob"], 0, None),
        ("A4", "C2", False, 0, 0.0, None, [], 0, None),
        ("A5", "CX", False, 1, 15.0, "PROD_MOB", ["PROD_MOB"], 0, None),
    ],
    "account_signals": [
        ("A1", 1, "unpaid_first_bill", "warn", None),
        ("A1", 2, "high_risk", "bad", "unpaid invoices"),
        ("A1", 3, "recent_outage", "bad", None),
        ("A1", 4, "crosssell", "info", "PROD_MOB"),
        ("A2", 1, "high_risk", "bad", "unpaid invoices"),
        ("A2", 2, "recent_outage", "bad", None),
        ("A2", 3, "crosssell", "info", "PROD_TV"),
        ("A3", 1, "unpaid_first_bill", "warn", None),
        ("A3", 2, "crosssell", "info", "PROD_MOB"),
        ("A4", 1, "no_flags", "ok", None),
    ],
    "profile_briefing": [
        (
            "A1",
            "C1",
            f"Ann Lee\n{FIRST_BILL_TEMPLATE.format('100.30')}- Open balance: $100.30.\n{RISK_AND_OUTAGE_TEXT}"
            "- Cross-sell opportunity: PROD_MOB (score 0.425).",
        ),
        (
            "A2",
            "C1",
            f"Ann Lee\n- Open balance: $10.01.\n{RISK_AND_OUTAGE_TEXT}"
            "- Cross-sell opportunity: PROD_TV (score 0.425).",
        ),
        (
            "A3",
            "C2",
            f"ötz\n{FIRST_BILL_TEMPLATE.format('7.00')}- Open balance: $-5.00.\n"
            "- Cross-sell opportunity: PROD_MOB (score 0.700).",
        ),
        ("A4", "C2", "ötz"),
    ],
    "profile_cards": [
        ("A1", "Home Internet, Home Internet", "Mobile", "AL")
        + ("$60.10", "$100.30", "$100.30", 55, "payment due"),
        ("A2", "PROD_DIALUP", "PROD_TV", "AL", "$0.00", "$10.01", "—", 55, "current"),
        ("A3", "", "Mobile", " Ö", "$0.00", "$-5.00", "$7.00", 50, "payment due"),
        ("A4", "", None, " Ö", "$0.00", "$0.00", "—", 10, "payment due"),
    ],
    "at_risk_with_outage": AT_RISK,
    "top_at_risk": [(*row, True) for row in AT_RISK],
    "bundle_offers": [
        ("A1", "PROD_MOB", "PROMO_XSELL_1", "Add mobile", 0.425, 10.0, None)
    ],
    "crosssell_candidates": [
        (1, "A3", 0.7, NO_MOBILE_REASON),
        (2, "A1", 0.425, NO_MOBILE_REASON),
    ],
    "customer_services": [("C1", ["Internet"]), ("CX", ["Mobile"])],
    "offer_targeting": [
        ("A1", "acquisition", "PROMO_ACQ_1", "Welcome"),
        ("A2", "retention", "PROMO_RET_1", "Stay"),
        ("A3", "crosssell", "PROMO_XSELL_1", "Add mobile"),
        ("A4", "crosssell", "PROMO_XSELL_1", "Add mobile"),
        ("A5", "retention", "PROMO_RET_1", "Stay"),
    ],
    "churn_baseline_auc": [("propensity", 1, 2, 0.75), ("scorecard", 1, 2, 0.75)],
    "scoring_summary": [
        ("all", "all", 4, 3, 0.333),
        ("risk_band", "High", 2, 2, 0.5),
        ("risk_band", "Medium", 1, 1, 0.0),
        ("risk_band", "Low", 1, 0, None),
        ("recommendation", "PROD_MOB", 2, 2, 0.5),
        ("recommendation", "PROD_TV", 1, 1, 0.0),
    ],
    "contact_handling": [
        ("K1", "C1", "agent", "cancel_request", june(1, 9), "agent"),
        ("K2", "C1", "web", "billing_question", june(30, 23, 59), "agent"),
        ("K3", "C1", None, "billing_question", june(9, 23, 59), "self-service"),
        ("K4", None, "ivr", None, None, "self-service"),
    ],
    "contact_rollup": [("C1", 3, june(30, 23, 59), 1, 2, 1)],
    "customer_outage_events": [
        ("C1", 1, "E1", june(1, 10), "Fiber", "Major", None, 3),
        ("C1", 2, "E2", june(1, 10), "Power", "Minor", "TV", 3),
        ("C1", 3, "E0", *NONE * 4, 3),
    ],
    "customer_web_sessions": [
        ("C1", 1, "B2", june(2, 9), "home", "pay", True, 2),
        ("C1", 2, "B1", *NONE * 4, 2),
    ],
    "customer_timeline": [
        (
            "C1",
            "outage_events",
            1,
            "E1",
            june(1, 10),
            june(1, 10),
            "Major",
            "Resolved",
            *NONE * 3,
        ),
        (
            "C1",
            "outage_events",
            2,
            "E2",
            june(1, 10),
            None,
            "Minor",
            "Detected",
            *NONE * 3,
        ),
        ("C1", "web_sessions", 1, "B2", june(2, 9), *NONE * 3, "phone", "pay", True),
    ],
    "degraded_accounts": [
        ("A1", "C1", "G1", ["Fiber"], 1),
        ("A2", "C1", "G1", ["Fiber"], 0),
    ],
    "outage_exposure": [
        ("C1", "G1", 1, True, True, june(16, 0)),
        ("C2", "G2", 0, False, True, june(15, 23, 59)),
        ("C3", None, 0, False, False, None),
    ],
    "work_order_history": [
        ("A1", 1, "W2", None, None, "closed", june(1), None, None),
        ("A1", 2, "W1", "Repair", None, "open", june(1), None, None),
        ("A1", 3, "W3", None, None, "Open", None, None, None),
    ],
    "request_grounding": [
        (
            "K1",
            "ServiceRetention",
            "A1",
            *NONE * 6,
            ["PROMO_RET_1", "PROMO_RET_2", "PROMO_SVC_1"],
        )
        + ("X1", "Storm", None, 1, "High"),
        ("K2", "Billing", "A1", "I1", 100.3, june(30), 100.3, 40.2, *NONE * 7),
        ("K3", "CrossSell", "A1", *NONE * 5, "Mobile", ["PROMO_XSELL_1"], *NONE * 5),
        ("K4", "Billing", *NONE * 13),
    ],
    "graph_edges": [
        *make_edges(
            "customer_owns_account", "Customer", "Account", "C1>A1 C1>A2 C2>A3 C2>A4"
        ),
        *make_edges("customer_has_location", "Customer", "Geography", "C1>G1 C2>G2"),
        *make_edges(
            "customer_is_contacted", "Customer", "Contact", "C1>K1 C1>K2 C1>K3"
        ),
        *make_edges(
            "customer_has_outage_event", "Customer", "OutageEvent", "C1>E0 C1>E1 C1>E2"
        ),
        *make_edges(
            "customer_has_web_session", "Customer", "WebSession", "C1>B1 C1>B2"
        ),
        *make_edges(
            "account_has_subscription",
            "Account",
            "Subscription",
            "A1>S1 A1>S2 A2>S3 A2>S4",
        ),
        *make_edges(
            "account_has_subscription", "Account", "Subscription", "A3>S5 A5>S6"
        ),
        *make_edges(
            "account_has_invoice",
            "Account",
            "Invoice",
            "A1>I1 A2>I2 A2>I3 A3>I4 A3>I5 A5>I6",
        ),
        *make_edges(
            "account_has_workorder", "Account", "WorkOrder", "A1>W1 A1>W2 A1>W3"
        ),
        *make_edges(
            "subscription_for_product",
            "Subscription",
            "Product",
            "S1>PROD_INT S2>PROD_INT",
        ),
        *make_edges(
            "subscription_for_product",
            "Subscription",
            "Product",
            "S3>PROD_MOB S6>PROD_MOB",
        ),
        *make_edges(
            "subscription_has_plan", "Subscription", "Plan", "S1>P1 S2>P1 S3>P2 S5>P1"
        ),
        *make_edges(
            "workorder_has_appointment", "WorkOrder", "Appointment", "W1>T1 W2>T2"
        ),
        *make_edges("geo_has_coverage", "Geography", "Coverage", "G1>V1 G1>V2 G1>V3"),
        *make_edges("outage_event_in_geography", "OutageEvent", "Geography", "E1>G1"),
    ],
    "graph_customer_coverage": [
        ("C1", "G1", "V1", "Fiber", 900, None),
        ("C1", "G1", "V2", None, None, None),
        ("C1", "G1", "V3", "Fiber", None, None),
    ],
    "graph_account_appointments": [
        ("A1", "W1", "T1", "Repair", june(2, 8), None, None, None)
    ],
    "graph_account_plans": [
        ("A1", "S1", "P1", "active", 60.0, "Fast", 50.0),
        ("A1", "S2", "P1", "active", 0.1, "Fast", 50.0),
        ("A2", "S3", "P2", "cancelled", 20.0, "Unpriced", None),
        ("A3", "S5", "P1", None, 9.0, "Fast", 50.0),
    ],
    "relationship_audit": [
        ("dim_customer", "geo_id", 3, 1, 0, 0),
        ("fact_outage", "geo_id", 4, 1, 0, 0),
        ("dim_account", "customer_id", 5, 0, 1, 1),
        ("dim_account", "offers.promotion_id", 3, 0, 1, 1),
        ("fact_contact", "customer_id", 4, 1, 0, 0),
        ("fact_subscription", "account_id", 6, 0, 0, 0),
        ("fact_subscription", "product_id", 6, 0, 2, 2),
        ("fact_subscription", "plan_id", 6, 1, 1, 1),
        ("fact_subscription", "device_id", 6, 4, 1, 1),
        ("fact_invoice", "account_id", 6, 0, 0, 0),
        ("fact_daily_reading", "account_id", 0, 0, 0, 0),
        ("fact_work_order", "account_id", 3, 0, 0, 0),
        ("fact_feedback", "account_id", 3, 0, 0, 0),
    ],
    "revenue_by_product_plan": [
        ("PROD_INT", "P1", "Home Internet", "Fast", 2, 60.1),
        ("PROD_MOB", None, "Mobile", None, 1, 15.0),
        (None, None, None, None, 1, None),
    ],
    "offer_acceptance_by_promotion": [
        ("PROMO_XSELL_1", "web", "Add mobile", "crosssell", 2, 1, 0.5),
        (None, None, None, None, 1, 0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def provider(tmp_path_factory):
    duplicated_tables = {name: rows * 2 for name, rows in DUPLICATED_TABLES.items()}
    return write_landing(
        tmp_path_factory.mktemp("provider"), **TABLES, **duplicated_tables
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, provider, name):
    rows = [tuple(row.values()) for row in records(jobs()[name](spark, provider))]
    assert sorted(rows, key=repr) == sorted(EXPECTED[name], key=repr)


def test_caller_supplied_requests_are_routed_and_grounded(spark, provider):
    (billing,) = records(
        jobs()["request_grounding"](spark, provider, message="Hi", customer_id="C2")
    )
    assert (
        billing["last_invoice_id"],
        billing["open_balance"],
        billing["one_time_amount"],
    ) == ("I5", -5, 0)
    anonymous_df = spark.createDataFrame(
        [("R1", "It is so slow")], ["request_id", "message"]
    )
    (grounded,) = records(jobs()["request_grounding"](spark, provider, anonymous_df))
    assert tuple(grounded.values()) == ("R1", "ServiceRetention", *NONE * 13)
    (routed,) = records(jobs()["request_routing"](spark, provider, anonymous_df))
    assert routed["reason"] == "keywords: slow (score 1)"


def test_profile_lookup_includes_product_names_when_requested(spark, provider):
    (row,) = records(jobs()["profile_lookup"](spark, provider, product_names=True))
    assert len(row) == 36 and list(row.values())[-2:] == [
        "Home Internet, Home Internet",
        "Mobile",
    ]

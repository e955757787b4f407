"""Tests for billing periods, invoice lines, invoices and statements."""

from collections import defaultdict
from datetime import date

from carelake.operators.billing import BillingTerms
from carelake.plans import billing
from carelake.sources.warehouse import Warehouse
from tests.helpers import collect_by_key, records


def test_accounts_get_one_to_twelve_periods_starting_on_anchor_day(spark, landing):
    open_dates = ["2026-01-31", "2026-06-20", "2026-08-01", "2016-01-01", "n/a"]
    landing_dir = landing(
        dim_account=[{"account_id": day, "open_date": day} for day in open_dates]
    )
    periods_df = billing.billing_periods(spark, landing_dir)
    period_counts = collect_by_key(
        periods_df.groupBy("account_id").count(), "account_id", "count"
    )
    assert period_counts == dict(zip(open_dates, [5, 1, 1, 12]))
    first_periods = collect_by_key(periods_df.where("is_first_bill"), "account_id")
    assert first_periods["2026-01-31"]["period_start"] == date(2026, 1, 28)
    assert first_periods["2026-01-31"]["period_end"] == date(2026, 2, 27)
    assert first_periods["2026-06-20"]["period_end"] == date(2026, 7, 19)


def test_first_bill_adds_fees_and_end_dates_apply_only_when_enabled(spark, landing):
    subscription = {"start_date": "2026-03-10", "end_date": "2026-04-10", "mrc": 70.0}
    landing_dir = landing(
        dim_account=[
            {"account_id": name, "open_date": "2026-03-10"} for name in ("A", "idle")
        ],
        fact_subscription=[{"subscription_id": "S", "account_id": "A"} | subscription],
    )
    lines_df = billing.billing_lines(spark, landing_dir).where("period_no = 0")
    assert collect_by_key(lines_df, "source_id", "amount") == {
        "S": 70,
        "activation": 35,
        "proration": 21,
    }
    default_invoices_df = billing.billing_run(spark, landing_dir)
    assert collect_by_key(default_invoices_df, "period_no", "amount") == {
        0: 126,
        1: 70,
        2: 70,
    }
    terms = BillingTerms(proration_percent=0, honor_end_date=True)
    custom_invoices_df = billing.billing_run(spark, landing_dir, terms=terms)
    assert collect_by_key(custom_invoices_df, "period_no", "amount") == {
        0: 105,
        1: 70,
        2: 0,
    }


def test_billing_run_is_idempotent_and_totals_match_stored_lines(
    spark, awkward, output
):
    first_run = collect_by_key(
        billing.billing_run(spark, awkward, output), "invoice_id"
    )
    invoices = collect_by_key(billing.billing_run(spark, awkward, output), "invoice_id")
    assert invoices == first_run
    line_cents = defaultdict(list)
    for line in records(Warehouse(spark, output).read("gold", billing.BILLED_LINES)):
        line_cents[line["invoice_id"]].append(round(line["amount"] * 100))
    assert set(line_cents) <= set(invoices)
    for invoice_id, invoice in invoices.items():
        assert invoice["line_count"] == len(line_cents[invoice_id])
        assert invoice["amount"] == sum(line_cents[invoice_id]) / 100


def test_statements_match_hand_calculated_values(spark, landing):
    base_subscription = {"account_id": "A", "start_date": "2026-04-10"}
    landing_dir = landing(
        dim_account=[
            {"account_id": "A", "customer_id": "C", "open_date": "2026-04-10"}
        ],
        fact_subscription=[
            base_subscription
            | {"subscription_id": "S2", "product_id": "PROD_TV", "mrc": 40.0},
            base_subscription | {"subscription_id": "S10", "mrc": 25.0},
        ],
    )
    rows = records(
        billing.billing_statements(spark, landing_dir).orderBy("period_no", "line_no")
    )
    columns = (
        "period_no",
        "line_no",
        "description",
        "amount",
        "invoice_amount",
        "due_date",
    )
    first_due_date = date(2026, 5, 29)
    second_due_date = date(2026, 6, 29)
    assert [tuple(row[name] for name in columns) for row in rows] == [
        (0, 1, "monthly service", 25, 120, first_due_date),
        (0, 2, "PROD_TV monthly service", 40, 120, first_due_date),
        (0, 3, "One-time activation fee", 35, 120, first_due_date),
        (0, 4, "Partial month proration", 20, 120, first_due_date),
        (1, 1, "monthly service", 25, 65, second_due_date),
        (1, 2, "PROD_TV monthly service", 40, 65, second_due_date),
    ]
    second_run = collect_by_key(
        billing.billing_statements(spark, landing_dir), "invoice_line_id"
    )
    assert (
        second_run == {row["invoice_line_id"]: row for row in rows}
        and None not in second_run
    )

"""Tests that served profiles count each invoice once when batch and streaming inputs overlap."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from carelake.operators.profile import BILLING_COLUMNS
from carelake.plans.inputs import Source
from carelake.plans.profiles import customer_360, customer_360_scored, profile_lookup
from carelake.sources import slots
from carelake.streaming.care import profile_refresh
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    records,
    settings,
    run_sql_spec,
    write_table,
)
from tests.test_streams import ONE_FILE_PER_BATCH, inject_crash_before_commit


def make_invoice(invoice_id, amount, month, account_id="A1", paid=False):
    row = {
        "invoice_id": invoice_id,
        "account_id": account_id,
        "amount": amount,
        "paid": paid,
    }
    return row | {"period_end": f"2026-{month:02}-28"}


class ServingHarness:
    """Test harness that builds a warehouse, streams invoices into it and looks up profiles."""

    def __init__(self, spark, landing, folder):
        self.spark, self.landing = spark, landing
        self.arrivals = folder / "arrivals"
        self.warehouse = str(folder / "warehouse")

    def build(self, *invoices, accounts=(1, 2)):
        folder = self.landing(
            dim_customer=[{"customer_id": f"C{n}"} for n in accounts],
            dim_account=[
                {"account_id": f"A{n}", "customer_id": f"C{n}"} for n in accounts
            ],
            fact_invoice=list(invoices),
        )
        customer_360(self.spark, folder, self.warehouse)

    def deliver(self, *invoices):
        path = (
            self.arrivals
            / f"fact_invoice/{len(list(self.arrivals.glob('*/*')))}.parquet"
        )
        write_table(path, "fact_invoice", list(invoices))

    def stream(self):
        return profile_refresh(
            self.spark, str(self.arrivals), self.warehouse, ONE_FILE_PER_BATCH
        )

    def served(self, customer_id="C1"):
        (row,) = profile_lookup(
            self.spark, self.warehouse, customer_ids=customer_id
        ).collect()
        return row.open_balance, row.last_invoice_amount


@pytest.fixture
def provider(spark, landing, tmp_path):
    return ServingHarness(spark, landing, tmp_path)


def test_stream_continues_from_published_balance(provider):
    old = make_invoice("old", 100, 3)
    new = make_invoice("new", 50, 4)
    provider.build(old, make_invoice("other", 7, 3, "A2"))
    provider.deliver(new)
    assert collect_by_key(provider.stream(), "account_id", "open_balance") == {
        "A1": 150,
        "A2": 7,
    }
    assert (provider.served(), provider.served("C2")) == ((150, 50), (7, 7))

    provider.deliver(
        old,
        new,
        make_invoice("late", 1, 1),
        make_invoice("late and paid", 9, 2, "A2", paid=True),
    )
    assert collect_by_key(provider.stream(), "account_id", "open_balance") == {
        "A1": 151,
        "A2": 7,
    }
    assert (provider.served(), provider.served("C2")) == ((151, 50), (7, 7))


def test_lookup_pushes_down_account_filter_to_both_ledgers(
    spark, provider, monkeypatch
):
    provider.build(make_invoice("old", 100, 3), make_invoice("other", 7, 3, "A2"))
    provider.deliver(make_invoice("new", 50, 4), make_invoice("another", 1, 4, "A2"))
    provider.stream()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            profile_lookup(spark, provider.warehouse, customer_ids="C1")
        )
    for table in (
        "gold/billing_ledger",
        "gold/built_invoice_ids",
        "profile_refresh/ledger",
    ):
        scans = [line for line in plan.splitlines() if table in line]
        assert scans and all("EqualTo(account_id,A1)" in scan for scan in scans)
    assert provider.served() == (150, 50)
    assert profile_lookup(spark, provider.warehouse, customer_ids="unknown").isEmpty()
    monkeypatch.setattr(slots, "MOST_KEYS_NAMED", 0)
    assert provider.served() == (150, 50)


def test_partially_processed_stream_does_not_reduce_balance(provider, monkeypatch):
    invoices = [make_invoice("I", 100, 3), make_invoice("J", 20, 4)]
    provider.build(*invoices)
    for invoice in invoices:
        provider.deliver(invoice)
    inject_crash_before_commit(monkeypatch, 0)
    with pytest.raises(StreamingQueryException, match="simulated"):
        provider.stream()
    assert provider.served() == (120, 20)


def test_rebuild_partially_overlapping_stream_counts_invoices_once(provider):
    provider.build(make_invoice("I", 1, 1))
    provider.deliver(
        make_invoice("J", 10, 2),
        make_invoice("K", 100, 4),
        make_invoice("early", 5, 4, "A3"),
    )
    provider.stream()
    provider.build(
        make_invoice("I", 1, 1),
        make_invoice("J", 10, 2),
        make_invoice("L", 1000, 3),
        accounts=(1, 3),
    )
    assert (provider.served(), provider.served("C3")) == ((1111, 100), (5, 5))
    provider.deliver(make_invoice("L", 1000, 3), make_invoice("M", 8, 5, paid=True))
    assert collect_by_key(provider.stream(), "account_id", "open_balance") == {
        "A1": 1111,
        "A3": 5,
    }
    assert provider.served() == (1111, 8)


def test_overlapping_batch_and_stream_match_full_recompute(spark, awkward, provider):
    def read_rows(table):
        return pq.read_table(f"{awkward}/{table}.parquet").to_pylist()

    invoices = read_rows("fact_invoice")
    random.Random(2).shuffle(invoices)
    one_third = len(invoices) // 3
    dimensions = {name: read_rows(name) for name in ("dim_customer", "dim_account")}
    batch_folder = provider.landing(fact_invoice=invoices[:-one_third], **dimensions)
    customer_360_scored(spark, batch_folder, provider.warehouse)
    provider.deliver(*invoices[one_third:])
    assert_same_rows(
        records(provider.stream()), run_sql_spec("stream_profile_refresh", awkward)
    )
    columns = ("account_id", *BILLING_COLUMNS)
    expected = [
        {name: row[name] for name in columns}
        for row in run_sql_spec("customer_360", awkward)
    ]
    assert_same_rows(
        records(Source(spark, provider.warehouse).profiles(columns)), expected
    )


def mark_paid(invoice):
    return invoice | {"paid": True}


def get_streamed_status(provider):
    rows = provider.stream().collect()
    return {row.account_id: (row.unpaid_ct, row.open_balance) for row in rows}


def test_payment_in_later_build_reduces_balance(spark, provider):
    initial = make_invoice("I", 0.1, 1)
    streamed = make_invoice("J", 0.2, 2)
    latest = make_invoice("K", 0.7, 3)
    other = make_invoice("other", 7, 3, "A2")
    provider.build(initial)
    provider.deliver(initial, streamed, latest, other)
    assert get_streamed_status(provider) == {"A1": (3, 1), "A2": (1, 7)}

    provider.build(mark_paid(initial), mark_paid(streamed), mark_paid(other))
    assert (provider.served(), provider.served("C2")) == ((0.7, 0.7), (0, 7))
    profiles_df = Source(spark, provider.warehouse).profiles()
    assert collect_by_key(profiles_df, "account_id", "last_invoice_paid") == {
        "A1": False,
        "A2": True,
    }
    assert get_streamed_status(provider) == {"A1": (1, 0.7), "A2": (0, 0)}

    # Simulate the bank reversing one payment.
    provider.build(initial, mark_paid(streamed), mark_paid(other))
    assert provider.served() == (0.8, 0.7)
    assert get_streamed_status(provider) == {"A1": (2, 0.8), "A2": (0, 0)}


def test_lagging_stream_does_not_reopen_paid_invoice(provider):
    old = make_invoice("old", 100, 1)
    new = make_invoice("new", 50, 3)
    provider.build(mark_paid(old), make_invoice("latest paid", 9, 2, paid=True))
    provider.deliver(old, new)
    provider.stream()
    assert provider.served() == (50, 50)
    assert get_streamed_status(provider) == {"A1": (1, 50), "A2": (0, 0)}

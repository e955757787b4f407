"""Tests for the customer 360 profile and the console views built on it."""

import json
from collections import Counter
from datetime import UTC, date, datetime

import pytest

from carelake.operators import console
from carelake.operators.profile import PROFILE_COLUMNS
from carelake.plans import billing, messages, profiles, sales, scoring
from carelake.plans.inputs import Source
from carelake.sources.warehouse import MissingTableError
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    records,
    run_sql_spec,
)

CUSTOMER = {
    "customer_id": "C1",
    "last_name": "Lee",
    "geo_id": "G1",
    "tenure_months": 60,
}


def make_account(account_id, **overrides):
    defaults = {"customer_id": "C1", "status": "active", "autopay": True}
    return {"account_id": account_id} | defaults | overrides


def test_account_without_facts_gets_defaults(spark, landing):
    accounts = [make_account("A1"), make_account("A2", customer_id="unknown")]
    (row,) = records(
        profiles.customer_360(
            spark, landing(dim_customer=[CUSTOMER], dim_account=accounts)
        )
    )
    assert len(row) == 34
    for name in ("active_products", "total_mrc", "open_balance", "open_work_orders"):
        assert row[name] == 0
    for name in ("product_list", "last_invoice_paid", "city", "top_crosssell_product"):
        assert row[name] is None
    assert row["recent_outage_exposure"] is row["is_new_customer"] is False
    assert (row["churn_probability"], row["churn_top_reason"]) == (
        0.05,
        "stable account",
    )


def test_supplied_churn_scores_are_joined_per_account(spark, landing):
    folder = landing(
        dim_customer=[CUSTOMER], dim_account=[make_account("A1"), make_account("A2")]
    )
    scores_df = spark.createDataFrame(
        [("C1", "A1", 0.9, "High", "x"), ("C1", "A2", 0.1, "Low", "y")],
        ["customer_id", "account_id", "churn_probability", "risk_band", "top_reason"],
    )
    profiles_df = profiles.customer_360(spark, folder, scores=scores_df)
    assert collect_by_key(profiles_df, "account_id", "churn_probability") == {
        "A1": 0.9,
        "A2": 0.1,
    }


@pytest.mark.parametrize(
    ("as_of", "exposed"), [(date(2026, 6, 30), {"1", "2"}), (date(2026, 6, 15), {"0"})]
)
def test_outage_exposure_uses_fourteen_day_lookback(spark, landing, as_of, exposed):
    starts = [
        "2026-06-15 23:59",
        "2026-06-16 00:00",
        "2026-06-30 23:59:59",
        "2026-07-01 00:00",
    ]
    folder = landing(
        dim_customer=[{"customer_id": n, "geo_id": n} for n in "0123"],
        dim_account=[make_account(n, customer_id=n) for n in "0123"],
        fact_outage=[
            {"outage_id": n, "geo_id": n, "start_time": starts[int(n)]} for n in "0123"
        ],
    )
    exposed_df = profiles.customer_360(spark, folder, as_of=as_of).where(
        "recent_outage_exposure"
    )
    assert set(collect_by_key(exposed_df, "account_id")) == exposed


def test_unpaid_first_bills_checks_only_latest_invoice(spark, landing):
    first_bill = {
        "period_end": "2026-05-01",
        "amount": 10.0,
        "paid": False,
        "is_first_bill": True,
    }
    folder = landing(
        dim_customer=[CUSTOMER],
        dim_account=[make_account("A1"), make_account("A2")],
        fact_invoice=[
            {"invoice_id": "I1", "account_id": "A1"} | first_bill,
            {"invoice_id": "I2", "account_id": "A1"}
            | first_bill
            | {"is_first_bill": False},
            {"invoice_id": "I3", "account_id": "A2"} | first_bill,
            {"invoice_id": "I4", "account_id": "A2"}
            | first_bill
            | {"period_end": "n/a"},
        ],
    )
    unpaid_df = billing.unpaid_first_bills(spark, folder)
    assert collect_by_key(unpaid_df, "account_id", "open_balance") == {"A2": 20.0}


def test_lookups_accept_id_list_or_dataframe_and_push_down_filter(
    spark, landing, output
):
    folder = landing(
        dim_customer=[CUSTOMER],
        dim_account=[make_account("A9"), make_account("A10")],
        fact_subscription=[{"subscription_id": "S1", "account_id": "A9"}],
    )
    profiles.customer_360(spark, folder, output)
    ids_df = spark.createDataFrame([("C1",), ("C1",), (None,)], "customer_id string")
    for ids in ("C1", ["C1", "c1"], ids_df):
        result_df = profiles.profile_lookup(spark, output, customer_ids=ids)
        assert collect_by_key(result_df, "customer_id", "account_id") == {"C1": "A10"}
    unknown_df = profiles.profile_lookup(spark, output, customer_ids="C2")
    assert "EqualTo(customer_id,C2)" in get_physical_plan(unknown_df)
    assert unknown_df.count() == 0
    assert scoring.churn_lookup(spark, folder, customer_ids="C2").count() == 0
    assert sales.customer_products(spark, folder, "C1").count() == 1
    assert sales.customer_products(spark, folder, []).count() == 0


def test_verify_requires_published_table_and_prints_profile(
    spark, landing, output, capsys
):
    folder = landing(dim_customer=[CUSTOMER], dim_account=[make_account("A1")])
    with pytest.raises(MissingTableError, match="customer_360"):
        profiles.verify_published_profile(spark, output, folder)
    profiles.customer_360(spark, folder, output)
    assert (
        profiles.verify_published_profile(spark, output, folder, "C1")
        .first()
        .profile_rows
        == 1
    )
    assert "Lee" in capsys.readouterr().out


def test_search_is_literal_and_case_insensitive(spark, landing):
    folder = landing(
        dim_customer=[CUSTOMER | {"first_name": "Åse"}],
        dim_account=[make_account("A1")],
    )
    matches_df = profiles.customer_search(
        spark, folder, ["åS", "ase", "Åse Lee", "L.e", "L_e", "c1"]
    )
    assert set(collect_by_key(matches_df, "term")) == {"åS", "c1"}


def test_large_catalog_join_matches_inlined_lookup(spark, awkward, output):
    profiles_df = profiles.customer_360(spark, awkward, output)
    products_df = Source(spark, awkward).tables.rows("dim_product")
    joined_df = console.with_product_names(profiles_df, products_df, most_inlined=1)
    assert "Join" in get_physical_plan(joined_df)
    assert_same_rows(
        records(joined_df),
        records(console.with_product_names(profiles_df, products_df)),
    )


def test_account_detail_nested_fields_match_flat_reports(spark, awkward):
    def get_expected_rows(name, account_id, *excluded):
        rows = sorted(flat_reports[name], key=lambda row: row["position"])
        account_rows = [row for row in rows if row["account_id"] == account_id]
        return [
            {k: v for k, v in row.items() if k not in ("account_id", *excluded)}
            for row in account_rows
        ]

    report_names = ("invoice_history", "work_order_history", "usage_series")
    flat_reports = {name: run_sql_spec(name, awkward) for name in report_names}
    totals = {
        name: Counter(
            row["account_id"] for row in run_sql_spec(f"typed_{name}", awkward)
        )
        for name in ("invoices", "work_orders")
    }
    scores = {row["customer_id"]: row for row in run_sql_spec("churn_lookup", awkward)}
    details = collect_by_key(profiles.account_detail(spark, awkward), "customer_id")
    assert set(details) == set(scores)
    for primary in run_sql_spec("primary_profiles", awkward):
        detail, key = details[primary["customer_id"]], primary["account_id"]
        assert {name: detail["profile"][name] for name in PROFILE_COLUMNS} == primary
        assert detail["churn"] == scores[primary["customer_id"]]
        assert detail["invoices"][:12] == get_expected_rows("invoice_history", key)
        assert detail["work_orders"][:20] == get_expected_rows(
            "work_order_history", key
        )
        for name, counts in totals.items():
            assert len(detail[name]) == detail[f"total_{name}"] == counts[key]
        assert detail["usage_data"] == get_expected_rows(
            "usage_series", key, "position", "minutes_used"
        )
        assert detail["usage_voice"] == get_expected_rows(
            "usage_series", key, "position", "gb_used"
        )


def test_account_detail_paginates_all_invoices_and_work_orders(spark, landing):
    invoice_ids = [f"I{n:02}" for n in range(30)]
    order_ids = [f"W{n:02}" for n in range(50)]
    folder = landing(
        dim_customer=[CUSTOMER],
        dim_account=[make_account("A1")],
        fact_invoice=[
            {"invoice_id": key, "account_id": "A1"} for key in invoice_ids * 2
        ],
        fact_work_order=[
            {"work_order_id": key, "account_id": "A1"} for key in order_ids
        ],
    )
    pages = records(
        profiles.account_detail(spark, folder, page_size=20).orderBy("page")
    )
    assert [
        row["invoice_id"] for page in pages for row in page["invoices"]
    ] == invoice_ids[::-1]
    assert [
        row["work_order_id"] for page in pages for row in page["work_orders"]
    ] == order_ids[::-1]
    assert [(p["page"], len(p["work_orders"]), bool(p["profile"])) for p in pages] == [
        (1, 20, True),
        (2, 20, False),
        (3, 10, False),
    ]
    for page in pages:
        assert (page["pages"], page["total_invoices"], page["total_work_orders"]) == (
            3,
            30,
            50,
        )


def test_account_detail_for_one_customer_pushes_down_account_filter(spark, awkward):
    detail_df = profiles.account_detail(spark, awkward, customer_ids="C1")
    usage_df = detail_df.select("account_id", "usage_voice")
    (row,) = usage_df.collect()
    assert f"EqualTo(account_id,{row.account_id})" in get_physical_plan(
        usage_df.select("usage_voice")
    )
    days = [
        day
        for day in run_sql_spec("usage_series", awkward)
        if day["account_id"] == row[0]
    ]
    assert days and len(row.usage_voice) == len(days)


def test_prompt_round_trips_profile_and_message(spark, awkward):
    primary_profiles = {
        row["customer_id"]: row for row in run_sql_spec("primary_profiles", awkward)
    }
    contacts = [
        row
        for row in run_sql_spec("typed_contacts", awkward)
        if row["message"] is not None
    ]
    prompts = collect_by_key(messages.message_context(spark, awkward), "contact_id")
    assert len(prompts) == len(contacts)
    for contact in contacts:
        row, profile = prompts[contact["contact_id"]], primary_profiles.get(
            contact["customer_id"]
        )
        if profile is None:
            assert (row["account_id"], row["prompt"]) == (None, contact["message"])
            continue
        heading, context, rest = row["prompt"].split("\n", 2)
        assert heading == "[Customer 360 context]"
        assert rest == "\n[Customer request]\n" + contact["message"]
        parsed = json.loads(context)
        for name, value in profile.items():
            if isinstance(value, datetime):
                assert datetime.fromisoformat(parsed[name]) == value.replace(tzinfo=UTC)
            else:
                assert parsed[name] == (
                    str(value) if isinstance(value, date) else value
                )
        assert (list(parsed), row["account_id"]) == (
            list(profile),
            profile["account_id"],
        )

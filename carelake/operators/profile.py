"""Denormalized customer profiles for agents and assistants, with one row per account."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators import churn_rules, ledger, offers, outages, rollups
from carelake.operators.glossary import is_new_customer
from carelake.operators.ranking import with_global_row_number, top_n
from carelake.sources.schemas import BILLING_LEDGER, BUILT_INVOICES, PROFILES
from carelake.sources.tables import Tables

_IDENTITY_COLUMNS = (
    "customer_id",
    "account_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "segment",
    "tenure_months",
    "account_status",
    "open_date",
    "is_new_customer",
    "autopay",
    "credit_class",
)
_ROLLUP_COLUMNS = {
    rollups.addresses: ("city", "state", "region", "zip"),
    rollups.subscriptions: ("active_products", "total_mrc", "product_list"),
    rollups.latest_invoice: (
        "last_invoice_amount",
        "last_invoice_due",
        "last_invoice_paid",
        "last_invoice_is_first_bill",
    ),
    rollups.unpaid_invoices: ("open_balance",),
    rollups.open_work_orders: ("open_work_orders",),
    rollups.last_contact: ("last_contact_ts",),
}
BILLING_COLUMNS = (
    _ROLLUP_COLUMNS[rollups.latest_invoice] + _ROLLUP_COLUMNS[rollups.unpaid_invoices]
)
_EXPOSURE_COLUMN = "recent_outage_exposure"

# Map churn score and recommendation columns to their names in the profile.
_SCORE_COLUMN_MAP = {
    "churn_probability": "churn_probability",
    "risk_band": "risk_band",
    "top_reason": "churn_top_reason",
}
_RECOMMENDATION_COLUMN_MAP = {
    "recommended_product_id": "top_crosssell_product",
    "recommended_promotion_id": "top_crosssell_promo",
    "score": "top_crosssell_score",
}

PROFILE_COLUMNS = (
    *_IDENTITY_COLUMNS,
    *(name for names in _ROLLUP_COLUMNS.values() for name in names),
    _EXPOSURE_COLUMN,
    *_SCORE_COLUMN_MAP.values(),
    *_RECOMMENDATION_COLUMN_MAP.values(),
)


def build_profiles(
    tables: Tables,
    as_of: date,
    *,
    scores: DataFrame | None = None,
    recommendations: DataFrame | None = None,
    billed: DataFrame | None = None,
    columns: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Build a profile for every account with a matching customer.

    ``scores`` and ``recommendations`` are joined by account, so each of a customer's accounts keeps
    its own values. If omitted, the scorecard and cross-sell rules are applied in the same pass.
    Only the data needed for the requested ``columns`` is read. ``billed`` is an optional
    precomputed ledger of the invoices in ``tables``. It already holds the latest invoices, which
    avoids sorting all invoices again.
    """
    requested = set(columns)
    needs_scores = not requested.isdisjoint(_SCORE_COLUMN_MAP.values())
    needs_recommendations = not requested.isdisjoint(
        _RECOMMENDATION_COLUMN_MAP.values()
    )
    rollup_fns = [
        rollup
        for rollup, names in _ROLLUP_COLUMNS.items()
        if not requested.isdisjoint(names)
    ]
    extra_dfs, transforms = [], []
    if billed is not None and rollups.latest_invoice in rollup_fns:
        rollup_fns.remove(rollups.latest_invoice)
        extra_dfs.append(rollups.get_latest_invoices(billed))
    if _EXPOSURE_COLUMN in requested:
        extra_dfs.append(outages.get_exposed_areas(tables, as_of))
    if needs_scores and scores is not None:
        extra_dfs.append(scores.select("account_id", *_SCORE_COLUMN_MAP))
    elif needs_scores:
        rollup_fns += churn_rules.RISK_ROLLUPS
        transforms.append(churn_rules.with_scorecard)
    if needs_recommendations and recommendations is not None:
        extra_dfs.append(
            recommendations.select("account_id", *_RECOMMENDATION_COLUMN_MAP)
        )
    elif needs_recommendations:
        rollup_fns.append(rollups.subscriptions)
        transforms.append(offers.with_recommendation)

    rollup_dfs = (rollup(tables) for rollup in dict.fromkeys(rollup_fns))
    facts = rollups.join_account_rollups(tables, *rollup_dfs, *extra_dfs)
    for transform in transforms:
        facts = transform(facts)
    return (
        facts.withColumn("is_new_customer", is_new_customer(as_of))
        .withColumnsRenamed(_SCORE_COLUMN_MAP | _RECOMMENDATION_COLUMN_MAP)
        .select(*columns)
    )


def build_billing_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return the ledger and invoice key tables by name, sorted by account within partitions."""
    invoices = tables.deliveries("fact_invoice")
    return {
        BILLING_LEDGER: ledger.of(invoices).sortWithinPartitions("account_id"),
        BUILT_INVOICES: invoices.select(ledger.LEDGER_KEY).sortWithinPartitions(
            "account_id"
        ),
    }


def build_published_tables(profiles: DataFrame, tables: Tables) -> dict[str, DataFrame]:
    """Return the tables that are published together, by name: profiles, ledger and invoice keys.

    Within partitions, profiles are sorted by customer and the other tables by account, so a point
    lookup reads few data pages.
    """
    return {
        PROFILES: profiles.sortWithinPartitions("customer_id")
    } | build_billing_tables(tables)


def refresh_billing_columns(
    profiles: DataFrame,
    published_ledger: DataFrame,
    built_invoices: DataFrame,
    streamed_ledger: DataFrame,
) -> DataFrame:
    """Refresh the billing columns of :func:`build_published_tables` from a streamed ledger."""
    columns = [name for name in BILLING_COLUMNS if name in profiles.columns]
    status = ledger.merge_billing_status(
        published_ledger, built_invoices, streamed_ledger, profiles
    )
    updates = status.select("account_id", F.struct(*columns).alias("newer"))
    refreshed_cols = {name: F.nvl2("newer", f"newer.{name}", name) for name in columns}
    return (
        profiles.join(updates, "account_id", "left")
        .withColumns(refreshed_cols)
        .drop("newer")
    )


def account_overview(tables: Tables, as_of: date) -> DataFrame:
    """Return all accounts, including orphans, with products, open work orders and satisfaction."""
    accounts = tables.rows(
        "dim_account",
        "account_id",
        "customer_id",
        is_new_customer(as_of).alias("is_new_customer"),
    )
    for rollup in (
        rollups.subscriptions,
        rollups.open_work_orders,
        rollups.satisfaction,
    ):
        accounts = accounts.join(rollup(tables), "account_id", "left")
    owned_products = F.coalesce("owned_products", F.array())
    return rollups.with_defaults(accounts).withColumn("owned_products", owned_products)


def has_unpaid_first_bill() -> Column:
    """Check whether the account's latest invoice is a first bill that is known to be unpaid."""
    return F.col("last_invoice_is_first_bill") & ~F.col("last_invoice_paid")


def is_active_at_risk() -> Column:
    """Check whether the account is active and in the highest risk band."""
    return (F.col("account_status") == "active") & churn_rules.is_high_risk()


_FIRST_BILL_REPORT_COLUMNS = (
    "customer_id",
    "account_id",
    "first_name",
    "last_name",
    "account_status",
    "tenure_months",
    "last_invoice_amount",
    "open_balance",
)
FIRST_BILL_COLUMNS = (
    *_FIRST_BILL_REPORT_COLUMNS,
    "last_invoice_is_first_bill",
    "last_invoice_paid",
)


def unpaid_first_bills(profiles: DataFrame) -> DataFrame:
    """Return accounts whose latest invoice is an unpaid first bill, as they likely need support."""
    return profiles.where(has_unpaid_first_bill()).select(*_FIRST_BILL_REPORT_COLUMNS)


_RISK_REPORT_COLUMNS = (
    "customer_id",
    "account_id",
    "first_name",
    "last_name",
    "churn_probability",
    "churn_top_reason",
)
RISK_COLUMNS = (*_RISK_REPORT_COLUMNS, "account_status", "risk_band", _EXPOSURE_COLUMN)


def _descending_risk_order() -> list[Column | str]:
    return [F.desc("churn_probability"), "customer_id", "account_id"]


def top_at_risk(profiles: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` active high-risk accounts by churn probability."""
    at_risk = profiles.where(is_active_at_risk()).select(
        *_RISK_REPORT_COLUMNS, _EXPOSURE_COLUMN
    )
    return top_n(at_risk, _descending_risk_order(), limit).select(
        "position", *at_risk.columns
    )


def at_risk_with_outage(profiles: DataFrame) -> DataFrame:
    """Return all active high-risk accounts with a recent outage, ranked by descending risk."""
    at_risk = profiles.where(is_active_at_risk() & F.col(_EXPOSURE_COLUMN)).select(
        *_RISK_REPORT_COLUMNS
    )
    return with_global_row_number(at_risk, _descending_risk_order()).select(
        "position", *_RISK_REPORT_COLUMNS
    )


def compute_profile_checks(profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row counting profiles, customers, accounts per journey and unmatched accounts."""
    unmatched_count = accounts.join(profiles, "account_id", "left_anti").agg(
        F.count("*")
    )
    return profiles.agg(
        F.count("*").alias("profile_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(has_unpaid_first_bill()).alias("unpaid_first_bills"),
        F.count_if(is_active_at_risk()).alias("high_risk_active"),
        F.count_if(_EXPOSURE_COLUMN).alias("outage_exposed"),
        F.count("top_crosssell_product").alias("crosssell_leads"),
    ).withColumn("accounts_left_out", unmatched_count.scalar())

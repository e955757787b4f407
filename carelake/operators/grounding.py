"""Enrich care requests with the billing, offer or outage facts that a response must cite."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.arrays import array_of_non_nulls
from carelake.functions.numeric import rounded_mean
from carelake.operators import console, invoices, offers, outages, rollups, routing
from carelake.operators.billing import ONE_TIME
from carelake.operators.joins import lookup
from carelake.sources.tables import Tables
from carelake.sources.workspace import materialize

PROFILE_COLUMNS = (
    *offers.RETENTION_COLUMNS,
    "last_invoice_is_first_bill",
    "open_balance",
    "open_work_orders",
    "top_crosssell_product",
    "top_crosssell_promo",
)


def _get_latest_bills(tables: Tables) -> DataFrame:
    one_time_amount = invoices.sum_charges(ONE_TIME).alias("one_time_amount")
    latest_invoice = rollups.latest_invoice_aggregate(one_time_amount).alias("newest")
    output_columns = (
        "last_invoice_id",
        "last_invoice_amount",
        "last_invoice_due",
        "one_time_amount",
    )
    bills = tables.deliveries("fact_invoice").groupBy("account_id").agg(latest_invoice)
    return bills.select("account_id", *(f"newest.{name}" for name in output_columns))


def _build_customer_context(
    tables: Tables, primary_accounts: DataFrame, as_of: date
) -> DataFrame:
    """Join each customer's primary account to the facts needed by all journeys."""
    readings = tables.rows("fact_daily_reading", "account_id", "uptime_pct")
    uptime = readings.groupBy("account_id").agg(
        rounded_mean("uptime_pct", 2).alias("avg_uptime")
    )
    retention_offers = offers.build_retention_offers(tables, primary_accounts).groupBy(
        "account_id"
    )
    retention_offers = retention_offers.agg(
        F.sort_array(F.collect_set("promotion_id")).alias("earned")
    )
    facts = primary_accounts.join(
        tables.rows("dim_customer", "customer_id", "geo_id"), "customer_id"
    )
    for rollup in (_get_latest_bills(tables), uptime, retention_offers):
        facts = facts.join(rollup, "account_id", "left")
    product_key = "top_crosssell_product"
    products = tables.rows("dim_product", "product_id", "name").toDF(
        product_key, "product_name"
    )
    return lookup(
        lookup(facts, products, product_key),
        outages.get_latest_recent_outages(tables, as_of),
        "geo_id",
    )


def ground_requests(
    requests: DataFrame, tables: Tables, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Route each request to a journey and add the facts for that journey.

    ``requests`` must have ``request_id``, ``message`` and ``customer_id`` columns. Columns for
    other journeys are null, and all fact columns are null if the customer is unknown.
    """
    primary_accounts = materialize(console.get_primary_accounts(profiles, requests))
    keyword_matches = routing.match_keywords(
        requests, "request_id", "customer_id"
    ).distinct()
    routed = routing.route(
        keyword_matches, routing.get_profile_signals(primary_accounts)
    )
    enriched = lookup(
        routed, _build_customer_context(tables, primary_accounts, as_of), "customer_id"
    )

    is_billing, is_service, is_crosssell = (
        (F.col("journey") == journey.name) & F.col("account_id").isNotNull()
        for journey in routing.JOURNEYS
    )
    billing_columns = (
        "last_invoice_id",
        "last_invoice_amount",
        "last_invoice_due",
        "open_balance",
    )
    service_columns = (
        "outage_id",
        "root_cause",
        "avg_uptime",
        "open_work_orders",
        "risk_band",
    )
    promotions = F.when(is_crosssell, array_of_non_nulls(F.col("top_crosssell_promo")))
    return enriched.select(
        "request_id",
        "journey",
        "account_id",
        *(F.when(is_billing, F.col(name)).alias(name) for name in billing_columns),
        F.when(is_billing, F.zeroifnull("one_time_amount")).alias("one_time_amount"),
        F.when(is_crosssell, F.nvl("product_name", "top_crosssell_product")).alias(
            "product_name"
        ),
        promotions.when(is_service, F.nvl("earned", F.array())).alias("promotion_ids"),
        *(F.when(is_service, F.col(name)).alias(name) for name in service_columns),
    )

"""Aggregate fact tables to one row per account, customer or area, and join the results.

Every fact table is aggregated before it is joined. Partial aggregation collapses hot keys on the
map side, and the joins cannot fan out. A rollup's first column is its join key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.numeric import exact_mean, exact_sum
from carelake.operators.glossary import is_active, is_unpaid
from carelake.operators.joins import lookup
from carelake.sources.tables import Tables

Rollup = Callable[[Tables], DataFrame]

CANCEL_REQUEST = "cancel_request"

# Maps invoice columns to their latest-invoice aliases. The first two determine which is latest.
LATEST_INVOICE_COLUMN_MAP = {
    "period_end": "last_period_end",
    "invoice_id": "last_invoice_id",
    "amount": "last_invoice_amount",
    "due_date": "last_invoice_due",
    "paid": "last_invoice_paid",
    "is_first_bill": "last_invoice_is_first_bill",
}

# Default values for accounts with no matching fact rows. Unlisted columns stay null.
ROLLUP_DEFAULTS = {
    "active_products": 0,
    "total_mrc": 0.0,
    "unpaid_ct": 0,
    "open_balance": 0.0,
    "open_work_orders": 0,
    "cancel_ct": 0,
    "recent_outage_exposure": False,
}


def _account_rollup(fact_table: str) -> Callable[[Rollup], Rollup]:
    """Decorate a per-account rollup of one fact table so it can use that table's bucketing."""
    return lambda rollup: wraps(rollup)(
        lambda tables: tables.per_account(fact_table, rollup)
    )


@_account_rollup("fact_subscription")
def subscriptions(tables: Tables) -> DataFrame:
    """Return each account's active subscription count, charge and products, and all it ever owned.

    Subscriptions are aggregated by product first, so the collected list has one entry per product
    rather than one per subscription.
    """
    subscriptions_df = tables.rows(
        "fact_subscription", "account_id", "product_id", "status", "mrc"
    )
    products_df = subscriptions_df.groupBy("account_id", "product_id").agg(
        F.count_if(is_active()).alias("held"),
        exact_sum(F.when(is_active(), F.col("mrc"))).alias("mrc"),
    )
    repeated_ids = F.repeat(
        F.concat(F.lit(", "), "product_id"), (F.col("held") - 1).cast("int")
    )
    active_ids = F.when(F.col("held") > 0, F.concat("product_id", repeated_ids)).alias(
        "listed"
    )
    entries = F.sort_array(F.collect_list(F.struct("product_id", active_ids)))
    return products_df.groupBy("account_id").agg(
        F.sum("held").alias("active_products"),
        exact_sum("mrc").alias("total_mrc"),
        F.when(F.sum("held") > 0, F.array_join(entries.listed, ", ")).alias(
            "product_list"
        ),
        F.array_compact(entries.product_id).alias("owned_products"),
    )


def latest_invoice_aggregate(*extra_fields: Column) -> Column:
    """Return an aggregate selecting the latest invoice by period end (nulls lowest), then ID."""
    fields = (
        F.col(name).alias(alias) for name, alias in LATEST_INVOICE_COLUMN_MAP.items()
    )
    return F.max(F.struct(*fields, *extra_fields))


def get_latest_invoices(invoices_df: DataFrame) -> DataFrame:
    """Return the latest invoice in ``invoices_df`` for each account."""
    latest_df = invoices_df.groupBy("account_id").agg(
        latest_invoice_aggregate().alias("newest")
    )
    return latest_df.select("account_id", "newest.*").drop("last_period_end")


@_account_rollup("fact_invoice")
def latest_invoice(tables: Tables) -> DataFrame:
    """Return the latest invoice for each account."""
    return get_latest_invoices(tables.deliveries("fact_invoice"))


@_account_rollup("fact_invoice")
def unpaid_invoices(tables: Tables) -> DataFrame:
    """Per account: the number and the sum of unpaid invoices, due or not."""
    unpaid_df = tables.rows("fact_invoice", "account_id", "amount", where=is_unpaid())
    return unpaid_df.groupBy("account_id").agg(
        F.count("*").alias("unpaid_ct"), exact_sum("amount").alias("open_balance")
    )


@_account_rollup("fact_work_order")
def open_work_orders(tables: Tables) -> DataFrame:
    """Count open work orders per account."""
    orders_df = tables.rows(
        "fact_work_order", "account_id", where=F.col("status") == "open"
    )
    return orders_df.groupBy("account_id").agg(F.count("*").alias("open_work_orders"))


@_account_rollup("fact_daily_reading")
def line_quality(tables: Tables) -> DataFrame:
    """Return each account's mean uptime and latency across all its line readings."""
    readings_df = tables.rows(
        "fact_daily_reading", "account_id", "uptime_pct", "latency_ms"
    )
    return readings_df.groupBy("account_id").agg(
        exact_mean("uptime_pct").alias("avg_uptime"),
        exact_mean("latency_ms").alias("avg_latency"),
    )


@_account_rollup("fact_feedback")
def satisfaction(tables: Tables) -> DataFrame:
    """Return the mean satisfaction score per account."""
    responses_df = tables.rows("fact_feedback", "account_id", "csat")
    return responses_df.groupBy("account_id").agg(F.avg("csat").alias("avg_csat"))


def cancel_requests(tables: Tables) -> DataFrame:
    """Count cancellation requests per customer."""
    requests_df = tables.rows(
        "fact_contact", "customer_id", where=F.col("reason") == CANCEL_REQUEST
    )
    return requests_df.groupBy("customer_id").agg(F.count("*").alias("cancel_ct"))


def last_contact(tables: Tables) -> DataFrame:
    """Return the latest contact timestamp per customer."""
    contacts_df = tables.deliveries("fact_contact")
    return contacts_df.groupBy("customer_id").agg(
        F.max("contact_ts").alias("last_contact_ts")
    )


def addresses(tables: Tables) -> DataFrame:
    """Return the city, state, region and ZIP code of each area."""
    return tables.rows("dim_geography", "geo_id", "city", "state", "region", "zip")


def with_defaults(df: DataFrame) -> DataFrame:
    """Fill rollup columns that are null after a left join with their default values."""
    column_names = set(df.columns)
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(v))
            for name, v in ROLLUP_DEFAULTS.items()
            if name in column_names
        }
    )


def join_account_rollups(tables: Tables, *rollup_dfs: DataFrame) -> DataFrame:
    """Join accounts, customers and rollups into one row per account with a matching customer.

    Account rollups share one partitioning and customer rollups share another. The two sides are
    combined in a single skew-tolerant join, as a customer may have very many accounts.

    Account- and customer-level tables use sort-merge joins, so each task holds only its partition
    and can spill to disk. Without the hint, Spark broadcasts such a table when its compressed files
    look small, and every task then holds all of it at roughly twenty times that size.
    """
    rollups_by_key = {"account_id": [], "customer_id": [], "geo_id": []}
    for rollup_df in rollup_dfs:
        rollups_by_key[rollup_df.columns[0]].append(rollup_df)
    accounts_df = tables.rows("dim_account").withColumnRenamed(
        "status", "account_status"
    )
    customers_df = tables.rows("dim_customer")
    for rollup_df in rollups_by_key["account_id"]:
        accounts_df = accounts_df.join(rollup_df.hint("merge"), "account_id", "left")
    for rollup_df in rollups_by_key["geo_id"]:
        customers_df = lookup(customers_df, rollup_df, "geo_id")
    for rollup_df in rollups_by_key["customer_id"]:
        customers_df = customers_df.join(rollup_df.hint("merge"), "customer_id", "left")
    return with_defaults(
        lookup(accounts_df, customers_df.hint("merge"), "customer_id", "inner")
    )

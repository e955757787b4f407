"""Queries on issued invoices: status, history, first bills, reconciliation and arrears."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.arrays import exact_total, length_of
from carelake.functions.numeric import exact_difference, exact_sum
from carelake.functions.temporal import utc_day
from carelake.operators import rollups
from carelake.operators.billing import CREDIT, ONE_TIME, RECURRING, USAGE
from carelake.operators.glossary import is_past_due
from carelake.operators.joins import lookup
from carelake.operators.products import get_account_owners
from carelake.operators.ranking import with_group_row_number, top_n_per_group
from carelake.sources.tables import Tables

DEFAULT_INVOICE_LIMIT = 12

_CATEGORY_TOTALS = {
    RECURRING: "recurring_amount",
    ONE_TIME: "one_time_amount",
    USAGE: "usage_amount",
    CREDIT: "credit_amount",
}


def get_billing_status(tables: Tables) -> DataFrame:
    """Return each account with its latest invoice and the count and total of unpaid invoices."""
    return rollups.with_defaults(
        tables.rows("dim_account", "account_id")
        .join(rollups.latest_invoice(tables), "account_id", "left")
        .join(rollups.unpaid_invoices(tables), "account_id", "left")
    )


def invoice_history(
    tables: Tables, limit: int | None = DEFAULT_INVOICE_LIMIT
) -> DataFrame:
    """Return the latest invoices per account, ranking those with a null ``period_end`` last."""
    columns = (
        "invoice_id",
        "period_start",
        "period_end",
        "due_date",
        "amount",
        "paid",
        "paid_date",
        "is_first_bill",
    )
    sort_order = [F.desc_nulls_last("period_end"), F.desc("invoice_id")]
    invoices = tables.rows("fact_invoice", "account_id", *columns)
    latest_invoices = top_n_per_group(invoices, ["account_id"], sort_order, limit)
    return latest_invoices.select("account_id", "position", *columns)


def first_bill_lines(tables: Tables) -> DataFrame:
    """Return the line items on each account's first bills, ranked by descending amount."""
    lines = tables.rows(
        "fact_invoice",
        "account_id",
        "invoice_id",
        F.inline("invoice_lines"),
        where=F.col("is_first_bill"),
    )
    sort_order = [F.desc_nulls_last("amount"), "invoice_id", "invoice_line_id"]
    ranked = with_group_row_number(lines, ["account_id"], sort_order)
    return ranked.select("account_id", "position", *lines.columns[1:])


def sum_charges(*categories: str) -> Column:
    """Sum an invoice's line items in the given categories."""
    return exact_total(
        F.filter("invoice_lines", lambda x: x.category.isin(*categories)).amount
    )


def _count_daily_billing_contacts(tables: Tables) -> DataFrame:
    """Return an array of daily billing contact counts for each customer."""
    billing_contacts = tables.rows(
        "fact_contact",
        "customer_id",
        utc_day("contact_ts").alias("day"),
        where=F.col("reason") == "billing_question",
    )
    return (
        billing_contacts.groupBy("customer_id", "day")
        .agg(F.count("*").alias("asked"))
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("day", "asked")).alias("calendar"))
    )


def first_bill_breakdown(tables: Tables) -> DataFrame:
    """Break down each first bill by charge category, with its excess over the recurring charges.

    ``billing_contacts`` counts the customer's billing questions from the period end through the
    due date. Contacts are pre-aggregated by day, so each bill joins to one small array per
    customer rather than to every contact.
    """
    line_total = exact_total(F.col("invoice_lines.amount"))
    bills = tables.rows(
        "fact_invoice",
        "invoice_id",
        "account_id",
        "period_end",
        "due_date",
        "amount",
        *(
            sum_charges(category).alias(name)
            for category, name in _CATEGORY_TOTALS.items()
        ),
        exact_difference(line_total, sum_charges(*_CATEGORY_TOTALS)).alias(
            "other_amount"
        ),
        where=F.col("is_first_bill"),
    )
    counts_in_payment_window = F.filter(
        "calendar", lambda x: x.day.between(F.col("period_end"), F.col("due_date"))
    )
    zero = F.lit(0).cast("long")
    contact_count = F.aggregate(
        counts_in_payment_window, zero, lambda acc, x: acc + x.asked
    )
    customer_bills = lookup(bills, get_account_owners(tables), "account_id", "inner")
    return lookup(
        customer_bills, _count_daily_billing_contacts(tables), "customer_id"
    ).select(
        "invoice_id",
        "account_id",
        "customer_id",
        *_CATEGORY_TOTALS.values(),
        "other_amount",
        exact_difference("amount", "recurring_amount").alias("excess"),
        F.coalesce(contact_count, zero).alias("billing_contacts"),
    )


def find_unreconciled_invoices(tables: Tables) -> DataFrame:
    """Return invoices whose amount is null or differs from the line total by a cent or more.

    Line items are summed within each row, so only mismatched invoices are shuffled.
    """
    amounts = F.col("invoice_lines.amount")
    difference = exact_difference("amount", exact_total(amounts))
    return tables.rows(
        "fact_invoice",
        "invoice_id",
        "account_id",
        "amount",
        length_of(amounts).alias("line_count"),
        exact_total(amounts).alias("line_total"),
        difference.alias("difference"),
        where=~difference.eqNullSafe(0),
    )


def reconnection_review(tables: Tables, as_of: date) -> DataFrame:
    """Summarize past-due invoices per suspended account. Accounts with none can be reconnected."""
    suspended_accounts = tables.rows(
        "dim_account", "account_id", "customer_id", where=F.col("status") == "suspended"
    )
    arrears = (
        tables.rows(
            "fact_invoice", "account_id", "amount", "due_date", where=is_past_due(as_of)
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("invoices"),
            exact_sum("amount").alias("balance"),
            F.min("due_date").alias("due_since"),
        )
    )
    return suspended_accounts.join(arrears, "account_id", "left").select(
        "account_id",
        "customer_id",
        F.coalesce("invoices", F.lit(0)).alias("past_due_invoices"),
        F.coalesce("balance", F.lit(0.0)).alias("past_due_balance"),
        F.datediff(F.lit(as_of), "due_since").cast("long").alias("days_overdue"),
        F.col("invoices").isNull().alias("can_reconnect"),
    )

"""The billing run, and reports for the billing and first-bill teams."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import billing, invoices, products, profile
from carelake.operators.billing import STANDARD_TERMS, BillingTerms
from carelake.plans.inputs import AS_OF, Source, resolve_output_warehouse
from carelake.sources.tables import Tables
from carelake.sources.warehouse import GOLD, Warehouse

BILLED_INVOICES = "billing_invoice"
BILLED_LINES = "billing_invoice_line"


def _build_schedule_and_lines(
    tables: Tables, as_of: date, terms: BillingTerms
) -> tuple[DataFrame, DataFrame]:
    schedule_df = billing.filter_billable_schedules(
        billing.build_schedules(tables, as_of, terms), tables
    )
    subscriptions_df = tables.rows("fact_subscription")
    adjustments_df = billing.get_invoice_adjustments(tables)
    return schedule_df, billing.build_charge_lines(
        schedule_df, subscriptions_df, adjustments_df, terms
    )


def billing_periods(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    *,
    terms: BillingTerms = STANDARD_TERMS,
) -> DataFrame:
    """Return each account's monthly billing periods, starting from its opening date."""
    return billing.periods(
        billing.build_schedules(Source(spark, source).tables, as_of, terms)
    )


def billing_lines(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    *,
    terms: BillingTerms = STANDARD_TERMS,
) -> DataFrame:
    """Return each period's charge lines: recurring charges, first-bill fees and adjustments."""
    _, lines_df = _build_schedule_and_lines(Source(spark, source).tables, as_of, terms)
    return lines_df.select(*billing.LINE_COLUMNS)


def billing_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = AS_OF,
    *,
    terms: BillingTerms = STANDARD_TERMS,
) -> DataFrame:
    """Bill all accounts from their subscriptions, and publish the invoices and their lines.

    Invoice totals are computed from the stored lines, and a rerun replaces both tables atomically,
    so the two stay consistent. Each line has an ID and a description.
    """
    warehouse = resolve_output_warehouse(spark, output)
    schedule_df, lines_df = _build_schedule_and_lines(
        Source(spark, source).tables, as_of, terms
    )
    with warehouse.replacement() as staging:
        stored_lines_df = staging.add(
            GOLD, BILLED_LINES, billing.with_line_ids(lines_df)
        )
        totals_df = billing.invoice_totals(
            billing.periods(schedule_df), stored_lines_df, terms
        )
        staging.add(GOLD, BILLED_INVOICES, totals_df)
    return warehouse.read(GOLD, BILLED_INVOICES, totals_df.schema)


def published_statements(
    spark: SparkSession, warehouse: str, source: str | None = None
) -> DataFrame:
    """Return itemized statements from the latest billing run.

    Accounts are read from ``source`` if given, otherwise from ``warehouse``.
    """
    billing_warehouse = Warehouse(spark, warehouse)
    owners_df = products.get_account_owners(Source(spark, source or warehouse).tables)
    invoices_df = billing_warehouse.read(GOLD, BILLED_INVOICES)
    lines_df = billing_warehouse.read(GOLD, BILLED_LINES)
    return billing.build_statements(invoices_df, lines_df, owners_df)


def billing_statements(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Run billing, then itemize each invoice with charges that an agent can cite."""
    warehouse_root = resolve_output_warehouse(spark, output).root
    billing_run(spark, source, warehouse_root, as_of)
    return published_statements(spark, warehouse_root, source)


def subscription_pricing(spark: SparkSession, source: str) -> DataFrame:
    """Compare each subscription's list price with its agreed charge, and validate its status."""
    return products.subscription_pricing(Source(spark, source).tables)


def account_billing_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's latest invoice and unpaid balance."""
    return invoices.get_billing_status(Source(spark, source).tables)


def invoice_history(
    spark: SparkSession,
    source: str,
    limit: int | None = invoices.DEFAULT_INVOICE_LIMIT,
    account_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest invoices for each account, as listed in the care console."""
    return invoices.invoice_history(
        Source(spark, source).tables.for_accounts(account_ids), limit
    )


def first_bill_lines(
    spark: SparkSession, source: str, account_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return the charges on each account's first bill, largest first."""
    return invoices.first_bill_lines(
        Source(spark, source).tables.for_accounts(account_ids)
    )


def unpaid_first_bills(spark: SparkSession, source: str) -> DataFrame:
    """Return the customers whose latest invoice is an unpaid first bill."""
    return profile.unpaid_first_bills(
        Source(spark, source).profiles(profile.FIRST_BILL_COLUMNS)
    )


def first_bill_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Report why each first bill exceeds its recurring charges and whether the customer inquired."""
    return invoices.first_bill_breakdown(Source(spark, source).tables)


def invoice_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return issued invoices whose amount does not match the sum of their lines."""
    return invoices.find_unreconciled_invoices(Source(spark, source).tables)


def reconnection_review(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each suspended account's outstanding balance and reconnection eligibility."""
    return invoices.reconnection_review(Source(spark, source).tables, as_of)

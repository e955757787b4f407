"""Billing ledger: the invoices needed to compute each account's billing status.

A ledger holds an account's unpaid invoices and the latest of its remaining invoices. Unlike
balances, ledgers can be merged without double counting: merging two ledgers gives the ledger of the
deduplicated union of their invoices. A published build and a stream can therefore overlap in any
way, and neither has to wait for the other.

Payments arrive with a build, which is the source of truth for every invoice in its input. The keys
of those invoices are published alongside its ledger, and a streamed entry is used only while its
key is not among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.numeric import exact_sum
from carelake.operators import rollups
from carelake.operators.glossary import is_unpaid
from carelake.operators.joins import lookup
from carelake.operators.rollups import LATEST_INVOICE_COLUMN_MAP
from carelake.session import union_by_name

LEDGER_COLUMNS = ("account_id", *LATEST_INVOICE_COLUMN_MAP)
LEDGER_KEY = ["account_id", "invoice_id"]


def unpaid_invoice_id() -> Column:
    """Return the invoice ID if the invoice is unpaid, otherwise null."""
    return F.when(is_unpaid(), F.col("invoice_id"))


def of(invoices: DataFrame) -> DataFrame:
    """Build a ledger from invoices, which may contain duplicates."""
    grouped = invoices.groupBy("account_id", unpaid_invoice_id())
    latest = grouped.agg(F.max(F.struct(*LATEST_INVOICE_COLUMN_MAP)).alias("latest"))
    return latest.select("account_id", "latest.*")


def billing_status_aggregates(*extra_invoice_columns: Column) -> list[Column]:
    """Return aggregates for the latest invoice (``newest``) and the unpaid count and balance.

    Unpaid invoices must already be deduplicated.
    """
    return [
        rollups.latest_invoice_aggregate(*extra_invoice_columns).alias("newest"),
        F.count(unpaid_invoice_id()).alias("unpaid_ct"),
        F.zeroifnull(exact_sum(F.when(is_unpaid(), F.col("amount")))).alias(
            "open_balance"
        ),
    ]


def _find_keys_in_build(entries: DataFrame, build_keys: DataFrame) -> DataFrame:
    """Return the entry keys present in a build. With few entries, its keys are not shuffled."""
    return build_keys.join(
        entries.select(LEDGER_KEY).distinct(), LEDGER_KEY, "left_semi"
    ).distinct()


def aggregate_payments(
    entries: DataFrame, build_ledger: DataFrame, build_keys: DataFrame
) -> DataFrame:
    """Return ``paid_ct`` and ``paid_amount`` per account for unpaid entries closed by a build.

    ``entries`` may contain duplicates. ``build_keys`` holds the keys of all invoices in the build.
    """
    previously_unpaid = (
        entries.where(is_unpaid())
        .groupBy(LEDGER_KEY)
        .agg(F.max("amount").alias("amount"))
    )
    candidates = previously_unpaid.join(
        build_ledger.where(is_unpaid()), LEDGER_KEY, "left_anti"
    )
    paid_by_account = candidates.join(
        _find_keys_in_build(candidates, build_keys), LEDGER_KEY
    ).groupBy("account_id")
    return paid_by_account.agg(
        F.count("*").alias("paid_ct"), exact_sum("amount").alias("paid_amount")
    )


def merge_billing_status(
    build_ledger: DataFrame,
    build_keys: DataFrame,
    stream_ledger: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Merge the build and stream ledgers into a billing status for the streamed ``accounts``.

    ``build_keys`` holds the keys of all invoices in the build.
    """
    affected_accounts = accounts.select("account_id").intersect(
        stream_ledger.select("account_id").distinct()
    )
    new_entries = stream_ledger.join(
        _find_keys_in_build(stream_ledger, build_keys), LEDGER_KEY, "left_anti"
    )
    combined = union_by_name(
        ledger.select(*LEDGER_COLUMNS) for ledger in (build_ledger, new_entries)
    )
    merged = of(lookup(combined, affected_accounts, "account_id", "left_semi"))
    status = merged.groupBy("account_id").agg(*billing_status_aggregates())
    return status.select("account_id", "newest.*", "unpaid_ct", "open_balance")

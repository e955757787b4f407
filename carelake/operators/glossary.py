"""Business glossary: shared definitions of business terms as filters on the data."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.conditional import is_true
from carelake.session import union_by_name
from carelake.sources.tables import Tables

NEW_CUSTOMER_DAYS = 45


def is_active() -> Column:
    """Check whether the account or subscription status is exactly ``active``."""
    return F.col("status") == "active"


def is_unpaid() -> Column:
    """Check whether the invoice is unpaid. A null ``paid`` flag evaluates to null."""
    return ~F.col("paid")


def is_past_due(as_of: date) -> Column:
    """Check whether the invoice is unpaid and was due before ``as_of``."""
    return is_unpaid() & (F.col("due_date") < as_of)


def is_new_customer(as_of: date, days: int = NEW_CUSTOMER_DAYS) -> Column:
    """Check whether the account opened at most ``days`` before ``as_of``; false for a null date."""
    return is_true(F.col("open_date") >= as_of - timedelta(days))


class GlossaryTerm(NamedTuple):
    """A term's source table, member and owner ID columns, and filter condition."""

    table: str
    member: str
    owner: str
    condition: Callable[[date], Column]


TERMS = {
    "first bill": GlossaryTerm(
        "fact_invoice", "invoice_id", "account_id", lambda _: F.col("is_first_bill")
    ),
    "new customer": GlossaryTerm(
        "dim_account", "account_id", "customer_id", is_new_customer
    ),
    "past due": GlossaryTerm("fact_invoice", "invoice_id", "account_id", is_past_due),
    "coverage": GlossaryTerm(
        "fact_coverage", "coverage_id", "geo_id", lambda _: F.lit(True)
    ),
    "handoff": GlossaryTerm(
        "fact_contact", "contact_id", "customer_id", lambda _: F.col("handoff_to_agent")
    ),
}


def get_term_members(tables: Tables, term_name: str, as_of: date) -> DataFrame:
    """Return the member ID and owner ID of every record that matches a glossary term."""
    if term_name not in TERMS:
        raise ValueError(
            f"Unknown glossary term {term_name!r}; choose from {list(TERMS)}"
        )
    term = TERMS[term_name]
    members = tables.rows(
        term.table, term.member, term.owner, where=term.condition(as_of)
    )
    return members.select(F.lit(term_name), "*").toDF("term", "member_id", "owner_id")


def resolve_terms(tables: Tables, term_names: Iterable[str], as_of: date) -> DataFrame:
    """Return the members of the given terms. A record may match more than one term."""
    return union_by_name(get_term_members(tables, name, as_of) for name in term_names)

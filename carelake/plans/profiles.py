"""Jobs that publish, validate and serve the customer profile."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import console, profile
from carelake.plans.inputs import AS_OF, Source, resolve_output_warehouse
from carelake.plans.scoring import (
    publish_model_scores_and_profile,
    publish_scorecard_and_profile,
)
from carelake.sources.schemas import CHURN_SCORES, PROFILES
from carelake.sources.warehouse import GOLD, Warehouse

# Typical agent search terms: partial names and ids, mixed case, and special characters.
EXAMPLE_SEARCHES = ("mar", "ØST", "o'", "00042", "%", "r_1")


def customer_360(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = AS_OF,
    *,
    scores: DataFrame | None = None,
    recommendations: DataFrame | None = None,
) -> DataFrame:
    """Publish the profile of every account: identity, products, billing, service, risk and offer.

    Without score tables, risk comes from the fixed scorecard and the offer from the cross-sell
    rules.
    """
    tables = Source(spark, source).tables
    profiles_df = profile.build_profiles(
        tables, as_of, scores=scores, recommendations=recommendations
    )
    gold_tables = {
        (GOLD, name): df
        for name, df in profile.build_published_tables(profiles_df, tables).items()
    }
    return resolve_output_warehouse(spark, output).publish_all(gold_tables)[0]


def customer_360_scored(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Atomically publish scorecard scores, recommendations and the profile built from them."""
    tables = Source(spark, source).tables
    warehouse = resolve_output_warehouse(spark, output)
    return publish_scorecard_and_profile(tables, warehouse, as_of)


def customer_360_learned(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = AS_OF,
    stand_in_labels: bool = False,
) -> DataFrame:
    """Train the churn model, then publish scores, recommendations and the resulting profile."""
    tables = Source(spark, source).tables
    warehouse = resolve_output_warehouse(spark, output)
    return publish_model_scores_and_profile(tables, warehouse, as_of, stand_in_labels)


def verify_published_profile(
    spark: SparkSession,
    warehouse: str,
    source: str | None = None,
    show: str | None = None,
) -> DataFrame:
    """Check the published profile's row count and that each care journey matches some customers.

    Raises an error if no profile has been published. Accounts are reconciled against ``source``,
    which defaults to the warehouse. ``show`` prints the full profile of one customer id.
    """
    profiles_df = Warehouse(spark, warehouse).read(GOLD, PROFILES)
    if show is not None:
        console.get_primary_accounts(profiles_df, show).show(
            truncate=False, vertical=True
        )
    accounts_df = Source(spark, source or warehouse).tables.rows(
        "dim_account", "account_id"
    )
    return profile.compute_profile_checks(profiles_df, accounts_df)


def profile_verify(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish the profile and validate the stored table, as a smoke test for a data delivery."""
    root = resolve_output_warehouse(spark, output).root
    customer_360(spark, source, root, as_of)
    return verify_published_profile(spark, root, source)


def profile_lookup(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    customer_ids: console.CustomerIds = None,
    product_names: bool = False,
) -> DataFrame:
    """Return full profiles for the given customers, by default all handed off to a live agent.

    ``product_names`` adds the names of the customer's products and of the recommended product.
    """
    inputs = Source(spark, source, as_of)
    if customer_ids is None:
        customer_ids = inputs.tables.deliveries("fact_contact").where(
            F.col("handoff_to_agent")
        )
    profiles_df = console.get_primary_accounts(
        inputs.profiles(customer_ids=customer_ids)
    )
    if product_names:
        return console.with_product_names(
            profiles_df, inputs.tables.rows("dim_product")
        )
    return profiles_df


def customer_search(
    spark: SparkSession,
    source: str,
    terms: Sequence[str] = EXAMPLE_SEARCHES,
    limit: int = console.DEFAULT_SEARCH_LIMIT,
) -> DataFrame:
    """Find customers by case-insensitive substring match on id or name, for a batch of terms."""
    profiles_df = Source(spark, source).profiles(console.SEARCH_COLUMNS)
    return console.search_customers(profiles_df, terms, limit)


def profile_cards(spark: SparkSession, source: str) -> DataFrame:
    """Format each profile for display: product names, initials, amounts, risk and payment label."""
    inputs = Source(spark, source)
    products_df = inputs.tables.rows("dim_product")
    return console.profile_cards(inputs.profiles(console.CARD_COLUMNS), products_df)


def account_signals(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Return the agent-facing alerts for each account, in display order."""
    return console.account_signals(
        Source(spark, source, as_of).profiles(console.SIGNAL_COLUMNS)
    )


def profile_briefing(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a short text summary of each account for the agent handling the call."""
    profiles_df = Source(spark, source, as_of).profiles(console.BRIEFING_COLUMNS)
    return console.build_profile_briefings(profiles_df)


def account_overview(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's current and all-time products, open work orders and mean CSAT."""
    return profile.account_overview(Source(spark, source).tables, as_of)


def account_detail(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    customer_ids: console.CustomerIds = None,
    page_size: int = console.PAGE_SIZE,
) -> DataFrame:
    """Return each customer's profile and churn record, with all invoices, work orders and usage."""
    inputs = Source(spark, source, as_of)
    scores = inputs.scores() if CHURN_SCORES in inputs.published else None
    profiles_df = console.with_churn_record(inputs.profiles(), as_of, scores)
    return console.get_account_details(
        inputs.tables, profiles_df, customer_ids, page_size
    )


def top_at_risk(
    spark: SparkSession, source: str, as_of: date = AS_OF, limit: int = 10
) -> DataFrame:
    """Return the active accounts with the highest churn risk, to prioritize retention calls."""
    return profile.top_at_risk(
        Source(spark, source, as_of).profiles(profile.RISK_COLUMNS), limit
    )


def at_risk_with_outage(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return all active high-risk accounts with a recent outage, ranked for retention."""
    return profile.at_risk_with_outage(
        Source(spark, source, as_of).profiles(profile.RISK_COLUMNS)
    )

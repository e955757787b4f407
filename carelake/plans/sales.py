"""Reports for the sales and retention teams: product holdings and offer targeting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import console, engagement, offers, products
from carelake.plans.inputs import AS_OF, Source


def customer_products(
    spark: SparkSession, source: str, customer_ids: console.CustomerIds = None
) -> DataFrame:
    """List each customer's current and past products across accounts, optionally filtered by ID."""
    products_df = products.customer_products(Source(spark, source).tables)
    return console.filter_by_customers(products_df, customer_ids)


def customer_services(spark: SparkSession, source: str) -> DataFrame:
    """List the active service types for each customer."""
    return products.customer_services(Source(spark, source).tables)


def crosssell_candidates(
    spark: SparkSession, source: str, product_id: str = products.MOBILE
) -> DataFrame:
    """Build a campaign list of the accounts to target with a product, best candidates first."""
    return offers.build_campaign_list(
        Source(spark, source).recommendations(), product_id
    )


def offer_targeting(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """List each account's eligible promotions: acquisition, cross-sell or retention."""
    return offers.get_eligible_promotions(Source(spark, source).tables, as_of)


def bundle_offers(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Build mobile and TV bundle discount offers for internet accounts in good standing."""
    inputs = Source(spark, source, as_of)
    return offers.bundle_offers(inputs.tables, inputs.recommendations(), as_of)


def retention_offers(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """List the goodwill and retention offers each account qualifies for, with their cost."""
    inputs = Source(spark, source, as_of)
    return offers.build_retention_offers(
        inputs.tables, inputs.profiles(offers.RETENTION_COLUMNS)
    )


def plan_availability(spark: SparkSession, source: str) -> DataFrame:
    """List the internet plans available in each service area."""
    return products.compute_plan_availability(Source(spark, source).tables)


def upgrade_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Find internet subscriptions eligible for a faster plan, with price and data usage."""
    return offers.find_upgrade_candidates(Source(spark, source).tables)


def handoff_web_context(spark: SparkSession, source: str) -> DataFrame:
    """Return the originating web session and recommended offer for each agent handoff."""
    inputs = Source(spark, source)
    return engagement.build_handoff_context(inputs.tables, inputs.recommendations())

"""Offer eligibility rules for cross-sell, promotions, bundles, retention and upgrades."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.arrays import array_of_non_nulls
from carelake.functions.conditional import first_match, is_true
from carelake.functions.numeric import exact_difference, exact_sum, percent_of
from carelake.operators import rollups
from carelake.operators.churn_rules import is_high_risk
from carelake.operators.glossary import is_active, is_new_customer, is_past_due
from carelake.operators.joins import lookup
from carelake.operators.products import (
    INTERNET,
    MOBILE,
    TV,
    VOICE,
    compute_plan_availability,
)
from carelake.operators.ranking import with_global_row_number
from carelake.sources.tables import Tables


class CrossSellOffer(NamedTuple):
    """A product to recommend, with its promotion and rationale."""

    product_id: str
    promotion_id: str | None
    rationale: str


# Cross-sell offers, in priority order.
CROSS_SELL_OFFERS = (
    CrossSellOffer(MOBILE, "PROMO_XSELL_1", "Internet customer without mobile"),
    CrossSellOffer(TV, "PROMO_XSELL_2", "Eligible for TV + internet bundle"),
    CrossSellOffer(VOICE, None, "Add home phone to bundle"),
)

# Discounts and credits from the bundle and retention policies, in dollars, percent and months.
MOBILE_BUNDLE_DOLLARS = 10.0
TV_BUNDLE_PERCENT = 15.0
OUTAGE_CREDIT = 15.0
LOYALTY_CREDIT = 30.0
SAVE_OFFER_PERCENT = 20
SAVE_OFFER_MONTHS = 6

_TENURE_CAP_MONTHS = 60


def get_owned_products(tables: Tables) -> DataFrame:
    """Return the current and past products of each account that has subscriptions."""
    owned_products = F.sort_array(F.collect_set("product_id")).alias("owned_products")
    return (
        tables.deliveries("fact_subscription").groupBy("account_id").agg(owned_products)
    )


def with_recommendation(
    facts: DataFrame, pitches: Sequence[CrossSellOffer] = CROSS_SELL_OFFERS
) -> DataFrame:
    """Add recommendation columns for the first offered product not in ``owned_products``.

    The score rises from 0.4 to 0.7 over five years of tenure; null tenure gets the maximum. The
    added columns are null for cancelled accounts, accounts with no subscription and accounts that
    have already owned every offered product.
    """
    cases = (
        (~F.array_contains("owned_products", p.product_id), i)
        for i, p in enumerate(pitches)
    )
    offer_index = F.when(F.col("account_status") != "cancelled", first_match(cases))
    product, promotion, rationale = (
        F.get(F.lit(list(v)), "pitch") for v in zip(*pitches)
    )
    scaled_score = 400 + 5 * F.least("tenure_months", F.lit(_TENURE_CAP_MONTHS))
    recommendation_cols = {
        "recommended_product_id": product,
        "recommended_promotion_id": promotion.cast("string"),
        "score": F.when(F.col("pitch").isNotNull(), scaled_score / 1000),
        "rationale": rationale,
    }
    return (
        facts.withColumn("pitch", offer_index)
        .withColumns(recommendation_cols)
        .drop("pitch")
    )


def recommendations(tables: Tables, as_of: date) -> DataFrame:
    """Build the recommendation table, with one row per account that has a recommended product."""
    facts = rollups.join_account_rollups(tables, get_owned_products(tables))
    recommendations_df = with_recommendation(facts).where(
        F.col("recommended_product_id").isNotNull()
    )
    return recommendations_df.select(
        "account_id",
        "recommended_product_id",
        "recommended_promotion_id",
        "score",
        "rationale",
        F.lit(as_of).alias("scored_date"),
    )


def build_campaign_list(recommendations_df: DataFrame, product_id: str) -> DataFrame:
    """Return all accounts whose recommendation is ``product_id``, ranked by descending score."""
    candidates = recommendations_df.where(F.col("recommended_product_id") == product_id)
    columns = ("account_id", "score", "rationale")
    ranked = with_global_row_number(
        candidates.select(*columns), [F.desc("score"), "account_id"]
    )
    return ranked.select("position", *columns)


def _get_promotions(tables: Tables) -> DataFrame:
    return tables.rows(
        "dim_promotion",
        "promotion_id",
        F.col("name").alias("promotion_name"),
        F.col("type").alias("pool"),
    )


def get_eligible_promotions(tables: Tables, as_of: date) -> DataFrame:
    """Return the promotions each account is eligible for.

    New accounts get the acquisition pool, other accounts that never had mobile get the cross-sell
    pool, and the rest get the retention pool.
    """
    accounts = tables.rows("dim_account", "account_id", "open_date")
    never_had_mobile = ~is_true(F.array_contains("owned_products", MOBILE))
    pool = first_match(
        [(is_new_customer(as_of), "acquisition"), (never_had_mobile, "crosssell")],
        "retention",
    )
    account_pools = accounts.join(
        get_owned_products(tables), "account_id", "left"
    ).select("account_id", pool.alias("pool"))
    return lookup(account_pools, _get_promotions(tables), "pool", "inner")


def bundle_offers(
    tables: Tables, recommendations_df: DataFrame, as_of: date
) -> DataFrame:
    """Return mobile and TV recommendations with discounts, for internet accounts in good standing.

    Good standing means that the account is active and has nothing past due.
    """

    def get_account_ids(table: str, condition: Column) -> DataFrame:
        return tables.deliveries(table).where(condition).select("account_id").distinct()

    product = F.col("product_id")
    has_internet = is_active() & (product == INTERNET)
    renames = {
        "recommended_product_id": "product_id",
        "recommended_promotion_id": "promotion_id",
    }
    eligible = (
        recommendations_df.withColumnsRenamed(renames)
        .where(product.isin(MOBILE, TV))
        .join(get_account_ids("dim_account", is_active()), "account_id", "left_semi")
        .join(
            get_account_ids("fact_subscription", has_internet),
            "account_id",
            "left_semi",
        )
        .join(
            get_account_ids("fact_invoice", is_past_due(as_of)),
            "account_id",
            "left_anti",
        )
    )
    return lookup(eligible, _get_promotions(tables), "promotion_id").select(
        "account_id",
        "product_id",
        "promotion_id",
        "promotion_name",
        "score",
        F.when(product == MOBILE, MOBILE_BUNDLE_DOLLARS).alias("monthly_discount"),
        F.when(product == TV, TV_BUNDLE_PERCENT).alias("discount_pct"),
    )


RETENTION_COLUMNS = (
    "account_id",
    "customer_id",
    "account_status",
    "total_mrc",
    "recent_outage_exposure",
    "risk_band",
)


def build_retention_offers(tables: Tables, profiles: DataFrame) -> DataFrame:
    """Return one row per goodwill or retention offer an account qualifies for, with its cost.

    An area outage triggers a service credit, high churn risk a loyalty credit, and any cancellation
    request a discount on each of the customer's accounts. Cancelled accounts are excluded.
    """

    def build_offer(
        is_eligible: Column, promotion_id: str, cause: str, value: Column | float
    ) -> Column:
        fields = {"promotion_id": promotion_id, "cause": cause, "offer_value": value}
        return F.when(
            is_eligible, F.struct(*(F.lit(v).alias(name) for name, v in fields.items()))
        )

    discount = percent_of("total_mrc", SAVE_OFFER_PERCENT * SAVE_OFFER_MONTHS)
    eligible_offers = array_of_non_nulls(
        build_offer(
            F.col("recent_outage_exposure"), "PROMO_SVC_1", "outage", OUTAGE_CREDIT
        ),
        build_offer(is_high_risk(), "PROMO_RET_1", "high_risk", LOYALTY_CREDIT),
        build_offer(F.col("cancel_ct") > 0, "PROMO_RET_2", "cancel_intent", discount),
    )
    open_accounts = profiles.where(~F.col("account_status").eqNullSafe("cancelled"))
    offers = lookup(
        open_accounts, rollups.cancel_requests(tables), "customer_id"
    ).select("account_id", "customer_id", F.inline(eligible_offers))
    return lookup(offers, _get_promotions(tables), "promotion_id").select(
        "account_id",
        "customer_id",
        "promotion_id",
        "promotion_name",
        "cause",
        "offer_value",
    )


def find_upgrade_candidates(tables: Tables) -> DataFrame:
    """Return active internet subscriptions with the next faster plan available in their area.

    Each row includes the monthly price increase and the account's data usage. The array of plans
    collected per area is bounded by the size of the catalog.
    """
    subscriptions = tables.rows(
        "fact_subscription",
        "subscription_id",
        "account_id",
        "plan_id",
        where=is_active() & (F.col("product_id") == INTERNET),
    )
    usage = (
        tables.rows("fact_daily_reading", "account_id", "gb_used")
        .groupBy("account_id")
        .agg(exact_sum("gb_used").alias("account_gb"))
    )
    plan_struct = F.struct("speed_mbps", "plan_id", "price")
    plans_by_area = (
        compute_plan_availability(tables)
        .groupBy("geo_id")
        .agg(F.sort_array(F.collect_list(plan_struct)).alias("ladder"))
    )
    accounts = (
        rollups.join_account_rollups(tables, usage)
        .where(F.col("account_status") == "active")
        .select("account_id", "geo_id", "account_gb")
    )
    plans = tables.rows("dim_plan", "plan_id", "speed_mbps", "price")
    with_plan = lookup(subscriptions, plans, "plan_id", "inner")
    with_area = lookup(with_plan, accounts, "account_id", "inner")
    next_plan = F.get(
        F.filter("ladder", lambda plan: plan.speed_mbps > F.col("speed_mbps")), 0
    )
    upgrades = lookup(with_area, plans_by_area, "geo_id", "inner").withColumn(
        "faster", next_plan
    )
    return upgrades.where(F.col("faster").isNotNull()).select(
        "subscription_id",
        "account_id",
        "plan_id",
        F.col("faster.plan_id").alias("next_plan_id"),
        exact_difference("faster.price", "price").alias("extra_price"),
        F.coalesce("account_gb", F.lit(0.0)).alias("account_gb"),
    )

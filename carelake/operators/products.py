"""Customer subscriptions, list pricing and plan availability by area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.arrays import map_code_to_label
from carelake.functions.numeric import to_hundredths
from carelake.operators.glossary import is_active
from carelake.operators.joins import lookup
from carelake.sources.tables import Tables

INTERNET = "PROD_INT"
MOBILE = "PROD_MOB"
TV = "PROD_TV"
VOICE = "PROD_VOICE"

# Customer-facing labels for product categories. Unmapped categories default to internet.
SERVICE_LABELS = {
    "internet": "Internet",
    "mobile": "Mobile",
    "voice": "Voice",
    "tv": "TV",
}
DEFAULT_SERVICE = "Internet"

FIBER_ONLY_MIN_MBPS = 2000


def get_account_owners(tables: Tables) -> DataFrame:
    """Return the account-to-customer mapping."""
    return tables.rows("dim_account", "account_id", "customer_id")


def customer_products(tables: Tables) -> DataFrame:
    """Return all subscriptions, including cancelled ones, with the owning customer's ID."""
    columns = (
        "account_id",
        "subscription_id",
        "product_id",
        "plan_id",
        "mrc",
        "status",
    )
    subscriptions = tables.rows("fact_subscription", *columns)
    with_customer = lookup(
        subscriptions, get_account_owners(tables), "account_id", "inner"
    )
    return with_customer.select("customer_id", *columns)


def customer_services(tables: Tables) -> DataFrame:
    """Return the sorted, distinct service labels of each customer's active subscriptions."""
    subscriptions = tables.rows(
        "fact_subscription", "account_id", "product_id", where=is_active()
    )
    with_category = lookup(
        subscriptions,
        tables.rows("dim_product", "product_id", "category"),
        "product_id",
    )
    service = map_code_to_label(
        F.col("category"), SERVICE_LABELS, F.lit(DEFAULT_SERVICE)
    )
    return (
        with_category.groupBy("account_id")
        .agg(F.collect_set(service).alias("services"))
        .join(get_account_owners(tables), "account_id")
        .select("customer_id", F.explode("services").alias("service"))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("service")).alias("services"))
    )


def subscription_pricing(tables: Tables) -> DataFrame:
    """Compute each subscription's list price, charge variance and status conflict flag.

    The list price is the plan price plus the device price, if there is a device. It is null when
    either is missing from the catalog. The variance is the agreed charge minus the list price. The
    expected status is active if there is no end date, and cancelled otherwise.
    """
    plans = tables.rows(
        "dim_plan", "plan_id", to_hundredths("price").alias("plan_cents")
    )
    rental_cents = to_hundredths("monthly_price").alias("device_cents")
    devices = tables.rows("dim_device", "device_id", rental_cents)
    with_plan = lookup(tables.rows("fact_subscription"), plans, "plan_id")
    device_cents = F.when(F.col("device_id").isNull(), 0).otherwise(
        F.col("device_cents")
    )
    list_cents = F.col("plan_cents") + device_cents
    expected_status = F.when(F.col("end_date").isNull(), "active").otherwise(
        "cancelled"
    )
    return lookup(with_plan, devices, "device_id").select(
        "subscription_id",
        "account_id",
        (list_cents / 100).alias("list_mrc"),
        ((to_hundredths("mrc") - list_cents) / 100).alias("mrc_gap"),
        (~F.col("status").eqNullSafe(expected_status)).alias("status_conflict"),
    )


def _speed_bucket(speed_col: str) -> Column:
    """Return the log2 bucket of a speed in Mbps."""
    return F.floor(F.log2(F.greatest(speed_col, F.lit(1))))


def compute_plan_availability(tables: Tables) -> DataFrame:
    """Return the internet plans available in each area and the technologies that support them.

    A coverage entry supports any plan up to its download speed, but the fastest plans also require
    fiber. Each entry is exploded into all speed buckets up to its own, which turns the range join
    into an equi-join.
    """
    plans = tables.rows(
        "dim_plan",
        "plan_id",
        "speed_mbps",
        "price",
        _speed_bucket("speed_mbps").alias("speed_class"),
        where=F.col("product_id") == INTERNET,
    )
    coverage = tables.rows(
        "dim_geography", "geo_id", "zip", F.inline("coverage")
    ).withColumn(
        "speed_class", F.explode(F.sequence(F.lit(0), _speed_bucket("max_down_mbps")))
    )
    speed = F.col("speed_mbps")
    meets_fiber_requirement = (speed < FIBER_ONLY_MIN_MBPS) | (
        F.col("technology") == "Fiber"
    )
    return (
        lookup(coverage, plans, "speed_class", "inner")
        .where((speed <= F.col("max_down_mbps")) & meets_fiber_requirement)
        .groupBy("geo_id", "zip", "plan_id", "speed_mbps", "price")
        .agg(F.sort_array(F.collect_set("technology")).alias("technologies"))
    )

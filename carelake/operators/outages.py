"""Area outages and their impact on customers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.arrays import sorted_set
from carelake.functions.conditional import is_true
from carelake.functions.numeric import to_hundredths
from carelake.functions.temporal import DAY_SECONDS, HOUR_SECONDS, utc_day
from carelake.operators import rollups
from carelake.operators.joins import salted_join, lookup
from carelake.operators.products import DEFAULT_SERVICE, customer_services
from carelake.operators.service import get_account_areas
from carelake.sources.tables import Tables

RECENT_DAYS = 14
EXTENDED_DAYS = 30
BASELINE_DAYS = 7


def _started_within(start_col: str, as_of: date, days: int) -> Column:
    return utc_day(start_col).between(as_of - timedelta(days), as_of)


def get_exposed_areas(
    tables: Tables, as_of: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Return one row per area where an outage of any severity started in the last ``days``."""
    recent = tables.deliveries("fact_outage").where(
        _started_within("start_time", as_of, days)
    )
    return (
        recent.select("geo_id")
        .distinct()
        .withColumn("recent_outage_exposure", F.lit(True))
    )


def get_latest_recent_outages(
    tables: Tables, as_of: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Return each area's latest outage started in the last ``days``; break ties by highest ID."""
    recent = tables.deliveries("fact_outage").where(
        _started_within("start_time", as_of, days)
    )
    latest = F.max(F.struct("start_time", "outage_id", "root_cause")).alias("latest")
    return recent.groupBy("geo_id").agg(latest).select("geo_id", "latest.*")


def outage_exposure(tables: Tables, as_of: date) -> DataFrame:
    """Compute each customer's 14- and 30-day area outage exposure and latest outage start time."""
    has_started = utc_day("start_time") <= as_of
    area_stats = (
        tables.rows("fact_outage", "geo_id", "start_time", where=has_started)
        .groupBy("geo_id")
        .agg(
            F.count_if(_started_within("start_time", as_of, RECENT_DAYS)).alias(
                "recent"
            ),
            F.max("start_time").alias("last_outage_start"),
        )
    )
    return lookup(
        tables.rows("dim_customer", "customer_id", "geo_id"), area_stats, "geo_id"
    ).select(
        "customer_id",
        "geo_id",
        F.coalesce("recent", F.lit(0)).alias("outages_14d"),
        is_true(F.col("recent") > 0).alias("exposed_14d"),
        is_true(_started_within("last_outage_start", as_of, EXTENDED_DAYS)).alias(
            "exposed_30d"
        ),
        "last_outage_start",
    )


def degraded_accounts(
    tables: Tables, as_of: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Return active or suspended accounts in areas with a recent outage.

    Each row includes the area's technologies and the account's open work orders.
    """
    technologies = sorted_set(F.col("coverage.technology")).alias("technologies")
    accounts = rollups.join_account_rollups(
        tables,
        get_exposed_areas(tables, as_of, days),
        tables.rows("dim_geography", "geo_id", technologies),
        rollups.open_work_orders(tables),
    )
    is_open = F.col("account_status").isin("active", "suspended")
    return accounts.where(is_open & F.col("recent_outage_exposure")).select(
        "account_id",
        "customer_id",
        "geo_id",
        F.coalesce("technologies", F.array()).alias("technologies"),
        "open_work_orders",
    )


def _explode_day_range(
    outage_starts: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Explode each outage start into one row per ``day`` in the inclusive range of day offsets."""
    days = (
        F.date_add(utc_day("start_time"), offset)
        for offset in range(min_offset, max_offset + 1)
    )
    return outage_starts.withColumn("day", F.explode(F.array(*days)))


def _count_post_outage_contacts(tables: Tables, outage_starts: DataFrame) -> DataFrame:
    contacts = tables.rows(
        "fact_contact",
        "customer_id",
        "contact_ts",
        (F.col("reason") == rollups.CANCEL_REQUEST).alias("cancelling"),
    ).withColumn("day", utc_day("contact_ts"))
    customer_areas = tables.rows("dim_customer", "customer_id", "geo_id")
    area_contacts = lookup(contacts, customer_areas, "customer_id", "inner")
    elapsed_seconds = F.unix_seconds("contact_ts") - F.unix_seconds("start_time")
    return (
        lookup(
            area_contacts,
            _explode_day_range(outage_starts, 0, 1),
            ["geo_id", "day"],
            "inner",
        )
        .where((elapsed_seconds >= 0) & (elapsed_seconds < DAY_SECONDS))
        .groupBy("geo_id", "start_time")
        .agg(
            F.count("*").alias("contacts"),
            F.count_distinct("customer_id").alias("callers"),
            F.count_if("cancelling").alias("cancel_requests"),
        )
    )


def _compute_uptime_vs_baseline(tables: Tables, outage_starts: DataFrame) -> DataFrame:
    readings = tables.rows(
        "fact_daily_reading",
        "account_id",
        F.col("reading_date").alias("day"),
        to_hundredths("uptime_pct").alias("uptime"),
        where=F.col("uptime_pct").isNotNull(),
    )
    account_daily = readings.groupBy("account_id", "day").agg(
        F.sum("uptime").alias("uptime"), F.count("*").alias("readings")
    )
    area_daily = (
        lookup(account_daily, get_account_areas(tables), "account_id", "inner")
        .groupBy("geo_id", "day")
        .agg(F.sum("uptime").alias("uptime"), F.sum("readings").alias("readings"))
    )

    def mean_uptime(condition: Column) -> Column:
        count = F.sum(F.when(condition, F.col("readings")))
        return F.sum(F.when(condition, F.col("uptime"))) / (count * 100)

    is_outage_day = F.col("day") == utc_day("start_time")
    return (
        lookup(
            _explode_day_range(outage_starts, -BASELINE_DAYS, 0),
            area_daily,
            ["geo_id", "day"],
            "inner",
        )
        .groupBy("geo_id", "start_time")
        .agg(
            mean_uptime(is_outage_day).alias("uptime_on_day"),
            mean_uptime(~is_outage_day).alias("uptime_before"),
        )
    )


def summarize_outage_effects(tables: Tables) -> DataFrame:
    """Summarize each outage's area customer count, contacts in the next 24 hours, and uptime.

    Mean uptime is reported for the outage day and for the preceding week. Both time-range joins
    are expressed as equi-joins on area and day, and readings are pre-aggregated by area and day
    before they are joined to outages.
    """
    join_keys = ["geo_id", "start_time"]
    outages = tables.rows("fact_outage", "outage_id", *join_keys).dropna()
    outage_starts = outages.select(*join_keys).distinct()
    customer_counts = (
        tables.rows("dim_customer")
        .groupBy("geo_id")
        .agg(F.count("*").alias("customers"))
    )
    count_cols = ["customers", "contacts", "callers", "cancel_requests"]
    return (
        lookup(outages, customer_counts, "geo_id")
        .join(_count_post_outage_contacts(tables, outage_starts), join_keys, "left")
        .join(_compute_uptime_vs_baseline(tables, outage_starts), join_keys, "left")
        .fillna(0, count_cols)
        .select("outage_id", *join_keys, *count_cols, "uptime_on_day", "uptime_before")
    )


def get_services_by_area(tables: Tables) -> DataFrame:
    """Return one row per customer and active service, for customers with a known area.

    Customers with no active service default to internet.
    """
    customer_areas = tables.rows(
        "dim_customer", "customer_id", "geo_id", where=F.col("geo_id").isNotNull()
    )
    services = F.coalesce("services", F.lit([DEFAULT_SERVICE]))
    return customer_areas.join(customer_services(tables), "customer_id", "left").select(
        "geo_id", "customer_id", F.explode(services).alias("affected_service")
    )


def build_outage_impact_events(
    outages: DataFrame, services: DataFrame, as_of: date
) -> DataFrame:
    """Build one event per outage, affected customer and service, for outages started by ``as_of``.

    The restoration time is set only for resolved outages with a known duration.
    """
    started_outages = outages.where(utc_day("start_time") <= as_of)
    duration_seconds = F.rint(F.col("duration_hours") * HOUR_SECONDS).cast("long")
    restored_time = F.timestamp_seconds(F.unix_seconds("start_time") + duration_seconds)
    return salted_join(
        started_outages, services, on="geo_id", spread_by="customer_id"
    ).select(
        "outage_id",
        "customer_id",
        "affected_service",
        "geo_id",
        F.col("start_time").alias("event_time"),
        F.col("root_cause").alias("outage_type"),
        "severity",
        F.when(F.col("resolved"), "Resolved").otherwise("Detected").alias("status"),
        (F.col("duration_hours") * 60).alias("duration_minutes"),
        F.when(F.col("resolved"), restored_time).alias("restored_time"),
    )

"""Service quality, usage and work orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.numeric import exact_mean, exact_sum, rounded_mean
from carelake.operators import rollups
from carelake.operators.joins import lookup
from carelake.operators.ranking import top_n_per_group
from carelake.sources.tables import Tables

# Thresholds for a healthy line.
HEALTHY_UPTIME_THRESHOLD_PCT = 99.5
HEALTHY_LATENCY_THRESHOLD_MS = 45
HEALTHY_PACKET_LOSS_THRESHOLD_PCT = 1

DEFAULT_WORK_ORDER_LIMIT = 20

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def is_healthy() -> Column:
    """Return true if a reading meets all thresholds, false if it violates any, otherwise null."""
    return (
        (F.col("uptime_pct") >= HEALTHY_UPTIME_THRESHOLD_PCT)
        & (F.col("latency_ms") < HEALTHY_LATENCY_THRESHOLD_MS)
        & (F.col("packet_loss_pct") < HEALTHY_PACKET_LOSS_THRESHOLD_PCT)
    )


def get_account_areas(tables: Tables) -> DataFrame:
    """Return the area of each account that has a matching customer with a non-null ``geo_id``."""
    accounts_df = rollups.join_account_rollups(tables).where(
        F.col("geo_id").isNotNull()
    )
    return accounts_df.select("account_id", "geo_id")


def _get_dated_readings(tables: Tables, since: date | None = None) -> DataFrame:
    reading_date = F.col("reading_date")
    return tables.rows(
        "fact_daily_reading",
        where=reading_date >= since if since else reading_date.isNotNull(),
    )


def compute_daily_health(tables: Tables) -> DataFrame:
    """Compute health per account and day.

    ``healthy`` is false if any reading is unhealthy, true if all are healthy, and null otherwise.
    """
    reading_count = F.count("*")
    unhealthy_count = F.count_if(~is_healthy())
    health_status = F.when(unhealthy_count > 0, False).when(
        F.count_if(is_healthy()) == reading_count, True
    )
    return (
        _get_dated_readings(tables)
        .groupBy("account_id", "reading_date")
        .agg(
            reading_count.alias("readings"),
            unhealthy_count.alias("unhealthy_readings"),
            health_status.alias("healthy"),
        )
    )


def compute_service_quality(tables: Tables, since: date | None = None) -> DataFrame:
    """Compute mean uptime and latency per account, optionally from ``since`` onward.

    Uptime is rounded to two decimal places and latency to one.
    """
    date_filter = None if since is None else F.col("reading_date") >= since

    def aggregate_quality(subset: Tables) -> DataFrame:
        by_account = subset.rows("fact_daily_reading", where=date_filter).groupBy(
            "account_id"
        )
        return by_account.agg(
            F.count("*").alias("readings"),
            rounded_mean("uptime_pct", 2).alias("avg_uptime"),
            rounded_mean("latency_ms", 1).alias("avg_latency_ms"),
        )

    return tables.per_account("fact_daily_reading", aggregate_quality)


def compute_area_percentiles(tables: Tables) -> DataFrame:
    """Compute median and 95th percentile latency, and 5th percentile uptime, per area.

    The quantiles come from mergeable sketches, so no task has to hold all of an area's readings.
    """
    readings_df = tables.rows("fact_daily_reading")
    area_readings_df = lookup(
        readings_df, get_account_areas(tables), "account_id", "inner"
    )
    latency_percentiles = F.percentile_approx(
        "latency_ms", [0.5, 0.95], _QUANTILE_ACCURACY
    )
    return area_readings_df.groupBy("geo_id").agg(
        F.count("*").alias("readings"),
        latency_percentiles[0].alias("latency_p50"),
        latency_percentiles[1].alias("latency_p95"),
        F.percentile_approx("uptime_pct", 0.05, _QUANTILE_ACCURACY).alias("uptime_p05"),
    )


def compute_daily_usage(tables: Tables, since: date | None = None) -> DataFrame:
    """Sum data and minutes across each account's lines for each day with readings."""
    return (
        _get_dated_readings(tables, since)
        .groupBy("account_id", F.col("reading_date").alias("usage_date"))
        .agg(
            exact_sum("gb_used").alias("gb_used"),
            F.sum("minutes_used").alias("minutes_used"),
        )
    )


def usage_series(tables: Tables, since: date | None = None) -> DataFrame:
    """Return each account's daily usage, numbered from the oldest day.

    Each window partition holds at most one row per calendar day.
    """
    position = F.row_number().over(
        Window.partitionBy("account_id").orderBy("usage_date")
    )
    return compute_daily_usage(tables, since).select(
        "account_id",
        "usage_date",
        position.cast("long").alias("position"),
        "gb_used",
        "minutes_used",
    )


def usage_summary(tables: Tables, since: date | None = None) -> DataFrame:
    """Return total, daily mean and daily peak data and voice usage per account. Nulls count as 0."""

    def aggregate_usage(subset: Tables) -> DataFrame:
        by_account = compute_daily_usage(subset, since).fillna(0).groupBy("account_id")
        return by_account.agg(
            F.count("*").alias("days"),
            exact_sum("gb_used").alias("total_gb"),
            exact_mean("gb_used").alias("avg_gb"),
            F.max("gb_used").alias("peak_gb"),
            F.sum("minutes_used").alias("total_minutes"),
            (F.sum("minutes_used") / F.count("*")).alias("avg_minutes"),
            F.max("minutes_used").alias("peak_minutes"),
        )

    summary_df = tables.per_account("fact_daily_reading", aggregate_usage)
    return (
        tables.rows("dim_account", "account_id")
        .join(summary_df, "account_id", "left")
        .fillna(0)
    )


def work_order_history(
    tables: Tables, limit: int | None = DEFAULT_WORK_ORDER_LIMIT
) -> DataFrame:
    """Return the latest work orders for each account. A null ``opened_date`` sorts last."""
    columns = (
        "work_order_id",
        "type",
        "priority",
        "status",
        "opened_date",
        "closed_date",
        "resolution",
    )
    newest_first = [F.desc_nulls_last("opened_date"), F.desc("work_order_id")]
    orders_df = tables.rows("fact_work_order", "account_id", *columns)
    latest_df = top_n_per_group(orders_df, ["account_id"], newest_first, limit)
    return latest_df.select("account_id", "position", *columns)

"""Reports for the service team: outages, line quality, usage and work orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import outages, service
from carelake.plans.inputs import AS_OF, Source


def outage_exposure(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Flag whether each customer's area had an outage in the last 14 and 30 days."""
    return outages.outage_exposure(Source(spark, source).tables, as_of)


def degraded_accounts(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    days: int = outages.RECENT_DAYS,
) -> DataFrame:
    """Find live accounts in areas with a recent outage, with technologies and open work orders."""
    return outages.degraded_accounts(Source(spark, source).tables, as_of, days)


def outage_aftermath(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each outage's impact: customers in the area, subsequent contacts and lost uptime."""
    return outages.summarize_outage_effects(Source(spark, source).tables)


def outage_impacts(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Backfill one impact event per outage, customer in its area and service, up to ``as_of``."""
    tables = Source(spark, source).tables
    services_df = outages.get_services_by_area(tables)
    return outages.build_outage_impact_events(
        tables.rows("fact_outage"), services_df, as_of
    )


def service_health(spark: SparkSession, source: str) -> DataFrame:
    """Check each account's daily service metrics against the line health thresholds."""
    return service.compute_daily_health(Source(spark, source).tables)


def service_quality(
    spark: SparkSession,
    source: str,
    since: date | None = None,
    account_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Compute mean uptime and latency for each account."""
    return service.compute_service_quality(
        Source(spark, source).tables.for_accounts(account_ids), since
    )


def approx_service_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate typical and tail percentiles of latency and uptime by service area."""
    return service.compute_area_percentiles(Source(spark, source).tables)


def usage_summary(
    spark: SparkSession,
    source: str,
    since: date | None = None,
    account_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Summarize each account's data and voice usage: total, daily mean and peak day."""
    return service.usage_summary(
        Source(spark, source).tables.for_accounts(account_ids), since
    )


def usage_series(
    spark: SparkSession,
    source: str,
    since: date | None = None,
    account_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return each account's daily data and voice usage in chronological order."""
    return service.usage_series(
        Source(spark, source).tables.for_accounts(account_ids), since
    )


def work_order_history(
    spark: SparkSession,
    source: str,
    limit: int | None = service.DEFAULT_WORK_ORDER_LIMIT,
    account_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return each account's latest work orders, as listed in the care console."""
    return service.work_order_history(
        Source(spark, source).tables.for_accounts(account_ids), limit
    )

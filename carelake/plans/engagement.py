"""Customer engagement reports covering contacts, outage events and web sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import console, engagement, sessions
from carelake.plans.inputs import Source
from carelake.sources.event_feeds import OUTAGE_EVENTS, WEB_SESSIONS
from carelake.sources.landing import Landing


def contact_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate contacts per customer: latest contact, cancellation requests and agent handoffs."""
    return engagement.contact_rollup(Source(spark, source).tables)


def contact_handling(spark: SparkSession, source: str) -> DataFrame:
    """Whether each contact reached an agent or stayed self-service."""
    return engagement.contact_handling(Source(spark, source).tables)


def customer_outage_events(
    spark: SparkSession, source: str, customer_ids: console.CustomerIds = None
) -> DataFrame:
    """Return each customer's outage events in chronological order, with an event count."""
    tables = Source(spark, source).tables
    columns = ("outage_type", "severity", "affected_service")
    return engagement.get_customer_events(
        tables, OUTAGE_EVENTS, columns, "event_count", customer_ids
    )


def customer_web_sessions(
    spark: SparkSession, source: str, customer_ids: console.CustomerIds = None
) -> DataFrame:
    """Return each customer's web sessions in chronological order, with a session count."""
    tables = Source(spark, source).tables
    columns = ("entry_page", "exit_page", "converted")
    return engagement.get_customer_events(
        tables, WEB_SESSIONS, columns, "session_count", customer_ids
    )


def customer_timeline(
    spark: SparkSession, source: str, customer_ids: console.CustomerIds = None
) -> DataFrame:
    """Return outage events and web sessions as customer properties, each valid until the next."""
    return engagement.customer_timeline(Source(spark, source).tables, customer_ids)


def customer_event_trend(spark: SparkSession, source: str, days: int = 1) -> DataFrame:
    """Aggregate outage and web session counts and durations per customer and ``days`` window."""
    return engagement.compute_event_trend(Source(spark, source).tables, days)


def approx_web_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct web customers per day and trailing week, by device type."""
    return engagement.estimate_web_audience(
        Source(spark, source).tables.rows(WEB_SESSIONS.name)
    )


def click_sessions(
    spark: SparkSession, landing: str, gap_seconds: int = sessions.GAP_SECONDS
) -> DataFrame:
    """Sessionize all page views in the landing zone as a single batch backfill."""
    return sessions.sessionize(Landing(spark, landing).read("events"), gap_seconds)

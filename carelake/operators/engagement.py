"""Customer-level views of contacts, web sessions and outage events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.temporal import DAY_SECONDS, HOUR_SECONDS, time_slot, utc_day
from carelake.operators.console import (
    CustomerIds,
    filter_by_customers,
    get_primary_accounts,
)
from carelake.operators.joins import as_of_join, lookup
from carelake.operators.products import get_account_owners
from carelake.operators.ranking import with_group_row_number
from carelake.operators.rollups import CANCEL_REQUEST
from carelake.session import union_by_name
from carelake.sources.event_feeds import OUTAGE_EVENTS, WEB_SESSIONS, Feed
from carelake.sources.tables import Tables

AGENT, SELF_SERVICE = "agent", "self-service"
HANDOFF_LOOKBACK_SECONDS = HOUR_SECONDS
TRAILING_DAYS = 7

# Event columns treated as time-varying customer properties.
TIMELINE_PROPERTIES = {
    OUTAGE_EVENTS.name: ("severity", "status"),
    WEB_SESSIONS.name: ("device_type", "exit_page", "converted"),
}

# 2 ** 16 HyperLogLog registers give a standard error of 0.4 percent.
_SKETCH_PRECISION = 16


def classify_contact_handler() -> Column:
    """Whether a contact reached an agent, directly or by handoff, or stayed self-service."""
    reached_agent = (F.col("channel") == AGENT) | F.col("handoff_to_agent")
    return F.when(reached_agent, AGENT).otherwise(SELF_SERVICE)


def contact_handling(tables: Tables) -> DataFrame:
    """Return every contact with its ``handled_by`` classification."""
    columns = ("contact_id", "customer_id", "channel", "reason", "contact_ts")
    return tables.rows(
        "fact_contact", *columns, classify_contact_handler().alias("handled_by")
    )


def contact_rollup(tables: Tables) -> DataFrame:
    """Aggregate contacts by customer: total, latest time, cancel requests and counts by handler."""
    contacts_df = tables.rows(
        "fact_contact",
        "customer_id",
        "contact_ts",
        (F.col("reason") == CANCEL_REQUEST).alias("cancelling"),
        (classify_contact_handler() == AGENT).alias("by_agent"),
        where=F.col("customer_id").isNotNull(),
    )
    return contacts_df.groupBy("customer_id").agg(
        F.count("*").alias("contacts"),
        F.max("contact_ts").alias("last_contact_ts"),
        F.count_if("cancelling").alias("cancel_ct"),
        F.count_if("by_agent").alias("agent_handled"),
        F.count_if(~F.col("by_agent")).alias("self_service"),
    )


def build_handoff_context(tables: Tables, recommendations_df: DataFrame) -> DataFrame:
    """Join each handoff to the customer's latest web session in the prior hour and product offer."""
    handoffs_df = tables.rows(
        "fact_contact",
        "contact_id",
        "customer_id",
        "contact_ts",
        where=F.col("handoff_to_agent"),
    )
    session_columns = ("session_id", "exit_page", "converted")
    handoff_sessions_df = as_of_join(
        handoffs_df,
        tables.rows(
            WEB_SESSIONS.name, "customer_id", "session_start", *session_columns
        ),
        key="customer_id",
        time="contact_ts",
        history_time="session_start",
        seconds=HANDOFF_LOOKBACK_SECONDS,
    )
    account_offers_df = recommendations_df.select(
        "account_id", "recommended_product_id"
    )
    customer_offers_df = get_primary_accounts(
        account_offers_df.join(get_account_owners(tables), "account_id")
    )
    return lookup(handoff_sessions_df, customer_offers_df, "customer_id").select(
        *handoffs_df.columns, *session_columns, "recommended_product_id"
    )


def _filter_known_customers(
    events_df: DataFrame, tables: Tables, customer_ids: CustomerIds
) -> DataFrame:
    customers_df = filter_by_customers(
        tables.rows("dim_customer", "customer_id"), customer_ids
    )
    return lookup(events_df, customers_df, "customer_id", "inner")


def get_customer_events(
    tables: Tables,
    feed: Feed,
    columns: Sequence[str],
    total_col: str,
    customer_ids: CustomerIds = None,
) -> DataFrame:
    """Return each known customer's events in a feed, ranked by event time with nulls last.

    The column named by ``total_col`` holds the customer's event count on every row.
    """
    output_cols = (feed.key, feed.time_column, *columns)
    events_df = tables.rows(feed.name, "customer_id", *output_cols)
    events_df = _filter_known_customers(events_df, tables, customer_ids)
    sort_keys = [F.asc_nulls_last(feed.time_column), feed.key]
    ranked_df = with_group_row_number(
        events_df, ["customer_id"], sort_keys, size=total_col
    )
    return ranked_df.select("customer_id", "position", *output_cols, total_col)


def customer_timeline(tables: Tables, customer_ids: CustomerIds = None) -> DataFrame:
    """Build a timeline of customer properties from outage events and web sessions.

    Each row is valid from its event time until the customer's next event in the same feed.
    """
    events_df = union_by_name(
        tables.rows(
            feed.name,
            "customer_id",
            F.lit(feed.name).alias("feed"),
            F.col(feed.key).alias("record_id"),
            F.col(feed.time_column).alias("valid_from"),
            *TIMELINE_PROPERTIES[feed.name],
            where=F.col(feed.time_column).isNotNull(),
        )
        for feed in (OUTAGE_EVENTS, WEB_SESSIONS)
    )
    intervals_df = with_group_row_number(
        _filter_known_customers(events_df, tables, customer_ids),
        ["customer_id", "feed"],
        ["valid_from", "record_id"],
        following=("valid_to", "valid_from"),
    )
    property_cols = (name for names in TIMELINE_PROPERTIES.values() for name in names)
    return intervals_df.select(
        "customer_id",
        "feed",
        "position",
        "record_id",
        "valid_from",
        "valid_to",
        *property_cols,
    )


def event_duration_seconds(feed: Feed) -> Column:
    """Return the duration of an outage event or web session in seconds."""
    return (
        F.col("duration_minutes") * 60
        if feed is OUTAGE_EVENTS
        else F.col("duration_seconds")
    )


def compute_event_trend(tables: Tables, window_days: int = 1) -> DataFrame:
    """Count events and sum their duration per feed, customer and ``window_days`` tumbling window.

    Events are assigned by start time. Windows are aligned to the Unix epoch and identified by
    their first ``day``.
    """
    events_df = union_by_name(
        tables.rows(
            feed.name,
            F.lit(feed.name).alias("feed"),
            "customer_id",
            (time_slot(feed.time_column, window_days * DAY_SECONDS) * window_days)
            .cast("int")
            .alias("window"),
            event_duration_seconds(feed).alias("seconds"),
        )
        for feed in (OUTAGE_EVENTS, WEB_SESSIONS)
    )
    return (
        events_df.dropna(subset=["customer_id", "window"])
        .groupBy("feed", "customer_id", F.date_from_unix_date("window").alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("total_seconds"),
        )
    )


def estimate_web_audience(sessions_df: DataFrame) -> DataFrame:
    """Count sessions and estimate 1-day and trailing 7-day distinct customers per day and device.

    Sessions are scanned once into daily HyperLogLog sketches. The trailing week is the union of
    seven sketches, so a customer who visited on several days is counted once.
    """
    daily_df = (
        sessions_df.where(F.col("session_start").isNotNull())
        .groupBy(utc_day("session_start").alias("day"), "device_type")
        .agg(
            F.count("*").alias("sessions"),
            F.hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias("customers"),
        )
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_df.withColumn("days_later", F.explode(F.lit(list(range(TRAILING_DAYS)))))
        .groupBy(F.date_add("day", F.col("days_later")).alias("day"), "device_type")
        .agg(
            F.max(F.when(is_same_day, F.col("sessions"))).alias("sessions"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("customers"))).alias(
                "customers_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_7d"),
        )
        .where(F.col("sessions").isNotNull())
    )

"""Sessionize page views into web sessions.

Views are first pre-aggregated into spans, one per user and time bucket. A bucket is as long as the
inactivity gap, so its views always belong to the same session. Only the spans are then sorted: at
most 48 per user per day at the default gap, regardless of view count. A session is itself a span,
so stored sessions and the spans of late-arriving views are merged with the same logic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.conditional import is_true
from carelake.functions.temporal import time_slot

GAP_SECONDS = 30 * 60
SIGN_IN_PAGE, PURCHASE_PAGE = "signup", "purchase"
VIEW_COLUMNS = ("event_id", "user_id", "ts", "event_type")

_MICROS_PER_SECOND = 1_000_000


def deduplicate_views(events_df: DataFrame) -> DataFrame:
    """Deduplicate page views and drop those with a null user or timestamp. Supports streams."""
    return (
        events_df.select(*VIEW_COLUMNS)
        .dropna(subset=["user_id", "ts"])
        .dropDuplicates()
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("first_view").alias("first_view"),
        F.max("last_view").alias("last_view"),
        F.sum("page_views").alias("page_views"),
        F.bool_or("authenticated").alias("authenticated"),
        F.bool_or("converted").alias("converted"),
    ]


def build_view_spans(views_df: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Aggregate deduplicated views into one span per user and time bucket.

    Timestamp ties are broken by event ID, then by page.
    """
    page = F.col("event_type")
    view = F.struct("ts", "event_id", page.alias("page"))
    single_view_spans_df = views_df.select(
        "user_id",
        time_slot("ts", gap_seconds).alias("slot"),
        view.alias("first_view"),
        view.alias("last_view"),
        F.lit(1).alias("page_views"),
        is_true(page == SIGN_IN_PAGE).alias("authenticated"),
        is_true(page == PURCHASE_PAGE).alias("converted"),
    )
    return (
        single_view_spans_df.groupBy("user_id", "slot")
        .agg(*_span_aggregates())
        .drop("slot")
    )


def merge_spans(
    spans_df: DataFrame, gap_seconds: int, *extra_aggs: Column
) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap_seconds`` apart.

    ``extra_aggs`` are additional aggregates to compute for each merged span.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_view")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    idle_micros = F.unix_micros("first_view.ts") - F.unix_micros(
        F.max("last_view.ts").over(preceding_window)
    )
    return (
        spans_df.withColumn(
            "opens",
            is_true(idle_micros > gap_seconds * _MICROS_PER_SECOND).cast("long"),
        )
        .withColumn("session_no", F.sum("opens").over(cumulative_window))
        .groupBy("user_id", "session_no")
        .agg(*_span_aggregates(), *extra_aggs)
        .drop("session_no")
    )


def to_sessions(merged_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert merged spans to session summaries, followed by ``keep_cols``.

    A session ends at its last view.
    """
    duration_micros = F.unix_micros("last_view.ts") - F.unix_micros("first_view.ts")
    return merged_df.select(
        "user_id",
        F.col("first_view.ts").alias("session_start"),
        F.col("last_view.ts").alias("session_end"),
        (duration_micros / _MICROS_PER_SECOND).alias("duration_seconds"),
        F.col("first_view.page").alias("entry_page"),
        F.col("last_view.page").alias("exit_page"),
        "page_views",
        "authenticated",
        "converted",
        *keep_cols,
    )


def sessionize(events_df: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Group page views into sessions, splitting only on inactivity longer than ``gap_seconds``."""
    return to_sessions(
        merge_spans(
            build_view_spans(deduplicate_views(events_df), gap_seconds), gap_seconds
        )
    )

"""Streaming sessionization of page views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.conditional import any_of
from carelake.functions.temporal import DAY_SECONDS, time_slot
from carelake.operators import sessions
from carelake.session import union_by_name
from carelake.sources.incremental import TOMBSTONE_COLUMN
from carelake.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamingJob, cached

_START_COLUMN = "session_start"
# Stored with each session so that later views can be merged into it. Start and end are also stored
# as epoch seconds, because data skipping does not work on Spark's default timestamp encoding.
_EDGES = ("first_view", "last_view")
_FROM = "start_seconds"
_UNTIL = "end_seconds"
_MAX_SCAN_RANGES = 64


def _with_epoch_seconds(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.withColumns(
        {_FROM: F.unix_seconds(_START_COLUMN), _UNTIL: F.unix_seconds("session_end")}
    )


def _find_adjacent_sessions(
    stored: DataFrame, spans: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return stored sessions within ``gap_seconds`` of the same user's daily range of new views."""

    def is_within_gap(start: Column | int, end: Column | int) -> Column:
        return (F.col(_UNTIL) >= start - gap_seconds) & (
            F.col(_FROM) <= end + gap_seconds
        )

    def get_daily_bounds(*group_cols: Column) -> DataFrame:
        return spans.groupBy(
            *group_cols, time_slot("first_view.ts", DAY_SECONDS).alias("day")
        ).agg(
            F.min(F.unix_seconds("first_view.ts")).alias("first"),
            F.max(F.unix_seconds("last_view.ts")).alias("last"),
        )

    days = sorted(get_daily_bounds().collect())
    # Cover all the days with a bounded number of time ranges to keep the scan predicate small.
    chunk_size = len(days) // _MAX_SCAN_RANGES + 1
    chunks = (
        days[start : start + chunk_size] for start in range(0, len(days), chunk_size)
    )
    in_range = any_of(
        is_within_gap(chunk[0].first, max(day.last for day in chunk))
        for chunk in chunks
    )
    join_condition = (F.col("user_id") == F.col("viewer")) & is_within_gap(
        F.col("first"), F.col("last")
    )
    return stored.where(in_range).join(
        get_daily_bounds(F.col("user_id").alias("viewer")), join_condition, "left_semi"
    )


def _compute_session_changes(
    stored: DataFrame, spans: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return sessions created or updated by new spans, plus tombstones for superseded starts."""
    merged = sessions.merge_spans(
        union_by_name([stored, spans]),
        gap_seconds,
        F.collect_list(_START_COLUMN).alias("former_starts"),
        F.bool_or(F.col(_START_COLUMN).isNull()).alias("changed"),
    )
    changed = sessions.to_sessions(
        merged.where(F.col("changed")), *_EDGES, "former_starts"
    )
    exploded = changed.withColumn(
        _START_COLUMN, F.explode(F.array_union("former_starts", F.array(_START_COLUMN)))
    )
    return _with_epoch_seconds(exploded).withColumn(
        TOMBSTONE_COLUMN, F.col(_START_COLUMN) != F.col("first_view.ts")
    )


def click_sessions(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    gap_seconds: int = sessions.GAP_SECONDS,
) -> DataFrame:
    """Sessionize page views by inactivity gap (30 minutes by default) and upsert the sessions.

    Spark's built-in session windows would withhold each user's last session and drop late views.
    Instead, each user's new views are merged with their stored sessions from the same days. A late
    view can therefore extend a session or merge two, and the superseded sessions are deleted.
    """
    job = StreamingJob(spark, "click_sessions", landing, output, pace)
    views = sessions.deduplicate_views(job.read("events"))
    schema = _with_epoch_seconds(
        sessions.to_sessions(sessions.build_view_spans(views), *_EDGES)
    ).schema
    table = job.upsert_table(
        "sessions", schema, key=["user_id", _START_COLUMN], cluster_by=[_FROM]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(sessions.build_view_spans(batch_df, gap_seconds)) as spans:
            stored = table.read(
                batch_id,
                narrowed=lambda df: _find_adjacent_sessions(df, spans, gap_seconds),
            )
            table.upsert(_compute_session_changes(stored, spans, gap_seconds), batch_id)

    job.run(views, write_batch)
    return table.read().drop(*_EDGES, _FROM, _UNTIL)

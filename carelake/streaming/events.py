"""Streaming jobs for the two event feeds: ingestion, outage state and daily trends."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from carelake.functions.temporal import utc_day
from carelake.operators.engagement import event_duration_seconds
from carelake.session import map_concurrently, union_by_name
from carelake.sources.event_feeds import FEEDS, LINE_KEY, OUTAGE_EVENTS, Feed
from carelake.sources.incremental import TOMBSTONE_COLUMN
from carelake.sources.schemas import DATE, DOUBLE, STRING, LONG, struct_type
from carelake.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamingJob, cached

REJECTED_TABLE = "rejected_lines"

# Durations are stored as decimals so that retracting one leaves no rounding error. The ``rest``
# column holds the residual that the decimal cannot represent, which is almost always zero.
_SECONDS_TYPE = DecimalType(38, 12)
_TREND_KEY = ("feed", "customer_id", "day")
_TREND_SCHEMA = struct_type(
    feed=STRING,
    customer_id=STRING,
    day=DATE,
    records=LONG,
    seconds=_SECONDS_TYPE,
    rest=DOUBLE,
)
_RECORD_KEY = ("feed", "record_id")
_ENTRY_SCHEMA = struct_type(
    feed=STRING, record_id=STRING, customer_id=STRING, day=DATE, lasted=DOUBLE
)


def _split_valid_and_rejected(lines: DataFrame) -> dict[str, DataFrame]:
    """Split lines into a typed DataFrame per feed and one of malformed lines from all feeds."""
    valid_dfs = {
        name: feed.typed(feed.accepted(lines), *LINE_KEY)
        for name, feed in FEEDS.items()
    }
    return valid_dfs | {
        REJECTED_TABLE: union_by_name(feed.rejected(lines) for feed in FEEDS.values())
    }


def event_ingest(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each line exactly once to its feed's typed history table or to the rejected table.

    Returns the cumulative accepted and rejected line counts and the event time range per file.
    """
    job = StreamingJob(spark, "event_ingest", landing, output, pace)
    lines = job.read("event_lines").where(F.col("feed").isin(*FEEDS))
    tables = {
        name: job.append_table(name, df.schema)
        for name, df in _split_valid_and_rejected(lines).items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as deduplicated:
            dfs_by_table = _split_valid_and_rejected(deduplicated)
            map_concurrently(
                spark,
                lambda name: tables[name].append(dfs_by_table[name], batch_id),
                tables,
            )

    job.run(lines.dropDuplicates(list(LINE_KEY)), write_batch)

    accepted = (
        tables[name]
        .read()
        .select(F.lit(name), "file_name", F.lit(True), feed.time_column)
        .toDF("feed", "file_name", "accepted", "time")
        for name, feed in FEEDS.items()
    )
    rejected = (
        tables[REJECTED_TABLE]
        .read()
        .select("feed", "file_name", F.lit(False).alias("accepted"))
    )
    return (
        union_by_name([*accepted, rejected])
        .groupBy("feed", "file_name")
        .agg(
            F.count_if("accepted").alias("accepted"),
            F.count_if(~F.col("accepted")).alias("rejected"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def outage_upsert(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the current state of each outage event from a stream of status lines.

    The state store holds each event's first and last line, ordered by file name and line number, so
    a late line never overwrites a newer one. Each batch writes only the events it updates.
    """
    job = StreamingJob(spark, "outage_upsert", landing, output, pace)
    lines = OUTAGE_EVENTS.accepted(job.read("event_lines")).dropDuplicates(
        list(LINE_KEY)
    )
    state_cols = ("customer_id", "status", "duration_minutes", "restored_time")
    events = (
        OUTAGE_EVENTS.typed(lines, *LINE_KEY)
        .groupBy("event_id")
        .agg(
            F.max(F.struct(*LINE_KEY, *state_cols)).alias("last"),
            F.min(F.struct(*LINE_KEY, "status")).status.alias("first_status"),
            F.count("*").alias("line_count"),
        )
        .select(
            "event_id",
            *(f"last.{name}" for name in state_cols),
            "first_status",
            "line_count",
        )
    )
    table = job.upsert_table("outage_state", events.schema, key=["event_id"])
    job.run(events, table.upsert, mode="update")
    return table.read()


def _get_latest_entries(lines: DataFrame) -> DataFrame:
    """Return the latest customer, day and duration for each record updated in a batch.

    The aggregation state also tracks whether the record has had more than one line (``recurs``)
    and all distinct ``days`` seen in its lines.
    """

    def parse_entries(feed: Feed) -> DataFrame:
        return feed.typed(feed.accepted(lines), "feed", *LINE_KEY).select(
            "feed",
            F.col(feed.key).alias("record_id"),
            *LINE_KEY,
            "customer_id",
            utc_day(feed.time_column).alias("day"),
            F.zeroifnull(event_duration_seconds(feed)).alias("lasted"),
        )

    return (
        union_by_name(map(parse_entries, FEEDS.values()))
        .groupBy(*_RECORD_KEY)
        .agg(
            F.max(F.struct(*LINE_KEY, "customer_id", "day", "lasted")).alias("last"),
            (F.count("*") > 1).alias("recurs"),
            F.collect_set("day").alias("days"),
        )
        .select(
            *_RECORD_KEY,
            "last.customer_id",
            "last.day",
            "last.lasted",
            "recurs",
            "days",
        )
    )


def _to_trend_deltas(entries: DataFrame, sign: int) -> DataFrame:
    """Convert entries to trend deltas: additions if ``sign`` is 1, retractions if it is -1."""
    seconds = F.col("lasted") * sign
    decimal_seconds = F.coalesce(seconds.try_cast(_SECONDS_TYPE), F.lit(0))
    return entries.dropna(subset=_TREND_KEY).select(
        *_TREND_KEY,
        F.lit(sign).alias("records"),
        decimal_seconds.alias("seconds"),
        (seconds - decimal_seconds.cast("double")).alias("rest"),
    )


def _sum_trend_deltas(*dfs: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("records", "seconds", "rest"))
    return union_by_name(dfs).groupBy(*_TREND_KEY).agg(*totals)


def _build_day_filter(entries: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps stored rows whose day is null or among the entries' ``days``."""

    def filter_by_day(stored: DataFrame) -> DataFrame:
        days = (
            entries.select(F.explode("days").alias("day"))
            .agg(F.collect_set("day"))
            .first()[0]
        )
        return stored.where(F.col("day").isin(days) | F.col("day").isNull())

    return filter_by_day


def customer_event_trend(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's daily count and duration of outage events and web sessions.

    A newer line may move a record to another day or customer, so each record's contribution is
    stored and then retracted when the record reappears. Each batch reads and rewrites only the
    affected days.
    """
    job = StreamingJob(spark, "customer_event_trend", landing, output, pace)
    trend_table = job.upsert_table(
        "trend", _TREND_SCHEMA, _TREND_KEY, cluster_by=["day"]
    )
    entries_table = job.upsert_table(
        "entries", _ENTRY_SCHEMA, _RECORD_KEY, cluster_by=["day"]
    )

    def upsert_trend(latest: DataFrame, batch_id: int) -> None:
        recurring = latest.where("recurs")
        previous = entries_table.read(
            batch_id, recurring.select(*_RECORD_KEY), _build_day_filter(recurring)
        )
        with cached(
            _sum_trend_deltas(
                _to_trend_deltas(latest, 1), _to_trend_deltas(previous, -1)
            )
        ) as deltas:
            stored = trend_table.read(
                batch_id, deltas.select(*_TREND_KEY), _build_day_filter(latest)
            )
            totals = _sum_trend_deltas(stored, deltas)
            trend_table.upsert(
                totals.withColumn(TOMBSTONE_COLUMN, F.col("records") == 0), batch_id
            )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as latest:
            map_concurrently(
                spark,
                lambda write: write(latest, batch_id),
                (upsert_trend, entries_table.upsert),
            )

    job.run(_get_latest_entries(job.read("event_lines")), write_batch, mode="update")
    total_seconds = (F.col("seconds").cast("double") + F.col("rest")).alias(
        "total_seconds"
    )
    return trend_table.read().select(*_TREND_KEY, "records", total_seconds)

"""Streaming jobs for network monitoring: customer impact of outages and area health."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.conditional import is_true
from carelake.functions.numeric import to_hundredths
from carelake.operators import outages, service
from carelake.operators.churn_rules import DEGRADED_UPTIME_THRESHOLD
from carelake.plans.inputs import AS_OF, Source
from carelake.session import union_by_name
from carelake.sources import slots
from carelake.sources.curation import parse_temporal_fields
from carelake.sources.schemas import DATE, BOOLEAN, DOUBLE, STRING, LONG, struct_type
from carelake.sources.workspace import materialize
from carelake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamingJob,
    cached,
    current,
)

_AREA_DAY_KEY = ("geo_id", "reading_date")
_COUNTER_COLUMNS = (
    "readings",
    "unhealthy_readings",
    "uptime_values",
    "uptime_hundredths",
)
_AREA_DAY_SCHEMA = struct_type(
    geo_id=STRING,
    reading_date=DATE,
    **dict.fromkeys(_COUNTER_COLUMNS, LONG),
    avg_uptime=DOUBLE,
    degraded=BOOLEAN,
)


def outage_impacts(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    as_of: date = AS_OF,
    source: str | None = None,
) -> DataFrame:
    """Fan out each incoming outage into one event per customer and service in its area.

    Customers are snapshotted from ``source`` (the landing folder by default) when the stream
    starts. Each batch reads only the customers in the affected areas.
    """
    job = StreamingJob(spark, "outage_impacts", landing, output, pace)
    services = outages.get_services_by_area(Source(spark, source or landing).tables)
    services = materialize(slots.cluster_by_slot(services, "geo_id", "customer_id"))
    outage_stream = parse_temporal_fields(
        job.read("fact_outage"), "fact_outage"
    ).dropDuplicates(["outage_id"])
    table = job.append_table(
        "impacts",
        outages.build_outage_impact_events(outage_stream, services, as_of).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_outages:
            affected_services = slots.lookup_by_keys(services, new_outages, "geo_id")
            table.append(
                outages.build_outage_impact_events(
                    new_outages, affected_services, as_of
                ),
                batch_id,
            )

    job.run(outage_stream, write_batch)
    return table.read()


def _aggregate_account_days(readings: DataFrame) -> DataFrame:
    return readings.groupBy("account_id", *_AREA_DAY_KEY).agg(
        F.count("*").alias("readings"),
        F.count_if(~service.is_healthy()).alias("unhealthy_readings"),
        F.count("uptime_pct").alias("uptime_values"),
        F.sum(to_hundredths("uptime_pct")).alias("uptime_hundredths"),
    )


def _with_degraded_status(tallies: DataFrame) -> DataFrame:
    totals = tallies.groupBy(*_AREA_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNTER_COLUMNS)
    )
    avg_uptime = F.try_divide("uptime_hundredths", F.col("uptime_values") * 100)
    is_degraded = is_true(avg_uptime < DEGRADED_UPTIME_THRESHOLD)
    return totals.withColumns({"avg_uptime": avg_uptime, "degraded": is_degraded})


def area_health(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    source: str | None = None,
) -> DataFrame:
    """Maintain daily health metrics for each area from a stream of line readings.

    The on-disk state store deduplicates readings no matter how late they arrive. Each batch is
    aggregated by account and day, joined to areas, and merged into only the affected area-day rows.
    The account-to-area mapping is also held in state, so batches do not scan an accounts table.
    """
    job = StreamingJob(spark, "area_health", landing, output, pace)
    areas = service.get_account_areas(Source(spark, source or landing).tables)
    parsed = parse_temporal_fields(job.read("fact_daily_reading"), "fact_daily_reading")
    readings = parsed.where(F.col("reading_date").isNotNull())
    # Each reading updates its account's state, which makes Spark emit that account's area.
    areas_and_readings = union_by_name(
        [job.read_static("areas", areas, "account_id"), readings]
    )
    latest_areas = areas_and_readings.groupBy("account_id").agg(current("geo_id"))
    table = job.upsert_table(
        "area_days", _AREA_DAY_SCHEMA, _AREA_DAY_KEY, ["reading_date"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_account_days(batch_df)) as aggregated:
            account_areas = aggregated.where(F.col("geo_id").isNotNull()).select(
                "account_id", "geo_id"
            )
            daily_totals = aggregated.where(F.col("reading_date").isNotNull()).drop(
                "geo_id"
            )
            with cached(
                _with_degraded_status(daily_totals.join(account_areas, "account_id"))
            ) as deltas:
                stored = table.read(
                    before=batch_id, matching=deltas.select(*_AREA_DAY_KEY)
                )
                table.upsert(
                    _with_degraded_status(union_by_name([stored, deltas])), batch_id
                )

    job.run(
        union_by_name([readings.dropDuplicates(), latest_areas]),
        write_batch,
        mode="update",
    )
    return table.read().drop("uptime_values", "uptime_hundredths")

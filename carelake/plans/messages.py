"""Customer message jobs: keyword matching, journey routing and assistant context."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import grounding, routing
from carelake.plans.inputs import AS_OF, Source
from carelake.session import create_literal_df, create_empty_df, union_by_name
from carelake.sources.landing import Landing
from carelake.sources.schemas import STRING, struct_type
from carelake.sources.tables import Tables

_REQUEST_SCHEMA = struct_type(request_id=STRING, message=STRING, customer_id=STRING)


def _hits(tables: Tables, *extra_cols: str) -> DataFrame:
    """Return keyword hits per contact, deduplicating after matching to avoid shuffling messages."""
    hits_df = routing.match_keywords(
        tables.deliveries("fact_contact"), "contact_id", *extra_cols
    )
    return hits_df if tables.curated else hits_df.distinct()


def message_keyword_hits(spark: SparkSession, source: str) -> DataFrame:
    """Return the billing, service and cross-sell keywords found in each message."""
    return _hits(Source(spark, source).tables)


def message_routing(
    spark: SparkSession, source: str, as_of: date = AS_OF, evidence: bool = False
) -> DataFrame:
    """Route each message to a journey based on its keywords and sender's profile, with a reason.

    ``evidence`` adds the keyword hits and profile signals for all journeys, not just the selected
    one.
    """
    inputs = Source(spark, source, as_of)
    signals_df = routing.get_profile_signals(inputs.profiles(routing.SIGNAL_COLUMNS))
    return routing.route(
        _hits(inputs.tables, "customer_id"), signals_df, evidence=evidence
    )


def message_context(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Build an assistant prompt for each message, prefixed with the sender's profile as JSON."""
    inputs = Source(spark, source, as_of)
    messages_df = inputs.tables.rows(
        "fact_contact",
        "contact_id",
        "customer_id",
        "message",
        where=F.col("message").isNotNull(),
    )
    prompts_df = routing.with_prompt(messages_df, inputs.profiles())
    return prompts_df.select("contact_id", "account_id", "prompt")


def _build_requests(
    tables: Tables,
    requests: str | DataFrame | None,
    message: str | None,
    customer_id: str | None,
) -> DataFrame:
    spark = tables.spark
    if message is not None:
        return create_literal_df(spark, [("1", message, customer_id)], _REQUEST_SCHEMA)
    if requests is None:
        return tables.deliveries("fact_contact").withColumnRenamed(
            "contact_id", "request_id"
        )
    requests_df = (
        spark.read.parquet(requests) if isinstance(requests, str) else requests
    )
    return union_by_name(
        [requests_df, create_empty_df(spark, struct_type(customer_id=STRING))]
    )


def request_routing(
    spark: SparkSession,
    source: str,
    requests: str | DataFrame | None = None,
    message: str | None = None,
    customer_id: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Route requests and return each decision's scores, keyword hits, profile boosts and reason.

    Accepts the same request inputs as ``request_grounding``. Defaults to the folder's
    ``care_requests`` table, falling back to its contacts. Duplicate rows are counted once.
    """
    inputs = Source(spark, source, as_of)
    landing_zone = Landing(spark, source)
    if requests is None and "care_requests" in landing_zone.names():
        requests = landing_zone.read("care_requests")
    requests_df = _build_requests(inputs.tables, requests, message, customer_id)
    hits_df = routing.match_keywords(
        requests_df, "request_id", "customer_id"
    ).distinct()
    return routing.route_with_details(hits_df, inputs.profiles(routing.SIGNAL_COLUMNS))


def request_grounding(
    spark: SparkSession,
    source: str,
    requests: str | DataFrame | None = None,
    message: str | None = None,
    customer_id: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Route care requests and attach the bill, offer or outage that each response must cite.

    ``requests`` is a DataFrame or Parquet folder with ``request_id``, ``message`` and optionally
    ``customer_id``. A single request can be passed as ``message`` and ``customer_id`` instead.
    If neither is provided, every stored contact is treated as a request. Requests are not
    persisted and do not modify profiles.
    """
    inputs = Source(spark, source, as_of)
    requests_df = _build_requests(inputs.tables, requests, message, customer_id)
    profiles_df = inputs.profiles(grounding.PROFILE_COLUMNS)
    return grounding.ground_requests(requests_df, inputs.tables, profiles_df, as_of)

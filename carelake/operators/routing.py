"""Route customer messages to journeys and build assistant prompts.

Apart from one join to the customer profile, all operations are row-wise. They also support streams.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.arrays import length_of, array_of_non_nulls
from carelake.functions.conditional import first_match, is_true
from carelake.functions.text import to_json_object, null_to_empty
from carelake.operators.churn_rules import is_high_risk
from carelake.operators.console import get_primary_accounts
from carelake.operators.joins import lookup


class Journey(NamedTuple):
    """A team that handles messages, with its column prefix and routing keywords."""

    name: str
    prefix: str
    keywords: Sequence[str]


# Routing keywords per journey. They are lowercase and match as substrings, even inside a word.
_BILLING_KEYWORDS = (
    "bill",
    "billing",
    "invoice",
    "charge",
    "charged",
    "payment",
    "pay",
    "balance",
    "due",
    "refund",
    "overcharge",
    "first bill",
    "statement",
    "autopay",
    "late fee",
    "proration",
    "activation fee",
)
_SERVICE_KEYWORDS = (
    "outage",
    "down",
    "slow",
    "degrad",
    "latency",
    "packet",
    "drop",
    "no service",
    "not working",
    "ticket",
    "work order",
    "technician",
    "appointment",
    "cancel",
    "cancellation",
    "disconnect",
    "retention",
    "leave",
    "switch",
    "credit",
    "compensat",
    "reliab",
    "speed issue",
)
_CROSSSELL_KEYWORDS = (
    "add",
    "upgrade",
    "cross-sell",
    "crosssell",
    "upsell",
    "bundle",
    "offer",
    "promo",
    "promotion",
    "deal",
    "new service",
    "new product",
    "mobile",
    "internet",
    "tv",
    "phone line",
    "plan",
    "recommend",
    "discount",
    "save",
    "eligible",
)

# Listed in priority order: the earlier journey wins a tie.
JOURNEYS = (
    Journey("Billing", "billing", _BILLING_KEYWORDS),
    Journey("ServiceRetention", "service", _SERVICE_KEYWORDS),
    Journey("CrossSell", "crosssell", _CROSSSELL_KEYWORDS),
)
DEFAULT_JOURNEY = "CrossSell"
DEFAULT_REASON = "no keyword or profile signal → default agent"
MAX_KEYWORDS_IN_REASON = 6

# Descriptions of the profile signals reported in a routing decision.
FIRST_BILL_BOOST_REASON = "profile: first bill → Billing +1"
OUTAGE_BOOST_REASON = "profile: recent outage → ServiceRetention +1"
RISK_BOOST_REASON = "profile: high churn risk → ServiceRetention +1"

SIGNAL_COLUMNS = (
    "customer_id",
    "account_id",
    "last_invoice_is_first_bill",
    "recent_outage_exposure",
    "risk_band",
)


def match_keywords(
    messages_df: DataFrame, *keep_cols: str, journeys: Sequence[Journey] = JOURNEYS
) -> DataFrame:
    """Return ``keep_cols`` and, for each journey, an array of its keywords found in ``message``.

    The message is dropped unless listed in ``keep_cols``, so later shuffles don't carry its text.
    """
    lowercase_message = F.col("lowered")
    hit_cols = {
        f"{prefix}_hits": F.filter(
            F.lit(list(keywords)), lambda keyword: lowercase_message.contains(keyword)
        )
        for _, prefix, keywords in journeys
    }
    normalized_df = messages_df.withColumn("lowered", F.lower(null_to_empty("message")))
    return normalized_df.withColumns(hit_cols).select(*keep_cols, *hit_cols)


def _get_primary_account_signals(profiles_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each customer's primary account with its billing and service signal flags."""
    billing_signal = is_true("last_invoice_is_first_bill").alias("billing_signal")
    service_signal = is_true(F.col("recent_outage_exposure") | is_high_risk()).alias(
        "service_signal"
    )
    return get_primary_accounts(
        profiles_df.select(
            "customer_id", "account_id", billing_signal, service_signal, *keep_cols
        )
    )


def get_profile_signals(profiles_df: DataFrame) -> DataFrame:
    """Return the customers whose primary account has at least one routing signal.

    A first bill sets the billing signal; a recent outage or high risk sets the service signal.
    """
    signals_df = _get_primary_account_signals(profiles_df).drop("account_id")
    return signals_df.where(F.col("billing_signal") | F.col("service_signal"))


def _format_reason(hits: Column, signal: Column, score: Column) -> Column:
    keyword_list = F.array_join(F.slice(hits, 1, MAX_KEYWORDS_IN_REASON), ", ")
    explanation = F.concat_ws(
        "; ",
        F.when(F.size(hits) > 0, F.concat(F.lit("keywords: "), keyword_list)),
        F.when(signal, "+ profile signal"),
    )
    return F.concat(explanation, F.lit(" (score "), score.cast("string"), F.lit(")"))


def _journey_column_names(journeys: Sequence[Journey], suffix: str) -> list[str]:
    return [f"{journey.prefix}_{suffix}" for journey in journeys]


def _with_routing_decision(
    messages_df: DataFrame, journeys: Sequence[Journey]
) -> DataFrame:
    """Add the scores, ``journey`` and ``reason`` to messages with keyword hits and signals."""
    scores, reasons = {}, []
    for hits_col, signal_col, score_col in zip(
        *(
            _journey_column_names(journeys, suffix)
            for suffix in ("hits", "signal", "score")
        )
    ):
        signal = (
            is_true(signal_col) if signal_col in messages_df.columns else F.lit(False)
        )
        scores[score_col] = length_of(hits_col) + signal.cast("long")
        reasons.append(_format_reason(F.col(hits_col), signal, F.col(score_col)))
    top_score = F.greatest(*scores, F.lit(1))
    has_top_score = [F.col(score_col) == top_score for score_col in scores]
    best_journey = first_match(
        zip(has_top_score, (journey.name for journey in journeys)), DEFAULT_JOURNEY
    )
    reason = first_match(zip(has_top_score, reasons), DEFAULT_REASON)
    return messages_df.withColumns(scores).withColumns(
        {"journey": best_journey, "reason": reason}
    )


def route(
    hits_df: DataFrame,
    signals_df: DataFrame,
    journeys: Sequence[Journey] = JOURNEYS,
    evidence: bool = False,
) -> DataFrame:
    """Replace keyword hits with the top-scoring ``journey``, per-journey scores and a ``reason``.

    A journey scores one point per matched keyword and one for a profile signal. If ``evidence`` is
    true, the hit and signal columns of all journeys are appended after the reason.
    """
    hit_cols = _journey_column_names(journeys, "hits")
    score_cols = _journey_column_names(journeys, "score")
    passthrough_cols = [name for name in hits_df.columns if name not in hit_cols]
    signal_cols = [
        is_true(name).alias(name)
        for name in signals_df.columns
        if name != "customer_id"
    ]
    evidence_cols = [*hit_cols, *signal_cols] if evidence else []
    routed_df = _with_routing_decision(
        lookup(hits_df, signals_df, "customer_id"), journeys
    )
    return routed_df.select(
        *passthrough_cols, "journey", *score_cols, "reason", *evidence_cols
    )


def route_with_details(
    hits_df: DataFrame, profiles_df: DataFrame, journeys: Sequence[Journey] = JOURNEYS
) -> DataFrame:
    """Route messages like :func:`route`, also returning the account, keyword hits and ``nudges``.

    ``nudges`` describes each signal from the sender's primary account that boosted a score.
    """
    hit_cols = _journey_column_names(journeys, "hits")
    score_cols = _journey_column_names(journeys, "score")
    passthrough_cols = [name for name in hits_df.columns if name not in hit_cols]
    signals_df = _get_primary_account_signals(profiles_df, "recent_outage_exposure")
    service_reason = F.when(
        F.col("recent_outage_exposure"), OUTAGE_BOOST_REASON
    ).otherwise(RISK_BOOST_REASON)
    boost_reasons = array_of_non_nulls(
        F.when(F.col("billing_signal"), FIRST_BILL_BOOST_REASON),
        F.when(F.col("service_signal"), service_reason),
    )
    return _with_routing_decision(
        lookup(hits_df, signals_df, "customer_id"), journeys
    ).select(
        *passthrough_cols,
        "account_id",
        "journey",
        *score_cols,
        *hit_cols,
        boost_reasons.alias("nudges"),
        "reason",
    )


def with_prompt(messages_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add the sender's primary ``account_id`` and a ``prompt`` with its profile and the message.

    The profile is serialized to JSON once per customer. Without one, the prompt is just the message.
    """
    contexts_df = get_primary_accounts(profiles_df).select(
        "customer_id",
        "account_id",
        to_json_object(*profiles_df.columns).alias("context"),
    )
    prompt_with_context = F.concat(
        F.lit("[Customer 360 context]\n"),
        "context",
        F.lit("\n\n[Customer request]\n"),
        "message",
    )
    enriched_df = lookup(messages_df, contexts_df, "customer_id")
    return enriched_df.withColumn(
        "prompt", F.coalesce(prompt_with_context, "message")
    ).drop("context")

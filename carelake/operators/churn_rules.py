"""Rule-based churn scoring: features, two fixed-weight scorers, risk bands and reasons."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.conditional import first_match, is_true, sum_rule_points
from carelake.functions.numeric import clip, logistic, rounded_ratio, stable_uniform
from carelake.operators import rollups
from carelake.session import create_literal_df, union_by_name
from carelake.sources.schemas import CHURN_SCORES, STRING, get_flat_schema, struct_type
from carelake.sources.tables import Tables

SEED = 42
HIGH, MEDIUM, LOW = "High", "Medium", "Low"
RISK_BAND_THRESHOLDS = {HIGH: 0.55, MEDIUM: 0.30}
STABLE_REASON = "stable account"
SCORE_COLUMNS = tuple(get_flat_schema(CHURN_SCORES).names)

FEATURES = (
    "tenure_months",
    "autopay",
    "credit_risk",
    "product_count",
    "total_mrc",
    "unpaid_ct",
    "avg_uptime",
    "avg_latency",
    "avg_csat",
    "cancel_ct",
)

# Rollups required by the scorecard and propensity scorers.
RISK_ROLLUPS = (
    rollups.unpaid_invoices,
    rollups.line_quality,
    rollups.satisfaction,
    rollups.cancel_requests,
)


class ChurnReason(NamedTuple):
    """A feature, the sign of its effect on churn risk, and the explanation shown to agents."""

    feature: str
    direction: int
    text: str


# Candidate churn reasons, in tie-break order.
REASONS = (
    ChurnReason("tenure_months", -1, "short tenure"),
    ChurnReason("autopay", -1, "no autopay"),
    ChurnReason("credit_risk", 1, "credit risk"),
    ChurnReason("unpaid_ct", 1, "unpaid invoices"),
    ChurnReason("avg_uptime", -1, "degraded service"),
    ChurnReason("avg_latency", 1, "high latency"),
    ChurnReason("avg_csat", -1, "low satisfaction"),
    ChurnReason("cancel_ct", 1, "cancellation intent"),
    ChurnReason("product_count", -1, "few products"),
)

DEGRADED_UPTIME_THRESHOLD = 99
_BASE_POINTS = 10
_BASE_LOG_ODDS = -190


class _RiskRule(NamedTuple):
    fires: Column
    points: Column | int
    log_odds: Column | int
    reason: str | None = None


def _build_risk_rules() -> tuple[_RiskRule, ...]:
    """Return the risk rules in priority order. Weights are integer hundredths to keep sums exact."""
    tenure = F.col("tenure_months")
    capped_unpaid = F.least("unpaid_ct", F.lit(3))
    return (
        _RiskRule(F.col("account_status") == "suspended", 25, 0, "account suspended"),
        _RiskRule(
            capped_unpaid > 0, 10 * capped_unpaid, 55 * capped_unpaid, "unpaid invoices"
        ),
        _RiskRule(
            F.col("avg_uptime") < DEGRADED_UPTIME_THRESHOLD, 20, 110, "degraded service"
        ),
        _RiskRule(F.col("avg_csat") <= 2.5, 20, 100, "low satisfaction"),
        _RiskRule(F.col("cancel_ct") > 0, 25, 160, "cancellation intent"),
        _RiskRule(tenure < 6, 10, 80, "new/short tenure"),
        _RiskRule(tenure > 48, -5, -60),
        _RiskRule(~is_true("autopay"), 5, 40),
        _RiskRule(F.col("credit_class") == "B", 0, 30),
        _RiskRule(F.col("credit_class") == "C", 0, 70),
    )


def is_labelled() -> Column:
    """Return whether the account has an observed churn label (0 or 1)."""
    return F.col("churn_label").isin(0, 1)


def is_high_risk() -> Column:
    """Return whether the account is in the highest risk band."""
    return F.col("risk_band") == HIGH


def with_risk_band(scored_df: DataFrame) -> DataFrame:
    """Add ``risk_band`` based on ``churn_probability``, which must already be rounded."""
    probability = F.col("churn_probability")
    band_cases = (
        (probability >= threshold, band)
        for band, threshold in RISK_BAND_THRESHOLDS.items()
    )
    return scored_df.withColumn("risk_band", first_match(band_cases, LOW))


def build_risk_inputs(tables: Tables, *extra_rollups: DataFrame) -> DataFrame:
    """Join accounts to the rollups the rule-based scorers require, plus any extra rollups."""
    required_rollups = (rollup(tables) for rollup in RISK_ROLLUPS)
    return rollups.join_account_rollups(tables, *required_rollups, *extra_rollups)


def with_scorecard(facts: DataFrame) -> DataFrame:
    """Add the scorecard probability, risk band and ``top_reason`` (from the first matching rule)."""
    rules = _build_risk_rules()
    points = sum_rule_points(
        _BASE_POINTS, ((rule.fires, rule.points) for rule in rules)
    )
    reason = first_match(
        ((rule.fires, rule.reason) for rule in rules if rule.reason), STABLE_REASON
    )
    return with_risk_band(
        facts.withColumns(
            {"churn_probability": clip(points, 1, 98) / 100, "top_reason": reason}
        )
    )


def with_propensity(facts: DataFrame, seed: int = SEED) -> DataFrame:
    """Add rule-based ``log_odds``, their ``probability``, and a deterministically sampled label.

    The sampled ``drawn_label`` can serve as a synthetic training label until churn is observed.
    """
    log_odds = sum_rule_points(
        _BASE_LOG_ODDS, ((rule.fires, rule.log_odds) for rule in _build_risk_rules())
    )
    sampled_label = stable_uniform("account_id", seed, "label") < logistic("log_odds")
    return facts.withColumn("log_odds", log_odds / 100).withColumns(
        {"probability": logistic("log_odds"), "drawn_label": sampled_label.cast("long")}
    )


def to_score_table(scored_df: DataFrame, as_of: date) -> DataFrame:
    """Project scored accounts to the schema of the published score table."""
    return scored_df.withColumn("scored_date", F.lit(as_of)).select(*SCORE_COLUMNS)


def scorecard_scores(tables: Tables, as_of: date) -> DataFrame:
    """Build the score table using the rule-based scorecard."""
    return to_score_table(with_scorecard(build_risk_inputs(tables)), as_of)


def build_feature_inputs(tables: Tables) -> DataFrame:
    """Join accounts to all rollups required for feature extraction."""
    return build_risk_inputs(tables, rollups.subscriptions(tables))


def extract_features(facts: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ids, ten numeric features and label, imputing healthy values for null averages."""
    credit_class = F.col("credit_class")
    credit_risk = first_match([(credit_class == "A", 0), (credit_class == "B", 1)], 2)
    feature_exprs = {
        "autopay": F.col("autopay").cast("long"),
        "credit_risk": credit_risk.cast("long"),
        "product_count": F.col("active_products"),
        "avg_uptime": F.coalesce("avg_uptime", F.lit(100.0)),
        "avg_latency": F.coalesce("avg_latency", F.lit(20.0)),
        "avg_csat": F.coalesce("avg_csat", F.lit(5.0)),
    }
    columns = ("account_id", "customer_id", *FEATURES, "churn_label", *extra_cols)
    return facts.withColumns(feature_exprs).select(*columns)


def with_top_reason(banded_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add each account's largest feature ``contribution`` and the corresponding ``top_reason``.

    A contribution is the feature's z-score across all accounts, multiplied by its risk direction
    and weight. Low-risk accounts get ``STABLE_REASON`` and a null contribution. ``banded_df`` is
    evaluated twice, so persist it first.
    """
    feature_stats = banded_df.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name), F.max(name))
            for name, _, _ in REASONS
        )
    ).first()
    contributions = []
    for reason, (mean, stddev, min_value, max_value) in zip(REASONS, feature_stats):
        if min_value == max_value:
            # A constant feature must contribute exactly 0 despite floating-point error in its mean.
            mean, stddev = min_value or 0.0, 1.0
        z_score = (F.col(reason.feature) - mean) / stddev
        contributions.append(z_score * (reason.direction * weights[reason.feature]))
    max_contribution = F.array_max("contributions")
    reason_texts = F.lit([reason.text for reason in REASONS])
    top_reason = F.element_at(
        reason_texts, F.array_position("contributions", max_contribution).cast("int")
    )
    is_at_risk = F.col("risk_band") != LOW
    return (
        banded_df.withColumn("contributions", F.array(*contributions))
        .withColumn(
            "top_reason", F.when(is_at_risk, top_reason).otherwise(STABLE_REASON)
        )
        .withColumn("contribution", F.when(is_at_risk, max_contribution))
        .drop("contributions")
    )


def compute_baseline_auc(facts: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of the scorecard and propensity scorers.

    Both scorers produce fewer than a thousand distinct values, so the AUC is computed as a running
    sum over a histogram of scores. This avoids a pairwise self-join of accounts.
    """
    score_cols = {"scorecard": "churn_probability", "propensity": "log_odds"}
    scored_df = with_propensity(with_scorecard(facts.where(is_labelled())))
    observations_df = scored_df.select(
        "churn_label",
        *(F.col(column).alias(name) for name, column in score_cols.items()),
    ).unpivot("churn_label", list(score_cols), "scorer", "score")
    all_scorers_df = create_literal_df(
        facts.sparkSession, zip(score_cols), struct_type(scorer=STRING)
    )
    histogram_df = (
        union_by_name([observations_df, all_scorers_df])
        .groupBy("scorer", "score")
        .agg(
            F.count_if(F.col("churn_label") == 1).alias("positives"),
            F.count_if(F.col("churn_label") == 0).alias("negatives"),
        )
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("scorer").orderBy("score")
    )
    outranked_negatives = cumulative_negatives - F.col("negatives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        histogram_df.withColumn("wins", F.col("positives") * outranked_negatives)
        .groupBy("scorer")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.try_divide(F.sum("wins"), pair_count).alias("auc"),
        )
    )


def scoring_summary(accounts_df: DataFrame) -> DataFrame:
    """Report account counts and churn rate overall, by ``risk_band`` and by ``top_crosssell_product``."""
    unpivoted_df = accounts_df.select(
        "account_id",
        "churn_label",
        F.lit("all").alias("all"),
        "risk_band",
        F.col("top_crosssell_product").alias("recommendation"),
    ).unpivot(["account_id", "churn_label"], None, "section", "label")
    overall_row_df = create_literal_df(
        accounts_df.sparkSession,
        [("all", "all")],
        struct_type(section=STRING, label=STRING),
    )
    labelled_count = F.count_if(is_labelled())
    return (
        union_by_name([unpivoted_df.dropna(subset=["label"]), overall_row_df])
        .groupBy("section", "label")
        .agg(
            F.count("account_id").alias("accounts"),
            labelled_count.alias("labelled"),
            rounded_ratio(
                F.count_if(F.col("churn_label") == 1), labelled_count, 3
            ).alias("churn_rate"),
        )
    )

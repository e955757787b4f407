"""Churn scoring and cross-sell: rule-based scorers, the trained model and the scoring stage."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.models import churn_model
from carelake.models.churn_model import ChurnModel
from carelake.models.registry import ModelRegistry
from carelake.operators import churn_rules, console, offers, profile, rollups
from carelake.plans.inputs import AS_OF, Source, resolve_output_warehouse
from carelake.session import map_concurrently, create_literal_df
from carelake.sources.schemas import (
    BILLING_LEDGER,
    CHURN_SCORES,
    DOUBLE,
    PROFILES,
    RECOMMENDATIONS,
    STRING,
    LONG,
    struct_type,
)
from carelake.sources.tables import Tables
from carelake.sources.warehouse import GOLD, Warehouse, count_table_rows
from carelake.sources.workspace import materialize

log = logging.getLogger(__name__)

_SAMPLE_ROWS = 10


def get_model_registry(warehouse: Warehouse) -> ModelRegistry:
    """Return the churn model registry for a warehouse."""
    return ModelRegistry(warehouse.spark, f"{warehouse.root}/models/churn")


def materialize_features(tables: Tables, stand_in_labels: bool = False) -> DataFrame:
    """Materialize account features once for reuse in training, scoring and explanation.

    With ``stand_in_labels``, unlabeled accounts get a synthetic label sampled from their propensity.
    """
    inputs_df = churn_rules.build_feature_inputs(tables)
    if stand_in_labels:
        label = F.coalesce(
            F.when(churn_rules.is_labelled(), F.col("churn_label")), "drawn_label"
        )
        inputs_df = churn_rules.with_propensity(inputs_df).withColumn(
            "churn_label", label
        )
    return materialize(churn_rules.extract_features(inputs_df))


def _train_model(
    features: DataFrame, stand_in_labels: bool, trees: int = churn_model.NUM_TREES
) -> ChurnModel:
    model = churn_model.train(churn_model.stratified_split(features), trees)
    return dataclasses.replace(model, stand_in_labels=stand_in_labels)


def model_scores(
    tables: Tables, registry: ModelRegistry, as_of: date, stand_in_labels: bool = False
) -> DataFrame:
    """Train and register a model, and score every account with it.

    The model is reloaded from the registry before scoring to verify that it can be served. If the
    registry fails, scoring falls back to the in-memory model. Raises ``NoTrainingDataError`` if
    there is no observed churn, unless ``stand_in_labels`` enables synthetic labels.
    """
    features = materialize_features(tables, stand_in_labels)
    model = _train_model(features, stand_in_labels)
    if registry.try_register(model) is not None:
        model = registry.latest(fallback=model)
    return model.scores(features, as_of)


def _publish_with_profile(
    tables: Tables, warehouse: Warehouse, as_of: date, score: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Publish scores, recommendations and derived profiles together; return them by table name."""
    builders = {
        CHURN_SCORES: score,
        RECOMMENDATIONS: lambda: offers.recommendations(tables, as_of),
    }
    billing_dfs = profile.build_billing_tables(tables)

    def stage_table(name: str) -> tuple[str, DataFrame]:
        return name, staging.add(
            GOLD, name, builders[name]() if name in builders else billing_dfs[name]
        )

    with warehouse.replacement() as staging:
        staged_dfs = dict(
            map_concurrently(warehouse.spark, stage_table, [*builders, *billing_dfs])
        )
        scores_df = staged_dfs[CHURN_SCORES]
        recs_df = staged_dfs[RECOMMENDATIONS]
        profiles_df = profile.build_profiles(
            tables,
            as_of,
            scores=scores_df,
            recommendations=recs_df,
            billed=staged_dfs[BILLING_LEDGER],
        )
        staging.add(
            GOLD,
            PROFILES,
            profile.build_published_tables(profiles_df, tables)[PROFILES],
        )
    output_dfs = {
        CHURN_SCORES: scores_df,
        RECOMMENDATIONS: recs_df,
        PROFILES: profiles_df,
    }
    schemas = {(GOLD, name): df.schema for name, df in output_dfs.items()}
    return dict(zip(output_dfs, warehouse.read_all(schemas)))


def publish_scorecard_and_profile(
    tables: Tables, warehouse: Warehouse, as_of: date
) -> DataFrame:
    """Run the scoring stage with the rule-based scorecard instead of a trained model."""
    score_fn = partial(churn_rules.scorecard_scores, tables, as_of)
    return _publish_with_profile(tables, warehouse, as_of, score_fn)[PROFILES]


def publish_model_scores_and_profile(
    tables: Tables, warehouse: Warehouse, as_of: date, stand_in_labels: bool = False
) -> DataFrame:
    """Run the scoring stage: publish model scores, recommendations and profiles together."""
    score_fn = partial(
        model_scores, tables, get_model_registry(warehouse), as_of, stand_in_labels
    )
    published_dfs = _publish_with_profile(tables, warehouse, as_of, score_fn)
    log.info("Published rows: %s", count_table_rows(published_dfs))
    profiles_df = published_dfs[PROFILES]
    sample_df = profile.unpaid_first_bills(profiles_df).drop("first_name", "last_name")
    log.info("Sample of unpaid first bills: %s", sample_df.take(_SAMPLE_ROWS))
    return profiles_df


def churn_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten churn features and the observed label for each account."""
    return churn_rules.extract_features(
        churn_rules.build_feature_inputs(Source(spark, source).tables)
    )


def churn_split(
    spark: SparkSession, source: str, seed: int = churn_rules.SEED
) -> DataFrame:
    """Return a deterministic stratified split of labeled accounts with a 25% holdout."""
    accounts_df = rollups.join_account_rollups(Source(spark, source).tables)
    return churn_model.stratified_split(
        accounts_df.select("account_id", "churn_label"), seed=seed
    )


def rule_churn_scores(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish each account's churn risk from the rule-based scorecard, which needs no training."""
    scores_df = churn_rules.scorecard_scores(Source(spark, source).tables, as_of)
    return resolve_output_warehouse(spark, output).publish(
        GOLD, CHURN_SCORES, scores_df
    )


def churn_propensity(
    spark: SparkSession, source: str, seed: int = churn_rules.SEED
) -> DataFrame:
    """Compute each account's churn probability from fixed log-odds and sample a synthetic label."""
    inputs_df = churn_rules.build_risk_inputs(Source(spark, source).tables)
    scored_df = churn_rules.with_propensity(inputs_df, seed)
    return scored_df.select("account_id", "log_odds", "probability", "drawn_label")


def churn_baseline_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute the two rule-based scorers' AUC on observed churn as a baseline for trained models."""
    return churn_rules.compute_baseline_auc(
        churn_rules.build_risk_inputs(Source(spark, source).tables)
    )


def churn_top_reason(
    spark: SparkSession, source: str, weights: dict | None = None
) -> DataFrame:
    """Explain each account's scorecard risk by its top contributing feature.

    ``weights`` maps feature names to weights; unlisted features default to 1.
    """
    scored_df = churn_rules.with_scorecard(
        churn_rules.build_feature_inputs(Source(spark, source).tables)
    )
    features_df = materialize(churn_rules.extract_features(scored_df, "risk_band"))
    all_weights = dict.fromkeys(churn_rules.FEATURES, 1.0) | (weights or {})
    explained_df = churn_rules.with_top_reason(features_df, all_weights)
    return explained_df.select("account_id", "risk_band", "top_reason", "contribution")


def churn_model_train(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trees: int = churn_model.NUM_TREES,
    stand_in_labels: bool = False,
) -> DataFrame:
    """Train and register the churn model; report feature importances and test ROC AUC."""
    features = materialize_features(Source(spark, source).tables, stand_in_labels)
    model = _train_model(features, stand_in_labels, trees)
    get_model_registry(resolve_output_warehouse(spark, output)).try_register(model)
    report_rows = [
        (feature, importance, model.train_rows, model.test_rows, model.test_auc)
        for feature, importance in model.importances().items()
    ]
    schema = struct_type(
        feature=STRING,
        importance=DOUBLE,
        train_rows=LONG,
        test_rows=LONG,
        test_auc=DOUBLE,
    )
    return create_literal_df(spark, report_rows, schema)


def churn_model_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = AS_OF,
    stand_in_labels: bool = False,
) -> DataFrame:
    """Train and register the model, then publish each account's probability, band and reason."""
    tables = Source(spark, source).tables
    warehouse = resolve_output_warehouse(spark, output)
    scores_df = model_scores(
        tables, get_model_registry(warehouse), as_of, stand_in_labels
    )
    return warehouse.publish(GOLD, CHURN_SCORES, scores_df)


def latest_model_scores(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    fallback: ChurnModel | None = None,
) -> DataFrame:
    """Score all accounts with the latest registered model version, without training.

    The model is loaded from the registry in ``warehouse``, which defaults to ``source``. If no
    model can be loaded, ``fallback`` is used with a warning.
    """
    model = get_model_registry(Warehouse(spark, warehouse or source)).latest(fallback)
    version_col = F.lit(model.version).cast("long").alias("model_version")
    predictions_df = model.predict(churn_features(spark, source))
    return predictions_df.select(
        "account_id", version_col, "churn_probability", "risk_band"
    )


def crosssell_recommendations(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish the first product each open account has never held, with its promotion."""
    recs_df = offers.recommendations(Source(spark, source).tables, as_of)
    return resolve_output_warehouse(spark, output).publish(
        GOLD, RECOMMENDATIONS, recs_df
    )


def scoring_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize accounts and observed churn overall, by risk band and by recommended product."""
    inputs = Source(spark, source)
    scored_df = inputs.profiles(["account_id", "risk_band", "top_crosssell_product"])
    labels_df = inputs.tables.rows("dim_account", "account_id", "churn_label")
    return churn_rules.scoring_summary(scored_df.join(labels_df, "account_id"))


def churn_lookup(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    customer_ids: console.CustomerIds = None,
) -> DataFrame:
    """Return the churn record for each customer's primary account, optionally filtered by ID."""
    return console.get_primary_accounts(
        Source(spark, source, as_of).scores(), customer_ids
    )

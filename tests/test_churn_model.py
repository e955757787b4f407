"""Tests for churn model training, evaluation and registration. A few trees suffice here."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from carelake.jobs import jobs
from carelake.models import churn_model
from carelake.models.registry import ModelRegistry
from carelake.plans import scoring
from carelake.plans.inputs import Source
from carelake.sources.warehouse import Warehouse
from tests.helpers import collect_by_key, records


@pytest.fixture(scope="module")
def features(spark, awkward):
    return scoring.materialize_features(Source(spark, awkward).tables)


@pytest.fixture(scope="module")
def split(features):
    return churn_model.stratified_split(features)


@pytest.fixture(scope="module")
def model(split):
    return churn_model.train(split, trees=2)


def predict_probabilities(model, features):
    return collect_by_key(model.predict(features), "account_id", "churn_probability")


def test_accounts_with_null_features_are_not_dropped(model, features, split):
    assert features.where("tenure_months IS NULL AND autopay IS NULL").count() > 0
    assert model.train_rows + model.test_rows == split.count()
    predictions = predict_probabilities(model, features)
    assert len(predictions) == features.count()
    assert all(0 <= probability <= 1 for probability in predictions.values())


def test_auc_matches_pairwise_concordance_on_test_set(model, split):
    test_predictions = records(model.predict(split.where("split = 'test'")))
    positive_scores, negative_scores = (
        [
            row["churn_probability"]
            for row in test_predictions
            if row["churn_label"] == label
        ]
        for label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert model.test_auc == pytest.approx(
        u_statistic / len(positive_scores) / len(negative_scores)
    )


def test_holdout_labels_do_not_leak_into_training(model, split, features):
    label = F.when(F.col("split") == "train", F.col("churn_label")).otherwise(1)
    retrained_model = churn_model.train(
        split.withColumn("churn_label", label).repartition(3), trees=2
    )
    assert predict_probabilities(retrained_model, features) == predict_probabilities(
        model, features
    )
    assert retrained_model.test_auc is None


def test_registry_loads_numerically_highest_version(spark, model, features, output):
    registry = ModelRegistry(spark, output)
    assert [registry.register(model, 9), registry.register(model)] == [9, 10]
    Path(output, "11", "model").mkdir(parents=True)
    loaded_model = registry.latest()
    assert (loaded_model.version, loaded_model.test_auc) == (10, model.test_auc)
    assert predict_probabilities(loaded_model, features) == predict_probabilities(
        model, features
    )
    assert loaded_model.importances() == pytest.approx(model.importances())
    with pytest.raises(Py4JJavaError, match="already exists"):
        registry.register(model, 9)
    assert registry.card(9)["model_type"] == "GBTClassificationModel"
    assert registry.register(model) == 12


def test_unavailable_registry_falls_back_to_in_memory_model(
    spark, model, tmp_path, caplog
):
    (tmp_path / "occupied").touch()
    registry = ModelRegistry(spark, tmp_path / "occupied")
    assert registry.try_register(model) is None
    assert registry.latest(fallback=model) is model
    assert "Could not register" in caplog.text and "Could not load" in caplog.text
    with pytest.raises(LookupError, match="No churn model"):
        registry.latest()


def test_training_without_observed_churn_requires_synthetic_labels(
    spark, landing, output
):
    landing_dir = landing(
        dim_customer=[
            {"customer_id": f"C{n}", "tenure_months": n % 60} for n in range(200)
        ],
        dim_account=[
            {"account_id": f"A{n}", "customer_id": f"C{n}"} for n in range(200)
        ],
    )
    with pytest.raises(ValueError, match="stand-in labels"):
        scoring.churn_model_train(spark, landing_dir, output, trees=1)
    report = records(
        scoring.churn_model_train(spark, landing_dir, output, 1, stand_in_labels=True)
    )
    assert {
        row["feature"]: row["importance"] for row in report if row["importance"]
    } == {"tenure_months": 1.0}
    assert {row["train_rows"] + row["test_rows"] for row in report} == {200}
    assert scoring.get_model_registry(Warehouse(spark, output)).latest().stand_in_labels


def test_single_class_training_yields_zero_feature_importances(spark, landing):
    accounts = [
        {"account_id": name, "customer_id": "C", "churn_label": 0} for name in "AB"
    ]
    landing_dir = landing(dim_customer=[{"customer_id": "C"}], dim_account=accounts)
    report_df = scoring.churn_model_train(spark, landing_dir, trees=2).drop("feature")
    assert set(map(tuple, report_df.collect())) == {(0.0, 1, 1, None)}


@pytest.mark.parametrize("name", ["churn_model_scores", "customer_360_learned"])
def test_scoring_without_observed_churn_fails_and_publishes_nothing(
    spark, landing, output, name
):
    accounts = [{"account_id": f"A{n}", "customer_id": "C"} for n in range(200)]
    landing_dir = landing(dim_customer=[{"customer_id": "C"}], dim_account=accounts)
    with pytest.raises(churn_model.NoTrainingDataError):
        jobs()[name](spark, landing_dir, output)
    warehouse = Warehouse(spark, output)
    assert (
        warehouse.names("gold")
        == scoring.get_model_registry(warehouse).versions()
        == []
    )

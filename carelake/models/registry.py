"""File-based registry of versioned churn models."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from carelake.models.churn_model import ChurnModel
from carelake.operators.churn_rules import FEATURES
from carelake.sources import files

log = logging.getLogger(__name__)

_MODEL_CARD_FILE = "card.json"
_TRAINING_METADATA_FIELDS = ("train_rows", "test_rows", "test_auc", "stand_in_labels")
_REGISTRY_ERRORS = (Py4JError, PySparkException, OSError, LookupError, ValueError)


class ModelRegistry:
    """Stores each model version as a directory containing the classifier and its model card.

    The card is written last as a commit marker, so a partially saved model is never served.
    Existing versions are never overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = files.find_folders_with_marker(
            self.spark, self.folder, _MODEL_CARD_FILE
        )
        return sorted(int(name) for name in names if name.isdecimal())

    def card(self, version: int) -> dict:
        """Read a version's model card: model type, features, row counts and test ROC AUC."""
        card = files.read_json(
            self.spark, f"{self.folder}/{version}/{_MODEL_CARD_FILE}"
        )
        if card is None:
            raise LookupError(
                f"Churn model version {version} is not complete in {self.folder}"
            )
        return card

    def register(self, model: ChurnModel, version: int | None = None) -> int:
        """Save the model as ``version`` (default: the next unused one) and return the version."""
        if version is None:
            files.make_folder(self.spark, self.folder)
            names = files.list_names(self.spark, self.folder)
            version = (
                max((int(name) for name in names if name.isdecimal()), default=0) + 1
            )
        model.classifier.save(f"{self.folder}/{version}/model")
        card = {
            "model_type": type(model.classifier).__name__,
            "trees": model.classifier.getNumTrees,
            "features": FEATURES,
            **{field: getattr(model, field) for field in _TRAINING_METADATA_FIELDS},
        }
        files.write_json(
            self.spark, f"{self.folder}/{version}/{_MODEL_CARD_FILE}", card
        )
        log.info(
            "Registered churn model version %d with test ROC area %s",
            version,
            model.test_auc,
        )
        return version

    def try_register(self, model: ChurnModel) -> int | None:
        """Like :meth:`register`, but log failures and return None so scoring can continue."""
        try:
            return self.register(model)
        except _REGISTRY_ERRORS as error:
            log.warning(
                "Could not register the churn model in %s: %s", self.folder, error
            )
            return None

    def load(self, version: int) -> ChurnModel:
        """Load a model version, checking that it was trained on the current features."""
        card = self.card(version)
        if tuple(card["features"]) != FEATURES:
            raise ValueError(
                f"Churn model version {version} was trained on other features"
            )
        classifier = GBTClassificationModel.load(f"{self.folder}/{version}/model")
        metadata = {field: card[field] for field in _TRAINING_METADATA_FIELDS}
        return ChurnModel(classifier, version=version, **metadata)

    def latest(self, fallback: ChurnModel | None = None) -> ChurnModel:
        """Load the latest version. On failure, warn and return ``fallback`` if given, else raise."""
        try:
            versions = self.versions()
            if not versions:
                raise LookupError(f"No churn model is registered in {self.folder}")
            return self.load(versions[-1])
        except _REGISTRY_ERRORS as error:
            if fallback is None:
                raise
            log.warning(
                "Could not load the latest churn model; using the one in memory: %s",
                error,
            )
            return fallback

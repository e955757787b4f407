"""MLlib churn model: stratified train/test split, gradient-boosted tree training and scoring."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.numeric import stable_uniform
from carelake.operators.churn_rules import (
    FEATURES,
    SEED,
    to_score_table,
    is_labelled,
    with_risk_band,
    with_top_reason,
)
from carelake.operators.ranking import with_group_row_number
from carelake.sources.workspace import checkpointed

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.25
NUM_TREES = 100
TREE_DEPTH = 3
LEARNING_RATE = 0.1

# Impute the two nullable features with neutral values: a mid-range tenure and no evidence of
# autopay.
IMPUTATION_DEFAULTS = {"tenure_months": 24, "autopay": 0}

# Boosting runs a few hundred short jobs, so tasks need enough rows to amortize scheduling overhead.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_000_000
_MAX_SMALL_TASKS = 64


class NoTrainingDataError(ValueError):
    """Raised when the training split contains no labelled accounts."""


def stratified_split(
    accounts_df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return labelled accounts with a ``split`` column, holding out ``test_fraction`` per label.

    Accounts are ordered by a seeded hash of their ID, so the split is independent of input order
    and partitioning. The holdout size per label is exact, rounded up to a whole account.
    """
    random_key = stable_uniform("account_id", seed, "split")
    labelled_df = accounts_df.where(is_labelled()).withColumn("draw", random_key)
    ranked_df = with_group_row_number(
        labelled_df, ["churn_label"], ["draw", "account_id"], size="peers"
    )
    is_test = F.col("position") <= F.ceil(
        F.col("peers") * F.lit(test_fraction).cast("decimal(7,6)")
    )
    return ranked_df.select(
        *accounts_df.columns, F.when(is_test, TEST).otherwise(TRAIN).alias("split")
    )


def _assemble_feature_vector(features_df: DataFrame) -> DataFrame:
    imputed_cols = {
        f"{name}_filled": F.coalesce(name, F.lit(value))
        for name, value in IMPUTATION_DEFAULTS.items()
    }
    input_cols = [
        f"{name}_filled" if name in IMPUTATION_DEFAULTS else name for name in FEATURES
    ]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return assembler.transform(features_df.withColumns(imputed_cols))


@dataclass(frozen=True)
class ChurnModel:
    """A fitted GBT classifier and its training metadata. ``version`` is set by the registry."""

    classifier: GBTClassificationModel
    train_rows: int
    test_rows: int
    test_auc: float | None
    stand_in_labels: bool = False
    version: int | None = None

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its fraction of the total split gain."""
        return dict(
            zip(FEATURES, self.classifier.featureImportances.toArray().tolist())
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add ``churn_probability`` (three decimals) and ``risk_band``, preserving all rows."""
        predictions_df = self.classifier.transform(
            _assemble_feature_vector(features_df)
        )
        probability = F.round(vector_to_array(F.col("probability"))[1], 3)
        return with_risk_band(
            predictions_df.select(
                *features_df.columns, probability.alias("churn_probability")
            )
        )

    def scores(self, features_df: DataFrame, as_of: date) -> DataFrame:
        """Build the score table from stored features, weighting reasons by feature importance."""
        return to_score_table(
            with_top_reason(self.predict(features_df), self.importances()), as_of
        )


def _prepare_training_set(split_df: DataFrame, row_count: int) -> DataFrame:
    """Assemble and checkpoint the training vectors with deterministic partitioning and order.

    Partitioning affects the fitted trees, so the partition count depends only on ``row_count``.
    """
    base_partitions = min(_MAX_SMALL_TASKS, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    num_partitions = max(base_partitions, math.ceil(row_count / _MAX_ROWS_PER_TASK))
    return checkpointed(
        _assemble_feature_vector(split_df.where(F.col("split") == TRAIN))
        .repartition(num_partitions, "account_id")
        .sortWithinPartitions("account_id")
        .select("features", "churn_label")
    )


def train(split_df: DataFrame, trees: int = NUM_TREES, seed: int = SEED) -> ChurnModel:
    """Fit a GBT classifier on the full training split and evaluate it on the test split.

    Boosting truncates its lineage by checkpointing to the shared directory, so losing an executor
    costs at most a few trees. ROC AUC is exact, and is None unless the test split has both labels.
    """
    counts = split_df.groupBy("split", "churn_label").count().collect()
    train_rows = sum(row["count"] for row in counts if row["split"] == TRAIN)
    test_rows_by_label = [row["count"] for row in counts if row["split"] == TEST]
    if train_rows == 0:
        raise NoTrainingDataError(
            "Too little observed churn to train on; use stand-in labels"
        )
    classifier = GBTClassifier(
        labelCol="churn_label",
        maxIter=trees,
        maxDepth=TREE_DEPTH,
        stepSize=LEARNING_RATE,
        seed=seed,
    ).fit(_prepare_training_set(split_df, train_rows))

    test_auc = None
    if len(test_rows_by_label) == 2:
        predictions_df = classifier.transform(
            _assemble_feature_vector(split_df.where(F.col("split") == TEST))
        )
        evaluator = BinaryClassificationEvaluator(labelCol="churn_label", numBins=0)
        test_auc = evaluator.evaluate(predictions_df)
    return ChurnModel(classifier, train_rows, sum(test_rows_by_label), test_auc)

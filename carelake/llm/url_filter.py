"""Rule-based URL filtering with a character n-gram classifier as the fallback."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm import frames

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
NUM_FEATURES = 2**18

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches the host and path."""
        in_domain = (host == self.host) | host.endswith(f".{self.host}")
        return in_domain & path.startswith(self.path)


def with_host_and_path(urls_df: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` parsed from ``url``, lowercasing ASCII letters in the host."""
    host, path = (
        F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls_df.withColumns(
        {"host": F.nvl(host, F.lit("")), "path": F.nvl(path, F.lit(""))}
    )


def _char_ngrams(col_name: str) -> Column:
    """Return character n-grams of a URL component, with boundary markers and digits mapped to 0."""
    text = F.concat(
        F.lit("^"), F.regexp_replace(F.lower(col_name), "[0-9]", "0"), F.lit("$")
    )
    ngram_arrays = (
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."))
        for size in NGRAM_SIZES
    )
    return F.transform(
        F.concat(*ngram_arrays), lambda ngram: F.concat(F.lit(f"{col_name}:"), ngram)
    )


def _with_features(urls_df: DataFrame, output_col: str) -> DataFrame:
    ngrams_col = frames.unique_column_name(urls_df, "grams")
    hashed_col = frames.unique_column_name(urls_df, "hashed")
    urls_df = urls_df.withColumn(
        ngrams_col, F.concat(_char_ngrams("host"), _char_ngrams("path"))
    )
    hashing_tf = HashingTF(
        inputCol=ngrams_col, outputCol=hashed_col, numFeatures=NUM_FEATURES, binary=True
    )
    normalizer = Normalizer(inputCol=hashed_col, outputCol=output_col)
    return normalizer.transform(hashing_tf.transform(urls_df)).drop(
        ngrams_col, hashed_col
    )


def train(
    labelled_df: DataFrame, max_examples: int = 100_000, reg_param: float = 1e-3
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on ``url`` and ``blocked`` with balanced class weights.

    Drops rows with nulls, then samples at most ``max_examples`` distinct rows by hash. Returns
    None unless the sample contains both classes.
    """
    examples_df = labelled_df.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    examples_df = (
        examples_df.distinct()
        .orderBy(F.xxhash64("url"), "url", "label")
        .limit(max_examples)
    )
    class_counts = dict(examples_df.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return None
    weight = (
        1
        / F.when(F.col("label") == 1, class_counts[1]).otherwise(class_counts[0])
        * sum(class_counts.values())
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    weighted_df = with_host_and_path(examples_df).withColumn("weight", weight)
    return estimator.fit(_with_features(weighted_df, "features"))


def _with_probability(
    urls_df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    if model is None:
        return urls_df.withColumn("block_probability", F.lit(None).cast("double"))
    features_col = frames.unique_column_name(urls_df, "features")
    probability_col = frames.unique_column_name(urls_df, "classes")
    scorer = (
        model.copy().setFeaturesCol(features_col).setProbabilityCol(probability_col)
    )
    scorer = scorer.setRawPredictionCol("").setPredictionCol("")
    scored_df = scorer.transform(_with_features(urls_df, features_col))
    scored_df = scored_df.withColumn(
        "block_probability", vector_to_array(F.col(probability_col))[1]
    )
    return scored_df.drop(features_col, probability_col)


def classify_urls(
    urls_df: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_probability``, ``rule`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the
    URL is blocked when its probability exceeds ``threshold``. Without a model, the probability is
    null and unmatched URLs are allowed.

    A null URL, or one without ``://``, is classified with an empty host and path. Rows are
    classified independently, without a shuffle, and other columns are preserved.
    """
    rule_decisions = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([str(rule), rule.verdict])
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    decision = F.coalesce(*rule_decisions, F.array(F.lit(None), model_verdict))
    scored_df = _with_probability(with_host_and_path(urls_df), model)
    return scored_df.withColumns({"rule": decision[0], "verdict": decision[1]})

"""Tests for the line CRF and co-trained classifier, using held-out data and brute force."""

import pickle
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelake.llm import quality_classifier, quality_rules, queries
from carelake.llm.fitting import LogisticModel, probability
from carelake.llm.line_crf import LineCrf
from carelake.llm.quality_classifier import CoTrainingConfig
from tests.helpers import collect_by_key, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_quality_stats,
    make_documents_df,
    junk,
    prose,
)

LABEL_SCHEMA = "doc_id long, quality int"


def reference_path_scores(model, features):
    """Return the CRF score of every possible label sequence for the given line features."""
    return {
        path: features @ model.weights @ path
        + sum(model.transitions[pair] for pair in pairwise(path))
        for path in product((0, 1), repeat=len(features))
    }


def run_quality_rules(docs_df, labels_df):
    model = quality_rules.train(
        quality_rules.build_training_examples(docs_df, labels_df)
    )
    return quality_rules.assess(docs_df, model)


def run_quality_classifier(docs_df, labels_df, config=CoTrainingConfig()):
    features_df = quality_classifier.featurize(docs_df)
    model = quality_classifier.train(
        features_df, labels_df, labels_df.columns[1], config
    )
    return quality_classifier.score(features_df, model)


@pytest.fixture(scope="module")
def line_model(spark):
    texts = [*map(prose, range(150)), *map(junk, range(90)), None]
    return quality_rules.train(
        make_documents_df(spark, texts, is_content=[True] * 150 + [False] * 91)
    )


@pytest.fixture(scope="module")
def halves(spark, sample):
    """Return the sample documents, training labels and held-out labels by doc_id (50/50 split)."""
    labels_df = queries.table(spark, sample, "labels")
    is_train = F.col("doc_id") % 2 == 0
    held_out = collect_by_key(labels_df.where(~is_train), "doc_id", "quality")
    return (
        queries.table(spark, sample, "documents"),
        labels_df.where(is_train),
        held_out,
    )


def test_viterbi_and_partition_function_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(30):
        params, features = rng.normal(size=7), rng.normal(size=(9, 3))
        model = LineCrf.of(params)
        path_scores = [
            reference_path_scores(model, features[:1]),
            reference_path_scores(model, features[1:]),
        ]
        best_path = [
            state for scores in path_scores for state in max(scores, key=scores.get)
        ]
        assert model.decode(features, np.array([0, 1, 1, 9])).tolist() == best_path

        log_z, gradient = model.expectations(features[None, 1:])
        assert log_z == pytest.approx(
            np.logaddexp.reduce(list(path_scores[1].values()))
        )
        perturbed_models = map(LineCrf.of, params + 1e-6 * np.eye(7))
        perturbed_results = [
            crf.expectations(features[None, 1:]) for crf in perturbed_models
        ]
        assert gradient == pytest.approx(
            [(value - log_z) / 1e-6 for value, _ in perturbed_results], abs=1e-4
        )


def test_logistic_regression_recovers_weights():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(20_000, 3))
    model = LogisticModel.fit(
        features, rng.random(20_000) < probability(features @ [2, -1, 0] + 0.5)
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5], abs=0.08)


def test_pickled_model_omits_zero_weights():
    model = LogisticModel.from_sparse(
        np.array([3, 70_000]), np.array([0.1, -2.0]), 2**20, 0.5
    )
    serialized = pickle.dumps(model)
    restored = pickle.loads(serialized)
    assert len(serialized) < 1000
    assert np.array_equal(restored.weights, model.weights) and restored.bias == 0.5


def test_quality_stats_match_reference(spark, line_model, sample_texts):
    partly_repeated = "a b c d e " * 2 + " ".join(map(str, range(40)))
    duplicate_lines = "x y\nx y\r\nx y\n \n \n\nx  y\nx y"
    texts = [
        *EDGE_CASE_TEXTS,
        partly_repeated,
        partly_repeated[:-3],
        duplicate_lines,
        "#*$%&|<>@ é",
        prose(1, 3000) * 2,
    ]
    texts += sample_texts
    rows = collect_by_key(
        quality_rules.assess(make_documents_df(spark, texts), line_model), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        expected = reference_quality_stats(text)
        assert {name: rows[doc_id][name] for name in expected} == expected
        assert not (rows[doc_id]["kept"] and expected["base_failed"])


def test_detects_boilerplate_lines_and_filters_by_their_ratio(spark, line_model):
    article = "\n".join([junk(900, 1), "", prose(901, 8), junk(902, 2)])
    index_page = "\n".join([junk(903, 5), prose(904, 2), junk(905, 2)])
    docs_df = make_documents_df(
        spark, [article, index_page], kept=["old"] * 2, computed=["mine"] * 2
    )
    rows = collect_by_key(quality_rules.assess(docs_df, line_model), "doc_id")
    assert (rows[0]["boilerplate_lines"], rows[0]["kept"]) == ([0, 10, 11], True)
    assert (rows[1]["boilerplate_lines"], rows[1]["kept"]) == (
        [0, 1, 2, 3, 4, 7, 8],
        False,
    )
    assert not rows[1]["base_failed"] and rows[1]["computed"] == "mine"


def test_only_base_rules_reject_without_labels(spark):
    docs_df = make_documents_df(spark, [junk(1), junk(1), "short"], ids=[1, 1, None])
    rows = records(
        run_quality_rules(docs_df, spark.createDataFrame([(1, None)], LABEL_SCHEMA))
    )
    assert sorted(row["kept"] for row in rows) == [False, True, True]
    assert (
        records(
            run_quality_rules(docs_df.limit(0), spark.createDataFrame([], LABEL_SCHEMA))
        )
        == []
    )


def test_line_model_is_accurate_on_held_out_labels(halves):
    docs_df, labels_df, held_out = halves
    rows = collect_by_key(run_quality_rules(docs_df, labels_df), "doc_id")
    eval_ids = [doc_id for doc_id in held_out if not rows[doc_id]["base_failed"]]
    assert {held_out[doc_id] for doc_id in eval_ids} == {0, 1}
    assert (
        np.mean([rows[doc_id]["kept"] == held_out[doc_id] for doc_id in eval_ids])
        >= 0.98
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(halves):
    docs_df, labels_df, held_out = halves
    probs = collect_by_key(
        run_quality_classifier(docs_df, labels_df), "doc_id", "quality_probability"
    )
    assert (
        np.mean([(probs[doc_id] >= 0.5) == label for doc_id, label in held_out.items()])
        >= 0.97
    )
    assert (
        np.mean([(probs[doc_id] - label) ** 2 for doc_id, label in held_out.items()])
        < 0.02
    )


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_co_training_does_not_increase_held_out_errors(spark, sample, label):
    docs_df, labels_df = (
        queries.table(spark, sample, name) for name in ("documents", "labels")
    )
    train_labels_df = labels_df.where("doc_id % 2 = 0").select("doc_id", label)
    held_out = collect_by_key(labels_df.where("doc_id % 2 = 1"), "doc_id", label)

    def count_errors(config):
        probs = collect_by_key(
            run_quality_classifier(docs_df, train_labels_df, config),
            "doc_id",
            f"{label}_probability",
        )
        return sum(
            (probs[doc_id] > 0.5) != expected for doc_id, expected in held_out.items()
        )

    errors = count_errors(CoTrainingConfig())
    baseline_errors = count_errors(CoTrainingConfig(exchanges=0))
    assert errors < baseline_errors if label == "quality" else errors <= baseline_errors


def test_pseudo_labels_match_global_ranking(spark):
    texts = [*map(prose, range(60)), *map(junk, range(30))] * 2
    docs_df = make_documents_df(
        spark, texts, source=[f"site{i % 7}" for i in range(len(texts))]
    )
    features_df = quality_classifier.featurize(docs_df, ["source"])
    rng = np.random.default_rng(1)
    models = {
        view: LogisticModel(rng.normal(size=2**20), 0.1)
        for view in quality_classifier.VIEWS
    }
    quotas = {"text": {True: 7, False: 500}, "metadata": {False: 20}}
    pseudo_labels = quality_classifier._select_pseudo_labels(
        features_df, models, quotas, 0.6
    ).to_pylist()

    def compute_margin(row, view, label):
        entries = np.frombuffer(row[view], "<u4").tolist()
        total = sum(
            models[view].weights[entry // 256] * (entry % 256) / 255
            for entry in entries
        )
        return round(total + 0.1, 9) * (1 if label else -1)

    rows, expected = records(features_df), []
    for view, label in ((view, label) for view in quotas for label in quotas[view]):
        ranked = sorted(
            (-compute_margin(row, view, label), row["doc_id"]) for row in rows
        )
        confident = [
            (view, label, doc_id)
            for neg_margin, doc_id in ranked
            if probability(-neg_margin) >= 0.6
        ]
        expected += confident[: quotas[view][label]]
    actual = [(row["teacher"], row["label"], row["doc_id"]) for row in pseudo_labels]
    assert len(expected) > 20 and sorted(actual) == sorted(expected)


def test_base_rate_predictions_are_not_better_than_chance():
    is_benign = np.arange(200) >= 10
    assert not quality_classifier._is_better_than_chance(is_benign, np.ones(200, bool))
    assert not quality_classifier._is_better_than_chance(
        is_benign, np.arange(200) % 2 == 0
    )
    assert quality_classifier._is_better_than_chance(is_benign, np.arange(200) >= 100)


def test_rejects_low_quality_and_toxic_documents(spark, tmp_path):
    # Synthetic data: a fifth of the texts are clean prose plus "grumpkin", a placeholder insult.
    ids = range(1000)
    texts = [prose(i) + " grumpkin" * (i % 5 == 1) if i % 5 else junk(i) for i in ids]
    docs_df = make_documents_df(
        spark, texts, source=["web"] * len(ids), lang=["en"] * len(ids)
    )
    label_rows = [(i, int(i % 5 != 0), int(i % 5 == 1)) for i in range(500)]
    labels_df = spark.createDataFrame(label_rows, f"{LABEL_SCHEMA}, toxic int")
    for name, df in (("documents", docs_df), ("labels", labels_df)):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    kept_by_id = collect_by_key(
        queries.quality_scores(spark, tmp_path), "doc_id", "kept"
    )
    assert np.mean([kept_by_id[i] == (i % 5 > 1) for i in range(500, 1000)]) >= 0.99


def test_classifier_generalizes_across_case_punctuation_and_suffixes(spark):
    # Synthetic data: "grumpkin" is a placeholder insult, and only its base form is labelled.
    # Negative examples contain the reversed word, so byte frequencies carry no signal.
    ids = range(1000)
    variants = ("Grumpkin!", "“grumpkin”", "grumpkins", "(grumpkinish)")
    keywords = [variants[i % 4] if i >= 600 else "grumpkin" for i in ids]
    texts = [f"{prose(i)} {keywords[i][:: -1 if i % 5 else 1]}" for i in ids]
    docs_df = make_documents_df(
        spark, texts, source=["web"] * len(ids), lang=["en"] * len(ids)
    )
    labels_df = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(600)], LABEL_SCHEMA
    )
    probs = collect_by_key(
        run_quality_classifier(docs_df, labels_df, CoTrainingConfig(exchanges=0)),
        "doc_id",
        "quality_by_text",
    )
    assert np.mean([(probs[i] > 0.5) == (i % 5 == 0) for i in range(600, 1000)]) >= 0.99


def test_text_view_learns_unlabelled_vocabulary_from_metadata_view(spark):
    # Synthetic data: each class has its own source and two vocabularies, only one of them labelled.
    rng, ids = random.Random(3), range(1200)
    vocabularies = ("abcde", "fghij", "klmno", "pqrst")
    texts = [" ".join(rng.choices(vocabularies[i % 4], k=40)) for i in ids]
    docs_df = make_documents_df(
        spark, texts, source=[f"site{i % 2}" for i in ids], lang=["en"] * len(ids)
    )
    labels_df = spark.createDataFrame(
        [(i, i % 2) for i in range(240) if i % 4 < 2], LABEL_SCHEMA
    )

    def compute_confident_correct_rate(exchanges):
        config = CoTrainingConfig(exchanges=exchanges, per_exchange=50)
        scores_df = run_quality_classifier(docs_df, labels_df, config)
        probs = collect_by_key(scores_df, "doc_id", "quality_by_text")
        return np.mean([abs(probs[i] - i % 2) < 0.2 for i in ids if i % 4 >= 2])

    assert (
        compute_confident_correct_rate(0) < 0.1
        and compute_confident_correct_rate(2) > 0.95
    )


def test_classifier_handles_edge_case_rows_and_missing_labels(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 3000), "twice", "twice"]
    nulls = pa.nulls(len(texts), pa.string())
    ids = [None, *range(1, len(texts) - 1), len(texts) - 2]
    docs_df = make_documents_df(
        spark, texts, ids, source=nulls, lang=nulls, label=nulls, metadata=nulls
    )

    def train_and_score(df, labels):
        labels = spark.createDataFrame(labels, LABEL_SCHEMA)
        config = CoTrainingConfig(exchanges=1)
        scores_df = run_quality_classifier(df, labels, config)
        return [row["quality_probability"] for row in records(scores_df)]

    assert train_and_score(docs_df, [(1, None), (None, 0)]) == [0.5] * len(texts)
    assert (
        max(train_and_score(docs_df, [(1, 1), *((i, 0) for i in range(1, 12))])) < 0.5
    )
    assert train_and_score(docs_df.limit(0), [(1, 1)]) == []
    # The text is deliberately not valid UTF-8.
    invalid_utf8_df = docs_df.withColumn(
        "text", F.unhex(F.lit("61FF20C3")).cast("string")
    )
    assert train_and_score(invalid_utf8_df, []) == [0.5] * len(texts)

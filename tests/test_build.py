"""End-to-end tests for building, resuming and querying a warehouse with the full-size model."""

import statistics
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carelake.jobs import jobs
from carelake.operators.churn_rules import REASONS
from carelake.plans import build, loading, profiles, reporting, scoring, service
from carelake.plans.inputs import AS_OF
from carelake.sources import buckets
from carelake.sources.landing import Landing
from carelake.sources.schemas import CARE_TABLES
from carelake.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    records,
    run_sql_spec,
)


@pytest.fixture(scope="module")
def built(spark, sample, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    build.warehouse_build(spark, sample, warehouse.root)
    loading.outage_events_load(spark, sample, warehouse.root)
    loading.web_sessions_load(spark, sample, warehouse.root)
    return warehouse


@pytest.fixture(scope="module")
def scores(built):
    return collect_by_key(built.read("gold", "ml_churn_score"), "account_id")


def test_resuming_completed_build_only_reports_row_counts(spark, sample, built):
    report = records(build.warehouse_build(spark, sample, built.root, resume=True))
    expected = {}
    for name in CARE_TABLES:
        source_rows = pq.read_table(f"{sample}/{name}.parquet").to_pylist()
        expected["bronze", name], expected["gold", name] = len(source_rows), len(
            set(map(repr, source_rows))
        )
    expected["gold", "ml_crosssell_reco"] = len(
        run_sql_spec("crosssell_recommendations", sample)
    )
    for name in ("ml_churn_score", "customer_360"):
        expected["gold", name] = len(run_sql_spec("customer_360", sample))
    assert {
        (row["layer"], row["table_name"]): row["row_count"] for row in report
    } == expected
    assert scoring.get_model_registry(built).versions() == [1]
    assert list(Path(built.root, "silver").iterdir()) == []


def test_model_meets_auc_and_calibration_thresholds(sample, built, scores):
    baselines = {
        row["scorer"]: row["auc"] for row in run_sql_spec("churn_baseline_auc", sample)
    }
    model_card = scoring.get_model_registry(built).card(1)
    assert model_card["trees"] == 100
    assert model_card["test_auc"] > baselines["propensity"] - 0.1
    labelled_rows = [
        row
        for row in run_sql_spec("churn_features", sample)
        if row["churn_label"] in (0, 1)
    ]
    predicted_rate = statistics.mean(
        scores[row["account_id"]]["churn_probability"] for row in labelled_rows
    )
    assert (
        abs(
            predicted_rate
            - statistics.mean(row["churn_label"] for row in labelled_rows)
        )
        < 0.03
    )


def test_risk_bands_and_top_reasons_match_model(sample, built, scores):
    importances = scoring.get_model_registry(built).latest().importances()
    features = run_sql_spec("churn_features", sample)
    distributions = {}
    for name, _, _ in REASONS:
        values = [row[name] for row in features if row[name] is not None]
        distributions[name] = statistics.NormalDist(
            statistics.fmean(values), statistics.pstdev(values)
        )
    for row in features:
        score = scores[row["account_id"]]
        probability = score["churn_probability"]
        band = (
            "High" if probability >= 0.55 else "Medium" if probability >= 0.3 else "Low"
        )
        contributions = {
            text: distributions[name].zscore(row[name]) * direction * importances[name]
            for name, direction, text in REASONS
            if row[name] is not None
        }
        reason = (
            "stable account"
            if band == "Low"
            else max(contributions, key=contributions.get)
        )
        assert (round(probability, 3), band, reason) == (
            probability,
            score["risk_band"],
            score["top_reason"],
        )


def test_customer_360_includes_published_scores(sample, built, scores):
    expected = run_sql_spec("customer_360", sample)
    for row in expected:
        score = scores[row["account_id"]]
        row["churn_probability"], row["risk_band"] = (
            score["churn_probability"],
            score["risk_band"],
        )
        row["churn_top_reason"] = score["top_reason"]
    assert_same_rows(records(built.read("gold", "customer_360")), expected)


def test_scoring_without_retraining_reproduces_published_scores(spark, built, scores):
    rescored = collect_by_key(
        scoring.latest_model_scores(spark, built.root), "account_id"
    )
    assert {row["model_version"] for row in rescored.values()} == {1}
    assert {key: row["churn_probability"] for key, row in rescored.items()} == {
        key: row["churn_probability"] for key, row in scores.items()
    }


@pytest.mark.parametrize(
    "name",
    [
        "billing_lines",
        "customer_360",
        "gold_sql_query",
        "graph_edges",
        "handoff_web_context",
        "measures_by_account_status",
        "message_keyword_hits",
        "relationship_audit",
    ],
)
def test_warehouse_reports_match_sql_spec_on_landing_data(spark, sample, built, name):
    assert_same_rows(
        records(jobs()[name](spark, built.root)), run_sql_spec(name, sample)
    )


def test_warehouse_queries_reuse_materialized_tables(spark, built, scores):
    assert (
        get_physical_plan(service.service_quality(spark, built.root)).count("Exchange")
        == 1
    )
    assert "Join" not in get_physical_plan(profiles.top_at_risk(spark, built.root))
    query = "SELECT count(*) FROM ml_churn_score WHERE risk_band = :band"
    high_risk_count = reporting.run_sql(
        spark, built.root, query, {"band": "High"}
    ).first()[0]
    assert high_risk_count == sum(row["risk_band"] == "High" for row in scores.values())


def test_registered_tables_resolve_by_layer_qualified_name(spark, sample, built):
    reporting.register_tables(spark, built.root)
    query = """
        SELECT count(*), (SELECT count(*) FROM gold.fact_service_metric)
        FROM gold.fact_invoice JOIN gold.fact_invoice_line USING (invoice_id)
        WHERE is_first_bill
    """
    counts = reporting.run_sql(spark, built.root, query, register=True).first()
    expected = [
        run_sql_spec(name, sample) for name in ("first_bill_lines", "typed_readings")
    ]
    assert list(counts) == [len(rows) for rows in expected]


def test_register_tables_does_not_drop_managed_table(spark, output):
    spark.sql("CREATE SCHEMA IF NOT EXISTS silver")
    spark.range(3).write.saveAsTable("silver.precious")
    Warehouse(spark, output).publish("silver", "precious", spark.range(1))
    with pytest.raises(ValueError, match="not an external table"):
        reporting.register_tables(spark, output)
    assert spark.table("silver.precious").count() == 3


def test_truncated_progress_file_reports_no_finished_stages(spark, tmp_path):
    (tmp_path / "build_progress.json").write_text('{"finished": ["set')
    assert build.get_finished_stages(Warehouse(spark, tmp_path)) == []


def test_build_reports_and_resumes_from_failed_stage(
    spark, landing, output, monkeypatch
):
    source = Landing(spark, landing())
    warehouse = Warehouse(spark, output)

    def raise_connection_error(_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(
        build.StageFailedError, match="'gold'"
    ):
        patch.setattr(loading, "promote_to_gold", raise_connection_error)
        build.run_stages(source, warehouse, AS_OF)
    assert (build.get_finished_stages(warehouse), warehouse.names("gold")) == (
        ["setup", "bronze"],
        [],
    )

    stages = ["gold", "bronze", "setup"]
    assert build.run_stages(source, warehouse, AS_OF, stages, resume=True) == ["gold"]
    assert build.run_stages(source, warehouse, AS_OF, stages[1:]) == ["setup", "bronze"]
    assert build.get_finished_stages(warehouse) == ["setup", "bronze"]
    with pytest.raises(ValueError, match="platinum"):
        build.run_stages(source, warehouse, AS_OF, ["platinum"])


def test_build_derives_shared_bucket_count_from_largest_table(
    spark, tmp_path, monkeypatch
):
    num_buckets = spark.sparkContext.defaultParallelism + 3
    invoices_df = spark.range(10 * num_buckets).selectExpr(
        "string(id) invoice_id", "string(id) account_id"
    )
    warehouse = Warehouse(spark, tmp_path)
    bronze_tables = {
        "fact_invoice": invoices_df,
        "dim_account": invoices_df.select("account_id").limit(1),
    }
    warehouse.publish_all({("bronze", name): df for name, df in bronze_tables.items()})
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 10)
    build.run_stages(Landing(spark, tmp_path), warehouse, AS_OF, ["gold"])
    for name, df in bronze_tables.items():
        bucketed_table = buckets.read(spark, warehouse.path("gold", name), "parquet")
        assert (bucketed_table.count, bucketed_table.whole().count()) == (
            num_buckets,
            df.count(),
        )

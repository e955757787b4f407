"""Bucketing gold fact tables by account preserves results, avoids shuffles and handles skew."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carelake.jobs import jobs
from carelake.operators import offers, profile, rollups
from carelake.plans import loading
from carelake.plans.inputs import AS_OF
from carelake.sources import buckets
from carelake.sources.landing import Landing
from carelake.sources.warehouse import GOLD, Warehouse
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    records,
    settings,
    run_sql_spec,
)

NUM_BUCKETS = 5
ACCOUNT_ROLLUPS = (
    rollups.subscriptions,
    rollups.latest_invoice,
    rollups.unpaid_invoices,
    rollups.open_work_orders,
    rollups.line_quality,
    rollups.satisfaction,
)


def build_test_warehouse(spark, landing_dir, warehouse_dir, table_format="parquet"):
    warehouse = Warehouse(spark, str(warehouse_dir), table_format)
    loading.copy_to_bronze(Landing(spark, landing_dir), warehouse)
    loading.promote_to_gold(warehouse, NUM_BUCKETS)
    return warehouse


def join_all_rollups(tables):
    accounts_df = tables.rows("dim_account", "account_id")
    for rollup in ACCOUNT_ROLLUPS:
        accounts_df = accounts_df.join(rollup(tables), "account_id", "left")
    accounts_df.collect()
    return accounts_df


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    overrides = {"autoBroadcastJoinThreshold": "-1", "maxMetadataStringLength": "2000"}
    with settings(
        spark, {f"spark.sql.{key}": value for key, value in overrides.items()}
    ):
        yield


@pytest.fixture(scope="module")
def warehouse(spark, awkward, tmp_path_factory):
    return build_test_warehouse(
        spark, awkward, tmp_path_factory.mktemp("it's bucketed")
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_360",
        "churn_features",
        "account_overview",
        "account_billing_status",
        "billing_run",
        "business_measures",
        "invoice_history",
        "relationship_audit",
        "usage_summary",
    ],
)
def test_reports_on_bucketed_tables_match_sql_spec(spark, awkward, warehouse, name):
    assert_same_rows(
        records(jobs()[name](spark, warehouse.root)), run_sql_spec(name, awkward)
    )


def test_rollups_and_joins_avoid_shuffle_without_skew(spark, landing, tmp_path):
    def make_rows(key_column, **extra_fields):
        return [
            {"account_id": f"A{n}", key_column: f"K{n}", **extra_fields}
            for n in range(40)
        ]

    landing_dir = landing(
        dim_account=make_rows("customer_id"),
        fact_subscription=make_rows("subscription_id"),
        fact_invoice=make_rows("invoice_id", paid=False),
        fact_work_order=make_rows("work_order_id", status="open"),
        fact_daily_reading=make_rows("reading_date"),
        fact_feedback=make_rows("feedback_id"),
    )
    accounts_df = join_all_rollups(
        build_test_warehouse(spark, landing_dir, tmp_path / "warehouse", "orc").tables()
    )
    plan = get_physical_plan(accounts_df)
    assert "Exchange" not in plan and plan.count("SortMergeJoin") == len(
        ACCOUNT_ROLLUPS
    )
    assert accounts_df.where("unpaid_ct = 1 AND open_work_orders = 1").count() == 40
    assert not [
        table for table in spark.catalog.listTables() if "buckets" in table.name
    ]


def test_only_skewed_account_aggregates_are_shuffled(warehouse):
    plan_lines = get_physical_plan(join_all_rollups(warehouse.tables())).splitlines()
    depths = [re.match(r"[ :+-]*", line).end() for line in plan_lines]
    for i, line in enumerate(plan_lines):
        if "Exchange" in line:
            end = next(
                (j for j in range(i + 1, len(depths)) if depths[j] <= depths[i]), None
            )
            subtree = "\n".join(plan_lines[i + 1 : end])
            assert (
                "Bucketed: true" not in subtree
                and "Join" not in subtree
                and "Aggregate" in subtree
            )
    assert (
        sum("Bucketed: true" in line for line in plan_lines) == len(ACCOUNT_ROLLUPS) + 1
    )


def test_skewed_account_is_distributed_across_unbucketed_files(
    spark, awkward, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse = build_test_warehouse(spark, awkward, tmp_path)
    table_path = warehouse.path(GOLD, "fact_daily_reading")
    bucketed_table = buckets.read(spark, table_path, "parquet")
    assert bucketed_table.regular.where("account_id = 'A1'").isEmpty()
    assert len(list(Path(table_path).glob("part-*_*"))) == NUM_BUCKETS
    rows_per_file = Counter(
        row[0] for row in bucketed_table.heavy.select(F.input_file_name()).collect()
    )
    assert max(rows_per_file.values()) < rows_per_file.total() / 3
    parquet_df = spark.read.parquet(table_path)
    assert_same_rows(records(parquet_df), records(bucketed_table.whole()))
    assert (
        parquet_df.count()
        == Landing(spark, awkward).read("fact_daily_reading").distinct().count()
    )


def test_single_account_lookup_prunes_to_one_bucket(warehouse):
    overview_df = profile.account_overview(warehouse.tables().for_accounts("A7"), AS_OF)
    assert (
        get_physical_plan(overview_df).count(
            f"SelectedBucketsCount: 1 out of {NUM_BUCKETS}"
        )
        >= 1
    )
    assert overview_df.count() == 1


def test_empty_tables_preserve_schema(spark, landing, tmp_path):
    warehouse = build_test_warehouse(spark, landing(), tmp_path / "warehouse")
    assert "amount" in warehouse.read(GOLD, "fact_invoice").columns
    assert join_all_rollups(warehouse.tables()).isEmpty()


@pytest.mark.parametrize("count", [None, 0])
def test_bucket_and_range_partition_counts_scale_with_row_count(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 50)
    num_files = spark.sparkContext.defaultParallelism + 12
    readings_df = spark.range(50 * num_files).selectExpr(
        "string(id) AS account_id", "id AS circuit_id"
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish("bronze", "fact_daily_reading", readings_df)
    gold_df = loading.promote_to_gold(warehouse, count)["fact_daily_reading"]
    rows_per_file = Counter(
        row[0] for row in gold_df.select(F.input_file_name()).collect()
    )
    assert len(rows_per_file) == num_files and rows_per_file.total() == 50 * num_files
    assert max(rows_per_file.values()) < 100


@pytest.mark.parametrize("in_buckets", [True, False])
def test_accounts_and_customers_are_not_broadcast_even_when_small(
    spark, awkward, warehouse, tmp_path, in_buckets
):
    tables = warehouse.tables() if in_buckets else Landing(spark, awkward).tables()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        recommendations_df = offers.recommendations(tables, AS_OF)
        published_df = Warehouse(spark, str(tmp_path)).publish(
            GOLD, "recommended", recommendations_df
        )
        profiles_df = profile.build_profiles(
            tables, AS_OF, recommendations=published_df
        )
        assert len(profiles_df.collect()) == len(run_sql_spec("customer_360", awkward))
    broadcast_joins = re.findall(r"BroadcastHashJoin.*", get_physical_plan(profiles_df))
    assert broadcast_joins and all("geo_id" in join for join in broadcast_joins)

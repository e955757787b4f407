"""Tests that joins and rankings stay correct and well distributed under key skew."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carelake.operators.joins import salted_join, as_of_join, lookup
from carelake.operators.ranking import (
    with_global_row_number,
    with_group_row_number,
    top_n_per_group,
)
from carelake.plans.service import approx_service_percentiles
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    records,
    settings,
)

# Simulate a large table with a few megabytes: disable broadcast joins and partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture(autouse=True)
def at_scale(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with half its rows on one key, some null keys and values, and many ties."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, "hot").when(
        row_id % 7 != 0, (row_id % 97).cast("string")
    )
    value = F.when(row_id % 5 != 0, F.pmod(F.hash(row_id), F.lit(3)))
    return spark.range(num_rows, numPartitions=8).withColumns(
        {"key": key, "value": value}
    )


def test_lookup_uses_skew_join_when_right_side_is_aggregated(spark):
    df = make_skewed_df(spark, 200_000)
    counts_df = df.groupBy("key").count()
    actual_df = lookup(df, counts_df, "key").agg(F.sum("id"), F.sum("count"))
    expected_df = df.join(counts_df, "key", "left").agg(F.sum("id"), F.sum("count"))
    assert actual_df.collect() == expected_df.collect()
    assert "skew=true" in get_physical_plan(actual_df)
    assert "skew=true" not in get_physical_plan(expected_df)


def test_service_percentiles_use_skew_join_for_high_volume_account(spark, landing):
    rng = random.Random(5)
    account_ids = [0 if n % 2 else 1 + n % 99 for n in range(40_000)]
    landing_dir = landing(
        dim_customer=[
            {"customer_id": f"C{n}", "geo_id": f"G{min(n, 1)}"} for n in range(100)
        ],
        dim_account=[
            {"account_id": f"A{n}", "customer_id": f"C{n}"} for n in range(100)
        ],
        fact_daily_reading=[
            {
                "account_id": f"A{account_id}",
                "circuit_id": n,
                "latency_ms": rng.uniform(0, 100),
            }
            for n, account_id in enumerate(account_ids)
        ],
    )
    percentiles_df = approx_service_percentiles(spark, landing_dir)
    rows = percentiles_df.collect()
    assert {row.geo_id: row.readings for row in rows} == {"G0": 20_000, "G1": 20_000}
    assert [row.latency_p95 for row in rows] == pytest.approx([95, 95], abs=1)
    assert "skew=true" in get_physical_plan(percentiles_df)


def test_lookup_matches_int_and_long_join_keys(spark):
    df = spark.range(3).select(F.col("id").cast("int"))
    assert lookup(df, spark.range(3), "id", "inner").count() == 3


def test_salted_join_distributes_hot_key_across_partitions(spark):
    events_df = spark.range(3).select(
        F.col("id").alias("event"), (F.col("id") * 0).alias("area")
    )
    audience_df = spark.range(6_000).withColumn("area", F.col("id") * 0)
    joined_df = salted_join(events_df, audience_df, on="area", spread_by="id")
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == joined_df.distinct().count() == 18_000
    assert max(sizes) < 18_000 / 5


def test_group_row_number_matches_window_functions(spark):
    df = make_skewed_df(spark, 3_000)
    order_by = [F.desc_nulls_last("value"), "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    expected_df = df.withColumns(
        {
            "position": F.row_number().over(window),
            "size": F.count("*").over(Window.partitionBy("key")),
            "next": F.lead("value").over(window),
        }
    )
    actual_df = with_group_row_number(
        df, ["key"], order_by, size="size", following=("next", "value")
    )
    assert_same_rows(records(actual_df), records(expected_df))


def test_global_row_number_matches_global_sort(spark):
    df = make_skewed_df(spark, 3_000)
    order_by = [F.desc("value"), "id"]
    sorted_ids = [row.id for row in df.orderBy(*order_by).collect()]
    expected = {row_id: position for position, row_id in enumerate(sorted_ids, start=1)}
    assert (
        collect_by_key(with_global_row_number(df, order_by), "id", "position")
        == expected
    )


def test_top_n_applies_small_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_group(make_skewed_df(spark, 100), ["key"], ["id"], 12)
    )
    assert "row_number(), 12, Partial" in plan


def test_top_n_is_exact_for_large_limit(spark):
    top_df = top_n_per_group(
        make_skewed_df(spark, 3_000), ["key"], ["id"], 1_200
    ).where("key = 'hot'")
    assert collect_by_key(top_df, "position", "id") == {
        n + 1: 2 * n for n in range(1_200)
    }


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(1)
    start = datetime(2026, 6, 1, tzinfo=UTC)

    def make_random_rows(num_rows):
        times = [
            start + timedelta(minutes=20 * n, seconds=s)
            for n in range(40)
            for s in (0, 1)
        ]
        keys = ["hot", "hot", "hot", "cold", None]
        return [
            (n, rng.choice(keys), rng.choice([*times, None])) for n in range(num_rows)
        ]

    calls = make_random_rows(400)
    visits = make_random_rows(60)
    expected = {}
    for call_id, call_key, call_time in calls:
        candidates = [
            (visit_time, visit_id)
            for visit_id, visit_key, visit_time in visits
            if call_key and call_time and visit_time and visit_key == call_key
            if timedelta(0) <= call_time - visit_time <= timedelta(hours=1)
        ]
        expected[call_id] = max(candidates)[1] if candidates else None
    joined_df = as_of_join(
        spark.createDataFrame(calls, "call int, key string, time timestamp"),
        spark.createDataFrame(visits, "visit int, key string, began timestamp"),
        key="key",
        time="time",
        history_time="began",
        seconds=3_600,
    )
    assert collect_by_key(joined_df, "call", "visit") == expected

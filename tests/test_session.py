"""Tests for session configuration, the shared checkpoint folder and tolerance of executor loss."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carelake.session import apply_defaults, map_concurrently
from carelake.sources.workspace import checkpointed, materialize, get_shared_folder
from tests.helpers import settings


def test_defaults_do_not_override_cluster_config(spark):
    key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with settings(spark, {key: "10"}):
        apply_defaults(spark)
        assert spark.conf.get(key) == "10"


def test_concurrent_jobs_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = map_concurrently(
            spark, sc.getLocalProperty, ["spark.jobGroup.id"] * 2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly", "nightly"]


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


@pytest.mark.parametrize("cut_lineage", [materialize, checkpointed])
def test_truncated_lineage_does_not_depend_on_input_or_cached_blocks(
    spark, output, cut_lineage
):
    spark.range(100).write.parquet(output)
    counts_df = cut_lineage(
        spark.read.parquet(output).groupBy(F.col("id") % 2).count().toDF("a", "b")
    )
    spark.range(0).write.mode("overwrite").parquet(output)
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert dict(counts_df.collect()) == {0: 50, 1: 50}

"""The cluster's shared working folder, for intermediate results that must survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from carelake.sources import files

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, which also holds Spark's checkpoints.

    It must be configured explicitly on a cluster. Only local mode falls back to a temporary
    folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="carelake-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return a job's output folder: ``output`` if given, else a new path in the shared folder."""
    if output is None:
        output = new_scratch_path(spark, prefix)
        log.info("No output folder given; writing to %s", output)
    return output


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder to truncate lineage, preserving partitions and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, compression: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it also gives later
    steps column pruning and accurate size statistics, which Spark uses to choose a join strategy.
    The table is deleted on application exit. ``compression`` overrides the session's Parquet codec.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch/table")
    rows.write.parquet(
        path, "errorifexists", partitionBy=partition_by, compression=compression
    )
    files.remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)

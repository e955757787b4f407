"""Run checkpointed streaming queries and process their micro-batches with ``foreachBatch``."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.sources import files, staging
from carelake.sources.incremental import (
    BATCH_COLUMN,
    AppendTable,
    UpsertTable,
    read_table,
)
from carelake.sources.landing import Landing
from carelake.sources.workspace import materialize, resolve_output_folder


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming query.

    Without an ``interval``, the query processes the available files and stops, which suits
    scheduled runs. With one, such as ``"1 minute"``, it keeps polling for new files.
    """

    bytes_per_batch: int = 16 * 2**30
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()

_VERSION = "version"


def current(name: str) -> Column:
    """Aggregate a :meth:`StreamingJob.read_static` column to its latest value for each key."""
    return F.max_by(name, _VERSION).alias(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch that is reused or only partially consumed, and unpersist it on exit.

    Stateful operators commit their state only once their output is fully consumed. Cached blocks
    are recomputed if an executor is lost.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


class StreamingJob:
    """A streaming job with its landing zone, checkpoint and output tables.

    Restarting with the same ``output`` resumes from the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        landing: str,
        output: str | None,
        pace: TriggerConfig,
    ):
        self.spark = spark
        self.landing = Landing(spark, landing)
        self.warehouse = resolve_output_folder(spark, output, "warehouse")
        self.folder = f"{self.warehouse}/streams/{name}"
        self.pace = pace

    def read(self, table: str) -> DataFrame:
        """Read a landing table as a file stream."""
        return self.landing.stream(table, self.pace.bytes_per_batch)

    def read_static(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Stream a static table with one row per key so the job can hold it in the state store.

        The table is partitioned once, by the first batch, and later batches look up only their own
        keys. A restart emits only the rows changed since the last run, with a higher version;
        deleted keys are emitted with null values.
        """
        changelog = self.append_table(name, rows.withColumn(_VERSION, F.lit(0)).schema)
        version = len(changelog.batches())
        value_cols = [column for column in rows.columns if column != key]
        staging.move_to_replaced(
            self.spark, changelog.path, f"{BATCH_COLUMN}={version}"
        )
        if version:
            previous = (
                changelog.read()
                .groupBy(key)
                .agg(F.struct(*map(current, value_cols)).alias("held"))
            )
            joined = rows.join(previous, key, "full")
            rows = materialize(
                joined.where(~F.struct(*value_cols).eqNullSafe(F.col("held")))
            )
        if not rows.isEmpty():
            changelog.append(rows.withColumn(_VERSION, F.lit(version)), version)
        reader = self.spark.readStream.schema(changelog.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{files.escape_glob(changelog.path)}/{BATCH_COLUMN}=*")

    def delivered(self, name: str) -> DataFrame:
        """Return all row versions that :meth:`read_static` has emitted for ``name``."""
        return read_table(self.spark, f"{self.folder}/{name}")

    def append_table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> AppendTable:
        """Get or create an append-only table for this job."""
        return AppendTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by
        ).create()

    def upsert_table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        cluster_by: Sequence[str] = (),
    ) -> UpsertTable:
        """Get or create an upsert table for this job, with one row per key."""
        path = f"{self.folder}/{name}"
        return UpsertTable(
            self.spark, path, schema, key, cluster_by=cluster_by
        ).create()

    def run(
        self,
        rows: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Pass each batch of ``rows`` and its ID to ``write_batch``, which must be idempotent."""
        view = f"batch_{uuid.uuid4().hex}"
        qualified_view = f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A stateful query runs in its own session with adaptive query execution (AQE) disabled.
            # Moving the batch to the job's session lets AQE handle skew in downstream joins.
            batch_df.createOrReplaceGlobalTempView(view)
            try:
                write_batch(self.spark.table(qualified_view), batch_id)
            finally:
                self.spark.catalog.dropGlobalTempView(view)

        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = (
            rows.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

"""Incremental Parquet tables written in numbered batches.

Each batch is written to its own folder and becomes visible once committed. Rewriting a batch
replaces that folder, and a batch depends only on earlier batches. Writes are therefore idempotent:
a stream can replay its last batch after a crash without losing or duplicating data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.functions.conditional import all_of
from carelake.session import create_empty_df, union_by_name
from carelake.sources import files, staging
from carelake.sources.schemas import BOOLEAN, LONG, struct_type
from carelake.sources.workspace import materialize

BATCH_COLUMN = "batch"
TOMBSTONE_COLUMN = "removed"
BATCHES_PER_SNAPSHOT = 32

_METADATA_FILE = "_table.json"


def _create_or_validate_metadata(
    spark: SparkSession, path: str, schema: StructType, key: list[str] | None
) -> None:
    """Write a new table's schema and key, or validate them against the existing metadata."""
    expected = {"columns": schema.simpleString(), "key": key}
    metadata_path = f"{path}/{_METADATA_FILE}"
    existing = files.read_json(spark, metadata_path)
    if existing is None:
        files.write_json(spark, metadata_path, expected)
    elif existing != expected:
        raise ValueError(
            f"The table at {path} was created as {existing}, not as {expected}"
        )


def _build_key_range_filter(keys_df: DataFrame) -> Column:
    ranges = keys_df.agg(
        *(F.struct(F.min(name), F.max(name)) for name in keys_df.columns)
    ).first()
    return all_of(
        F.col(name).between(*bounds) for name, bounds in zip(keys_df.columns, ranges)
    )


class AppendTable:
    """An append-only table written in batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._written: set[int] = set()

    def create(self) -> AppendTable:
        """Create an empty table if it does not exist."""
        _create_or_validate_metadata(self.spark, self.path, self.schema, key=None)
        return self

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        folders = files.find_folders_with_marker(
            self.spark, self.path, files.SUCCESS_MARKER
        )
        batch_ids = sorted(
            int(folder.removeprefix(f"{BATCH_COLUMN}=")) for folder in folders
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, replacing the output of any previous attempt."""
        staging.move_to_replaced(self.spark, self.path, f"{BATCH_COLUMN}={batch_id}")
        writer = files.create_table_writer(df.select(*self.schema.names))
        writer.partitionBy(*self.partition_by).parquet(self.folder(batch_id))
        self._written.add(batch_id)

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's folder."""
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def retire(self, before: int) -> None:
        """Delete batches with an ID below ``before``, but only those written by this instance."""
        for batch_id in sorted(
            batch_id for batch_id in self._written if batch_id < before
        ):
            files.remove(self.spark, self.folder(batch_id))
            self._written.remove(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID below ``before``."""
        return self.read_batches(self.batches(before)).drop(BATCH_COLUMN)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch ID column."""
        schema = StructType([*self.schema, *struct_type(batch=LONG)])
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids)).select(*schema.names)


class UpsertTable:
    """A merge-on-read table with one row per key, where each batch writes only changed rows.

    Reads return the latest version of each key. Every ``snapshot_every`` batches, the changes are
    compacted into a snapshot, which limits the number of batches a read has to merge. Compaction
    deletes only data superseded by the previous snapshot, giving active readers time to finish.
    Files are sorted by ``cluster_by`` to enable data skipping on those columns.

    ``unit`` lists key columns defining groups of rows that a batch always replaces or deletes as a
    whole. Reads then need only the latest batch of each changed group and avoid aggregating by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int = BATCHES_PER_SNAPSHOT,
        cluster_by: Sequence[str] = (),
        unit: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self.cluster_by = cluster_by
        self.unit = list(unit)
        storage_schema = StructType([*schema, *struct_type(removed=BOOLEAN)])
        self._changes = AppendTable(spark, f"{path}/changes", storage_schema)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", storage_schema)

    def create(self) -> UpsertTable:
        """Create an empty table if it does not exist."""
        _create_or_validate_metadata(self.spark, self.path, self.schema, self.key)
        return self

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return max(self._changes.batches(), default=-1) + 1

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key. A row with ``removed`` set is a tombstone that deletes its key."""
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        self._changes.append(self._clustered(df), batch_id)
        previous_snapshot_ids, change_ids = self._parts(batch_id + 1)
        if len(change_ids) >= self.snapshot_every:
            snapshot_df = self.read(batch_id + 1).withColumn(
                TOMBSTONE_COLUMN, F.lit(False)
            )
            self._snapshots.append(self._clustered(snapshot_df), batch_id)
            for snapshot_id in previous_snapshot_ids:
                self._snapshots.retire(before=snapshot_id)
                self._changes.retire(before=snapshot_id + 1)

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.cluster_by) if self.cluster_by else df

    def stored_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a recent batch."""
        return (
            self._changes.read_batches([batch_id])
            .where(~F.col(TOMBSTONE_COLUMN))
            .select(*self.schema.names)
        )

    def withdraw(self, batch_id: int) -> None:
        """Roll back a batch attempt by moving its output aside, so the batch ID can be reused."""
        for table in (self._snapshots, self._changes):
            staging.move_to_replaced(
                self.spark, table.path, f"{BATCH_COLUMN}={batch_id}"
            )

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        narrowed: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current state of the table, or its state prior to batch ``before``.

        ``matching`` contains values for some or all key columns. Only matching rows are merged and
        returned, and the scan skips data outside their min/max range. ``narrowed`` is an additional
        pre-merge filter; if it keeps a version of a key, it must also keep all later versions.
        """
        snapshot_ids, change_ids = self._parts(before)
        versions_df = union_by_name(
            [
                self._snapshots.read_batches(snapshot_ids),
                self._changes.read_batches(change_ids),
            ]
        )
        if narrowed is not None and (snapshot_ids or change_ids):
            versions_df = narrowed(versions_df)
        if matching is not None and (snapshot_ids or change_ids):
            versions_df = versions_df.where(_build_key_range_filter(matching))
            versions_df = versions_df.join(matching, matching.columns, "left_semi")
        delta_ids = [*snapshot_ids, *change_ids][1:]
        if delta_ids and self.unit:
            changed_groups = versions_df.where(
                F.col(BATCH_COLUMN) >= delta_ids[0]
            ).groupBy(*self.unit)
            latest_df = materialize(
                changed_groups.agg(F.max(BATCH_COLUMN).alias("newest"))
            )
            versions_df = versions_df.join(latest_df, self.unit, "left")
            versions_df = versions_df.where(
                F.col(BATCH_COLUMN) == F.coalesce("newest", BATCH_COLUMN)
            )
        elif delta_ids:
            values = F.struct(
                *(name for name in versions_df.columns if name not in self.key)
            )
            latest_df = versions_df.groupBy(*self.key).agg(
                F.max_by(values, BATCH_COLUMN).alias("newest")
            )
            versions_df = latest_df.select(*self.key, "newest.*")
        return versions_df.where(~F.col(TOMBSTONE_COLUMN)).select(*self.schema.names)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        change_ids = self._changes.batches(before)
        return snapshot_ids, [
            batch_id
            for batch_id in change_ids
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether an append or upsert table exists at the path."""
    return files.read_json(spark, f"{path}/{_METADATA_FILE}") is not None


def open_table(spark: SparkSession, path: str) -> AppendTable | UpsertTable:
    """Open an existing table, taking its type and schema from its metadata."""
    metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
    if metadata is None:
        raise LookupError(f"There is no table at {path}")
    schema = StructType.fromDDL(metadata["columns"])
    key = metadata["key"]
    return (
        UpsertTable(spark, path, schema, key)
        if key
        else AppendTable(spark, path, schema)
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of an append or upsert table, even while a stream is writing to it."""
    return open_table(spark, path).read()

"""Tables bucketed by account so that aggregations and joins need no shuffle.

Skewed accounts, which would each fill much of a bucket, are written to unbucketed files in the
same folder. Any Parquet or ORC reader still sees the complete table there.

Spark only supports bucketed reads and writes through its catalog, so each operation registers a
uniquely named external table and drops it afterwards.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.sources import files

BUCKET_KEY = "account_id"
# A single task deduplicates and sorts each bucket, using many times its on-disk size in memory.
# The row limit bounds narrow tables, which compress best; the byte limit bounds wide tables.
BUCKET_ROWS = 750_000
TARGET_BUCKET_BYTES = 16 << 20

_LAYOUT_FILE = "_buckets.json"
# Spark suffixes bucketed file names with ``_NUMBER.cNNN`` and unbucketed ones with ``-cNNN``.
_BUCKET_FILES = "part-*_*"
_OTHER_FILES = "part-*-c[0-9][0-9][0-9].*"


class Bucketed(NamedTuple):
    """A table split by account into ``count`` buckets and an unbucketed part for skewed keys."""

    count: int
    regular: DataFrame
    heavy: DataFrame | None

    def whole(self) -> DataFrame:
        """Return the union of the bucketed and skewed rows."""
        return self.regular if self.heavy is None else self.regular.union(self.heavy)


def estimate_bucket_count(rows: DataFrame, folder: str) -> int:
    """Estimate the number of buckets or range partitions from a table's row count and size."""
    total_bytes = files.get_total_bytes(rows.sparkSession, folder)
    return math.ceil(max(rows.count() / BUCKET_ROWS, total_bytes / TARGET_BUCKET_BYTES))


def split(rows: DataFrame, count: int) -> Bucketed:
    """Split out accounts larger than half an average bucket; there are fewer than ``2 * count``."""
    skewed_counts_df = (
        rows.groupBy(BUCKET_KEY)
        .count()
        .where(2 * count * F.col("count") > rows.count())
    )
    skewed_keys = skewed_counts_df.agg(F.collect_list(BUCKET_KEY)).first()[0]
    is_skewed = F.col(BUCKET_KEY).isin(skewed_keys).eqNullSafe(True)
    regular_df = rows.where(~is_skewed).repartition(count, BUCKET_KEY)
    return Bucketed(count, regular_df, rows.where(is_skewed) if skewed_keys else None)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write(table: Bucketed, path: str, table_format: str) -> None:
    """Write a new table with one sorted file per bucket. The table must not already exist."""
    spark = table.regular.sparkSession
    writer = (
        files.create_table_writer(table.regular)
        .bucketBy(table.count, BUCKET_KEY)
        .sortBy(BUCKET_KEY)
    )
    with _temp_table_name(spark) as name:
        writer.saveAsTable(name, table_format, path=path)
    # An empty table produces no bucket files, so write an empty file to preserve the schema.
    unbucketed_df = table.regular.limit(0) if table.heavy is None else table.heavy
    if table.heavy is not None or not files.has_glob_match(spark, path, _BUCKET_FILES):
        files.create_table_writer(unbucketed_df).mode("append").save(path, table_format)
    layout = {"buckets": table.count, "heavy": table.heavy is not None}
    files.write_json(
        spark,
        f"{path}/{_LAYOUT_FILE}",
        layout | {"columns": unbucketed_df.schema.jsonValue()},
    )


def read(spark: SparkSession, path: str, table_format: str) -> Bucketed | None:
    """Read a table written by :func:`write`, or return None if it has no bucket layout file."""
    layout = files.read_json(spark, f"{path}/{_LAYOUT_FILE}")
    if layout is None:
        return None
    schema = StructType.fromJson(layout["columns"]).toNullable()
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING {table_format}"
            f" OPTIONS (path '{escaped_path}', pathGlobFilter '{_BUCKET_FILES}')"
            f" CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {layout['buckets']} BUCKETS"
        )
        # Strip the table qualifier from the columns; otherwise a union would lose the bucketing.
        regular_df = spark.table(name).toDF(*schema.names)
    if not layout["heavy"]:
        return Bucketed(layout["buckets"], regular_df, None)
    skewed_df = spark.read.load(path, table_format, schema, pathGlobFilter=_OTHER_FILES)
    return Bucketed(layout["buckets"], regular_df, skewed_df)

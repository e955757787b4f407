"""Run vectorized functions inside Spark tasks on size-bounded Arrow batches.

These functions take Arrow arrays and return a dict that maps column names to NumPy arrays, Arrow
arrays or lists. This module casts the results to the declared schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.llm import arrays
from carelake.session import apply_defaults, add_library_to_worker_path

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

# Vectorized code uses tens of bytes per byte of text and is fastest when it fits in the CPU cache.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_KEYS_PER_TASK = 2_000_000


def _configure_session(spark: SparkSession) -> None:
    """Set a default Arrow batch size limit and make this library importable by local workers."""
    apply_defaults(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    add_library_to_worker_path(spark)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def _split_batch(batch: pa.RecordBatch) -> Batches:
    """Split a batch into chunks of bounded text size, regardless of the cluster's batch size."""
    row_bytes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, stop in pairwise(
        arrays.run_offsets(arrays.lengths_to_offsets(row_bytes)[:-1] // BATCH_BYTES)
    ):
        yield batch.slice(start, stop - start)


def numbers(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of each batch as tuples, for inherently sequential logic."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def map_partitions(
    rows: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``function`` to each partition's batches, producing any number of output batches."""
    _configure_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches: Batches) -> Batches:
        for columns in function(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return rows.mapInArrow(evaluate, schema)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``function`` to each batch, producing one output batch with any number of rows."""
    return map_partitions(rows, lambda batches: map(function, batches), schema)


def _whole_groups(batches: Batches, key: str) -> Batches:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = arrays.run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (buffered and buffered[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but each batch contains only complete, contiguous groups.

    Unlike ``applyInArrow``, this processes many small groups in one call. The caller must bound
    the group size. The key must be a non-null integer column.
    """
    grouped = rows.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        grouped, lambda batches: map(function, _whole_groups(batches, key)), schema
    )


def count_keys(
    rows: DataFrame, extract_keys: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return the exact ``count`` of each extracted 64-bit ``key``, using map-side aggregation."""

    def merge_counts(batch_counts: list[tuple[np.ndarray, np.ndarray]]) -> Columns:
        keys, counts = arrays.sum_by_key(*map(np.concatenate, zip(*batch_counts)))
        return {"key": keys, "count": counts}

    def count_partition(batches: Batches) -> Iterator[Columns]:
        batch_counts = []
        for batch in batches:
            batch_counts.append(np.unique(extract_keys(batch), return_counts=True))
            if sum(len(keys) for keys, _ in batch_counts) > _MAX_KEYS_PER_TASK:
                yield merge_counts(batch_counts)
                batch_counts = []
        if batch_counts:
            yield merge_counts(batch_counts)

    partial_counts = map_partitions(rows, count_partition, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_columns(
    rows: DataFrame,
    function: Callable[..., Columns],
    schema: str,
    *inputs: Column | str,
) -> DataFrame:
    """Add or replace columns using a vectorized function that returns one row per input row.

    Only the input columns are serialized to Python, and the existing partitioning is preserved.
    """
    _configure_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(*columns: pa.Array) -> pa.Array:
        input_batch = pa.record_batch(
            list(columns), [str(index) for index in range(len(columns))]
        )
        results = [
            _to_record_batch(function(*chunk.columns), arrow_schema)
            for chunk in _split_batch(input_batch)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a downstream filter.
    computed = F.arrow_udf(evaluate, spark_schema).asNondeterministic()(*inputs)
    struct_col = unique_column_name(rows, "computed")
    new_columns = {name: F.col(struct_col)[name] for name in spark_schema.names}
    return (
        rows.withColumn(struct_col, computed).withColumns(new_columns).drop(struct_col)
    )


def sample_labels(labels: DataFrame, label: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows of ``doc_id`` and boolean ``label``, selected by id hash.

    Rows with a null id or label are dropped. If a document has several labels, the minimum is used.
    """
    non_null = labels.select(
        "doc_id", F.col(label).cast("boolean").alias("label")
    ).dropna()
    deduplicated = non_null.groupBy("doc_id").agg(F.min("label").alias("label"))
    return deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)

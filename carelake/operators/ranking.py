"""Skew-tolerant ranking and row numbering that avoid processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.sources.workspace import materialize

SortOrder = Sequence[Column | str]

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key, using partial aggregation."""
    non_key_struct = F.struct(*(name for name in df.columns if name != key))
    first_df = df.groupBy(key).agg(F.min_by(non_key_struct, order_col).alias("first"))
    return first_df.select(key, "first.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int | None
) -> DataFrame:
    """Return the first ``limit`` rows per group (all if ``None``) with a 1-based ``position``.

    Spark applies a small limit both before and after the shuffle, so a large group shuffles at most
    ``limit`` rows per input partition. Above the pushdown threshold, all rows are numbered first.
    """
    if limit is None:
        return with_group_row_number(df, group_cols, order_by)
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > pushdown_threshold:
        return with_group_row_number(df, group_cols, order_by).where(
            F.col("position") <= limit
        )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_df = df.withColumn("position", row_number).where(F.col("position") <= limit)
    return top_df.withColumn("position", F.col("position").cast("long"))


def top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``position``, numbering only those rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(limit).withColumn("position", row_number)


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_slice`` and the row index ``_row``.

    Range boundaries are sampled, so the result is materialized to keep repeated reads consistent.
    """
    row_index = F.monotonically_increasing_id() % _IDS_PER_PARTITION
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_slice": F.spark_partition_id(), "_row": row_index})
    )


def with_global_row_number(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a 1-based ``position`` across the whole DataFrame. ``order_by`` must have no ties.

    Each range partition is numbered independently, then offset by the row counts of the preceding
    partitions. Only those counts, one row per partition, go through one task and are broadcast.
    """
    partitioned_df = _range_partition(df, order_by)
    offset = F.sum("count").over(Window.orderBy("_slice")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy("_slice")
        .count()
        .select("_slice", offset.alias("_before"))
    )
    position = (F.col("_before") + F.col("_row") + 1).alias("position")
    return partitioned_df.join(F.broadcast(offsets_df), "_slice").select(
        *df.columns, position
    )


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    *,
    size: str | None = None,
    following: tuple[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each group. ``order_by`` must have no ties.

    ``size`` names an output column for the group's row count. ``following`` is an
    ``(output column, source column)`` pair that adds the source value from the group's next row.

    Range partitioning by group and sort order splits a large group into segments of bounded size.
    Each segment is numbered independently, then adjusted using the group's other segments.
    """
    partitioned_df = _range_partition(df, [*group_cols, *order_by]).withColumn(
        "_group", F.struct(*group_cols)
    )
    first_value = F.min_by(following[1], "_row") if following else F.lit(None)
    segments_df = partitioned_df.groupBy("_group", "_slice").agg(
        F.count("*").alias("rows"), first_value.alias("leading")
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    boundary_cols = {
        "_before": F.sum("rows").over(group_window) - F.col("rows"),
        "_size": F.sum("rows").over(group_window.rowsBetween(*_UNBOUNDED_FRAME)),
        "_next": F.lead("leading").over(group_window),
    }
    # Only groups that span partitions need adjusting, so at most two rows per partition remain.
    boundaries_df = segments_df.withColumns(boundary_cols).where(
        F.col("rows") < F.col("_size")
    )
    boundaries_df = F.broadcast(
        boundaries_df.select("_group", "_slice", *boundary_cols)
    )

    segment_window = Window.partitionBy("_slice", *group_cols).orderBy("_row")
    row_number = F.row_number().over(segment_window)
    segment_size = F.count("*").over(segment_window.rowsBetween(*_UNBOUNDED_FRAME))
    new_cols = {"position": F.coalesce("_before", F.lit(0)) + row_number}
    if size:
        new_cols[size] = F.coalesce("_size", segment_size)
    if following:
        output_col, source_col = following
        next_in_segment = F.lead(source_col).over(segment_window)
        new_cols[output_col] = F.when(
            row_number < segment_size, next_in_segment
        ).otherwise(F.col("_next"))
    numbered_df = partitioned_df.join(
        boundaries_df, ["_group", "_slice"], "left"
    ).withColumns(new_cols)
    return numbered_df.select(*df.columns, *new_cols)

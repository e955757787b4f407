"""Curate raw tables by deduplicating rows and parsing dates and timestamps."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from carelake.functions.temporal import parse_date, parse_time
from carelake.sources import buckets
from carelake.sources.buckets import Bucketed
from carelake.sources.schemas import CARE_TABLES, DATE, TIMESTAMP


class TemporalField(NamedTuple):
    """A date or timestamp field, either top-level or nested in the array column ``within``."""

    name: str
    kind: DataType
    within: str | None = None

    @property
    def path(self) -> str:
        """The dot-separated path of the field."""
        return f"{self.within}.{self.name}" if self.within else self.name

    def parse(self, column: Column | str) -> Column:
        """Parse a raw string column as a date or timestamp, returning null for invalid values."""
        return parse_date(column) if self.kind == DATE else parse_time(column)

    def parse_within(self, element: Column) -> Column:
        """Return the array element with this field parsed."""
        return element.withField(self.name, self.parse(element[self.name]))


def get_temporal_fields(table: str, actual_schema: StructType) -> list[TemporalField]:
    """Return a care table's declared date and timestamp fields that exist in ``actual_schema``."""
    temporal_fields = []
    for column in CARE_TABLES[table].schema:
        if column.name not in actual_schema.names:
            continue
        if column.dataType in (DATE, TIMESTAMP):
            temporal_fields.append(TemporalField(column.name, column.dataType))
        elif isinstance(column.dataType, ArrayType):
            nested_names = actual_schema[column.name].dataType.elementType.names
            temporal_fields += [
                TemporalField(field.name, field.dataType, column.name)
                for field in column.dataType.elementType
                if field.dataType in (DATE, TIMESTAMP) and field.name in nested_names
            ]
    return temporal_fields


def parse_temporal_fields(raw_df: DataFrame, table: str) -> DataFrame:
    """Parse a care table's dates and timestamps. Invalid values become null; no rows are dropped."""
    parsed_cols = {}
    for field in get_temporal_fields(table, raw_df.schema):
        if field.within:
            array_col = parsed_cols.get(field.within, field.within)
            parsed_cols[field.within] = F.transform(array_col, field.parse_within)
        else:
            parsed_cols[field.name] = field.parse(field.name)
    return raw_df.withColumns(parsed_cols) if parsed_cols else raw_df


def curate(
    raw_df: DataFrame, table: str, *, clustered: bool = False, ranges: int | None = None
) -> DataFrame:
    """Deduplicate a raw table and parse its dates and timestamps.

    Deduplication runs before parsing because two rows with different invalid dates are distinct
    records, even though both dates parse to null.

    For tables that will be persisted, ``clustered`` makes the deduplication shuffle range-partition
    by account. Downstream rollups then benefit from map-side aggregation, and single-account
    lookups skip nearly all files. A very large account can span multiple files. If ``ranges`` is
    omitted, Spark chooses the partition count, up to ``spark.sql.shuffle.partitions``.
    """
    spec = CARE_TABLES[table]
    if not (clustered and spec.cluster_by):
        return parse_temporal_fields(
            raw_df.distinct() if spec.repeats else raw_df, table
        )
    sort_cols = [
        name for name in (*spec.cluster_by, spec.key) if name in raw_df.columns
    ]
    partitioned_df = raw_df.repartitionByRange(
        *([ranges] if ranges else []), *sort_cols
    )
    return parse_temporal_fields(
        partitioned_df.distinct().sortWithinPartitions(*sort_cols), table
    )


def curate_bucketed(raw_df: DataFrame, table: str, num_buckets: int) -> Bucketed:
    """Curate a table bucketed by account, using one shuffle for bucketing and deduplication."""
    _, regular_df, skewed_df = buckets.split(raw_df, num_buckets)
    clustered_df = (
        None
        if skewed_df is None
        else curate(skewed_df, table, clustered=True, ranges=num_buckets)
    )
    return Bucketed(num_buckets, curate(regular_df, table), clustered_df)

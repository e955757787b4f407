"""Data quality reports: date and time conversion, referential integrity and column checksums."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from carelake.functions.conditional import any_of
from carelake.functions.temporal import utc_midnight
from carelake.session import create_literal_df, union_by_name
from carelake.sources.curation import TemporalField, get_temporal_fields
from carelake.sources.schemas import (
    CARE_TABLES,
    DATE,
    FOREIGN_KEYS,
    NESTED_TABLES,
    DOUBLE,
    STRING,
    ForeignKey,
    struct_type,
)
from carelake.sources.tables import Tables


def _cells(
    fields: Sequence[TemporalField], value_fn: Callable[[TemporalField, Column], Column]
) -> Column:
    """Build an array of (column_name, value) structs, one per date or time value in a row."""

    def build_cell(field: TemporalField, source: Column) -> Column:
        return F.struct(
            F.lit(field.path).alias("column_name"),
            value_fn(field, source).alias("value"),
        )

    def build_field_cells(field: TemporalField) -> Column:
        if field.within is None:
            return F.array(build_cell(field, F.col(field.name)))
        return F.coalesce(
            F.transform(field.path, lambda source: build_cell(field, source)), F.array()
        )

    return F.concat(*map(build_field_cells, fields))


def _to_timestamp(field: TemporalField, typed: Column) -> Column:
    return utc_midnight(typed) if field.kind == DATE else typed


def _is_unparseable(field: TemporalField, text: Column) -> Column:
    return text.isNotNull() & field.parse(text).isNull()


def _has_unparseable_value(field: TemporalField) -> Column:
    if field.within is None:
        return _is_unparseable(field, F.col(field.name))
    return F.exists(field.path, lambda text: _is_unparseable(field, text))


def build_conversion_report(
    spark: SparkSession,
    landed: Mapping[str, DataFrame],
    curated: Mapping[str, DataFrame],
) -> DataFrame:
    """Report the value count, null count and range of each curated date and time column.

    ``bad_count`` is the number of nulls caused by unparseable strings. Only the few landed rows
    that contain such strings are shuffled for deduplication.
    """
    column_keys, observations = [], []
    for name, raw_df in landed.items():
        fields = get_temporal_fields(name, raw_df.schema)
        if not fields:
            continue
        column_keys += [(name, field.path) for field in fields]
        spec = CARE_TABLES[name]
        table_name = F.lit(name).alias("table_name")
        values_df = curated[name].select(
            table_name, F.inline(_cells(fields, _to_timestamp))
        )
        dedup_keys = [spec.key] if spec.key else raw_df.columns
        unparseable_df = (
            raw_df.where(any_of(map(_has_unparseable_value, fields)))
            .select(*dedup_keys, _cells(fields, _is_unparseable).alias("cells"))
            .distinct()
            .select(table_name, F.inline("cells"))
            .where(F.col("value"))
        )
        observations += [
            values_df.withColumn("curated", F.lit(True)),
            unparseable_df.drop("value").withColumn("curated", F.lit(False)),
        ]
    all_columns_df = create_literal_df(
        spark, column_keys, struct_type(table_name=STRING, column_name=STRING)
    )
    return (
        union_by_name([all_columns_df, *observations])
        .groupBy("table_name", "column_name")
        .agg(
            F.count_if("curated").alias("value_count"),
            (F.count_if("curated") - F.count("value")).alias("null_count"),
            F.count_if(~F.col("curated")).alias("bad_count"),
            F.min("value").alias("earliest"),
            F.max("value").alias("latest"),
        )
    )


def _resolve_landed_column(fk: ForeignKey) -> tuple[str, str] | None:
    """Return the landed table and column of a foreign key, or None if it cannot have orphans."""
    if fk.child in CARE_TABLES:
        return fk.child, fk.column
    nested_spec = NESTED_TABLES.get(fk.child)
    if nested_spec and nested_spec.parent != fk.parent:
        return nested_spec.parent, f"{nested_spec.column}.{fk.column}"
    return None


def relationship_audit(tables: Tables) -> DataFrame:
    """Count child rows, null keys and orphans for each foreign key in the landed tables.

    Child rows are aggregated by key before the join to the parents, so hot keys cause no skew.
    """
    foreign_keys = {
        name: fk for fk in FOREIGN_KEYS if (name := _resolve_landed_column(fk))
    }
    child_cols = ["child_table", "child_column"]
    child_keys_df = union_by_name(
        tables.rows(fk.child, fk.column)
        .select(F.lit(table), F.lit(column), F.lit(fk.parent), fk.column)
        .toDF(*child_cols, "parent", "key")
        for (table, column), fk in foreign_keys.items()
    )
    parent_keys_df = union_by_name(
        tables.rows(parent, F.lit(parent), key, F.lit(True)).toDF(
            "parent", "key", "found"
        )
        for parent, key in {
            fk.parent: fk.column for fk in foreign_keys.values()
        }.items()
    )
    key_counts_df = (
        child_keys_df.groupBy(*child_cols, "parent", "key")
        .count()
        .join(parent_keys_df, ["parent", "key"], "left")
    )
    all_fks_df = create_literal_df(
        tables.spark, foreign_keys, struct_type(child_table=STRING, child_column=STRING)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    is_orphan = F.col("key").isNotNull() & F.col("found").isNull()
    return (
        union_by_name([key_counts_df, all_fks_df])
        .groupBy(*child_cols)
        .agg(
            count_rows_where(F.lit(True)).alias("child_rows"),
            count_rows_where(F.col("key").isNull()).alias("null_keys"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def _summarize_columns(
    table_name: str, df: DataFrame, prefix: str = ""
) -> Iterator[DataFrame]:
    summaries = []
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            yield from _summarize_columns(
                table_name, df.select(F.inline(field.name)), f"{field.name}."
            )
            continue
        measure = (
            F.length(field.name) if field.dataType == STRING else F.col(field.name)
        )
        exact_measure = measure.cast(
            "decimal(28,8)" if field.dataType == DOUBLE else "long"
        )
        summaries.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(prefix + field.name).alias("column_name"),
                F.count("*").alias("value_count"),
                F.count_if(F.isnull(field.name)).alias("null_count"),
                F.zeroifnull(F.sum(exact_measure).cast("double")).alias("total"),
            )
        )
    yield df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))


def build_content_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the value count, null count and checksum of each column and nested array field.

    The ``total`` checksum sums numbers, true booleans or string lengths, and is used to reconcile
    copies of a table.
    """
    return union_by_name(
        summary
        for name, df in tables.items()
        for summary in _summarize_columns(name, df)
    )

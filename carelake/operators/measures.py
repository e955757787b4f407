"""Business measures, grouped and filtered along many-to-one relationships.

A field is written ``table.column``. Filters and groupings propagate from the one side of a
relationship to the many side. A row with no matching parent is kept and grouped under null.

Every measure is built from additive integer base aggregates, which are rolled up one relationship
at a time: all inputs with the same remaining join path are unioned, pre-aggregated by foreign key,
and only then joined to the parent. This avoids join fan-out, joins each dimension once, and reduces
a skewed account, customer or area key to one row per group before the join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.conditional import all_of, any_of
from carelake.operators.churn_rules import HIGH
from carelake.operators.joins import lookup
from carelake.session import union_by_name
from carelake.sources.schemas import CHURN_SCORES, FOREIGN_KEYS, ForeignKey
from carelake.sources.tables import Tables

# Display formats, as spreadsheet number patterns.
COUNT, MONEY, PERCENT = "#,0", "$#,0.00", "0.0%"


class BaseAggregate(NamedTuple):
    """An additive integer aggregate over one table.

    ``rows`` counts rows, ``values`` counts a column's non-null values, ``distinct`` counts its
    distinct values, and ``thousandths`` sums its values scaled by 1000. ``only`` is an equality
    filter, given as (column, value), that overrides any filter or grouping on the same column.
    """

    table: str
    kind: Literal["rows", "values", "distinct", "thousandths"]
    column: str | None = None
    only: tuple[str, object] | None = None

    @property
    def name(self) -> str:
        """The name of the column that holds this aggregate."""
        return "__".join(
            map(str, (self.table, self.kind, self.column, *(self.only or ())))
        )

    @property
    def overridden_field(self) -> str | None:
        """The field on which this aggregate ignores filters and groupings."""
        return f"{self.table}.{self.only[0]}" if self.only else None

    def contribution(self) -> Column:
        """Return each row's input to the aggregate, before ``distinct`` values are deduplicated."""
        value = F.lit(1) if self.kind == "rows" else F.col(self.column)
        if self.only:
            value = F.when(F.col(self.only[0]) == self.only[1], value)
        increment = (
            F.rint(value * 1000) if self.kind == "thousandths" else value.isNotNull()
        )
        return increment.cast("long")


class Measure(NamedTuple):
    """A base aggregate, or the ratio of two, with its display format."""

    display_format: str
    numerator: BaseAggregate
    denominator: BaseAggregate | None = None

    @property
    def tallies(self) -> tuple[BaseAggregate, ...]:
        """The base aggregates this measure depends on."""
        return (
            (self.numerator, self.denominator)
            if self.denominator
            else (self.numerator,)
        )

    def value(self) -> Column:
        """Compute the measure from its aggregates. Empty input gives 0 for counts, else null."""
        total = F.col(self.numerator.name)
        scale = 1000 if self.numerator.kind == "thousandths" else 1
        if self.denominator:
            return F.try_divide(total, F.col(self.denominator.name) * scale)
        return F.coalesce(total, F.lit(0)) if scale == 1 else total / scale


def _count_measure(table: str, condition: tuple[str, object] | None = None) -> Measure:
    return Measure(COUNT, BaseAggregate(table, "rows", only=condition))


def _money_measure(
    table: str, column: str, condition: tuple[str, object] | None = None
) -> Measure:
    return Measure(MONEY, BaseAggregate(table, "thousandths", column, condition))


def _mean_measure(table: str, column: str, display_format: str) -> Measure:
    total = BaseAggregate(table, "thousandths", column)
    count = BaseAggregate(table, "values", column)
    return Measure(display_format, total, count)


_OFFER_COUNT = BaseAggregate("fact_offer", "rows")
_ACCEPTED_OFFER_COUNT = BaseAggregate("fact_offer", "rows", only=("status", "accepted"))

HEADLINE_MEASURES = {
    "customer_count": _count_measure("dim_customer"),
    "active_accounts": _count_measure("dim_account", ("status", "active")),
    "suspended_accounts": _count_measure("dim_account", ("status", "suspended")),
    "monthly_recurring_revenue": _money_measure(
        "fact_subscription", "mrc", ("status", "active")
    ),
    "total_billed": _money_measure("fact_invoice", "amount"),
    "open_balance": _money_measure("fact_invoice", "amount", ("paid", False)),
    "first_bill_count": _count_measure("fact_invoice", ("is_first_bill", True)),
    "high_risk_customers": Measure(
        COUNT,
        BaseAggregate(CHURN_SCORES, "distinct", "customer_id", ("risk_band", HIGH)),
    ),
    "avg_churn_probability": _mean_measure(CHURN_SCORES, "churn_probability", PERCENT),
    "avg_uptime_pct": _mean_measure("fact_daily_reading", "uptime_pct", "0.00"),
    "avg_csat": _mean_measure("fact_feedback", "csat", "0.0"),
    "offer_acceptance_rate": Measure(PERCENT, _ACCEPTED_OFFER_COUNT, _OFFER_COUNT),
}
MEASURES = {
    **HEADLINE_MEASURES,
    "subscriptions": _count_measure("fact_subscription", ("status", "active")),
    "offers": Measure(COUNT, _OFFER_COUNT),
    "accepted": Measure(COUNT, _ACCEPTED_OFFER_COUNT),
}


class UnreachableFieldError(ValueError):
    """Raised when no many-to-one join path leads from a measure's table to a field."""


class _JoinStep(NamedTuple):
    """A pending foreign key join and the fields reached through it."""

    column: str
    parent: str
    fields: tuple[str, ...]


_JoinPath = tuple[_JoinStep, ...]


def _get_table_name(field: str) -> str:
    return field.partition(".")[0]


def _get_column_alias(field: str) -> str:
    return field.replace(".", "__")


def _find_next_foreign_key(table: str, field: str) -> ForeignKey | None:
    """Return the first foreign key on the join path from ``table`` to ``field``, if any."""
    for foreign_key in FOREIGN_KEYS:
        if foreign_key.child != table:
            continue
        if foreign_key.parent == _get_table_name(field) or _find_next_foreign_key(
            foreign_key.parent, field
        ):
            return foreign_key
    return None


def _split_local_and_joined_fields(
    table: str, fields: Iterable[str]
) -> tuple[list[str], _JoinPath]:
    """Return the table's local fields and the first join steps needed to reach the others."""
    local_fields, fields_by_fk = [], defaultdict(list)
    for field in fields:
        if _get_table_name(field) == table:
            local_fields.append(field)
        elif fk := _find_next_foreign_key(table, field):
            fields_by_fk[fk].append(field)
        else:
            raise UnreachableFieldError(
                f"Measures of {table} cannot be sliced by {field}"
            )
    steps = (
        _JoinStep(fk.column, fk.parent, tuple(fk_fields))
        for fk, fk_fields in fields_by_fk.items()
    )
    return local_fields, tuple(sorted(steps))


def _count_joins(route: _JoinPath) -> int:
    """Count the joins needed to reach every field on the join path."""
    return sum(
        1 + _count_joins(_split_local_and_joined_fields(step.parent, step.fields)[1])
        for step in route
    )


def _alias_local_columns(fields: Iterable[str]) -> list[Column]:
    return [
        F.col(field.partition(".")[2]).alias(_get_column_alias(field))
        for field in fields
    ]


def _select_aggregate_inputs(
    tables: Tables,
    table: str,
    tallies: Sequence[BaseAggregate],
    keys: Sequence[str],
    local_fields: Sequence[str],
) -> DataFrame:
    """Select a table's aggregate inputs along with its foreign keys and local fields."""
    input_cols = [agg.column for agg in tallies if agg.column] + [
        agg.only[0] for agg in tallies if agg.only
    ]
    df = tables.rows(
        table, *dict.fromkeys([*keys, *input_cols]), *_alias_local_columns(local_fields)
    )
    grain = [*keys, *map(_get_column_alias, local_fields)]
    if distinct_cols := [agg.column for agg in tallies if agg.kind == "distinct"]:
        agg_exprs = (
            (F.max if agg.kind == "distinct" else F.sum)(agg.contribution()).alias(
                agg.name
            )
            for agg in tallies
        )
        df = df.groupBy(*dict.fromkeys([*grain, *distinct_cols])).agg(*agg_exprs)
    else:
        df = df.withColumns({agg.name: agg.contribution() for agg in tallies})
    return df.select(*grain, F.lit(1).alias("rows"), *(agg.name for agg in tallies))


def _sum_by_grain(
    df: DataFrame, grain: Iterable[str], sum_cols: Collection[str]
) -> DataFrame:
    return df.groupBy(*grain).agg(
        *(F.sum(c).alias(c) for c in df.columns if c in sum_cols)
    )


def _join_parent(
    tables: Tables, df: DataFrame, route: _JoinPath, sum_cols: Collection[str]
) -> tuple[DataFrame, _JoinPath]:
    """Pre-aggregate and join the path's first parent; return the result and the remaining path."""
    step, *other_steps = route
    parent_fields, next_steps = _split_local_and_joined_fields(step.parent, step.fields)
    keys = [step.column, *(next_step.column for next_step in next_steps)]
    parent_df = tables.rows(step.parent, *keys, *_alias_local_columns(parent_fields))
    grain = [name for name in df.columns if name not in sum_cols]
    df = _sum_by_grain(df, grain, sum_cols)
    # With one row per join key there is no skew, and the join can reuse the aggregate partitioning.
    if grain == [step.column]:
        joined = df.join(parent_df, step.column, "left")
    else:
        joined = lookup(df, parent_df, step.column)
    return joined.drop(step.column), tuple(sorted([*other_steps, *next_steps]))


def _build_field_filter(field: str, allowed: object) -> Column:
    values = allowed if isinstance(allowed, (list, tuple, set)) else [allowed]
    return any_of(F.col(_get_column_alias(field)).eqNullSafe(value) for value in values)


def _compute_totals(
    tables: Tables,
    source_tables: Collection[str],
    tallies: Collection[BaseAggregate],
    by: Sequence[str],
    where: Mapping[str, object],
) -> DataFrame:
    """Compute the base aggregates for every group that has a row in ``source_tables``."""
    sum_cols = {"rows", *(agg.name for agg in tallies)}
    pending = defaultdict(list)
    for table in source_tables:
        local_fields, route = _split_local_and_joined_fields(
            table, dict.fromkeys([*by, *where])
        )
        table_aggs = [agg for agg in tallies if agg.table == table]
        pending[route].append(
            _select_aggregate_inputs(
                tables, table, table_aggs, [step.column for step in route], local_fields
            )
        )
    # Process the longest join path first, so its output can share joins with the shorter paths.
    while route := max(pending, key=_count_joins):
        joined, remaining_route = _join_parent(
            tables, union_by_name(pending.pop(route)), route, sum_cols
        )
        pending[remaining_route].append(joined)
    predicate = all_of(
        _build_field_filter(field, allowed) for field, allowed in where.items()
    )
    return _sum_by_grain(
        union_by_name(pending[()]).where(predicate),
        map(_get_column_alias, by),
        sum_cols,
    ).drop("rows")


def _join_totals(result: DataFrame, totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join totals computed at a coarser grain onto each row of the result."""
    if not by:
        grand_totals = totals.select(F.struct("*")).scalar()
        return result.withColumn("overall", grand_totals).select(
            *result.columns, "overall.*"
        )
    renames = {
        _get_column_alias(field): f"coarse__{_get_column_alias(field)}" for field in by
    }
    join_condition = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in renames.items()
    ]
    return result.join(totals.withColumnsRenamed(renames), join_condition, "left").drop(
        *renames.values()
    )


def evaluate_measures(
    tables: Tables,
    measures: Iterable[str],
    by: Mapping[str, str] | None = None,
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    """Evaluate the named measures, returning one row per group or a single row if ungrouped.

    ``by`` maps output columns to the fields to group by. ``where`` maps fields to the value, or
    list of values, to keep. Each measure column carries its display format as metadata.
    """
    by, where, names = dict(by or {}), dict(where or {}), list(measures)
    if unknown := [name for name in names if name not in MEASURES]:
        raise ValueError(f"Unknown measures {unknown}; choose from {list(MEASURES)}")
    group_fields = list(dict.fromkeys(by.values()))
    aggs = list(dict.fromkeys(agg for name in names for agg in MEASURES[name].tallies))
    aggs_by_override = defaultdict(list)
    for agg in aggs:
        field = agg.overridden_field
        aggs_by_override[
            field if field in group_fields or field in where else None
        ].append(agg)

    source_tables = dict.fromkeys(agg.table for agg in aggs)
    result = _compute_totals(
        tables, source_tables, aggs_by_override.pop(None, []), group_fields, where
    )
    for field, override_aggs in aggs_by_override.items():
        other_groups = [group for group in group_fields if group != field]
        other_filters = {
            other: allowed for other, allowed in where.items() if other != field
        }
        totals = _compute_totals(
            tables, [_get_table_name(field)], override_aggs, other_groups, other_filters
        )
        result = _join_totals(result, totals, other_groups)
    return result.select(
        *(F.col(_get_column_alias(field)).alias(name) for name, field in by.items()),
        *(
            MEASURES[name]
            .value()
            .alias(name, metadata={"format": MEASURES[name].display_format})
            for name in names
        ),
    )


def format_measures(report: DataFrame) -> DataFrame:
    """Format each measure column as a string in its display format, such as ``$1,234.50``."""
    formatted_cols = {}
    for field in report.schema:
        if "format" in field.metadata:
            # Spark takes the size of a digit group from the pattern; spreadsheets always use three.
            pattern = field.metadata["format"].replace("#,0", "#,##0")
            formatted_cols[field.name] = F.call_function(
                "format_number", field.name, F.lit(pattern)
            )
    return report.withColumns(formatted_cols)

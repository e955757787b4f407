"""Conditional expressions and helpers for three-valued logic."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. Return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(flag: Column | str) -> Column:
    """Check whether the flag is true, treating null as false."""
    return as_column(flag).eqNullSafe(True)


def is_in(column: str, ids: str | Iterable[str]) -> Column:
    """Check whether the column matches a single ID or any ID in an iterable."""
    return F.col(column).isin([ids] if isinstance(ids, str) else list(ids))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs. The first match wins."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first)).otherwise(
        default
    )


def sum_rule_points(base: int, rules: Iterable[tuple[Column, Column | int]]) -> Column:
    """Add the points of every matching rule to ``base``. Null conditions do not match."""
    return sum(
        (F.when(cond, points).otherwise(0) for cond, points in rules), F.lit(base)
    )

"""Column expressions for arrays and maps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.numeric import to_hundredths


def array_of_non_nulls(*values: Column) -> Column:
    """Build an array of the non-null values, preserving their order."""
    return F.array_compact(F.array(*values))


def sorted_set(values: Column | str) -> Column:
    """Return the distinct non-null elements in ascending order."""
    return F.sort_array(F.array_distinct(F.array_compact(values)))


def length_of(values: Column | str) -> Column:
    """Return the array length, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0)).cast("long")


def exact_total(amounts: Column) -> Column:
    """Sum the non-null elements, exact to two decimals. Return 0 for a null or empty array."""
    zero = F.lit(0).cast("long")
    total = F.aggregate(
        amounts, zero, lambda acc, x: acc + F.coalesce(to_hundredths(x), zero)
    )
    return F.coalesce(total, zero) / 100


def map_code_to_label(
    code: Column, labels: Mapping[str, str], default: Column
) -> Column:
    """Look up the label for a code, falling back to ``default`` for unmapped codes."""
    if not labels:
        return default
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.coalesce(F.try_element_at(label_map, code), default)

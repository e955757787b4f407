"""Exact arithmetic on amounts and measurements.

Source values are doubles with at most two decimals. Summing them as integer hundredths makes sums,
means and thresholds independent of the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.conditional import as_column

_DOUBLE_PRECISION_BITS = 53


def to_hundredths(value: Column | str) -> Column:
    """Convert a two-decimal number to integer hundredths, e.g. dollars to cents."""
    return F.rint(as_column(value) * 100).cast("long")


def exact_sum(value: Column | str) -> Column:
    """Aggregate: sum the non-null values, exact to two decimals; null if there are none."""
    return F.sum(to_hundredths(value)) / 100


def exact_mean(value: Column | str) -> Column:
    """Aggregate: average the non-null values using an exact sum; null if there are none."""
    return F.try_divide(F.sum(to_hundredths(value)), F.count(value) * 100)


def exact_difference(left: Column | str, right: Column | str) -> Column:
    """Subtract ``right`` from ``left``, exact to two decimals."""
    return (to_hundredths(left) - to_hundredths(right)) / 100


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers as decimals, rounding half away from zero; null on division by zero."""
    ratio = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(ratio, places).cast("double")


def percent_of(amount: Column | str, percent: int) -> Column:
    """Compute an integer percentage of an amount, rounded half away from zero to the cent."""
    return rounded_ratio(to_hundredths(amount) * percent, F.lit(100 * 100), 2)


def rounded_mean(value: Column | str, places: int) -> Column:
    """Aggregate: compute the exact mean of the non-null values, rounded half away from zero."""
    return rounded_ratio(F.sum(to_hundredths(value)), F.count(value) * 100, places)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``. Null becomes ``upper``."""
    return F.greatest(F.least(value, F.lit(upper)), F.lit(lower))


def logistic(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-as_column(log_odds)))


def whole_percent(probability: Column | str) -> Column:
    """Convert a probability to an integer percentage, rounding half up."""
    return to_hundredths(F.round(probability, 2))


def stable_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing the arguments.

    Different salts give independent draws, even with the same key and seed.
    """
    hashed = F.xxhash64(F.lit(seed), F.lit(salt), key)
    bits = F.shiftrightunsigned(hashed, 64 - _DOUBLE_PRECISION_BITS)
    return bits / float(2**_DOUBLE_PRECISION_BITS)

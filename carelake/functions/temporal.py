"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.conditional import as_column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_PATTERN = _DAY_PATTERN + r"\z"
_TIME_PATTERN = _DAY_PATTERN + r" [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
_MIN_DAYS_IN_MONTH = 28


def parse_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` as a date. Return null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss]`` as a UTC timestamp. Return null for anything else."""
    text = as_column(text)
    utc_text = F.concat(F.rpad(text, len("yyyy-MM-dd HH:mm:ss"), ":00"), F.lit("Z"))
    return F.when(text.rlike(_TIME_PATTERN), utc_text.try_cast("timestamp"))


def time_slot(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return F.timestamp_seconds(time_slot(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of the date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def monthly_anchor(day: Column | str) -> Column:
    """Cap the date's day of month at 28 so that it recurs in every month."""
    return F.date_sub(day, F.greatest(F.dayofmonth(day) - _MIN_DAYS_IN_MONTH, F.lit(0)))


def whole_months_between(anchor: Column | str, day: Column | str) -> Column:
    """Count full months from a monthly anchor to a date; negative for dates before the anchor."""
    months = (F.year(day) - F.year(anchor)) * 12 + F.month(day) - F.month(anchor)
    return months - (F.dayofmonth(day) < F.dayofmonth(anchor)).cast("int")

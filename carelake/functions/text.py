"""Column expressions for parsing and formatting strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.conditional import as_column

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    # Also escapes Unicode line separators, so every reader sees the object as a single line.
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def parse_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and decimal part as a double; otherwise null."""
    return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse up to 18 digits with an optional minus sign as a long; otherwise null."""
    return F.when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast("long"))


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean; otherwise null."""
    return F.when(text.rlike(r"(?i)\A(true|false)\z"), text.try_cast("boolean"))


def truthy(text: Column | str) -> Column:
    """Parse a spreadsheet-style flag. Only ``True`` and ``1`` are true, and null stays null."""
    return as_column(text).isin("True", "1")


def non_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def first_line(text: Column | str) -> Column:
    """Return the text before the first line feed or carriage return."""
    return F.substring_index(F.substring_index(text, "\n", 1), "\r", 1)


def file_name() -> Column:
    """Return the decoded name of the row's source file."""
    # Spark reports the name URI-encoded. Escape literal plus signs so they don't decode to spaces.
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def tokens(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into runs of Unicode letters and numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def initials(*names: Column | str) -> Column:
    """Concatenate the uppercase initial of each name, using a space for a null or empty name."""
    letters = [
        F.coalesce(non_empty(F.substring(name, 1, 1)), F.lit(" ")) for name in names
    ]
    return F.upper(F.concat(*letters))


def format_fixed_point(number: Column | str, places: int) -> Column:
    """Format a number with ``places`` decimals and no thousands separator. Null stays null."""
    return as_column(number).cast(f"decimal(38,{places})").cast("string")


def money_text(amount: Column | str, missing: str = "—") -> Column:
    """Format an amount as ``$1234.50`` or ``$-5.00``, using ``missing`` for null."""
    return F.coalesce(
        F.concat(F.lit("$"), format_fixed_point(amount, 2)), F.lit(missing)
    )


def format_padded_id(prefix: Column, number: Column | str, digits: int = 6) -> Column:
    """Format an ID as a prefix and a zero-padded number. Longer numbers are never truncated."""
    return F.format_string(f"%s%0{digits}d", prefix, number)


def to_json_object(*columns: Column | str) -> Column:
    """Serialize columns as single-line JSON, keeping nulls and using ISO 8601 dates and times."""
    return F.to_json(F.struct(*columns), _JSON_OPTIONS)

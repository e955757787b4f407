"""The two customer event feeds, ingested as numbered lines of daily CSV files.

Fields are comma-separated and never quoted or trimmed. A record is re-emitted on every update, so
its current state is its latest line, ordered by file name and then line number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.functions.temporal import parse_time
from carelake.functions.text import (
    non_empty,
    parse_flag,
    parse_number,
    parse_whole_number,
)
from carelake.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    STRING,
    TIMESTAMP,
    LONG,
    struct_type,
)

LINE_KEY = ("file_name", "line_no")

_HEADER_LINE_NO = 1
_PARSERS_BY_TYPE = {
    STRING: non_empty,
    TIMESTAMP: parse_time,
    DOUBLE: parse_number,
    LONG: parse_whole_number,
    BOOLEAN: parse_flag,
}


@dataclass(frozen=True)
class Feed:
    """An event feed and its positional CSV schema. Methods accept batch or streaming DataFrames."""

    name: str
    time_column: str
    schema: StructType

    @property
    def key(self) -> str:
        """The name of the primary key column, which is the first field in the schema."""
        return self.schema.names[0]

    def lines(self, event_lines: DataFrame) -> DataFrame:
        """Return all lines of this feed, including headers and blank lines."""
        return event_lines.where(F.col("feed") == self.name)

    def accepted(self, event_lines: DataFrame) -> DataFrame:
        """Return data lines with a non-empty key and the right field count, adding the key column."""
        valid_df = self._data_lines(event_lines).where(self._well_formed())
        return valid_df.withColumn(self.key, F.substring_index("raw_line", ",", 1))

    def rejected(self, event_lines: DataFrame) -> DataFrame:
        """Return the malformed data lines."""
        return self._data_lines(event_lines).where(~self._well_formed())

    def typed(self, accepted_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Parse accepted lines into typed columns, followed by ``extra_columns``.

        Fields that fail to parse become null.
        """
        fields = F.col("fields")
        parsed_columns = [
            _PARSERS_BY_TYPE[field.dataType](F.get(fields, index)).alias(field.name)
            for index, field in enumerate(self.schema)
            if field.name != self.key
        ]
        split_df = accepted_df.withColumn("fields", F.split("raw_line", ","))
        return split_df.select(self.key, *parsed_columns, *extra_columns)

    def current(self, event_lines: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the latest accepted record for each key, parsed into typed columns.

        ``extra_columns`` may include the ``LINE_KEY`` columns. Only the latest line is parsed, and
        partial aggregation reduces skewed keys before the shuffle.
        """
        latest_line = F.max(F.struct(*LINE_KEY, "raw_line")).alias("last")
        latest_df = self.accepted(event_lines).groupBy(self.key).agg(latest_line)
        return self.typed(latest_df.select(self.key, "last.*"), *extra_columns)

    def _data_lines(self, event_lines: DataFrame) -> DataFrame:
        is_data_line = (F.col("line_no") != _HEADER_LINE_NO) & (F.col("raw_line") != "")
        return self.lines(event_lines).where(is_data_line)

    def _well_formed(self) -> Column:
        line = F.col("raw_line")
        return (F.size(F.split(line, ",")) == len(self.schema)) & ~line.startswith(",")


OUTAGE_EVENTS = Feed(
    name="outage_events",
    time_column="event_time",
    schema=struct_type(
        event_id=STRING,
        customer_id=STRING,
        geo_id=STRING,
        event_time=TIMESTAMP,
        outage_type=STRING,
        severity=STRING,
        status=STRING,
        affected_service=STRING,
        duration_minutes=DOUBLE,
        restored_time=TIMESTAMP,
        reported_by_customer=BOOLEAN,
    ),
)

WEB_SESSIONS = Feed(
    name="web_sessions",
    time_column="session_start",
    schema=struct_type(
        session_id=STRING,
        customer_id=STRING,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        duration_seconds=DOUBLE,
        device_type=STRING,
        browser=STRING,
        os=STRING,
        entry_page=STRING,
        exit_page=STRING,
        page_views=LONG,
        referrer=STRING,
        authenticated=BOOLEAN,
        converted=BOOLEAN,
    ),
)

FEEDS = {feed.name: feed for feed in (OUTAGE_EVENTS, WEB_SESSIONS)}

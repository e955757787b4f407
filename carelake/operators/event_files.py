"""Convert event feed CSV files to numbered raw lines, the format used in the landing layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.conditional import first_match
from carelake.functions.text import file_name
from carelake.operators.ranking import with_group_row_number
from carelake.sources.event_feeds import FEEDS


def _infer_feed(name_col: Column) -> Column:
    """Infer the feed from a CSV file's name prefix. Return null for any other file."""
    return first_match(
        (name_col.startswith(feed) & name_col.endswith(".csv"), feed) for feed in FEEDS
    )


def number_file_lines(text_df: DataFrame) -> DataFrame:
    """Add the file name, line number and feed to lines read by Spark's text source.

    Large files are split into blocks read by separate tasks, so lines are ordered by block offset
    and then by read order.
    """
    lines_df = text_df.select(
        file_name().alias("file_name"),
        _infer_feed(file_name()).alias("feed"),
        F.col("value").alias("raw_line"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    indexed_df = lines_df.dropna(subset=["feed"]).withColumn(
        "read", F.monotonically_increasing_id()
    )
    return with_group_row_number(indexed_df, ["file_name"], ["block", "read"]).select(
        "file_name", F.col("position").alias("line_no"), "feed", "raw_line"
    )


def split_contents_into_lines(files_df: DataFrame) -> DataFrame:
    """Split each file's ``content`` into numbered lines, deduplicating files by ``file_name``.

    The output matches ``number_file_lines``: a leading byte order mark is stripped, and lines end
    at CR, LF or CRLF.
    """
    feed_files_df = files_df.withColumn("feed", _infer_feed(F.col("file_name"))).dropna(
        subset=["feed"]
    )
    text = F.regexp_replace("content", r"\A\uFEFF", "")
    lines = F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"))
    numbered_df = feed_files_df.dropDuplicates(["file_name"]).select(
        "file_name", "feed", F.posexplode(lines).alias("place", "raw_line")
    )
    line_no = (F.col("place").cast("long") + 1).alias("line_no")
    return numbered_df.select("file_name", line_no, "feed", "raw_line")

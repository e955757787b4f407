"""Read and write folders of flat CSV or Parquet tables, for users and tools without a cluster."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carelake.functions.text import non_empty, truthy
from carelake.session import create_empty_df, estimate_task_count, count_text_bytes
from carelake.sources import files, split_csv
from carelake.sources.schemas import BOOLEAN, STRING, get_flat_schema
from carelake.sources.tables import Tables
from carelake.sources.workspace import materialize

log = logging.getLogger(__name__)

# Limit the rows per file, because most tools cannot split CSV files with multiline values.
ROWS_PER_CSV_FILE = 1_000_000
# Each task sorts its records by table, and parsed fields take several times the space of raw text.
PACKED_BYTES_PER_TASK = 16 << 20

# RFC 4180 quoting with no trimming. An explicit lineSep preserves carriage returns in values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Match a record with its line ending, and a field with its trailing comma. Newlines and commas
# inside quotes are not treated as delimiters.
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+")++\n?'
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def _cast_field(field: StructField, stored: StructType) -> Column:
    if field.name not in stored.names:
        return F.lit(None).cast(field.dataType)
    if field.dataType == BOOLEAN and stored[field.name].dataType == STRING:
        return truthy(field.name)
    return F.col(field.name).try_cast(field.dataType)


class FlatFolder(ABC):
    """A folder of flat tables, each a subfolder or a single file with the format's extension."""

    ending: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def write(self, name: str, rows: DataFrame) -> None:
        """Write a new table. It must not already exist."""

    @abstractmethod
    def _load(self, path: str) -> DataFrame:
        """Load the files at a path using their own header or schema."""

    def holds(self, table_names: Sequence[str]) -> list[str]:
        """Return the subset of ``table_names`` that exist in the folder."""
        entries = files.list_names(self.spark, self.folder)
        return [
            name
            for name in table_names
            if name in entries or name + self.ending in entries
        ]

    def read(self, name: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read a table and cast it to its declared schema, optionally selecting only ``columns``.

        Columns are resolved by name, and missing ones are null. A missing table is read as empty.
        """
        schema = get_flat_schema(name)
        candidates = (f"{self.folder}/{name}", f"{self.folder}/{name}{self.ending}")
        path = next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )
        raw_df = self._load(path) if path else create_empty_df(self.spark, schema)
        column_names = columns or schema.names
        return raw_df.select(
            *(_cast_field(schema[c], raw_df.schema).alias(c) for c in column_names)
        )

    def tables(self) -> Tables:
        """Return the folder's tables, curated on read."""
        return Tables(self.spark, self.read)


class CsvFolder(FlatFolder):
    """Tables stored as CSV with a header. Booleans are ``True`` or ``False``; nulls are empty."""

    ending = ".csv"

    def write(self, name: str, rows: DataFrame) -> None:
        boolean_columns = {
            field.name: F.when(F.col(field.name), "True").when(
                ~F.col(field.name), "False"
            )
            for field in rows.schema
            if field.dataType == BOOLEAN
        }
        writer = files.create_table_writer(rows.withColumns(boolean_columns))
        writer.options(maxRecordsPerFile=ROWS_PER_CSV_FILE, **_CSV_OPTIONS).csv(
            f"{self.folder}/{name}"
        )

    def _load(self, path: str) -> DataFrame:
        reader = self.spark.read.options(
            multiLine=True, enforceSchema=False, **_CSV_OPTIONS
        )
        raw_df = reader.csv(path)
        has_crlf_line_endings = any(column.endswith("\r") for column in raw_df.columns)
        if has_crlf_line_endings:
            raw_df = reader.csv(path, lineSep="\r\n")
        if raw_df.columns and split_csv.should_split(self.spark, path):
            if (
                split_df := split_csv.read(
                    self.spark, path, raw_df.columns, _CSV_OPTIONS
                )
            ) is not None:
                return split_df
            log.warning(
                "%s has stray quotes, so each of its files is read by one task", path
            )
        return raw_df


class ParquetFolder(FlatFolder):
    """Tables stored as Parquet."""

    ending = ".parquet"

    def write(self, name: str, rows: DataFrame) -> None:
        files.create_table_writer(rows).parquet(f"{self.folder}/{name}")

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)


class PackedCsvFiles:
    """CSV files delivered as DataFrame rows, each with a ``table_name`` and the full ``content``.

    The files are parsed once, with the task count scaled to their size, and the result is
    materialized and partitioned by table.
    """

    def __init__(self, packed_df: DataFrame):
        content = F.col("content")
        line_end_pattern = F.when(
            F.substring_index(content, "\n", 1).endswith("\r"), r"\r?\n\z"
        )
        num_tasks = estimate_task_count(
            packed_df.sparkSession,
            count_text_bytes(packed_df, "content"),
            PACKED_BYTES_PER_TASK,
        )
        split_df = packed_df.repartition(
            num_tasks, F.xxhash64(*packed_df.columns)
        ).select(
            "table_name",
            line_end_pattern.otherwise(r"\n\z").alias("line_end"),
            F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0).alias("records"),
        )
        with_header_df = split_df.withColumn(
            "header", self._fields(F.get("records", 0))
        )
        data_records = F.slice("records", 2, F.size("records"))
        records_df = with_header_df.withColumn("record", F.explode(data_records))
        records_df = records_df.select(
            "header", self._fields("record").alias("fields"), "table_name"
        )
        self._records = materialize(records_df, partition_by="table_name")

    @staticmethod
    def _fields(record: Column | str) -> Column:
        def unquote(field: Column) -> Column:
            unescaped = F.replace(
                F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
            )
            return F.when(field.startswith('"'), unescaped).otherwise(field)

        comma_terminated = F.concat(
            F.regexp_replace(record, F.col("line_end"), F.lit("")), F.lit(",")
        )
        return F.transform(
            F.regexp_extract_all(comma_terminated, F.lit(_FIELD_PATTERN)), unquote
        )

    def holds(self, table_names: Sequence[str]) -> list[str]:
        """Return the subset of ``table_names`` that have at least one record."""
        matching_df = self._records.where(F.col("table_name").isin(*table_names))
        return matching_df.agg(F.collect_set("table_name")).first()[0]

    def read(self, name: str) -> DataFrame:
        """Read a table and cast it to its declared schema, like :meth:`FlatFolder.read`."""
        schema = get_flat_schema(name)
        column_indexes = {
            c: F.array_position("header", c).cast("int") - 1 for c in schema.names
        }
        raw_df = self._records.where(F.col("table_name") == name).select(
            *(
                non_empty(F.get("fields", index)).alias(c)
                for c, index in column_indexes.items()
            )
        )
        return raw_df.select(
            *(_cast_field(field, raw_df.schema).alias(field.name) for field in schema)
        )


FORMATS = {"csv": CsvFolder, "parquet": ParquetFolder}


def open_flat_folder(spark: SparkSession, folder: str, file_format: str) -> FlatFolder:
    """Open a folder of flat tables in the given file format."""
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; choose from {list(FORMATS)}"
        )
    return FORMATS[file_format](spark, folder)

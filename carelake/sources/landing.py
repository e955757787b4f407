"""The landing zone, where source systems deliver each table as a Parquet file or folder."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from carelake.session import apply_defaults, map_concurrently
from carelake.sources import files, staging
from carelake.sources.schemas import LANDED_SCHEMAS
from carelake.sources.tables import Tables

log = logging.getLogger(__name__)

_FILE_EXTENSION = ".parquet"


class SchemaMismatchError(ValueError):
    """Raised when a landed column's type differs from its declared type."""


def _get_leaf_types(data_type: DataType, field_path: str = "") -> dict[str, str]:
    if isinstance(data_type, ArrayType):
        return {
            field_path: "array",
            **_get_leaf_types(data_type.elementType, f"{field_path}[]"),
        }
    if isinstance(data_type, StructType):
        prefix = f"{field_path}." if field_path else ""
        nested_types = (
            _get_leaf_types(field.dataType, prefix + field.name) for field in data_type
        )
        return {
            name: type_name
            for leaf_types in nested_types
            for name, type_name in leaf_types.items()
        }
    return {field_path: data_type.simpleString()}


class Landing:
    """Batch and streaming access to the tables in a landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        apply_defaults(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def names(self) -> set[str]:
        """Return the names of all landed tables, including empty ones."""
        entries = set(files.list_names(self.spark, self.folder))
        locations = staging.resolve_table_locations(self.spark, self.folder)
        relocated = {
            name
            for name in locations.displaced
            if files.exists(self.spark, locations.of(name))
        }
        return {
            name.removesuffix(_FILE_EXTENSION)
            for name in entries - locations.displaced.keys() | relocated
        }

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without deduplicating rows or parsing dates."""
        return self.spark.read.schema(LANDED_SCHEMAS[name]).parquet(self._path(name))

    def read_as_stored(self, name: str) -> DataFrame:
        """Read any table in the folder, inferring the schema from its files."""
        return self.spark.read.parquet(self._path(name))

    def read_checked(self, name: str) -> DataFrame:
        """Read a table with its inferred schema and validate that against the declared schema.

        A type mismatch raises an error. Missing and extra columns only log a warning, since source
        systems add and drop columns over time.
        """
        landed_df = self.read_as_stored(name)
        expected = _get_leaf_types(LANDED_SCHEMAS[name])
        actual = _get_leaf_types(landed_df.schema)
        mismatches = [
            f"{column} is {actual[column]}, not {expected_type}"
            for column, expected_type in expected.items()
            if actual.get(column, expected_type) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"Landed table {name}: {'; '.join(mismatches)}")
        if missing := sorted(expected.keys() - actual.keys()):
            log.warning("Landed table %s lacks the declared columns %s", name, missing)
        if extra := sorted(actual.keys() - expected.keys()):
            log.warning("Landed table %s has the undeclared columns %s", name, extra)
        return landed_df

    def stream(self, name: str, bytes_per_batch: int) -> DataFrame:
        """Read a table as a file stream with its declared schema.

        Each micro-batch reads whole files up to ``bytes_per_batch``, and always at least one file.
        """
        if name not in self.names():
            log.warning("Nothing of table %s has landed in %s yet", name, self.folder)
        # The streaming file source accepts a single file only through a glob pattern.
        escaped_folder = files.escape_glob(self.folder)
        reader = self.spark.readStream.schema(LANDED_SCHEMAS[name])
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        # By default, Spark ignores files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        return reader.parquet(f"{escaped_folder}/{{{name},{name}{_FILE_EXTENSION}}}")

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the given tables atomically."""
        file_names = [name + _FILE_EXTENSION for name in tables]
        with staging.replacement(
            self.spark, self.folder, superseded=file_names
        ) as staging_folder:

            def write_table(name: str) -> None:
                files.create_table_writer(tables[name]).parquet(
                    f"{staging_folder}/{name}"
                )

            map_concurrently(self.spark, write_table, tables)

    def tables(self) -> Tables:
        """Return the landed tables, curated on read."""
        return Tables(self.spark, self.read)

    def _path(self, name: str) -> str:
        locations = staging.resolve_table_locations(self.spark, self.folder)
        file_path = locations.of(name + _FILE_EXTENSION)
        return file_path if files.exists(self.spark, file_path) else locations.of(name)

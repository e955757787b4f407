"""The medallion warehouse: one folder per layer, each with one subfolder per table.

Bronze holds the raw landed tables, and gold holds the curated and derived ones. Silver is reserved
for a team's own intermediate tables.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.session import map_concurrently, union_by_name
from carelake.sources import buckets, files, staging
from carelake.sources.buckets import Bucketed
from carelake.sources.event_feeds import FEEDS
from carelake.sources.staging import Result, TableLocations
from carelake.sources.tables import Tables

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")


class MissingTableError(LookupError):
    """Raised when a requested table has not been published."""


def count_table_rows(tables: Mapping[Hashable, DataFrame]) -> dict[Hashable, int]:
    """Return the row count of each table, computed in a single Spark job."""
    if not tables:
        return {}
    tagged_dfs = (
        df.select(F.lit(index).alias("place"))
        for index, df in enumerate(tables.values())
    )
    counts = dict(union_by_name(tagged_dfs).groupBy("place").count().collect())
    return {name: counts.get(index, 0) for index, name in enumerate(tables)}


def _get_full_name(layer: str, name: str) -> str:
    if layer not in LAYERS or not name.isidentifier():
        raise ValueError(f"Not a valid table name: {layer}.{name}")
    return f"{layer}/{name}"


class Warehouse:
    """Publishes and reads the tables under one root folder, as Parquet or ORC.

    During a table swap, or after a run has crashed mid-swap, readers see the old tables.
    """

    def __init__(self, spark: SparkSession, root: str, table_format: str = "parquet"):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.table_format = table_format

    def create_layers(self, *layers: str) -> None:
        """Create the given layers (default: all three) if they do not exist."""
        for layer in layers or LAYERS:
            files.make_folder(self.spark, f"{self.root}/{layer}")

    def has(self, layer: str, name: str) -> bool:
        """Return whether the table has been fully written."""
        return self._look(
            lambda locations: self._is_complete(locations, _get_full_name(layer, name))
        )

    def names(self, layer: str) -> list[str]:
        """Return the names of the fully written tables in a layer."""

        def list_tables(locations: TableLocations) -> list[str]:
            folders = files.find_folders_with_marker(
                self.spark, f"{self.root}/{layer}", files.SUCCESS_MARKER
            )
            full_names = {
                f"{layer}/{name}" for name in folders
            } - locations.displaced.keys()
            full_names |= {
                table
                for table in locations.displaced
                if self._is_complete(locations, table)
            }
            return sorted(
                name
                for table_layer, name in (t.split("/") for t in full_names)
                if table_layer == layer
            )

        return self._look(list_tables)

    @contextmanager
    def replacement(self) -> Iterator[Warehouse]:
        """Yield an empty staging warehouse whose tables are swapped into this one on success."""
        with staging.replacement(self.spark, self.root, depth=2) as folder:
            yield Warehouse(self.spark, folder, self.table_format)

    def recover(self) -> list[str]:
        """Roll back interrupted swaps and return the names of the affected tables.

        Only tools that read the folders directly need this; this library's own reads and writes do
        not. It must not be called while another run is publishing.
        """
        return [
            table.replace("/", ".") for table in staging.recover(self.spark, self.root)
        ]

    def add(
        self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table that does not exist yet, and return a DataFrame that reads it."""
        path = self.path(layer, name)
        files.create_table_writer(df).partitionBy(*partition_by).save(
            path, self.table_format
        )
        return self.spark.read.load(path, self.table_format, df.schema)

    def add_bucketed(self, layer: str, name: str, table: Bucketed) -> None:
        """Write a table that does not exist yet, bucketed by account."""
        buckets.write(table, self.path(layer, name), self.table_format)

    def publish(
        self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's data and schema, and return a DataFrame that reads it."""
        with self.replacement() as staged:
            staged.add(layer, name, df, partition_by)
        return self.read(layer, name, df.schema)

    def publish_all(
        self, tables: Mapping[tuple[str, str], DataFrame]
    ) -> list[DataFrame]:
        """Atomically replace several tables, keyed by layer and name. On error, none changes."""
        with self.replacement() as staged:
            map_concurrently(
                self.spark, lambda table: staged.add(*table, tables[table]), tables
            )
        return self.read_all({table: df.schema for table, df in tables.items()})

    def read(
        self, layer: str, name: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a published table. Pass ``schema``, if known, to skip schema inference."""
        return self.read_all({(layer, name): schema})[0]

    def read_all(
        self, schemas: Mapping[tuple[str, str], StructType | None]
    ) -> list[DataFrame]:
        """Read several tables, keyed by layer and name, from one consistent snapshot."""

        def load_table(locations: TableLocations, layer: str, name: str) -> DataFrame:
            table = _get_full_name(layer, name)
            if not self._is_complete(locations, table):
                hint = f"; run the job {name}_load first" if name in FEEDS else ""
                message = f"{layer}.{name} has not been published in {self.root}{hint}"
                raise MissingTableError(message)
            return self.spark.read.load(
                locations.of(table), self.table_format, schemas[layer, name]
            )

        return self._look(
            lambda locations: [load_table(locations, *table) for table in schemas]
        )

    def undisturbed(self, query: Callable[[], Result]) -> Result:
        """Run a query that reads tables and collects its result, retrying on a concurrent swap."""
        return self._look(lambda _: query())

    def tables(self) -> Tables:
        """Return a :class:`Tables` view of the gold layer."""

        def load_table(name: str) -> DataFrame | Bucketed:
            def read_bucketed(locations: TableLocations) -> Bucketed | None:
                return buckets.read(
                    self.spark, locations.of(f"{GOLD}/{name}"), self.table_format
                )

            return self._look(read_bucketed) or self.read(GOLD, name)

        return Tables(self.spark, load_table, curated=True)

    def path(self, layer: str, name: str) -> str:
        """Return the canonical path of a table."""
        return f"{self.root}/{_get_full_name(layer, name)}"

    def location(self, layer: str, name: str) -> str:
        """Return a table's current path, which may differ from its canonical path during a swap."""
        return staging.resolve_table_locations(self.spark, self.root).of(
            _get_full_name(layer, name)
        )

    def _look(self, read: Callable[[TableLocations], Result]) -> Result:
        return staging.undisturbed(self.spark, self.root, read)

    def _is_complete(self, locations: TableLocations, table: str) -> bool:
        return files.exists(self.spark, f"{locations.of(table)}/{files.SUCCESS_MARKER}")

"""Register warehouse tables in the Spark catalog for SQL clients and notebooks."""

from __future__ import annotations

from carelake.sources.schemas import CARE_TABLES, NESTED_TABLES, SHARED_TABLES
from carelake.sources.warehouse import GOLD, LAYERS, Warehouse


def _view_definitions() -> dict[str, tuple[str, str]]:
    """Map each nested or shared table to its base table and view query."""
    views = {
        name: (
            parent,
            f"SELECT {CARE_TABLES[parent].key}, inline({column}) FROM {GOLD}.{parent}",
        )
        for name, (parent, column) in NESTED_TABLES.items()
    }
    for name, spec in SHARED_TABLES.items():
        columns = ", ".join(
            f"{source_col} AS {alias}" for alias, source_col in spec.columns.items()
        )
        query = f"SELECT {columns} FROM {GOLD}.{spec.table} WHERE {spec.condition}"
        views[name] = spec.table, query
    return views


def register(warehouse: Warehouse) -> list[tuple[str, str]]:
    """Register each layer as a schema and each of its tables as an external table.

    Nested arrays and subsets of shared tables become views in ``gold``. No data is modified:
    existing external tables are re-registered, but a managed table of the same name is an error.
    Returns the schema and name of every registered table and view.
    """
    spark, registered = warehouse.spark, []
    for layer in LAYERS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        for name in warehouse.names(layer):
            table = f"{layer}.{name}"
            if warehouse.location(layer, name) != warehouse.path(layer, name):
                raise RuntimeError(
                    f"{table} is being switched; wait, or run warehouse_recover"
                )
            if spark.catalog.tableExists(table):
                if spark.catalog.getTable(table).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{table} already exists, and is not an external table"
                    )
                spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
            spark.catalog.createTable(
                table, warehouse.path(layer, name), warehouse.table_format
            )
            if any(column.isPartition for column in spark.catalog.listColumns(table)):
                spark.catalog.recoverPartitions(table)
            registered.append((layer, name))
    for name, (base_table, query) in _view_definitions().items():
        if (GOLD, base_table) in registered:
            spark.sql(f"CREATE OR REPLACE VIEW {GOLD}.{name} AS {query}")
            registered.append((GOLD, name))
    return registered

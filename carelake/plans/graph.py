"""Jobs that publish the entity graph and run traversal queries over it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import graph, ontology
from carelake.plans.inputs import Source, resolve_output_warehouse
from carelake.sources.warehouse import GOLD

VERTEX_TABLE = "graph_vertex"
EDGE_TABLE = "graph_edge"


def graph_vertices(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    entities: Sequence[str] = (),
) -> DataFrame:
    """Publish vertices for the given entity types (by name or synonym), or for all by default."""
    entity_types = (
        dict.fromkeys(map(ontology.entity_named, entities)) or ontology.ENTITIES
    )
    vertices_df = graph.build_vertices(Source(spark, source).tables, entity_types)
    return resolve_output_warehouse(spark, output).publish(
        GOLD, VERTEX_TABLE, vertices_df
    )


def graph_edges(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish directed edges for all relationship types, excluding dangling edges."""
    edges_df = graph.build_edges(Source(spark, source).tables)
    return resolve_output_warehouse(spark, output).publish(GOLD, EDGE_TABLE, edges_df)


def graph_paths(
    spark: SparkSession,
    source: str,
    start: str,
    path: Sequence[str],
    properties: dict | None = None,
    where: dict | None = None,
) -> DataFrame:
    """Traverse a path of named relationships from a start entity.

    ``properties`` maps entities to the columns to select, and ``where`` maps them to filters.
    """
    tables = Source(spark, source).tables
    return graph.traverse(tables, start, path, properties=properties, where=where)


def graph_customer_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return the technologies and speeds available per customer (customer -> area -> coverage)."""
    return graph_paths(
        spark,
        source,
        "Customer",
        ["customer_has_location", "geo_has_coverage"],
        properties={"Coverage": ["technology", "max_down_mbps", "max_up_mbps"]},
    )


def graph_account_appointments(spark: SparkSession, source: str) -> DataFrame:
    """Return the appointments for open work orders (account -> work order -> appointment)."""
    status = F.col("status")
    appointment_cols = [
        "window_start",
        "window_end",
        status.alias("appointment_status"),
        "technician",
    ]
    return graph_paths(
        spark,
        source,
        "Account",
        ["account_has_workorder", "workorder_has_appointment"],
        properties={
            "WorkOrder": [F.col("type").alias("work_order_type")],
            "Appointment": appointment_cols,
        },
        where={"WorkOrder": status == "open"},
    )


def graph_account_plans(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's catalog plans (account -> subscription -> plan)."""
    plan_cols = [F.col("name").alias("plan_name"), F.col("price").alias("list_price")]
    return graph_paths(
        spark,
        source,
        "Account",
        ["account_has_subscription", "subscription_has_plan"],
        properties={"Subscription": ["status", "mrc"], "Plan": plan_cols},
    )


def graph_outage_reach(spark: SparkSession, source: str) -> DataFrame:
    """Return every entity connected to an area with an unresolved outage, with its hop count."""
    return graph.compute_outage_reach(Source(spark, source).tables)

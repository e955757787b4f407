"""Entity graph operators: vertices, edges, typed path traversal and shortest distances."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.joins import lookup
from carelake.operators.ontology import (
    ENTITIES,
    GEOGRAPHY,
    PLAN,
    PRODUCT,
    RELATIONSHIPS,
    Entity,
    Relationship,
    entity_named,
    get_relationship,
)
from carelake.session import union_by_name
from carelake.sources.schemas import NESTED_TABLES
from carelake.sources.tables import Tables
from carelake.sources.workspace import materialize

VERTEX_COLUMNS = ("vertex_type", "vertex_id")
EDGE_COLUMNS = ("edge_type", "src_type", "src_id", "dst_type", "dst_id")

_ADJACENCY_COLUMNS = (*VERTEX_COLUMNS, "next_type", "next_id")
# Pruning rewrites the remaining edges, so it only pays off when the frontier has at least one
# vertex per this many edges.
_STEPS_PER_VERTEX = 8


def _build_entity_vertices(tables: Tables, entity: Entity) -> DataFrame:
    ids = tables.rows(entity.table, entity.key)
    if entity.table in NESTED_TABLES:
        # The ID of a nested record is unique only within its parent.
        ids = ids.distinct()
    return ids.select(F.lit(entity.name), entity.key).toDF(*VERTEX_COLUMNS)


def build_vertices(tables: Tables, entities: Iterable[Entity] = ENTITIES) -> DataFrame:
    """Return the vertex type and ID of every record of the given entities."""
    return union_by_name(_build_entity_vertices(tables, entity) for entity in entities)


def _build_candidate_edges(tables: Tables, relationship: Relationship) -> DataFrame:
    name, source, target, holder = relationship
    columns = tables.deliveries(holder.table).columns
    if missing := [key for key in (source.key, target.key) if key not in columns]:
        raise ValueError(
            f"Relationship {name} needs the columns {missing} in {holder.table}"
        )
    endpoints = (F.lit(source.name), source.key, F.lit(target.name), target.key)
    return (
        tables.rows(holder.table, source.key, target.key)
        .select(F.lit(name), *endpoints, relationship.parent.key)
        .toDF(*EDGE_COLUMNS, "pointed_id")
    )


def build_edges(
    tables: Tables, relationships: Iterable[Relationship] = RELATIONSHIPS
) -> DataFrame:
    """Return the edges of the given relationships for which both endpoints exist.

    The row holding the foreign key is itself one endpoint, so only the referenced endpoint needs
    validation. All edges that reference the same entity are validated in a single join.
    """
    candidates_by_parent = defaultdict(list)
    for relationship in relationships:
        candidates_by_parent[relationship.parent].append(
            _build_candidate_edges(tables, relationship)
        )
    valid_edges = []
    for entity, candidates in candidates_by_parent.items():
        parent_ids = _build_entity_vertices(tables, entity).select(
            F.col("vertex_id").alias("pointed_id")
        )
        valid_edges.append(
            lookup(union_by_name(candidates), parent_ids, "pointed_id", "inner")
        )
    return union_by_name(valid_edges).select(*EDGE_COLUMNS)


def traverse(
    tables: Tables,
    start: str,
    path: Sequence[str],
    *,
    properties: Mapping[str, Sequence[Column | str]] | None = None,
    where: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return every complete path from the ``start`` entity along the named relationships.

    Each row contains the key of every entity on the path, followed by the requested ``properties``.
    ``where`` filters entities before they are joined. Each hop is one join of base tables.
    """
    entity_columns = {
        entity_named(name): columns for name, columns in (properties or {}).items()
    }
    filters = {
        entity_named(name): condition for name, condition in (where or {}).items()
    }
    hops = [get_relationship(name) for name in path]
    path_entities = [entity_named(start)]
    for hop in hops:
        if hop.source != path_entities[-1]:
            raise ValueError(
                f"{hop.name} starts at {hop.source.name}, not at {path_entities[-1].name}"
            )
        path_entities.append(hop.target)
    if unvisited := [
        entity.name
        for entity in (*entity_columns, *filters)
        if entity not in path_entities
    ]:
        raise ValueError(f"The path does not visit {unvisited}")

    def read_entity(entity: Entity) -> DataFrame:
        foreign_keys = [hop.parent.key for hop in hops if hop.holder == entity]
        columns = (entity.key, *foreign_keys, *entity_columns.get(entity, ()))
        return tables.rows(entity.table, *columns, where=filters.get(entity))

    paths = read_entity(path_entities[0])
    for hop in hops:
        paths = lookup(paths, read_entity(hop.target), hop.parent.key, "inner")
    keys = [entity.key for entity in path_entities]
    return paths.select(*keys, *(name for name in paths.columns if name not in keys))


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two adjacency rows, one per direction."""

    def build_directed_edge(start: str, end: str) -> Column:
        columns = (f"{start}_type", f"{start}_id", f"{end}_type", f"{end}_id")
        return F.struct(
            *(
                F.col(column).alias(name)
                for column, name in zip(columns, _ADJACENCY_COLUMNS)
            )
        )

    return edges.select(
        F.inline(
            F.array(
                build_directed_edge("src", "dst"), build_directed_edge("dst", "src")
            )
        )
    )


def _to_next_frontier(traversed_edges: DataFrame) -> DataFrame:
    neighbors = traversed_edges.select(
        "next_type", "next_id", F.col("hops") + 1, "origin"
    )
    return neighbors.toDF(*VERTEX_COLUMNS, "hops", "origin")


def _expand_frontier(frontier: DataFrame, adjacency: DataFrame) -> DataFrame:
    return _to_next_frontier(lookup(adjacency, frontier, VERTEX_COLUMNS, "inner"))


def _expand_frontier_and_prune_edges(
    frontier: DataFrame, adjacency: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the frontier's neighbors and the untraversed edges, using a single join."""
    flagged = lookup(adjacency, frontier, VERTEX_COLUMNS).withColumn(
        "taken", F.isnotnull("hops").cast("int")
    )
    flagged = materialize(flagged, partition_by="taken")
    return _to_next_frontier(flagged.where("taken = 1")), flagged.where(
        "taken = 0"
    ).select(*_ADJACENCY_COLUMNS)


def compute_shortest_distances(
    edges: DataFrame, start_vertices: DataFrame
) -> DataFrame:
    """Run a multi-source breadth-first search, treating edges as undirected.

    Each reachable vertex gets its minimum number of ``hops`` and, as ``origin``, the lowest start
    vertex ID at that distance. Every level is materialized to keep query plans small on long paths.
    A level's neighbors are at most one level back, so older levels are not read again. The outgoing
    edges of a large frontier are pruned so that later levels do not scan or shuffle them.
    """
    adjacency = materialize(_to_bidirectional_edges(edges))
    initial_columns = {"hops": F.lit(0).cast("long"), "origin": F.col("vertex_id")}
    levels = [
        materialize(start_vertices.select(*VERTEX_COLUMNS).withColumns(initial_columns))
    ]
    remaining_edge_count = adjacency.count()
    while remaining_edge_count and (frontier_size := levels[-1].count()):
        if frontier_size * _STEPS_PER_VERTEX < remaining_edge_count:
            neighbors = _expand_frontier(levels[-1], adjacency)
        else:
            neighbors, adjacency = _expand_frontier_and_prune_edges(
                levels[-1], adjacency
            )
            remaining_edge_count = adjacency.count()
        min_distances = (
            union_by_name([neighbors, *levels[-2:]])
            .groupBy(*VERTEX_COLUMNS)
            .agg(F.min(F.struct("hops", "origin")).alias("nearest"))
            .select(*VERTEX_COLUMNS, "nearest.*")
        )
        levels.append(materialize(min_distances.where(F.col("hops") == len(levels))))
    return union_by_name(levels)


def _has_one_parent(tables: Tables, rel: Relationship) -> bool:
    """Check that each target has at most one incoming edge of this relationship.

    Primary keys guarantee this when the target holds the foreign key, except for nested records.
    """
    if rel.holder != rel.target or rel.target.table not in NESTED_TABLES:
        return rel.holder == rel.target
    parent_counts = (
        tables.rows(rel.target.table, rel.target.key).groupBy(rel.target.key).count()
    )
    return parent_counts.where(F.col("count") > 1).isEmpty()


def _split_core_and_branches(
    tables: Tables, relationships: Sequence[Relationship]
) -> tuple[list[Relationship], list[list[Relationship]]]:
    """Split relationships into a core that can form cycles and branch tiers, innermost first."""
    core, tiers = list(relationships), []
    single_parent = [rel for rel in relationships if _has_one_parent(tables, rel)]
    while True:
        degrees = Counter(entity for rel in core for entity in (rel.source, rel.target))
        leaves = [
            rel for rel in core if rel in single_parent and degrees[rel.target] == 1
        ]
        if not leaves:
            return core, tiers
        core, tiers = [rel for rel in core if rel not in leaves], [leaves, *tiers]


def compute_outage_reach(tables: Tables) -> DataFrame:
    """Return every vertex connected to an area with an unresolved outage, with its hop distance.

    Products and plans are excluded because they would connect all customers. Most edges belong to
    trees rooted at a single vertex, such as a customer's accounts with their invoices and work
    orders. These are excluded from the breadth-first search and traversed once afterwards.
    """
    relationships = [rel for rel in RELATIONSHIPS if rel.target not in (PRODUCT, PLAN)]
    core, tiers = _split_core_and_branches(tables, relationships)
    unresolved_outages = tables.deliveries("fact_outage").where(~F.col("resolved"))
    start_vertices = build_vertices(tables, [GEOGRAPHY]).join(
        unresolved_outages.select(F.col("geo_id").alias("vertex_id")),
        "vertex_id",
        "left_semi",
    )
    visited = compute_shortest_distances(build_edges(tables, core), start_vertices)
    for tier in tiers:
        branch_edges = union_by_name(
            _build_candidate_edges(tables, rel) for rel in tier
        )
        children = _expand_frontier(
            visited, branch_edges.select(*EDGE_COLUMNS[1:]).toDF(*_ADJACENCY_COLUMNS)
        )
        visited = union_by_name(
            [visited, children if tier is tiers[-1] else materialize(children)]
        )
    return visited.withColumnRenamed("origin", "nearest_geo_id")

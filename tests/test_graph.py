"""Tests for building and traversing the entity graph."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carelake.operators import ontology
from carelake.operators.graph import compute_shortest_distances, build_edges
from carelake.operators.joins import lookup
from carelake.plans import graph
from carelake.plans.inputs import Source
from tests.helpers import collect_by_key, records, run_sql_spec


def reference_graph_search(landing_dir):
    neighbours = defaultdict(set)
    for edge in run_sql_spec("graph_edges", landing_dir):
        if edge["dst_type"] not in ("Product", "Plan"):
            source = (edge["src_type"], edge["src_id"])
            target = (edge["dst_type"], edge["dst_id"])
            neighbours[source].add(target)
            neighbours[target].add(source)
    vertices = {
        tuple(row.values()) for row in run_sql_spec("graph_vertices", landing_dir)
    }
    outages = run_sql_spec("typed_outages", landing_dir)
    seeds = vertices & {
        ("Geography", o["geo_id"]) for o in outages if o["resolved"] is False
    }
    nearest = {}
    for seed in seeds:
        seen, frontier, hops = set(), {seed}, 0
        while frontier:
            for vertex in frontier:
                nearest[vertex] = min(
                    nearest.get(vertex, (hops, seed[1])), (hops, seed[1])
                )
            seen |= frontier
            frontier, hops = {
                n for vertex in frontier for n in neighbours[vertex]
            } - seen, hops + 1
    return sorted(
        (*vertex, *hops_and_seed) for vertex, hops_and_seed in nearest.items()
    )


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_outage_reach_matches_reference_bfs(spark, request, data):
    landing_dir = request.getfixturevalue(data)
    actual = sorted(map(tuple, graph.graph_outage_reach(spark, landing_dir).collect()))
    assert actual and actual == reference_graph_search(landing_dir)


def test_outage_reach_fully_traverses_long_chain(spark, landing):
    areas = [
        {
            "geo_id": f"G{n}",
            "coverage": [{"coverage_id": f"V{n}"}, {"coverage_id": f"V{n + 1}"}],
        }
        for n in range(13)
    ]
    outage = {"outage_id": "O", "geo_id": "G0", "resolved": False}
    reach_df = graph.graph_outage_reach(
        spark, landing(dim_geography=areas, fact_outage=[outage])
    )
    assert collect_by_key(reach_df, "vertex_id", "hops")["V13"] == 25


def test_bfs_prunes_edges_of_large_frontier_from_later_joins(spark, monkeypatch):
    # A hub with 200 spokes, one leading to two more vertices: 202 undirected edges, 404 directed.
    edges = [
        *(("hub", f"spoke{n}") for n in range(200)),
        ("spoke0", "near"),
        ("near", "far"),
    ]
    type_columns = {name: F.lit("Node") for name in ("src_type", "dst_type")}
    edges = spark.createDataFrame(edges, "src_id string, dst_id string").withColumns(
        type_columns
    )
    joined_edge_counts = []

    def spy_lookup(edges_df, *args):
        joined_edge_counts.append(edges_df.count())
        return lookup(edges_df, *args)

    monkeypatch.setattr("carelake.operators.graph.lookup", spy_lookup)
    seed_df = spark.sql("SELECT 'Node' AS vertex_type, 'hub' AS vertex_id")
    hops = collect_by_key(
        compute_shortest_distances(edges, seed_df), "vertex_id", "hops"
    )
    assert (len(hops), hops["spoke7"], hops["far"]) == (203, 1, 3)
    assert joined_edge_counts == [404, 404, 203, 203]


def test_entities_resolve_by_name_or_synonym(spark, awkward):
    vertices_df = graph.graph_vertices(
        spark, awkward, entities=["Truck Roll", "workorder", "tariff"]
    )
    expected = [
        row
        for row in run_sql_spec("graph_vertices", awkward)
        if row["vertex_type"] == "Plan"
    ]
    counts = collect_by_key(
        vertices_df.groupBy("vertex_type").count(), "vertex_type", "count"
    )
    assert counts == {"WorkOrder": 100, "Plan": len(expected)}
    with pytest.raises(ValueError, match="Unknown entity 'planet'"):
        ontology.entity_named("planet")


def test_relationship_requires_both_keys_in_source_table(spark, awkward):
    contact = ontology.CONTACT
    invalid = ontology.Relationship(
        "account_is_contacted", ontology.ACCOUNT, contact, contact
    )
    with pytest.raises(ValueError, match=r"\['account_id'\] in fact_contact"):
        build_edges(Source(spark, awkward).tables, [invalid])


def test_graph_paths_rejects_disconnected_hops_and_off_path_filters(spark, awkward):
    with pytest.raises(ValueError, match="starts at Geography, not at Account"):
        graph.graph_paths(
            spark, awkward, "client", ["customer_owns_account", "geo_has_coverage"]
        )
    with pytest.raises(ValueError, match="does not visit"):
        graph.graph_paths(
            spark, awkward, "client", [], where={"Invoice": F.col("paid")}
        )


def test_graph_paths_can_filter_any_entity_on_path(spark, awkward):
    path = [
        "customer_owns_account",
        "account_has_subscription",
        "subscription_for_product",
    ]
    filters = {"Customer": F.col("customer_id") == "C1", "Product": "category = 'tv'"}
    actual = records(graph.graph_paths(spark, awkward, "Customer", path, where=filters))
    expected = [
        row["subscription_id"]
        for row in run_sql_spec("customer_products", awkward)
        if (row["customer_id"], row["product_id"]) == ("C1", "PROD_TV")
    ]
    assert expected and sorted(row["subscription_id"] for row in actual) == sorted(
        expected
    )

import random
from collections import defaultdict

import pytest

from rxmart.operators.graph import connected_components, resolve_chains
from rxmart.operators.lookups import skew_join
from rxmart.storage.scratch import ScratchFolder
from tests.comparison import assert_same_rows
from tests.inspection import CLUSTER_LIKE_CONF, count_rows_per_task


@pytest.fixture
def scratch(spark):
    with ScratchFolder(spark, "test") as scratch_folder:
        yield scratch_folder


def find_connected_components(edges) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b and None not in (a, b):
            neighbours[a].add(b)
            neighbours[b].add(a)
    components, unvisited = set(), set(neighbours)
    while unvisited:
        visited, frontier = set(), {unvisited.pop()}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        components.add(frozenset(visited))
        unvisited -= visited
    return components


def test_connected_components_match_breadth_first_search(spark, scratch):
    rng = random.Random(3)
    path_edges = [(n, n + 1) for n in range(1000, 1400)]
    star_edges = [(-1, n) for n in range(2000, 2300)]
    sparse_edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(300)]
    edges = (
        path_edges
        + star_edges
        + sparse_edges
        + sparse_edges[:20]
        + [(5000, 5000), (5001, None), (2**63 - 1, -(2**63))]
    )
    nodes_by_component = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "x long, y long")
    for node, component in connected_components(edges_df, scratch).collect():
        nodes_by_component[component].append(node)
    assert {
        frozenset(nodes) for nodes in nodes_by_component.values()
    } == find_connected_components(edges)
    assert all(
        label in nodes and len(nodes) == len(set(nodes))
        for label, nodes in nodes_by_component.items()
    )


def test_resolve_chains_matches_sequential_traversal(spark, scratch):
    rng = random.Random(4)
    pointers = {n: rng.randrange(110) for n in range(100)}
    pointers |= {n: n + 1 for n in range(1000, 1130)}
    pointers |= {2000 + n: 2000 + (n + 1) % 8 for n in range(8)} | {2100: 2003}
    pointers |= {3000: 3000, 3001: 3000, 3002: 3001}

    def traverse_chain(start):
        node = start
        for hops in range(len(pointers) + 1):
            if pointers.get(node, node) == node:
                return start, node, hops
            node = pointers[node]
        return start, None, None

    pointers_df = spark.createDataFrame(list(pointers.items()), "x long, y long")
    assert_same_rows(
        resolve_chains(pointers_df, scratch), map(traverse_chain, pointers)
    )


def test_skew_join_distributes_hot_struct_key_evenly(spark, configure):
    configure(CLUSTER_LIKE_CONF)
    row_count = 60_000
    edges_df = spark.range(row_count).selectExpr(
        "struct(if(id % 3 = 0, 0, id) AS n) AS a", "id AS b"
    )
    rows_per_task = count_rows_per_task(
        skew_join(edges_df, spark.range(row_count).selectExpr("struct(id AS n) AS a"))
    )
    assert sum(rows_per_task) == row_count and max(rows_per_task) < 2 * row_count / 32


def test_salted_join_on_both_endpoints_preserves_edge_count(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges_df = spark.range(30_000).selectExpr(
        "id % 2 AS a", "if(id % 3 = 0, NULL, id) AS b"
    )
    lookup_dfs = (
        spark.range(20_000).selectExpr("id", "-id").toDF(*columns)
        for columns in ("ax", "by")
    )
    joined_df = skew_join(edges_df, *lookup_dfs, how="left").filter(
        "x = -a AND y <=> if(b < 20000, -b, NULL)"
    )
    assert joined_df.count() == 30_000

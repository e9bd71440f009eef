import random

import pytest

from linkrank.operators import graph as G
from linkrank.operators.edges import adjacency_lists, distinct_edges, in_degree, out_degree, whitespace_edges
from tests.conftest import data_root

SPECIAL = [("s", "t"), ("t", "a"), ("a", "b"), ("a", "b"), ("a", "c"), ("b", "b"), ("b", "c"), ("c", "a"), ("c", "d")]


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def components_by_union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(120)]
    pairs = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    pairs += [(f"c{i}", f"c{i + 1}") for i in range(30)]
    pairs += [("solo", "solo")]
    got = {r.node: r.component for r in G.weakly_connected_components(edges(spark, pairs)).collect()}
    assert got == components_by_union_find(pairs)


def test_profile_of_special_graph(spark):
    row = G.graph_profile(edges(spark, SPECIAL)).first().asDict()
    assert row == {"lines": 9, "distinct_edges": 8, "nodes": 6, "sources": 5, "self_loops": 1, "no_in_links": 1, "dangling": 1}


def test_degrees_and_special_nodes(spark):
    df = edges(spark, SPECIAL)
    assert {(r.src, r.out_degree) for r in out_degree(df).collect()} == {("s", 1), ("t", 1), ("a", 2), ("b", 2), ("c", 2)}
    assert {(r.node, r.in_degree) for r in in_degree(df).collect()} == {("t", 1), ("a", 2), ("b", 2), ("c", 2), ("d", 1)}
    assert [(r.node, r.in_degree) for r in G.dangling_nodes(df).collect()] == [("d", 1)]
    assert [(r.node, r.out_degree) for r in G.source_only_nodes(df).collect()] == [("s", 1)]
    assert {(r.src, tuple(r.neighbors)) for r in adjacency_lists(df).collect()} == {
        ("s", ("t",)), ("t", ("a",)), ("a", ("b", "c")), ("b", ("b", "c")), ("c", ("a", "d"))
    }
    dist = {(r.kind, r.degree): r.nodes for r in G.degree_distribution(df).collect()}
    assert dist == {("out", 1): 2, ("out", 2): 3, ("in", 1): 2, ("in", 2): 3}


def test_reciprocal_links(spark):
    df = edges(spark, [("a", "b"), ("b", "a"), ("b", "a"), ("c", "c"), ("a", "c"), ("d", "b"), ("b", "d")])
    assert sorted((r.node_a, r.node_b) for r in G.reciprocal_links(df).collect()) == [("a", "b"), ("b", "d")]


def test_hub_sources(spark):
    df = edges(spark, [("h", str(i)) for i in range(5)] + [("g", "1"), ("g", "2"), ("f", "1"), ("e", "1")])
    got = [(r.position, r.src, r.out_degree, r.share) for r in G.hub_sources(df, 3).orderBy("position").collect()]
    assert got == [(1, "h", 5, 5 / 9), (2, "g", 2, 2 / 9), (3, "e", 1, 1 / 9)]


@pytest.fixture(scope="module")
def web(spark):
    return whitespace_edges(spark.read.parquet(f"{data_root()}/sf0.01/web_lines.parquet"))


def test_profiles_of_an_empty_graph(spark):
    empty = edges(spark, [])
    assert G.graph_profile(empty).first().asDict() == {
        "lines": 0, "distinct_edges": 0, "nodes": 0, "sources": 0, "self_loops": 0, "no_in_links": 0, "dangling": 0
    }
    assert G.weakly_connected_components(empty).count() == 0
    assert G.hub_sources(empty).count() == 0

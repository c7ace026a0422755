"""Graph jobs against a brute-force breadth-first search over the same credits."""

from collections import defaultdict, deque

import pytest

from reelhouse.operators import graph
from reelhouse.operators.graph import connected_components, hops_from
from reelhouse.plans import graphs, lenient
from tests.conftest import data_dir


def _adjacency(pairs):
    by_movie, people = defaultdict(set), set()
    for movie, person in pairs:
        by_movie[movie].add(person)
        people.add(person)
    adj = defaultdict(set)
    for members in by_movie.values():
        for p in members:
            adj[p] |= members - {p}
    return people, adj


def _bfs(adj, source):
    dist, queue = {source: 0}, deque([source])
    while queue:
        v = queue.popleft()
        for u in adj[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                queue.append(u)
    return dist


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_components_and_hops_match_brute_force(spark, folder):
    root = data_dir(folder)
    pairs = [(r.movie_id, r.person_id) for r in lenient.LenientFrames(spark, root).cast_crew.collect()]
    people, adj = _adjacency(pairs)
    expected = {}
    for p in people:
        if p not in expected:
            comp = _bfs(adj, p)
            label = min(comp)
            for q in comp:
                expected[q] = (label, len(comp))
    got = {r.person_id: (r.component, r.component_size)
           for r in graphs.collaboration_components_job(spark, root).collect()}
    assert got == expected
    source = min(people)
    hops = {r.person_id: r.hops for r in graphs.degrees_from_person_job(spark, root, source=source).collect()}
    assert hops == _bfs(adj, source)
    assert graphs.degrees_from_person_job(spark, root, source="nm-missing").count() == 0


def test_small_graph_with_isolated_member(spark):
    # Made-up memberships: a chain a-b-c through two groups, d alone.
    edges = spark.createDataFrame([("g1", "a"), ("g1", "b"), ("g2", "b"), ("g2", "c"), ("g3", "d")], "g string, m string")
    cc = {r.m: (r.component, r.component_size) for r in connected_components(edges, "g", "m").collect()}
    assert cc == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}
    assert {r.m: r.hops for r in hops_from(edges, "g", "m", "c").collect()} == {"c": 0, "b": 1, "a": 2}


def test_many_and_few_reached_nodes_give_the_same_hops(spark, monkeypatch):
    # Made-up memberships: two large groups linked through one member.
    edges = spark.createDataFrame([("g1", f"a{i}") for i in range(9)] + [("g2", f"b{i}") for i in range(9)] + [("g2", "a0")], "g string, m string")
    expected = {"a1": 0} | {f"a{i}": 1 for i in range(9) if i != 1} | {f"b{i}": 2 for i in range(9)}
    for few in (0, 5, 100):
        monkeypatch.setattr(graph, "FEW_NODES", few)
        assert {r.m: r.hops for r in hops_from(edges, "g", "m", "a1").collect()} == expected


def test_long_chain_is_followed_to_its_end(spark):
    # Made-up memberships: 120 people, each sharing one title with the next.
    edges = spark.createDataFrame([(f"t{i}", f"p{j:03}") for i in range(119) for j in (i, i + 1)], "g string, m string")
    components = connected_components(edges, "g", "m").collect()
    assert len(components) == 120
    assert {(r.component, r.component_size) for r in components} == {("p000", 120)}
    assert {r.m: r.hops for r in hops_from(edges, "g", "m", "p000").collect()} == {f"p{j:03}": j for j in range(120)}


def test_components_read_their_edges_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(edge):
        read.add(1)
        return edge

    # Made-up memberships: a and b share a group, c is alone.
    edges = spark.sparkContext.parallelize([("g1", "a"), ("g1", "b"), ("g2", "c")], 1).map(seen)
    found = connected_components(spark.createDataFrame(edges, "g string, m string"), "g", "m").collect()
    assert sorted(tuple(r) for r in found) == [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]
    assert read.value == 3

import math
import random

import pytest
from pyspark.sql import functions as F

from rolegraph.operators import graph

KEYS = ["net"]


def _links(spark, rows):
    return spark.createDataFrame(
        [("n", s, d, float(w), s) for s, d, w in rows], "net string, src string, dst string, weight double, name string"
    )


# Interactions: A->B 3, A->C 1, B->A 2.9, B->B 1, C->A 0.5, C->X 4 (X never sends).
FIXTURE = [("A", "B", 3), ("A", "C", 1), ("B", "A", 2.9), ("B", "B", 1), ("C", "A", 0.5), ("C", "X", 4)]


@pytest.fixture(scope="module")
def fixture_graph(spark):
    links = _links(spark, FIXTURE)
    return graph.build_vertices(links, KEYS), graph.build_edges(links, KEYS), links


def test_vertices_edges_and_degrees(fixture_graph):
    vertices, edges, links = fixture_graph
    assert sorted(r.id for r in vertices.collect()) == ["A", "B", "C"]
    assert sorted((r.src, r.dst, r.weight) for r in edges.collect()) == [
        ("A", "B", 3), ("A", "C", 1), ("B", "A", 2), ("B", "B", 1)
    ]
    assert {r.id: r.in_degree for r in graph.in_degrees(edges, KEYS).collect()} == {"A": 2, "B": 4, "C": 1}
    assert {r.id: r.out_degree for r in graph.out_degrees(edges, KEYS).collect()} == {"A": 4, "B": 3}
    assert {r.id: r.degree for r in graph.degrees(edges, KEYS).collect()} == {"A": 6, "B": 7, "C": 1}
    both = {r.id: (r.in_degree, r.out_degree, r.degree) for r in graph.all_degrees(edges, KEYS).collect()}
    assert both == {"A": (2, 4, 6), "B": (4, 3, 7), "C": (1, 0, 1)}
    kept = {(r.src, r.dst): r.weight for r in graph.roster_links(links, KEYS).collect()}
    assert kept == {("A", "B"): 3.0, ("A", "C"): 1.0, ("B", "A"): 2.9, ("B", "B"): 1.0, ("C", "A"): 0.5}


def test_pagerank_fixture(fixture_graph):
    vertices, edges, _ = fixture_graph
    ranks = {r.id: r.pagerank for r in graph.pagerank(vertices, edges, KEYS).collect()}
    assert ranks["A"] == pytest.approx(0.522344, abs=1e-6)
    assert ranks["B"] == pytest.approx(0.660131, abs=1e-6)
    assert ranks["C"] == pytest.approx(0.257986, abs=1e-6)


def test_pagerank_two_cycle(spark):
    links = _links(spark, [("A", "B", 1), ("B", "A", 1)])
    ranks = graph.pagerank(graph.build_vertices(links, KEYS), graph.build_edges(links, KEYS), KEYS).collect()
    for r in ranks:
        assert r.pagerank == pytest.approx(1 - 0.85 ** 18, abs=1e-12)


def _lpa_plain(vertices, edges, rounds):
    label = {v: v for v in vertices}
    for _ in range(rounds):
        votes = {}
        for s, d, w in edges:
            votes.setdefault(d, {}).setdefault(label[s], 0)
            votes[d][label[s]] += w
            votes.setdefault(s, {}).setdefault(label[d], 0)
            votes[s][label[d]] += w
        label = {v: (min(votes[v], key=lambda l: (-votes[v][l], l)) if v in votes else label[v]) for v in vertices}
    return label


def _pagerank_plain(vertices, edges, reset=0.15, tol=0.01):
    out = {}
    for s, _, w in edges:
        out[s] = out.get(s, 0) + w
    rank = {v: reset for v in vertices}
    delta = {v: reset for v in vertices}
    while any(d > tol for d in delta.values()):
        recv = {}
        for s, d, w in edges:
            if delta[s] > tol:
                recv[d] = recv.get(d, 0) + delta[s] * w / out[s]
        delta = {v: (1 - reset) * recv.get(v, 0.0) for v in vertices}
        rank = {v: rank[v] + delta[v] for v in vertices}
    return rank


def test_label_propagation_fixture_and_random(spark, fixture_graph):
    vertices, edges, _ = fixture_graph
    got = {r.id: r.label for r in graph.label_propagation(vertices, edges, KEYS, 5).collect()}
    assert got["B"] == got["C"] != got["A"]

    rnd = random.Random(7)
    rows = []
    for net in ("n1", "n2"):
        for _ in range(60):
            s, d = rnd.randint(0, 14), rnd.randint(0, 14)
            rows.append((net, s, d, float(rnd.randint(0, 6)) + rnd.random(), f"p{s}"))
    links = spark.createDataFrame(rows, "net string, src long, dst long, weight double, name string")
    v = graph.build_vertices(links, KEYS)
    e = graph.build_edges(links, KEYS)
    got = {(r.net, r.id): r.label for r in graph.label_propagation(v, e, KEYS, 5).collect()}
    ranks = {(r.net, r.id): r.pagerank for r in graph.pagerank(v, e, KEYS).collect()}
    edges_py = [(r.net, r.src, r.dst, r.weight) for r in e.collect()]
    for net in ("n1", "n2"):
        verts = sorted({r[1] for r in rows if r[0] == net})
        ed = [(s, d, w) for n, s, d, w in edges_py if n == net]
        ref = _lpa_plain(verts, ed, 5)
        assert {vv: got[(net, vv)] for vv in verts} == ref
        pr = _pagerank_plain(verts, ed)
        for vv in verts:
            assert math.isclose(ranks[(net, vv)], pr[vv], rel_tol=1e-9, abs_tol=1e-12)


def test_normalize_ranks(spark):
    ranks = spark.createDataFrame([("n", "a", 1.0), ("n", "b", 3.0)], "net string, id string, pagerank double")
    got = {r.id: r.pagerank for r in graph.normalize_ranks(ranks, KEYS).collect()}
    assert got == {"a": 0.5, "b": 1.5}


def test_hubs_are_cut_into_even_parts(spark):
    """One vertex sends half of all edges and receives a third; results are those of the uncut graph."""
    edges = [("n", 0, v, 1 + v % 3) for v in range(1, 300)] + [("n", v, 0, 2) for v in range(1, 200)]
    edges += [("n", v, v % 7 + 1, 1) for v in range(200, 300)] + [("m", 0, 1, 5)]
    edges = spark.createDataFrame(edges, "net string, src long, dst long, weight long")
    vertices = spark.createDataFrame([("n", v) for v in range(301)] + [("m", 0), ("m", 1)], "net string, id long")
    ends = edges.select("net", F.col("src").alias("a"), F.col("dst").alias("b"), F.lit(False).alias("marker")).unionByName(
        vertices.select("net", F.col("id").alias("a"), F.col("id").alias("b"), F.lit(True).alias("marker")))
    loop = graph.LoopEdges(ends, ["net"], most=20)
    assert loop.cut and loop.table.count() == ends.count()
    parts = {(r.net, r.a, r.part): r["count"] for r in loop.table.groupBy(*loop.on).count().collect()}
    assert len([p for p in parts if p[:2] == ("n", 0)]) == 15 and max(parts.values()) <= 40
    assert not graph.LoopEdges(ends, ["net"], most=300).cut
    for operator in (graph.label_propagation, graph.pagerank):
        whole, cut = ({(r.net, r.id): r[2] for r in operator(vertices, edges, ["net"], most_edges=m).collect()} for m in (1000, 20))
        assert whole.keys() == cut.keys() and len(cut) == 303
        assert all(abs(whole[v] - cut[v]) < 1e-9 for v in whole)

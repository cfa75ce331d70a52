"""Graph operators against hand-worked values and small brute-force implementations."""

import heapq
import math
import random

import pytest
from pyspark.sql import functions as F

from roadrisk.config import GraphConfig
from roadrisk.operators import graph as g
from roadrisk.operators.iterate import Rounds


def _vertices(spark, rows):
    return spark.createDataFrame(rows, "segment_id string, segment_lat double, segment_lon double")


def _und(spark, edges):
    return spark.createDataFrame([(min(a, b), max(a, b), w, 0.0) for a, b, w in edges],
                                 "u string, v string, weight double, distance_km double")


def test_four_segments_on_a_meridian(spark):
    verts = _vertices(spark, [("A", 30.200, -97.7), ("B", 30.201, -97.7), ("C", 30.205, -97.7), ("D", 30.300, -97.7)])
    directed = g.knn_edges(verts)
    pairs = sorted((r.src, r.dst) for r in directed.collect())
    assert pairs == [("A", "B"), ("B", "A"), ("B", "C"), ("C", "B")]
    ab = [r for r in directed.collect() if (r.src, r.dst) == ("A", "B")][0]
    assert ab.distance_km == pytest.approx(0.111195, abs=1e-6)
    assert ab.weight == pytest.approx(6.203669, abs=1e-6)
    und = g.undirected_edges(directed)
    ids = verts.select("segment_id")
    deg = {r.segment_id: r for r in g.degree_metrics(ids, und).collect()}
    assert [deg[k].degree for k in "ABCD"] == [1, 2, 1, 0]
    assert [deg[k].degree_centrality for k in "ABCD"] == pytest.approx([1 / 3, 2 / 3, 1 / 3, 0.0])
    pr = {r.segment_id: r.pagerank for r in g.pagerank(ids, und).collect()}
    assert [pr[k] for k in "ABCD"] == pytest.approx([0.344666, 0.463320, 0.144394, 0.047619], abs=1e-4)
    assert sum(pr.values()) == pytest.approx(1.0)
    bc = {r.segment_id: r.betweenness_centrality for r in g.betweenness(ids, und).collect()}
    assert [bc[k] for k in "ABCD"] == pytest.approx([0.0, 1 / 3, 0.0, 0.0])
    path = g.betweenness(ids.where("segment_id != 'D'"), und).where("segment_id = 'B'").first()
    assert path.betweenness_centrality == pytest.approx(1.0)
    cl = {r.segment_id: r.clustering_coefficient for r in g.clustering(ids, und).collect()}
    assert set(cl.values()) == {0.0}


def test_lone_triangle_clustering(spark):
    und = _und(spark, [("a", "b", 1.0), ("b", "c", 1.0), ("a", "c", 8.0)])
    ids = spark.createDataFrame([("a",), ("b",), ("c",), ("z",)], "segment_id string")
    cl = {r.segment_id: r.clustering_coefficient for r in g.clustering(ids, und).collect()}
    assert cl == pytest.approx({"a": 0.25, "b": 0.25, "c": 0.25, "z": 0.0})


def _random_graph(seed, n=14, m=26):
    rnd = random.Random(seed)
    nodes = [f"n{i:02d}" for i in range(n)]
    edges = {}
    while len(edges) < m:
        a, b = rnd.sample(nodes, 2)
        edges[(min(a, b), max(a, b))] = round(rnd.uniform(0.5, 3.0), 3)
    return nodes, [(a, b, w) for (a, b), w in edges.items()]


def _brandes(nodes, edges):
    adj = {v: [] for v in nodes}
    for a, b, w in edges:
        adj[a].append((b, w))
        adj[b].append((a, w))
    bc = dict.fromkeys(nodes, 0.0)
    for s in nodes:
        dist, sigma, preds, order = {s: 0.0}, dict.fromkeys(nodes, 0.0), {v: [] for v in nodes}, []
        sigma[s] = 1.0
        heap, done = [(0.0, s)], set()
        while heap:
            d, v = heapq.heappop(heap)
            if v in done:
                continue
            done.add(v)
            order.append(v)
            for u, w in adj[v]:
                nd = d + w
                if u not in dist or nd < dist[u]:
                    dist[u] = nd
                    sigma[u] = sigma[v]
                    preds[u] = [v]
                    heapq.heappush(heap, (nd, u))
                elif nd == dist[u]:
                    sigma[u] += sigma[v]
                    preds[u].append(v)
        delta = dict.fromkeys(nodes, 0.0)
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    n = len(nodes)
    return {v: b / ((n - 1) * (n - 2)) for v, b in bc.items()}


def _pagerank(nodes, edges, d=0.85):
    n = len(nodes)
    out = dict.fromkeys(nodes, 0.0)
    nb = {v: [] for v in nodes}
    for a, b, w in edges:
        out[a] += w
        out[b] += w
        nb[a].append((b, w))
        nb[b].append((a, w))
    x = dict.fromkeys(nodes, 1.0 / n)
    for _ in range(1000):
        dangling = sum(x[v] for v in nodes if out[v] == 0)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for v in nodes:
            for u, w in nb[v]:
                new[u] += d * x[v] * w / out[v]
        if sum(abs(new[v] - x[v]) for v in nodes) < 1e-13:
            return new
        x = new
    return x


def _cores(nodes, edges):
    adj = {v: set() for v in nodes}
    for a, b, _ in edges:
        adj[a].add(b)
        adj[b].add(a)
    deg = {v: len(adj[v]) for v in nodes}
    core, left, k = {}, set(nodes), 0
    while left:
        v = min(left, key=lambda x: (deg[x], x))
        k = max(k, deg[v])
        core[v] = k
        left.remove(v)
        for u in adj[v]:
            if u in left:
                deg[u] -= 1
    return core


@pytest.mark.parametrize("seed", [1, 2])
def test_centralities_match_brute_force(spark, seed):
    nodes, edges = _random_graph(seed)
    nodes = nodes + ["lonely"]
    ids = spark.createDataFrame([(v,) for v in nodes], "segment_id string")
    und = _und(spark, edges)
    got_bc = {r.segment_id: r.betweenness_centrality for r in g.betweenness(ids, und).collect()}
    assert got_bc == pytest.approx(_brandes(nodes, edges), abs=1e-9)
    got_pr = {r.segment_id: r.pagerank for r in g.pagerank(ids, und, GraphConfig()).collect()}
    assert got_pr == pytest.approx(_pagerank(nodes, edges), abs=1e-5)
    got_core = {r.segment_id: r.core_number for r in g.core_number(ids, und).collect()}
    assert got_core == _cores(nodes, edges)


def test_knn_edges_match_brute_force(spark):
    rnd = random.Random(7)
    pts = [(f"s{i:03d}", 30.25 + rnd.uniform(0, 0.02), -97.75 + rnd.uniform(0, 0.02)) for i in range(120)]
    pts.append(("dup", pts[0][1], pts[0][2]))
    got = {(r.src, r.dst) for r in g.knn_edges(_vertices(spark, pts)).collect()}

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dp, dl = p2 - p1, math.radians(b[2] - a[2])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h))

    want = set()
    for a in pts:
        near = sorted((hav(a, b), b[0]) for b in pts if b[0] != a[0] and hav(a, b) <= 0.555)
        want |= {(a[0], b) for _, b in near[:10]}
    assert got == want
    plan = g.knn_edges(_vertices(spark, pts))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_density_degree_scales_degree_by_incident_density(spark):
    nodes = spark.createDataFrame([("a", 3, 0.5), ("b", 0, 2.0), ("c", 2, None)],
                                  "segment_id string, degree bigint, incident_density double")
    got = {r.segment_id: r.density_degree for r in g.with_density_degree(nodes).collect()}
    assert got == {"a": 1.5, "b": 0.0, "c": None}


def test_core_numbers_settle_along_a_long_chain(spark):
    # from the loose end on, one vertex after the other falls from 2 to 1
    edges = [(f"v{i:03}", f"v{i + 1:03}", 1.0) for i in range(60)] + [("v000", "w", 1.0), ("v000", "x", 1.0), ("w", "x", 1.0)]
    nodes = sorted({v for a, b, _ in edges for v in (a, b)} | {"alone"})
    ids = spark.createDataFrame([(v,) for v in nodes], "segment_id string")
    found = g.core_number(ids, _und(spark, edges), max_rounds=100)
    assert {r.segment_id: r.core_number for r in found.collect()} == _cores(nodes, edges)


def test_rounds_do_not_multiply_the_plan(spark):
    rounds, sizes = Rounds(spark), []
    table = spark.range(20)
    for _ in range(4):
        table = rounds.keep(table.join(table.withColumnRenamed("id", "other"), F.col("id") == F.col("other")).select("id"))
        sizes.append(len(table._jdf.queryExecution().toString()))
    assert max(sizes) < 2 * min(sizes)


@pytest.mark.parametrize("placed", [True, False])
def test_betweenness_across_map_areas(spark, placed):
    # a grid of streets of equal length has many equally short paths, which cross the borders of areas
    side = 7
    nodes = [f"g{x}{y}" for x in range(side) for y in range(side)] + ["alone"]
    edges = [(f"g{x}{y}", f"g{x + a}{y + b}", 1.0 + (x * y % 3) / 2) for x in range(side) for y in range(side)
             for a, b in ((0, 1), (1, 0)) if x + a < side and y + b < side]
    rows = [(v, 30.0 + int(v[1]) / 100, -97.0 + int(v[2]) / 100) if v != "alone" else (v, None, None) for v in nodes]
    ids = _vertices(spark, rows)
    found = g.betweenness(ids if placed else ids.select("segment_id"), _und(spark, edges), area_size=15, sources_a_task=20)
    assert {r.segment_id: r.betweenness_centrality for r in found.collect()} == pytest.approx(_brandes(nodes, edges), abs=1e-12)


def test_betweenness_jobs_do_not_grow_with_the_length_of_paths(spark):
    ids = spark.range(400).selectExpr("format_string('v%03d', id) segment_id")
    und = spark.range(399).selectExpr("format_string('v%03d', id) u", "format_string('v%03d', id + 1) v", "1D weight", "0D distance_km")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("long-chain", "betweenness of a long chain")
    found = g.betweenness(ids, und).where("segment_id = 'v200'").first().betweenness_centrality
    jobs = len(tracker.getJobIdsForGroup("long-chain"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == pytest.approx(2 * 200 * 199 / (399 * 398))
    assert jobs < 60


def test_node_features_of_a_long_road(spark):
    rows = [(f"v{i:03d}", 30.0 + i * 0.004, -97.7, 1.0, 1.0) for i in range(150)]
    vertices = spark.createDataFrame(rows, "segment_id string, segment_lat double, segment_lon double, incident_density double, severity_density double")
    nodes = {r.segment_id: r for r in g.node_features(vertices, g.undirected_edges(g.knn_edges(vertices))).collect()}
    assert nodes["v000"].betweenness_centrality == 0.0
    assert nodes["v050"].betweenness_centrality == pytest.approx(2 * 50 * 99 / (149 * 148))
    assert len(nodes) == 150 and nodes["v050"].degree == 2

"""Coverage and lattice routing against brute force: nearest units, radius counts, routes, staging."""

import heapq
import math
import random

import pytest
from pyspark.sql import functions as F

from roadrisk.config import Lattice
from roadrisk.operators import coverage, lattice


def _locations(spark, pts):
    return spark.createDataFrame(pts, "cell_id int, center_lat double, center_lon double, severity_risk double")


def _units(spark, units):
    return spark.createDataFrame(units, "unit_id bigint, latitude double, longitude double, in_service boolean")


def test_nearest_unit_matches_brute_force_with_ties_and_gaps(spark):
    rnd = random.Random(3)
    pts = [(i, 30.1 + rnd.random() * 0.4, -97.95 + rnd.random() * 0.4, rnd.random()) for i in range(300)]
    units = [(u, 30.1 + rnd.random() * 0.4, -97.95 + rnd.random() * 0.4, rnd.random() > 0.2) for u in range(1, 15)]
    units += [(99, units[0][1], units[0][2], True), (100, None, None, True), (101, 30.3, -97.7, None)]
    got = {r.cell_id: (r.unit_id, r.distance_deg) for r in
           coverage.nearest_unit(_locations(spark, pts), _units(spark, units)).collect()}
    live = [u for u in units if u[3] and u[1] is not None]
    for cid, lat, lon, _ in pts:
        best = min((math.hypot(lat - u[1], lon - u[2]), u[0]) for u in live)
        assert got[cid][0] == best[1]
        assert got[cid][1] == pytest.approx(best[0], abs=1e-12)


def test_unit_radius_counts_match_brute_force(spark):
    rnd = random.Random(4)
    pts = [(i, 30.2 + rnd.random() * 0.1, -97.8 + rnd.random() * 0.1, rnd.random()) for i in range(200)]
    units = [(u, 30.2 + rnd.random() * 0.1, -97.8 + rnd.random() * 0.1, True) for u in range(1, 8)]
    units.append((50, None, None, True))
    got = {r.unit_id: r for r in coverage.unit_risk_levels(_locations(spark, pts), _units(spark, units)).collect()}
    for uid, lat, lon, _ in units:
        near = [p[3] for p in pts if lat is not None and math.hypot(p[1] - lat, p[2] - lon) < 0.03]
        mean = sum(near) / len(near) if near else 0.0
        assert got[uid].nearby == len(near)
        assert got[uid].mean_risk == pytest.approx(mean)
        assert got[uid].level == ("HIGH" if mean > 0.7 else "MEDIUM" if mean > 0.4 else "LOW")


def test_routes_match_dijkstra_on_the_lattice(spark):
    small = Lattice(rows=6, cols=5)
    edges = lattice.lattice_edges(spark, small)
    risk = spark.createDataFrame([(7, 0.9), (12, 0.5), (13, 2.0)], "cell_id int, severity_risk double")
    weighted = lattice.risk_weighted_edges(edges, risk)
    rows = [(r.src, r.dst, r.risk_weight) for r in weighted.collect()]
    adj = {}
    for a, b, w in rows:
        adj.setdefault(a, []).append((b, w))
    origins = spark.createDataFrame([(0,), (29,)], "origin int")
    routes = lattice.cheapest_routes(origins, weighted)
    pairs = spark.createDataFrame([(0, 29), (0, 13), (29, 29), (29, 0)], "origin int, target int")
    paths = {(r.origin, r.target): (r.cost, r.path) for r in lattice.trace_paths(routes, pairs).collect()}
    for (o, t), (cost, path) in paths.items():
        dist = {o: 0.0}
        heap = [(0.0, o)]
        while heap:
            d, v = heapq.heappop(heap)
            if d > dist.get(v, math.inf):
                continue
            for u, w in adj.get(v, []):
                if d + w < dist.get(u, math.inf):
                    dist[u] = d + w
                    heapq.heappush(heap, (d + w, u))
        assert cost == pytest.approx(dist[t])
        assert path[0] == o and path[-1] == t
        walked = sum(dict(adj[a])[b] for a, b in zip(path, path[1:]))
        assert walked == pytest.approx(cost)


def test_staging_never_raises_the_objective(spark):
    rnd = random.Random(5)
    locs = spark.createDataFrame([(30.15 + rnd.random() * 0.3, -97.9 + rnd.random() * 0.3, rnd.random() + 0.01)
                                  for _ in range(150)], "lat double, lon double, weight double")
    start = coverage.starting_grid()
    staged = coverage.stage_units(locs).collect()
    pts = [(r.lat, r.lon, r.weight) for r in locs.collect()]

    def objective(units):
        return sum(w * min(math.hypot(lat - u[1], lon - u[2]) for u in units) for lat, lon, w in pts)

    final = [(r.unit, r.latitude, r.longitude) for r in staged]
    assert staged[0].objective == pytest.approx(objective(final), rel=1e-9)
    assert objective(final) <= objective(start) + 1e-12
    assert sum(r.locations for r in staged) == len(pts)
    assert sorted(r.unit for r in staged) == list(range(1, 13))

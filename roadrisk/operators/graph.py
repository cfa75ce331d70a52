"""Proximity graph of road segments and its centralities.

Vertices are training segments placed at their mean centroid. Each vertex
links to its nearest other vertices within a radius; the undirected graph
keeps an edge when either end chose the other. Degree, PageRank,
betweenness, clustering and core numbers are computed with joins and
aggregations; iterative algorithms run a driver loop of distributed rounds
and cut lineage with reliable checkpoints.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.config import EARTH_RADIUS_KM, GraphConfig, StudyArea
from roadrisk.functions.geo import haversine_km
from roadrisk.operators.iterate import IterationLimitError
from roadrisk.operators.iterate import Rounds as _Rounds
from roadrisk.operators.shortest_paths import AreaEdges, add_dependencies, settle_paths


def segment_vertices(train_windows: DataFrame) -> DataFrame:
    """Per training segment: mean centroid, mean incidents and mean severity per occupied window."""
    return train_windows.groupBy("segment_id").agg(
        F.avg("segment_lat").alias("segment_lat"),
        F.avg("segment_lon").alias("segment_lon"),
        F.avg(F.col("incident_count").cast("double")).alias("incident_density"),
        F.avg("severity_sum").alias("severity_density"),
    )


def cell_sizes(cfg: GraphConfig = GraphConfig(), area: StudyArea = StudyArea()) -> tuple[float, float]:
    """Blocking-cell sizes in degrees, at least one radius wide on both axes anywhere in the area."""
    km_per_deg = EARTH_RADIUS_KM * math.pi / 180.0
    dlat = cfg.radius_km / km_per_deg
    widest = max(abs(area.lat_min), abs(area.lat_max))
    dlon = dlat / math.cos(math.radians(widest))
    return dlat * 1.001, dlon * 1.001


def knn_edges(vertices: DataFrame, cfg: GraphConfig = GraphConfig(), area: StudyArea = StudyArea()) -> DataFrame:
    """Directed edges from each vertex to its nearest others within the radius.

    Vertices are bucketed into cells one radius wide, and each vertex probes
    its own and the eight surrounding cells through an equi-join, so the
    distance test only meets nearby candidates (no Cartesian product). Ties
    in distance go to the smaller ``dst``; the per-source top k is a
    window-group limit.
    """
    dlat, dlon = cell_sizes(cfg, area)
    v = vertices.select(F.col("segment_id").alias("id"), F.col("segment_lat").alias("lat"),
                        F.col("segment_lon").alias("lon"),
                        F.floor(F.col("segment_lat") / dlat).alias("cx"),
                        F.floor(F.col("segment_lon") / dlon).alias("cy")).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    probes = v.select(F.col("id").alias("src"), F.col("lat").alias("slat"), F.col("lon").alias("slon"), "cx", "cy",
                      F.explode(offsets).alias("o")).select(
        "src", "slat", "slon", (F.col("cx") + F.col("o.a")).alias("pcx"), (F.col("cy") + F.col("o.b")).alias("pcy"))
    targets = v.select(F.col("id").alias("dst"), F.col("lat").alias("dlat"), F.col("lon").alias("dlon"),
                       F.col("cx").alias("pcx"), F.col("cy").alias("pcy"))
    cand = probes.join(targets, ["pcx", "pcy"]).where(F.col("src") != F.col("dst"))
    cand = cand.withColumn("distance_km", haversine_km(F.col("slat"), F.col("slon"), F.col("dlat"), F.col("dlon")))
    cand = cand.where(F.col("distance_km") <= F.lit(cfg.radius_km))
    rank = F.row_number().over(Window.partitionBy("src").orderBy("distance_km", "dst"))
    kept = cand.withColumn("_rank", rank).where(F.col("_rank") <= cfg.neighbours)
    weight = F.greatest(F.lit(cfg.weight_floor), F.lit(1.0) / (F.col("distance_km") + F.lit(cfg.weight_offset_km)))
    return kept.select("src", "dst", "distance_km", weight.alias("weight"))


def undirected_edges(directed: DataFrame) -> DataFrame:
    """One row per unordered pair (u < v) chosen by either end."""
    u = F.least("src", "dst")
    v = F.greatest("src", "dst")
    return directed.groupBy(u.alias("u"), v.alias("v")).agg(F.max("weight").alias("weight"),
                                                           F.min("distance_km").alias("distance_km"))


def both_directions(und: DataFrame, value: str = "weight") -> DataFrame:
    """Each undirected edge as two directed rows ``(src, dst, value)``."""
    return (und.select(F.col("u").alias("src"), F.col("v").alias("dst"), F.col(value).alias(value))
            .unionByName(und.select(F.col("v").alias("src"), F.col("u").alias("dst"), F.col(value).alias(value))))


def degree_metrics(ids: DataFrame, und: DataFrame) -> DataFrame:
    """Degree, degree centrality degree/(n-1) and the sum of incident edge weights; isolated vertices get 0."""
    per = both_directions(und).groupBy(F.col("src").alias("segment_id")).agg(
        F.count(F.lit(1)).alias("degree"), F.sum("weight").alias("weighted_degree"))
    n = ids.agg(F.count(F.lit(1))).scalar()
    out = ids.join(per, "segment_id", "left")
    return out.select(
        "segment_id",
        F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
        F.when(n > 1, F.coalesce("degree", F.lit(0)) / (n - 1)).otherwise(F.lit(0.0)).alias("degree_centrality"),
        F.coalesce("weighted_degree", F.lit(0.0)).alias("weighted_degree"),
    )


def pagerank(ids: DataFrame, und: DataFrame, cfg: GraphConfig = GraphConfig()) -> DataFrame:
    """Weighted PageRank of the undirected graph, iterated to its fixed point.

    Each vertex passes rank to its neighbours in proportion to edge weight;
    vertices without edges spread their rank uniformly; teleport is uniform.
    Stops when the L1 change is below n * tolerance; exceeding the round cap
    raises :class:`IterationLimitError`.
    """
    spark = ids.sparkSession
    n = ids.count()
    if n == 0:
        return ids.select("segment_id", F.lit(0.0).alias("pagerank"))
    adj = both_directions(und)
    out_w = adj.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = (adj.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
             .repartition("src").persist(StorageLevel.MEMORY_AND_DISK))
    has_edges = out_w.select(F.col("src").alias("segment_id"), F.lit(False).alias("_dangling"))
    base = (ids.join(has_edges, "segment_id", "left")
            .select("segment_id", F.coalesce("_dangling", F.lit(True)).alias("_dangling"))
            .repartition("segment_id").persist(StorageLevel.MEMORY_AND_DISK))
    d = cfg.damping
    rounds = _Rounds(spark)
    ranks = rounds.keep(base.withColumn("pagerank", F.lit(1.0 / n)))
    dangling = ranks.where("_dangling").agg(F.sum("pagerank")).first()[0] or 0.0
    try:
        for _ in range(cfg.pagerank_max_rounds):
            # Each vertex's own row (carrying its old rank) and the shares sent along its in-edges meet in one
            # aggregation: a single shuffle per round.
            sent = ranks.join(trans, ranks.segment_id == trans.src).select(
                F.col("dst").alias("segment_id"), (F.col("pagerank") * F.col("p")).alias("_c"),
                F.lit(None).cast("double").alias("_old"), F.lit(None).cast("boolean").alias("_dangling"))
            own = ranks.select("segment_id", F.lit(0.0).alias("_c"), F.col("pagerank").alias("_old"), "_dangling")
            summed = own.unionByName(sent).groupBy("segment_id").agg(
                F.sum("_c").alias("_c"), F.max("_old").alias("_old"), F.max("_dangling").alias("_dangling"))
            new = summed.select("segment_id", "_dangling", "_old",
                                (F.lit(d) * (F.col("_c") + F.lit(dangling / n)) + F.lit((1.0 - d) / n)).alias("pagerank"))
            new = rounds.keep(new)
            stats = new.agg(F.sum(F.abs(F.col("pagerank") - F.col("_old"))).alias("err"),
                            F.sum(F.when(F.col("_dangling"), F.col("pagerank"))).alias("dm")).first()
            ranks = new.drop("_old")
            dangling = stats["dm"] or 0.0
            if stats["err"] < n * cfg.pagerank_tol_per_node:
                return ranks.select("segment_id", "pagerank")
        raise IterationLimitError(f"pagerank did not converge in {cfg.pagerank_max_rounds} rounds")
    finally:
        trans.unpersist()


def clustering(ids: DataFrame, und: DataFrame) -> DataFrame:
    """Weighted clustering coefficient (geometric mean of normalised triangle weights).

    Triangles are listed once each by orienting every edge from the endpoint
    of lower (degree, id) rank to the higher, which bounds the wedges per
    vertex by the square root of the edge count; each triangle then adds its
    value to its three corners.
    """
    deg = both_directions(und).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("d"))
    maxw = und.agg(F.max("weight")).scalar()
    e = (und.select("u", "v", (F.col("weight") / maxw).alias("w"))
         .join(deg.select(F.col("id").alias("u"), F.col("d").alias("du")), "u")
         .join(deg.select(F.col("id").alias("v"), F.col("d").alias("dv")), "v"))
    lower_u = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    oriented = e.select(F.when(lower_u, F.col("u")).otherwise(F.col("v")).alias("a"),
                        F.when(lower_u, F.col("v")).otherwise(F.col("u")).alias("b"), "w")
    x = oriented.select("a", F.col("b").alias("b"), F.col("w").alias("w_ab"))
    y = oriented.select("a", F.col("b").alias("c"), F.col("w").alias("w_ac"))
    wedges = x.join(y, "a").where(F.col("b") < F.col("c"))
    closing = und.select(F.col("u").alias("b"), F.col("v").alias("c"), (F.col("weight") / maxw).alias("w_bc"))
    closing = closing.unionByName(closing.select(F.col("c").alias("b"), F.col("b").alias("c"), "w_bc"))
    tri = wedges.join(closing, ["b", "c"]).select(
        "a", "b", "c", F.cbrt(F.col("w_ab") * F.col("w_ac") * F.col("w_bc")).alias("t"))
    corners = tri.select(F.explode(F.array("a", "b", "c")).alias("segment_id"), "t")
    sums = corners.groupBy("segment_id").agg(F.sum("t").alias("_t"))
    out = ids.join(deg.select(F.col("id").alias("segment_id"), "d"), "segment_id", "left").join(sums, "segment_id",
                                                                                               "left")
    d = F.coalesce(F.col("d"), F.lit(0))
    return out.select("segment_id", d.cast("bigint").alias("degree"),
                      F.when(d >= 2, F.lit(2.0) * F.coalesce("_t", F.lit(0.0)) / (d * (d - 1)))
                      .otherwise(F.lit(0.0)).alias("clustering_coefficient"))


def _h_index_round(state: DataFrame) -> DataFrame:
    """Lower each vertex's ``core`` to the h-index of its neighbours' values; ``_old`` is the value before."""
    near_type = state.schema["near"].dataType
    own = F.struct("segment_id", "core", "near", F.lit(None).cast("int").alias("_nc"))
    sent = F.transform("near", lambda to: F.struct(
        to.alias("segment_id"), F.lit(None).cast("int").alias("core"), F.lit(None).cast(near_type).alias("near"),
        F.col("core").alias("_nc")))
    h_index = F.size(F.filter(F.sort_array(F.collect_list("_nc"), asc=False), lambda value, place: value > place))
    met = state.select(F.inline(F.concat(F.array(own), sent))).groupBy("segment_id").agg(
        F.max("core").alias("_old"), F.first("near", ignorenulls=True).alias("near"), h_index.alias("_h"))
    return met.where(F.col("_old").isNotNull()).select("segment_id", F.least("_old", "_h").alias("core"), "near", "_old")


def core_number(ids: DataFrame, und: DataFrame, max_rounds: int = 5000, rounds_a_job: int = 5) -> DataFrame:
    """k-core number by iterated neighbour h-index (Lü et al. 2016), starting from the degree.

    Each round replaces a vertex's value with the h-index of its neighbours'
    values; the fixed point is the core number. Self-loops are ignored. A
    vertex keeps its neighbours and sends them its value, so a round is one
    shuffle without a join, and several rounds run in one job: long chains
    of vertices take hundreds of rounds.
    """
    adj = both_directions(und.where(F.col("u") != F.col("v"))).groupBy(F.col("src").alias("segment_id")).agg(
        F.collect_list("dst").alias("near"))
    rounds = _Rounds(ids.sparkSession)
    state = rounds.keep(ids.join(adj, "segment_id", "left").select(
        "segment_id", F.coalesce(F.size("near"), F.lit(0)).alias("core"), F.coalesce("near", F.array()).alias("near")))
    for _ in range(0, max_rounds, rounds_a_job):
        for _ in range(rounds_a_job):
            state = _h_index_round(state)
        state = rounds.keep(state)
        if state.where(F.col("core") != F.col("_old")).isEmpty():
            return state.select("segment_id", F.col("core").alias("core_number"))
    raise IterationLimitError(f"core numbers did not converge in {max_rounds} rounds")


def choose_sources(ids: DataFrame, k: int, seed: int) -> DataFrame:
    """The k vertices with the smallest seeded hash of their id (all vertices when n <= k)."""
    h = F.xxhash64(F.col("segment_id"), F.lit(seed))
    return ids.select("segment_id", h.alias("_h")).orderBy("_h", "segment_id").limit(k).select(
        F.col("segment_id").alias("s"))


def map_areas(ids: DataFrame, size: int) -> DataFrame:
    """Number the vertices and deal them out to map areas of about ``size`` vertices: strips of latitude, cut by longitude.

    Vertices without a position, or all of them if ``ids`` has none, are dealt by a hash of their id.
    """
    spread = F.pmod(F.xxhash64("segment_id"), F.lit(1000003)) / 1000003
    # vertices in the same place are told apart by a tiny shift
    lat, lon = [F.coalesce(F.col(c) + F.lit(1e-9) * spread, turn) if c in ids.columns else turn
                for c, turn in (("segment_lat", spread), ("segment_lon", F.pmod(spread * 1009, F.lit(1.0))))]
    placed = ids.select("segment_id", F.monotonically_increasing_id().alias("number"), lat.alias("y"), lon.alias("x")).checkpoint(eager=True)
    side = math.ceil(math.sqrt(placed.count() / size))
    if side <= 1:
        return placed.select("segment_id", "number", F.lit(0).alias("area"))
    shares = F.array(*[F.lit(i / side) for i in range(1, side)])

    def passed(cuts, value):
        return F.size(F.filter(cuts, lambda cut: cut < value))

    strips = placed.crossJoin(F.broadcast(placed.agg(F.percentile_approx("y", shares).alias("cuts")))).select(
        "segment_id", "number", "x", passed(F.col("cuts"), F.col("y")).alias("strip"))
    cuts = strips.groupBy("strip").agg(F.percentile_approx("x", shares).alias("cuts"))
    return strips.join(cuts, "strip").select(
        "segment_id", "number", (F.col("strip") * side + passed(F.col("cuts"), F.col("x"))).alias("area")).checkpoint(eager=True)


BORDER = "area int, part int, told_by int, number bigint, distance binary, paths binary, dependency binary"


def _within_area(sources: list[list[int]], sums: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Shortest paths and dependencies within one area for one part of the sources, given what its neighbours know.

    Returns what the neighbouring areas need to know of this one, or with ``sums`` each vertex's dependencies.
    """
    def run(edges: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if edges.empty:
            return pd.DataFrame({"number": [], "dependency": []} if sums else {c.split()[0]: [] for c in BORDER.split(", ")})
        # one order whatever the shuffle brings first, so that equal input gives equal sums
        edges, part = edges.sort_values(["src", "dst", "length"]), sources[edges["part"].iloc[0]]
        own, k = np.unique(edges["dst"]), len(part)
        numbers = np.union1d(own, edges["src"])
        src, dst = np.searchsorted(numbers, edges["src"]), np.searchsorted(numbers, edges["dst"])
        area = AreaEdges(np.searchsorted(src, np.arange(len(numbers) + 1)), dst, edges["length"].to_numpy(), k)
        distance = np.full((len(numbers), k), np.inf)
        paths, dependency = np.zeros((len(numbers), k)), np.zeros((len(numbers), k))
        for source, number in enumerate(part):
            if number in own:
                at = np.searchsorted(numbers, number)
                distance[at, source], paths[at, source] = 0.0, 1.0
        for name, values in (("distance", distance), ("paths", paths), ("dependency", dependency)):
            if len(known):
                values[np.searchsorted(numbers, known["number"])] = np.stack([np.frombuffer(v) for v in known[name]])
        settle_paths(area, distance.reshape(-1), paths.reshape(-1))
        add_dependencies(area, distance.reshape(-1), paths.reshape(-1), dependency.reshape(-1))
        if sums:
            dependency[distance == 0.0] = 0.0
            return pd.DataFrame({"number": own, "dependency": dependency[np.searchsorted(numbers, own)].sum(axis=1)})
        border = edges.loc[edges["src_area"] != edges["area"], ["src_area", "part", "area", "dst"]].drop_duplicates()
        at = np.searchsorted(numbers, border["dst"])
        reached = np.isfinite(distance[at]).any(axis=1)
        border, at = border[reached], at[reached]
        return pd.DataFrame({"area": border["src_area"], "part": border["part"], "told_by": border["area"], "number": border["dst"]} | {
            name: [row.tobytes() for row in values[at]]
            for name, values in (("distance", distance), ("paths", paths), ("dependency", dependency))})
    return run


def betweenness(ids: DataFrame, und: DataFrame, cfg: GraphConfig = GraphConfig(), max_rounds: int = 100000,
                area_size: int = 40000, sources_a_task: int = 50) -> DataFrame:
    """Weighted betweenness (Brandes) with the edge weight as length, from up to k sources.

    The graph is cut into map areas of bounded size (by ``segment_lat`` and ``segment_lon``, if ``ids`` has them). A task
    follows the shortest paths of some sources through one area. Areas then tell their neighbours the distances, path
    counts and dependencies of the vertices at their border, until nothing changes: as many rounds as paths cross
    borders, not as they have steps. Only tasks that were told something new run again. Sums over ordered pairs are divided by (n-1)(n-2), so the middle of a three-vertex
    path scores 1; sampled sources scale the sums by n / k.
    """
    spark = ids.sparkSession
    n = ids.count()
    if n < 3:
        return ids.select("segment_id", F.lit(0.0).alias("betweenness_centrality"))
    k = min(cfg.betweenness_sources, n)
    rounds = _Rounds(spark)
    adj = both_directions(und).where((F.col("src") != F.col("dst")) & F.col("weight").isNotNull())
    positions = ids.dropDuplicates(["segment_id"])
    areas = map_areas(adj.select(F.col("src").alias("segment_id")).distinct().join(positions, "segment_id", "left"), area_size)
    chosen = [r.number for r in choose_sources(ids, k, cfg.seed).join(areas, F.col("s") == F.col("segment_id")).select(
        "area", "number").orderBy("area", "number").collect()]
    sources = [chosen[i:i + sources_a_task] for i in range(0, len(chosen), sources_a_task)]
    if not sources:
        return ids.select("segment_id", F.lit(0.0).alias("betweenness_centrality"))
    ends = [areas.select(F.col("segment_id").alias(end), F.col("number").alias(f"{end}_number"), F.col("area").alias(f"{end}_area"))
            for end in ("src", "dst")]
    edges = adj.join(ends[0], "src").join(ends[1], "dst").select(
        F.col("dst_area").alias("area"), "src_area", F.col("src_number").alias("src"), F.col("dst_number").alias("dst"),
        F.col("weight").alias("length")).checkpoint(eager=True)
    tasks = 3 * len(sources) * edges.select("area").distinct().count()
    parted = edges.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(len(sources) - 1))))

    def within_areas(parted: DataFrame, known: DataFrame, schema: str, sums: bool) -> DataFrame:
        left, right = [side.repartition(tasks, "area", "part").groupBy("area", "part") for side in (parted, known)]
        return left.cogroup(right).applyInPandas(_within_area(sources, sums), schema)

    try:
        known = spark.createDataFrame([], BORDER)
        if not edges.where("src_area != area").isEmpty():
            due = parted.select("area", "part").distinct()
            for _ in range(max_rounds):
                told = within_areas(parted.join(due, ["area", "part"], "left_semi"), known, BORDER, sums=False)
                others = known.join(due.withColumnRenamed("area", "told_by"), ["told_by", "part"], "left_anti")
                before, known = known, rounds.keep(told.unionByName(others))
                due = rounds.keep(known.join(before, known.columns, "left_anti").select("area", "part").distinct())
                if due.isEmpty():
                    break
            else:
                raise IterationLimitError("shortest paths did not settle")
        sums = within_areas(parted, known, "number bigint, dependency double", sums=True).groupBy("number").agg(
            F.sum("dependency").alias("_b")).join(areas, "number").select("segment_id", "_b")
        scale = 1.0 / ((n - 1) * (n - 2))
        if k < n:
            scale *= n / k
        result = ids.join(sums, "segment_id", "left").select(
            "segment_id", (F.coalesce("_b", F.lit(0.0)) * F.lit(scale)).alias("betweenness_centrality"))
        return result.checkpoint(eager=True)
    finally:
        rounds.release()


NODE_FEATURE_COLUMNS = ["segment_id", "segment_lat", "segment_lon", "incident_density", "severity_density", "degree",
                        "degree_centrality", "weighted_degree", "pagerank", "betweenness_centrality",
                        "clustering_coefficient"]


def node_features(vertices: DataFrame, und: DataFrame, cfg: GraphConfig = GraphConfig()) -> DataFrame:
    """Vertex table left-joined with degree, PageRank, betweenness and clustering; gaps become 0."""
    ids = vertices.select("segment_id")
    deg = degree_metrics(ids, und)
    pr = pagerank(ids, und, cfg)
    bc = betweenness(vertices.select("segment_id", "segment_lat", "segment_lon"), und, cfg)
    cl = clustering(ids, und).select("segment_id", "clustering_coefficient")
    out = vertices.join(deg, "segment_id", "left").join(pr, "segment_id", "left").join(bc, "segment_id", "left") \
        .join(cl, "segment_id", "left")
    return out.fillna(0, subset=["degree"]).fillna(
        0.0, subset=["degree_centrality", "weighted_degree", "pagerank", "betweenness_centrality",
                     "clustering_coefficient"]).select(*NODE_FEATURE_COLUMNS)


def with_density_degree(nodes: DataFrame) -> DataFrame:
    """Add ``density_degree`` = degree * incident_density to a node-feature table.

    An alternative to ``weighted_degree`` (the sum of incident edge weights)
    that scales a segment's connectivity by how busy it is; isolated
    segments get 0.
    """
    return nodes.withColumn("density_degree", F.col("degree").cast("double") * F.col("incident_density"))

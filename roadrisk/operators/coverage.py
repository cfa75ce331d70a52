"""Response-unit coverage of risk locations: nearest unit, coverage, risk levels, staging.

Distances are planar degrees. Nearest-unit search never forms a Cartesian
product: units are bucketed into square cells and each location probes the
3 x 3 cells around it; a candidate at distance <= cell size is provably the
nearest, and locations left unresolved retry with cells twice as wide. The
result is exact for any number of units.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.geo import planar_distance
from roadrisk.session import checkpoint_root

_OFFSETS = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)]


def _probe(points: DataFrame, cell: float) -> DataFrame:
    offs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in _OFFSETS])
    return points.select("pid", "plat", "plon", F.explode(offs).alias("o")).select(
        "pid", "plat", "plon", (F.floor(F.col("plat") / cell) + F.col("o.a")).alias("cx"),
        (F.floor(F.col("plon") / cell) + F.col("o.b")).alias("cy"))


def _bucket(sites: DataFrame, cell: float) -> DataFrame:
    return sites.select("*", F.floor(F.col("slat") / cell).alias("cx"),
                        F.floor(F.col("slon") / cell).alias("cy"))


def _spacing(sites: DataFrame) -> float:
    """Typical distance between sites: the square root of their bounding-box area per site (one small aggregate)."""
    row = sites.agg(F.count(F.lit(1)).alias("n"), (F.max("slat") - F.min("slat")).alias("h"),
                    (F.max("slon") - F.min("slon")).alias("w")).first()
    if not row["n"]:
        return 0.01
    area = max((row["h"] or 0.0) * (row["w"] or 0.0), 1e-8)
    return min(1.0, max(1e-4, math.sqrt(area / row["n"])))


def nearest_site(points: DataFrame, sites: DataFrame, start_cell: float | None = None, max_rounds: int = 40
                 ) -> DataFrame:
    """For each point ``(pid, plat, plon)`` the nearest site ``(sid, slat, slon)``; ties by smaller ``sid``.

    Returns ``pid, sid, distance``; points with no site get nulls. The first
    probe cell defaults to the sites' typical spacing, so most points resolve
    in the first round; the result is exact for any start.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    sites = sites.where(F.col("slat").isNotNull() & F.col("slon").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    points = points.checkpoint(eager=True)
    remaining = points.where(F.col("plat").isNotNull() & F.col("plon").isNotNull())
    unplaced = points.where(F.col("plat").isNull() | F.col("plon").isNull()).select("pid")
    found = []
    cell = start_cell if start_cell is not None else _spacing(sites)
    try:
        if sites.limit(1).count() > 0:
            for _ in range(max_rounds):
                cand = _probe(remaining, cell).join(_bucket(sites, cell), ["cx", "cy"])
                cand = cand.select("pid", "sid", planar_distance(F.col("plat"), F.col("plon"), F.col("slat"),
                                                                 F.col("slon")).alias("distance"))
                best = cand.groupBy("pid").agg(F.min(F.struct("distance", "sid")).alias("b")).select(
                    "pid", F.col("b.sid").alias("sid"), F.col("b.distance").alias("distance"))
                resolved = best.where(F.col("distance") <= F.lit(cell)).checkpoint(eager=True)
                found.append(resolved)
                remaining = remaining.join(resolved.select("pid"), "pid", "left_anti").checkpoint(eager=True)
                if remaining.limit(1).count() == 0:
                    break
                cell *= 2.0
            else:
                raise RuntimeError(f"nearest sites not settled in {max_rounds} rounds; start from a larger cell")
        leftover = remaining.select("pid").unionByName(unplaced)
        out = leftover.select("pid", F.lit(None).cast(sites.schema["sid"].dataType).alias("sid"),
                              F.lit(None).cast("double").alias("distance"))
        for part in found:
            out = out.unionByName(part)
        return out
    finally:
        sites.unpersist()


def nearest_unit(locations: DataFrame, units: DataFrame) -> DataFrame:
    """Each risk location's closest in-service unit (null in_service counts as out of service)."""
    in_service = units.where(F.coalesce(F.col("in_service"), F.lit(False)))
    pts = locations.select(F.col("cell_id").alias("pid"), F.col("center_lat").alias("plat"),
                           F.col("center_lon").alias("plon"))
    sites = in_service.select(F.col("unit_id").alias("sid"), F.col("latitude").alias("slat"),
                              F.col("longitude").alias("slon"))
    best = nearest_site(pts, sites)
    return (locations.select("cell_id", F.col("severity_risk").alias("risk"))
            .join(best.withColumnRenamed("pid", "cell_id"), "cell_id", "left")
            .select("cell_id", F.col("sid").alias("unit_id"), F.col("distance").alias("distance_deg"), "risk"))


def coverage_metrics(nearest: DataFrame, minutes_per_degree: float = 200.0, q: float = 0.75) -> DataFrame:
    """Response-time summary of locations: mean, max, share under 10 and 15 minutes, risk-weighted and high-risk means."""
    m = F.col("distance_deg") * F.lit(minutes_per_degree)
    rows = nearest.select(m.alias("minutes"), "risk")
    p = rows.agg(F.percentile("risk", q)).scalar()
    rows = rows.withColumn("_high", F.col("risk") > p)
    return rows.agg(
        F.avg("minutes").alias("mean_minutes"), F.max("minutes").alias("max_minutes"),
        (F.lit(100.0) * F.avg((F.col("minutes") < 10).cast("double"))).alias("pct_under_10"),
        (F.lit(100.0) * F.avg((F.col("minutes") < 15).cast("double"))).alias("pct_under_15"),
        (F.sum(F.col("risk") * F.col("minutes")) / F.sum("risk")).alias("risk_weighted_minutes"),
        F.avg(F.when(F.col("_high"), F.col("minutes"))).alias("high_risk_mean_minutes"))


def coverage_by_hour(hourly_cells: DataFrame, nearest: DataFrame, minutes_per_degree: float = 200.0,
                     q: float = 0.75) -> DataFrame:
    """Per hour of day: :func:`coverage_metrics` of that hour's risk cells, weighted by that hour's risk.

    ``hourly_cells`` has ``hour, cell_id, severity_risk``; ``nearest`` has one
    row per cell with ``distance_deg`` (null without an in-service unit). The
    high-risk threshold is the exact q-th percentile of risk within each hour,
    a group of at most one value per lattice cell.
    """
    rows = hourly_cells.join(nearest.select("cell_id", "distance_deg"), "cell_id").select(
        "hour", (F.col("distance_deg") * F.lit(minutes_per_degree)).alias("minutes"),
        F.col("severity_risk").alias("risk"))
    cut = rows.groupBy("hour").agg(F.percentile("risk", q).alias("_p"))
    rows = rows.join(F.broadcast(cut), "hour")
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg("minutes").alias("mean_minutes"), F.max("minutes").alias("max_minutes"),
        (F.lit(100.0) * F.avg((F.col("minutes") < 10).cast("double"))).alias("pct_under_10"),
        (F.lit(100.0) * F.avg((F.col("minutes") < 15).cast("double"))).alias("pct_under_15"),
        (F.sum(F.col("risk") * F.col("minutes")) / F.sum(F.when(F.col("minutes").isNotNull(), F.col("risk"))))
        .alias("risk_weighted_minutes"),
        F.avg(F.when(F.col("risk") > F.col("_p"), F.col("minutes"))).alias("high_risk_mean_minutes"))


def unit_risk_levels(locations: DataFrame, units: DataFrame, radius: float = 0.03) -> DataFrame:
    """Per unit: locations within ``radius`` degrees (strictly), their mean risk and a HIGH/MEDIUM/LOW level.

    A cell-blocked equi-join with cells one radius wide finds every pair
    within the radius without comparing all pairs.
    """
    u = units.select("unit_id", F.col("latitude").alias("plat"), F.col("longitude").alias("plon"))
    probes = _probe(u.withColumnRenamed("unit_id", "pid"), radius)
    locs = _bucket(locations.select(F.col("cell_id").alias("sid"), F.col("center_lat").alias("slat"),
                                    F.col("center_lon").alias("slon"), "severity_risk"), radius)
    near = probes.join(locs, ["cx", "cy"]).where(
        planar_distance(F.col("plat"), F.col("plon"), F.col("slat"), F.col("slon")) < radius)
    per = near.groupBy(F.col("pid").alias("unit_id")).agg(F.count(F.lit(1)).alias("nearby"),
                                                          F.avg("severity_risk").alias("mean_risk"))
    out = units.select("unit_id").join(per, "unit_id", "left")
    mean = F.coalesce(F.col("mean_risk"), F.lit(0.0))
    return out.select("unit_id", F.coalesce(F.col("nearby"), F.lit(0)).cast("bigint").alias("nearby"),
                      mean.alias("mean_risk"),
                      F.when(mean > 0.7, "HIGH").when(mean > 0.4, "MEDIUM").otherwise("LOW").alias("level"))


def starting_grid(lat_min: float = 30.15, lat_max: float = 30.47, lon_min: float = -97.90, lon_max: float = -97.60,
                  rows: int = 3, cols: int = 4) -> list[tuple[int, float, float]]:
    """Units numbered row by row on a regular rows x cols grid spanning the given box."""
    out = []
    for r in range(rows):
        lat = lat_min + (lat_max - lat_min) * (r / (rows - 1) if rows > 1 else 0.5)
        for c in range(cols):
            lon = lon_min + (lon_max - lon_min) * (c / (cols - 1) if cols > 1 else 0.5)
            out.append((r * cols + c + 1, lat, lon))
    return out


def stage_units(locations: DataFrame, start: list[tuple[int, float, float]] | None = None, max_rounds: int = 200,
                tol: float = 1e-6, probe_cell: float | None = None) -> DataFrame:
    """Weighted k-median: place units to minimise sum(weight * distance to nearest unit).

    ``locations`` has ``lat, lon, weight``. Each round assigns locations to
    their nearest unit and moves every unit by one Weiszfeld step over its
    locations (``groupBy(unit).agg``); only the k unit positions reach the
    driver. The objective never rises: a round that would raise it stops
    the search at the previous positions, and a search that does not settle raises. ``probe_cell`` is the first cell
    of each nearest-unit search (default: the units' typical spacing).
    Returns ``unit, latitude, longitude, locations, objective`` where
    objective is the total.
    """
    spark = locations.sparkSession
    units = start or starting_grid()
    pts = (locations.select(F.monotonically_increasing_id().alias("pid"), F.col("lat").alias("plat"),
                            F.col("lon").alias("plon"), "weight").checkpoint(eager=True))

    def assign(positions):
        sites = spark.createDataFrame(positions, "sid int, slat double, slon double")
        best = nearest_site(pts.select("pid", "plat", "plon"), sites, start_cell=probe_cell)
        return pts.join(best, "pid").persist(StorageLevel.MEMORY_AND_DISK)

    def objective(assigned):
        return assigned.agg(F.sum(F.col("weight") * F.col("distance"))).first()[0] or 0.0

    assigned = assign(units)
    best_obj = objective(assigned)
    for _ in range(max_rounds):
        d = F.greatest(F.col("distance"), F.lit(1e-12))
        moved = assigned.groupBy("sid").agg(
            (F.sum(F.col("weight") * F.col("plat") / d) / F.sum(F.col("weight") / d)).alias("lat"),
            (F.sum(F.col("weight") * F.col("plon") / d) / F.sum(F.col("weight") / d)).alias("lon")).collect()
        new_pos = {r["sid"]: (r["lat"], r["lon"]) for r in moved}
        candidate = [(sid, *new_pos.get(sid, (lat, lon))) for sid, lat, lon in units]
        new_assigned = assign(candidate)
        obj = objective(new_assigned)
        if obj > best_obj:
            new_assigned.unpersist()
            break
        assigned.unpersist()
        improved = best_obj - obj
        units, assigned, best_obj = candidate, new_assigned, obj
        if improved <= tol * max(best_obj, 1e-12):
            break
    else:
        raise RuntimeError(f"unit positions did not settle in {max_rounds} rounds")
    served = {r["sid"]: r["n"] for r in assigned.groupBy("sid").agg(F.count(F.lit(1)).alias("n")).collect()}
    assigned.unpersist()
    rows = [(sid, lat, lon, int(served.get(sid, 0)), float(best_obj)) for sid, lat, lon in units]
    return spark.createDataFrame(rows, "unit int, latitude double, longitude double, locations bigint, "
                                       "objective double")

"""Incident-level features and summaries over clean incidents.

Row-level features are plain projections. Per-cell statistics are keyed by
lattice cell, so their tables never exceed the lattice's 1,680 cells and are
broadcast back to the incidents; that bound is what makes the broadcast safe
at any data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.config import Lattice, StudyArea
from roadrisk.functions.geo import cell_center, cell_id, lattice_col, lattice_row, planar_distance
from roadrisk.functions.scoring import coarse_category, fine_category, severity_level
from roadrisk.functions.timeparts import (cyclic, floor_to_bin, iso_week_and_year, minutes_between, season,
                                          time_period, weekday)
from roadrisk.operators.components import connected_components

ID = ["split", "traffic_report_id"]


def issue_categories(clean: DataFrame) -> DataFrame:
    issue = F.col("issue_reported")
    return clean.select(*ID, "issue_reported", coarse_category(issue).alias("category"),
                        fine_category(issue).alias("fine_category"))


def severity_levels(clean: DataFrame) -> DataFrame:
    return clean.select(*ID, "issue_reported", severity_level(F.col("issue_reported")).alias("severity_level"))


def time_part_columns() -> dict:
    ts = F.col("published_date")
    wd = weekday(ts)
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts), "hour": F.hour(ts),
            "minute": F.minute(ts), "weekday": wd, "is_weekend": (wd >= 5).cast("int"),
            "time_period": time_period(F.hour(ts))}


def cyclic_columns() -> dict:
    ts = F.col("published_date")
    hs, hc = cyclic(F.hour(ts), 24)
    ws, wc = cyclic(weekday(ts), 7)
    ms, mc = cyclic(F.month(ts), 12)
    return {"hour_sin": hs, "hour_cos": hc, "weekday_sin": ws, "weekday_cos": wc, "month_sin": ms, "month_cos": mc}


def daypart_columns() -> dict:
    h = F.hour("published_date")
    wd = weekday(F.col("published_date"))
    return {"is_rush_hour": (h.between(7, 9) | h.between(16, 19)).cast("int"),
            "is_night": ((h >= 22) | (h <= 5)).cast("int"),
            "is_school_hours": ((wd < 5) & (h.between(7, 8) | h.between(14, 16))).cast("int")}


def spatial_columns(area: StudyArea = StudyArea()) -> dict:
    lat, lon = F.col("latitude"), F.col("longitude")
    lat_norm = (lat - F.lit(area.lat_min)) / F.lit(area.lat_max - area.lat_min)
    lon_norm = (lon - F.lit(area.lon_min)) / F.lit(area.lon_max - area.lon_min)
    return {"lat_norm": lat_norm, "lon_norm": lon_norm,
            "dist_to_center": planar_distance(lat, lon, F.lit(area.center_lat), F.lit(area.center_lon)),
            "dist_to_corridor": F.abs(lon - F.lit(area.corridor_lon)),
            "quadrant": F.lit(2) * (lat_norm > 0.5).cast("int") + (lon_norm > 0.5).cast("int")}


def cell_columns(lattice: Lattice = Lattice()) -> dict:
    r = lattice_row(F.col("latitude"), lattice)
    c = lattice_col(F.col("longitude"), lattice)
    inside = r.isNotNull() & c.isNotNull()
    return {"grid_row": F.when(inside, r), "grid_col": F.when(inside, c),
            "cell_id": F.when(inside, cell_id(r, c, lattice)).cast("int")}


def time_parts(clean: DataFrame) -> DataFrame:
    return clean.select(*ID, *[v.alias(k) for k, v in time_part_columns().items()])


def cyclic_time(clean: DataFrame) -> DataFrame:
    return clean.select(*ID, *[v.alias(k) for k, v in cyclic_columns().items()])


def daypart_flags(clean: DataFrame) -> DataFrame:
    return clean.select(*ID, *[v.alias(k) for k, v in daypart_columns().items()])


def incident_duration(clean: DataFrame, cap_minutes: float = 480.0) -> DataFrame:
    """Minutes from publish to status time, capped above, negatives kept, null status gives null."""
    m = minutes_between(F.col("published_date"), F.col("traffic_report_status_date_time"))
    return clean.select(*ID, F.when(m > cap_minutes, F.lit(cap_minutes)).otherwise(m).alias("duration_minutes"))


def grid_cells(clean: DataFrame, lattice: Lattice = Lattice()) -> DataFrame:
    return clean.select(*ID, *[v.alias(k) for k, v in cell_columns(lattice).items()])


def spatial_features(clean: DataFrame, area: StudyArea = StudyArea()) -> DataFrame:
    return clean.select(*ID, *[v.alias(k) for k, v in spatial_columns(area).items()])


def season_week(clean: DataFrame) -> DataFrame:
    week, year = iso_week_and_year(F.col("published_date"))
    return clean.select(*ID, season(F.month("published_date")).alias("season"), week.alias("iso_week"),
                        year.alias("iso_year"))


def _cells_and_levels(clean: DataFrame, lattice: Lattice) -> DataFrame:
    return clean.withColumns({**cell_columns(lattice), "severity_level": severity_level(F.col("issue_reported"))})


def cell_stats(rows: DataFrame) -> DataFrame:
    """Per occupied lattice cell: incident count, mean severity level and count relative to the busiest cell.

    The table has at most one row per lattice cell whatever the data size. It
    is written once as a reliable checkpoint in the shared checkpoint folder,
    so the busiest-cell maximum, the percentile and every join that use it
    read this small table instead of re-running the incident pipeline.
    """
    from roadrisk.session import checkpoint_root
    checkpoint_root(rows.sparkSession)
    per_cell = (rows.where(F.col("cell_id").isNotNull()).groupBy("cell_id")
                .agg(F.count(F.lit(1)).alias("cell_count"), F.avg("severity_level").alias("cell_severity")))
    per_cell = per_cell.checkpoint(eager=True)
    busiest = per_cell.agg(F.max("cell_count")).scalar()
    return per_cell.withColumn("historical_risk", F.col("cell_count") / busiest)


def with_cell_history(clean: DataFrame, lattice: Lattice = Lattice(), stats: DataFrame | None = None) -> DataFrame:
    """Clean rows plus cell id, severity level and their cell's count, mean level and relative risk.

    The per-cell table has at most one row per lattice cell, so it is broadcast.
    """
    rows = _cells_and_levels(clean, lattice)
    stats = cell_stats(rows) if stats is None else stats
    return rows.join(F.broadcast(stats), "cell_id", "left")


def cell_history(clean: DataFrame, lattice: Lattice = Lattice()) -> DataFrame:
    """Each incident with its cell's count, mean severity level and count relative to the busiest cell."""
    return with_cell_history(clean, lattice).select(*ID, "cell_id", "cell_count", "cell_severity",
                                                    "historical_risk")


def grid_risk(clean: DataFrame, lattice: Lattice = Lattice()) -> DataFrame:
    """Per occupied cell: incidents, mean severity level, relative risk and severity-scaled risk, with its centre."""
    stats = cell_stats(_cells_and_levels(clean, lattice))
    lat_c, lon_c = cell_center(F.col("cell_id"), lattice)
    return stats.select("cell_id", lat_c.alias("center_lat"), lon_c.alias("center_lon"),
                        F.col("cell_count").alias("incidents"), F.col("cell_severity").alias("mean_severity_level"),
                        F.col("historical_risk").alias("risk"),
                        (F.col("historical_risk") * F.col("cell_severity") / F.lit(5.0)).alias("severity_risk"))


def hourly_cell_risk(clean: DataFrame, lattice: Lattice = Lattice()) -> DataFrame:
    """Per hour of day and occupied lattice cell: severity risk from that hour's incidents only.

    As :func:`grid_risk`, but the count is relative to the busiest cell of
    the same hour. The window runs over one hour's cells, at most one row per
    lattice cell.
    """
    rows = _cells_and_levels(clean, lattice).where(F.col("cell_id").isNotNull())
    per = rows.groupBy(F.hour("published_date").alias("hour"), "cell_id").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("severity_level").alias("mean_severity_level"))
    busiest = F.max("incidents").over(Window.partitionBy("hour"))
    return per.select("hour", "cell_id", "incidents",
                      (F.col("incidents") / busiest * F.col("mean_severity_level") / F.lit(5.0)).alias("severity_risk"))


def exact_percentile_from_counts(values: DataFrame, value_col: str, count_col: str, q: float) -> DataFrame:
    """Exact percentile with linear interpolation at position q (n - 1), from a (value, count) table.

    Works on the distinct values only, so its cost follows the number of
    distinct values, not the number of rows. The running count is one
    unpartitioned window, so the value table must be small: callers pass the
    per-cell table, at most one row per lattice cell. Returns one row with ``p``.
    """
    w = Window.orderBy(value_col)
    cum = values.withColumn("_hi", F.sum(count_col).over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_lo", F.col("_hi") - F.col(count_col))
    n = values.agg(F.sum(count_col)).scalar()
    pos = F.lit(q) * (n - 1)
    located = cum.select(value_col, "_lo", "_hi", pos.alias("_pos"), F.floor(pos).alias("_i"),
                         F.least(F.floor(pos) + 1, n - 1).alias("_j"))
    v, i, j = F.col(value_col), F.col("_i"), F.col("_j")
    # Order statistics i and i + 1, each found by the cumulative range that holds it.
    a = F.max(F.when((i >= F.col("_lo")) & (i < F.col("_hi")), v))
    b = F.max(F.when((j >= F.col("_lo")) & (j < F.col("_hi")), v))
    return located.agg((a + (F.max("_pos") - F.max("_i")) * (b - a)).alias("p"))


def _p75(stats: DataFrame, q: float) -> DataFrame:
    """The q-th percentile of historical risk over incidents on the lattice, from the per-cell table.

    Every incident of a cell carries the cell's risk, so the (value, count)
    table is the cell table summed by value.
    """
    counts = stats.groupBy("historical_risk").agg(F.sum("cell_count").alias("_c"))
    return exact_percentile_from_counts(counts, "historical_risk", "_c", q).withColumnRenamed("p", "p75")


def high_risk_label(clean: DataFrame, q: float = 0.75, lattice: Lattice = Lattice()) -> DataFrame:
    """1 when the incident's cell risk reaches the q-th percentile of risk over incidents.

    The percentile is exact: incidents share their cell's value, so it is
    computed from the (value, count) table of at most one row per cell.
    """
    stats = cell_stats(_cells_and_levels(clean, lattice))
    rows = with_cell_history(clean, lattice, stats).where(F.col("historical_risk").isNotNull())
    p75 = _p75(stats, q).scalar()
    return rows.select(*ID, "historical_risk", p75.alias("p75"),
                       (F.col("historical_risk") >= p75).cast("int").alias("high_risk"))


def interaction_columns(area: StudyArea = StudyArea()) -> dict:
    hr = F.col("historical_risk")
    day = daypart_columns()
    rush = day["is_rush_hour"]
    dist = spatial_columns(area)["dist_to_center"]
    return {"risk_rush": hr * rush, "risk_night": hr * day["is_night"],
            "risk_weekend": hr * time_part_columns()["is_weekend"],
            "downtown_rush": rush * (F.lit(1.0) - F.least(dist, F.lit(0.1)) / F.lit(0.1))}


def interaction_features(clean: DataFrame, area: StudyArea = StudyArea()) -> DataFrame:
    rows = with_cell_history(clean)
    return rows.select(*ID, *[v.alias(k) for k, v in interaction_columns(area).items()])


INCIDENT_WEATHER_COLUMNS = ["temperature_c", "humidity_pct", "visibility_m", "wind_speed_kmh", "precipitation_mm"]


def with_incident_weather(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """Rows plus the weather of their publish hour (left join on the hourly key)."""
    keyed = rows.withColumn("window_start", floor_to_bin(F.col("published_date"), 60))
    return keyed.join(weather.select("window_start", *INCIDENT_WEATHER_COLUMNS), "window_start", "left")


def join_incident_weather(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Each incident with the weather of its publish hour."""
    return with_incident_weather(clean, weather).select(*ID, "window_start", *INCIDENT_WEATHER_COLUMNS)


def weather_risk_columns() -> dict:
    """Weather fills (25 C, 50 %, 16000 m, 0 mm), three flags and their multiplicative risk factor."""
    t = F.coalesce("temperature_c", F.lit(25.0))
    vis = F.coalesce("visibility_m", F.lit(16000.0))
    rain_mm = F.coalesce("precipitation_mm", F.lit(0.0))
    rain = rain_mm > 0
    low_vis = vis < 1000
    extreme = (t > 38) | (t < 0)
    risk = (F.when(rain, 1.8).otherwise(1.0) * F.when(low_vis, 2.5).otherwise(1.0)
            * F.when(extreme, 1.5).otherwise(1.0))
    return {"temperature_c": t, "humidity_pct": F.coalesce("humidity_pct", F.lit(50.0)), "visibility_m": vis,
            "precipitation_mm": rain_mm, "is_rain": rain.cast("int"), "is_low_visibility": low_vis.cast("int"),
            "is_extreme_temp": extreme.cast("int"), "weather_risk": risk}


def weather_risk_factor(incident_weather: DataFrame) -> DataFrame:
    return incident_weather.select(*ID, *[v.alias(k) for k, v in weather_risk_columns().items()])


TRAINING_SET_COLUMNS = ["split", "traffic_report_id", "hour_sin", "hour_cos", "weekday_sin", "weekday_cos",
                        "month_sin", "month_cos", "is_rush_hour", "is_night", "is_school_hours", "lat_norm",
                        "lon_norm", "dist_to_center", "dist_to_corridor", "quadrant", "cell_count", "cell_severity",
                        "historical_risk", "risk_rush", "risk_night", "risk_weekend", "downtown_rush",
                        "temperature_c", "humidity_pct", "visibility_m", "precipitation_mm", "weather_risk",
                        "high_risk"]


def incident_training_set(clean: DataFrame, weather: DataFrame, area: StudyArea = StudyArea(),
                          q: float = 0.75) -> DataFrame:
    """Incident-level features and the high-risk label, for incidents on the lattice.

    Everything is computed on one row per incident: the per-cell statistics
    and the percentile are tiny broadcast tables, and the weather joins on
    the hour, so no join on the incident key is needed.
    """
    stats = cell_stats(_cells_and_levels(clean, Lattice()))
    rows = with_cell_history(clean, Lattice(), stats).where(F.col("cell_id").isNotNull())
    rows = with_incident_weather(rows, weather)
    rows = rows.withColumn("p75", _p75(stats, q).scalar())
    cols = {**cyclic_columns(), **daypart_columns(), **spatial_columns(area)}
    cols.update({c: F.col(c) for c in ("cell_count", "cell_severity", "historical_risk")})
    cols.update(interaction_columns(area))
    wx = weather_risk_columns()
    cols.update({c: wx[c] for c in ("temperature_c", "humidity_pct", "visibility_m", "precipitation_mm",
                                    "weather_risk")})
    cols["high_risk"] = (F.col("historical_risk") >= F.col("p75")).cast("int")
    return rows.select(*ID, *[cols[c].alias(c) for c in TRAINING_SET_COLUMNS if c not in ID])


def one_per_report(clean: DataFrame, *columns: str) -> DataFrame:
    """``id`` and the given columns of each report id; an id present in several splits has its row of the earliest one."""
    order = F.when(F.col("split") == "train", 0).when(F.col("split") == "validation", 1).otherwise(2)
    return (clean.where(F.col("traffic_report_id").isNotNull()).groupBy("traffic_report_id")
            .agg(F.min_by(F.struct(*columns), order).alias("r")).select(F.col("traffic_report_id").alias("id"), "r.*"))


def incident_cascades(clean: DataFrame) -> DataFrame:
    """Incidents connected by nearby pairs over any number of steps: one row per cascade, named for its earliest incident.

    ``clean`` needs ``segment_id`` too. Incidents without a nearby one are in no cascade.
    """
    pairs = nearby_pairs(clean)
    members = connected_components(pairs.select("id_a", "id_b"), "id_a", "id_b")
    rows = members.join(one_per_report(clean, "published_date", "segment_id", "severity", "is_crash"), "id")
    crash = (F.col("is_crash") == 1).cast("bigint")
    first = F.min(F.struct("published_date", "id", crash.alias("crash")))
    return rows.groupBy("component").agg(
        first.alias("first"), F.count(F.lit(1)).alias("incidents"), F.sum(crash).alias("crashes"),
        F.count_distinct("segment_id").alias("segments"), F.sum(F.col("severity").cast("decimal(20,2)")).cast("double").alias("severity_sum"),
        F.max("published_date").alias("last_published")).select(
        F.col("first.id").alias("cascade_id"), "incidents", "crashes", (F.col("crashes") - F.col("first.crash")).alias("secondary_crashes"),
        "segments", "severity_sum", F.col("first.published_date").alias("first_published"), "last_published")


def nearby_pairs(clean: DataFrame, radius_km: float = 0.5, max_minutes: float = 60.0) -> DataFrame:
    """Unordered pairs of incidents within ``radius_km`` and ``max_minutes`` of each other.

    Cells are three radii wide and three times ``max_minutes`` long. An incident meets those of its own cell and probes, through an
    equi-join, only the later of the cells that it reaches into: about three rows an incident, and each pair once.
    An id present in several splits uses its row of the earliest split.
    """
    import math

    from roadrisk.config import EARTH_RADIUS_KM
    from roadrisk.functions.geo import haversine_km
    from roadrisk.functions.timeparts import micros_since_epoch

    first = one_per_report(clean, "latitude", "longitude", "published_date")
    dlat = radius_km / (EARTH_RADIUS_KM * math.pi / 180.0) * 1.001
    area = StudyArea()
    dlon = dlat / math.cos(math.radians(max(abs(area.lat_min), abs(area.lat_max))))
    # position and reach in widths of a cell
    reach = {"x": (F.col("latitude") / (3 * dlat), 0.3334), "y": (F.col("longitude") / (3 * dlon), 0.3334),
             "t": (micros_since_epoch(F.col("published_date")) / F.lit(max_minutes * 180_000_000.0), 0.3334)}
    cell = F.struct(*[F.floor(at).alias(c) for c, (at, _) in reach.items()])
    keyed = first.select("id", "latitude", "longitude", "published_date", cell.alias("cell"),
                         *[F.sequence(F.floor(at - far), F.floor(at + far)).alias(c) for c, (at, far) in reach.items()])
    near = F.flatten(F.transform("x", lambda x: F.flatten(F.transform("y", lambda y: F.transform(
        "t", lambda t: F.struct(x.alias("x"), y.alias("y"), t.alias("t")))))))
    probes = keyed.select(F.col("id").alias("id_a"), F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"),
                          F.col("published_date").alias("ts_a"), F.col("cell").alias("home"),
                          F.explode(F.filter(near, lambda c: c >= F.col("cell"))).alias("c")).select(
        "id_a", "lat_a", "lon_a", "ts_a", (F.col("c") == F.col("home")).alias("home"), "c.*")
    targets = keyed.select(F.col("id").alias("id_b"), F.col("latitude").alias("lat_b"),
                           F.col("longitude").alias("lon_b"), F.col("published_date").alias("ts_b"), "cell.*")
    cand = probes.join(targets, ["x", "y", "t"]).where(~F.col("home") | (F.col("id_a") < F.col("id_b")))
    dist = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    apart = F.abs(minutes_between(F.col("ts_a"), F.col("ts_b")))
    out = cand.select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"),
                      dist.alias("distance_km"), apart.alias("minutes_apart"))
    return out.where((F.col("distance_km") <= radius_km) & (F.col("minutes_apart") <= max_minutes))

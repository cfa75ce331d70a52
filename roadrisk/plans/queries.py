"""Named queries: each is a function of ``(spark, base_dir)`` over the raw tables in ``base_dir``.

The functions only compose operators; all logic lives in
``roadrisk.operators``, ``roadrisk.sources`` and ``roadrisk.functions``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.config import BoostingConfig, StudyArea, WindowConfig
from roadrisk.operators import cleaning as clean_ops
from roadrisk.operators import feeds as feed_ops
from roadrisk.operators.windows import Feed, dense_feature_table, dense_history, exposure_feeds, segment_windows
from roadrisk.plans import jobs, stages
from roadrisk.session import checkpoint_root, run_folder
from roadrisk.sources.tables import read_table
from roadrisk.sources.weather import FORECAST_COLUMNS, OBSERVATION_COLUMNS, flatten_forecast, flatten_observations


# ---------------------------------------------------------------- split and cleaning

def split_incidents_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw report row with its train / validation / test split."""
    return stages.split_reports(spark, base_dir).select("ingest_seq", "published_date", "split")


def clean_incident_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the cleaning job into a fresh folder and return the written clean table."""
    out = run_folder(spark, "clean")
    clean, _ = jobs.clean_job(stages.split_reports(spark, base_dir), out)
    return clean


def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per split, what each cleaning rule removed or filled."""
    return clean_ops.cleaning_report(stages.tagged(spark, base_dir))


def clean_incidents_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_ops.clean_lenient(stages.raw_reports(spark, base_dir))


# ---------------------------------------------------------------- feeds

def flatten_weather_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_observations(read_table(spark, base_dir, "weather_observations")).select(*OBSERVATION_COLUMNS)


def flatten_forecast_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_forecast(read_table(spark, base_dir, "forecast_documents")).select(*FORECAST_COLUMNS)


def build_calendar_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_ops.calendar_feed(read_table(spark, base_dir, "calendar_hours"))


def calendar_flags_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_ops.calendar_rule(stages.occupied_windows(spark, base_dir))


def exposure_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    w, lp, c = stages.feeds(spark, base_dir)
    return feed_ops.exposure_keys(stages.occupied_windows(spark, base_dir), w, lp, c)


# ---------------------------------------------------------------- segment windows

def build_segment_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean job, then the feature table job over its written output, per split."""
    out = run_folder(spark, "features")
    jobs.clean_job(stages.split_reports(spark, base_dir), out)
    clean = jobs.read_clean_splits(spark, f"{out}/clean")
    w, lp, c = stages.feeds(spark, base_dir)
    return jobs.feature_job(clean, out, w, lp, c)


def build_quarter_hour_feature_table(spark: SparkSession, base_dir: str, bin_minutes: int = 15, horizon: int = 4) -> DataFrame:
    """The segment feature table in quarter hours, with targets an hour of occupied windows ahead; feeds stay hourly."""
    cfg = WindowConfig(bin_minutes=bin_minutes, horizon=horizon)
    return jobs.feature_job(stages.clean(spark, base_dir), run_folder(spark, "fine-features"), *stages.feeds(spark, base_dir), cfg=cfg)


def build_forecast_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segment feature table with the weather forecast for the hour after each window, as known when that hour began."""
    documents = read_table(spark, base_dir, "forecast_documents")
    forecast = Feed(feed_ops.forecast_feed(flatten_forecast(documents)), feed_ops.FORECAST_FEED_COLUMNS)
    return jobs.feature_job(stages.clean(spark, base_dir), run_folder(spark, "forecast-features"), *stages.feeds(spark, base_dir),
                            further=(forecast,))


def neighbour_activity_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents on neighbouring segments in the last 1 to 24 clock hours before and in each segment window."""
    from roadrisk.operators.neighbours import neighbour_activity
    _, _, und = _graph(spark, base_dir)
    return neighbour_activity(stages.occupied_windows(spark, base_dir), und)


def rain_crash_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many times more often crashes happen in a rainy hour than in a dry one, per segment and time of day."""
    from roadrisk.operators.rates import rain_crash_ratio as ratio
    checkpoint_root(spark)
    # one row per segment and hour: the span of all incidents and the crashes come from the same table
    hourly = _segmented_clean(spark, base_dir).groupBy("segment_id", "window_start").agg(
        F.sum(F.col("is_crash").cast("bigint")).alias("crashes")).checkpoint(eager=True)
    first, last = hourly.agg(F.min("window_start"), F.max("window_start")).first()
    return ratio(hourly, _weather(spark, base_dir), first, last)


def incident_speed_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each kind of incident slows its segment in the hour it is reported and the three hours after."""
    from roadrisk.functions.scoring import coarse_category
    from roadrisk.operators.traffic import speed_impact
    incidents = _inc().one_per_report(_segmented_clean(spark, base_dir), "segment_id", "window_start", "issue_reported")
    speeds = feed_ops.loop_detector_feed(read_table(spark, base_dir, "loop_readings"))
    return speed_impact(incidents.withColumn("category", coarse_category(F.col("issue_reported"))), speeds)


def open_incident_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clock hour, how many incidents were open at once and how long they outnumbered the units in service."""
    from roadrisk.operators.traffic import open_incident_load as load
    incidents = _inc().one_per_report(stages.clean(spark, base_dir), "published_date", "traffic_report_status_date_time")
    units = read_table(spark, base_dir, "response_units").agg(F.count_if("in_service")).scalar()
    return load(incidents.select(F.col("published_date").alias("opened"), F.col("traffic_report_status_date_time").alias("closed")), units)


def dense_segment_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segment feature table with a row for every clock hour between a segment's first and last incident."""
    return dense_feature_table(stages.clean(spark, base_dir))


def top_high_risk_lead_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten segments whose windows most often precede a high-risk window."""
    rows = stages.features(spark, base_dir, with_feeds=False)
    per_segment = rows.groupBy("segment_id").agg(F.sum("target_high_risk_next").alias("high_risk_leads"),
                                                 F.count(F.lit(1)).alias("windows"))
    top = per_segment.orderBy(F.desc("high_risk_leads"), F.asc("segment_id")).limit(10)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("high_risk_leads"),
                                                                       F.asc("segment_id"))).cast("int"))
    return ranked.select("rank", "segment_id", "high_risk_leads", "windows")


def segment_density(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators.graph import segment_vertices
    return segment_vertices(stages.train_rows(spark, base_dir))


def segment_geo_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = stages.train_rows(spark, base_dir)
    return rows.groupBy("segment_id").agg(
        F.avg("segment_lat").alias("segment_lat"), F.avg("segment_lon").alias("segment_lon"),
        F.avg("segment_distance_from_center").alias("segment_distance_from_center"),
        F.count(F.lit(1)).alias("windows"))


# ---------------------------------------------------------------- segment graph

def _graph(spark: SparkSession, base_dir: str):
    from roadrisk.operators import graph as g
    checkpoint_root(spark)
    vertices = g.segment_vertices(stages.train_rows(spark, base_dir)).checkpoint(eager=True)
    directed = g.knn_edges(vertices)
    und = g.undirected_edges(directed).checkpoint(eager=True)
    return vertices, directed, und


def segment_knn_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators import graph as g
    # The vertex table (one row per training segment) feeds three sides of the blocked join: materialise it once.
    checkpoint_root(spark)
    vertices = g.segment_vertices(stages.train_rows(spark, base_dir)).checkpoint(eager=True)
    return g.knn_edges(vertices).select("src", "dst", "distance_km", "weight")


def segment_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators import graph as g
    vertices, _, und = _graph(spark, base_dir)
    return g.pagerank(vertices.select("segment_id"), und)


def segment_betweenness(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators import graph as g
    vertices, _, und = _graph(spark, base_dir)
    return g.betweenness(vertices.select("segment_id", "segment_lat", "segment_lon"), und)


def segment_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators import graph as g
    vertices, _, und = _graph(spark, base_dir)
    return g.clustering(vertices.select("segment_id"), und)


def segment_core_number(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators import graph as g
    vertices, _, und = _graph(spark, base_dir)
    return g.core_number(vertices.select("segment_id"), und)


def top_central_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten segments with the highest PageRank; values equal to 9 decimals tie, broken by id."""
    pr = segment_pagerank(spark, base_dir)
    order = [F.desc(F.round("pagerank", 9)), F.asc("segment_id")]
    top = pr.orderBy(*order).limit(10)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "segment_id", "pagerank")


# ---------------------------------------------------------------- severity model


def _newest_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators.windows import feature_table, newest_windows
    checkpoint_root(spark)
    return newest_windows(feature_table(stages.clean(spark, base_dir), *stages.feeds(spark, base_dir), targets=False)).checkpoint()


def next_day_hotspots(spark: SparkSession, base_dir: str, start: datetime | None = None) -> DataFrame:
    """Incidents expected per map cell in each of the 24 hours from ``start``, with the cells ranked within the hour.

    By default ``start`` is the first full hour not before the newest forecast was issued. Only what was known by then
    counts. Without an earlier incident there are no rows. The model and its errors on the last week are stored.
    """
    from roadrisk.functions.timeparts import floor_to_bin
    from roadrisk.ml import day_ahead
    from roadrisk.operators.incidents import cell_columns
    checkpoint_root(spark)
    periods = flatten_forecast(read_table(spark, base_dir, "forecast_documents"))
    issued = F.col("issued_at").cast("timestamp_ntz")
    if start is None:
        newest = read_table(spark, base_dir, "forecast_documents").agg(F.max(issued)).first()[0]
        start = newest and (newest + timedelta(hours=1, microseconds=-1)).replace(minute=0, second=0, microsecond=0)
    before = F.lit(start and start.isoformat(sep=" ")).cast("timestamp_ntz")
    incidents = _inc().one_per_report(stages.clean(spark, base_dir), "published_date", "latitude", "longitude").where(
        F.col("published_date") < before).select(cell_columns()["cell_id"].alias("cell_id"), floor_to_bin(F.col("published_date")).alias("window_start"))
    counts = incidents.where("cell_id is not null").groupBy("cell_id", "window_start").agg(
        F.count(F.lit(1)).alias("incidents")).checkpoint(eager=True)
    first, total = counts.agg(F.min("window_start"), F.sum("incidents")).first()
    if first is None:
        return spark.createDataFrame([], day_ahead.FORECAST_SCHEMA)
    weather = _weather(spark, base_dir).select("window_start", "is_raining", "temperature_c").checkpoint(eager=True)
    model, cells = day_ahead.fit(counts, weather, first, start)
    # a week to measure on needs at least as long a time to learn from
    errors = day_ahead.held_out_errors(counts, weather, first, start) if start - first >= timedelta(days=14) else None
    day_ahead.store(model, errors, run_folder(spark, "day-ahead-model"))
    ahead = feed_ops.forecast_feed(periods.where(issued <= before)).withColumn("window_start", F.expr("window_start + interval 1 hour"))
    return day_ahead.forecast(model, cells, ahead, start, total / ((start - first).total_seconds() / 86400))


def train_incident_occurrence_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the classifier of incidents in the next clock hour, store it, and report its quality per split."""
    from roadrisk.ml import occurrence
    checkpoint_root(spark)
    # the dense table is laid out anew in each of two passes: it is far larger than the occupied windows it comes from
    occupied = stages.occupied_windows(spark, base_dir).checkpoint(eager=True)
    windows = occurrence.with_calendar_parts(dense_history(occupied))
    ranges = occurrence.value_ranges(windows, occurrence.feature_columns(windows))
    alike = occurrence.count_alike(windows, ranges).checkpoint(eager=True)
    model, _ = occurrence.train(alike, ranges, run_folder(spark, "occurrence"))
    return occurrence.ranking_quality(occurrence.score(model, alike))


# ---------------------------------------------------------------- incident-level features

def _inc():
    from roadrisk.operators import incidents
    return incidents


def filter_incidents(spark: SparkSession, base_dir: str, start_date: str | None = "2025-01-01 00:00:00",
                     end_date: str | None = "2025-06-30 23:59:59",
                     issues: list[str] | None = ("CRASH", "COLLISION", "STALL"),
                     box: tuple[float, float, float, float] | None = (30.20, 30.45, -97.90, -97.60)) -> DataFrame:
    from roadrisk.operators.selection import select_incidents
    out = select_incidents(stages.clean(spark, base_dir), start_date, end_date, issues, box)
    return out.select("split", "traffic_report_id", "published_date", "issue_reported", "latitude", "longitude",
                      "severity")


def issue_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().issue_categories(stages.clean(spark, base_dir))


def severity_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().severity_levels(stages.clean(spark, base_dir))


def incident_time_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().time_parts(stages.clean(spark, base_dir))


def cyclic_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().cyclic_time(stages.clean(spark, base_dir))


def daypart_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().daypart_flags(stages.clean(spark, base_dir))


def incident_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().incident_duration(stages.clean(spark, base_dir))


def grid_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().grid_cells(stages.clean(spark, base_dir))


def spatial_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().spatial_features(stages.clean(spark, base_dir))


def season_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().season_week(stages.clean(spark, base_dir))


def cell_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().cell_history(stages.clean(spark, base_dir))


def interaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().interaction_features(stages.clean(spark, base_dir))


def grid_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().grid_risk(stages.clean(spark, base_dir))


def high_risk_label(spark: SparkSession, base_dir: str) -> DataFrame:
    inc = _inc()
    return inc.high_risk_label(stages.clean(spark, base_dir))


def _weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_ops.weather_feed(read_table(spark, base_dir, "weather_observations"))


def join_incident_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    inc = _inc()
    return inc.join_incident_weather(stages.clean(spark, base_dir), _weather(spark, base_dir)).select(
        "split", "traffic_report_id", "window_start", "temperature_c", "humidity_pct", "visibility_m",
        "wind_speed_kmh", "precipitation_mm")


def weather_risk_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    inc = _inc()
    joined = inc.with_incident_weather(stages.clean(spark, base_dir), _weather(spark, base_dir))
    return inc.weather_risk_factor(joined).select("split", "traffic_report_id", "is_rain", "is_low_visibility",
                                                  "is_extreme_temp", "weather_risk")


def incident_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().incident_training_set(stages.clean(spark, base_dir), _weather(spark, base_dir))


def nearby_incident_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inc().nearby_pairs(stages.clean(spark, base_dir))


def incident_cascades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents that follow each other closely in place and time, grouped over any number of steps."""
    return _inc().incident_cascades(_segmented_clean(spark, base_dir))


def weather_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.functions.weather import driving_condition
    flat = flatten_observations(read_table(spark, base_dir, "weather_observations"))
    cond, mult = driving_condition(F.col("temperature_c"), F.col("dewpoint_c"), F.col("humidity_pct"),
                                   F.col("precip_last_hour_mm"), F.col("visibility_m"))
    return flat.select("observation_id", cond.alias("condition"), mult.alias("risk_multiplier"))


# ---------------------------------------------------------------- profiles and summaries

def _prof():
    from roadrisk.operators import profiling
    return profiling


def issue_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prof().issue_distribution(stages.raw_reports(spark, base_dir))


def hourly_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prof().hourly_distribution(stages.raw_reports(spark, base_dir))


def geo_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prof().geo_bounds(stages.raw_reports(spark, base_dir))


def field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prof().field_profile(stages.raw_reports(spark, base_dir))


def dataset_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prof().dataset_stats(stages.split_reports(spark, base_dir))


def data_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prof().data_summary(stages.clean(spark, base_dir))


def recent_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean incidents in the 24 hours up to the newest one, overall and by category.

    The newest clean publish time is the newest valid time of the retention
    rule (never stale), so the bound costs no pass over the incidents.
    """
    newest = stages.newest_valid_times(spark, base_dir)
    return _prof().recent_activity(stages.clean(spark, base_dir), max(newest.values()) if newest else None)


def latest_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prof().latest_incidents(stages.clean(spark, base_dir))


def hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prof().hour_heatmap(stages.clean(spark, base_dir))


def cell_time_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prof().cell_time_profile(stages.clean(spark, base_dir))


# ---------------------------------------------------------------- coverage and lattice routes

def nearest_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators.coverage import nearest_unit as nearest
    return nearest(grid_risk(spark, base_dir), read_table(spark, base_dir, "response_units"))


def coverage_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators.coverage import coverage_metrics as metrics
    return metrics(nearest_unit(spark, base_dir))


def unit_coverage_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of day: response-time coverage of the occupied cells, weighted by the risk of that hour's incidents."""
    from roadrisk.operators.coverage import coverage_by_hour
    near = nearest_unit(spark, base_dir)
    return coverage_by_hour(_inc().hourly_cell_risk(stages.clean(spark, base_dir)), near)


def staged_coverage_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scenario (current units, staged units) and hour of day: coverage of the cells weighted by that hour's risk."""
    from roadrisk.operators.coverage import coverage_by_hour
    from roadrisk.operators.coverage import nearest_unit as nearest
    inc = _inc()
    checkpoint_root(spark)
    clean = stages.clean(spark, base_dir)
    cells = inc.grid_risk(clean)
    # Both scenarios read the same hourly risk table (at most 24 rows per lattice cell): materialise it once.
    hourly = inc.hourly_cell_risk(clean).checkpoint(eager=True)
    staged = stage_units(spark, base_dir).select(
        F.col("unit").cast("bigint").alias("unit_id"), "latitude", "longitude", F.lit(True).alias("in_service"))
    current = coverage_by_hour(hourly, nearest(cells, read_table(spark, base_dir, "response_units")))
    after = coverage_by_hour(hourly, nearest(cells, staged))
    return (current.select(F.lit("current").alias("scenario"), "*")
            .unionByName(after.select(F.lit("staged").alias("scenario"), "*")))


def unit_risk_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators.coverage import unit_risk_levels as levels
    return levels(grid_risk(spark, base_dir), read_table(spark, base_dir, "response_units"))


def stage_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve units placed by weighted k-median over cells at or above the median severity risk."""
    from roadrisk.operators.coverage import stage_units as stage
    cells = grid_risk(spark, base_dir)
    median = cells.agg(F.percentile("severity_risk", 0.5)).scalar()
    locs = cells.where(F.col("severity_risk") >= median).select(
        F.col("center_lat").alias("lat"), F.col("center_lon").alias("lon"), F.col("severity_risk").alias("weight"))
    return stage(locs)


def snap_units_to_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators.lattice import snap_to_lattice
    return snap_to_lattice(read_table(spark, base_dir, "response_units")).select("unit_id", "grid_row", "grid_col",
                                                                                  "node")


def risk_weighted_grid_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators.lattice import lattice_edges, risk_weighted_edges
    return risk_weighted_edges(lattice_edges(spark), grid_risk(spark, base_dir))


def unit_to_hotspot_paths(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Cheapest risk-weighted lattice route from each in-service unit to each of the k riskiest cells."""
    from roadrisk.operators.lattice import cheapest_routes, lattice_edges, risk_weighted_edges, snap_to_lattice, \
        trace_paths
    cells = grid_risk(spark, base_dir).checkpoint(eager=True)
    edges = risk_weighted_edges(lattice_edges(spark), cells)
    units = snap_to_lattice(read_table(spark, base_dir, "response_units")).where(
        F.coalesce(F.col("in_service"), F.lit(False)) & F.col("node").isNotNull()).select("unit_id", "node")
    # The k target cells (a top-k report, so at most k values) become a literal list.
    targets = [r.cell_id for r in cells.orderBy(F.desc("severity_risk"), F.asc("cell_id")).limit(k).collect()]
    routes = cheapest_routes(units.select(F.col("node").alias("origin")), edges)
    target_list = F.array(*[F.lit(int(t)) for t in targets]).cast("array<int>")
    pairs = units.select(F.col("node").alias("origin")).distinct().select(
        "origin", F.explode(target_list).alias("target"))
    paths = trace_paths(routes, pairs)
    return units.join(paths, units.node == paths.origin).select(
        "unit_id", F.col("target").cast("int").alias("target_cell"), "cost", "path")


# ---------------------------------------------------------------- other models


# ---------------------------------------------------------------- approximate summaries

def _segmented_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators.windows import with_segment
    return with_segment(stages.clean(spark, base_dir))


def approx_distinct_segments_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators.approx import distinct_per_day
    return distinct_per_day(_segmented_clean(spark, base_dir))


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.functions.scoring import coarse_category
    from roadrisk.functions.timeparts import minutes_between
    from roadrisk.operators.approx import quantiles_per_group
    clean = stages.clean(spark, base_dir)
    m = minutes_between(F.col("published_date"), F.col("traffic_report_status_date_time"))
    rows = clean.select(coarse_category(F.col("issue_reported")).alias("category"),
                        F.when(m > 480.0, F.lit(480.0)).otherwise(m).alias("duration_minutes"))
    return quantiles_per_group(rows, "category", "duration_minutes")


def frequent_segments_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    from roadrisk.operators.approx import frequent_items
    return frequent_items(_segmented_clean(spark, base_dir), "segment_id")


# ---------------------------------------------------------------- landing, exports, current state

def land_feed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land page files into raw rows (written as a table) and quarantine unparseable pages."""
    from roadrisk.sources.feed_pages import land_pages
    out = run_folder(spark, "landing")
    rows, bad = land_pages(read_table(spark, base_dir, "feed_pages"))
    rows.write.mode("overwrite").parquet(f"{out}/raw_reports")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/raw_reports")


def upsert_report_status(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Merge the reports in ingest_seq-ordered batches into the current-state table; return the final state."""
    from roadrisk.operators.upsert import CURRENT_COLUMNS, merge_batch
    raw = stages.raw_reports(spark, base_dir)
    lo, hi = raw.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    out = run_folder(spark, "current")
    state = None
    if lo is None:
        return merge_batch(spark, out, raw, 0).select(*CURRENT_COLUMNS)
    width = (hi - lo) // batches + 1
    for i in range(batches):
        part = raw.where((F.col("ingest_seq") >= lo + i * width) & (F.col("ingest_seq") < lo + (i + 1) * width))
        state = merge_batch(spark, out, part, i)
    return state.select(*CURRENT_COLUMNS)


# ---------------------------------------------------------------- streaming

def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_folder(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


# ---------------------------------------------------------------- monitoring


def feature_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model inputs and targets whose distribution has shifted since the training period."""
    from roadrisk.operators.drift import feature_drift
    checkpoint_root(spark)
    rows = stages.features(spark, base_dir)
    return feature_drift(rows, [c for c in rows.columns if c not in ("split", "segment_id", "window_start")])


def unit_coverage_after_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage metrics of the risk cells with the current in-service units and with the staged units, side by side."""
    from roadrisk.operators.coverage import coverage_metrics as metrics
    from roadrisk.operators.coverage import nearest_unit as nearest
    cells = grid_risk(spark, base_dir)
    staged = stage_units(spark, base_dir).select(
        F.col("unit").cast("bigint").alias("unit_id"), "latitude", "longitude", F.lit(True).alias("in_service"))
    current = metrics(nearest(cells, read_table(spark, base_dir, "response_units")))
    after = metrics(nearest(cells, staged))
    return (current.select(F.lit("current").alias("scenario"), "*")
            .unionByName(after.select(F.lit("staged").alias("scenario"), "*")))

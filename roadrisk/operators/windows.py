"""Per-segment hourly windows, rolling history, EMA and next-window targets.

Incidents are first aggregated to one row per (split, segment, window), so
the window functions afterwards see at most one row per segment and hour:
the rows of one segment are bounded by the hours in the data's time span, no
matter how many incidents a hot segment holds. All frames share one window
specification, so the plan has a single exchange and sort for them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.config import StudyArea, WindowConfig
from roadrisk.functions.geo import haversine_km
from roadrisk.functions.text import segment_id
from roadrisk.functions.timeparts import floor_to_bin, micros_since_epoch

KEYS = ["split", "segment_id", "window_start"]

WEATHER_COLUMNS = {"temperature_c": "double", "humidity_pct": "double", "visibility_m": "double",
                   "wind_speed_kmh": "double", "pressure_pa": "double", "is_raining": "int", "is_clear": "int",
                   "precipitation_mm": "double"}
LOOP_COLUMNS = {"avg_speed_kmh": "double", "vehicle_count": "double", "congestion_index": "double"}
CALENDAR_COLUMNS = {"is_weekend": "int", "is_holiday": "int", "is_school_day": "int", "is_special_event": "int"}
TARGETS = ["target_incident_count_next", "target_severity_next", "target_has_incident_next", "target_high_risk_next"]

# Severity scores carry one decimal; sums are exact in this decimal type.
_SEV_DEC = T.DecimalType(20, 2)
_HOUR = 3_600_000_000


def with_segment(clean: DataFrame, bin_minutes: int = 60) -> DataFrame:
    """Add ``segment_id`` and ``window_start`` to clean incidents."""
    return clean.withColumns({
        "segment_id": segment_id(F.col("address"), F.col("latitude"), F.col("longitude")),
        "window_start": floor_to_bin(F.col("published_date"), bin_minutes),
    })


def segment_windows(clean: DataFrame, cfg: WindowConfig = WindowConfig(), area: StudyArea = StudyArea(),
                    group_cols: tuple[str, ...] = ("split",)) -> DataFrame:
    """One row per occupied (split, segment, window) with counts, severity and centroid."""
    keyed = with_segment(clean, cfg.bin_minutes)
    sev = F.col("severity").cast(_SEV_DEC)
    out = keyed.groupBy(*group_cols, "segment_id", "window_start").agg(
        F.count("traffic_report_id").alias("incident_count"),
        F.sum(sev).alias("_severity_sum_dec"),
        (F.sum(sev).cast("double") / F.count(F.lit(1))).alias("severity_mean"),
        F.sum(F.col("is_crash").cast("bigint")).alias("crash_count"),
        F.sum(F.col("is_hazard").cast("bigint")).alias("hazard_count"),
        F.sum(F.col("is_stall").cast("bigint")).alias("stall_count"),
        F.avg("latitude").alias("segment_lat"),
        F.avg("longitude").alias("segment_lon"),
    )
    return out.withColumns({
        "severity_sum": F.col("_severity_sum_dec").cast("double"),
        "segment_distance_from_center": haversine_km(F.col("segment_lat"), F.col("segment_lon"),
                                                     F.lit(area.center_lat), F.lit(area.center_lon)),
    })


@dataclass(frozen=True)
class Feed:
    """An exposure feed for segment windows: one row per key, and the columns it adds with their types.

    Keys are columns of the windows. ``window_start`` names the hour a feed row is for; a window finds the row
    of the hour that contains it. Without ``rows`` the columns are 0.0.
    """

    rows: DataFrame | None
    columns: dict[str, str]
    keys: tuple[str, ...] = ("window_start",)


def attach_feeds(windows: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Left-join feeds on their keys.

    Feeds keyed by hour hold at most one row per hour of the span and adaptive execution broadcasts them; those
    keyed by segment too join by shuffle.
    """
    out = windows.withColumn("_hour", floor_to_bin(F.col("window_start"), 60))
    for feed in feeds:
        if feed.rows is None:
            out = out.withColumns({c: F.lit(0.0).cast(t) for c, t in feed.columns.items()})
            continue
        keys = ["_hour" if k == "window_start" else k for k in feed.keys]
        out = out.join(feed.rows.select(*[F.col(k).alias(n) for k, n in zip(feed.keys, keys)],
                                        *[F.col(c).cast(t).alias(c) for c, t in feed.columns.items()]), keys, "left")
    return out.drop("_hour")


def exposure_feeds(weather: DataFrame | None = None, loop: DataFrame | None = None,
                   calendar: DataFrame | None = None) -> list[Feed]:
    """The three standard feeds."""
    return [Feed(weather, WEATHER_COLUMNS), Feed(loop, LOOP_COLUMNS, ("segment_id", "window_start")),
            Feed(calendar, CALENDAR_COLUMNS)]


def _adjusted_ema(rows: DataFrame, value: str, alpha: float, keys: list[str], out: str) -> DataFrame:
    """Add sum((1-a)^i x[t-i]) / sum((1-a)^i) over all of a group's rows up to t; ``_row`` counts them from 0.

    Rows are cut into blocks over which a value decays to 1e-40. Inside a block the sum is a running sum of
    x / decay^i, scaled back; what came before enters through the last block with a positive sum, next to
    which still earlier blocks vanish in double precision.
    """
    if alpha >= 1.0:
        return rows.withColumn(out, F.col(value).cast("double"))
    block = math.ceil(-40 / math.log10(1.0 - alpha))
    decay = F.lit(1.0 - alpha)
    at = F.col("_row") % block
    running = Window.partitionBy(*keys, "_block").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_block").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_block", F.floor(F.col("_row") / block))
    rows = rows.withColumn("_inside", F.sum(F.col(value) / F.pow(decay, at)).over(running) * F.pow(decay, at))
    closed = F.when((at == block - 1) & (F.col("_inside") > 0), F.struct("_block", "_inside"))
    rows = rows.withColumn("_before", F.max(closed).over(earlier))
    gap = (F.col("_block") - F.col("_before._block") - 1) * block + at + 1
    total = F.col("_inside") + F.coalesce(F.col("_before._inside") * F.pow(decay, gap), F.lit(0.0))
    weights = (1 - F.pow(decay, F.col("_row") + 1)) / alpha
    return rows.withColumn(out, total / weights).drop("_block", "_inside", "_before")


def add_history(windows: DataFrame, cfg: WindowConfig = WindowConfig(), group_cols: tuple[str, ...] = ("split",),
                targets: bool = True) -> DataFrame:
    """Rolling means and sums over the last N rows, the adjusted EMA over all earlier rows, and next-row targets.

    Rolling values are differences of running sums of whole numbers, so they are exact and cost the same
    for any window length.
    """
    if "_severity_sum_dec" not in windows.columns:
        windows = windows.withColumn("_severity_sum_dec", F.col("severity_sum").cast(_SEV_DEC))
    w = Window.partitionBy(*group_cols, "segment_id").orderBy("window_start")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    windows = windows.withColumns({
        "_row": F.row_number().over(w) - 1,
        "_count_so_far": F.sum("incident_count").over(so_far),
        "_severity_so_far": F.sum((F.col("_severity_sum_dec") * 100).cast("bigint")).over(so_far)})
    cols = {}
    for n in cfg.rolling_sizes:
        within = F.col("_count_so_far") - F.lag("_count_so_far", n, 0).over(w)
        cols[f"rolling_incident_mean_{n}h"] = within / F.least(F.col("_row") + 1, F.lit(n))
    for n in cfg.rolling_sizes:
        cols[f"rolling_severity_sum_{n}h"] = (F.col("_severity_so_far") - F.lag("_severity_so_far", n, 0).over(w)) / 100
    if targets:
        h = cfg.horizon
        nxt_count = F.lead("incident_count", h).over(w)
        nxt_sev = F.lead("_severity_sum_dec", h).over(w)
        cols["target_incident_count_next"] = nxt_count.cast("double")
        cols["target_severity_next"] = nxt_sev.cast("double")
        cols["target_has_incident_next"] = F.when(nxt_count.isNotNull(), (nxt_count > 0).cast("double"))
        cols["_next_sev"] = nxt_sev
    out = _adjusted_ema(windows.withColumns(cols), "incident_count", cfg.ema_alpha, [*group_cols, "segment_id"],
                        "ema_incident_count").drop("_row", "_count_so_far", "_severity_so_far")
    if targets:
        threshold = F.lit(str(cfg.high_risk_threshold)).cast(_SEV_DEC)
        out = (out.withColumn("target_high_risk_next", (F.col("_next_sev") >= threshold).cast("double"))
               .where(F.col("target_incident_count_next").isNotNull()).drop("_next_sev"))
    return out


FEATURE_COLUMNS = (["split", "segment_id", "window_start", "incident_count", "severity_sum", "severity_mean",
                    "crash_count", "hazard_count", "stall_count", "segment_lat", "segment_lon",
                    "segment_distance_from_center"]
                   + list(WEATHER_COLUMNS) + list(LOOP_COLUMNS) + list(CALENDAR_COLUMNS)
                   + [f"rolling_incident_mean_{n}h" for n in WindowConfig().rolling_sizes]
                   + [f"rolling_severity_sum_{n}h" for n in WindowConfig().rolling_sizes]
                   + ["ema_incident_count"] + TARGETS)


def feature_table(clean: DataFrame, weather: DataFrame | None = None, loop: DataFrame | None = None,
                  calendar: DataFrame | None = None, cfg: WindowConfig = WindowConfig(),
                  area: StudyArea = StudyArea(), targets: bool = True, further: tuple[Feed, ...] = ()) -> DataFrame:
    """Clean incidents to the per-split segment-window feature table; ``further`` feeds add their columns at the end."""
    windows = segment_windows(clean, cfg, area)
    enriched = attach_feeds(windows, [*exposure_feeds(weather, loop, calendar), *further])
    out = add_history(enriched, cfg, targets=targets)
    names = [c for c in FEATURE_COLUMNS if targets or c not in TARGETS]
    return out.select(*names, *[c for feed in further for c in feed.columns])


def newest_windows(features: DataFrame) -> DataFrame:
    """Each segment's latest window; if several splits hold it, that of the latest split."""
    order = F.struct("window_start", *[F.col("split") == s for s in ("test", "validation")])
    latest = features.groupBy("segment_id").agg(F.max_by(F.struct(*features.columns), order).alias("w"))
    return latest.select("w.*")


DENSE_COLUMNS = ["split", "segment_id", "window_start", "incident_count", "severity_sum", "rolling_incident_mean_4h",
                 "rolling_incident_mean_24h", "rolling_severity_sum_24h", "ema_incident_count"] + TARGETS


def _every_hour(at: np.ndarray, count: np.ndarray, hundredths: np.ndarray, cfg: WindowConfig) -> dict[str, np.ndarray]:
    """History and targets of each hour from the first to the last of ``at``, which is in order; hours without a target are left out."""
    place = at - at[0]
    n = int(place[-1]) + 1
    counts, severity = np.zeros(n, np.int64), np.zeros(n, np.int64)
    counts[place], severity[place] = count, hundredths
    row = np.arange(n)
    out = {"hour": at[0] + row, "incident_count": counts, "severity_sum": severity / 100}

    def within(values: np.ndarray, size: int) -> np.ndarray:
        so_far = np.cumsum(values)
        so_far[size:] -= so_far[:-size].copy()
        return so_far

    out["rolling_incident_mean_4h"] = within(counts, 4) / np.minimum(row + 1, 4)
    out["rolling_incident_mean_24h"] = within(counts, 24) / np.minimum(row + 1, 24)
    out["rolling_severity_sum_24h"] = within(severity, 24) / 100
    # between two occupied hours the weighted sum only decays
    decay = (1.0 - cfg.ema_alpha) ** np.arange(n + 1.0)
    total, weighted = 0.0, np.empty(n)
    for start, end, value in zip(place.tolist(), [*place[1:].tolist(), n], count.tolist()):
        total += value
        weighted[start:end] = total * decay[:end - start]
        total *= decay[end - start]
    out["ema_incident_count"] = weighted * cfg.ema_alpha / (1.0 - decay[1:])
    known = max(n - cfg.horizon, 0)
    ahead = severity[cfg.horizon:]
    targets = (counts[cfg.horizon:], ahead / 100, counts[cfg.horizon:] > 0, ahead >= round(cfg.high_risk_threshold * 100))
    return {c: v[:known] for c, v in out.items()} | {c: v.astype(float) for c, v in zip(TARGETS, targets)}


def dense_history(windows: DataFrame, cfg: WindowConfig = WindowConfig(), group_cols: tuple[str, ...] = ("split",)) -> DataFrame:
    """History and targets over real clock hours: every hour between a segment's first and last occupied window is a row.

    Only occupied windows are shuffled. A segment's hours are laid out in the task that holds it, so memory is bounded
    by the hours of the data's span, and empty hours are never stored.
    """
    if cfg.bin_minutes != 60:
        raise ValueError("dense filling is defined for hourly bins")
    keys = [*group_cols, "segment_id"]
    hour = F.floor(micros_since_epoch(F.col("window_start")) / F.lit(_HOUR)).cast("bigint")
    hundredths = (F.coalesce("_severity_sum_dec", F.lit(0).cast(_SEV_DEC)) * 100).cast("bigint")
    occupied = windows.select(*keys, hour.alias("hour"), "incident_count", hundredths.alias("hundredths"))
    columns = [c for c in DENSE_COLUMNS if c not in (*keys, "window_start")]
    schema = T.StructType([*[windows.schema[k] for k in keys], T.StructField("window_start", T.TimestampNTZType()),
                           *[T.StructField(c, T.LongType() if c == "incident_count" else T.DoubleType()) for c in columns]])

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("hour")
        found = _every_hour(*[rows[c].to_numpy() for c in ("hour", "incident_count", "hundredths")], cfg)
        start = pa.array(found["hour"] * _HOUR).cast(pa.timestamp("us"))
        same = [pa.repeat(k, len(start)) for k in key]
        return pa.table([*same, start, *[pa.array(found[c]) for c in columns]], names=[*keys, "window_start", *columns])

    # a fixed number of partitions: the few bytes that go in say nothing about the many rows that come out
    partitions = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return occupied.repartition(partitions, *keys).groupBy(*keys).applyInArrow(fill, schema)


def dense_feature_table(clean: DataFrame, cfg: WindowConfig = WindowConfig(), area: StudyArea = StudyArea()
                        ) -> DataFrame:
    """Feature table over real clock hours: empty hours are rows with zero counts."""
    return dense_history(segment_windows(clean, cfg, area), cfg).select(*DENSE_COLUMNS)

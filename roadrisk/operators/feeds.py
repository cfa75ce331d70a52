"""Exposure feeds for the window join: hourly weather, loop detectors, calendar.

Each feed is reduced to exactly one row per join key before it meets the
windows, so a repeated key in a raw feed can never multiply window rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.text import normalize_text
from roadrisk.functions.timeparts import floor_to_bin, weekday
from roadrisk.sources.weather import flatten_observations

WEATHER_FEED_COLUMNS = ["window_start", "temperature_c", "humidity_pct", "visibility_m", "wind_speed_kmh",
                        "pressure_pa", "precipitation_mm", "is_raining", "is_clear"]


def weather_feed(observations: DataFrame, bin_minutes: int = 60) -> DataFrame:
    """Hourly weather over all stations from raw observations.

    Re-sent observations (same station and content under a new id) count
    once. Means ignore nulls; rain is the hour's maximum. ``is_raining`` is
    rain above 1.0 mm and ``is_clear`` rain below 0.5 mm; no rain value
    gives 0 for both.
    """
    distinct = observations.dropDuplicates(["station_id", "properties"])
    flat = flatten_observations(distinct).where(F.col("observed_at").isNotNull())
    hourly = flat.groupBy(floor_to_bin(F.col("observed_at"), bin_minutes).alias("window_start")).agg(
        F.avg("temperature_c").alias("temperature_c"),
        F.avg("humidity_pct").alias("humidity_pct"),
        F.avg("visibility_m").alias("visibility_m"),
        F.avg("wind_speed_kmh").alias("wind_speed_kmh"),
        F.avg("pressure_pa").alias("pressure_pa"),
        F.max("precip_last_hour_mm").alias("precipitation_mm"),
    )
    rain = F.col("precipitation_mm")
    return hourly.withColumns({
        "is_raining": F.when(rain > 1.0, 1).otherwise(0),
        "is_clear": F.when(rain < 0.5, 1).otherwise(0),
    }).select(*WEATHER_FEED_COLUMNS)


LOOP_FEED_COLUMNS = ["segment_id", "window_start", "avg_speed_kmh", "vehicle_count", "congestion_index"]


def loop_detector_feed(readings: DataFrame, free_flow_kmh: float = 70.0) -> DataFrame:
    """Per segment and hour: mean speed, total vehicles and congestion index.

    Readings equal in every column but their id count once. The congestion
    index is 1 - speed / free-flow speed, clipped to [0, 1].
    """
    distinct = readings.dropDuplicates([c for c in readings.columns if c != "reading_id"])
    keyed = distinct.withColumn("segment_id", normalize_text(F.col("address")))
    agg = keyed.groupBy("segment_id", "window_start").agg(
        F.avg("avg_speed_kmh").alias("avg_speed_kmh"),
        F.sum("vehicle_count").cast("double").alias("vehicle_count"),
    )
    speed = F.col("avg_speed_kmh")
    congestion = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - speed / F.lit(free_flow_kmh)))
    return agg.withColumn("congestion_index", F.when(speed.isNotNull(), congestion)).select(*LOOP_FEED_COLUMNS)


CALENDAR_FLAGS = ["is_weekend", "is_holiday", "is_school_day", "is_special_event"]


def calendar_feed(hours: DataFrame) -> DataFrame:
    """One row per listed hour; each flag is the largest non-null value of that hour."""
    return hours.groupBy("window_start").agg(*[F.max(c).cast("int").alias(c) for c in CALENDAR_FLAGS])


def calendar_rule(windows: DataFrame) -> DataFrame:
    """Placeholder calendar flags for each distinct window when no calendar feed exists.

    Weekend: Saturday or Sunday. Holiday: any day of January, July or
    December. School day: Monday to Friday outside June to August. Special
    event: a day of month divisible by 5, from 18:00.
    """
    ts = F.col("window_start")
    wd = weekday(ts)
    month = F.month(ts)
    return windows.select("window_start").distinct().select(
        "window_start",
        (wd >= 5).cast("int").alias("is_weekend"),
        month.isin(1, 7, 12).cast("int").alias("is_holiday"),
        ((wd < 5) & ~month.isin(6, 7, 8)).cast("int").alias("is_school_day"),
        ((F.dayofmonth(ts) % 5 == 0) & (F.hour(ts) >= 18)).cast("int").alias("is_special_event"),
    )


def exposure_keys(windows: DataFrame, weather: DataFrame | None, loop: DataFrame | None,
                  calendar: DataFrame | None) -> DataFrame:
    """Distinct occupied (segment, window) pairs and whether each feed covers them; an absent feed covers nothing."""
    out = windows.select("segment_id", "window_start").distinct()
    for feed, keys, flag in ((weather, ["window_start"], "has_weather"), (loop, ["segment_id", "window_start"], "has_loop"),
                             (calendar, ["window_start"], "has_calendar")):
        out = (out.withColumn(flag, F.lit(0)) if feed is None else
               out.join(feed.select(*keys).distinct().withColumn(flag, F.lit(1)), keys, "left").fillna(0, [flag]))
    return out.select("segment_id", "window_start", "has_weather", "has_loop", "has_calendar")


def forecast_feed(periods: DataFrame) -> DataFrame:
    """Per hour, the forecast for the hour after it, as known when that next hour began.

    ``periods`` are flattened forecast periods. For each grid point the document issued last by then counts (ties: the
    highest id), with all its periods starting in that hour; later documents change nothing. Temperature is the mean
    and rain probability the maximum over all grid points.
    """
    ahead = periods.withColumn("_hour", floor_to_bin(F.col("start_time"), 60)).where(F.col("issued_at") <= F.col("_hour"))
    document = ahead.groupBy("_hour", "grid_point", "issued_at", "forecast_id").agg(
        F.sum("temperature_f").alias("total"), F.count("temperature_f").alias("n"), F.max("precip_probability").alias("rain"))
    newest = document.groupBy("_hour", "grid_point").agg(
        F.max_by(F.struct("total", "n", "rain", "issued_at"), F.struct("issued_at", "forecast_id")).alias("d"))
    return newest.groupBy(F.expr("_hour - interval 1 hour").alias("window_start")).agg(
        F.try_divide(F.sum("d.total"), F.sum("d.n")).alias("forecast_temperature_f"),
        F.max("d.rain").alias("forecast_precip_probability"), F.max("d.issued_at").alias("forecast_issued_at"))


FORECAST_FEED_COLUMNS = {"forecast_temperature_f": "double", "forecast_precip_probability": "int",
                         "forecast_issued_at": "timestamp_ntz"}
